"""Tests for message decoding. The malformed payloads are synthetic."""

import json
from datetime import datetime

import pytest

from emberline import schema
from emberline.functions.times import EPOCH
from emberline.operators import messages
from tests.builders import (
    NOW,
    make_df,
    item,
    message,
    to_epoch_millis,
    collect_single_row,
    make_record,
    values,
)

VALID_PAYLOAD = json.dumps(make_record(item()))

VALIDATION_CASES = [
    (VALID_PAYLOAD, None),
    (f" \n{VALID_PAYLOAD}\r\n", None),
    ({}, None),
    ({"transactionName": None, "transactionSeries": None}, None),
    ({"TransactionSeries": 5, "mistyped": 1, "endOfDocument": "x"}, None),
    (make_record(), None),
    (make_record({}), None),
    (
        make_record(
            item(totalCount=None, avgPercentiles=None, alias=None, applicationId=None)
        ),
        None,
    ),
    (make_record(item(eBLeftCount=3.0, totalCount=3, applicationId=7.0)), None),
    (make_record(item(ebLeftCount="wrongly cased", extra={"a": [1]})), None),
    (make_record(item(timestampStr="yesterday", avgPercentiles={"99.9": "n/a"})), None),
    (None, "not_json"),
    ("", "not_json"),
    ("  ", "not_json"),
    ("<html></html>", "not_json"),
    (VALID_PAYLOAD[:-5], "not_json"),
    (VALID_PAYLOAD + " x", "not_json"),
    (VALID_PAYLOAD + "]", "not_json"),
    (VALID_PAYLOAD + VALID_PAYLOAD, "not_json"),
    (f"{VALID_PAYLOAD},{VALID_PAYLOAD}", "not_json"),
    (f"{VALID_PAYLOAD},{VALID_PAYLOAD}]", "not_json"),
    ("{'transactionName': 'a'}", "not_json"),
    ('{"transactionName": "a",}', "not_json"),
    ('{"transactionSeries": [{"totalCount": NaN}]}', "not_json"),
    ('{"transactionSeries": [{"totalCount": "n/a"}, {"errorC', "not_json"),
    ("null", "not_object"),
    ("17", "not_object"),
    ("[]", "not_object"),
    (f"[{VALID_PAYLOAD}]", "not_object"),
    (json.dumps(VALID_PAYLOAD), "not_object"),
    ({"transactionSeries": item()}, "bad_series"),
    ({"transactionSeries": ""}, "bad_series"),
    ({"transactionSeries": 0}, "bad_series"),
    (make_record(item(), None), "bad_series"),
    (make_record([item()]), "bad_series"),
    (make_record(item(totalCount="n/a"), 3, name=5), "bad_series"),
    (make_record(name=5), "bad_value"),
    ({"transactionName": ["a"]}, "bad_value"),
    (make_record(item(), item(totalCount="3")), "bad_value"),
    (make_record(item(totalCount="NaN")), "bad_value"),
    (make_record(item(totalCount="")), "bad_value"),
    (make_record(item(totalCount=True)), "bad_value"),
    ('{"transactionSeries": [{"totalCount": 1e999}]}', "bad_value"),
    ('{"transactionSeries": [{"applicationId": 1e299999999}]}', "bad_value"),
    (make_record(item(applicationId="7")), "bad_value"),
    (make_record(item(applicationId=7.5)), "bad_value"),
    (make_record(item(applicationId=2**63)), "bad_value"),
    (make_record(item(eBLeftCount=1.5)), "bad_value"),
    (make_record(item(eBLeftCount=2**31)), "bad_value"),
    (make_record(item(ebBreached="true")), "bad_value"),
    (make_record(item(ebBreached=1)), "bad_value"),
    (make_record(item(alias=5)), "bad_value"),
    (make_record(item(ebHealth={"is": "HEALTHY"})), "bad_value"),
    (make_record(item(timestampStr=1741647600000)), "bad_value"),
    (make_record(item(avgPercentiles=[])), "bad_value"),
    (make_record(item(avgPercentiles={"95.0": "slow"})), "bad_value"),
]


def topic(spark, *payloads):
    return make_df(
        spark,
        [message(n, payload) for n, payload in enumerate(payloads)],
        schema.MESSAGES,
    )


def decode_and_flatten(spark, *payloads):
    return messages.flatten_series(messages.decode_messages(topic(spark, *payloads)))


@pytest.fixture(scope="module")
def decoded(spark):
    payloads = [payload for payload, _ in VALIDATION_CASES]
    return messages.decode_messages(topic(spark, *payloads).repartition(2))


def test_each_payload_gets_first_matching_rejection_reason(decoded):
    reasons = dict(values(decoded, "message_id", "reason"))
    assert [
        (payload, reasons[n]) for n, (payload, _) in enumerate(VALIDATION_CASES)
    ] == VALIDATION_CASES


def test_rejected_messages_keep_payload_and_produce_no_rows(decoded):
    expected = {
        n: message(n, payload)["payload"]
        for n, (payload, reason) in enumerate(VALIDATION_CASES)
        if reason
    }
    assert (
        dict(values(messages.rejected_messages(decoded), "message_id", "payload"))
        == expected
    )
    assert not set(values(messages.flatten_series(decoded), "message_id")) & set(
        expected
    )


def test_missing_values_get_defaults(spark):
    row = collect_single_row(
        decode_and_flatten(spark, {"transactionSeries": [{"totalCount": None}]})
    )
    defaults = {"string": "", "boolean": False, "timestamp_ntz": EPOCH}
    expected = {name: defaults.get(dtype, 0) for name, dtype in schema.METRICS.items()}
    expected["timestamp_str"] = "0"
    del expected["ingestion_time"]
    assert {name: row[name] for name in expected} == expected


def test_large_ids_and_special_characters_are_preserved(spark):
    name = 'GET /"a",\\b\n\U0001f525 ' + "x" * 2000
    row = collect_single_row(
        decode_and_flatten(spark, make_record(item(applicationId=2**63 - 1), name=name))
    )
    assert (row.application_id, row.transaction_name) == (2**63 - 1, name)


def test_timestamp_parsing_accepts_only_ascii_epoch_millis_before_year_10000(spark):
    valid = {
        "1": datetime(1970, 1, 1, 0, 0, 0, 1000),
        "0" * 30 + to_epoch_millis(NOW): NOW,
        "1741487400000": datetime(2025, 3, 9, 2, 30),
        "253402300799999": datetime(9999, 12, 31, 23, 59, 59, 999000),
    }
    invalid = [
        "253402300800000",
        "9" * 30,
        "",
        "-5",
        "+5",
        " 5",
        "5\n",
        "5.0",
        "1e3",
        "٥",
    ]
    expected = valid | dict.fromkeys(invalid, EPOCH)
    df = decode_and_flatten(
        spark, make_record(*(item(timestampStr=text) for text in expected))
    )
    assert dict(values(df, "timestamp_str", "timestamp")) == expected


def test_stored_rows_round_trip_through_messages(spark, data_root):
    stored_df = spark.read.parquet(
        str(data_root / "sf0.001" / "transaction_metrics.parquet")
    )
    rows = stored_df.drop("ingestion_time").collect()
    payloads = [
        make_record(
            {field.json_key: row[field.column] for field in schema.ITEM_FIELDS}
            | {
                "avgPercentiles": {
                    f.json_key: row[f.column] for f in schema.PERCENTILE_FIELDS
                }
            },
            name=row.transaction_name,
        )
        for row in rows
    ]
    round_trip_df = (
        decode_and_flatten(spark, *payloads)
        .orderBy("message_id")
        .drop(*messages.PRECEDENCE_COLUMNS)
    )
    assert round_trip_df.collect() == rows


def test_ingest_counts_match_input(spark):
    messages_df = topic(
        spark,
        make_record(item(), {}),
        make_record(item(), name=""),
        make_record(),
        {},
        "oops",
    )
    assert collect_single_row(
        messages.ingest_counts(messages.decode_messages(messages_df))
    ) == (5, 1, 2, 2, 3, 1, 1)


def test_audit_distinguishes_populated_null_missing_and_unknown_keys(spark):
    messages_df = topic(
        spark,
        make_record(
            {"totalCount": 0, "ebLeftCount": 1, "": None}, {"totalCount": None}, {}
        ),
        make_record({"totalCount": "n/a", "onlyInRejects": 1}),
    )
    audit = {
        row.json_key: row[1:]
        for row in messages.message_field_audit(messages_df).collect()
    }
    assert len(audit) == 73
    assert audit["totalCount"] == (True, 1, 1, 1)
    assert audit["eBLeftCount"] == (True, 0, 0, 3)
    assert audit["ebLeftCount"] == (False, 1, 0, 2)
    assert audit[""] == (False, 0, 1, 2)
