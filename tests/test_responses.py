"""Tests for publishing saved responses. The malformed bodies and broker addresses are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_seconds

from emberline import schema
from emberline.jobs.publish import PublishReport, publish_responses
from emberline.operators import responses
from emberline.plans import run_query
from emberline.sources import documents, layouts, topics
from tests.builders import (
    as_body,
    make_df,
    item,
    collect_single_row,
    make_record,
    values,
)

ONE = make_record(item())
TWO = make_record(item(1), item(2), name="other")

ENVELOPE_CASES = [
    ({"data": [ONE, TWO]}, ("data", 2, 3)),
    ({"series": [ONE], "records": [TWO]}, ("records", 1, 2)),
    ({"series": [ONE, None, 17]}, ("series", 3, 1)),
    ([ONE, {"transactionSeries": {}}], ("array", 2, 1)),
    ([], ("array", 0, 0)),
    ({"data": [], "records": [ONE]}, ("data", 0, 0)),
    ({"records": [ONE], "data": None}, ("data", 0, 0)),
    ({"data": ONE}, ("data", 0, 0)),
    (TWO, ("single", 1, 2)),
    ({"Data": [ONE]}, ("single", 1, 0)),
    ({}, ("empty", 0, 0)),
    ("null", ("empty", 0, 0)),
    ('"data"', ("empty", 0, 0)),
    (None, ("unreadable", 0, 0)),
    ("", ("unreadable", 0, 0)),
    ('{"data": [{}', ("unreadable", 0, 0)),
    ("[{}] []", ("unreadable", 0, 0)),
    ("[{}]]", ("unreadable", 0, 0)),
]


def saved(spark, *bodies):
    rows = [{"response_id": n, "body": as_body(body)} for n, body in enumerate(bodies)]
    return make_df(spark, rows, schema.RESPONSES)


def make_keyed_messages_df(spark, *bodies):
    return responses.keyed_messages(responses.parse_envelopes(saved(spark, *bodies)))


def test_envelope_detection_follows_key_precedence(spark):
    counts_df = responses.publish_counts(
        saved(spark, *(body for body, _ in ENVELOPE_CASES))
    )
    assert [row[1:] for row in counts_df.orderBy("response_id").collect()] == [
        expected for _, expected in ENVELOPE_CASES
    ]


def test_payloads_round_trip_records_of_any_json_type(spark):
    records = [
        ONE,
        None,
        17,
        "17",
        '{"a": 1}',
        True,
        [1, "x"],
        {"n": 2**70, "s": " \n\U0001f525"},
    ]
    for body in (records, json.dumps({"records": records}, indent=2)):
        payloads = values(
            make_keyed_messages_df(spark, body).orderBy("record_index"), "payload"
        )
        assert list(map(json.loads, payloads)) == records


def test_preserves_numeric_precision(spark):
    numbers = "9007199254740993.0, 0.12345678901234567890123, -1e999, 1e-999, 12345678901234567890"
    body = (
        f'[{numbers}, {{"n": [{numbers}], "text": "{numbers}\\" 1e5", "time": 1e999}}]'
    )
    messages = make_keyed_messages_df(spark, body).orderBy("record_index").collect()
    payloads = [json.loads(row.payload, parse_float=Decimal) for row in messages]
    assert payloads == json.loads(body, parse_float=Decimal)
    assert messages[-1].message_key == "1e999"


def test_preserves_quotes_and_whitespace_at_any_nesting_depth(spark):
    texts = ["", " ", '" ', ' "" x "', "\\", '\\" ', "[1]", "null"]
    records = [*texts, {text: texts for text in texts}]
    body = json.dumps(records).replace('x \\"', "x \\" + "u0022")
    payloads = values(
        make_keyed_messages_df(spark, body).orderBy("record_index"), "payload"
    )
    assert list(map(json.loads, payloads)) == records


def test_duplicate_json_key_uses_last_value(spark):
    messages_df = make_keyed_messages_df(
        spark, '{"data": [{"a": 1}, 2], "data": [{"b": 3}]}'
    )
    assert values(messages_df, "payload") == ['{"b":3}']


def test_message_key_uses_timestamp_with_fallback_to_time(spark):
    cases = [
        ({"timestamp": 1741647600000, "time": "t"}, "1741647600000"),
        ({"time": "t"}, "t"),
        ({"timestamp": "", "time": "t"}, None),
        ({"timestamp": None, "time": "t"}, None),
        ({"timestamp": 0}, "0"),
        (ONE, None),
        (17, None),
    ]
    messages_df = make_keyed_messages_df(
        spark, [record for record, _ in cases]
    ).orderBy("record_index")
    assert values(messages_df, "message_key") == [key for _, key in cases]


def test_publishes_documents_from_folder(spark, tmp_path):
    (tmp_path / "saved" / "march").mkdir(parents=True)
    (tmp_path / "saved" / "a.json").write_text(
        json.dumps({"data": [ONE, TWO]}, indent=2)
    )
    (tmp_path / "saved" / "march" / "b 100%.json").write_text(json.dumps(ONE))
    (tmp_path / "saved" / "c.json").write_text("<html>Bad gateway</html>")
    (tmp_path / "saved" / "failed fetch é.json").touch()
    topic = topics.open_topic(spark, str(tmp_path / "topic"))

    report = publish_responses(
        documents.read_responses(spark, tmp_path / "saved"), topic
    )

    assert report == PublishReport(
        4, unreadable_responses=2, records_found=3, messages_sent=3
    )
    assert len(set(values(topic.read(), "message_id"))) == 3
    assert sorted(
        values(responses.describe_messages(topic.read()), "series_items")
    ) == [1, 1, 2]


def test_record_exceeding_kafka_size_limit_is_quarantined(spark, folder, monkeypatch):
    published_rows = []
    monkeypatch.setattr(
        topics.KafkaTopic, "publish", lambda _, df: published_rows.extend(df.collect())
    )
    oversized_record = make_record(*map(item, range(15_000)))
    topic = topics.open_topic(spark, "kafka://a.example:9092/hours")

    report = publish_responses(
        saved(spark, [ONE, oversized_record, TWO]), topic, folder
    )

    assert report == PublishReport(
        1, 0, records_found=3, messages_sent=2, records_set_aside=1
    )
    assert [row.record_index for row in published_rows] == [0, 2]
    unsent_row = collect_single_row(folder.read(layouts.UNSENT_RECORDS))
    assert (unsent_row.reason, json.loads(unsent_row.payload)) == (
        "too_large",
        oversized_record,
    )


def test_every_record_is_either_sent_or_quarantined(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    records = values(
        run_query(spark, data_dir, "keyed_messages"), "response_id", "payload"
    )
    size_limit = sorted(len(payload.encode()) for _, payload in records)[
        len(records) // 2
    ]
    outcomes = run_query(
        spark, data_dir, "publish_outcomes", max_payload_bytes=size_limit
    ).collect()
    assert sorted((row.response_id, row.payload) for row in outcomes) == sorted(records)
    assert {
        (row.status, len(row.payload.encode()) > size_limit) for row in outcomes
    } == {("sent", False), ("too_large", True)}


def test_kafka_address_and_options(spark):
    topic = topics.open_topic(
        spark, "kafka://a.example:9092,b.example:9092/hours", {"kafka.acks": "1"}
    )
    assert (
        topic.producer_options()["kafka.bootstrap.servers"]
        == "a.example:9092,b.example:9092"
    )
    assert topic.producer_options()["kafka.acks"] == "1"
    assert topic.consumer_options().items() >= {
        ("subscribe", "hours"),
        ("startingOffsets", "earliest"),
    }
    with pytest.raises(ValueError, match="Expected kafka://"):
        topics.open_topic(spark, "kafka://a.example:9092")


def test_messages_round_trip_through_kafka_connector_schema(spark):
    kafka_df = topics.to_kafka_records(
        make_keyed_messages_df(spark, [{"time": "é"}])
    ).withColumns(
        {
            "partition": lit(3),
            "offset": lit(2).cast("long"),
            "timestamp": timestamp_seconds(lit(60)),
        }
    )
    received = collect_single_row(topics.from_kafka_records(kafka_df))
    assert received == (
        2 * 2**16 + 3,
        datetime(1970, 1, 1, 0, 1),
        "é",
        '{"time":"é"}',
        0,
        0,
    )

    no_headers_df = kafka_df.withColumn("headers", F.slice("headers", 1, 0))
    assert (
        collect_single_row(topics.from_kafka_records(no_headers_df)).response_id is None
    )
