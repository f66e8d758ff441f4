"""Test that valid documents are not dropped for size or duplicate keys. All data is synthetic."""

import json

import pytest
from pyspark.sql.functions import array_join, array_repeat, concat, lit

from emberline import schema
from emberline.operators import messages, responses
from emberline.operators.daily_records import read_daily_records
from emberline.operators.search_hits import read_hits
from tests.builders import (
    make_df,
    item,
    message,
    collect_single_row,
    make_record,
    values,
)

NUM_ELEMENTS = 130
RECORD = make_record(item(), name="a")
DAILY_ITEM = item(key="k", transactionName="a", totalCount=9, errorRate=1, burnRate=1)
HIT = {"_id": "a", "fields": {"record_time": ["2025-03-09T02:30:00"]}}
DUPLICATE_KEYS_JSON = '"extra": {"k": 1, "k": 2}, "extra": 3'


def published(rows):
    messages_df = responses.keyed_messages(responses.parse_envelopes(rows))
    return values(responses.describe_messages(messages_df), "transaction_name")


def loaded_days(rows):
    return values(read_daily_records(rows).where("reason IS NULL"), "service_name")


def loaded_hits(rows):
    return values(read_hits(rows).where("reason IS NULL"), "id")


PARAMETRIZE_FEEDS = pytest.mark.parametrize(
    ("columns", "envelope", "element", "read"),
    [
        (schema.RESPONSES, '{"data": [@]}', RECORD, published),
        (schema.DAILY_PAGES, "[@]", DAILY_ITEM, loaded_days),
        (schema.SEARCH_EXPORTS, '{"hits": {"hits": [@]}}', HIT, loaded_hits),
    ],
    ids=["response", "page", "export"],
)


@PARAMETRIZE_FEEDS
def test_parses_all_elements_of_document_over_128_mib(
    spark, columns, envelope, element, read
):
    prefix, suffix = map(lit, envelope.split("@"))
    element_df = make_df(
        spark, [{"body": json.dumps({**element, "padding": "x" * 1024**2})}], columns
    )
    elements = array_join(array_repeat("body", NUM_ELEMENTS), ",")
    document_df = element_df.repartition(1).withColumn(
        "body", concat(prefix, elements, suffix)
    )
    assert read(document_df) == ["a"] * NUM_ELEMENTS


@PARAMETRIZE_FEEDS
def test_parses_duplicate_keys_with_default_session_config(
    spark, columns, envelope, element, read
):
    body = envelope.replace("@", f"{json.dumps(element)[:-1]}, {DUPLICATE_KEYS_JSON}}}")
    assert read(make_df(spark.newSession(), [{"body": body}], columns)) == ["a"]


@pytest.mark.parametrize(
    ("payload", "reason"),
    [
        (f"{{{DUPLICATE_KEYS_JSON}}}", None),
        (f'{{"transactionName": {{{DUPLICATE_KEYS_JSON}}}}}', "bad_value"),
        ('{},{"endOfDocument":true}] junk', "not_json"),
    ],
)
def test_validates_messages_with_default_session_config(spark, payload, reason):
    messages_df = make_df(spark.newSession(), [message(1, payload)], schema.MESSAGES)
    assert collect_single_row(messages.decode_messages(messages_df)).reason == reason
