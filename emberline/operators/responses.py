"""Convert saved hourly-series API responses into topic messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    when,
)

from emberline.functions.binding import let, pushdown_barrier
from emberline.functions.json_values import (
    as_json,
    as_text,
    array_elements,
    is_array,
    object_keys,
    get_field,
    parse_document,
    unwrap_sql,
)
from emberline.functions.measures import zero_if_null
from emberline.schema import NAME_JSON_KEY, SERIES_JSON_KEY

# Keys that may contain a response's records, in order of precedence.
ENVELOPE_KEYS = ("data", "records", "series")

UNREADABLE = "unreadable"


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """Parse each response and add its `envelope` type and its `records`, if any.

    The envelope is `unreadable`, a top-level `array`, one of `ENVELOPE_KEYS`, a `single` object
    that is itself the record, or `empty`. If the first matching key does not contain an array,
    no records are extracted, even if a later key contains one.
    """
    document = col("document")

    def classify_envelope(keys: Column) -> Column:
        envelope = when(document.isNull(), UNREADABLE).when(is_array(document), "array")
        for key in ENVELOPE_KEYS:
            envelope = envelope.when(array_contains(keys, key), key)
        return envelope.when(array_size(keys) > 0, "single").otherwise("empty")

    records = _select_by_envelope(
        array=array_elements(document),
        single=array(document),
        **{key: array_elements(document, key) for key in ENVELOPE_KEYS},
    )
    return (
        responses.select("*", pushdown_barrier(document=parse_document("body")))
        .withColumn("envelope", let(object_keys(document), classify_envelope))
        .select("*", pushdown_barrier(records=records))
        .drop("document")
    )


def publish_counts(responses: DataFrame) -> DataFrame:
    """Return each response's envelope and counts, to detect empty fetches and unknown formats."""
    item_count = aggregate(
        "records",
        lit(0).cast("long"),
        lambda acc, record: acc + zero_if_null(_count_series_items(record)),
    )
    return parse_envelopes(responses).select(
        "response_id",
        "envelope",
        zero_if_null(array_size("records")).cast("long").alias("records_found"),
        zero_if_null(item_count).alias("series_items"),
    )


def explode_records(parsed_responses: DataFrame) -> DataFrame:
    """Return one row per record, with the parsed `record` and its JSON `payload`."""
    records = posexplode("records").alias("record_index", "record")
    exploded_df = parsed_responses.select("response_id", "envelope", records)
    return exploded_df.withColumn("payload", as_json(col("record")))


def keyed_messages(parsed_responses: DataFrame) -> DataFrame:
    """Build one message per record, with a `message_key` and `payload`.

    The key is the record's `timestamp`, or `time` if that field is absent. Empty keys become null.
    """
    record = col("record")

    def select_key_field(field_names: Column) -> Column:
        timestamp_key = when(
            array_contains(field_names, "timestamp"), get_field(record, "timestamp")
        )
        return timestamp_key.when(
            array_contains(field_names, "time"), get_field(record, "time")
        )

    key = let(
        let(object_keys(record), select_key_field),
        lambda value: when(value != " ", as_text(value)),
    )
    return explode_records(parsed_responses).select(
        "response_id", "record_index", key.alias("message_key"), "payload"
    )


def describe_messages(messages: DataFrame) -> DataFrame:
    """Add each payload's `transaction_name` and `series_items` count, or null if unavailable."""
    records = messages.select("*", pushdown_barrier(record=parse_document("payload")))
    return records.withColumn("name", get_field(col("record"), NAME_JSON_KEY)).select(
        *messages.columns,
        expr(unwrap_sql("name", "string")).alias("transaction_name"),
        _count_series_items(col("record")).alias("series_items"),
    )


def _select_by_envelope(**choices: Column) -> Column:
    envelope = col("envelope")
    return coalesce(
        *(when(envelope == name, choice) for name, choice in choices.items())
    )


def _count_series_items(record: Column) -> Column:
    return array_size(array_elements(record, SERIES_JSON_KEY))
