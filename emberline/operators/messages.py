"""Parse, validate and flatten topic messages into hourly rows.

Each message contains one service's name and a series with one item per hour. The transformations
are stateless, so batch and streaming ingestion share them.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    forall,
    from_json,
    map_filter,
    map_keys,
    posexplode,
    when,
)

from emberline.functions import json_values
from emberline.functions.binding import let, pushdown_barrier
from emberline.functions.json_values import (
    END_KEY,
    STRICT_JSON_OPTIONS,
    lossless_cast_sql,
    matches_type_sql,
    marked_ddl,
    get_read_type,
)
from emberline.functions.measures import zero_if_null, total
from emberline.functions.times import (
    EPOCH,
    from_epoch_millis,
    timestamp_literal,
    utc_now,
)
from emberline.schema import (
    ITEM_FIELDS,
    ITEM_KEYS,
    METRICS,
    NAME_JSON_KEY,
    PERCENTILE_FIELDS,
    PERCENTILES_JSON_KEY,
    SERIES_JSON_KEY,
    Field,
    struct_ddl,
)
from emberline.sources.scratch import checkpoint_rows

# Deduplication order: among items for the same hour, the greatest by these columns is the latest.
PRECEDENCE_COLUMNS = {
    "published_at": "timestamp_ntz",
    "message_id": "bigint",
    "item_index": "int",
}

_CORRUPT_RECORD_COLUMN = "mistyped"
_DEFAULTS = {
    "string": "''",
    "boolean": "false",
    "double": "0D",
    "int": "0",
    "bigint": "0L",
}

# Spark coerces any JSON value to a string. Fields read as strings are therefore parsed a second
# time from the marked payload, which preserves their original JSON type.
_COERCED_FIELDS = tuple(
    field for field in ITEM_FIELDS if get_read_type(field.kind) == "string"
)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message into its `transaction_name` and `series`, or a rejection `reason`.

    The reason is the first that applies of `not_json`, `not_object`, `bad_series` (not an array of
    objects) and `bad_value` (a known key's value doesn't fit its column type). One invalid item
    rejects the whole message. Missing, null and unknown keys are allowed. Only rejected messages
    retain their `payload`.
    """
    reason = when(~expr(_well_formed_sql()), _reject_reason(col("payload")))
    validated = _parse_payloads(messages).withColumn("reason", reason)
    return validated.selectExpr(
        "message_id",
        "published_at",
        "reason",
        "if(reason IS NULL, NULL, payload) AS payload",
        f"coalesce(values.{NAME_JSON_KEY}, '') AS transaction_name",
        f"values.{SERIES_JSON_KEY} AS series",
    )


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return malformed messages with their rejection reason and raw payload."""
    return decoded.where("reason IS NOT NULL").select(
        "message_id", "published_at", "reason", "payload"
    )


def flatten_series(
    decoded: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Explode valid messages into one row per item, with `PRECEDENCE_COLUMNS` and table columns.

    Missing or null values default to 0, '' or false. Items with an unparseable timestamp are kept
    and assigned epoch 0. `columns` selects a subset of the table's columns.
    """
    columns = columns or [name for name in METRICS if name != "ingestion_time"]
    column_exprs = {field.column: _field_sql(field, "item") for field in ITEM_FIELDS}
    for field in PERCENTILE_FIELDS:
        column_exprs[field.column] = _field_sql(field, f"item.{PERCENTILES_JSON_KEY}")
    return (
        decoded.where("reason IS NULL")
        .select("*", posexplode("series").alias("item_index", "item"))
        .withColumn("timestamp", _event_time(col("item")))
        .selectExpr(
            *PRECEDENCE_COLUMNS,
            *(f"{column_exprs.get(name, name)} AS `{name}`" for name in columns),
        )
    )


def with_load_time(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add an `ingestion_time` column truncated to seconds, defaulting to the current time."""
    ingestion_time = (load_time or utc_now()).replace(microsecond=0)
    return df.withColumn("ingestion_time", timestamp_literal(ingestion_time))


def ingest_counts(decoded: DataFrame) -> DataFrame:
    """Summarize a load in one row, with message counts by outcome and the resulting item counts."""
    is_well_formed = col("reason").isNull()
    epoch_zero_items = F.filter(
        "series", lambda item: _event_time(item) == timestamp_literal(EPOCH)
    )
    message_stats = decoded.select(
        is_well_formed.alias("well_formed"),
        (col("transaction_name") == "").alias("unnamed"),
        zero_if_null(array_size("series")).alias("items"),
        array_size(epoch_zero_items).alias("undated_items"),
    )
    is_loaded = expr("well_formed AND items > 0")
    return message_stats.agg(
        count("*").alias("messages_read"),
        count_if(~col("well_formed")).alias("malformed_messages"),
        count_if(expr("well_formed AND items = 0")).alias("empty_messages"),
        count_if(is_loaded).alias("loaded_messages"),
        total(when(is_loaded, col("items"))).alias("series_items"),
        total(when(is_loaded, col("undated_items"))).alias("epoch_zero_items"),
        total(when(is_loaded & col("unnamed"), col("items"))).alias("unnamed_items"),
    )


def message_field_audit(messages: DataFrame) -> DataFrame:
    """Count the items in which each known or observed key is populated, null or missing.

    These counts expose schema drift (renamed or dropped upstream fields) that defaults would hide.
    Nearly all items have the same keys, so they are aggregated by key list before the explode.
    """
    series = from_json("payload", f"{SERIES_JSON_KEY} array<map<string,string>>")[
        SERIES_JSON_KEY
    ]
    null_entries = map_filter("item", lambda _, value: value.isNull())
    key_list_counts = checkpoint_rows(
        _parse_payloads(messages)
        .where(_well_formed_sql())
        .select(explode(series).alias("item"))
        .groupBy(
            array_distinct(map_keys("item")).alias("keys"),
            map_keys(null_entries).alias("null_keys"),
        )
        .agg(count("*").alias("items"))
    )
    item_count = col("items")
    is_null = array_contains("null_keys", col("json_key"))
    observed_keys = (
        key_list_counts.select("*", explode("keys").alias("json_key"))
        .groupBy("json_key")
        .agg(
            F.sum(item_count).alias("present"),
            total(when(is_null, item_count)).alias("nulls"),
        )
    )
    known_keys = messages.sparkSession.sql(
        "SELECT explode(split(:keys, ',')) AS json_key, true AS is_known",
        args={"keys": ",".join(ITEM_KEYS)},
    )
    return known_keys.join(observed_keys, "json_key", "full").select(
        "json_key",
        col("is_known").isNotNull().alias("is_known"),
        zero_if_null(col("present") - col("nulls")).alias("filled_items"),
        zero_if_null("nulls").alias("null_items"),
        (key_list_counts.agg(total("items")).scalar() - zero_if_null("present")).alias(
            "missing_items"
        ),
    )


def _item_schema(fields: Sequence[Field]) -> str:
    """Build the DDL read schema for an item with the given fields and the latency percentiles."""
    percentiles_ddl = struct_ddl(
        {field.json_key: field.kind for field in PERCENTILE_FIELDS}
    )
    read_types = {field.json_key: get_read_type(field.kind) for field in fields}
    return struct_ddl({**read_types, PERCENTILES_JSON_KEY: percentiles_ddl})


def _parse_payloads(messages: DataFrame) -> DataFrame:
    """Parse each payload into typed `values`, plus `kinds` to type-check fields Spark coerces."""
    parse_options = {
        **STRICT_JSON_OPTIONS,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    marked_payload = json_values.mark_strings(json_values.with_end_marker("payload"))
    return messages.select(
        "*",
        pushdown_barrier(
            values=from_json("payload", _values_schema(), parse_options),
            kinds=from_json(marked_payload, _kinds_schema(), STRICT_JSON_OPTIONS),
        ),
    )


def _values_schema() -> str:
    series_ddl = f"array<{_item_schema(ITEM_FIELDS)}>"
    return struct_ddl(
        {
            NAME_JSON_KEY: "string",
            SERIES_JSON_KEY: series_ddl,
            _CORRUPT_RECORD_COLUMN: "string",
        }
    )


def _kinds_schema() -> str:
    item_ddl = marked_ddl({field.json_key: "string" for field in _COERCED_FIELDS})
    message_ddl = marked_ddl(
        {
            NAME_JSON_KEY: "string",
            SERIES_JSON_KEY: f"array<{item_ddl}>",
            END_KEY: "boolean",
        }
    )
    return f"array<{message_ddl}>"


def _well_formed_sql() -> str:
    def type_check_sql(value: str, data_type: str) -> str:
        return f"{matches_type_sql(value, data_type)} IS NOT FALSE"

    def forall_items_sql(series: str, *conditions: str) -> str:
        return f"forall({series}, item -> {' AND '.join(conditions)}) IS NOT FALSE"

    def get_field_paths(*data_types: str) -> list[str]:
        return [
            f"item.`{field.json_key}`"
            for field in ITEM_FIELDS
            if field.kind in data_types
        ]

    double_paths = get_field_paths("double")
    double_paths += [
        f"item.{PERCENTILES_JSON_KEY}.`{field.json_key}`" for field in PERCENTILE_FIELDS
    ]
    finite_check = f"greatest(0D, {', '.join(f'abs({path})' for path in double_paths)}) < double('inf')"
    integer_checks = (
        f"({path} IS NULL OR {lossless_cast_sql(path, data_type)} IS NOT NULL)"
        for data_type in ("int", "bigint")
        for path in get_field_paths(data_type)
    )
    conditions = (
        f"values.{_CORRUPT_RECORD_COLUMN} IS NULL",
        f"array_size(kinds) = 2 AND get(kinds, 1).` {END_KEY}`",
        type_check_sql(f"get(kinds, 0).` {NAME_JSON_KEY}`", "string"),
        forall_items_sql(
            f"values.{SERIES_JSON_KEY}",
            "item IS NOT NULL",
            finite_check,
            *integer_checks,
        ),
        forall_items_sql(
            f"get(kinds, 0).` {SERIES_JSON_KEY}`",
            *(
                type_check_sql(f"item.` {field.json_key}`", field.kind)
                for field in _COERCED_FIELDS
            ),
        ),
    )
    return f"({' AND '.join(conditions)}) IS TRUE"


def _reject_reason(payload: Column) -> Column:
    """Classify a payload known to be malformed. These are rare, so reparsing is acceptable."""

    def classify_error(message: Column) -> Column:
        series = json_values.get_field(message, SERIES_JSON_KEY)
        has_only_objects = forall(
            json_values.array_elements(series), json_values.is_object
        )
        return (
            when(message.isNull(), "not_json")
            .when(~json_values.is_object(message), "not_object")
            .when(series.isNull() | has_only_objects, "bad_value")
            .otherwise("bad_series")
        )

    return let(json_values.parse_document(payload), classify_error)


def _field_sql(field: Field, parent_path: str) -> str:
    default = "'0'" if field.column == "timestamp_str" else _DEFAULTS[field.kind]
    value = f"{parent_path}.`{field.json_key}`"
    if get_read_type(field.kind) != field.kind:
        value = lossless_cast_sql(value, field.kind)
    return f"coalesce({value}, {default})"


def _event_time(item: Column) -> Column:
    return coalesce(from_epoch_millis(item["timestampStr"]), timestamp_literal(EPOCH))
