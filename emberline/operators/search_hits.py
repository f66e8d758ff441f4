"""Parse exported log search result pages into log rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit, posexplode_outer, when

from emberline.functions.binding import let, pushdown_barrier
from emberline.functions.json_values import (
    as_text,
    array_elements,
    lossless_cast_sql,
    get_field,
    get_fields,
    parse_document,
    unwrap_sql,
)
from emberline.functions.times import from_iso_text
from emberline.schema import ANY_LOG, Columns

UNREADABLE_EXPORT = "unreadable_export"


def read_hits(exports: DataFrame, columns: Columns = ANY_LOG) -> DataFrame:
    """Return one row per hit with the given log columns and a rejection `reason`, if any.

    Values come from `_source.scripted_metric`, falling back to the first element of the matching
    array in `fields` when missing or null. Values that don't fit the column type become null.
    The reason is the first that applies of `missing_fields`, `invalid_timestamp` and `null_id`.
    An export without a parseable hits array yields one row with `hit_index` -1 and the reason
    `unreadable_export`.
    """
    field_types = {name: dtype for name, dtype in columns.items() if name != "id"}
    hit = col("hit")
    hits = (
        exports.select(
            "*",
            pushdown_barrier(hits=array_elements(parse_document("body"), "hits.hits")),
        )
        .where("hits IS NULL OR array_size(hits) > 0")
        .select(
            "export_id", "log_kind", posexplode_outer("hits").alias("hit_index", "hit")
        )
        .withColumns(
            {
                "id": let(get_field(hit, "_id"), as_text),
                "scripted": get_fields(
                    get_field(hit, "_source.scripted_metric"), field_types
                ),
                "fields": get_fields(get_field(hit, "fields"), field_types),
            }
        )
    )
    reason = (
        when(col("hit_index").isNull(), UNREADABLE_EXPORT)
        .when(col("scripted").isNull() & col("fields").isNull(), "missing_fields")
        .when(col("record_time").isNull(), "invalid_timestamp")
        .when(col("id").isNull(), "null_id")
    )
    return (
        hits.select(
            "*",
            pushdown_barrier(
                **{name: _extract_hit_field(name) for name in field_types}
            ),
        )
        .withColumns(
            {name: _cast_hit_field(name, dtype) for name, dtype in field_types.items()}
        )
        .select(
            "export_id",
            coalesce("hit_index", lit(-1)).alias("hit_index"),
            "log_kind",
            *columns,
            reason.alias("reason"),
        )
    )


def _extract_hit_field(name: str) -> Column:
    return coalesce(f"scripted.{name}", get(array_elements(col(f"fields.{name}")), 0))


def _cast_hit_field(name: str, dtype: str) -> Column:
    if dtype == "timestamp_ntz":
        return from_iso_text(expr(unwrap_sql(name, "string")))
    return expr(lossless_cast_sql(unwrap_sql(name, dtype), dtype))
