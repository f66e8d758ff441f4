"""Parse pages from the legacy daily API, the only source of SLO approval status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, posexplode_outer, struct

from emberline.functions.binding import pushdown_barrier
from emberline.functions.json_values import (
    array_elements,
    lossless_cast_sql,
    get_fields,
    parse_document,
    unwrap_sql,
)
from emberline.functions.times import from_epoch_millis, utc_date
from emberline.operators.grouping import SERIES_COLUMNS
from emberline.schema import (
    DAILY_FIELDS,
    DAILY_PERCENTILE_FIELDS,
    PERCENTILES_JSON_KEY,
    Field,
)

APPROVED = "APPROVED"

# A record is loaded only if all of these columns are non-null.
REQUIRED_COLUMNS = (
    "record_key",
    "service_name",
    "total_count",
    "error_rate",
    "burn_rate",
)


def read_daily_records(pages: DataFrame) -> DataFrame:
    """Parse pages into one row per record, with all known fields and a rejection `reason`, if any.

    Missing or mistyped values become null, and the reason names the first null required column. A
    page that is not a JSON array yields one row with `record_index` -1 and reason `unreadable_page`.
    """
    missing_cases_sql = " ".join(
        f"WHEN {name} IS NULL THEN 'missing_{name}'" for name in REQUIRED_COLUMNS
    )
    record_fields = get_fields(
        col("record"),
        [*(field.json_key for field in DAILY_FIELDS), PERCENTILES_JSON_KEY],
    )
    percentile_fields = get_fields(
        col(f"item.{PERCENTILES_JSON_KEY}"),
        [field.json_key for field in DAILY_PERCENTILE_FIELDS],
    )
    return (
        pages.select(
            "*", pushdown_barrier(records=array_elements(parse_document("body")))
        )
        .where("records IS NULL OR array_size(records) > 0")
        .select("*", posexplode_outer("records").alias("record_index", "record"))
        .select("*", pushdown_barrier(item=record_fields))
        .select("*", pushdown_barrier(percentiles=percentile_fields))
        .selectExpr(
            "page_id",
            "coalesce(record_index, -1) AS record_index",
            "application_id",
            "fetched_at",
            *(_field_sql(field, "item") for field in DAILY_FIELDS),
            *(_field_sql(field, "percentiles") for field in DAILY_PERCENTILE_FIELDS),
        )
        .withColumns(
            {
                "record_time": from_epoch_millis(col("timestamp_str")),
                "reason": expr(
                    f"CASE WHEN record_index < 0 THEN 'unreadable_page' {missing_cases_sql} END"
                ),
            }
        )
    )


def slo_approval_backlog(pages: DataFrame) -> DataFrame:
    """Return series whose latest daily record is unapproved, with their count of unapproved days."""
    valid_df = read_daily_records(pages).dropna(
        subset=["service_name", "eb_slo_status", "record_time"]
    )
    record = struct(
        "record_time",
        "fetched_at",
        "page_id",
        "record_index",
        "eb_slo_status",
        "burn_rate",
    )
    return (
        valid_df.groupBy(*SERIES_COLUMNS, utc_date("record_time").alias("date"))
        .agg(
            F.max(record).alias("newest"),
            bool_or(col("eb_slo_status") != APPROVED).alias("unapproved"),
        )
        .groupBy(*SERIES_COLUMNS)
        .agg(
            F.max("newest").alias("newest"),
            count_if("unapproved").alias("unapproved_days"),
        )
        .where(col("newest.eb_slo_status") != APPROVED)
        .select(
            *SERIES_COLUMNS,
            "newest.eb_slo_status",
            "newest.record_time",
            "newest.burn_rate",
            "unapproved_days",
        )
    )


def _field_sql(field: Field, parent_column: str) -> str:
    value_sql = unwrap_sql(f"{parent_column}.`{field.json_key}`", field.kind)
    return f"{lossless_cast_sql(value_sql, field.kind)} AS `{field.column}`"
