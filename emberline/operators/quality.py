"""Data quality checks to run on the stored tables after a load."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    when,
)

from emberline.functions import labels, measures
from emberline.functions.times import utc_date
from emberline.operators.grouping import (
    SERVICE_COLUMN,
    group_by_service,
    rank_services,
    service_column,
)
from emberline.operators.selection import rename_to_metric_columns
from emberline.schema import UNHEALTHY

# Columns required by the reports. Only the percentiles are nullable.
REQUIRED_FIELDS = (
    "transaction_name",
    "timestamp",
    "avg_response_time",
    "error_rate",
    "success_rate",
    "total_count",
    "error_count",
    "success_count",
    "short_target_slo",
    "response_slo",
    "percentile_50",
    "percentile_95",
    "percentile_99",
    "eb_consumed_percent",
    "eb_health",
    "aspirational_slo",
    "timeliness_health",
)

# Tables by name. A missing table maps to `None` and is reported with null counts.
Tables = Mapping[str, DataFrame | None]


def null_audit(tables: Tables) -> DataFrame:
    """Count total rows, nulls in critical fields and zero-request rows for each table."""
    return _for_each_table(
        tables,
        lambda df: df.selectExpr(
            "count(*) AS total_rows",
            "count_if(error_rate IS NULL) AS null_error_rate",
            "count_if(avg_response_time IS NULL) AS null_response_time",
            "count_if(short_target_slo IS NULL) AS null_slo_target",
            "count_if(total_count = 0) AS zero_requests",
        ),
    )


def record_counts(tables: Tables) -> DataFrame:
    """Count total rows and rows with a null or empty service name for each table."""
    return _for_each_table(
        tables,
        lambda df: df.selectExpr(
            "count(*) AS total_rows",
            "count_if(coalesce(transaction_name, '') = '') AS unnamed_rows",
        ),
    )


def required_fields(tables: Tables) -> DataFrame:
    """Check required fields per table: `fail` if missing, `warning` on unexpected nulls, or `pass`."""

    def count_nulls(df: DataFrame) -> DataFrame:
        existing_columns = set(df.columns)
        map_entries = (
            f"'{name}', "
            + (
                f"count_if({name} IS NULL)"
                if name in existing_columns
                else "bigint(NULL)"
            )
            for name in REQUIRED_FIELDS
        )
        null_counts = df.agg(expr(f"map({', '.join(map_entries)})").alias("nulls"))
        return null_counts.select(explode("nulls").alias("field_name", "null_rows"))

    null_count = col("null_rows")
    status = (
        when(null_count.isNull(), "fail")
        .when(
            (null_count > 0) & ~col("field_name").startswith("percentile_"), "warning"
        )
        .otherwise("pass")
    )
    return _for_each_table(_fill_missing_tables(tables), count_nulls).select(
        "table_name",
        "field_name",
        null_count.isNotNull().alias("is_present"),
        null_count,
        status.alias("status"),
    )


def time_coverage(metrics: DataFrame) -> DataFrame:
    """Return the time range and exact distinct counts of dates and services."""
    return metrics.agg(
        F.min("timestamp").alias("min_time"),
        F.max("timestamp").alias("max_time"),
        count_distinct(utc_date()).alias("unique_days"),
        count_distinct("transaction_name").alias("unique_services"),
    )


def error_hours_burn_rate(metrics: DataFrame) -> DataFrame:
    """Compute each service's burn rate over hours with errors; null indicates a missing target."""
    return group_by_service(metrics.where("error_rate > 0")).agg(
        avg("error_rate").alias("avg_error_rate"),
        F.max("short_target_slo").alias("slo_target"),
        measures.mean_burn_rate().alias("calculated_burn_rate"),
    )


def records_per_service(metrics: DataFrame, limit: int | None = 20) -> DataFrame:
    """Rank services by stored row count."""
    counts = group_by_service(metrics).agg(count("*").alias("record_count"))
    return rank_services(counts, "record_count", limit)


def sample_rows(metrics: DataFrame, limit: int = 3) -> DataFrame:
    """Return the latest `limit` rows, breaking ties deterministically."""
    rows = metrics.select(
        service_column(),
        "application_id",
        "transaction_id",
        col("timestamp").alias("record_time"),
        "total_count",
    )
    return rows.orderBy(
        desc("record_time"),
        desc("total_count"),
        SERVICE_COLUMN,
        "application_id",
        "transaction_id",
    ).limit(limit)


def load_health_counts(metrics: DataFrame) -> DataFrame:
    """Count total rows, rows with an unhealthy error budget and rows with a high burn rate."""
    return metrics.agg(*health_counts(measures.burn_rate_percent()))


def health_counts(burn_rate: Column) -> list[Column]:
    """Build the aggregates for `load_health_counts` from a per-row burn rate expression."""
    return [
        count("*").alias("total_rows"),
        count_if(col("eb_health") == UNHEALTHY).alias("unhealthy_rows"),
        count_if(burn_rate > labels.HIGH_BURN_THRESHOLD).alias("high_burn_rows"),
    ]


def _fill_missing_tables(tables: Tables) -> dict[str, DataFrame]:
    """Replace each missing table with a placeholder DataFrame of one row and no columns."""
    spark = next(df.sparkSession for df in tables.values() if df is not None)
    placeholder = spark.range(1).drop("id")
    return {name: placeholder if df is None else df for name, df in tables.items()}


def _for_each_table(
    tables: Tables, check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    results = []
    for name, df in _fill_missing_tables(tables).items():
        check_result = (
            df if tables[name] is None else check(rename_to_metric_columns(df))
        )
        results.append(check_result.select(lit(name).alias("table_name"), "*"))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)
