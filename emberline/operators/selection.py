"""Prepare report input: filter by service and time range, and apply the SLO target mode."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from emberline.functions.times import EPOCH, as_utc, timestamp_literal
from emberline.schema import LAST_PARTITION, LOG_COLUMN_NAMES, MONTH_COLUMN

TARGET_MODES = ("ceiling", "availability")


def filter_by_value(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Return rows where `column` equals `value`, or all rows if `value` is `None`."""
    return df if value is None else df.where(col(column) == value)


def filter_by_service(metrics: DataFrame, service_name: str | None) -> DataFrame:
    """Return rows for the given service, or all rows if `service_name` is `None`."""
    return filter_by_value(metrics, "transaction_name", service_name)


def resolve_window_end(
    df: DataFrame, as_of: datetime | None, column: str = "timestamp"
) -> datetime:
    """Return the end of a trailing window: `as_of` if given, else the table's latest timestamp.

    The latest timestamp is collected to the driver because Spark needs literal bounds to prune
    partitions and row groups in the subsequent scan. This costs a single-column scan, limited
    to the latest month partition for a stored table.
    """
    if as_of is not None:
        return as_utc(as_of)
    latest = None
    if MONTH_COLUMN in df.columns and (
        month := df.schema[MONTH_COLUMN].metadata.get(LAST_PARTITION)
    ):
        latest = df.where(col(MONTH_COLUMN) >= int(month)).agg(F.max(column)).first()[0]
    return latest or df.agg(F.max(column)).first()[0] or EPOCH


def between(
    df: DataFrame, start: datetime, end: datetime, column: str = "timestamp"
) -> DataFrame:
    """Return rows from `start` to `end` inclusive, pruning a stored table's month partitions."""
    start, end = as_utc(start), as_utc(end)
    if MONTH_COLUMN in df.columns:
        start_month, end_month = (
            bound.year * 100 + bound.month for bound in (start, end)
        )
        df = df.where(col(MONTH_COLUMN).between(start_month, end_month))
    return df.where(
        col(column).between(timestamp_literal(start), timestamp_literal(end))
    )


def filter_undated(metrics: DataFrame) -> DataFrame:
    """Return rows whose timestamp could not be parsed."""
    return between(metrics, EPOCH, EPOCH)


def filter_trailing_window(
    df: DataFrame,
    duration: timedelta,
    as_of: datetime | None,
    column: str = "timestamp",
) -> DataFrame:
    """Return rows in the window of `duration` ending at `resolve_window_end`, bounds inclusive."""
    end = resolve_window_end(df, as_of, column)
    return between(df, end - duration, end, column)


def apply_target_mode(metrics: DataFrame, target_mode: str) -> DataFrame:
    """Convert `short_target_slo` to the allowed error rate used by the reports.

    `ceiling` leaves it unchanged, so a target of 98 allows 98% errors. `availability` converts it
    to 100 - 98 = 2% allowed errors. A target of 0 means "not set" and stays 0 in both modes.
    """
    if target_mode not in TARGET_MODES:
        raise ValueError(
            f"target_mode must be one of {TARGET_MODES}, not {target_mode!r}"
        )
    if target_mode == "ceiling":
        return metrics
    target = col("short_target_slo")
    return metrics.withColumn(
        "short_target_slo", when(target == 0, 0.0).otherwise(100 - target)
    )


def rename_to_metric_columns(df: DataFrame) -> DataFrame:
    """Rename log or daily columns to match the hourly table schema that reports expect."""
    existing_columns = set(df.columns)
    return df.withColumnsRenamed(
        {
            old: new
            for new, old in LOG_COLUMN_NAMES.items()
            if new not in existing_columns
        }
    )
