"""Error log reports, standalone and joined with the hourly metrics.

An error code is the exact `error_codes` string, never trimmed or split. Rows without a code are
excluded from per-code aggregates, and a null `error_count` is treated as 0.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    row_number,
    struct,
    try_divide,
    when,
)

from emberline.functions.measures import zero_if_null, total
from emberline.functions.times import to_epoch_hour, hour_start, timestamp_literal
from emberline.operators import degradation, outliers
from emberline.operators.grouping import SERVICE_COLUMN
from emberline.operators.periods import ComparisonPeriods
from emberline.operators.selection import (
    filter_by_value,
    filter_by_service,
    filter_trailing_window,
    resolve_window_end,
)
from emberline.operators.skew import join_summary

ERROR_CODE_COLUMN = "error_code"


def filter_with_error_code(error_logs: DataFrame) -> DataFrame:
    """Keep rows with non-null `error_codes` and rename that column to `error_code`."""
    return error_logs.where("error_codes IS NOT NULL").withColumnRenamed(
        "error_codes", ERROR_CODE_COLUMN
    )


def top_errors(error_logs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top error codes by total errors, with the number of services each affects."""
    return (
        filter_with_error_code(error_logs)
        .groupBy(ERROR_CODE_COLUMN)
        .agg(
            total("error_count").alias("total_errors"),
            count("*").alias("log_rows"),
            count_distinct(SERVICE_COLUMN).alias("affected_services"),
        )
        .orderBy(desc("total_errors"), ERROR_CODE_COLUMN)
        .limit(limit)
    )


def error_code_distribution(
    error_logs: DataFrame,
    service_name: str | None = None,
    time_window_minutes: int = 30,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each code's error count and percentage of the total over a trailing window."""
    window_df = filter_trailing_window(
        error_logs, timedelta(minutes=time_window_minutes), as_of, "record_time"
    )
    counts_df = (
        filter_with_error_code(filter_by_value(window_df, SERVICE_COLUMN, service_name))
        .groupBy(ERROR_CODE_COLUMN)
        .agg(total("error_count").alias("total_errors"))
    )
    grand_total = counts_df.agg(F.sum("total_errors")).scalar()
    return counts_df.withColumn(
        "share_percent", zero_if_null(try_divide("total_errors", grand_total) * 100)
    )


def error_details_by_code(
    error_logs: DataFrame, error_code: str | None = None, limit: int = 5
) -> DataFrame:
    """Return the latest full log entries for each error code, ranked by `recency` starting at 1.

    Spark applies a row number limit within each task before the shuffle (for limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so a skewed code shuffles only `limit` rows
    per task.
    """
    recency_window = Window.partitionBy(ERROR_CODE_COLUMN).orderBy(
        desc("record_time"), "id", "error_count", SERVICE_COLUMN, "error_details"
    )
    return (
        filter_by_value(
            filter_with_error_code(error_logs), ERROR_CODE_COLUMN, error_code
        )
        .withColumn("recency", row_number().over(recency_window))
        .where(col("recency") <= limit)
        .select(
            ERROR_CODE_COLUMN,
            "recency",
            "id",
            SERVICE_COLUMN,
            "record_time",
            "error_count",
            "error_details",
        )
    )


def degrading_error_codes(
    metrics: DataFrame,
    error_logs: DataFrame,
    time_window_days: int = degradation.WINDOW_DAYS,
    threshold_percent: float = degradation.THRESHOLD_PERCENT,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the error codes each degrading service logged this week, compared with the prior week.

    Hourly metrics are timestamped at the start of the hour while logs continue past it, so the
    recent period for logs has no upper bound unless `as_of` is set.
    """
    window_end = resolve_window_end(metrics, as_of)
    window_length = timedelta(days=time_window_days)
    degrading_df = degradation.detect_degradation(
        metrics, ComparisonPeriods(window_end, window_length), threshold_percent
    )

    periods = ComparisonPeriods(window_end, window_length, "record_time")
    logs_df = filter_with_error_code(error_logs).where(
        col("record_time") >= timestamp_literal(periods.start)
    )
    if as_of is not None:
        logs_df = periods.rows(logs_df)
    code_counts_df = logs_df.groupBy(SERVICE_COLUMN, ERROR_CODE_COLUMN).agg(
        *periods.presence(),
        total(periods.recent("error_count")).alias("recent_errors"),
        total(periods.baseline("error_count")).alias("baseline_errors"),
    )
    service_summary_df = (
        logs_df.where(periods.is_recent)
        .groupBy(SERVICE_COLUMN)
        .agg(total("error_count").alias("service_errors"))
        .join(degrading_df.select(SERVICE_COLUMN, "max_change_percent"), SERVICE_COLUMN)
    )
    return join_summary(
        code_counts_df.where("in_recent"), service_summary_df, [SERVICE_COLUMN]
    ).select(
        SERVICE_COLUMN,
        ERROR_CODE_COLUMN,
        "max_change_percent",
        "recent_errors",
        "baseline_errors",
        zero_if_null(try_divide("recent_errors", "service_errors") * 100).alias(
            "share_percent"
        ),
    )


def anomaly_error_context(
    metrics: DataFrame,
    error_logs: DataFrame,
    service_name: str | None = None,
    threshold_std: float = outliers.THRESHOLD_STD,
) -> DataFrame:
    """Enrich each service's hourly error rate spikes with error log counts and the top error code.

    Both sides are pre-aggregated to one row per service and hour, which turns the range join into
    an equi-join with no skewed keys.
    """
    spikes_df = outliers.error_spikes(
        filter_by_service(metrics, service_name), threshold_std
    )
    code_sort_key = when(
        col(ERROR_CODE_COLUMN).isNotNull(), struct(-col("errors"), ERROR_CODE_COLUMN)
    )
    hourly_errors_df = (
        filter_by_value(error_logs, SERVICE_COLUMN, service_name)
        .groupBy(
            SERVICE_COLUMN,
            to_epoch_hour("record_time").alias("hour"),
            col("error_codes").alias(ERROR_CODE_COLUMN),
        )
        .agg(count("*").alias("log_rows"), total("error_count").alias("errors"))
        .groupBy(SERVICE_COLUMN, "hour")
        .agg(
            F.sum("log_rows").alias("log_rows"),
            F.sum("errors").alias("logged_errors"),
            F.min(code_sort_key)[ERROR_CODE_COLUMN].alias("top_error_code"),
        )
    )
    return spikes_df.join(hourly_errors_df, [SERVICE_COLUMN, "hour"], "left").select(
        SERVICE_COLUMN,
        hour_start(col("hour")).alias("hour_start"),
        "peak_error_rate",
        "peak_zscore",
        zero_if_null("log_rows").alias("log_rows"),
        zero_if_null("logged_errors").alias("logged_errors"),
        "top_error_code",
    )
