"""Traffic reports by hour, hour of day and date, and error budget exhaustion forecasts."""

import calendar
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, hour, lit, try_divide, when

from emberline.functions.measures import (
    mean_burn_rate,
    zero_if_null,
    percent,
    safe_ratio,
    total,
)
from emberline.functions.times import timestamp_literal, has_timestamp, utc_date
from emberline.operators.grouping import (
    SERVICE_COLUMN,
    group_by_service,
    service_column,
)
from emberline.operators.selection import (
    between,
    filter_by_service,
    filter_trailing_window,
    resolve_window_end,
)
from emberline.operators.skew import sorted_evenly


def volume_series(
    metrics: DataFrame,
    service_name: str | None = None,
    time_window_days: int = 7,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return traffic, error and latency time series over a trailing window; gaps are not filled."""
    window_df = filter_trailing_window(metrics, timedelta(days=time_window_days), as_of)
    return (
        filter_by_service(window_df, service_name)
        .select(
            service_column(),
            "timestamp",
            col("total_count").try_cast("long").alias("total_requests"),
            col("error_count").try_cast("long").alias("errors"),
            "error_rate",
            col("avg_response_time").alias("response_time"),
        )
        .transform(sorted_evenly, [SERVICE_COLUMN, "timestamp"])
    )


def volume_summary(
    metrics: DataFrame,
    service_name: str | None = None,
    time_window_days: int = 7,
    as_of: datetime | None = None,
) -> DataFrame:
    """Aggregate each service's traffic and errors over a trailing window."""
    window_df = filter_trailing_window(metrics, timedelta(days=time_window_days), as_of)
    return group_by_service(filter_by_service(window_df, service_name)).agg(
        lit(time_window_days).alias("time_window_days"),
        total("total_count").alias("total_volume"),
        total("error_count").alias("total_errors"),
        avg("error_rate").alias("avg_error_rate"),
        avg("avg_response_time").alias("avg_response_time"),
    )


def hourly_patterns(metrics: DataFrame, service_name: str | None = None) -> DataFrame:
    """Aggregate each service's error rate, latency and traffic by UTC hour of day."""
    hour_of_day = hour("timestamp").alias("hour_of_day")
    return group_by_service(filter_by_service(metrics, service_name), hour_of_day).agg(
        avg("error_rate").alias("error_rate"),
        avg("avg_response_time").alias("response_time_avg"),
        total("total_count").alias("total_count"),
    )


def daily_metrics(metrics: DataFrame) -> DataFrame:
    """Roll up metrics by service and UTC date, weighting error rate and latency by requests."""
    requests = total("total_count")
    errors = total("error_count")
    return group_by_service(
        metrics.where(has_timestamp()), utc_date().alias("metric_date")
    ).agg(
        count("*").alias("hourly_rows"),
        requests.alias("total_requests"),
        errors.alias("total_errors"),
        percent(errors, requests).alias("error_rate"),
        safe_ratio(F.sum("sum_response_time"), requests).alias("response_time"),
        avg("percentile_95").alias("avg_p95"),
        avg("percentile_99").alias("avg_p99"),
        zero_if_null(mean_burn_rate()).alias("burn_rate"),
    )


def budget_exhaustion_forecast(
    metrics: DataFrame, service_name: str | None = None, as_of: datetime | None = None
) -> DataFrame:
    """Forecast the days until each service exhausts this month's error budget.

    Errors are assumed to continue at the rate of the last 24 hours. The target is treated as
    availability, and monthly traffic is extrapolated from the month to date. `days_left` is 0 if
    the budget is exhausted; otherwise it is null if the last 24 hours had no errors.
    """
    now = resolve_window_end(metrics, as_of)
    hours_in_month = calendar.monthrange(now.year, now.month)[1] * 24
    elapsed_fraction = ((now.day - 1) * 24 + now.hour + 1) / hours_in_month
    month_to_date = between(
        filter_by_service(metrics, service_name), datetime(now.year, now.month, 1), now
    )
    in_last_day = col("timestamp") > timestamp_literal(now - timedelta(days=1))
    month_totals = group_by_service(month_to_date).agg(
        total("total_count").alias("month_requests"),
        total("error_count").alias("month_errors"),
        total(when(in_last_day, col("error_count"))).alias("errors_last_day"),
        F.max("short_target_slo").alias("target"),
    )
    budget = (100 - col("target")) / 100 * col("month_requests") / elapsed_fraction
    remaining_budget = budget - col("month_errors")
    days_left = when(remaining_budget <= 0, 0.0).otherwise(
        try_divide(remaining_budget, "errors_last_day")
    )
    return month_totals.where(
        "month_requests > 0 AND target > 0 AND target < 100"
    ).select(
        SERVICE_COLUMN,
        "month_requests",
        "month_errors",
        budget.alias("error_budget"),
        "errors_last_day",
        days_left.alias("days_left"),
    )
