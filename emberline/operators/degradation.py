"""Period-over-period detection of service degradation."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lit,
    when,
)

from emberline.functions import labels, measures
from emberline.functions.measures import zero_if_null, percent_change, total
from emberline.operators.grouping import SERVICE_COLUMN, group_by_service, rank_services
from emberline.operators.periods import ComparisonPeriods
from emberline.operators.selection import (
    filter_by_service,
    rename_to_metric_columns,
    resolve_window_end,
)
from emberline.schema import HEALTH_COLUMNS

WINDOW_DAYS = 7
THRESHOLD_PERCENT = 20

# Metrics for which an increase counts as degradation, mapped from report name to source column.
MONITORED_METRICS = {
    "error_rate": "error_rate",
    "response_time": "avg_response_time",
    "response_time_p95": "percentile_95",
    "response_time_p99": "percentile_99",
}

_RECENT_TOTALS = ("total_requests_recent", "total_errors_recent")


def detect_degradation(
    metrics: DataFrame, periods: ComparisonPeriods, threshold_percent: float
) -> DataFrame:
    """Return services present in both periods where a monitored mean rose by more than the threshold.

    Includes both means and the percent change of each monitored metric, plus `max_change_percent`
    and `severity`. A mean that is null in either period is treated as unchanged.
    """
    means_df = group_by_service(periods.rows(metrics)).agg(
        *periods.presence(),
        *_monitored_metric_means(periods),
        total(periods.recent("total_count")).alias("total_requests_recent"),
        total(periods.recent("error_count")).alias("total_errors_recent"),
    )
    change_exprs = {
        f"{name}_change_percent": zero_if_null(_change_from_baseline(name))
        for name in MONITORED_METRICS
    }
    max_change = greatest(*change_exprs)
    return (
        means_df.where("in_recent AND in_baseline")
        .withColumns(change_exprs)
        .where(max_change > threshold_percent)
        .withColumns(
            {
                "max_change_percent": max_change,
                "severity": labels.degradation_severity(max_change),
            }
        )
    )


def degrading_services(
    metrics: DataFrame,
    time_window_days: int = WINDOW_DAYS,
    threshold_percent: float = THRESHOLD_PERCENT,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return services whose error rate or latency rose week over week, largest increase first."""
    periods = ComparisonPeriods(
        resolve_window_end(metrics, as_of), timedelta(days=time_window_days)
    )
    suffixes = ("recent", "baseline", "change_percent")
    metric_columns = (
        f"{name}_{suffix}" for name in MONITORED_METRICS for suffix in suffixes
    )
    ranked_df = rank_services(
        detect_degradation(metrics, periods, threshold_percent), "max_change_percent"
    )
    return ranked_df.selectExpr(
        SERVICE_COLUMN, *metric_columns, *_RECENT_TOTALS, "severity"
    )


def short_window_degradation(
    service_logs: DataFrame,
    time_window_minutes: int = 30,
    threshold_percent: float = THRESHOLD_PERCENT,
    as_of: datetime | None = None,
) -> DataFrame:
    """Detect sudden degradation in per-minute logs by comparing the latest window to the prior one."""
    minute_metrics_df = rename_to_metric_columns(service_logs)
    periods = ComparisonPeriods(
        resolve_window_end(minute_metrics_df, as_of),
        timedelta(minutes=time_window_minutes),
    )
    valid_df = minute_metrics_df.where("transaction_name IS NOT NULL")
    return detect_degradation(valid_df, periods, threshold_percent).selectExpr(
        SERVICE_COLUMN,
        *(f"{name}_change_percent" for name in MONITORED_METRICS),
        *_RECENT_TOTALS,
        "severity",
    )


def burning_and_degrading(
    metrics: DataFrame,
    time_window_days: int = WINDOW_DAYS,
    threshold_percent: float = THRESHOLD_PERCENT,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return services with a high burn rate over their full history that also degraded this week."""
    periods = ComparisonPeriods(
        resolve_window_end(metrics, as_of), timedelta(days=time_window_days)
    )
    high_burn_df = (
        group_by_service(metrics)
        .agg(measures.mean_burn_rate().alias("burn_rate"))
        .where(col("burn_rate") > labels.HIGH_BURN_THRESHOLD)
    )
    return high_burn_df.join(
        detect_degradation(metrics, periods, threshold_percent), SERVICE_COLUMN
    ).select(SERVICE_COLUMN, "burn_rate", "max_change_percent", "severity")


def week_over_week_change(
    metrics: DataFrame,
    service_name: str | None = None,
    time_window_days: int = WINDOW_DAYS,
    threshold_percent: float = THRESHOLD_PERCENT,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return weekly changes and burn rate trend per service, including those in only one period."""
    periods = ComparisonPeriods(
        resolve_window_end(metrics, as_of), timedelta(days=time_window_days)
    )

    def build_period_aggs(
        period_name: str, period_column: Callable[[str], Column]
    ) -> list[Column]:
        error_rate = avg(period_column("error_rate"))
        burn_rate = zero_if_null(
            measures.burn_rate_percent(
                error_rate, F.max(period_column("short_target_slo"))
            )
        )
        return [
            total(period_column("total_count")).alias(f"requests_{period_name}"),
            when(error_rate.isNotNull(), burn_rate).alias(f"burn_{period_name}"),
        ]

    weekly_stats_df = group_by_service(
        periods.rows(filter_by_service(metrics, service_name))
    ).agg(
        *periods.presence(),
        *_monitored_metric_means(periods),
        *build_period_aggs("recent", periods.recent),
        *build_period_aggs("baseline", periods.baseline),
    )
    in_recent = col("in_recent")
    in_baseline = col("in_baseline")
    burn_change = _change_from_baseline("burn")
    trend = (
        when(~in_baseline, "new")
        .when(~in_recent, "gone")
        .when(burn_change > threshold_percent, "increasing")
        .when(burn_change < -threshold_percent, "decreasing")
        .otherwise("stable")
    )
    return weekly_stats_df.select(
        SERVICE_COLUMN,
        "requests_recent",
        "requests_baseline",
        when(in_recent & in_baseline, _change_from_baseline("requests")).alias(
            "volume_change_percent"
        ),
        _change_from_baseline("error_rate").alias("error_rate_change_percent"),
        _change_from_baseline("response_time").alias("response_time_change_percent"),
        "burn_recent",
        "burn_baseline",
        trend.alias("burn_trend"),
    )


def service_health_report(
    metrics: DataFrame,
    service_name: str | None = None,
    time_window_days: int = WINDOW_DAYS,
    threshold_percent: float = THRESHOLD_PERCENT,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build the weekly report of volume, latency, burn rate and overall status per active service."""
    periods = ComparisonPeriods(
        resolve_window_end(metrics, as_of), timedelta(days=time_window_days)
    )
    recent_only_columns = (
        "total_count",
        "error_count",
        "short_target_slo",
        "response_slo",
    )
    window_df = periods.rows(filter_by_service(metrics, service_name)).withColumns(
        {name: periods.recent(name) for name in (*recent_only_columns, *HEALTH_COLUMNS)}
    )
    weekly_stats_df = group_by_service(window_df).agg(
        *periods.presence(),
        *_monitored_metric_means(periods),
        total("total_count").alias("total_requests"),
        total("error_count").alias("total_errors"),
        F.max("short_target_slo").alias("short_target_slo"),
        F.max("response_slo").alias("response_slo"),
        measures.health_score(measures.count_healthy_dimensions()).alias(
            "health_score"
        ),
        (count_if(periods.is_recent & measures.is_budget_exhausted()) > 0).alias(
            "budget_exhausted"
        ),
        (count_if(measures.has_aspirational_gap()) > 0).alias("aspirational_gap"),
    )

    threshold_factor = 1 + threshold_percent / 100
    increase_conditions = (
        col(f"{name}_recent") > threshold_factor * col(f"{name}_baseline")
        for name in MONITORED_METRICS
    )
    is_degrading = coalesce(reduce(or_, increase_conditions), lit(False))
    burn_rate = zero_if_null(measures.burn_rate_percent("error_rate_recent"))
    is_breached = expr(
        "error_rate_recent > short_target_slo OR response_time_recent > response_slo"
    )
    is_at_risk = (
        (burn_rate > labels.HIGH_BURN_THRESHOLD)
        | col("budget_exhausted")
        | col("aspirational_gap")
    )
    status = (
        when(is_breached, "BREACHED")
        .when(is_at_risk, "AT RISK")
        .when(is_degrading, "DEGRADING")
        .otherwise("COMPLIANT")
    )
    return weekly_stats_df.where("in_recent").select(
        SERVICE_COLUMN,
        "total_requests",
        "total_errors",
        col("response_time_p99_recent").alias("avg_p99"),
        burn_rate.alias("burn_rate"),
        "health_score",
        "budget_exhausted",
        "aspirational_gap",
        is_degrading.alias("degrading"),
        status.alias("slo_status"),
    )


def _monitored_metric_means(periods: ComparisonPeriods) -> list[Column]:
    return [
        mean
        for name, column in MONITORED_METRICS.items()
        for mean in periods.means(name, column)
    ]


def _change_from_baseline(metric_name: str) -> Column:
    return percent_change(col(f"{metric_name}_recent"), col(f"{metric_name}_baseline"))
