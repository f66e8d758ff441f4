"""Service-level indicators, error budgets and burn rates.

Averages are unweighted means of the hourly values and include every stored row. By default the
target is used as the allowed error percentage; see `apply_target_mode` for `target_mode`.
"""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    col,
    create_map,
    explode,
    format_string,
    lit,
    max_by,
    when,
)

from emberline.functions import labels, measures
from emberline.functions.measures import (
    named_exprs,
    zero_if_null,
    percent,
    safe_ratio,
    total,
)
from emberline.functions.times import timestamp_literal
from emberline.operators.grouping import SERVICE_COLUMN, group_by_service, rank_services
from emberline.operators.selection import (
    filter_by_service,
    apply_target_mode,
    filter_trailing_window,
    resolve_window_end,
)

BUDGET_WINDOW_HOURS = 4
BURN_WINDOW_MINUTES = 30

# (message template, value column, target column) for each type of violation.
_VIOLATION_TEMPLATES = (
    ("Error rate %.2f%% exceeds target %.2f%%", "avg_error_rate", "error_slo_target"),
    (
        "Response time %.3fs exceeds target %.3fs",
        "avg_response_time",
        "response_slo_target",
    ),
)

# Orders rows by timestamp, then by target. Unlike a struct, a numeric key avoids a sort-based
# aggregate. The scaled arctangent maps any target to a sub-microsecond tiebreaker with about
# eleven digits of precision.
_RECENCY_SQL = """
    CAST(timestamp - TIMESTAMP_NTZ '1970-01-01' AS decimal(18, 6))
    + CAST(atan(short_target_slo) / 4e6 AS decimal(25, 25))"""


class _Traffic(NamedTuple):
    """Aggregate expressions for a service's request and error totals and latest target in a window."""

    requests: Column
    errors: Column
    target: Column

    @classmethod
    def where(cls, condition: Column) -> "_Traffic":
        """Build the aggregates over rows matching `condition`."""
        requests, errors = (
            total(when(condition, col(c))) for c in ("total_count", "error_count")
        )
        return cls(
            requests,
            errors,
            max_by("short_target_slo", when(condition, F.expr(_RECENCY_SQL))),
        )

    @property
    def budget(self) -> Column:
        """The number of errors allowed by the target."""
        return self.target / 100 * self.requests

    @property
    def budget_status(self) -> Column:
        """`healthy` if any error budget remains, otherwise `budget_exceeded`."""
        return when(self.budget > self.errors, "healthy").otherwise("budget_exceeded")

    @property
    def burn_multiple(self) -> Column:
        """The ratio of the observed error rate to the allowed rate."""
        return safe_ratio(percent(self.errors, self.requests), self.target)


def current_sli(
    metrics: DataFrame, service_name: str | None = None, target_mode: str = "ceiling"
) -> DataFrame:
    """Compute each service's SLIs and SLO compliance over its full history."""
    return rank_services(
        _aggregate_slis(metrics, service_name, target_mode), "total_requests"
    )


def service_digest(metrics: DataFrame, service_name: str | None = None) -> DataFrame:
    """Return one dashboard summary row per service; the burn rate is null if no target is set."""
    return group_by_service(filter_by_service(metrics, service_name)).agg(
        F.max("timestamp").alias("last_update"),
        total("total_count").alias("total_requests"),
        avg("error_rate").alias("avg_error_rate"),
        avg("avg_response_time").alias("avg_response_time"),
        measures.mean_burn_rate().alias("burn_rate"),
    )


def error_budget(
    metrics: DataFrame,
    service_name: str | None = None,
    time_window_hours: int = BUDGET_WINDOW_HOURS,
    as_of: datetime | None = None,
    target_mode: str = "ceiling",
) -> DataFrame:
    """Compute each service's total, consumed and remaining error budget over a trailing window."""
    window_df = filter_trailing_window(
        metrics, timedelta(hours=time_window_hours), as_of
    )
    traffic = _Traffic.where(lit(True))
    return _services(window_df, service_name, target_mode).agg(
        lit(time_window_hours).alias("time_window_hours"),
        traffic.requests.alias("total_requests"),
        traffic.errors.alias("total_errors"),
        traffic.target.alias("error_slo_target_percent"),
        traffic.budget.alias("error_budget"),
        traffic.errors.alias("errors_consumed"),
        (traffic.budget - traffic.errors).alias("budget_remaining"),
        percent(traffic.errors, traffic.budget).alias("budget_consumed_percent"),
        traffic.budget_status.alias("status"),
    )


def burn_rate(
    metrics: DataFrame,
    service_name: str | None = None,
    time_window_minutes: int = BURN_WINDOW_MINUTES,
    as_of: datetime | None = None,
    target_mode: str = "ceiling",
) -> DataFrame:
    """Compute each service's burn rate (observed / allowed error rate) over a trailing window."""
    window_df = filter_trailing_window(
        metrics, timedelta(minutes=time_window_minutes), as_of
    )
    traffic = _Traffic.where(lit(True))
    burn_multiple = traffic.burn_multiple
    return _services(window_df, service_name, target_mode).agg(
        lit(time_window_minutes).alias("time_window_minutes"),
        percent(traffic.errors, traffic.requests).alias("actual_error_rate"),
        traffic.target.alias("error_slo_target"),
        burn_multiple.alias("burn_rate"),
        labels.burn_severity(burn_multiple).alias("severity"),
        traffic.requests.alias("total_requests"),
        traffic.errors.alias("total_errors"),
    )


def slo_violations(metrics: DataFrame, target_mode: str = "ceiling") -> DataFrame:
    """Return services that violate an SLO, highest traffic first, with a message per violation."""
    error_violated = ~col("error_slo_met")
    response_violated = ~col("response_slo_met")
    messages = (
        when(col(value) > col(target), format_string(template, value, target))
        for template, value, target in _VIOLATION_TEMPLATES
    )
    violations = (
        _aggregate_slis(metrics, None, target_mode)
        .where(error_violated | response_violated)
        .select(
            SERVICE_COLUMN,
            array_compact(array(*messages)).alias("violations"),
            error_violated.alias("error_violated"),
            response_violated.alias("response_violated"),
            col("avg_error_rate").alias("error_rate"),
            col("avg_response_time").alias("response_time"),
            "total_requests",
        )
    )
    return rank_services(violations, "total_requests")


def service_summary(
    metrics: DataFrame,
    service_name: str | None = None,
    as_of: datetime | None = None,
    target_mode: str = "ceiling",
) -> DataFrame:
    """Summarize SLIs, SLO compliance, error budget and burn rate for each service.

    The budget or burn rate columns are null if the service has no rows in the corresponding
    window. The full history and both windows are computed in a single scan and aggregation.
    """
    end = resolve_window_end(metrics, as_of)
    in_budget_window = col("timestamp").between(
        timestamp_literal(end - timedelta(hours=BUDGET_WINDOW_HOURS)),
        timestamp_literal(end),
    )
    in_burn_window = col("timestamp").between(
        timestamp_literal(end - timedelta(minutes=BURN_WINDOW_MINUTES)),
        timestamp_literal(end),
    )
    traffic = _Traffic.where(in_budget_window)
    burn_multiple = _Traffic.where(in_burn_window).burn_multiple
    has_budget_rows = bool_or(in_budget_window)
    has_burn_rows = bool_or(in_burn_window)
    window_aggs = {
        "error_budget": traffic.budget,
        "budget_remaining": traffic.budget - traffic.errors,
        "budget_consumed_percent": when(
            has_budget_rows, percent(traffic.errors, traffic.budget)
        ),
        "budget_status": when(has_budget_rows, traffic.budget_status),
        "burn_rate": when(has_burn_rows, burn_multiple),
    }
    summary = _aggregate_slis(
        metrics, service_name, target_mode, **window_aggs
    ).selectExpr(
        SERVICE_COLUMN,
        "avg_success_rate AS success_rate",
        "avg_error_rate AS error_rate",
        "avg_response_time AS response_time_avg",
        "avg_response_time_p50 AS response_time_p50",
        "avg_response_time_p95 AS response_time_p95",
        "avg_response_time_p99 AS response_time_p99",
        "total_requests",
        "error_slo_target AS error_rate_target",
        "response_slo_target AS response_time_target",
        "error_slo_met",
        "response_slo_met",
        "overall_slo_met",
        *window_aggs,
    )
    burn_rate_col = col("burn_rate")
    return summary.withColumn(
        "burn_severity",
        when(burn_rate_col.isNotNull(), labels.burn_severity(burn_rate_col)),
    )


def availability_budget(
    metrics: DataFrame, service_name: str | None = None
) -> DataFrame:
    """Compute compliance and error budget per service and tier, treating targets as availability.

    Services without requests and targets outside the open interval (0, 100) have no budget
    and are excluded.
    """
    targets = create_map(
        lit("standard"),
        F.max("short_target_slo"),
        lit("aspirational"),
        F.max("aspirational_slo"),
    )
    requests, errors, target = map(
        col, ("total_requests", "total_errors", "target_percent")
    )
    budget = (100 - target) / 100 * requests
    return (
        group_by_service(filter_by_service(metrics, service_name))
        .agg(
            total("total_count").alias("total_requests"),
            total("error_count").alias("total_errors"),
            targets.alias("targets"),
        )
        .select(
            SERVICE_COLUMN,
            explode("targets").alias("tier", "target_percent"),
            requests,
            errors,
        )
        .where((requests > 0) & (target > 0) & (target < 100))
        .withColumns(
            {
                "observed_availability": 100 * (1 - errors / requests),
                "error_budget": budget,
                "budget_consumed_percent": percent(errors, budget),
                "slo_met": errors <= budget,
            }
        )
    )


def burn_rate_bands(metrics: DataFrame) -> DataFrame:
    """Classify each service's burn rate into a band from `healthy` to `extreme`."""
    burn_rates = group_by_service(metrics).agg(
        zero_if_null(measures.mean_burn_rate()).alias("burn_rate")
    )
    return burn_rates.withColumn("band", labels.burn_band(col("burn_rate")))


def budget_bands(metrics: DataFrame) -> DataFrame:
    """Classify each service's mean remaining budget into a band, for change freeze decisions."""
    remaining_budgets = group_by_service(metrics).agg(
        avg("eb_left_percent").alias("avg_eb_left")
    )
    return remaining_budgets.withColumn("band", labels.budget_band(col("avg_eb_left")))


def _aggregate_slis(
    metrics: DataFrame, service_name: str | None, target_mode: str, **extra_aggs: Column
) -> DataFrame:
    error_met = measures.meets_error_target()
    latency_met = measures.meets_latency_target()
    return _services(metrics, service_name, target_mode).agg(
        *named_exprs(
            last_update="max(timestamp)",
            avg_success_rate="avg(success_rate)",
            avg_error_rate="avg(error_rate)",
            avg_response_time="avg(avg_response_time)",
            avg_response_time_p50="avg(percentile_50)",
            avg_response_time_p95="avg(percentile_95)",
            avg_response_time_p99="avg(percentile_99)",
        ),
        total("total_count").alias("total_requests"),
        total("error_count").alias("total_errors"),
        *named_exprs(
            error_slo_target="max(short_target_slo)",
            response_slo_target="max(response_slo)",
        ),
        error_met.alias("error_slo_met"),
        latency_met.alias("response_slo_met"),
        (error_met & latency_met).alias("overall_slo_met"),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    )


def _services(
    metrics: DataFrame, service_name: str | None, target_mode: str
) -> GroupedData:
    return group_by_service(
        apply_target_mode(filter_by_service(metrics, service_name), target_mode)
    )
