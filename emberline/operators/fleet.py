"""Fleet-wide service rankings and health reports.

Means are unweighted means of the hourly values. Where a report shows a single status per service,
it comes from the latest row in the report's input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from emberline.functions import labels, measures
from emberline.functions.measures import zero_if_null, percent, total
from emberline.operators.grouping import (
    SERVICE_COLUMN,
    group_by_series,
    group_by_service,
    rank_services,
    service_profile,
)
from emberline.operators.selection import filter_by_service, apply_target_mode
from emberline.schema import (
    GREEN,
    HEALTH_COLUMNS,
    HEALTHY,
    RED,
    SEVERITY_COLUMNS,
    UNHEALTHY,
)

# A service that misses an SLO is "degraded" if a mean exceeds this fraction of its target.
DEGRADED_SHARE = 0.8
DEFAULT_LATENCY_TARGET = 1.0


def top_services_by_volume(metrics: DataFrame, limit: int | None = 10) -> DataFrame:
    """Return the services with the most requests."""
    volumes = group_by_service(metrics).agg(
        total("total_count").alias("total_requests"),
        zero_if_null(avg("error_rate")).alias("avg_error_rate"),
        zero_if_null(avg("avg_response_time")).alias("avg_response_time"),
    )
    return rank_services(volumes, "total_requests", limit)


def slowest_services(metrics: DataFrame, limit: int | None = 10) -> DataFrame:
    """Rank services by mean p99 latency, falling back to mean latency if p99 is missing."""
    latency = coalesce(avg("percentile_99"), avg("avg_response_time"))
    target = F.max("response_slo")
    latencies = group_by_service(metrics).agg(
        zero_if_null(avg("avg_response_time")).alias("avg_response_time"),
        avg("percentile_50").alias("avg_response_time_p50"),
        avg("percentile_95").alias("avg_response_time_p95"),
        avg("percentile_99").alias("avg_response_time_p99"),
        coalesce(target, lit(DEFAULT_LATENCY_TARGET)).alias("response_slo_target"),
        total("total_count").alias("total_requests"),
        coalesce(latency <= target, lit(True)).alias("slo_met"),
        latency.alias("latency"),
    )
    return rank_services(latencies, "latency", limit).drop("latency")


def error_prone_services(
    metrics: DataFrame, limit: int | None = 10, target_mode: str = "ceiling"
) -> DataFrame:
    """Rank services by mean error rate, excluding those without errors."""
    error_rate = avg("error_rate")
    target = F.max("short_target_slo")
    error_rates = group_by_service(apply_target_mode(metrics, target_mode)).agg(
        error_rate.alias("avg_error_rate"),
        total("error_count").alias("total_errors"),
        total("total_count").alias("total_requests"),
        zero_if_null(target).alias("error_slo_target"),
        coalesce(error_rate <= target, lit(True)).alias("slo_met"),
    )
    return rank_services(
        error_rates.where("avg_error_rate > 0"), "avg_error_rate", limit
    )


def burning_services(metrics: DataFrame) -> DataFrame:
    """Return all services with a positive burn rate, highest first, with their row counts."""
    profile = service_profile(
        metrics,
        newest=["eb_health"],
        means=["error_rate", "eb_actual_consumed_percent", "eb_left_percent"],
        maxima=["short_target_slo"],
        extra=[F.sum("hourly_rows").alias("hourly_rows")],
    )
    burn_rates = profile.select(
        SERVICE_COLUMN,
        "hourly_rows",
        measures.burn_rate_percent().alias("avg_burn_rate"),
        col("eb_actual_consumed_percent").alias("avg_eb_consumed"),
        col("eb_left_percent").alias("avg_eb_left"),
        col("error_rate").alias("avg_error_rate"),
        _or_unknown("eb_health"),
    )
    return rank_services(burn_rates.where("avg_burn_rate > 0"), "avg_burn_rate")


def services_by_burn_rate(metrics: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top services by error budget burn rate, the main early warning signal."""
    return burning_services(metrics).limit(limit).drop("hourly_rows")


def burn_ratio_ranking(metrics: DataFrame, limit: int | None = 10) -> DataFrame:
    """Rank services by the unscaled ratio of mean error rate to target, with nulls last."""
    burn_ratio = try_divide(avg("error_rate"), F.max("short_target_slo"))
    return rank_services(
        group_by_service(metrics).agg(burn_ratio.alias("burn_rate")), "burn_rate", limit
    )


def health_overview(metrics: DataFrame, target_mode: str = "ceiling") -> DataFrame:
    """Summarize fleet health in a single row.

    A mean above its target is also above `DEGRADED_SHARE` of it, so a service counts as
    violated only if its metrics are negative or missing.
    """
    is_degraded = (avg("error_rate") > DEGRADED_SHARE * F.max("short_target_slo")) | (
        avg("avg_response_time") > DEGRADED_SHARE * F.max("response_slo")
    )
    state = (
        when(measures.meets_both_targets(), "healthy")
        .when(is_degraded, "degraded")
        .otherwise("violated")
    )
    services = group_by_service(apply_target_mode(metrics, target_mode)).agg(
        state.alias("state"), *_traffic_sums()
    )
    return services.agg(
        count("*").alias("total_services"),
        *(
            count_if(col("state") == name).alias(f"{name}_services")
            for name in ("healthy", "degraded", "violated")
        ),
        *_traffic_totals(),
        percent(count_if(col("state") == "healthy"), count("*")).alias(
            "health_percentage"
        ),
    )


def application_health(metrics: DataFrame) -> DataFrame:
    """Summarize health per application, including the service with the highest burn rate."""
    services = group_by_series(metrics).agg(
        measures.meets_both_targets().alias("is_healthy"),
        zero_if_null(measures.mean_burn_rate()).alias("burn_rate"),
        *_traffic_sums(),
    )
    return services.groupBy("application_id").agg(
        count("*").alias("total_services"),
        count_if("is_healthy").alias("healthy_services"),
        percent(count_if("is_healthy"), count("*")).alias("health_percentage"),
        *_traffic_totals(),
        F.max("burn_rate").alias("worst_burn_rate"),
        F.min(struct(-col("burn_rate"), SERVICE_COLUMN))[SERVICE_COLUMN].alias(
            "worst_service"
        ),
    )


def aspirational_slo_gap(metrics: DataFrame) -> DataFrame:
    """Return services with hours that met the standard SLO but missed the aspirational SLO.

    All aggregates cover only those hours.
    """
    status_columns = (
        "eb_health",
        "aspirational_eb_health",
        "response_health",
        "aspirational_response_health",
    )
    return _build_burn_profile(
        metrics.where(measures.has_aspirational_gap()),
        newest=status_columns,
        means=["eb_actual_consumed_percent", "aspirational_eb_actual_consumed_percent"],
    ).selectExpr(
        SERVICE_COLUMN,
        *status_columns,
        "eb_actual_consumed_percent AS std_eb_consumed",
        "aspirational_eb_actual_consumed_percent AS asp_eb_consumed",
        "avg_burn_rate",
    )


def timeliness_issues(metrics: DataFrame) -> DataFrame:
    """Return services with unhealthy timeliness, with latency and error rate for those hours."""
    return service_profile(
        metrics.where(col("timeliness_health") == UNHEALTHY),
        newest=["timeliness_health", "response_health"],
        means=["timeliness_consumed_percent", "percentile_95", "error_rate"],
    ).selectExpr(
        SERVICE_COLUMN,
        "timeliness_health",
        "response_health",
        "timeliness_consumed_percent AS avg_timeliness_consumed",
        "percentile_95 AS avg_p95",
        "error_rate AS avg_error_rate",
    )


def breach_vs_error(metrics: DataFrame, service_name: str | None = None) -> DataFrame:
    """Classify each service's issue type by comparing its latency breach rate and error rate."""
    breach_rate = avg("response_error_rate")
    error_rate = avg("error_rate")
    issue_type = (
        when(breach_rate > error_rate, "LATENCY_ISSUE")
        .when(breach_rate < error_rate, "RELIABILITY_ISSUE")
        .otherwise("BALANCED")
    )
    issues = group_by_service(filter_by_service(metrics, service_name)).agg(
        zero_if_null(breach_rate).alias("avg_breach_rate"),
        zero_if_null(error_rate).alias("avg_error_rate"),
        zero_if_null(avg("response_breach_count"))
        .try_cast("long")
        .alias("avg_breach_count"),
        zero_if_null(avg("error_count")).try_cast("long").alias("avg_error_count"),
        zero_if_null(avg("percentile_95")).alias("avg_p95"),
        issue_type.alias("issue_type"),
    )
    return rank_services(issues, "avg_breach_rate")


def budget_exhausted_services(metrics: DataFrame) -> DataFrame:
    """Return services that exhausted their error budget, aggregated over the affected hours."""
    exhausted_services = _build_burn_profile(
        metrics.where(measures.is_budget_exhausted()),
        newest=["eb_health"],
        means=[
            "eb_actual_consumed_percent",
            "eb_left_count",
            "aspirational_eb_actual_consumed_percent",
        ],
        totals=["total_count"],
    ).select(
        SERVICE_COLUMN,
        "eb_actual_consumed_percent",
        col("eb_left_count").try_cast("long"),
        "aspirational_eb_actual_consumed_percent",
        col("avg_burn_rate").alias("burn_rate"),
        _or_unknown("eb_health"),
        col("error_rate").alias("avg_error_rate"),
        col("total_count").alias("total_requests"),
    )
    return rank_services(exhausted_services, "burn_rate")


def budget_overview(metrics: DataFrame, threshold_percent: float = 80) -> DataFrame:
    """Return services whose mean error budget consumption exceeds `threshold_percent`."""
    return (
        service_profile(metrics, newest=["eb_health"], means=["eb_consumed_percent"])
        .where(col("eb_consumed_percent") > threshold_percent)
        .selectExpr(
            SERVICE_COLUMN,
            "eb_consumed_percent AS avg_consumed",
            "eb_health AS health_status",
        )
    )


def composite_health_score(metrics: DataFrame) -> DataFrame:
    """Score each service from 0 to 100, counting a dimension as healthy if any hour was."""
    scores = _build_burn_profile(
        metrics,
        newest=HEALTH_COLUMNS,
        extra=[measures.count_healthy_dimensions().alias("healthy_dimensions")],
    ).select(
        SERVICE_COLUMN,
        "healthy_dimensions",
        measures.health_score(col("healthy_dimensions")).alias("health_score"),
        *HEALTH_COLUMNS,
        "avg_burn_rate",
    )
    return rank_services(scores, "avg_burn_rate")


def health_grades(metrics: DataFrame) -> DataFrame:
    """Return each service's health score and its grade, from `excellent` to `critical`."""
    score = measures.health_score(measures.count_healthy_dimensions())
    scores = group_by_service(metrics).agg(score.alias("health_score"))
    return scores.withColumn("grade", labels.health_grade(col("health_score")))


def severity_heatmap(metrics: DataFrame) -> DataFrame:
    """Count how many of each service's five indicators were ever red and how many ever green."""
    severity_counts = _build_burn_profile(
        metrics,
        newest=SEVERITY_COLUMNS,
        extra=[
            measures.count_columns_with_status(SEVERITY_COLUMNS, RED).alias(
                "red_count"
            ),
            measures.count_columns_with_status(SEVERITY_COLUMNS, GREEN).alias(
                "green_count"
            ),
        ],
    ).select(
        SERVICE_COLUMN,
        "red_count",
        "green_count",
        "response_severity",
        "eb_severity",
        "timeliness_severity",
        "avg_burn_rate",
    )
    return rank_services(severity_counts, "avg_burn_rate")


def slo_governance_status(metrics: DataFrame) -> DataFrame:
    """Rank all services by burn rate, with their worst latency health, for SLO review."""
    statuses = _build_burn_profile(
        metrics,
        newest=["eb_health", "response_health"],
        extra=[F.max("response_health").alias("worst_response_health")],
    ).select(
        SERVICE_COLUMN,
        "avg_burn_rate",
        _or_unknown("eb_health"),
        _or_unknown("worst_response_health").alias("response_health"),
    )
    return rank_services(statuses, "avg_burn_rate")


def healthy_hours(metrics: DataFrame) -> DataFrame:
    """Return each service's traffic metrics and its count of rows with a healthy error budget."""
    healthy_row_count = when(col("eb_health") == HEALTHY, col("hourly_rows"))
    return service_profile(
        metrics,
        newest=["eb_health", "response_health"],
        means=["error_rate"],
        totals=["total_count"],
        extra=[total(healthy_row_count).alias("healthy_hours")],
    ).selectExpr(
        SERVICE_COLUMN,
        "eb_health AS eb_health_status",
        "response_health AS response_health_status",
        "error_rate AS avg_error_rate",
        "total_count AS total_requests",
        "healthy_hours",
    )


def _build_burn_profile(
    metrics: DataFrame, means: Sequence[str] = (), **profile_kwargs
) -> DataFrame:
    """Build a `service_profile` that also includes the mean `error_rate` and `avg_burn_rate`."""
    profile = service_profile(
        metrics,
        means=["error_rate", *means],
        maxima=["short_target_slo"],
        **profile_kwargs,
    )
    return profile.withColumn(
        "avg_burn_rate", zero_if_null(measures.burn_rate_percent())
    )


def _or_unknown(status_column: str) -> Column:
    return coalesce(status_column, lit("UNKNOWN")).alias(status_column)


def _traffic_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("total_count", "error_count")]


def _traffic_totals() -> list[Column]:
    requests = total("total_count")
    errors = total("error_count")
    return [
        requests.alias("total_requests"),
        errors.alias("total_errors"),
        percent(errors, requests).alias("overall_error_rate"),
    ]
