"""Reports on how services behave over time."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import (
    baselines,
    co_failure,
    degradation,
    distributions,
    incidents,
    outliers,
    traffic,
    trends,
)
from emberline.plans.catalog import query
from emberline.sources import layouts
from emberline.sources.folder import DataFolder, read_metrics


@query
def degrading_services(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return services whose error rate or latency rose by more than 20 percent week over week."""
    return degradation.degrading_services(read_metrics(spark, data_dir), **options)


@query
def short_window_degradation(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Detect degradation in the per-minute logs by comparing the last 30 minutes with the prior 30."""
    service_logs = DataFolder(spark, data_dir).read(layouts.SERVICE_LOGS)
    return degradation.short_window_degradation(service_logs, **options)


@query
def burning_and_degrading(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return services that have a high burn rate and also degraded this week."""
    return degradation.burning_and_degrading(read_metrics(spark, data_dir), **options)


@query
def week_over_week_change(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each service's week-over-week change in volume, error rate, latency and burn rate."""
    return degradation.week_over_week_change(read_metrics(spark, data_dir), **options)


@query
def service_health_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the weekly health report, with an overall status for each service."""
    return degradation.service_health_report(read_metrics(spark, data_dir), **options)


@query
def volume_series(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return hourly traffic, errors and latency for the last seven days."""
    return traffic.volume_series(read_metrics(spark, data_dir), **options)


@query
def volume_summary(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each service's total traffic and errors for the last seven days."""
    return traffic.volume_summary(read_metrics(spark, data_dir), **options)


@query
def hourly_patterns(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate each service's error rate, latency and traffic by hour of day."""
    return traffic.hourly_patterns(read_metrics(spark, data_dir), **options)


@query
def trend_slopes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the linear trend of each service's error rate and latency."""
    return trends.trend_slopes(read_metrics(spark, data_dir), **options)


@query
def risk_scores(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score each service's risk from its trends, volatility and latest hourly metrics."""
    return trends.risk_scores(read_metrics(spark, data_dir), **options)


@query
def risk_factor_figures(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the metric values behind each risk rule that a service triggered."""
    return trends.risk_factor_details(read_metrics(spark, data_dir), **options)


@query
def predicted_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the services at high or critical risk today, highest risk first."""
    return trends.predicted_issues(read_metrics(spark, data_dir))


@query
def historical_stats(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarize the distribution of each service's error rate, latency and traffic."""
    return distributions.historical_stats(read_metrics(spark, data_dir), **options)


@query
def approx_historical_percentiles(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate each service's error rate and latency percentiles in a single pass."""
    return distributions.approx_historical_percentiles(
        read_metrics(spark, data_dir), **options
    )


@query
def anomalies(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return hours whose metrics are more than two standard deviations from the service's mean."""
    return outliers.anomalies(read_metrics(spark, data_dir), **options)


@query
def clipped_baselines(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each service's baseline latency after iteratively removing outliers."""
    return baselines.clipped_baselines(read_metrics(spark, data_dir), **options)


@query
def breach_episodes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Group consecutive breached hours into incidents."""
    return incidents.breach_episodes(read_metrics(spark, data_dir), **options)


@query
def co_failing_groups(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Group services within an application that breach their error budgets in the same hours."""
    return co_failure.co_failing_groups(read_metrics(spark, data_dir), **options)
