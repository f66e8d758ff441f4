"""Reports on SLIs, error budgets and burn rates."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import history, slo, traffic
from emberline.plans.catalog import query
from emberline.sources.folder import read_metrics


@query
def current_sli(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each service's SLIs and SLO compliance over its full history."""
    return slo.current_sli(read_metrics(spark, data_dir), **options)


@query
def service_digest(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarize each service's last update, requests, error rate, latency and burn rate."""
    return slo.service_digest(read_metrics(spark, data_dir), **options)


@query
def error_budget(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each service's total and remaining error budget over the last four hours."""
    return slo.error_budget(read_metrics(spark, data_dir), **options)


@query
def burn_rate(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each service's burn rate and severity over the last 30 minutes."""
    return slo.burn_rate(read_metrics(spark, data_dir), **options)


@query
def slo_violations(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return services that violate their error or latency SLO, with human-readable reasons."""
    return slo.slo_violations(read_metrics(spark, data_dir), **options)


@query
def service_summary(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return one row per service with its SLIs, compliance, error budget and burn rate."""
    return slo.service_summary(read_metrics(spark, data_dir), **options)


@query
def availability_budget(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute compliance and error budget for both SLO tiers, treating targets as availability."""
    return slo.availability_budget(read_metrics(spark, data_dir), **options)


@query
def burn_rate_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each service's burn rate from healthy to extreme."""
    return slo.burn_rate_bands(read_metrics(spark, data_dir))


@query
def budget_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each service by its remaining error budget."""
    return slo.budget_bands(read_metrics(spark, data_dir))


@query
def budget_exhaustion_forecast(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Forecast the days until each service exhausts this month's error budget."""
    return traffic.budget_exhaustion_forecast(read_metrics(spark, data_dir), **options)


@query
def target_changes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List each series' target changes, which are hidden in reports that use the maximum target."""
    return history.target_changes(read_metrics(spark, data_dir), **options)
