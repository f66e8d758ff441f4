"""Reports that rank and grade all services."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import comparisons, fleet
from emberline.plans.catalog import query
from emberline.sources import layouts
from emberline.sources.folder import DataFolder, read_metrics


@query
def services_by_burn_rate(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the services with the highest error budget burn rate, the main early warning signal."""
    return fleet.services_by_burn_rate(read_metrics(spark, data_dir), **options)


@query
def top_services_by_volume(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the services with the most requests."""
    return fleet.top_services_by_volume(read_metrics(spark, data_dir), **options)


@query
def slowest_services(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the services with the highest p99 latency, checked against their targets."""
    return fleet.slowest_services(read_metrics(spark, data_dir), **options)


@query
def error_prone_services(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the services with the highest mean error rate."""
    return fleet.error_prone_services(read_metrics(spark, data_dir), **options)


@query
def burn_ratio_ranking(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank services by the raw ratio of mean error rate to target."""
    return fleet.burn_ratio_ranking(read_metrics(spark, data_dir), **options)


@query
def health_overview(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarize the fleet in one row: service counts by health status, traffic and error rate."""
    return fleet.health_overview(read_metrics(spark, data_dir), **options)


@query
def application_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each application's health, including its service with the highest burn rate."""
    return fleet.application_health(read_metrics(spark, data_dir))


@query
def aspirational_slo_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return services with hours that met the standard SLO but missed the aspirational SLO."""
    return fleet.aspirational_slo_gap(read_metrics(spark, data_dir))


@query
def timeliness_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return services whose scheduled jobs ran late."""
    return fleet.timeliness_issues(read_metrics(spark, data_dir))


@query
def breach_vs_error(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Classify each service's issues as latency or reliability problems."""
    return fleet.breach_vs_error(read_metrics(spark, data_dir), **options)


@query
def budget_exhausted_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return services with hours in which the error budget was exhausted."""
    return fleet.budget_exhausted_services(read_metrics(spark, data_dir))


@query
def budget_overview(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return services that consume more than 80 percent of their error budget on average."""
    return fleet.budget_overview(read_metrics(spark, data_dir), **options)


@query
def composite_health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each service from 0 to 100 across five health dimensions."""
    return fleet.composite_health_score(read_metrics(spark, data_dir))


@query
def health_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each service's health score from excellent to critical."""
    return fleet.health_grades(read_metrics(spark, data_dir))


@query
def severity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the red and green indicators for each service."""
    return fleet.severity_heatmap(read_metrics(spark, data_dir))


@query
def slo_governance_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all services by burn rate with their worst latency health status, for SLO review."""
    return fleet.slo_governance_status(read_metrics(spark, data_dir))


@query
def healthy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hours with a healthy error budget for each service."""
    return fleet.healthy_hours(read_metrics(spark, data_dir))


@query
def compare_services(
    spark: SparkSession, data_dir: str, service_names: list[str] | None = None
) -> DataFrame:
    """Compare the given services or, by default, those in each row of `comparison_requests`."""
    metrics = read_metrics(spark, data_dir)
    if service_names is not None:
        return comparisons.compare_named_services(metrics, service_names)
    requests = DataFolder(spark, data_dir).read(layouts.COMPARISON_REQUESTS)
    return comparisons.compare_services(metrics, requests)
