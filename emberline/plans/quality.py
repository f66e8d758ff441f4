"""Data quality checks for the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import distributions, incidents, quality, sketches
from emberline.plans.catalog import query
from emberline.sources import layouts
from emberline.sources.folder import DataFolder, read_metrics
from emberline.sources.tables import Layout


@query
def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in critical fields and rows without requests in the hourly and per-minute tables."""
    return quality.null_audit(_read_tables(spark, data_dir, layouts.SERVICE_LOGS))


@query
def required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that required report fields exist and are populated in the hourly and per-minute tables."""
    tables = _read_tables(
        spark, data_dir, layouts.SERVICE_LOGS, read=DataFolder.read_as_found
    )
    return quality.required_fields(tables)


@query
def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows and rows without a service name in the metrics and log tables."""
    return quality.record_counts(
        _read_tables(spark, data_dir, layouts.SERVICE_LOGS, layouts.ERROR_LOGS)
    )


@query
def time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days and services covered by the hourly table."""
    return quality.time_coverage(read_metrics(spark, data_dir))


@query
def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting and breaching services per day and trailing week."""
    return sketches.approx_daily_coverage(read_metrics(spark, data_dir))


@query
def series_gaps(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report each series' missing hours, longest gap and time since its last record."""
    return incidents.series_gaps(read_metrics(spark, data_dir), **options)


@query
def error_hours_burn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's burn rate over hours with errors to detect missing targets."""
    return quality.error_hours_burn_rate(read_metrics(spark, data_dir))


@query
def records_per_service(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the services with the most stored rows."""
    return quality.records_per_service(read_metrics(spark, data_dir), **options)


@query
def sample_rows(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return a few stored rows to spot-check a load."""
    return quality.sample_rows(read_metrics(spark, data_dir), **options)


@query
def load_health_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with an unhealthy error budget and rows with a high burn rate."""
    return quality.load_health_counts(read_metrics(spark, data_dir))


@query
def load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between event hour and ingestion time for each application."""
    return distributions.load_delays(read_metrics(spark, data_dir))


def _read_tables(
    spark: SparkSession, data_dir: str, *log_layouts: Layout, read=DataFolder.read
) -> quality.Tables:
    """Read the hourly table and the given log tables. Missing log tables map to `None`."""
    folder = DataFolder(spark, data_dir)
    return {
        layout.name: (
            read(folder, layout)
            if layout not in log_layouts or folder.holds(layout)
            else None
        )
        for layout in (layouts.METRICS, *log_layouts)
    }
