"""Reports on the error log."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import errors, sketches
from emberline.plans.catalog import query
from emberline.sources import layouts
from emberline.sources.folder import DataFolder, read_metrics


@query
def top_errors(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the most frequent error codes across all services."""
    return errors.top_errors(_read_error_logs(spark, data_dir), **options)


@query
def error_code_distribution(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each error code's count and share of errors in the last 30 minutes."""
    return errors.error_code_distribution(_read_error_logs(spark, data_dir), **options)


@query
def error_details_by_code(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the latest full log entries for each error code."""
    return errors.error_details_by_code(_read_error_logs(spark, data_dir), **options)


@query
def frequent_error_sources(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the most frequent (service, error code) pairs with approximate counts."""
    return sketches.frequent_error_sources(_read_error_logs(spark, data_dir), **options)


@query
def degrading_error_codes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare each degrading service's error codes week over week."""
    return errors.degrading_error_codes(
        read_metrics(spark, data_dir), _read_error_logs(spark, data_dir), **options
    )


@query
def anomaly_error_context(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each hour in which a service's error rate spiked, with the errors it logged."""
    return errors.anomaly_error_context(
        read_metrics(spark, data_dir), _read_error_logs(spark, data_dir), **options
    )


def _read_error_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read(layouts.ERROR_LOGS)
