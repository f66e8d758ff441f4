"""Direct access to the hourly table of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import access
from emberline.plans.catalog import query
from emberline.sources.folder import read_metrics

ROWS_BY_HEALTH = """
SELECT transaction_name, eb_health, response_health,
       count(*) AS hourly_rows, avg(error_rate) AS avg_error_rate
FROM transaction_metrics
GROUP BY transaction_name, eb_health, response_health
"""


@query
def sql_query(
    spark: SparkSession, data_dir: str, statement: str = ROWS_BY_HEALTH
) -> DataFrame:
    """Any read-only SQL on `transaction_metrics`; by default each service's rows by health."""
    return access.sql_query(read_metrics(spark, data_dir), statement)


@query
def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest timestamps in the table."""
    return access.time_range(read_metrics(spark, data_dir))


@query
def all_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all services that have metrics."""
    return access.all_services(read_metrics(spark, data_dir))


@query
def service_log_view(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the hourly rows in a time range, using the service log column names."""
    return access.service_log_view(read_metrics(spark, data_dir), **options)
