"""Direct query access to the hourly metrics table."""

import re
import uuid
from datetime import datetime, timedelta

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.grouping import SERVICE_COLUMN, service_column
from emberline.operators.selection import between, filter_by_service, resolve_window_end
from emberline.schema import LOG_COLUMN_NAMES

_LOG_VIEW_COLUMNS = (
    "transaction_name",
    "timestamp",
    "total_count",
    "error_count",
    "error_rate",
    "avg_response_time",
    "percentile_50",
    "percentile_95",
    "percentile_99",
    "short_target_slo",
    "response_slo",
)

_WHITESPACE_OR_COMMENTS = r"(?:\s|--[^\n\r\\]*+[\n\r]|/\*(?:(?!/\*).)*?\*/)*+"
_EXPLAIN_PATTERN = re.compile(
    rf"(?is)\A{_WHITESPACE_OR_COMMENTS}EXPLAIN\b({_WHITESPACE_OR_COMMENTS}(EXTENDED|FORMATTED|CODEGEN|COST)\b)?"
)
_DESCRIBE_OR_SHOW_PATTERN = re.compile(
    rf"(?is){_WHITESPACE_OR_COMMENTS}(?:DESC|DESCRIBE|SHOW)\b"
)


def sql_query(metrics: DataFrame, statement: str) -> DataFrame:
    """Run one read-only Spark SQL statement in which the rows are known as `transaction_metrics`.

    That is a query, a `DESCRIBE` or a `SHOW`, or an `EXPLAIN` of one. Anything that would change a
    table or a setting is refused before it runs. This is a guard against mistakes and not a
    sandbox: a query can call every built-in function.

    A result with `transaction_name` but no `service_name` gets the latter as a copy.
    """
    session = _session_with_view(metrics, "transaction_metrics")
    inner_statement = _EXPLAIN_PATTERN.sub("", statement)
    try:
        if not _DESCRIBE_OR_SHOW_PATTERN.match(inner_statement):
            # Spark's grammar only accepts a query inside parentheses.
            session.sql(f"DESCRIBE QUERY (\n{inner_statement.replace(';', ' ')}\n)")
        result_df = session.sql(statement)
    except ParseException as error:
        raise ValueError(f"Not a single read-only statement: {error}") from error
    if (
        "transaction_name" in result_df.columns
        and SERVICE_COLUMN not in result_df.columns
    ):
        return result_df.select("*", service_column())
    return result_df


def time_range(metrics: DataFrame) -> DataFrame:
    """Return the min and max timestamp as a single row; both are null for an empty table."""
    return metrics.agg(
        F.min("timestamp").alias("min_time"), F.max("timestamp").alias("max_time")
    )


def all_services(metrics: DataFrame) -> DataFrame:
    """Return the distinct service names."""
    return metrics.select(service_column()).distinct()


def service_log_view(
    metrics: DataFrame,
    service_name: str | None = None,
    start_time: datetime | None = None,
    end_time: datetime | None = None,
    time_window_days: int = 12,
) -> DataFrame:
    """Return hourly rows in an inclusive time range, using the service log column names.

    By default, the range ends at the table's latest timestamp and spans `time_window_days`.
    """
    window_end = resolve_window_end(metrics, end_time)
    window_df = between(
        metrics, start_time or window_end - timedelta(days=time_window_days), window_end
    )
    return filter_by_service(window_df, service_name).selectExpr(
        *(f"{name} AS {LOG_COLUMN_NAMES.get(name, name)}" for name in _LOG_VIEW_COLUMNS)
    )


def _session_with_view(df: DataFrame, view_name: str) -> SparkSession:
    """Register `df` as a temp view in a new session with the caller's config, avoiding name clashes."""
    spark = df.sparkSession
    global_view_name = f"rows_{uuid.uuid4().hex}"
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    # Dropping a view uncaches its underlying DataFrame, so register a derived one instead.
    df.where("true").createGlobalTempView(global_view_name)
    try:
        database = spark.conf.get("spark.sql.globalTempDatabase")
        session.table(f"{database}.{global_view_name}").createTempView(view_name)
    finally:
        spark.catalog.dropGlobalTempView(global_view_name)
    return session
