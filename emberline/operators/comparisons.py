"""Side-by-side comparison of selected services."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode

from emberline.operators.grouping import SERVICE_COLUMN, service_profile
from emberline.operators.skew import join_summary


def compare_services(metrics: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare services for a batch of requests, each with a `request_id` and `service_names`.

    Returns one row per listed name, indexed by `list_index`, with statistics over the service's
    full history and its latest targets. Unknown names are skipped and duplicates are preserved.
    """
    requested_df = requests.select(
        "request_id", posexplode("service_names").alias("list_index", SERVICE_COLUMN)
    )
    stats_df = _aggregate_service_stats(metrics)
    return join_summary(requested_df, stats_df, [SERVICE_COLUMN]).select(
        "request_id", "list_index", *stats_df.columns
    )


def compare_named_services(
    metrics: DataFrame, service_names: Sequence[str]
) -> DataFrame:
    """Compare the given services in input order, reading only their rows."""
    names = list(service_names)
    stats_df = _aggregate_service_stats(
        metrics.where(col("transaction_name").isin(names))
    )
    indexed_names = posexplode(lit(names).cast("array<string>")).alias(
        "list_index", "listed_name"
    )
    return (
        stats_df.select(indexed_names, "*")
        .where(col("listed_name") == col(SERVICE_COLUMN))
        .drop("listed_name")
        .orderBy("list_index")
    )


def _aggregate_service_stats(metrics: DataFrame) -> DataFrame:
    return service_profile(
        metrics,
        newest=["short_target_slo", "response_slo"],
        means=["error_rate", "avg_response_time"],
        totals=["total_count", "error_count"],
    ).selectExpr(
        SERVICE_COLUMN,
        "error_rate AS avg_error_rate",
        "avg_response_time",
        "total_count AS total_requests",
        "error_count AS total_errors",
        "short_target_slo AS error_rate_target",
        "response_slo AS response_time_target",
    )
