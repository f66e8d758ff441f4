"""Per-service latency baselines with outliers removed."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, nullif

from emberline.functions.measures import stable_stddev
from emberline.operators.grouping import SERVICE_COLUMN, service_column
from emberline.operators.outliers import THRESHOLD_STD
from emberline.operators.selection import filter_by_service
from emberline.operators.skew import choose_join_strategy
from emberline.sources.scratch import cached, checkpoint_rows

# Keep values exactly on the threshold, regardless of floating-point summation order.
_TOLERANCE = 1 + 1e-9


def clipped_baselines(
    metrics: DataFrame,
    service_name: str | None = None,
    threshold_std: float = THRESHOLD_STD,
    max_passes: int = 10,
) -> DataFrame:
    """Compute each service's baseline latency by iterative sigma clipping.

    A large incident inflates the standard deviation and masks smaller ones, so each pass drops
    values more than `threshold_std` standard deviations from the mean of the remaining values.
    The `rounds` column counts the passes that dropped any. Hours without requests have no latency
    and are ignored.

    The retained values always form one interval, so only its bounds are carried between passes.
    Each pass is a single aggregation over the services that still have outliers, regardless of size.
    """
    if threshold_std < 1 or max_passes < 1:
        raise ValueError("threshold_std and max_passes must be at least 1")
    latency_df = (
        filter_by_service(metrics, service_name)
        .where("total_count > 0 AND avg_response_time IS NOT NULL")
        .select(service_column(), col("avg_response_time").alias("latency"))
    )
    agg_exprs = (
        count("*").alias("kept_points"),
        avg("latency").alias("baseline_mean"),
        stable_stddev("latency").alias("baseline_std"),
        F.min("latency").alias("least"),
        F.max("latency").alias("greatest"),
    )
    max_deviation = threshold_std * _TOLERANCE * nullif("baseline_std", lit(0.0))
    lower_bound = greatest("least", col("baseline_mean") - max_deviation)
    upper_bound = least("greatest", col("baseline_mean") + max_deviation)
    has_outlier = (col("least") < lower_bound) | (upper_bound < col("greatest"))
    with cached(latency_df):
        stats_df = latency_df.groupBy(SERVICE_COLUMN).agg(
            count("*").alias("data_points"), *agg_exprs
        )
        stats_df, converged_dfs = (
            checkpoint_rows(stats_df.withColumn("rounds", lit(0))),
            [],
        )
        join_fn = choose_join_strategy(stats_df)
        while (
            len(converged_dfs) < max_passes
            and not stats_df.where(has_outlier).isEmpty()
        ):
            converged_dfs.append(stats_df.where(~has_outlier))
            bounds_df = stats_df.where(has_outlier).select(
                SERVICE_COLUMN,
                "data_points",
                lower_bound.alias("low"),
                upper_bound.alias("high"),
            )
            inliers_df = join_fn(latency_df, bounds_df, [SERVICE_COLUMN]).where(
                "latency BETWEEN low AND high"
            )
            stats_df = inliers_df.groupBy(SERVICE_COLUMN, "data_points").agg(*agg_exprs)
            stats_df = checkpoint_rows(
                stats_df.withColumn("rounds", lit(len(converged_dfs)))
            )
    return reduce(DataFrame.union, converged_dfs, stats_df).select(
        SERVICE_COLUMN,
        "data_points",
        "kept_points",
        "rounds",
        "baseline_mean",
        "baseline_std",
    )
