"""Distributions of error rate, latency and load delay over the full history."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_percentile, col, count, expr

from emberline.functions.measures import stable_stddev, named_exprs, total
from emberline.functions.times import to_epoch_hour, hour_start, has_timestamp
from emberline.operators.grouping import SERVICE_COLUMN, service_column
from emberline.operators.selection import filter_by_service
from emberline.operators.skew import (
    MAX_GROUP_ROWS,
    cumulative_counts,
    split_skewed_keys,
)

MEASURES = ("error_rate", "response_time")
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

_LOAD_MEASURES = ("delay", "first_load")
_MOMENTS = ("mean", "std", "min", "max")


def historical_stats(
    metrics: DataFrame,
    service_name: str | None = None,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute summary statistics, exact interpolated percentiles and traffic for each service.

    Services with up to `max_group_rows` rows are sorted in memory. Larger services use distributed
    ranking, which gives the same result.
    """
    measures_df = _select_measures(metrics, service_name)
    non_skewed_df, skewed_df = split_skewed_keys(
        measures_df, SERVICE_COLUMN, max_group_rows
    )
    agg_exprs = [
        *named_exprs(
            data_points="count(*)",
            first_time="min(timestamp)",
            last_time="max(timestamp)",
        ),
        *(stat for measure in MEASURES for stat in _min_mean_max(measure, measure)),
        *(stable_stddev(measure).alias(f"{measure}_std") for measure in MEASURES),
        total("total_count").alias("total_requests"),
        *named_exprs(
            avg_requests_per_period="avg(total_count)",
            peak_requests="try_cast(max(total_count) AS bigint)",
            min_requests="try_cast(min(total_count) AS bigint)",
        ),
    ]
    stats_df = _with_percentiles_in_memory(non_skewed_df, agg_exprs)
    if skewed_df is not None:
        skewed_stats_df = skewed_df.groupBy(SERVICE_COLUMN).agg(*agg_exprs)
        values_df = skewed_df.unpivot(
            SERVICE_COLUMN, list(MEASURES), "measure", "value"
        )
        percentiles_df = _percentiles_by_rank(values_df, SERVICE_COLUMN, MEASURES)
        stats_df = stats_df.unionByName(
            skewed_stats_df.join(percentiles_df, SERVICE_COLUMN, "left")
        )
    return stats_df.selectExpr(
        SERVICE_COLUMN,
        "data_points",
        "first_time",
        "last_time",
        *(
            f"{measure}_{name}"
            for measure in MEASURES
            for name in (*_MOMENTS, *PERCENTILES)
        ),
        "total_requests",
        "avg_requests_per_period",
        "peak_requests",
        "min_requests",
    )


def approx_historical_percentiles(
    metrics: DataFrame, service_name: str | None = None, rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles in one pass using mergeable sketches, accurate to within `rank_error`."""
    quantiles = list(PERCENTILES.values())
    accuracy = round(1 / rank_error)
    sketches = {name: approx_percentile(name, quantiles, accuracy) for name in MEASURES}
    return (
        _select_measures(metrics, service_name)
        .groupBy(SERVICE_COLUMN)
        .agg(
            count("*").alias("data_points"),
            *(
                estimates[index].alias(f"{measure}_{name}")
                for measure, estimates in sketches.items()
                for index, name in enumerate(PERCENTILES)
            ),
        )
    )


def load_delays(metrics: DataFrame) -> DataFrame:
    """Compute ingestion delay per application, in seconds from the end of each row's hour.

    The `delay` statistics cover all rows. The `first_load` statistics use only the first arrival
    per service and hour, which shows how long reports and rollups should wait. Percentiles are exact.
    """
    group_key = "application_id"
    delay_seconds = (col("ingestion_time") - hour_start(to_epoch_hour() + 1)).cast(
        "decimal(18, 6)"
    )
    delays_df = metrics.where(has_timestamp()).withColumn(
        "value", delay_seconds.cast("double")
    )
    by_service_hour = delays_df.groupBy(group_key, "transaction_name", to_epoch_hour())
    first_loads_df = by_service_hour.agg(F.min("value").alias("value"))
    values_df = delays_df.selectExpr(group_key, "'delay' AS measure", "value").union(
        first_loads_df.selectExpr(group_key, "'first_load'", "value")
    )
    delay_sql, first_load_sql = (
        f"if(measure = '{name}', value, NULL)" for name in _LOAD_MEASURES
    )
    stats_df = values_df.groupBy(group_key).agg(
        *_min_mean_max("delay", delay_sql),
        *named_exprs(
            hourly_rows=f"count({delay_sql})",
            service_hours=f"count({first_load_sql})",
            first_load_max=f"max({first_load_sql})",
        ),
    )
    return stats_df.join(
        _percentiles_by_rank(values_df, group_key, _LOAD_MEASURES), group_key
    ).select(
        group_key,
        "hourly_rows",
        *(f"delay_{name}" for name in ("min", "mean", *PERCENTILES, "max")),
        "service_hours",
        "first_load_p95",
        "first_load_max",
    )


def _select_measures(metrics: DataFrame, service_name: str | None) -> DataFrame:
    return filter_by_service(metrics, service_name).select(
        service_column(),
        "timestamp",
        "total_count",
        "error_rate",
        col("avg_response_time").alias("response_time"),
    )


def _min_mean_max(prefix: str, value_sql: str) -> list[Column]:
    return named_exprs(
        **{
            f"{prefix}_{stat}": f"{stat}({value_sql})"
            for stat in ("min", "mean", "max")
        }
    )


def _interpolate(position: str, lower: str, upper: str) -> str:
    """Build SQL that linearly interpolates between the values at the floor and ceiling of `position`."""
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"


def _with_percentiles_in_memory(df: DataFrame, agg_exprs: list[Column]) -> DataFrame:
    """Compute aggregates and percentiles for services that `split_skewed_keys` found fit in an array."""

    def build_percentile_sql(measure: str, quantile: float) -> str:
        position = f"{quantile}D * (array_size({measure}) - 1)"
        bounds = (
            f"get({measure}, int({round_fn}({position})))"
            for round_fn in ("floor", "ceil")
        )
        return _interpolate(position, *bounds)

    sorted_arrays = named_exprs(
        **{measure: f"sort_array(collect_list({measure}))" for measure in MEASURES}
    )
    return (
        df.groupBy(SERVICE_COLUMN)
        .agg(*agg_exprs, *sorted_arrays)
        .selectExpr("*", *_percentile_exprs(build_percentile_sql))
        .drop(*MEASURES)
    )


def _percentiles_by_rank(
    values_df: DataFrame, group_key: str, measures: Sequence[str]
) -> DataFrame:
    """Compute percentiles from `(group_key, measure, value)` rows for groups of any size.

    The value at a given index is the smallest one whose cumulative count exceeds that index.
    """

    def build_percentile_sql(measure: str, quantile: float) -> str:
        position = f"if(measure = '{measure}', {quantile}D * (key_rows - 1), NULL)"
        bounds = (
            f"min(if(rows_up_to > {round_fn}({position}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return _interpolate(f"max({position})", *bounds)

    ranked_df = cumulative_counts(
        values_df.where("value IS NOT NULL"), [group_key, "measure"], "value"
    )
    return ranked_df.groupBy(group_key).agg(
        *map(expr, _percentile_exprs(build_percentile_sql, measures))
    )


def _percentile_exprs(
    build_percentile_sql: Callable[[str, float], str],
    measures: Sequence[str] = MEASURES,
) -> list[str]:
    return [
        f"{build_percentile_sql(measure, quantile)} AS {measure}_{name}"
        for measure in measures
        for name, quantile in PERCENTILES.items()
    ]
