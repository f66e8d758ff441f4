"""Gaps-and-islands reports on consecutive breached hours and missing hours.

Both reports first aggregate to at most one row per series and hour. Each window partition
therefore holds at most 8,784 rows per year of data, regardless of duplicates in the input.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_remove,
    array_size,
    col,
    count,
    lag,
    row_number,
    when,
)

from emberline.functions.measures import zero_if_null, total
from emberline.functions.times import to_epoch_hour, hour_start, has_timestamp
from emberline.operators.grouping import (
    SERIES_COLUMNS,
    group_by_series,
    build_hour_masks,
)
from emberline.operators.selection import filter_by_service


def breach_episodes(metrics: DataFrame, service_name: str | None = None) -> DataFrame:
    """Group consecutive breached hours of each series into incidents."""
    breaches = filter_by_service(metrics, service_name).where(
        "eb_breached OR response_breached"
    )
    breached_hours = group_by_series(
        breaches.where(has_timestamp()), to_epoch_hour().alias("hour")
    ).agg(
        *(
            F.max(name).alias(name)
            for name in (
                "eb_breached",
                "response_breached",
                "error_rate",
                "error_count",
            )
        )
    )
    # Hour minus row number is constant across consecutive hours, so it identifies the episode.
    episode_id = col("hour") - row_number().over(
        Window.partitionBy(*SERIES_COLUMNS).orderBy("hour")
    )
    breach_kind = (
        when(~F.max("response_breached"), "error")
        .when(~F.max("eb_breached"), "latency")
        .otherwise("both")
    )
    episodes = (
        breached_hours.withColumn("run", episode_id)
        .groupBy(*SERIES_COLUMNS, "run")
        .agg(
            hour_start(F.min("hour")).alias("start_hour"),
            hour_start(F.max("hour")).alias("end_hour"),
            count("*").alias("breached_hours"),
            breach_kind.alias("breach_kind"),
            F.max("error_rate").alias("peak_error_rate"),
            total("error_count").alias("total_errors"),
        )
    )
    is_ongoing = to_epoch_hour("end_hour") == _latest_hour(metrics)
    return episodes.withColumn("is_ongoing", is_ongoing).drop("run")


def series_gaps(metrics: DataFrame, service_name: str | None = None) -> DataFrame:
    """Report each series' missing hours, longest gap and hours since its last observation."""
    timestamped_rows = metrics.where(has_timestamp())
    hour_buckets = build_hour_masks(
        filter_by_service(timestamped_rows, service_name)
    ).selectExpr(
        *SERIES_COLUMNS,
        "bit_count(mask) AS observed",
        "64 * stretch + instr(reverse(bin(mask)), '1') - 1 AS first",
        "64 * stretch + length(bin(mask)) - 1 AS last",
        "transform(split(btrim(bin(mask), '0'), '1+'), zeros -> bigint(length(zeros))) AS gaps",
    )
    series_window = Window.partitionBy(*SERIES_COLUMNS).orderBy("first")
    preceding_gap = col("first") - lag("last").over(series_window) - 1
    gap_stats = (
        hour_buckets.withColumn(
            "gaps", array_append("gaps", zero_if_null(preceding_gap))
        )
        .groupBy(*SERIES_COLUMNS)
        .agg(
            hour_start(F.min("first")).alias("first_hour"),
            hour_start(F.max("last")).alias("last_hour"),
            F.sum("observed").alias("observed_hours"),
            (F.max("last") - F.min("first") + 1 - F.sum("observed")).alias(
                "missing_hours"
            ),
            F.sum(array_size(array_remove("gaps", 0))).alias("gap_count"),
            F.max(array_max("gaps")).alias("longest_gap_hours"),
        )
    )
    hours_since_last_seen = _latest_hour(timestamped_rows) - to_epoch_hour("last_hour")
    return gap_stats.withColumn("silent_hours", hours_since_last_seen.cast("long"))


def _latest_hour(metrics: DataFrame) -> Column:
    return (
        metrics.agg(F.max("timestamp").alias("timestamp"))
        .select(to_epoch_hour())
        .scalar()
    )
