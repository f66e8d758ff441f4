"""Per-series history: daily metrics from the hourly and daily feeds, and SLO target changes.

Rows are first deduplicated by series and time, so each window partition holds a single series
with no duplicates.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    last,
    lit,
    struct,
    try_divide,
    try_sum,
    unix_date,
    when,
    xxhash64,
)

from emberline.functions.measures import zero_if_null, total
from emberline.functions.times import has_timestamp, utc_date
from emberline.operators.grouping import SERIES_COLUMNS, group_by_series
from emberline.operators.selection import filter_by_service
from emberline.operators.skew import MAX_GROUP_ROWS, choose_join_strategy
from emberline.operators.versions import latest_per_key
from emberline.schema import HOUR_KEY
from emberline.sources.scratch import checkpoint_rows

TARGET_COLUMNS = (
    "short_target_slo",
    "aspirational_slo",
    "response_slo",
    "aspirational_response_slo",
    "response_target_percent",
    "aspirational_response_target_percent",
)

_DAY_KEY = (*SERIES_COLUMNS, "metric_date")
_SERIES_KEY = ("application_id", "transaction_name")


def is_usable_record() -> Column:
    """Check whether a daily record has a service name and a valid record time."""
    return coalesce(
        col("service_name").isNotNull() & has_timestamp("record_time"), lit(False)
    )


def daily_history(
    metrics: DataFrame, records: DataFrame, time_window_days: int = 30
) -> DataFrame:
    """Return one row per series and date, with availability over a trailing window of days.

    Each date uses the latest version of its hourly rows, falling back to the most recently
    fetched daily record if there are none. The columns ending in `_30d` cover
    `time_window_days`.
    """
    if time_window_days < 1:
        raise ValueError("time_window_days must be at least 1")
    count_aliases = {"total_count": "total_requests", "error_count": "total_errors"}
    latest_hours = latest_per_key(
        metrics.where(has_timestamp()), HOUR_KEY, ["ingestion_time", *count_aliases]
    )
    hourly = group_by_series(latest_hours, utc_date().alias("metric_date")).agg(
        lit("hourly").alias("source"),
        *(total(name).alias(alias) for name, alias in count_aliases.items()),
    )
    fetch_order = ("fetched_at", "page_id", "record_index")
    daily = records.where(is_usable_record()).select(
        *SERIES_COLUMNS,
        utc_date("record_time").alias("metric_date"),
        lit("daily").alias("source"),
        *(
            zero_if_null(name).try_cast("long").alias(alias)
            for name, alias in count_aliases.items()
        ),
        *fetch_order,
    )
    combined = hourly.unionByName(daily, allowMissingColumns=True)
    # "hourly" sorts after "daily", so it takes precedence.
    days = latest_per_key(combined, _DAY_KEY, ["source", *fetch_order]).drop(
        *fetch_order
    )
    series_window = Window.partitionBy(*SERIES_COLUMNS).orderBy(
        unix_date("metric_date")
    )
    trailing_window = series_window.rangeBetween(1 - time_window_days, 0)
    requests, errors = (
        try_sum(name).over(trailing_window) for name in count_aliases.values()
    )
    return days.withColumns(
        {
            "days_30d": count("*").over(trailing_window),
            "requests_30d": requests,
            "errors_30d": errors,
        }
    ).withColumn(
        "availability_30d", 100 - 100 * try_divide("errors_30d", "requests_30d")
    )


def target_changes(
    metrics: DataFrame,
    service_name: str | None = None,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return a row whenever one of a series' `TARGET_COLUMNS` differs from its last known value.

    A 0 means the target is missing and is skipped, so 98, 0, 98, 95 contains one change. For rows
    with the same timestamp, the most recently ingested value is used.

    Only series with a varying target are sorted, and deduplication and the window share one
    shuffle. Skewed series (over `max_group_rows` rows) are deduplicated map-side instead.
    """
    target_rows = (
        filter_by_service(metrics, service_name)
        .where(has_timestamp())
        .select(
            *HOUR_KEY,
            "ingestion_time",
            *TARGET_COLUMNS,
            xxhash64(*_SERIES_KEY).alias("series"),
        )
    )
    varying_series = checkpoint_rows(_find_series_with_varying_targets(target_rows))
    total_rows, largest_series_rows = varying_series.agg(
        total("rows"), zero_if_null(F.max("rows"))
    ).first()
    join = choose_join_strategy(varying_series)
    is_skewed = col("rows") > max_group_rows

    # AQE sizes partitions by compressed bytes, which would put too many of these rows in one task.
    default_parallelism = metrics.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(total_rows / max_group_rows), default_parallelism)
    non_skewed_rows = join(target_rows, varying_series.where(~is_skewed), ["series"])
    changes = _detect_target_changes(
        non_skewed_rows.repartition(num_partitions, *_SERIES_KEY)
    )
    if largest_series_rows <= max_group_rows:
        return changes
    return changes.unionByName(
        _detect_target_changes(
            join(target_rows, varying_series.where(is_skewed), ["series"])
        )
    )


def _find_series_with_varying_targets(df: DataFrame) -> DataFrame:
    """Return each `series` hash with multiple values for any target, and its row count (`rows`).

    The hash is a compact, non-null join key. A collision at worst retains an unchanged series.
    """
    varies_sql = " OR ".join(
        f"min(nullif({name}, 0)) != max(nullif({name}, 0))" for name in TARGET_COLUMNS
    )
    return (
        df.groupBy("series")
        .agg(count("*").alias("rows"), expr(varies_sql).alias("varies"))
        .where("varies")
        .drop("varies")
    )


def _detect_target_changes(df: DataFrame) -> DataFrame:
    """Detect target changes. The input must contain complete series with valid timestamps."""
    latest_targets = (
        F.max(when(col(name) != 0, struct("ingestion_time", name)))[name].alias(name)
        for name in TARGET_COLUMNS
    )
    series_window = Window.partitionBy(*SERIES_COLUMNS).orderBy("timestamp")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)

    def build_transition(name: str) -> Column:
        observed_at = when(col(name).isNotNull(), col("timestamp"))
        return struct(
            lit(name).alias("target_name"),
            col("timestamp").alias("changed_at"),
            last(observed_at, ignorenulls=True)
            .over(preceding_window)
            .alias("previous_time"),
            last(name, ignorenulls=True).over(preceding_window).alias("old_value"),
            col(name).alias("new_value"),
        )

    return (
        group_by_series(df, "timestamp")
        .agg(*latest_targets)
        .select(
            *SERIES_COLUMNS,
            array(*map(build_transition, TARGET_COLUMNS)).alias("steps"),
        )
        .select(*SERIES_COLUMNS, inline("steps"))
        .where("old_value != new_value")
    )
