"""Deduplicate and upsert hourly metrics by selecting one version of each hour."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    unix_date,
    when,
    xxhash64,
)

from emberline.functions.measures import total
from emberline.functions.times import has_timestamp, utc_date
from emberline.operators.grouping import SERVICE_COLUMN, group_by_service
from emberline.operators.messages import PRECEDENCE_COLUMNS
from emberline.operators.selection import filter_undated
from emberline.operators.skew import MAX_GROUP_ROWS, split_skewed_keys
from emberline.schema import HOUR_KEY, METRICS

# Stored rows for the same hour are sorted by these columns, descending; the first is the current one.
STORED_PRECEDENCE = (
    "ingestion_time",
    "total_count",
    "error_count",
    "avg_response_time",
)

# Each task sorts its file's rows twice (to rank versions and to write), at about 1 KB per row.
_ROWS_PER_FILE = 100_000
# Tasks that only shuffle full rows or aggregate a few columns can handle more rows.
_ROWS_PER_TASK = 200_000
_CLUSTERED_HOUR = ("cluster", *HOUR_KEY)


@dataclass(frozen=True)
class RewriteSizes:
    """Row counts and skewed keys used to partition a table rewrite.

    `stored_rows` includes undated rows. The other fields cover dated rows, both stored and incoming.
    """

    stored_rows: int
    rows_by_day: dict[int, int]
    crowded_series_days: list[int]


def measure_rewrite_sizes(
    stored: DataFrame,
    incoming: DataFrame | None = None,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> RewriteSizes:
    """Collect row counts and skewed keys for a merge or compaction in one pass over the key columns.

    The driver receives one row per day, plus one per series and day with over `max_group_rows` rows.
    """
    keys_df = stored.selectExpr(*HOUR_KEY, "true AS is_stored")
    if incoming is not None:
        keys_df = keys_df.unionByName(
            incoming.selectExpr(*HOUR_KEY, "false AS is_stored")
        )
    groups = (
        keys_df.select(
            when(has_timestamp(), _day_number()).alias("day"),
            _series_day_hash(),
            "is_stored",
        )
        .groupingSets([["day"], ["day", "cluster"]], "day", "cluster")
        .agg(count("*").alias("rows"), count_if("is_stored").alias("stored"))
        .where(col("cluster").isNull() | (col("rows") > max_group_rows))
        .collect()
    )
    dated_groups = [group for group in groups if group.day is not None]
    return RewriteSizes(
        stored_rows=sum(group.stored for group in groups if group.cluster is None),
        rows_by_day={
            group.day: group.rows for group in dated_groups if group.cluster is None
        },
        crowded_series_days=[
            group.cluster for group in dated_groups if group.cluster is not None
        ],
    )


def latest_per_key(
    rows: DataFrame, keys: Iterable[str], precedence: Iterable[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the precedence columns descending.

    Spark keeps only one row per key in each task before the shuffle, so keys with many versions
    do not cause skew.
    """
    ranked = rows.withColumn(
        "place", row_number().over(_precedence_window(keys, precedence))
    )
    return ranked.where("place = 1").drop("place")


def deduplicate_hours(
    metrics: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Deduplicate by application, service and hour. Undated rows (epoch 0) are all retained.

    The result is clustered by day, so it can be written without another shuffle.
    """
    dated = metrics.where(has_timestamp())
    sizes = measure_rewrite_sizes(dated, max_group_rows=max_group_rows)
    clustered = _repartition_by_cluster(
        dated, HOUR_KEY, STORED_PRECEDENCE, max_group_rows, sizes
    )
    deduplicated = latest_per_key(clustered, _CLUSTERED_HOUR, STORED_PRECEDENCE)
    return deduplicated.drop("cluster").unionByName(filter_undated(metrics))


def merge_hours(
    stored: DataFrame,
    incoming: DataFrame,
    max_group_rows: int = MAX_GROUP_ROWS,
    sizes: RewriteSizes | None = None,
) -> DataFrame:
    """Upsert dated rows, returning one per hour key. Incoming rows take precedence over stored rows.

    Adds the selected row's `message_id` (null for stored rows) and a `merge_action` of `inserted`,
    `updated` or `kept`. The result is partitioned as in `deduplicate_hours`. To avoid an extra
    scan, pass `sizes` if `measure_rewrite_sizes` has already run on exactly these inputs.
    """
    sizes = sizes or measure_rewrite_sizes(stored, incoming, max_group_rows)
    combined = stored.selectExpr(*METRICS, "false AS is_incoming").unionByName(
        incoming.withColumn("is_incoming", lit(True)), allowMissingColumns=True
    )
    precedence = ("is_incoming", *PRECEDENCE_COLUMNS, *STORED_PRECEDENCE)
    rank_window = _precedence_window(_CLUSTERED_HOUR, precedence)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    action = (
        when(~col("is_incoming"), "kept")
        .when(bool_and("is_incoming").over(full_window), "inserted")
        .otherwise("updated")
    )
    dedup_keys = (*HOUR_KEY, "is_incoming")
    return (
        _repartition_by_cluster(
            combined.where(has_timestamp()),
            dedup_keys,
            precedence,
            max_group_rows,
            sizes,
        )
        .withColumns({"place": row_number().over(rank_window), "merge_action": action})
        .where("place = 1")
        .selectExpr(*METRICS, "message_id", "merge_action")
    )


def measure_duplicate_impact(
    before: DataFrame, after: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compare each service's row, request and error counts before and after deduplication.

    `conflicting_hours` counts the hours whose duplicates differ in request or error count.
    """
    has_conflict = expr(
        "min(total_count) < max(total_count) OR min(error_count) < max(error_count)"
    )
    agg_exprs = (
        count("*").alias("versions"),
        F.sum("total_count").alias("total_count"),
        F.sum("error_count").alias("error_count"),
        has_conflict.alias("disagree"),
    )
    totals_before = group_by_service(
        _aggregate_hour_versions(before, agg_exprs, max_group_rows)
    ).agg(
        F.sum("versions").alias("rows_before"),
        total("total_count").alias("requests_before"),
        total("error_count").alias("errors_before"),
        count_if(col("disagree") & has_timestamp()).alias("conflicting_hours"),
    )
    totals_after = group_by_service(after).agg(
        count("*").alias("rows_after"),
        total("total_count").alias("requests_after"),
        total("error_count").alias("errors_after"),
    )
    count_cols = (
        f"{metric}_{stage}"
        for metric in ("rows", "requests", "errors")
        for stage in ("before", "after")
    )
    return totals_before.join(totals_after, SERVICE_COLUMN).select(
        SERVICE_COLUMN, *count_cols, "conflicting_hours"
    )


def estimate_task_count(row_count: int) -> int:
    """Estimate the task count that limits each task to a few hundred MB of hourly rows."""
    return max(math.ceil(row_count / _ROWS_PER_TASK), 1)


def _aggregate_hour_versions(
    rows: DataFrame, agg_exprs: Sequence[Column], max_group_rows: int
) -> DataFrame:
    """Aggregate the versions of each hour, scaling the partition count with the row count.

    Most hours have one version, so map-side aggregation would use a lot of memory for little
    benefit. Only skewed series are partially aggregated before the shuffle.
    """
    non_skewed, skewed = _split_by_series_day(rows, max_group_rows)
    num_partitions = estimate_task_count(rows.count())
    aggregated = (
        non_skewed.repartition(num_partitions, "cluster")
        .groupBy(*_CLUSTERED_HOUR)
        .agg(*agg_exprs)
    )
    if skewed is None:
        return aggregated
    return aggregated.unionByName(skewed.groupBy(*_CLUSTERED_HOUR).agg(*agg_exprs))


def _day_number() -> Column:
    return unix_date(utc_date())


def _series_day_hash() -> Column:
    return xxhash64("application_id", "transaction_name", utc_date()).alias("cluster")


def _split_by_series_day(
    rows: DataFrame, max_group_rows: int, listed: list[int] | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Add `cluster`, a hash of each row's series and day, and split on it with `split_skewed_keys`."""
    keyed = rows.withColumn("cluster", _series_day_hash())
    return split_skewed_keys(keyed, "cluster", max_group_rows, listed=listed)


def _precedence_window(keys: Iterable[str], precedence: Iterable[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*map(desc, precedence))


def _repartition_by_cluster(
    rows: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    max_group_rows: int,
    sizes: RewriteSizes,
) -> DataFrame:
    """Repartition by `cluster`, which maps a subset of one day's series to one output file.

    The rows are wide, so a single shuffle serves both deduplication and file layout. Each cluster
    gets its own partition, so task count grows with the table while task size stays bounded.
    A series with too many rows in a day for one task is first deduplicated by key, then
    redistributed by a hash of the hour key.
    """
    num_files, allocation = _allocate_files_by_day(sizes.rows_by_day)
    df, skewed = _split_by_series_day(rows, max_group_rows, sizes.crowded_series_days)
    if skewed is not None:
        deduplicated = latest_per_key(skewed, keys, precedence)
        df = df.unionByName(deduplicated.withColumn("cluster", xxhash64(*HOUR_KEY)))
    partition_id = (allocation["first"] + pmod("cluster", allocation["files"])).cast(
        "int"
    )
    return df.withColumn("cluster", partition_id).repartitionById(
        max(num_files, 1), "cluster"
    )


def _allocate_files_by_day(rows_by_day: Mapping[int, int]) -> tuple[int, Column]:
    """Return the total file count and a struct of the `first` index and `files` count for a row's day."""
    entries, file_offset = [], 0
    for day_number, row_count in sorted(rows_by_day.items()):
        num_files = math.ceil(row_count / _ROWS_PER_FILE)
        entries.append(f"{day_number}, struct({file_offset}, {num_files})")
        file_offset += num_files
    files_by_day = expr(f"map({', '.join(entries)})").cast(
        "map<int, struct<first: int, files: int>>"
    )
    return file_offset, files_by_day[_day_number()]
