"""Load messages into the hourly table and keep that table deduplicated."""

import logging
import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from emberline.functions.measures import total
from emberline.functions.times import has_timestamp
from emberline.operators import versions
from emberline.operators.messages import (
    decode_messages,
    flatten_series,
    ingest_counts,
    rejected_messages,
    with_load_time,
)
from emberline.operators.selection import filter_undated
from emberline.operators.skew import join_summary
from emberline.schema import MONTH_COLUMN
from emberline.session import default_settings, scan_tasks
from emberline.sources import layouts
from emberline.sources.folder import DataFolder
from emberline.sources.scratch import cached, checkpoint_rows
from emberline.sources.tables import WRITE_COLUMN, Table

log = logging.getLogger(__name__)

_MERGED = "merge"
_COMPACTED = "compact"
_FOLDED = "fold"
_MERGE_ACTIONS = ("inserted", "updated", "kept")
_MESSAGE_KEY_COLUMNS = ("message_id", "published_at")


@dataclass(frozen=True)
class IngestCounts:
    """Message counts by outcome for one load; `series_items` is the number of rows produced."""

    messages_read: int
    malformed_messages: int
    empty_messages: int
    loaded_messages: int
    series_items: int
    epoch_zero_items: int
    unnamed_items: int


@dataclass(frozen=True)
class AppendReport:
    """Hourly table row counts before and after a load, with the load's write label.

    `months` is the table's `monthly_summary` after the load, if requested.
    """

    label: str
    rows_before: int
    rows_after: int
    counts: IngestCounts
    months: DataFrame | None = None


@dataclass(frozen=True)
class UpsertReport:
    """Row counts by merge action in the rewritten partitions, and the malformed message count."""

    inserted: int
    updated: int
    kept: int
    malformed_messages: int


@dataclass(frozen=True)
class CompactionReport:
    """Hourly table row counts before and after a compaction."""

    rows_before: int
    rows_after: int


def create_metrics_table(folder: DataFolder) -> int:
    """Create the hourly table if it does not exist and return its row count."""
    row_count = folder.ensure(layouts.METRICS).count()
    log.info("%s holds %d rows", layouts.METRICS.name, row_count)
    return row_count


def load_batch(
    messages: DataFrame,
    folder: DataFolder,
    label: str,
    load_time: datetime | None = None,
) -> IngestCounts:
    """Append every series item and quarantine malformed messages, at most once per label."""
    with default_settings(messages.sparkSession), cached(
        decode_messages(messages)
    ) as decoded:
        counts = IngestCounts(**ingest_counts(decoded).first().asDict())
        if counts.malformed_messages:
            folder.table(layouts.REJECTED_MESSAGES).append_once(
                rejected_messages(decoded), label
            )
        if counts.series_items:
            metrics = with_load_time(flatten_series(decoded), load_time)
            folder.table(layouts.METRICS).append_once(metrics, label)
    log.info("%s: %s", label, counts)
    return counts


def append_messages(
    messages: DataFrame,
    folder: DataFolder,
    label: str | None = None,
    load_time: datetime | None = None,
    *,
    by_month: bool = False,
) -> AppendReport:
    """Append a backlog in one batch without deduplicating, then validate the row count.

    Pass a `label` to make the load idempotent. With `by_month`, the monthly summary is computed in
    the same pass as the final row count.
    """
    label = f"load-{label or uuid.uuid4().hex}"
    rows_before = create_metrics_table(folder)
    table = folder.table(layouts.METRICS)
    already_loaded = table.has_write(label)
    counts = load_batch(messages, folder, label, load_time)
    if by_month:
        months = checkpoint_rows(monthly_summary(table, label))
        rows_after = sum(
            month.rows_after for month in months.select("rows_after").collect()
        )
    else:
        months, rows_after = None, table.count()
    report = AppendReport(label, rows_before, rows_after, counts, months)
    if report.rows_after != rows_before + (
        0 if already_loaded else counts.series_items
    ):
        raise RuntimeError(f"The table's size does not match the load: {report}")
    return report


def monthly_summary(table: Table, label: str) -> DataFrame:
    """Return monthly row counts before and after the given load, along with current totals."""
    is_new = table.written_by(label)
    return (
        table.read(with_write=True)
        .groupBy(MONTH_COLUMN)
        .agg(
            count_if(~is_new).alias("rows_before"),
            count_if(is_new).alias("rows_added"),
            count("*").alias("rows_after"),
            count_distinct("transaction_name").alias("services"),
            total("total_count").alias("total_requests"),
            total("error_count").alias("total_errors"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )


def quarantine_messages(messages: DataFrame, folder: DataFolder) -> None:
    """Quarantine malformed messages idempotently, without loading the valid ones."""
    rejected = rejected_messages(decode_messages(messages))
    _append_to_quarantine(
        rejected, folder.table(layouts.REJECTED_MESSAGES), _MESSAGE_KEY_COLUMNS
    )


def upsert_messages(
    messages: DataFrame, folder: DataFolder, load_time: datetime | None = None
) -> UpsertReport:
    """Upsert messages into the hourly table: insert new hours, update existing ones, deduplicate.

    Only day partitions with incoming rows, or with appends since their last merge, are rewritten.
    Rows without a valid timestamp are quarantined. The table is updated atomically at the very end,
    so an interrupted run is safe to retry.
    """
    if not folder.holds(layouts.METRICS):
        folder.table(layouts.METRICS).create()
    table = folder.table(layouts.MERGED_METRICS).pinned()
    with default_settings(messages.sparkSession), cached(
        decode_messages(messages)
    ) as decoded:
        rejected = rejected_messages(decoded)
        if malformed_count := rejected.count():
            _append_to_quarantine(
                rejected, folder.table(layouts.REJECTED_MESSAGES), _MESSAGE_KEY_COLUMNS
            )
        incoming = with_load_time(flatten_series(decoded), load_time)
        if table.exists():
            partitions = table.layout.partitions_of(incoming.where(has_timestamp()))
            partitions |= _days_written_since(table, _MERGED)
            existing = table.read(partitions, with_write=True)
        else:
            partitions, existing = (), folder.read(layouts.METRICS).withColumn(
                WRITE_COLUMN, lit("import")
            )
        _append_to_quarantine(
            _get_undated_rows(existing, incoming),
            folder.table(layouts.UNDATED_METRICS),
            ["origin"],
        )
        observation = Observation()
        action_counts = (
            count_if(col("merge_action") == action).alias(action)
            for action in _MERGE_ACTIONS
        )
        sizes = versions.measure_rewrite_sizes(existing, incoming)
        merged = versions.merge_hours(existing, incoming, sizes=sizes).observe(
            observation, *action_counts
        )
        with _limit_rows_per_task(existing.sparkSession, sizes.stored_rows):
            table.replace_partitions(merged, partitions, _MERGED)
    report = UpsertReport(**observation.get, malformed_messages=malformed_count)
    log.info("%s", report)
    return report


def read_last_merge(folder: DataFolder) -> DataFrame:
    """Read the hourly table with each row's action and source message from the latest merge."""
    table = folder.table(layouts.MERGED_METRICS)
    is_rewritten = table.written_by(_MERGED)
    return (
        table.read(with_write=True)
        .withColumns(
            {
                "message_id": when(is_rewritten, col("message_id")),
                "merge_action": when(is_rewritten, col("merge_action")).otherwise(
                    "kept"
                ),
            }
        )
        .drop(WRITE_COLUMN)
    )


def compact_metrics(folder: DataFolder) -> CompactionReport:
    """Deduplicate the hourly table to one row per application, service and hour.

    Day partitions with no appends since their last compaction or merge are skipped.
    """
    original = folder.read(layouts.METRICS)
    table = folder.table(layouts.CLUSTERED_METRICS).pinned()
    if not table.exists():
        with _limit_rows_per_task(original.sparkSession, original.count()):
            table.replace(versions.deduplicate_hours(original), _COMPACTED)
    elif partitions := _days_written_since(table, _COMPACTED, _MERGED):
        existing = table.read(partitions)
        with _limit_rows_per_task(existing.sparkSession, existing.count()):
            table.replace_partitions(
                versions.deduplicate_hours(existing), partitions, _COMPACTED
            )
    report = CompactionReport(original.count(), folder.read(layouts.METRICS).count())
    log.info("%s", report)
    return report


def merge_small_metrics_files(folder: DataFolder) -> int:
    """Rewrite day partitions with multiple writes, keeping all rows; return the partition count.

    Streaming creates small files for each micro-batch, which slow down reports until merged.
    """
    table = folder.table(layouts.METRICS).pinned()
    partitions = [
        partition
        for partition, writes in table.live_writes().items()
        if len(writes) > 1
    ]
    if partitions:
        table.replace_partitions(table.read(partitions), partitions, _FOLDED)
    return len(partitions)


def _limit_rows_per_task(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Return a context manager that sizes scan tasks by row count instead of bytes.

    A task that shuffles to many files holds all its rows in memory, where they take over ten times
    the space they do in Parquet.
    """
    return scan_tasks(spark, versions.estimate_task_count(row_count))


def _append_to_quarantine(
    df: DataFrame, quarantine: Table, key_columns: Sequence[str]
) -> None:
    """Append the rows whose key is not already in the quarantine table."""
    if quarantine.exists():
        existing_keys = (
            quarantine.read().groupBy(*key_columns).agg(lit(True).alias("is_known"))
        )
        df = join_summary(df, existing_keys, key_columns, "left").where(
            "is_known IS NULL"
        )
    quarantine.append(df)


def _get_undated_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union the rows without a valid timestamp; `origin` names their source write or message."""
    message_origin = concat_ws(" ", lit("message"), *_MESSAGE_KEY_COLUMNS)
    return (
        filter_undated(incoming)
        .withColumn("origin", message_origin)
        .unionByName(
            filter_undated(existing).withColumnRenamed(WRITE_COLUMN, "origin"),
            allowMissingColumns=True,
        )
    )


def _days_written_since(table: Table, *labels: str) -> set[str]:
    """Return the partitions whose latest write has none of the given labels."""
    return {
        partition
        for partition, writes in table.live_writes().items()
        if writes[0].label not in labels
    }
