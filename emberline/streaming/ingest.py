"""Streaming ingestion from the message topic into the hourly metrics table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from emberline.jobs.load import IngestCounts, UpsertReport, load_batch, upsert_messages
from emberline.sources import layouts
from emberline.sources.documents import ensure_parallelism
from emberline.sources.folder import DataFolder
from emberline.streaming import runner


def start_ingest(
    messages: DataFrame,
    folder: DataFolder,
    trigger_interval: str | None = None,
    on_load: Callable[[IngestCounts], object] | None = None,
) -> StreamingQuery:
    """Append each message's items exactly once, including late arrivals, and quarantine rejects.

    `on_load` is called with the ingest counts after each micro-batch is written.
    """
    folder.ensure(layouts.METRICS)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        counts = load_batch(ensure_parallelism(batch_df), folder, label)
        if on_load:
            on_load(counts)

    return runner.start(
        messages, folder, layouts.METRICS, write_batch, trigger_interval
    )


def start_upserts(
    messages: DataFrame,
    folder: DataFolder,
    trigger_interval: str | None = None,
    on_merge: Callable[[UpsertReport], object] | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into the hourly table. Replaying a batch leaves metrics unchanged."""

    def write_batch(batch_df: DataFrame, _: str) -> None:
        report = upsert_messages(ensure_parallelism(batch_df), folder)
        if on_merge:
            on_merge(report)

    return runner.start(
        messages, folder, layouts.METRICS, write_batch, trigger_interval, "upserts"
    )
