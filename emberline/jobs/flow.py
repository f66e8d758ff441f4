"""Incremental topic ingestion and the end-to-end pipeline from saved API responses."""

import logging
from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from emberline.jobs.load import UpsertReport, create_metrics_table
from emberline.jobs.publish import PublishReport, publish_responses
from emberline.sources import layouts
from emberline.sources.folder import DataFolder
from emberline.sources.topics import Topic
from emberline.streaming.ingest import start_ingest, start_upserts

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Ingestion counts and post-load statistics for the hourly table."""

    messages_read: int
    malformed_messages: int
    rows_loaded: int
    rows_after: int
    services: int
    min_time: datetime | None
    max_time: datetime | None


@dataclass(frozen=True)
class FlowReport:
    """Combined results of the publish and load steps."""

    published: PublishReport
    loaded: LoadReport


def load_new_messages(topic: Topic, folder: DataFolder) -> LoadReport:
    """Append messages not yet consumed by a load or the ingest stream, and verify the row count."""
    rows_before = create_metrics_table(folder)
    batch_counts = []
    start_ingest(
        topic.read_stream(), folder, on_load=batch_counts.append
    ).awaitTermination()
    table_stats = folder.read(layouts.METRICS).selectExpr(
        "count(*)",
        "count(DISTINCT transaction_name)",
        "min(timestamp)",
        "max(timestamp)",
    )
    report = LoadReport(
        sum(counts.messages_read for counts in batch_counts),
        sum(counts.malformed_messages for counts in batch_counts),
        sum(counts.series_items for counts in batch_counts),
        *table_stats.first(),
    )
    if report.rows_after != rows_before + report.rows_loaded:
        raise RuntimeError(
            f"The table held {rows_before} rows, which does not match {report}"
        )
    log.info("%s", report)
    return report


def upsert_new_messages(topic: Topic, folder: DataFolder) -> UpsertReport:
    """Upsert messages not consumed by a previous upsert. Nothing is written if there are none."""
    batch_reports = [UpsertReport(0, 0, 0, 0)]
    start_upserts(
        topic.read_stream(), folder, on_merge=batch_reports.append
    ).awaitTermination()
    return UpsertReport(*map(sum, zip(*map(astuple, batch_reports), strict=True)))


def publish_and_load(
    responses: DataFrame, topic: Topic, folder: DataFolder
) -> FlowReport:
    """Publish responses, then load all new messages from the topic."""
    return FlowReport(
        publish_responses(responses, topic, folder), load_new_messages(topic, folder)
    )
