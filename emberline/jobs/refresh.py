"""Fully refresh the log tables and the daily table from a new export.

An invalid hit, record or page never fails a load: it is quarantined with a reason and counted.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from emberline.operators.daily_records import read_daily_records
from emberline.operators.quality import health_counts
from emberline.operators.search_hits import read_hits
from emberline.session import default_settings
from emberline.sources import layouts
from emberline.sources.folder import DataFolder
from emberline.sources.scratch import cached
from emberline.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    """Loaded and skipped row counts for a refresh, with a breakdown by skip reason."""

    rows_loaded: int
    rows_skipped: int
    skipped_by_reason: dict[str, int]


@dataclass(frozen=True)
class DailyRefreshReport:
    """Result of a daily table refresh, with basic health metrics for the loaded rows."""

    refresh: RefreshReport
    services_loaded: int
    unhealthy_rows: int
    high_burn_rows: int


def refresh_logs(
    exports: DataFrame, folder: DataFolder, log_kind: str
) -> RefreshReport:
    """Overwrite the `service` or `error` log table with valid hits from exports of that kind."""
    layout = layouts.LOGS_BY_KIND[log_kind]
    hits = read_hits(exports.where(col("log_kind") == log_kind), layout.columns)
    quarantine_layout = layouts.INVALID_HITS_BY_KIND[log_kind]
    return _overwrite_table_and_quarantine(
        hits, folder.table(layout), folder.table(quarantine_layout)
    )


def split_hits(exports: DataFrame, folder: DataFolder) -> RefreshReport:
    """Split all exported hits into `valid_hits` and `invalid_hits`; log tables are unchanged."""
    return _overwrite_table_and_quarantine(
        read_hits(exports),
        folder.table(layouts.VALID_HITS),
        folder.table(layouts.INVALID_HITS),
    )


def refresh_daily_records(pages: DataFrame, folder: DataFolder) -> DailyRefreshReport:
    """Overwrite the daily table with the records that have all required fields."""
    table = folder.table(layouts.DAILY_RECORDS)
    quarantine = folder.table(layouts.REJECTED_DAILY_RECORDS)
    refresh_report = _overwrite_table_and_quarantine(
        read_daily_records(pages), table, quarantine
    )
    service_count = count_distinct("service_name").alias("services")
    health = table.read().agg(service_count, *health_counts(col("burn_rate"))).first()
    report = DailyRefreshReport(
        refresh_report, health.services, health.unhealthy_rows, health.high_burn_rows
    )
    log.info("%s", report)
    return report


def _overwrite_table_and_quarantine(
    df: DataFrame, table: Table, quarantine: Table
) -> RefreshReport:
    """Overwrite `table` with the rows whose `reason` is null and `quarantine` with the rest."""
    with default_settings(df.sparkSession), cached(df):
        counts_by_reason = dict(df.groupBy("reason").count().collect())
        quarantine.replace(df.where("reason IS NOT NULL"))
        table.replace(df.where("reason IS NULL"))
    rows_loaded = counts_by_reason.pop(None, 0)
    report = RefreshReport(
        rows_loaded,
        sum(counts_by_reason.values()),
        dict(sorted(counts_by_reason.items())),
    )
    log.info("%s: %s", table.layout.name, report)
    return report
