"""Backfill the daily history table from the older daily feed and the hourly table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from emberline.operators.daily_records import read_daily_records
from emberline.operators.grouping import SERIES_COLUMNS
from emberline.operators.history import daily_history, is_usable_record
from emberline.sources import layouts
from emberline.sources.folder import DataFolder
from emberline.sources.scratch import cached

log = logging.getLogger(__name__)

_INPUT_COLUMNS = (
    "page_id",
    "record_index",
    "fetched_at",
    "record_time",
    "total_count",
    "error_count",
)


@dataclass(frozen=True)
class BackfillReport:
    """Counts of history rows written and of daily feed pages and records skipped."""

    rows_written: int
    unreadable_pages: int
    unusable_records: int


def backfill_daily_history(
    pages: DataFrame, folder: DataFolder, time_window_days: int = 30
) -> BackfillReport:
    """Rebuild `daily_history` from the pages and the hourly table without modifying either."""
    table = folder.table(layouts.DAILY_HISTORY)
    is_record = col("record_index") >= 0
    with cached(
        read_daily_records(pages).select(*SERIES_COLUMNS, *_INPUT_COLUMNS)
    ) as records:
        skip_counts = records.agg(
            count_if(~is_record), count_if(is_record & ~is_usable_record())
        )
        table.replace(
            daily_history(folder.read(layouts.METRICS), records, time_window_days)
        )
        report = BackfillReport(table.read().count(), *skip_counts.first())
    log.info("%s", report)
    return report
