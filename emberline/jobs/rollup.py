"""Incrementally roll up the hourly table into the daily table."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, time
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.functions.times import utc_date
from emberline.operators.selection import between
from emberline.operators.traffic import daily_metrics
from emberline.schema import ddl
from emberline.sources import layouts
from emberline.sources.folder import DataFolder
from emberline.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RollupReport:
    """The dates recomputed by a rollup run."""

    days_written: list[date]


def roll_up_days(
    folder: DataFolder, days: Collection[date] | None = None
) -> RollupReport:
    """Recompute the given date partitions of the daily table, leaving the others unchanged.

    Defaults to the dates whose hourly partitions changed since their last rollup, detected from the
    directory listing without scanning rows. A plain hourly table has no write history, so it is
    rolled up in full.
    """
    hourly = folder.table(layouts.METRICS).pinned()
    daily = folder.table(layouts.DAILY_METRICS)
    metrics = hourly.read() if hourly.exists() else folder.read(layouts.METRICS)
    state_table = folder.table(layouts.ROLLUP_SOURCES)
    fingerprints, processed_fingerprints = _write_fingerprints_by_date(hourly), dict(
        state_table.read().collect()
    )
    if days is None and not (processed_fingerprints and daily.exists()):
        daily.replace(daily_metrics(metrics))
        days, processed_fingerprints = [
            date.fromisoformat(day) for day in daily.live_writes()
        ], fingerprints
    else:
        if days is None:
            deleted_days = set(map(date.fromisoformat, daily.live_writes())) - set(
                fingerprints
            )
            days = deleted_days | {
                day
                for day in fingerprints
                if fingerprints[day] != processed_fingerprints.get(day)
            }
        if hourly.exists():
            metrics = hourly.read([f"{day:%Y%m}/{day.day}" for day in days])
        if days:
            daily.replace_partitions(
                daily_metrics(_filter_by_dates(metrics, days)), days
            )
        processed_fingerprints |= {day: fingerprints.get(day) for day in days}
    # Save the state last, so that the same dates are reprocessed after an interrupted run.
    if days and hourly.exists():
        state = pa.table(
            {
                "metric_date": list(processed_fingerprints),
                "writes": list(processed_fingerprints.values()),
            }
        )
        state_table.replace(
            folder.spark.createDataFrame(
                state, ddl(state_table.layout.columns)
            ).dropna()
        )
    log.info("Rolled up %d days", len(days))
    return RollupReport(sorted(days))


def _write_fingerprints_by_date(hourly: Table) -> dict[date, str]:
    return {
        datetime.strptime(partition, "%Y%m/%d")
        .date(): sha256(" ".join(write.name for write in writes).encode())
        .hexdigest()
        for partition, writes in hourly.live_writes().items()
    }


def _filter_by_dates(metrics: DataFrame, days: Collection[date]) -> DataFrame:
    start = datetime.combine(min(days), time.min)
    end = datetime.combine(max(days), time.max)
    return between(metrics, start, end).where(utc_date().isin(list(days)))
