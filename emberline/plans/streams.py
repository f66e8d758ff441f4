"""Dry runs of the streaming jobs.

Each query streams all available data from a table in the data folder to a new folder in the
cluster's shared scratch space, then returns the output table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberline.plans.catalog import query
from emberline.schema import MONTH_COLUMN
from emberline.sources import layouts, scratch
from emberline.sources.folder import DataFolder
from emberline.sources.tables import Layout
from emberline.streaming import (
    alerts,
    daily_totals,
    error_windows,
    health_board,
    indicators,
    ingest,
)


@query
def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: stream pending messages into an empty table and return the hourly rows."""
    output = _run_stream_to_completion(
        spark, data_dir, layouts.MESSAGES, ingest.start_ingest
    )
    return output.read(layouts.METRICS).drop("ingestion_time", MONTH_COLUMN)


@query
def stream_current_sli(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: update each service's SLIs, burn rate and compliance as messages arrive."""
    output = _run_stream_to_completion(
        spark, data_dir, layouts.MESSAGES, indicators.start_current_sli
    )
    return indicators.LIVE_SLI.read(output)


@query
def stream_burn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: emit one alert per service and hour with a high burn rate or an exhausted budget."""
    output = _run_stream_to_completion(
        spark, data_dir, layouts.MESSAGES, alerts.start_burn_alerts
    )
    return alerts.BURN_ALERTS.read(output)


@query
def stream_latest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: track the latest health statuses of each series."""
    output = _run_stream_to_completion(
        spark, data_dir, layouts.MESSAGES, health_board.start_latest_health
    )
    return health_board.read_health_board(output)


@query
def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: compute daily totals per application, with restated hours replacing earlier values."""
    output = _run_stream_to_completion(
        spark, data_dir, layouts.MESSAGES, daily_totals.start_daily_totals
    )
    return daily_totals.DAILY_TOTALS.read(output)


@query
def stream_error_code_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: count errors per code in 30-minute windows, deduplicating redelivered entries."""
    output = _run_stream_to_completion(
        spark, data_dir, layouts.ERROR_LOGS, error_windows.start_error_code_windows
    )
    return error_windows.ERROR_WINDOWS.read(output)


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    source: Layout,
    start_stream: Callable[[DataFrame, DataFolder], StreamingQuery],
) -> DataFolder:
    output = DataFolder(spark, scratch.new_scratch_path(spark, "stream"))
    start_stream(
        DataFolder(spark, data_dir).read_stream(source), output
    ).awaitTermination()
    return output
