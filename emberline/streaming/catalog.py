"""Registry of the available streams, keyed by name."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from emberline.sources.folder import DataFolder
from emberline.sources.layouts import ERROR_LOGS, MESSAGES, METRICS
from emberline.sources.tables import Layout
from emberline.streaming.alerts import BURN_ALERTS, HOUR_PEAKS, start_burn_alerts
from emberline.streaming.daily_totals import (
    CURRENT_HOURS,
    DAILY_TOTALS,
    start_daily_totals,
)
from emberline.streaming.error_windows import (
    ERROR_WINDOWS,
    SEEN_ENTRIES,
    start_error_code_windows,
)
from emberline.streaming.health_board import (
    NEWEST_HOURS,
    read_health_board,
    start_latest_health,
)
from emberline.streaming.indicators import LIVE_SLI, start_current_sli
from emberline.streaming.ingest import start_ingest


class Stream(NamedTuple):
    """A stream definition: its source, start function, result reader and the tables it maintains."""

    source: Layout
    start: Callable[[DataFrame, DataFolder, str | None], StreamingQuery]
    read: Callable[[DataFolder], DataFrame]
    tables: tuple[Layout, ...]


STREAMS = {
    "ingest": Stream(
        MESSAGES, start_ingest, lambda folder: folder.read(METRICS), (METRICS,)
    ),
    "sli": Stream(MESSAGES, start_current_sli, LIVE_SLI.read, (LIVE_SLI.layout,)),
    "alerts": Stream(
        MESSAGES,
        start_burn_alerts,
        BURN_ALERTS.read,
        (HOUR_PEAKS.layout, BURN_ALERTS.layout),
    ),
    "health": Stream(
        MESSAGES, start_latest_health, read_health_board, (NEWEST_HOURS.layout,)
    ),
    "totals": Stream(
        MESSAGES,
        start_daily_totals,
        DAILY_TOTALS.read,
        (CURRENT_HOURS.layout, DAILY_TOTALS.layout),
    ),
    "error-windows": Stream(
        ERROR_LOGS,
        start_error_code_windows,
        ERROR_WINDOWS.read,
        (SEEN_ENTRIES.layout, ERROR_WINDOWS.layout),
    ),
}
