"""Streaming alerts for service hours with a high error budget burn rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from emberline.functions import labels, measures
from emberline.functions.times import has_timestamp
from emberline.operators.grouping import SERIES_COLUMNS, service_column
from emberline.operators.messages import decode_messages, flatten_series
from emberline.sources.folder import DataFolder
from emberline.sources.layouts import partition_by_date
from emberline.sources.scratch import cached
from emberline.sources.tables import Layout
from emberline.streaming import runner
from emberline.streaming.live_tables import LiveTable, keep_last_written

_HOUR_KEY = (*SERIES_COLUMNS, "timestamp")
_PEAK_COLUMNS = {
    "application_id": "bigint",
    "service_name": "string",
    "timestamp": "timestamp_ntz",
    "peak_burn_rate": "double",
    "budget_exhausted": "boolean",
}


def _aggregate_hour_peaks(hours: DataFrame) -> DataFrame:
    metric_columns = ("peak_burn_rate", "budget_exhausted")
    return hours.groupBy(*_HOUR_KEY).agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )


HOUR_PEAKS = LiveTable(
    Layout(
        "hour_peaks",
        _PEAK_COLUMNS,
        partition_by_date("timestamp"),
        cluster_by=("metric_date",),
    ),
    combine=_aggregate_hour_peaks,
)

BURN_ALERTS = LiveTable(
    Layout(
        "burn_alerts",
        {**_PEAK_COLUMNS, "alert_level": "string"},
        partition_by_date("timestamp"),
        cluster_by=("metric_date",),
    ),
    combine=keep_last_written(*_HOUR_KEY),
)


def start_burn_alerts(
    messages: DataFrame, folder: DataFolder, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain `BURN_ALERTS`: one alert per service hour with a high burn rate or exhausted budget.

    An alert is written when first triggered and updated only when it worsens. Redelivering an hour
    with the same or lower values neither writes nor retracts an alert. `HOUR_PEAKS` tracks each
    hour's maximum values for this comparison; a micro-batch reads only the affected date partitions.
    """

    def write_batch(batch_df: DataFrame, label: str) -> None:
        items = flatten_series(decode_messages(batch_df)).select(
            "application_id",
            service_column(),
            "timestamp",
            measures.zero_if_null(measures.burn_rate_percent()).alias("peak_burn_rate"),
            measures.is_budget_exhausted().alias("budget_exhausted"),
        )
        with cached(
            _aggregate_hour_peaks(items.where(has_timestamp()))
        ) as hourly_peaks:
            HOUR_PEAKS.add(folder, hourly_peaks, label)
            dates = HOUR_PEAKS.layout.partitions_of(hourly_peaks)
        peak = col("peak_burn_rate")
        alerts = (
            HOUR_PEAKS.read(folder, dates)
            .where((peak > labels.HIGH_BURN_THRESHOLD) | col("budget_exhausted"))
            .join(BURN_ALERTS.read(folder, dates), list(_PEAK_COLUMNS), "anti")
        )
        BURN_ALERTS.add(
            folder, alerts.withColumn("alert_level", labels.alert_level(peak)), label
        )

    return runner.start(
        messages, folder, BURN_ALERTS.layout, write_batch, trigger_interval
    )
