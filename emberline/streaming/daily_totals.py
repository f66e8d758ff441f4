"""Streaming daily totals per application, where restated hours replace their earlier values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, count_if
from pyspark.sql.streaming import StreamingQuery

from emberline.functions.measures import percent, total
from emberline.functions.times import has_timestamp, utc_date
from emberline.operators.messages import (
    PRECEDENCE_COLUMNS,
    decode_messages,
    flatten_series,
)
from emberline.operators.skew import join_summary
from emberline.operators.versions import latest_per_key
from emberline.schema import HOUR_KEY, METRICS
from emberline.sources.folder import DataFolder
from emberline.sources.layouts import partition_by_date, by_month
from emberline.sources.scratch import cached
from emberline.sources.tables import Layout
from emberline.streaming import runner
from emberline.streaming.live_tables import LiveTable, keep_last_written

_DAY_KEY = ("application_id", "metric_date")
_INPUT_COLUMNS = (*HOUR_KEY, "total_count", "error_count", "eb_or_response_breached")

CURRENT_HOURS = LiveTable(
    Layout(
        "current_hours",
        {
            **{name: METRICS[name] for name in _INPUT_COLUMNS},
            **PRECEDENCE_COLUMNS,
            "metric_date": "date",
        },
        partition_by_date("timestamp"),
        cluster_by=("metric_date",),
        sort_by=HOUR_KEY,
    ),
    combine=lambda versions: latest_per_key(versions, HOUR_KEY, PRECEDENCE_COLUMNS),
)

DAILY_TOTALS = LiveTable(
    Layout(
        "daily_totals",
        {
            "application_id": "bigint",
            "metric_date": "date",
            "service_hours": "bigint",
            "services": "bigint",
            "breached_hours": "bigint",
            "total_requests": "bigint",
            "total_errors": "bigint",
            "error_rate": "double",
        },
        by_month("metric_date"),
    ),
    combine=keep_last_written(*_DAY_KEY),
)


def start_daily_totals(
    messages: DataFrame, folder: DataFolder, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain `DAILY_TOTALS`, correcting days already written.

    A running sum cannot retract the old values of a restated hour, so `CURRENT_HOURS` stores the
    latest version of every hour. Each micro-batch reads only the affected date partitions and
    recomputes the affected totals.
    """

    def write_batch(batch_df: DataFrame, label: str) -> None:
        items = flatten_series(decode_messages(batch_df), _INPUT_COLUMNS).where(
            has_timestamp()
        )
        with cached(CURRENT_HOURS.combine(items)) as hourly_df:
            CURRENT_HOURS.add(folder, hourly_df, label)
            affected_days = hourly_df.select(
                "application_id", utc_date().alias("metric_date")
            ).distinct()
            dates = [
                row.metric_date
                for row in affected_days.select("metric_date").distinct().collect()
            ]
            stored_df = folder.table(CURRENT_HOURS.layout).read(dates)
            latest_df = CURRENT_HOURS.combine(
                join_summary(stored_df, affected_days, _DAY_KEY)
            )
            DAILY_TOTALS.add(folder, _aggregate_daily_totals(latest_df), label)

    return runner.start(
        messages, folder, DAILY_TOTALS.layout, write_batch, trigger_interval
    )


def _aggregate_daily_totals(hourly_df: DataFrame) -> DataFrame:
    requests = total("total_count")
    errors = total("error_count")
    return hourly_df.groupBy(*_DAY_KEY).agg(
        count("*").alias("service_hours"),
        count_distinct("transaction_name").alias("services"),
        count_if("eb_or_response_breached").alias("breached_hours"),
        requests.alias("total_requests"),
        errors.alias("total_errors"),
        percent(errors, requests).alias("error_rate"),
    )
