"""Streaming aggregation of error logs by error code and time window."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, sha2, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from emberline.functions.measures import total
from emberline.functions.times import window_start
from emberline.operators.errors import ERROR_CODE_COLUMN, filter_with_error_code
from emberline.operators.skew import join_summary
from emberline.sources.folder import DataFolder
from emberline.sources.layouts import partition_by_date, by_month
from emberline.sources.scratch import cached
from emberline.sources.tables import Layout
from emberline.streaming import runner
from emberline.streaming.live_tables import LiveTable, keep_last_written

_WINDOW_KEY = ("window_start", ERROR_CODE_COLUMN)
_ENTRY_COLUMNS = {
    "window_start": "timestamp_ntz",
    ERROR_CODE_COLUMN: "string",
    "errors": "bigint",
    "digest": "binary",
}

SEEN_ENTRIES = LiveTable(
    Layout(
        "seen_error_entries",
        _ENTRY_COLUMNS,
        partition_by_date("window_start"),
        cluster_by=("metric_date",),
    ),
    combine=lambda entries: entries.select(*_ENTRY_COLUMNS).distinct(),
)

ERROR_WINDOWS = LiveTable(
    Layout(
        "error_windows",
        {
            "window_start": "timestamp_ntz",
            "error_code": "string",
            "log_rows": "bigint",
            "total_errors": "bigint",
        },
        by_month("window_start"),
    ),
    combine=keep_last_written(*_WINDOW_KEY),
)


def start_error_code_windows(
    error_logs: DataFrame,
    folder: DataFolder,
    trigger_interval: str | None = None,
    window_minutes: int = 30,
) -> StreamingQuery:
    """Maintain `ERROR_WINDOWS`, counting each entry once even if it is late or redelivered.

    Entries are deduplicated on all columns. `SEEN_ENTRIES` stores a hash of each entry instead of
    its details, which can be tens of kilobytes. Each micro-batch reads only the affected date
    partitions of that table and recomputes the affected windows.
    """

    def write_batch(batch_df: DataFrame, label: str) -> None:
        errors_df = filter_with_error_code(batch_df)
        entry_json = to_json(
            array(*(col(name).cast("string") for name in errors_df.columns))
        )
        entries = errors_df.select(
            window_start("record_time", window_minutes).alias("window_start"),
            ERROR_CODE_COLUMN,
            col("error_count").alias("errors"),
            unhex(sha2(entry_json, 256)).alias("digest"),
        )
        with cached(entries.distinct()) as entries:
            SEEN_ENTRIES.add(folder, entries, label)
            dates = SEEN_ENTRIES.layout.partitions_of(entries)
            stored_df = folder.table(SEEN_ENTRIES.layout).read(dates)
            affected_df = join_summary(
                stored_df, entries.select(*_WINDOW_KEY).distinct(), _WINDOW_KEY
            )
        by_window = SEEN_ENTRIES.combine(affected_df).groupBy(*_WINDOW_KEY)
        counts = by_window.agg(
            count("*").alias("log_rows"), total("errors").alias("total_errors")
        )
        ERROR_WINDOWS.add(folder, counts, label)

    return runner.start(
        error_logs, folder, ERROR_WINDOWS.layout, write_batch, trigger_interval
    )
