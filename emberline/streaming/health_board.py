"""Streaming health board with the latest statuses of each series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    dense_rank,
    desc,
    explode,
    expr,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from emberline.functions.times import has_timestamp
from emberline.operators.grouping import SERIES_COLUMNS, group_by_series
from emberline.operators.messages import (
    PRECEDENCE_COLUMNS,
    decode_messages,
    flatten_series,
)
from emberline.schema import HEALTH_COLUMNS, HOUR_KEY, struct_ddl
from emberline.sources.folder import DataFolder
from emberline.sources.tables import Layout
from emberline.streaming.live_tables import LiveTable

_COLUMNS = (*HOUR_KEY, "error_rate", *HEALTH_COLUMNS)

# One version of an hourly record. Field order matters: structs compare by timestamp, then precedence.
_HOUR_FIELDS = {
    "timestamp": "timestamp_ntz",
    **PRECEDENCE_COLUMNS,
    "error_rate": "double",
    **dict.fromkeys(HEALTH_COLUMNS, "string"),
}


def _get_latest_two_hours(versions: DataFrame) -> DataFrame:
    """Return the highest-precedence version of the `newest` and `previous` hours of each series."""
    recency_rank = dense_rank().over(
        Window.partitionBy(*SERIES_COLUMNS).orderBy(desc("hour.timestamp"))
    )
    return (
        versions.withColumn("age", recency_rank)
        .where("age <= 2")
        .groupBy(*SERIES_COLUMNS)
        .agg(
            expr("max(if(age = 1, hour, NULL)) AS newest"),
            expr("max(if(age = 2, hour, NULL)) AS previous"),
        )
    )


def _build_board(items: DataFrame) -> DataFrame:
    return _get_latest_two_hours(
        group_by_series(items, "timestamp").agg(
            F.max(struct(*_HOUR_FIELDS)).alias("hour")
        )
    )


def _merge_boards(boards: DataFrame) -> DataFrame:
    exploded_hours = explode(array_compact(array("newest", "previous")))
    return _get_latest_two_hours(
        boards.select(*SERIES_COLUMNS, exploded_hours.alias("hour"))
    )


NEWEST_HOURS = LiveTable(
    Layout(
        "health_board",
        {
            "application_id": "bigint",
            "service_name": "string",
            "newest": struct_ddl(_HOUR_FIELDS),
            "previous": struct_ddl(_HOUR_FIELDS),
        },
    ),
    combine=_merge_boards,
)


def start_latest_health(
    messages: DataFrame, folder: DataFolder, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest two hours of each series by event time, regardless of arrival order.

    The latest two hours overall are always among the latest two of their micro-batches, so the
    stream needs no state beyond the stored board, however long it runs.
    """
    items = flatten_series(decode_messages(messages), _COLUMNS).where(has_timestamp())
    return NEWEST_HOURS.follow(items, folder, trigger_interval, summarise=_build_board)


def read_health_board(folder: DataFolder) -> DataFrame:
    """Return each series' latest statuses and its previous reported hour's error budget health."""
    return NEWEST_HOURS.read(folder).selectExpr(
        *SERIES_COLUMNS,
        "newest.timestamp AS last_update",
        *(f"newest.{name}" for name in ("error_rate", *HEALTH_COLUMNS)),
        "previous.timestamp AS previous_time",
        "previous.eb_health AS previous_eb_health",
    )
