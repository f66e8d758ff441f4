"""Service level indicators (SLIs) per service, updated as messages arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count
from pyspark.sql.streaming import StreamingQuery

from emberline.functions.measures import (
    mean_burn_rate,
    meets_both_targets,
    zero_if_null,
    total,
)
from emberline.operators.grouping import SERVICE_COLUMN, group_by_service
from emberline.operators.messages import decode_messages, flatten_series
from emberline.sources.folder import DataFolder
from emberline.sources.tables import Layout
from emberline.streaming.live_tables import LiveTable, keep_last_written

LIVE_SLI = LiveTable(
    Layout(
        "live_sli",
        {
            "service_name": "string",
            "hourly_rows": "bigint",
            "last_update": "timestamp_ntz",
            "total_requests": "bigint",
            "total_errors": "bigint",
            "avg_error_rate": "double",
            "avg_response_time": "double",
            "avg_response_time_p99": "double",
            "burn_rate": "double",
            "overall_slo_met": "boolean",
        },
    ),
    combine=keep_last_written(SERVICE_COLUMN),
)


def start_current_sli(
    messages: DataFrame, folder: DataFolder, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain `LIVE_SLI` over all items received. State is limited to a few aggregates per service."""
    indicators = group_by_service(flatten_series(decode_messages(messages))).agg(
        count("*").alias("hourly_rows"),
        F.max("timestamp").alias("last_update"),
        total("total_count").alias("total_requests"),
        total("error_count").alias("total_errors"),
        avg("error_rate").alias("avg_error_rate"),
        avg("avg_response_time").alias("avg_response_time"),
        avg("percentile_99").alias("avg_response_time_p99"),
        zero_if_null(mean_burn_rate()).alias("burn_rate"),
        meets_both_targets().alias("overall_slo_met"),
    )
    return LIVE_SLI.follow(indicators, folder, trigger_interval)
