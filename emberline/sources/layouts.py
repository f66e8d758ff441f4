"""Table definitions for a data folder: schemas, partitioning, clustering and sort order."""

from dataclasses import replace

from emberline import schema
from emberline.sources.tables import Layout, Partitioning


def by_month(column: str) -> Partitioning:
    """Return monthly partitioning (e.g. 202503) on a timestamp or date column."""
    return Partitioning(
        schema.MONTH_COLUMN, "int", f"year({column}) * 100 + month({column})"
    )


def partition_by_date(column: str) -> Partitioning:
    """Return daily partitioning (e.g. 2025-03-10) on a timestamp or date column."""
    return Partitioning("metric_date", "date", f"CAST({column} AS date)")


# Raw feeds: one JSON document per row.
RESPONSES = Layout("api_responses", schema.RESPONSES)
MESSAGES = Layout("series_messages", schema.MESSAGES)
DAILY_PAGES = Layout("daily_pages", schema.DAILY_PAGES)
SEARCH_EXPORTS = Layout("search_exports", schema.SEARCH_EXPORTS)

COMPARISON_REQUESTS = Layout("comparison_requests", schema.COMPARISON_REQUESTS)

# Sorting by service lets reports pre-aggregate a series before the shuffle, and lets single-service
# reports skip other row groups. Restating an hour rewrites only its day, not the whole month.
METRICS = Layout(
    "transaction_metrics",
    schema.METRICS,
    by_month("timestamp"),
    cluster_by=(schema.MONTH_COLUMN, "day"),
    sort_by=("transaction_name", "timestamp"),
    subpartitioning=Partitioning("day", "int", "day(timestamp)"),
)

# Variants of the same table: one for rows that are already clustered, and one that also has the
# two lineage columns that a merge adds to its files.
CLUSTERED_METRICS = replace(METRICS, cluster_by=())
MERGED_METRICS = replace(
    CLUSTERED_METRICS,
    columns={**schema.METRICS, "message_id": "bigint", "merge_action": "string"},
)

DAILY_METRICS = Layout(
    "daily_metrics",
    {
        "service_name": "string",
        "metric_date": "date",
        "hourly_rows": "bigint",
        "total_requests": "bigint",
        "total_errors": "bigint",
        "error_rate": "double",
        "response_time": "double",
        "avg_p95": "double",
        "avg_p99": "double",
        "burn_rate": "double",
    },
    partition_by_date("metric_date"),
    cluster_by=("metric_date",),
    sort_by=("service_name",),
)

# For each date in the daily table, a digest of the hourly table writes it was computed from.
ROLLUP_SOURCES = Layout("rollup_sources", {"metric_date": "date", "writes": "string"})

DAILY_HISTORY = Layout(
    "daily_history",
    {
        "application_id": "bigint",
        "service_name": "string",
        "metric_date": "date",
        "source": "string",
        "total_requests": "bigint",
        "total_errors": "bigint",
        "days_30d": "bigint",
        "requests_30d": "bigint",
        "errors_30d": "bigint",
        "availability_30d": "double",
    },
    sort_by=("service_name", "metric_date"),
)

_BY_SERVICE_AND_TIME = ("service_name", "record_time")

SERVICE_LOGS = Layout("service_logs", schema.SERVICE_LOGS, sort_by=_BY_SERVICE_AND_TIME)
ERROR_LOGS = Layout("error_logs", schema.ERROR_LOGS, sort_by=("record_time",))
DAILY_RECORDS = Layout(
    "daily_records", schema.DAILY_RECORDS, sort_by=_BY_SERVICE_AND_TIME
)

# The target table for each kind of search export.
LOGS_BY_KIND = {"service": SERVICE_LOGS, "error": ERROR_LOGS}

_HIT_ORIGIN = {"export_id": "bigint", "hit_index": "int", "log_kind": "string"}

VALID_HITS = Layout("valid_hits", {**_HIT_ORIGIN, **schema.ANY_LOG})

# Quarantine tables: records rejected during a load, with the reason.
INVALID_HITS = Layout(
    "invalid_hits", {**_HIT_ORIGIN, "id": "string", "reason": "string"}
)
INVALID_HITS_BY_KIND = {
    kind: replace(INVALID_HITS, name=f"invalid_{kind}_hits") for kind in LOGS_BY_KIND
}
REJECTED_MESSAGES = Layout(
    "rejected_messages",
    {
        "message_id": "bigint",
        "published_at": "timestamp_ntz",
        "reason": "string",
        "payload": "string",
    },
)
REJECTED_DAILY_RECORDS = Layout(
    "rejected_daily_records",
    {"page_id": "bigint", "record_index": "int", "reason": "string"},
)
UNSENT_RECORDS = Layout(
    "unsent_records",
    {
        "response_id": "bigint",
        "record_index": "int",
        "reason": "string",
        "message_key": "string",
        "payload": "string",
    },
)
UNDATED_METRICS = Layout(
    "undated_metrics", {**schema.METRICS, "message_id": "bigint", "origin": "string"}
)

# All tables written by the batch jobs.
OUTPUT_LAYOUTS = (
    METRICS,
    REJECTED_MESSAGES,
    UNDATED_METRICS,
    UNSENT_RECORDS,
    DAILY_METRICS,
    ROLLUP_SOURCES,
    DAILY_HISTORY,
    DAILY_RECORDS,
    REJECTED_DAILY_RECORDS,
    VALID_HITS,
    INVALID_HITS,
    *LOGS_BY_KIND.values(),
    *INVALID_HITS_BY_KIND.values(),
)
