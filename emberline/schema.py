"""Explicit schemas for the stored tables and raw feeds. Schemas are never inferred."""

from collections.abc import Mapping
from typing import NamedTuple

Columns = Mapping[str, str]


class Field(NamedTuple):
    """A table column, its Spark type and, if the feed supplies it, its JSON key."""

    column: str
    kind: str
    json_key: str | None = None


def ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def struct_ddl(columns: Columns) -> str:
    """Format columns as a DDL struct type."""
    return f"struct<{ddl(columns)}>"


# Top-level message keys, and the key of the latency percentiles object nested in a series item.
NAME_JSON_KEY = "transactionName"
SERIES_JSON_KEY = "transactionSeries"
PERCENTILES_JSON_KEY = "avgPercentiles"

# Upstream values for the health and severity columns.
HEALTHY = "HEALTHY"
UNHEALTHY = "UNHEALTHY"
GREEN = "#07AE86"
RED = "#FD346E"

# The five health dimensions that upstream evaluates for each hour.
DIMENSIONS = (
    "eb",
    "response",
    "timeliness",
    "aspirational_eb",
    "aspirational_response",
)
HEALTH_COLUMNS = tuple(f"{dimension}_health" for dimension in DIMENSIONS)
SEVERITY_COLUMNS = tuple(f"{dimension}_severity" for dimension in DIMENSIONS)

PERCENTILE_FIELDS = tuple(
    Field(f"percentile_{rank}", "double", f"{rank}.0")
    for rank in (25, 50, 75, 80, 85, 90, 95, 99)
)

# Hourly table fields in column order, each with its JSON key in a series item.
# Upstream naming is inconsistent, so the keys are listed explicitly.
METRIC_FIELDS = (
    Field("transaction_name", "string"),
    Field("transaction_id", "bigint", "transactionId"),
    Field("application_id", "bigint", "applicationId"),
    Field("application_name", "string", "applicationName"),
    Field("alias", "string", "alias"),
    Field("timestamp", "timestamp_ntz"),
    Field("timestamp_str", "string", "timestampStr"),
    Field("key", "string", "key"),
    Field("timezone", "string", "timezone"),
    Field("no_data_found", "boolean", "noDataFound"),
    Field("index_type", "string", "index"),
    Field("sre_product", "string", "sre_product"),
    Field("sum_response_time", "double", "sumResponseTime"),
    Field("avg_response_time", "double", "avgResponseTime"),
    Field("total_count", "double", "totalCount"),
    Field("success_count", "double", "successCount"),
    Field("error_count", "double", "errorCount"),
    Field("success_rate", "double", "successRate"),
    Field("error_rate", "double", "errorRate"),
    Field("total_data_points", "double", "totalDataPoints"),
    Field("short_target_slo", "double", "shortTargetSLO"),
    Field("eb_allocated_percent", "double", "eBAllocatedPercent"),
    Field("eb_allocated_count", "int", "eBAllocatedCount"),
    Field("eb_consumed_percent", "double", "eBConsumedPercent"),
    Field("eb_consumed_count", "int", "eBConsumedCount"),
    Field("eb_actual_consumed_percent", "double", "eBActualConsumedPercent"),
    Field("eb_left_percent", "double", "eBLeftPercent"),
    Field("eb_left_count", "int", "eBLeftCount"),
    Field("aspirational_slo", "double", "aspirationalSLO"),
    Field(
        "aspirational_eb_allocated_percent", "double", "aspirationalEBAllocatedPercent"
    ),
    Field("aspirational_eb_allocated_count", "int", "aspirationalEBAllocatedCount"),
    Field(
        "aspirational_eb_consumed_percent", "double", "aspirationalEBConsumedPercent"
    ),
    Field("aspirational_eb_consumed_count", "int", "aspirationalEBConsumedCount"),
    Field(
        "aspirational_eb_actual_consumed_percent",
        "double",
        "aspirationalEBActualConsumedPercent",
    ),
    Field("aspirational_eb_left_percent", "double", "aspirationalEBLeftPercent"),
    Field("aspirational_eb_left_count", "int", "aspirationalEBLeftCount"),
    Field("response_breach_count", "double", "responseBreachCount"),
    Field("response_error_rate", "double", "responseErrorRate"),
    Field("response_success_rate", "double", "responseSuccessRate"),
    Field("response_slo", "double", "responseSlo"),
    Field("response_target_percent", "double", "responseTargetPercent"),
    Field("response_allocated_percent", "double", "responseAllocatedPercent"),
    Field("response_allocated_count", "int", "responseAllocatedCount"),
    Field("response_consumed_percent", "double", "responseConsumedPercent"),
    Field("response_consumed_count", "int", "responseConsumedCount"),
    Field(
        "response_actual_consumed_percent", "double", "responseActualConsumedPercent"
    ),
    Field("response_left_percent", "double", "responseLeftPercent"),
    Field("response_left_count", "int", "responseLeftCount"),
    Field("aspirational_response_slo", "double", "aspirationalResponseSlo"),
    Field(
        "aspirational_response_target_percent",
        "double",
        "aspirationalResponseTargetPercent",
    ),
    Field(
        "aspirational_response_allocated_percent",
        "double",
        "aspirationalResponseAllocatedPercent",
    ),
    Field(
        "aspirational_response_allocated_count",
        "int",
        "aspirationalResponseAllocatedCount",
    ),
    Field(
        "aspirational_response_consumed_percent",
        "double",
        "aspirationalResponseConsumedPercent",
    ),
    Field(
        "aspirational_response_consumed_count",
        "int",
        "aspirationalResponseConsumedCount",
    ),
    Field(
        "aspirational_response_actual_consumed_percent",
        "double",
        "aspirationalResponseActualConsumedPercent",
    ),
    Field(
        "aspirational_response_left_percent",
        "double",
        "aspirationalResponseLeftPercent",
    ),
    Field("aspirational_response_left_count", "int", "aspirationalResponseLeftCount"),
    Field("timeliness_consumed_percent", "double", "timelinessConsumedPercent"),
    Field(
        "aspirational_timeliness_consumed_percent",
        "double",
        "aspirationalTimelinessConsumedPercent",
    ),
    Field("timeliness_health", "string", "timelinessHealth"),
    Field("response_health", "string", "responseHealth"),
    Field("eb_health", "string", "ebHealth"),
    Field("aspirational_response_health", "string", "aspirationalResponseHealth"),
    Field("aspirational_eb_health", "string", "aspirationalEBHealth"),
    Field("timeliness_severity", "string", "timelinessSeverity"),
    Field("response_severity", "string", "responseSeverity"),
    Field("eb_severity", "string", "ebSeverity"),
    Field("aspirational_response_severity", "string", "aspirationalResponseSeverity"),
    Field("aspirational_eb_severity", "string", "aspirationalEBSeverity"),
    Field("eb_breached", "boolean", "ebBreached"),
    Field("response_breached", "boolean", "responseBreached"),
    Field("eb_or_response_breached", "boolean", "ebOrResponseBreached"),
    *PERCENTILE_FIELDS,
    Field("ingestion_time", "timestamp_ntz"),
)

ITEM_FIELDS = tuple(
    field
    for field in METRIC_FIELDS
    if field.json_key and field not in PERCENTILE_FIELDS
)
ITEM_KEYS = (*(field.json_key for field in ITEM_FIELDS), PERCENTILES_JSON_KEY)

# Maps hourly column names to their names in the per-minute and daily tables, where they differ.
LOG_COLUMN_NAMES = {
    "application_id": "app_id",
    "transaction_id": "sid",
    "transaction_name": "service_name",
    "timestamp": "record_time",
    "avg_response_time": "response_time_avg",
    "short_target_slo": "target_error_slo_perc",
    "response_slo": "target_response_slo_sec",
    **{
        field.column: field.column.replace("percentile_", "response_time_p")
        for field in PERCENTILE_FIELDS
    },
}

# Fields that daily API records have in addition to those of a series item.
DAILY_ONLY_FIELDS = (
    Field("service_name", "string", NAME_JSON_KEY),
    Field("eb_slo_status", "string", "ebSloStatus"),
    Field("burn_rate", "double", "burnRate"),
    Field("response_time_min", "double", "minResponseTime"),
    Field("response_time_max", "double", "maxResponseTime"),
)


def _to_daily_fields(fields: tuple[Field, ...]) -> tuple[Field, ...]:
    renames = {**LOG_COLUMN_NAMES, "key": "record_key"}
    return tuple(
        field._replace(column=renames.get(field.column, field.column))
        for field in fields
    )


DAILY_FIELDS = DAILY_ONLY_FIELDS + _to_daily_fields(ITEM_FIELDS)
DAILY_PERCENTILE_FIELDS = _to_daily_fields(PERCENTILE_FIELDS)

# The natural key (one service, one hour) and the partition column of the stored hourly table.
HOUR_KEY = ("application_id", "transaction_name", "timestamp")
MONTH_COLUMN = "year_month"

# Metadata key on the partition column that holds a stored table's maximum partition value.
LAST_PARTITION = "last_partition"

METRICS = {field.column: field.kind for field in METRIC_FIELDS}

MESSAGES = {
    "message_id": "bigint",
    "published_at": "timestamp_ntz",
    "message_key": "string",
    "payload": "string",
}

RESPONSES = {
    "response_id": "bigint",
    "application_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}

DAILY_PAGES = {
    "page_id": "bigint",
    "application_id": "bigint",
    "page_number": "int",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}

DAILY_RECORDS = {
    "page_id": "bigint",
    "record_index": "int",
    "application_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "record_time": "timestamp_ntz",
    **{field.column: field.kind for field in DAILY_FIELDS + DAILY_PERCENTILE_FIELDS},
}

SEARCH_EXPORTS = {
    "export_id": "bigint",
    "log_kind": "string",
    "exported_at": "timestamp_ntz",
    "body": "string",
}

SERVICE_LOGS = {
    "id": "string",
    "app_id": "bigint",
    "sid": "bigint",
    "service_name": "string",
    "record_time": "timestamp_ntz",
    "total_count": "double",
    "error_count": "double",
    "error_rate": "double",
    "response_time_avg": "double",
    "response_time_p50": "double",
    "response_time_p95": "double",
    "response_time_p99": "double",
    "target_error_slo_perc": "double",
    "target_response_slo_sec": "double",
}

ERROR_LOGS = {
    "id": "string",
    "service_name": "string",
    "record_time": "timestamp_ntz",
    "error_codes": "string",
    "error_count": "bigint",
    "error_details": "string",
}

# The combined columns of the service and error logs.
ANY_LOG = {**SERVICE_LOGS, "error_codes": "string", "error_details": "string"}

COMPARISON_REQUESTS = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "service_names": "array<string>",
}
