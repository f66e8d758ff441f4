"""Dry runs of the batch jobs.

Each query runs its job on a working copy of the data folder in the cluster's shared scratch space
and reads back the output. The original data folder is not modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from emberline.jobs import backfill, export, flow, load, publish, refresh, rollup
from emberline.operators import fleet, responses, versions
from emberline.plans.catalog import query, run_query
from emberline.schema import HOUR_KEY
from emberline.sources import layouts, scratch
from emberline.sources.folder import DataFolder
from emberline.sources.topics import FolderTopic

_DAILY_OVERVIEW_COLUMNS = (
    "page_id",
    "record_index",
    "record_key",
    "service_name",
    "record_time",
    "total_count",
    "error_count",
    "error_rate",
    "burn_rate",
    "response_time_avg",
    "response_time_p95",
    "response_time_p99",
    "target_error_slo_perc",
    "target_response_slo_sec",
    "aspirational_slo",
    "eb_health",
    "response_health",
    "timeliness_health",
    "aspirational_eb_health",
    "eb_slo_status",
)


@query
def publish_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: publish the saved responses, one keyed message per record, and read them back."""
    workspace = DataFolder(spark, data_dir).working_copy("publish")
    topic = FolderTopic(spark, f"{workspace.path}/topic")
    publish.publish_responses(workspace.read_feed(layouts.RESPONSES), topic)
    return responses.describe_messages(topic.read()).select(
        "response_id",
        "record_index",
        "message_key",
        "transaction_name",
        "series_items",
        "payload",
    )


@query
def publish_outcomes(
    spark: SparkSession, data_dir: str, max_payload_bytes: int = 16_384
) -> DataFrame:
    """Dry run: publish to a topic with a payload size limit and report sent and rejected records."""
    workspace = DataFolder(spark, data_dir).working_copy("publish")
    topic = FolderTopic(
        spark, f"{workspace.path}/topic", max_payload_bytes=max_payload_bytes
    )
    publish.publish_responses(workspace.read_feed(layouts.RESPONSES), topic, workspace)
    unsent = workspace.table(layouts.UNSENT_RECORDS).read()
    records = topic.read().unionByName(unsent, allowMissingColumns=True)
    return responses.describe_messages(records).selectExpr(
        "response_id",
        "record_index",
        "transaction_name",
        "coalesce(reason, 'sent') AS status",
        "bigint(octet_length(payload)) AS payload_bytes",
        "payload",
    )


@query
def create_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: create the partitioned hourly table from existing data and count its rows by month."""
    workspace = DataFolder(spark, data_dir).working_copy("create")
    load.create_metrics_table(workspace)
    return (
        workspace.read(layouts.METRICS)
        .groupBy("year_month")
        .agg(count("*").alias("hourly_rows"))
    )


@query
def append_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: append pending messages to the hourly table and verify it month by month."""
    workspace = DataFolder(spark, data_dir).working_copy("append")
    return load.append_messages(
        workspace.read_feed(layouts.MESSAGES), workspace, by_month=True
    ).months


@query
def upsert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: upsert pending messages into the hourly table and return each hour's merge action."""
    workspace = DataFolder(spark, data_dir).working_copy("upsert")
    load.upsert_messages(workspace.read_feed(layouts.MESSAGES), workspace)
    return load.read_last_merge(workspace).select(
        *HOUR_KEY,
        "total_count",
        "error_count",
        "avg_response_time",
        "message_id",
        "merge_action",
    )


@query
def compact_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: deduplicate hourly rows and report how duplicates inflated each service's totals."""
    workspace = DataFolder(spark, data_dir).working_copy("compact")
    before = workspace.read(layouts.METRICS)
    load.compact_metrics(workspace)
    return versions.measure_duplicate_impact(before, workspace.read(layouts.METRICS))


@query
def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: quarantine malformed messages with their rejection reason and original payload."""
    workspace = DataFolder(spark, data_dir).working_copy("rejects")
    load.quarantine_messages(workspace.read_feed(layouts.MESSAGES), workspace)
    return workspace.read(layouts.REJECTED_MESSAGES)


@query
def responses_to_burn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: load saved responses into an empty table via a topic and compute burn rates."""
    saved_responses = DataFolder(spark, data_dir).read_feed(layouts.RESPONSES)
    workspace = DataFolder(spark, scratch.new_scratch_path(spark, "flow"))
    flow.publish_and_load(
        saved_responses, FolderTopic(spark, f"{workspace.path}/topic"), workspace
    )
    return fleet.burning_services(workspace.read(layouts.METRICS))


@query
def refresh_service_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: overwrite the per-minute log table with the valid hits from the search exports."""
    return _refresh_and_read_logs(spark, data_dir, "service")


@query
def refresh_error_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: overwrite the error log table with the valid hits from the search exports."""
    return _refresh_and_read_logs(spark, data_dir, "error")


@query
def split_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: split the exported hits by validity and return the invalid ones."""
    workspace = DataFolder(spark, data_dir).working_copy("split")
    refresh.split_hits(workspace.read_feed(layouts.SEARCH_EXPORTS), workspace)
    return workspace.read(layouts.INVALID_HITS)


@query
def refresh_daily_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: overwrite the daily table from the daily pages and return its main columns."""
    workspace = DataFolder(spark, data_dir).working_copy("daily")
    refresh.refresh_daily_records(workspace.read_feed(layouts.DAILY_PAGES), workspace)
    return workspace.read(layouts.DAILY_RECORDS).selectExpr(*_DAILY_OVERVIEW_COLUMNS)


@query
def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: roll up the hourly table into one row per service and date."""
    workspace = DataFolder(spark, data_dir).working_copy("rollup")
    rollup.roll_up_days(workspace)
    return workspace.read(layouts.DAILY_METRICS)


@query
def backfill_daily_history(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Dry run: backfill daily history, with availability, from the daily feed and hourly table."""
    workspace = DataFolder(spark, data_dir).working_copy("backfill")
    backfill.backfill_daily_history(
        workspace.read_feed(layouts.DAILY_PAGES), workspace, **options
    )
    return workspace.read(layouts.DAILY_HISTORY)


@query
def export_report_json(
    spark: SparkSession, data_dir: str, report: str = "service_digest", **options
) -> DataFrame:
    """Dry run: export a report as JSON Lines and return each line with its parsed values."""
    result = run_query(spark, data_dir, report, **options)
    path = scratch.new_scratch_path(spark, "export")
    export.export_json(result, path)
    return export.read_export(spark, path, result.schema)


def _refresh_and_read_logs(
    spark: SparkSession, data_dir: str, log_kind: str
) -> DataFrame:
    workspace = DataFolder(spark, data_dir).working_copy("refresh")
    table = workspace.ensure(layouts.LOGS_BY_KIND[log_kind])
    refresh.refresh_logs(
        workspace.read_feed(layouts.SEARCH_EXPORTS), workspace, log_kind
    )
    return table.read()
