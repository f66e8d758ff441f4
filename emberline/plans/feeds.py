"""Read-only reports that preview each ingestion step on the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import daily_records, messages, responses, search_hits
from emberline.plans.catalog import query
from emberline.schema import HOUR_KEY, ITEM_FIELDS, PERCENTILE_FIELDS
from emberline.sources import layouts
from emberline.sources.folder import DataFolder
from emberline.sources.tables import Layout


@query
def publish_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the envelope type and message count for each saved response."""
    return responses.publish_counts(_read_feed(spark, data_dir, layouts.RESPONSES))


@query
def unwrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the saved responses into one row per record, with its envelope type."""
    parsed = responses.parse_envelopes(_read_feed(spark, data_dir, layouts.RESPONSES))
    return responses.explode_records(parsed).drop("record")


@query
def keyed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message keys and payloads that would be published for the saved responses."""
    parsed = responses.parse_envelopes(_read_feed(spark, data_dir, layouts.RESPONSES))
    return responses.keyed_messages(parsed)


@query
def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending message's service and hourly item count, or its rejection reason."""
    return _read_decoded_messages(spark, data_dir).selectExpr(
        "message_id",
        "published_at",
        "if(reason IS NULL, transaction_name, NULL) AS transaction_name",
        "if(reason IS NULL, coalesce(array_size(series), 0), NULL) AS series_items",
        "reason",
    )


@query
def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed, empty and loadable pending messages, and the rows they produce."""
    return messages.ingest_counts(_read_decoded_messages(spark, data_dir))


@query
def message_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count populated, null and missing values per item field to detect upstream schema drift."""
    return messages.message_field_audit(_read_feed(spark, data_dir, layouts.MESSAGES))


@query
def flatten_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten pending messages into hourly rows, each tagged with its source message."""
    return messages.flatten_series(_read_decoded_messages(spark, data_dir))


@query
def map_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each pending item's fields to table columns, filling in defaults."""
    columns = [field.column for field in ITEM_FIELDS]
    return messages.flatten_series(_read_decoded_messages(spark, data_dir), columns)


@query
def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed event time of each pending item."""
    return messages.flatten_series(
        _read_decoded_messages(spark, data_dir), [*HOUR_KEY, "timestamp_str"]
    )


@query
def extract_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the eight latency percentiles from each pending hourly item."""
    columns = [*HOUR_KEY, *(field.column for field in PERCENTILE_FIELDS)]
    return messages.flatten_series(_read_decoded_messages(spark, data_dir), columns)


@query
def load_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid hits from all search exports, with both service and error log columns."""
    hits = search_hits.read_hits(_read_feed(spark, data_dir, layouts.SEARCH_EXPORTS))
    return hits.where("reason IS NULL").drop("reason")


@query
def slo_approval_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List services in the daily feed whose SLO is still under review or unapproved."""
    return daily_records.slo_approval_backlog(
        _read_feed(spark, data_dir, layouts.DAILY_PAGES)
    )


def _read_feed(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    return DataFolder(spark, data_dir).read_feed(layout)


def _read_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_messages(_read_feed(spark, data_dir, layouts.MESSAGES))
