"""Publish saved API responses to the topic."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array_size, col, count, count_if, lit

from emberline.functions.measures import total
from emberline.operators.responses import UNREADABLE, keyed_messages, parse_envelopes
from emberline.session import default_settings
from emberline.sources import layouts, scratch
from emberline.sources.folder import DataFolder
from emberline.sources.topics import Topic

log = logging.getLogger(__name__)

TOO_LARGE = "too_large"


@dataclass(frozen=True)
class PublishReport:
    """Response, record and message counts for one publish run."""

    responses_read: int
    unreadable_responses: int
    records_found: int
    messages_sent: int
    records_set_aside: int = 0


def publish_responses(
    responses: DataFrame, topic: Topic, folder: DataFolder | None = None
) -> PublishReport:
    """Send one message per record; unreadable responses are skipped and counted.

    Records over the topic's size limit do not block the others. They are appended in full to
    `unsent_records` in `folder`, or in scratch space if no folder is given. Counts are observed
    during the write, so the responses are only read again if there are oversized records.
    """
    spark = responses.sparkSession
    response_metrics = Observation()
    message_metrics = Observation()
    parsed = parse_envelopes(responses)
    observed = parsed.observe(
        response_metrics,
        count("*").alias("responses_read"),
        count_if(col("envelope") == UNREADABLE).alias("unreadable_responses"),
        total(array_size("records")).alias("records_found"),
    )
    messages = keyed_messages(observed).observe(
        message_metrics,
        count_if(topic.accepts()).alias("messages_sent"),
        count_if(~topic.accepts()).alias("records_set_aside"),
    )
    with default_settings(spark):
        topic.publish(messages.where(topic.accepts()))
    report = PublishReport(**response_metrics.get, **message_metrics.get)
    if report.records_set_aside:
        folder = folder or DataFolder(spark, scratch.new_scratch_path(spark, "publish"))
        oversized = keyed_messages(parsed).where(~topic.accepts())
        folder.table(layouts.UNSENT_RECORDS).append(
            oversized.withColumn("reason", lit(TOO_LARGE))
        )
        log.warning(
            "%d records were set aside in %s", report.records_set_aside, folder.path
        )
    log.info("%s", report)
    return report
