"""Run streaming queries that write each micro-batch to a table exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from emberline.session import default_settings
from emberline.sources.folder import DataFolder
from emberline.sources.tables import Layout

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def start(
    stream_df: DataFrame,
    folder: DataFolder,
    output: Layout,
    write_batch: Callable[[DataFrame, str], object],
    trigger_interval: str | None,
    checkpoint_name: str | None = None,
) -> StreamingQuery:
    """Call `write_batch(batch_df, label)` for each micro-batch not yet committed to `output`.

    `write_batch` must write to `output` last, using the given label. The checkpoint is stored in
    the data folder under `checkpoint_name` (default: the output table name), so a restarted query
    resumes where it stopped. Without a `trigger_interval` such as "1 minute", the query processes
    all available data and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)}-{batch_id}"
        if folder.table(output).has_write(label):
            # A committed batch replayed after a restart must still run for Spark to save its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, label)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    # A streaming query copies the session configuration when it starts.
    with default_settings(stream_df.sparkSession):
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option(
                "checkpointLocation",
                folder.checkpoint_path(checkpoint_name or output.name),
            )
            .trigger(**trigger)
            .start()
        )
