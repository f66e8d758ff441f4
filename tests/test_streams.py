from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from emberline.plans.equivalents import equivalent_sql
from emberline.sources import folder as folder_module
from emberline.sources.folder import stream_files
from emberline.sources.tables import Layout, Partitioning, Table
from emberline.streaming.alerts import BURN_ALERTS
from emberline.streaming.catalog import STREAMS
from emberline.streaming.live_tables import LiveTable, keep_last_written
from tests.awkward_tables import write_edge_case_tables
from tests.builders import (
    NOW,
    ago,
    make_arrow_table,
    make_df,
    item,
    message,
    collect_single_row,
    make_record,
    values,
)
from tests.comparing import as_tuples, assert_same_rows, run_sql

FINAL_RESULT_QUERIES = {
    "ingest": "stream_ingest",
    "sli": "stream_current_sli",
    "alerts": "stream_burn_alerts",
    "health": "stream_latest_health",
    "totals": "stream_daily_totals",
    "error-windows": "stream_error_code_windows",
}


class MicroBatchFeeder:
    """Writes input files for a stream that processes one file per micro-batch."""

    def __init__(self, name: str, folder):
        self.stream, self.folder = STREAMS[name], folder
        self.inbox = Path(folder.path) / "inbox"
        self.inbox.mkdir(parents=True)

    def deliver(self, arrow_table) -> None:
        pq.write_table(
            arrow_table, self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet"
        )

    def run(self, *rows: dict):
        if rows:
            self.deliver(make_arrow_table(list(rows), self.stream.source.columns))
        stream_df = stream_files(
            self.folder.spark, str(self.inbox), self.stream.source, maxFilesPerTrigger=1
        )
        self.stream.start(stream_df, self.folder, None).awaitTermination()
        return self.stream.read(self.folder)


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=3)
    return data_dir


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_batching_crashes_and_restarts(
    folder, awkward_dir, monkeypatch, name
):
    feeder = MicroBatchFeeder(name, folder)
    source_table = pq.read_table(awkward_dir / f"{feeder.stream.source.name}.parquet")
    batches = [
        source_table.take(list(range(offset, len(source_table), 4)))
        for offset in (2, 0, 3, 1)
    ]
    original_append = Table.append

    def simulate_crash(after_writing: bool) -> None:
        def failing_append(table, *args):
            is_last_write = table.layout == feeder.stream.tables[-1]
            write_result = (
                original_append(table, *args)
                if after_writing or not is_last_write
                else None
            )
            if is_last_write:
                raise OSError("lost the connection")
            return write_result

        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="lost the"
        ):
            patched.setattr(Table, "append", failing_append)
            feeder.run()

    feeder.deliver(batches[0])
    feeder.run()
    feeder.deliver(batches[1])
    simulate_crash(after_writing=False)
    simulate_crash(after_writing=True)
    feeder.deliver(batches[2])
    feeder.deliver(batches[3])
    feeder.run()

    expected_table = run_sql(equivalent_sql(FINAL_RESULT_QUERIES[name]), awkward_dir)
    actual_df = feeder.run().select(*expected_table.column_names)
    assert_same_rows(as_tuples(actual_df.toArrow()), as_tuples(expected_table))


def test_running_stream_processes_messages_as_they_arrive(spark, folder):
    feeder = MicroBatchFeeder("ingest", folder)
    stream_df = stream_files(spark, str(feeder.inbox), feeder.stream.source)
    query = feeder.stream.start(stream_df, folder, "200 milliseconds")
    try:
        for message_id in (1, 2):
            message_df = make_df(
                spark,
                [message(message_id, make_record(item()))],
                feeder.stream.source.columns,
            )
            message_df.write.mode("append").parquet(str(feeder.inbox))
            query.processAllAvailable()
            assert feeder.stream.read(folder).count() == message_id
    finally:
        query.stop()


@pytest.mark.parametrize("name", ["alerts", "error-windows"])
def test_batch_scans_only_affected_date_partitions_and_uses_no_state_store(
    folder, monkeypatch, name
):
    def make_input_row(hours_ago: int) -> dict:
        log_entry = {"id": "1", "record_time": ago(hours_ago), "error_codes": "500"}
        return log_entry | message(1, make_record(item(hours_ago, errorRate=50)))

    feeder = MicroBatchFeeder(name, folder)
    original_scan = Table._scan
    scanned_partitions = set()
    feeder.run(make_input_row(0), make_input_row(24), make_input_row(48))

    def scan_spy(table, live_writes, columns):
        scanned_partitions.update(
            live_writes if table.layout == feeder.stream.tables[0] else ()
        )
        return original_scan(table, live_writes, columns)

    monkeypatch.setattr(Table, "_scan", scan_spy)
    assert feeder.run(make_input_row(24), make_input_row(25)).count() == 4
    assert scanned_partitions == {"2025-03-09"}
    assert not list(Path(folder.path).glob("checkpoints/*/state"))


def test_unrelated_option_preserves_default_batch_size_limit(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(folder_module, "MAX_BYTES_PER_TRIGGER", 1)
    feeder = MicroBatchFeeder("ingest", folder)
    batch_sizes = []
    for message_id in (1, 2):
        feeder.deliver(
            make_arrow_table([message(message_id, "{}")], feeder.stream.source.columns)
        )
    stream_df = stream_files(
        spark, str(feeder.inbox), feeder.stream.source, latestFirst=True
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer = writer.option("checkpointLocation", folder.checkpoint_path("sizes"))
    writer.trigger(availableNow=True).start().awaitTermination()
    assert batch_sizes == [1, 1]


def test_int64_count_overflow_does_not_fail_sli_stream(folder):
    overflow_record = make_record(item(totalCount=1e19), name="huge")
    normal_record = make_record(item(totalCount=5), name="usual")
    sli_df = MicroBatchFeeder("sli", folder).run(
        message(1, overflow_record), message(2, normal_record)
    )
    assert dict(values(sli_df, "service_name", "total_requests")) == {
        "huge": None,
        "usual": 5,
    }


def test_read_stream_raises_on_missing_table(folder):
    with pytest.raises(ValueError, match="holds no series_messages"):
        folder.read_stream(STREAMS["sli"].source)


def test_alert_is_written_only_on_first_occurrence_or_escalation(folder):
    feeder = MicroBatchFeeder("alerts", folder)

    def run_batch(error_rate, **overrides):
        alerts_df = feeder.run(
            message(
                1,
                make_record(
                    item(errorRate=error_rate, shortTargetSLO=100, **overrides)
                ),
            )
        )
        written_count = folder.table(BURN_ALERTS.layout).read().count()
        return values(alerts_df, "alert_level", "budget_exhausted"), written_count

    assert run_batch(2) == ([], 0)
    assert run_batch(3) == ([("high_risk", False)], 1)
    assert run_batch(3) == ([("high_risk", False)], 1)
    assert run_batch(0, eBLeftCount=-1) == ([("high_risk", True)], 2)
    assert run_batch(1, eBLeftCount=-5) == ([("high_risk", True)], 2)
    assert run_batch(6) == ([("critical", True)], 3)


def test_late_data_updates_previous_hour_and_stale_version_is_ignored(folder):
    feeder = MicroBatchFeeder("health", folder)
    feeder.run(
        message(
            1,
            make_record(item(0, ebHealth="now"), item(5, ebHealth="old")),
            minutes_later=5,
        )
    )
    health_df = feeder.run(
        message(2, make_record(item(0, ebHealth="stale"), item(2, ebHealth="late"), {}))
    )
    assert values(
        health_df, "last_update", "eb_health", "previous_time", "previous_eb_health"
    ) == [(NOW, "now", ago(2), "late")]


def test_correction_updates_previous_hour_health(folder):
    feeder = MicroBatchFeeder("health", folder)
    feeder.run(message(1, make_record(item(0), item(1, ebHealth="as first sent"))))
    health_df = feeder.run(message(2, make_record(item(1, ebHealth="amended"))))
    assert collect_single_row(health_df).previous_eb_health == "amended"


def test_hourly_correction_can_decrease_daily_total(folder):
    feeder = MicroBatchFeeder("totals", folder)
    feeder.run(
        message(
            1,
            make_record(
                item(0, totalCount=100, ebOrResponseBreached=True),
                item(1, totalCount=5),
            ),
        )
    )
    totals = collect_single_row(
        feeder.run(message(2, make_record(item(0, totalCount=40))))
    )
    assert (totals.service_hours, totals.breached_hours, totals.total_requests) == (
        2,
        0,
        45,
    )


def test_log_entries_are_deduplicated_on_all_columns(folder):
    entry = {"id": "1", "record_time": NOW, "error_codes": "500", "error_count": 2}
    feeder = MicroBatchFeeder("error-windows", folder)
    feeder.run(
        entry, entry, entry | {"service_name": "x"}, entry | {"error_codes": None}
    )
    windows_df = feeder.run(
        entry, entry | {"error_details": "x"}, entry | {"record_time": ago(9000.01)}
    )
    assert sorted(windows_df.collect()) == [
        (ago(9000.5), "500", 1, 2),
        (NOW, "500", 3, 6),
    ]


@pytest.mark.parametrize("partitioning", [None, Partitioning("odd", "int", "key % 2")])
def test_accumulated_writes_are_compacted(spark, folder, partitioning):
    columns = {"key": "int", "value": "int"}
    live_table = LiveTable(
        Layout("pairs", columns, partitioning), keep_last_written("key"), fold_after=2
    )
    for value, key in enumerate([0, 1, 3, 1, 1, 3]):
        live_table.add(
            folder,
            make_df(spark, [{"key": key, "value": value}], columns),
            f"batch-{value}",
        )
        assert (
            max(map(len, folder.table(live_table.layout).live_writes().values())) <= 2
        )
    assert dict(live_table.read(folder).collect()) == {0: 0, 1: 4, 3: 5}
