import uuid
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from emberline import schema
from emberline.functions.times import EPOCH
from emberline.jobs import flow, load, rollup
from emberline.operators import versions
from emberline.operators.messages import decode_messages, flatten_series, with_load_time
from emberline.operators.skew import MAX_LISTED_KEYS
from emberline.plans import loads
from emberline.sources import layouts
from emberline.sources.tables import Table
from emberline.sources.topics import FolderTopic
from tests.builders import (
    CART,
    NOW,
    ago,
    configured,
    make_df,
    hour,
    item,
    message,
    collect_single_row,
    make_record,
    values,
    write_rows,
)
from tests.comparing import assert_same_rows
from tests.measuring import track_scanned_rows

FEBRUARY, JANUARY = 20 * 24, 50 * 24


def make_messages_df(spark, *rows):
    return make_df(spark, list(rows), schema.MESSAGES)


def create_table(folder, *rows) -> Table:
    table = folder.table(layouts.METRICS)
    table.append(make_df(folder.spark, list(rows)))
    return table


def test_append_sets_ingestion_time_on_new_rows_and_preserves_existing_rows(
    spark, folder
):
    existing_row = collect_single_row(create_table(folder, hour()).read())
    messages_df = make_messages_df(
        spark, message(1, make_record(item(), item(FEBRUARY), {})), message(2, "{")
    )

    report = load.append_messages(
        messages_df, folder, load_time=datetime(2025, 4, 1, 8, 0, 5, 999)
    )

    df = folder.read(layouts.METRICS)
    assert (
        report.rows_before,
        report.rows_after,
        report.counts.malformed_messages,
    ) == (1, 4, 1)
    assert df.dtypes == [*schema.METRICS.items(), ("year_month", "int")]
    assert existing_row in df.collect()
    assert (
        sorted(values(df, "ingestion_time"))
        == [NOW] + [datetime(2025, 4, 1, 8, 0, 5)] * 3
    )
    assert values(folder.read(layouts.REJECTED_MESSAGES), "reason", "payload") == [
        ("not_json", "{")
    ]
    summary = load.monthly_summary(folder.table(layouts.METRICS), report.label)
    assert sorted(values(summary, "year_month", "rows_before", "rows_added")) == [
        (197001, 0, 1),
        (202502, 0, 1),
        (202503, 1, 1),
    ]


def test_files_are_partitioned_by_day_and_sorted_by_service_and_time(spark, folder):
    hours_ago = [5, 1, FEBRUARY, 3, FEBRUARY + 2]
    messages = [
        message(n, make_record(*map(item, hours_ago), name=name))
        for n, name in enumerate("cabdb")
    ]
    load.append_messages(make_messages_df(spark, *messages), folder)

    files = list(Path(folder.path).rglob("year_month=*/*/*.parquet"))
    assert {file.parts[-3:-1] for file in files} == {
        ("year_month=202502", "day=18"),
        ("year_month=202503", "day=10"),
    }
    for file in files:
        rows = pq.ParquetFile(file).read().to_pylist()
        keys = [(row["transaction_name"], row["timestamp"]) for row in rows]
        assert list(rows[0]) == list(schema.METRICS)
        assert keys == sorted(keys)


def test_append_adds_rows_unless_batch_is_empty_or_label_is_reused(spark, folder):
    messages_df = make_messages_df(spark, message(1, make_record(item())))
    assert load.append_messages(make_messages_df(spark), folder).rows_after == 0
    assert load.append_messages(messages_df, folder, "march").rows_after == 1
    assert load.append_messages(messages_df, folder, "march").rows_after == 1
    assert load.append_messages(messages_df, folder).rows_after == 2


def test_dry_run_append_scans_output_table_once(spark, folder, monkeypatch):
    write_rows(f"{folder.path}/transaction_metrics.parquet", [*map(hour, range(30))])
    messages = [message(1, make_record(item(), item(FEBRUARY)))]
    write_rows(f"{folder.path}/series_messages.parquet", messages, schema.MESSAGES)
    scanned_rows = track_scanned_rows(spark, monkeypatch)

    monthly_counts = values(
        loads.append_metrics(spark, folder.path), "rows_before", "rows_after"
    )
    assert sorted(monthly_counts) == [(0, 1), (30, 31)]
    assert scanned_rows.value == 32


@pytest.mark.parametrize("copies", [0, 2])
def test_append_counts_handle_null_keys_duplicates_and_empty_table(
    spark, folder, copies
):
    edge_cases = [
        hour(name=None),
        hour(name=""),
        hour(timestamp=None),
        hour(timestamp=EPOCH),
    ]
    messages = [message(1, make_record(item())), message(2, None)]
    write_rows(f"{folder.path}/transaction_metrics.parquet", edge_cases * copies)
    write_rows(
        f"{folder.path}/series_messages.parquet", messages * copies, schema.MESSAGES
    )

    expected = (
        [(None, 2, 0, 2, 1), (197001, 2, 0, 2, 1), (202503, 4, 2, 6, 2)]
        if copies
        else []
    )
    monthly_counts = loads.append_metrics(spark, folder.path).collect()
    assert_same_rows([row[:5] for row in monthly_counts], expected)
    report = load.append_messages(folder.read(layouts.MESSAGES), folder)
    assert (report.rows_before, report.rows_after) == (4 * copies, 5 * copies)


@pytest.mark.parametrize("by_month", [False, True])
def test_append_detects_loss_of_existing_rows(spark, folder, monkeypatch, by_month):
    write_rows(f"{folder.path}/transaction_metrics.parquet", [hour(), hour(JANUARY)])
    append_once = Table.append_once

    def append_then_drop_partition(table, *args):
        append_once(table, *args)
        table.replace_partitions(make_df(spark, []), ["202501/19"], "loss")

    monkeypatch.setattr(Table, "append_once", append_then_drop_partition)
    with pytest.raises(RuntimeError, match="does not match the load"):
        load.append_messages(
            make_messages_df(spark, message(1, make_record(item()))),
            folder,
            by_month=by_month,
        )


@pytest.mark.parametrize("label", ["create", "merge"])
def test_caller_label_does_not_collide_with_internal_write_labels(spark, folder, label):
    messages_df = make_messages_df(spark, message(1, make_record(item(), item())))
    assert load.append_messages(messages_df, folder, label).rows_after == 2
    assert load.upsert_messages(make_messages_df(spark), folder).kept == 1


def test_upsert_precedence(spark, folder):
    create_table(
        folder,
        hour(0, total_count=999),
        hour(5, total_count=9, ingestion_time=ago(1)),
        hour(5, total_count=1),
        hour(5, total_count=2, alias="whole row"),
        hour(timestamp=EPOCH),
    )
    messages_df = make_messages_df(
        spark,
        message(9, make_record(item(0, totalCount=50), item(1, totalCount=60))),
        message(1, make_record(item(0, totalCount=5)), minutes_later=1),
        message(10, make_record(item(1, totalCount=70), item(1, totalCount=7), {})),
        message(11, None),
    )

    assert load.upsert_messages(messages_df, folder) == load.UpsertReport(
        1, 1, 1, malformed_messages=1
    )

    merged_df = load.read_last_merge(folder).orderBy("timestamp")
    assert values(merged_df, "total_count", "alias", "message_id", "merge_action") == [
        (2, "whole row", None, "kept"),
        (7, "", 10, "inserted"),
        (5, "", 1, "updated"),
    ]
    assert_same_rows(
        folder.read(layouts.UNDATED_METRICS).select("message_id").collect(),
        [[None], [10]],
    )

    first_run_rows = folder.read(layouts.METRICS).drop("ingestion_time").collect()
    assert load.upsert_messages(messages_df, folder) == load.UpsertReport(
        0, 2, 1, malformed_messages=1
    )
    assert_same_rows(
        folder.read(layouts.METRICS).drop("ingestion_time").collect(), first_run_rows
    )


def test_upsert_rewrites_only_changed_partitions(spark, folder):
    table = create_table(folder, hour(), hour(24), hour(FEBRUARY), hour(JANUARY))
    load.upsert_messages(
        make_messages_df(spark, message(1, make_record(item(JANUARY)))), folder
    )
    create_table(folder, hour(FEBRUARY))
    writes_before = table.live_writes()

    report = load.upsert_messages(
        make_messages_df(spark, message(2, make_record(item(1)))), folder
    )

    assert report == load.UpsertReport(
        inserted=1, updated=0, kept=2, malformed_messages=0
    )
    unchanged_days = {
        day
        for day, writes in table.live_writes().items()
        if writes == writes_before[day]
    }
    assert unchanged_days == {"202501/19", "202503/9"}
    assert table.read().count() == 5


@pytest.mark.parametrize("job", [flow.load_new_messages, flow.upsert_new_messages])
def test_job_resumes_after_last_consumed_message(spark, folder, tmp_path, job):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    table = folder.table(layouts.METRICS)
    make_messages_df(spark, message(1, make_record(item(0)))).write.parquet(topic.path)
    job(topic, folder)
    first_run_writes = table.live_writes()

    job(topic, folder)
    assert table.live_writes() == first_run_writes

    make_messages_df(spark, message(2, make_record(item(24)))).write.mode(
        "append"
    ).parquet(topic.path)
    job(topic, folder)
    assert table.live_writes()["202503/10"] == first_run_writes["202503/10"]
    assert sorted(values(table.read(), "timestamp")) == [ago(24), NOW]


def test_merging_small_files_preserves_all_rows_including_duplicates(folder):
    create_table(folder, hour(), hour(24))
    table = create_table(folder, hour(), hour(1))
    rows_before = table.read().collect()
    assert (
        load.merge_small_metrics_files(folder),
        load.merge_small_metrics_files(folder),
    ) == (1, 0)
    assert [*map(len, table.live_writes().values())] == [1, 1]
    assert_same_rows(table.read().collect(), rows_before)


def test_failed_upsert_can_be_retried(spark, folder, monkeypatch):
    table = create_table(folder, hour(), hour(), hour(timestamp=EPOCH))
    messages_df = make_messages_df(
        spark, message(1, make_record(item(1))), message(2, "oops")
    )

    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(Table, "replace_partitions", lambda *_: 1 / 0)
        load.upsert_messages(messages_df, folder)
    assert table.read().count() == 3

    assert load.upsert_messages(messages_df, folder) == load.UpsertReport(
        1, 0, 1, malformed_messages=1
    )
    assert folder.read(layouts.UNDATED_METRICS).count() == 1
    assert folder.read(layouts.REJECTED_MESSAGES).count() == 1


def test_compaction_keeps_latest_version_and_all_undated_rows(spark, folder):
    before_df = create_table(
        folder,
        hour(0, total_count=50, ingestion_time=ago(1)),
        hour(0, total_count=10),
        hour(0, total_count=5, application_id=2),
        *[hour(1, total_count=1)] * 3,
        hour(timestamp=EPOCH, total_count=2),
        hour(timestamp=EPOCH, total_count=3),
    ).read()

    assert load.compact_metrics(folder) == load.CompactionReport(8, 5)
    assert collect_single_row(
        versions.measure_duplicate_impact(before_df, folder.read(layouts.METRICS))
    )[1:] == (8, 5, 73, 21, 0, 0, 1)
    assert load.compact_metrics(folder) == load.CompactionReport(5, 5)


def test_skew_handling_does_not_change_merge_or_deduplication_results(spark):
    rows = [hour(n % 7, total_count=n % 5) for n in range(100)]
    stored_df = make_df(
        spark, [*rows, hour(0, "small"), *[hour(timestamp=EPOCH)] * 30]
    ).repartition(3)
    messages_df = make_messages_df(
        spark,
        *(message(n, make_record(item(6), item(7, totalCount=n))) for n in range(20)),
    )
    incoming_df = with_load_time(flatten_series(decode_messages(messages_df)))

    merged_df = versions.merge_hours(stored_df, incoming_df, max_group_rows=10)
    assert Counter(values(merged_df, "merge_action")) == {
        "kept": 7,
        "updated": 1,
        "inserted": 1,
    }
    assert_same_rows(
        merged_df.collect(), versions.merge_hours(stored_df, incoming_df).collect()
    )
    assert_same_rows(
        versions.deduplicate_hours(stored_df, max_group_rows=10).collect(),
        versions.deduplicate_hours(stored_df).collect(),
    )


def make_daily_series_df(spark, num_series: int, num_days: int):
    """Build a DataFrame with one hourly metrics row per series per day."""
    base_df = spark.range(num_series * num_days).crossJoin(
        broadcast(make_df(spark, [hour()]))
    )
    overrides = {
        "application_id": expr(f"id % {num_series}"),
        "timestamp": expr(f"timestamp - make_dt_interval(int(id div {num_series}))"),
    }
    return base_df.withColumns(overrides).drop("id")


def rows_per_task(df) -> list[int]:
    return values(df.groupBy(spark_partition_id()).count(), "count")


@pytest.mark.parametrize(
    ("series", "days", "most"), [(280_000, 1, 100_000), (50, 20, 50)]
)
def test_merge_partition_size_stays_bounded_as_input_grows(spark, series, days, most):
    messages_df = make_messages_df(spark, message(1, make_record(item(JANUARY))))
    incoming_df = with_load_time(flatten_series(decode_messages(messages_df)))
    partition_sizes = rows_per_task(
        versions.merge_hours(make_daily_series_df(spark, series, days), incoming_df)
    )
    assert sum(partition_sizes) == series * days + 1
    assert max(partition_sizes) <= most


@pytest.mark.parametrize(
    ("series", "days", "most"), [(280_000, 1, 100_000), (50, 20, 50)]
)
def test_compaction_partition_size_stays_bounded_as_input_grows(
    spark, series, days, most
):
    stored_df = make_daily_series_df(spark, series, days).unionByName(
        make_daily_series_df(spark, 50, days)
    )
    partition_sizes = rows_per_task(versions.deduplicate_hours(stored_df))
    assert sum(partition_sizes) == series * days
    assert max(partition_sizes) <= most


def max_tasks_per_stage(spark, action) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


@pytest.mark.parametrize("job", ["first compact", "compact", "upsert"])
def test_rewrite_read_parallelism_scales_with_row_count(
    spark, folder, monkeypatch, job
):
    monkeypatch.setattr(versions, "_ROWS_PER_TASK", 10, raising=False)
    df = make_daily_series_df(spark, 200, 1).repartition(1)
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        if job == "first compact":
            df.write.parquet(f"{folder.path}/{layouts.METRICS.name}.parquet")
        else:
            folder.table(layouts.METRICS).append(df)

    def run_rewrite():
        if job == "upsert":
            assert (
                load.upsert_messages(make_messages_df(spark).coalesce(1), folder).kept
                == 200
            )
        else:
            assert load.compact_metrics(folder) == load.CompactionReport(200, 200)

    with configured(spark, {"spark.sql.files.minPartitionNum": "2"}):
        assert max_tasks_per_stage(spark, run_rewrite) >= 20
        assert spark.conf.get("spark.sql.files.minPartitionNum") == "2"


def test_upsert_scans_once_each_for_quarantine_sizing_and_merge(
    spark, folder, monkeypatch
):
    create_table(folder, *map(hour, range(30)))
    scanned_rows = track_scanned_rows(spark, monkeypatch)
    report = load.upsert_messages(
        make_messages_df(spark, message(1, make_record(item()))), folder
    )
    assert (report.updated, report.kept) == (1, 29)
    assert scanned_rows.value <= 3 * 30


def test_upsert_deduplicates_null_keys_and_drops_null_timestamps(spark, folder):
    edge_cases = [
        hour(name=None),
        hour(name=""),
        hour(application_id=None),
        hour(timestamp=None),
    ]
    create_table(
        folder,
        *edge_cases,
        *edge_cases,
        hour(timestamp=EPOCH),
        hour(timestamp=EPOCH.replace(hour=1)),
    )
    messages_df = make_messages_df(
        spark, *[message(1, make_record(item(), name=""))] * 2, message(2, None)
    )

    assert load.upsert_messages(messages_df, folder) == load.UpsertReport(
        0, 1, 3, malformed_messages=1
    )
    assert_same_rows(
        values(load.read_last_merge(folder), *schema.HOUR_KEY, "merge_action"),
        [
            (1, None, NOW, "kept"),
            (1, "", NOW, "updated"),
            (None, CART, NOW, "kept"),
            (1, CART, EPOCH.replace(hour=1), "kept"),
        ],
    )
    assert folder.read(layouts.UNDATED_METRICS).count() == 1


def test_skew_detection_counts_both_inputs_and_daily_sizes_exclude_undated_rows(spark):
    undated_rows = [hour(timestamp=EPOCH), hour(timestamp=None)] * 4
    stored_df = make_df(
        spark, [hour(), hour(1), hour(0, "small"), *[hour(24)] * 3, *undated_rows]
    )
    incoming_df = make_df(spark, [hour(), hour(2), *undated_rows])
    today = (NOW - EPOCH).days

    sizes = versions.measure_rewrite_sizes(stored_df, incoming_df, max_group_rows=3)
    assert (sizes.stored_rows, sizes.rows_by_day) == (14, {today - 1: 3, today: 5})
    _, skewed_df = versions._split_by_series_day(
        stored_df, 3, sizes.crowded_series_days
    )
    assert sorted(values(skewed_df, "timestamp")) == [ago(1), NOW]
    assert versions.measure_rewrite_sizes(make_df(spark, [])) == versions.RewriteSizes(
        0, {}, []
    )


def test_all_skewed_series_are_isolated_when_exceeding_max_listed_keys(spark):
    df = make_daily_series_df(spark, MAX_LISTED_KEYS + 50, 1)
    stored_df = df.unionByName(df).unionByName(make_df(spark, [hour(0, "small")]))

    skewed_keys = versions.measure_rewrite_sizes(
        stored_df, max_group_rows=1
    ).crowded_series_days
    non_skewed_df, _ = versions._split_by_series_day(stored_df, 1, skewed_keys)
    assert len(skewed_keys) == MAX_LISTED_KEYS + 50
    assert values(non_skewed_df, "transaction_name") == ["small"]


def test_rewrite_restores_spark_config(spark, folder):
    create_table(folder, hour(), hour())
    original_conf = spark.conf.getAll
    load.compact_metrics(folder)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("series", [200, 400])
def test_duplicate_impact_parallelism_scales_with_row_count(spark, monkeypatch, series):
    monkeypatch.setattr(versions, "_ROWS_PER_TASK", 10, raising=False)
    df = make_daily_series_df(spark, series, 1).coalesce(2)

    def run_report():
        assert (
            collect_single_row(versions.measure_duplicate_impact(df, df)).rows_before
            == series
        )

    assert max_tasks_per_stage(spark, run_report) == series // 10


def test_duplicate_impact_handles_skewed_series(spark):
    skewed_rows = [hour(n % 4, total_count=1 + (n == 0)) for n in range(100)]
    non_skewed_rows = [hour(0, "small", total_count=n) for n in (3, 4)]
    undated_rows = [hour(timestamp=EPOCH, total_count=n % 2) for n in range(30)]
    before_df = make_df(
        spark, [*skewed_rows, *non_skewed_rows, *undated_rows]
    ).repartition(3)

    report = versions.measure_duplicate_impact(
        before_df, versions.deduplicate_hours(before_df), max_group_rows=10
    )
    assert sorted(row[1:] for row in report.collect()) == [
        (2, 1, 7, 4, 0, 0, 1),
        (130, 34, 116, 20, 0, 0, 1),
    ]


@pytest.mark.parametrize("job", ["compact", "upsert"])
def test_rewrite_preserves_concurrently_appended_rows(spark, folder, monkeypatch, job):
    table = create_table(folder, hour(), hour())
    replace_partitions = Table.replace_partitions

    def append_then_replace(*args):
        create_table(folder, hour(1))
        return replace_partitions(*args)

    monkeypatch.setattr(Table, "replace_partitions", append_then_replace)
    for expected in ([ago(1), NOW], [ago(1), ago(1), NOW]):
        if job == "compact":
            load.compact_metrics(folder)
        else:
            load.upsert_messages(make_messages_df(spark), folder)
        assert sorted(values(table.read(), "timestamp")) == expected


def test_rollup_replaces_only_changed_days(spark, folder):
    today = date(2025, 3, 10)
    yesterday = date(2025, 3, 9)

    def read_daily_requests() -> dict:
        return dict(
            values(folder.read(layouts.DAILY_METRICS), "metric_date", "total_requests")
        )

    create_table(folder, hour(0), hour(0), hour(24), hour(timestamp=EPOCH))
    assert rollup.roll_up_days(folder).days_written == [yesterday, today]
    assert rollup.roll_up_days(folder).days_written == []

    create_table(folder, hour(25))
    assert rollup.roll_up_days(folder).days_written == [yesterday]
    assert read_daily_requests() == {yesterday: 200, today: 200}

    folder.table(layouts.METRICS).replace(make_df(spark, [hour(0)]))
    rollup.roll_up_days(folder, [today])
    assert read_daily_requests() == {yesterday: 200, today: 100}
    assert rollup.roll_up_days(folder).days_written == [yesterday]
    assert read_daily_requests() == {today: 100}


def test_rollup_detects_hours_updated_within_the_same_second(spark, folder):
    create_table(folder, *map(hour, (0, 1, 24, 48, 49)))
    load.upsert_messages(make_messages_df(spark), folder)
    rollup.roll_up_days(folder)
    updates_df = make_messages_df(
        spark, message(1, make_record(item(0, totalCount=1), item(48, totalCount=2)))
    )
    load.upsert_messages(updates_df, folder, load_time=NOW)

    assert rollup.roll_up_days(folder).days_written == [
        date(2025, 3, 8),
        date(2025, 3, 10),
    ]
    assert rollup.roll_up_days(folder).days_written == []
    daily_df = folder.read(layouts.DAILY_METRICS).orderBy("metric_date")
    assert values(daily_df, "total_requests") == [102, 100, 101]
