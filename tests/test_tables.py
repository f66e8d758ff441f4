import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from emberline.operators.selection import filter_by_service, resolve_window_end
from emberline.sources import filesystem, layouts, scratch
from emberline.sources.tables import Layout, Partitioning, Table
from tests.builders import ago, configured, make_df, hour, values, write_rows

NUMBERS_LAYOUT = Layout(
    "numbers", {"n": "bigint"}, Partitioning("tens", "int", "n div 10")
)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "odd [name] {here}"), NUMBERS_LAYOUT)


def make_numbers_df(spark, *numbers):
    return make_df(spark, [{"n": n} for n in numbers], NUMBERS_LAYOUT.columns)


def collect_sorted_numbers(df) -> list[int]:
    return sorted(values(df, "n"))


def test_create_is_idempotent_and_preserves_rows(spark, table):
    assert not table.exists()
    table.create()
    assert table.exists()
    assert table.read().dtypes == [("n", "bigint"), ("tens", "int")]
    table.append(make_numbers_df(spark, 1, 11))
    table.create()
    assert collect_sorted_numbers(table.read()) == [1, 11]
    assert collect_sorted_numbers(table.read([1, 7])) == [11]


def test_self_overwrite_preserves_existing_reader_snapshot(spark, table):
    table.append(make_numbers_df(spark, 1, 11))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("n + 20 AS n"))
    assert (
        collect_sorted_numbers(snapshot_df),
        collect_sorted_numbers(table.read()),
    ) == ([1, 11], [21, 31])


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, table):
    table.append(make_numbers_df(spark, 1, 11, 21))
    table.replace_partitions(make_numbers_df(spark, 12), [1, 2])
    table.append(make_numbers_df(spark, 13))
    assert collect_sorted_numbers(table.read()) == [1, 12, 13]
    assert sorted(Path(path).name for path in table.superseded_folders()) == [
        "tens=1",
        "tens=2",
    ]
    assert all(Path(path).exists() for path in table.superseded_folders())


@pytest.mark.parametrize("replacement", [(), (2, 12)])
def test_removing_superseded_folders_preserves_table_contents(
    spark, table, tmp_path, replacement
):
    table.append(make_numbers_df(spark, 1, 11, 21))
    table.append(make_numbers_df(spark, 31), "last-batch")
    table.replace(make_numbers_df(spark, *replacement))
    table.replace_partitions(make_numbers_df(spark), [0])
    table.replace_partitions(make_numbers_df(spark, 41), [4])
    superseded = table.superseded_folders()

    def ignore_superseded(parent, names):
        return [name for name in names if f"{parent}/{name}" in superseded]

    vacuumed_table = Table(
        spark,
        shutil.copytree(table.path, tmp_path / "kept", ignore=ignore_superseded),
        NUMBERS_LAYOUT,
    )
    assert (
        collect_sorted_numbers(vacuumed_table.read())
        == collect_sorted_numbers(table.read())
        == [*replacement[1:], 41]
    )
    assert vacuumed_table.has_write("last-batch")
    assert vacuumed_table.superseded_folders() == []


def test_resolves_window_end_when_filter_excludes_latest_partition(spark, folder):
    folder.table(layouts.METRICS).append(
        make_df(spark, [hour(0), hour(2000, "retired")])
    )
    metrics_df = folder.read(layouts.METRICS)
    assert metrics_df.schema["year_month"].metadata == {"last_partition": "202503"}
    assert resolve_window_end(metrics_df, None) == ago(0)
    assert resolve_window_end(filter_by_service(metrics_df, "retired"), None) == ago(
        2000
    )


def test_filesystem_calls_on_open_do_not_grow_with_write_history(
    spark, table, monkeypatch
):
    first_write_dir = (
        Path(table.path) / f"write={table.append(make_numbers_df(spark, 1, 11)).name}"
    )
    original_locate, calls = filesystem._locate, []
    monkeypatch.setattr(
        filesystem,
        "_locate",
        lambda *args: calls.append(args) or original_locate(*args),
    )

    def count_calls_on_open(num_appends: int) -> int:
        for write_number in range(
            len(list(first_write_dir.parent.iterdir())) + 1, num_appends
        ):
            shutil.copytree(
                first_write_dir,
                first_write_dir.with_name(f"write={write_number:08d}.append.copy"),
            )
        table.append(make_numbers_df(spark, 1, 11))
        calls.clear()
        assert [*map(len, table.live_writes().values())] == [num_appends, num_appends]
        return len(calls)

    assert count_calls_on_open(10) == count_calls_on_open(1_000) < 10


def test_rewrite_is_visible_when_committed_after_later_metadata_checkpoint(
    spark, table
):
    for n in range(9):
        table.append(make_numbers_df(spark, n))
    snapshot = table.pinned()
    table.append(make_numbers_df(spark, 9))
    snapshot.replace_partitions(snapshot.read().where("n = 0"), [0])
    assert list(Path(table.path).glob("*/_SEEN"))
    assert collect_sorted_numbers(table.read()) == [0, 9]


def test_read_raises_on_partitioning_mismatch(spark, table):
    table.append(make_numbers_df(spark, 1))
    with pytest.raises(RuntimeError, match="not partitioned as"):
        Table(spark, table.path, layouts.METRICS).read()


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(make_numbers_df(spark, 1, 11))
    failing_df = spark.range(20).select(
        when(col("id") < 15, col("id")).otherwise(raise_error("stop")).alias("n")
    )
    with pytest.raises(Exception, match="stop"):
        table.replace_partitions(failing_df, [0, 1], "nightly")
    assert collect_sorted_numbers(table.read()) == [1, 11]
    assert not table.has_write("nightly")


def test_append_once_is_idempotent_per_label_after_rewrite(spark, table):
    table.append_once(make_numbers_df(spark, 1), "batch-1")
    table.replace(table.read())
    table.append_once(make_numbers_df(spark, 1), "batch-1")
    assert collect_sorted_numbers(table.read()) == [1]


def test_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.append(make_numbers_df(spark, 1), "../elsewhere")


def test_plain_parquet_table_is_imported_on_first_write(spark, folder):
    write_rows(f"{folder.path}/transaction_metrics.parquet", [hour()])
    folder.ensure(layouts.METRICS).append(make_df(spark, [hour(1)]))
    assert folder.ensure(layouts.METRICS).read().count() == 2
    assert folder.read(layouts.METRICS).count() == 2


def test_imported_table_count_is_refreshed_after_append(spark, folder):
    write_rows(f"{folder.path}/transaction_metrics.parquet", [hour(), hour()])
    imported_table = folder.ensure(layouts.METRICS)
    assert imported_table.count() == 2
    folder.table(layouts.METRICS).append(make_df(spark, [hour(1)]))
    assert imported_table.count() == 3


@pytest.mark.parametrize("base", ["stored", "no files"])
def test_empty_import_has_zero_row_count(folder, base):
    if base == "stored":
        folder.table(layouts.METRICS).create()
    else:
        Path(f"{folder.path}/transaction_metrics.parquet").mkdir(parents=True)
    assert folder.working_copy("trial").ensure(layouts.METRICS).count() == 0


def test_working_copy_uses_shared_folder_and_does_not_modify_base(
    spark, folder, tmp_path
):
    write_rows(f"{folder.path}/transaction_metrics.parquet", [hour()])
    working_copy = folder.working_copy("trial")
    working_copy.ensure(layouts.METRICS).append(make_df(spark, [hour(1)]))
    assert working_copy.path.startswith(scratch.get_shared_folder(spark))
    assert (
        working_copy.read(layouts.METRICS).count(),
        folder.read(layouts.METRICS).count(),
    ) == (2, 1)


def make_fake_session(master: str, settings: dict):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert (
        scratch.get_shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///x"})
        )
        == "hdfs:///x"
    )
    assert Path(scratch.get_shared_folder(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_fake_session("yarn", {}))


def test_write_respects_and_restores_session_config(spark, table):
    with configured(
        spark,
        {
            "spark.sql.parquet.compression.codec": "gzip",
            "spark.sql.codegen.maxFields": "1",
        },
    ):
        spark.conf.unset("spark.sql.codegen.maxFields")
        table.append(make_numbers_df(spark, 1))
        assert spark.conf.get("spark.sql.codegen.maxFields", None) is None
    assert list(Path(table.path).rglob("*.gz.parquet"))
