"""Check that physical query plans scale to large tables."""

import re

import pytest
from pyspark.sql.functions import lit

from emberline.operators import fleet, messages, slo, versions
from emberline.plans import QUERIES, loads, run_query, streams
from emberline.sources import layouts
from emberline.sources.folder import read_metrics
from tests.builders import CART, configured, make_df, hour

REPORTS = sorted(
    name
    for name, query in QUERIES.items()
    if query.__module__ not in (loads.__name__, streams.__name__)
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield explain


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("name", REPORTS)
def test_no_cross_joins_python_udfs_or_unaggregated_single_partition_shuffles(
    spark, data_dir, plan_of, name
):
    plan = plan_of(run_query(spark, data_dir, name))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "partial_" in child_node


def test_burn_ranking_prunes_columns_and_avoids_global_sort(spark, data_dir, plan_of):
    plan = plan_of(fleet.services_by_burn_rate(read_metrics(spark, data_dir)))
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 7
    assert re.search(r"HashAggregate.*partial_.*\n.*FileScan", plan)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_time_and_service_filters_are_pushed_down_to_table_scan(spark, folder, plan_of):
    folder.table(layouts.METRICS).append(make_df(spark, [hour(0), hour(2000)]))
    plan = plan_of(slo.error_budget(folder.read(layouts.METRICS), CART))
    assert re.search(r"PartitionFilters: \[.*year_month#\d+ >= 202503", plan)
    assert "GreaterThanOrEqual(timestamp,2025-03-10T19:00" in plan
    assert f"EqualTo(transaction_name,{CART})" in plan


@pytest.mark.parametrize("name", ["service_summary", "error_budget", "burn_rate"])
def test_budget_queries_use_one_scan_one_shuffle_and_no_sort(
    spark, data_dir, plan_of, name
):
    plan = plan_of(run_query(spark, data_dir, name))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Sort")) == (
        1,
        1,
        0,
    )


def test_trends_merge_blocks_without_window_functions(spark, data_dir, plan_of):
    plan = plan_of(run_query(spark, data_dir, "risk_scores"))
    assert (plan.count("Exchange"), plan.count("Window")) == (3, 0)


def test_top_n_per_key_limit_is_applied_before_shuffle(spark, data_dir, plan_of):
    for df in (
        run_query(spark, data_dir, "error_details_by_code"),
        versions.deduplicate_hours(read_metrics(spark, data_dir), max_group_rows=10),
    ):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan_of(df)
        )


def test_wide_rows_are_shuffled_once_without_skew(spark, data_dir, plan_of):
    stored_df = read_metrics(spark, data_dir)
    incoming_df = stored_df.withColumns(
        {name: lit(0) for name in messages.PRECEDENCE_COLUMNS}
    )
    for df in (
        versions.deduplicate_hours(stored_df),
        versions.merge_hours(stored_df, incoming_df),
    ):
        assert plan_of(df).count("Exchange") == 1


def test_filters_do_not_duplicate_json_parsing(spark, data_dir, plan_of):
    plan = plan_of(
        run_query(spark, data_dir, "flatten_series").where("total_count > 0")
    )
    assert plan.count("from_json(StructField(transactionName") == 1
