"""Check that each query matches its equivalent SQL on sample, edge-case and empty tables."""

import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from emberline.operators import skew
from emberline.plans import QUERIES, run_query
from emberline.plans.equivalents import equivalent_sql, names_with_sql
from tests.awkward_tables import write_edge_case_tables
from tests.comparing import (
    SAMPLE_TABLES,
    as_tuples,
    assert_same_rows,
    column_types,
    run_sql,
)

# These queries reserialize JSON, so their payloads are compared as parsed values.
JSON_REWRITE_QUERIES = {"publish_responses", "keyed_messages", "unwrap_envelope"}

SUMMARY_JOIN_QUERIES = (
    "anomalies",
    "anomaly_error_context",
    "co_failing_groups",
    "compare_services",
    "degrading_error_codes",
    "stream_daily_totals",
)


@pytest.fixture(scope="module")
def empty_dir(data_root, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("empty")
    for name in SAMPLE_TABLES:
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return output_dir


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir, seed=11)
    return output_dir


def assert_matches_sql(spark, name: str, data_dir: Path) -> None:
    statement = equivalent_sql(name)
    expected = run_sql(statement, data_dir)
    actual = run_query(spark, str(data_dir), name).toArrow()

    assert column_types(actual) == column_types(expected)
    json_columns = ["payload"] if name in JSON_REWRITE_QUERIES else []
    assert_same_rows(as_tuples(actual, json_columns), as_tuples(expected, json_columns))

    if order_by := re.search(
        r"^ORDER BY (.*)(\nLIMIT \d+)?\Z", statement, re.MULTILINE
    ):
        sort_columns = [
            token
            for token in re.findall(r"\w+", order_by[1])
            if token in actual.column_names
        ]
        assert_same_rows(
            as_tuples(actual.select(sort_columns)),
            as_tuples(expected.select(sort_columns)),
            ordered=True,
        )


@pytest.mark.parametrize("name", names_with_sql())
def test_sample_tables(spark, data_root, name):
    assert_matches_sql(spark, name, data_root / "sf0.01")


@pytest.mark.parametrize("name", names_with_sql())
def test_tables_with_nulls_and_duplicates(spark, data_root, name):
    if not (data_root / "odd").is_dir():
        pytest.skip("the sample data has no copy with extra nulls and repeats")
    assert_matches_sql(spark, name, data_root / "odd")


@pytest.mark.parametrize("name", names_with_sql())
def test_edge_case_tables(spark, awkward_dir, name):
    assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", SUMMARY_JOIN_QUERIES)
def test_summaries_too_large_to_broadcast(spark, data_root, monkeypatch, name):
    monkeypatch.setattr(skew, "_size_in_bytes", lambda _: skew.MAX_BROADCAST_BYTES + 1)
    monkeypatch.setattr(
        skew, "salted_join", partial(skew.salted_join, max_group_rows=5)
    )
    assert_matches_sql(spark, name, data_root / "sf0.01")


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_tables(spark, empty_dir, name):
    if name in names_with_sql():
        assert_matches_sql(spark, name, empty_dir)
    else:
        assert run_query(spark, str(empty_dir), name).collect() == []
