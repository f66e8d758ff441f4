"""Tests that the skew helpers return exact results and distribute hot keys across tasks."""

import pytest
from pyspark.sql.functions import (
    count,
    count_distinct,
    lit,
    nullif,
    repeat,
    spark_partition_id,
)

from emberline.operators import skew
from tests.builders import configured, values
from tests.comparing import assert_same_rows

NUM_ROWS = 6000


@pytest.fixture(autouse=True)
def like_a_large_table(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: two thirds of the rows are identical; the rest span 20 keys."""
    return spark.range(0, NUM_ROWS, 1, 24).selectExpr(
        "if(id % 3 > 0, 'hot', string(id % 20)) AS key",
        "if(id % 3 > 0, 0, id % 7) AS value",
    )


def max_partition_share(df) -> float:
    return max(values(df.groupBy(spark_partition_id()).count(), "count")) / NUM_ROWS


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_duplicates_and_matches_unsalted_join(rows, how):
    summary_df = rows.where("key != '3'").groupBy("key").agg(count("*").alias("size"))
    joined_df = skew.salted_join(rows, summary_df, ["key"], how, max_group_rows=100)
    assert_same_rows(joined_df.collect(), rows.join(summary_df, "key", how).collect())
    assert max_partition_share(joined_df) < 0.3


def test_salted_join_splits_each_of_many_hot_keys_across_partitions(spark):
    df = spark.range(1500 * 40).selectExpr(
        "id % 1500 AS key", "id", "map(1, 2) AS unhashable"
    )
    summary_df = spark.range(1500).selectExpr("int(id) AS key", "-id AS note")
    joined_df = skew.salted_join(df, summary_df, ["key"], max_group_rows=2)
    grouped_by_key = joined_df.withColumn("task", spark_partition_id()).groupBy("key")
    key_stats = grouped_by_key.agg(count("*"), count_distinct("task")).collect()
    assert len(key_stats) == 1500
    assert all(
        row_count == 40 and partition_count > 1
        for _, row_count, partition_count in key_stats
    )


def test_summary_is_broadcast_only_below_size_threshold(rows, capsys):
    summary_df = rows.groupBy("key").agg(repeat(lit("x"), 1000).alias("note"))
    for threshold, expect_shuffle in ((30_000, False), (20_000, True)):
        joined_df = skew.join_summary(
            rows, summary_df, ["key"], max_broadcast_bytes=threshold
        )
        joined_df.explain()
        assert ("SortMergeJoin" in capsys.readouterr().out) == expect_shuffle
        assert joined_df.count() == NUM_ROWS


@pytest.mark.parametrize("max_listed_keys", [0, 5])
def test_split_skewed_keys_routes_each_row_to_exactly_one_output(rows, max_listed_keys):
    rows = rows.withColumn("key", nullif("key", lit("3")))
    non_skewed_df, skewed_df = skew.split_skewed_keys(rows, "key", 100, max_listed_keys)
    assert set(values(skewed_df, "key")) == {"hot"}
    assert (non_skewed_df.count(), skewed_df.count()) == (2000, 4000)
    assert skew.split_skewed_keys(rows, "key", 4000, max_listed_keys)[1] is None


def test_blocks_are_globally_ordered_and_split_duplicate_rows(rows):
    blocks_df = skew.sort_into_blocks(rows, ["key", "value"])
    numbered_rows = sorted(values(blocks_df, "block", "position", "key", "value"))
    assert [row[2:] for row in numbered_rows] == sorted(values(rows, "key", "value"))
    assert max(position for _, position, *_ in numbered_rows) < NUM_ROWS / 4


def test_aqe_coalescing_does_not_reintroduce_skew_after_sort(spark, rows):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        assert max_partition_share(skew.sorted_evenly(rows, ["key", "value"])) < 0.25


def test_cumulative_counts(rows):
    pairs = values(rows, "key", "value")
    expected = [
        (
            key,
            value,
            sum(k == key and v <= value for k, v in pairs),
            sum(k == key for k, _ in pairs),
        )
        for key, value in set(pairs)
    ]
    assert_same_rows(skew.cumulative_counts(rows, ["key"], "value").collect(), expected)
