"""Helpers for handling key skew in operations that do not benefit from partial aggregation.

All results are exact. The size limits only affect how work is distributed across tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    spark_partition_id,
    xxhash64,
)

from emberline.sources.scratch import checkpoint_rows

# Maximum rows per key in a single task: over eleven years of one hourly series.
MAX_GROUP_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_LISTED_KEYS = 1_000
SALT_BUCKETS = 2**19


def split_skewed_keys(
    rows: DataFrame,
    key: str,
    max_group_rows: int = MAX_GROUP_ROWS,
    max_listed_keys: int = MAX_LISTED_KEYS,
    listed: list | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into (non-skewed, skewed) DataFrames; the second is `None` if no key is skewed.

    Up to `max_listed_keys` skewed keys are matched with a filter that is pushed down to the scan;
    beyond that, a join is used. Null keys are treated as non-skewed. Pass known skewed keys as
    `listed` to skip the detection pass.
    """
    skew_flags = rows.groupBy(key).agg(
        (count("*") > max_group_rows).alias("is_crowded")
    )
    if listed is None:
        listed = [
            row[key] for row in skew_flags.where("is_crowded").take(max_listed_keys + 1)
        ]
    if not listed:
        return rows, None
    if len(listed) <= max_listed_keys:
        flagged_df = rows.withColumn("is_crowded", col(key).isin(listed))
    else:
        flagged_df = join_summary(rows, skew_flags, [key], "left")
    return (
        flagged_df.where("is_crowded IS NOT TRUE").select(*rows.columns),
        flagged_df.where("is_crowded").select(*rows.columns),
    )


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join possibly skewed rows to a summary with at most one row per key (`inner` or `left`).

    The summary is checkpointed and its size estimated. A small summary is broadcast to avoid
    shuffling `rows`; a larger one uses `salted_join`.
    """
    summary = checkpoint_rows(summary)
    return choose_join_strategy(summary, max_broadcast_bytes)(rows, summary, keys, how)


def choose_join_strategy(
    summary: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> Callable[..., DataFrame]:
    """Return a broadcast or salted join function based on a materialized summary's size.

    The function can be reused for any smaller summary.
    """

    def broadcast_join(
        rows: DataFrame, small_df: DataFrame, keys: Sequence[str], how: str = "inner"
    ):
        return rows.join(broadcast(small_df), list(keys), how)

    return (
        broadcast_join
        if _size_in_bytes(summary) <= max_broadcast_bytes
        else salted_join
    )


def salted_join(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Run a shuffle join that salts skewed keys and replicates their summary rows per salt.

    All skewed keys are salted, however many there are. Salt counts are tracked per hash bucket
    of the join key, which caps their broadcast at `SALT_BUCKETS` rows. A non-skewed key that
    shares a bucket with a skewed key is also salted, which is harmless.
    """
    keys = list(keys)
    # Cast both sides' keys to the types in `rows`; equal numbers hash differently across types.
    cast_keys = (
        col(key).cast(rows.schema[key].dataType.simpleString()) for key in keys
    )
    bucket = pmod(xxhash64(*cast_keys), lit(SALT_BUCKETS)).alias("salt_bucket")
    skewed_buckets = broadcast(
        rows.groupBy(*keys)
        .agg(ceil(count("*") / max_group_rows).alias("salts"))
        .where("salts > 1")
        .groupBy(bucket)
        .agg(F.max("salts").alias("salts"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.select("*", bucket).join(
            skewed_buckets, "salt_bucket", "left"
        )
        return with_salt_counts.select(*df.columns, salt)

    num_salts = coalesce("salts", lit(1))
    # Unlike a random salt, a hash is deterministic across task retries. Including the partition
    # ID still spreads out duplicate rows.
    hashable_columns = (name for name, dtype in rows.dtypes if "map<" not in dtype)
    row_salt = pmod(xxhash64(*hashable_columns, spark_partition_id()), num_salts).alias(
        "salt"
    )
    all_salts = explode(sequence(lit(0), num_salts - 1)).alias("salt")
    replicated_summary = add_salt(summary, all_salts).hint("merge")
    return (
        add_salt(rows, row_salt)
        .join(replicated_summary, [*keys, "salt"], how)
        .drop("salt")
    )


def sorted_evenly(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort like `orderBy`, but spread rows with identical sort keys across partitions.

    Ties are broken by source partition ID. The partition count is fixed because adaptive query
    execution uses compressed sizes and would coalesce large runs of duplicate rows again.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.withColumn("origin", spark_partition_id())
        .repartitionByRange(num_partitions, *order, "origin")
        .drop("origin")
        .sortWithinPartitions(*order)
    )


def sort_into_blocks(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort rows into evenly sized, consecutive blocks, adding `block` and the `position` within it.

    Each block is a range partition, so a skewed key can span multiple blocks.
    """
    block = spark_partition_id()
    # The ID stores the partition ID in its upper bits and the row number in its lower 33 bits.
    position = monotonically_increasing_id() - shiftleft(block.cast("long"), 33)
    return sorted_evenly(rows, order).withColumns(
        {"block": block, "position": position}
    )


def with_block_offsets(block_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each block's offset within its key (`rows_before`) and the key's total (`key_rows`).

    Expects `block_rows` per key and `block`. The window has one row per block, so its size is
    bounded by the number of partitions.
    """
    key_window = Window.partitionBy(*keys)
    running_total = F.sum("block_rows").over(key_window.orderBy("block"))
    return block_counts.withColumns(
        {
            "rows_before": running_total - col("block_rows"),
            "key_rows": F.sum("block_rows").over(key_window),
        }
    )


def cumulative_counts(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the inclusive cumulative row count (`rows_up_to`) per key and distinct value.

    `key_rows` is the key's total row count.
    """
    counts = checkpoint_rows(
        rows.groupBy(*keys, value)
        .count()
        .repartitionByRange(*keys, value)
        .withColumn("block", spark_partition_id())
    )
    block_counts = counts.groupBy(*keys, "block").agg(
        F.sum("count").alias("block_rows")
    )
    block_running_total = F.sum("count").over(
        Window.partitionBy(*keys, "block").orderBy(value)
    )
    return counts.join(with_block_offsets(block_counts, keys), [*keys, "block"]).select(
        *keys,
        value,
        (col("rows_before") + block_running_total).alias("rows_up_to"),
        "key_rows",
    )


def _size_in_bytes(summary: DataFrame) -> int:
    """Estimate the hash table size for rows of strings, numbers and numeric arrays."""
    row_size = lit(32 + 16 * len(summary.columns)).cast("long")
    for name, dtype in summary.dtypes:
        if dtype == "string":
            row_size += coalesce(octet_length(name), lit(0))
        elif dtype.startswith("array"):
            row_size += 8 * coalesce(array_size(name), lit(0))
    return summary.agg(F.sum(row_size)).first()[0] or 0
