"""Estimates from mergeable sketches, which shuffle kilobytes per task regardless of table size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)

from emberline.functions.times import has_timestamp, utc_date
from emberline.operators.errors import ERROR_CODE_COLUMN, filter_with_error_code
from emberline.operators.grouping import SERVICE_COLUMN

# Per-task sketches are merged in two stages: into this many buckets, then across buckets.
MERGE_BUCKETS = 128

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_LOG_REGISTERS = 14

# The error of a frequent-items sketch with m counters is at most this factor times rows / m.
_COUNTER_ERROR = 3.5


def approx_daily_coverage(metrics: DataFrame) -> DataFrame:
    """Estimate distinct active and breached services per date and over its trailing 7 days."""
    # Hash the name because the sketch ignores empty strings, which are valid service names.
    service_hash = xxhash64("transaction_name")
    sketch_inputs = {
        "active": service_hash,
        "breached": when(col("eb_or_response_breached"), service_hash),
    }
    daily_sketches = (
        metrics.where(has_timestamp())
        .groupBy(utc_date().alias("date"), _merge_bucket())
        .agg(
            count("*").alias("hourly_rows"),
            *(
                hll_sketch_agg(value, _LOG_REGISTERS).alias(status)
                for status, value in sketch_inputs.items()
            ),
        )
    )

    def when_same_day(column: str) -> Column:
        return when(col("age") == 0, col(column))

    def estimate_distinct(sketches: Column | str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketches, True))

    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("date", "age").alias("metric_date"))
        .agg(
            F.sum(when_same_day("hourly_rows")).alias("hourly_rows"),
            *(
                estimate_distinct(when_same_day(status)).alias(f"{status}_services")
                for status in sketch_inputs
            ),
            *(
                estimate_distinct(status).alias(f"{status}_services_7d")
                for status in sketch_inputs
            ),
        )
        .where("hourly_rows IS NOT NULL")
    )


def frequent_error_sources(
    error_logs: DataFrame, min_share: float = 0.001, tolerance: float = 0.0002
) -> DataFrame:
    """Find (service, error code) pairs making up at least `min_share` of the log, in one pass.

    There are no false negatives. Counts are overestimated by at most `tolerance` times the total
    row count, so pairs within that margin of the threshold may also be returned.
    """
    if not 0 < tolerance <= min_share / 3:
        raise ValueError("tolerance must be positive and at most a third of min_share")
    num_counters = math.ceil(_COUNTER_ERROR / tolerance)
    top_k = math.ceil(1 / (min_share - tolerance))
    pairs = filter_with_error_code(error_logs).where(col(SERVICE_COLUMN).isNotNull())
    bucket_sketches = (
        pairs.select(
            to_json(array(SERVICE_COLUMN, ERROR_CODE_COLUMN)).alias("pair"),
            _merge_bucket(),
        )
        .groupBy("lane")
        .agg(
            count("*").alias("total_rows"),
            expr(f"approx_top_k_accumulate(pair, {num_counters})").alias("sketch"),
        )
    )
    # Group by a constant so an empty log yields no rows; merging zero sketches would fail.
    merged_df = bucket_sketches.groupBy(lit(True)).agg(
        F.sum("total_rows").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    pair = from_json("item", "array<string>")
    return (
        merged_df.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows"
        )
        .where(col("count") / col("total_rows") >= min_share)
        .select(
            pair[0].alias(SERVICE_COLUMN),
            pair[1].alias(ERROR_CODE_COLUMN),
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )


def _merge_bucket() -> Column:
    return (spark_partition_id() % MERGE_BUCKETS).alias("lane")
