"""Helpers for grouping hourly rows by service.

A service is an exact `transaction_name`, and a hot key such as `GET /health` may account for a large
share of all rows. All aggregations here are partially computed before the shuffle to avoid skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, expr

from emberline.functions.measures import named_exprs, total, round_significand
from emberline.functions.times import to_epoch_hour

SERVICE_COLUMN = "service_name"

# A series is one service within one application.
SERIES_COLUMNS = ("application_id", SERVICE_COLUMN)


def service_column() -> Column:
    """Return `transaction_name` aliased to the service column name used in reports."""
    return col("transaction_name").alias(SERVICE_COLUMN)


def group_by_service(metrics: DataFrame, *extra_keys: Column | str) -> GroupedData:
    """Group rows by service across applications."""
    return metrics.groupBy(service_column(), *extra_keys)


def group_by_series(metrics: DataFrame, *extra_keys: Column | str) -> GroupedData:
    """Group rows by application and service."""
    return metrics.groupBy("application_id", service_column(), *extra_keys)


def build_hour_masks(metrics: DataFrame) -> DataFrame:
    """Encode the observed hours of each series as bitmasks to reduce shuffle size.

    Bit `n` of `mask` represents epoch hour `64 * stretch + n`.
    """
    hours = metrics.withColumn("hour", to_epoch_hour().cast("long"))
    return group_by_series(hours, expr("hour >> 6").alias("stretch")).agg(
        expr("bit_or(shiftleft(1L, int(hour & 63)))").alias("mask")
    )


def service_profile(
    metrics: DataFrame,
    *,
    newest: Sequence[str],
    means: Sequence[str] = (),
    totals: Sequence[str] = (),
    maxima: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per service with values from its latest row and aggregates over all its rows.

    Each listed column keeps its name. Timestamp ties are broken by the greatest `newest` values.
    `extra` aggregates may reference the `newest` columns and `hourly_rows`, the number of rows
    that share those values.

    Aggregating a string makes Spark sort every input row. Statuses and targets have low
    cardinality, so they are first used as grouping keys in a hash aggregate and only its output is
    sorted, which is about twice as fast.
    """
    max_exprs = named_exprs(**{name: f"max({name})" for name in maxima})
    partial_aggregates = group_by_service(metrics, *newest).agg(
        *named_exprs(hourly_rows="count(*)", timestamp="max(timestamp)"),
        *named_exprs(**{name: f"sum({name})" for name in (*means, *totals)}),
        *named_exprs(**{f"{name}_values": f"count({name})" for name in means}),
        *max_exprs,
    )
    latest_row_sql = f"max(struct(timestamp, {', '.join(newest)}))"
    mean_template = "coalesce(try_divide(sum({0}), sum({0}_values)), 0)"
    return partial_aggregates.groupBy(SERVICE_COLUMN).agg(
        *named_exprs(**{name: f"{latest_row_sql}.{name}" for name in newest}),
        *named_exprs(**{name: mean_template.format(name) for name in means}),
        *(total(name).alias(name) for name in totals),
        *max_exprs,
        *extra,
    )


def rank_services(
    report: DataFrame, metric_column: str, limit: int | None = None
) -> DataFrame:
    """Sort services by a metric descending, then by name, optionally keeping the top `limit`.

    The last digits of a floating-point mean depend on summation order. The sort key is rounded so
    that equal services always tie and the order is deterministic when a task is recomputed.
    """
    sort_key = col(metric_column)
    if (metric_column, "double") in report.dtypes:
        sort_key = round_significand(sort_key)
    ranked = report.orderBy(sort_key.desc_nulls_last(), SERVICE_COLUMN)
    return ranked if limit is None else ranked.limit(limit)
