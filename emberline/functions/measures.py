"""Metric expressions used by the reports. Rates are percentages and latencies are in seconds.

Expressions over named columns are written as SQL, which takes a single JVM call. The Column API
takes several calls per operator, which adds up to a third of a report's runtime on a small table.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, nanvl, try_divide, when

from emberline.schema import HEALTH_COLUMNS, HEALTHY, UNHEALTHY


def named_exprs(**exprs: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword name."""
    return [F.expr(f"{expr} AS {name}") for name, expr in exprs.items()]


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(column: Column | str) -> Column:
    """Aggregate: return the sum truncated to bigint; 0 if there are no values, null on overflow."""
    if isinstance(column, str):
        return F.expr(f"try_cast(coalesce(sum({column}), 0) AS bigint)")
    return zero_if_null(F.sum(column)).try_cast("long")


def stable_stddev(column: str) -> Column:
    """Aggregate: return the sample standard deviation; null for a single value.

    Merging partial means introduces floating-point error, which would give a constant series huge
    z-scores. Constant series are therefore detected by comparing min and max, and return exactly 0.
    """
    is_constant = f"count({column}) > 1 AND min({column}) = max({column})"
    return F.expr(f"if({is_constant}, 0D, stddev_samp({column}))")


def round_significand(value: Column) -> Column:
    """Round a double to 36 significant bits (about 11 digits) using Veltkamp splitting."""
    scaled = value * (2**17 + 1)
    return nanvl(scaled - (scaled - value), value)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` if the denominator is positive, otherwise 0."""
    return when(denominator > 0, try_divide(numerator, denominator)).otherwise(0.0)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage if the denominator is positive, otherwise 0."""
    return safe_ratio(numerator, denominator) * 100


def percent_change(recent: Column, baseline: Column) -> Column:
    """Return the percent change from baseline; 100 for a rise from zero, null if either is null."""
    change_from_zero = (recent > 0).cast("double") * 100
    change = try_divide(recent - baseline, baseline) * 100
    return when(baseline == 0, change_from_zero).otherwise(change)


def burn_rate_percent(
    error_rate: Column | str = "error_rate", target: Column | str = "short_target_slo"
) -> Column:
    """Return the error rate as a percentage of its target; null if the target is zero.

    For example, a 100% error rate against a target of 98 gives a burn rate of 102.04.
    """
    return try_divide(error_rate, target) * 100


def mean_burn_rate() -> Column:
    """Aggregate: apply `burn_rate_percent` to the unweighted mean error rate and maximum target."""
    return burn_rate_percent(avg("error_rate"), F.max("short_target_slo"))


def meets_error_target() -> Column:
    """Aggregate: check whether the mean error rate is within the maximum target."""
    return F.expr("coalesce(avg(error_rate) <= max(short_target_slo), false)")


def meets_latency_target() -> Column:
    """Aggregate: check whether the mean latency is within the maximum latency target."""
    return F.expr("coalesce(avg(avg_response_time) <= max(response_slo), false)")


def meets_both_targets() -> Column:
    """Aggregate: check whether a service meets both its error rate and latency SLOs."""
    return meets_error_target() & meets_latency_target()


def is_budget_exhausted() -> Column:
    """Check whether an hourly row's error budget is exhausted."""
    return F.expr("eb_actual_consumed_percent >= 100 OR eb_left_count < 0")


def has_aspirational_gap() -> Column:
    """Check whether an hourly row meets a standard SLO but misses its aspirational counterpart."""

    def has_gap(column: str) -> Column:
        return (col(column) == HEALTHY) & (col(f"aspirational_{column}") == UNHEALTHY)

    return has_gap("eb_health") | has_gap("response_health")


def count_columns_with_status(columns: Iterable[str], status: str) -> Column:
    """Aggregate: count the columns that equal `status`, such as `HEALTHY`, in at least one row."""
    return F.expr(
        " + ".join(f"int(bool_or({name} <=> '{status}'))" for name in columns)
    )


def count_healthy_dimensions() -> Column:
    """Aggregate: count the health dimensions that were healthy in at least one hour."""
    return count_columns_with_status(HEALTH_COLUMNS, HEALTHY)


def health_score(healthy_count: Column) -> Column:
    """Scale the number of healthy dimensions to a score from 0 to 100."""
    return healthy_count * (100 / len(HEALTH_COLUMNS))
