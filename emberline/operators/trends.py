"""Linear trends and the risk scores derived from them."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from emberline.functions import labels
from emberline.operators.grouping import SERVICE_COLUMN, rank_services, service_column
from emberline.operators.selection import filter_by_service
from emberline.operators.skew import sort_into_blocks

MIN_POINTS_FOR_RISK = 3

# Sort order within a service. Value columns are appended only as tiebreakers, so that duplicate
# hours sort deterministically.
_TIME_ORDER = ("timestamp", "ingestion_time")
_SLOPE_COLUMNS = {
    "error_rate": "error_rate_slope",
    "avg_response_time": "response_time_slope",
}
_RISK_INPUTS = ("short_target_slo", "response_slo", "total_count")

# For each moment, the SQL to compute it for one block and to merge consecutive blocks `a` and `b`.
# Their mean positions differ by half their combined row count, which gives the factor in the
# co-moments with position (`*_products`).
_MOMENTS = {
    "size": ("double(count(*))", "a.size + b.size"),
    "squares": (
        "var_pop(error_rate) * count(*)",
        "a.squares + b.squares"
        " + pow(b.error_rate_mean - a.error_rate_mean, 2) * a.size * b.size / (a.size + b.size)",
    ),
    **{
        f"{x}_mean": (
            f"avg({x})",
            f"(a.size * a.{x}_mean + b.size * b.{x}_mean) / (a.size + b.size)",
        )
        for x in _SLOPE_COLUMNS
    },
    **{
        f"{x}_products": (
            f"covar_pop(position, {x}) * count(*)",
            f"a.{x}_products + b.{x}_products + (b.{x}_mean - a.{x}_mean) * a.size * b.size / 2",
        )
        for x in _SLOPE_COLUMNS
    },
}


class RiskRule(NamedTuple):
    """A rule that adds points when a metric exceeds a fixed limit or a fraction of its target."""

    name: str
    points: int
    observed: str
    limit: float
    target: str | None
    wording: str

    @property
    def threshold(self) -> str:
        """SQL expression for the threshold that the metric is compared against."""
        return f"{self.limit}D * {self.target or 1}"

    @property
    def fires(self) -> str:
        return f"{self.observed} > {self.threshold}"

    @property
    def message(self) -> str:
        """SQL expression for the message, with values rounded to remove floating-point noise."""
        format_args = (
            f"round({name}, 9)" for name in (self.observed, self.target) if name
        )
        return f"format_string('{self.wording}', {', '.join(format_args)})"


# Rates, latencies and targets come from each service's latest row.
RISK_RULES = (
    RiskRule(
        "error_trend",
        30,
        "error_rate_slope",
        0.1,
        None,
        "Error rate is trending up (slope %.3f)",
    ),
    RiskRule(
        "latency_trend",
        20,
        "response_time_slope",
        0.001,
        None,
        "Latency is trending up (slope %.3f)",
    ),
    RiskRule(
        "error_near_target",
        25,
        "error_rate",
        0.7,
        "error_rate_target",
        "Error rate %.2f%% is above 70%% of its target %.2f%%",
    ),
    RiskRule(
        "latency_near_target",
        25,
        "response_time",
        0.7,
        "response_time_target",
        "Latency %.3fs is above 70%% of its target %.3fs",
    ),
    RiskRule(
        "error_volatility",
        15,
        "error_rate_std",
        5,
        None,
        "Error rate is volatile (deviation %.2f)",
    ),
    RiskRule(
        "error_violation",
        40,
        "error_rate",
        1,
        "error_rate_target",
        "Error rate %.2f%% exceeds its target %.2f%%",
    ),
    RiskRule(
        "latency_violation",
        40,
        "response_time",
        1,
        "response_time_target",
        "Latency %.3fs exceeds its target %.3fs",
    ),
)


def trend_slopes(metrics: DataFrame, service_name: str | None = None) -> DataFrame:
    """Compute least-squares slopes of error rate and latency per observation, ignoring time gaps."""
    return _compute_trends(filter_by_service(metrics, service_name)).select(
        SERVICE_COLUMN, "data_points", *_SLOPE_COLUMNS.values()
    )


def risk_scores(metrics: DataFrame, service_name: str | None = None) -> DataFrame:
    """Score services using `RISK_RULES`, excluding those with too few rows or a score of zero."""
    score_sql = " + ".join(f"if({rule.fires}, {rule.points}, 0)" for rule in RISK_RULES)
    factors_sql = ", ".join(
        f"if({rule.fires}, {rule.message}, NULL)" for rule in RISK_RULES
    )
    scored_df = _compute_risk_inputs(metrics, service_name).withColumn(
        "risk_score", expr(score_sql)
    )
    return scored_df.where("risk_score > 0").select(
        SERVICE_COLUMN,
        labels.risk_level(col("risk_score")).alias("risk_level"),
        "risk_score",
        expr(f"array_compact(array({factors_sql})) AS risk_factors"),
        "error_rate",
        "response_time",
        col("total_count").try_cast("long").alias("total_requests"),
        "error_rate_target",
        "response_time_target",
        *_SLOPE_COLUMNS.values(),
    )


def risk_factor_details(
    metrics: DataFrame, service_name: str | None = None
) -> DataFrame:
    """Return one row per service and triggered rule, with the observed value and threshold."""
    factors_sql = ", ".join(f"""if({rule.fires}, struct(
            '{rule.name}' AS risk_factor, {rule.points} AS points, {rule.observed} AS observed,
            {rule.threshold} AS threshold, double({rule.target or "NULL"}) AS target,
            {rule.message} AS message), NULL)""" for rule in RISK_RULES)
    details_sql = f"inline(array_compact(array({factors_sql})))"
    return _compute_risk_inputs(metrics, service_name).selectExpr(
        SERVICE_COLUMN, details_sql
    )


def predicted_issues(metrics: DataFrame) -> DataFrame:
    """Return services likely to have issues today (high or critical risk), highest score first."""
    at_risk_df = risk_scores(metrics).where(col("risk_level").isin("high", "critical"))
    return rank_services(at_risk_df, "risk_score")


def _compute_risk_inputs(metrics: DataFrame, service_name: str | None) -> DataFrame:
    trends = _compute_trends(filter_by_service(metrics, service_name), _RISK_INPUTS)
    return trends.where(col("data_points") >= MIN_POINTS_FOR_RISK).withColumnsRenamed(
        {
            "avg_response_time": "response_time",
            "short_target_slo": "error_rate_target",
            "response_slo": "response_time_target",
        }
    )


def _compute_trends(
    metrics: DataFrame, extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Compute each service's slopes, error rate standard deviation and latest values.

    Numbering rows with a per-service window would send all rows of a skewed service to one task.
    Instead, rows are sorted into blocks, moments are computed per block, and the blocks are
    merged per service.
    """
    value_columns = (*_SLOPE_COLUMNS, *extra_columns)
    df = metrics.select(service_column(), *_TIME_ORDER, *value_columns)
    block_moments = ", ".join(
        f"{block_sql} AS {name}" for name, (block_sql, _) in _MOMENTS.items()
    )
    merged_moments = ", ".join(
        f"{merge_sql} AS {name}" for name, (_, merge_sql) in _MOMENTS.items()
    )
    initial_moments = ", ".join(f"0D AS {name}" for name in _MOMENTS)
    block_aggs = [
        f"struct({block_moments}) AS moments",
        *(
            f"{agg}({name}) AS {name}_{agg}"
            for name in _SLOPE_COLUMNS
            for agg in ("min", "max")
        ),
        *(f"max_by({name}, position) AS {name}" for name in value_columns),
    ]
    # A service has at most one block per partition, which bounds the collected list's size.
    sorted_moments = "sort_array(collect_list(struct(block, moments))).moments"
    service_aggs = [
        f"aggregate({sorted_moments}, struct({initial_moments}), (a, b) -> struct({merged_moments})) AS whole",
        *(
            f"min({name}_min) < max({name}_max) AS {name}_varies"
            for name in _SLOPE_COLUMNS
        ),
        *(f"max_by({name}, block) AS {name}" for name in value_columns),
    ]
    position_sum_squares = "(pow(whole.size, 3) - whole.size) / 12"
    return (
        sort_into_blocks(df, df.columns)
        .groupBy(SERVICE_COLUMN, "block")
        .agg(*map(expr, block_aggs))
        .groupBy(SERVICE_COLUMN)
        .agg(*map(expr, service_aggs))
        .selectExpr(
            SERVICE_COLUMN,
            "bigint(whole.size) AS data_points",
            *(
                f"if({name}_varies, whole.{name}_products / ({position_sum_squares}), 0) AS {slope}"
                for name, slope in _SLOPE_COLUMNS.items()
            ),
            "sqrt(try_divide(whole.squares, whole.size - 1)) AS error_rate_std",
            *value_columns,
        )
    )
