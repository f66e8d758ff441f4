"""Forecast hourly requests from each series' daily seasonality."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    pmod,
    weekday,
    when,
)

from emberline.functions.measures import zero_if_null, round_significand
from emberline.functions.times import (
    EPOCH,
    to_epoch_hour,
    hour_start,
    timestamp_literal,
    has_timestamp,
)
from emberline.operators.grouping import SERIES_COLUMNS, group_by_series
from emberline.operators.selection import filter_by_service, resolve_window_end

log = logging.getLogger(__name__)

MIN_HISTORY_HOURS = 48

# An hour's weight in the level estimate decays by this factor per day of age, down to MIN_DECAY.
DAILY_DECAY = 0.75
MIN_DECAY = 1e-6
# The weight of weekend hours when forecasting a weekday, and vice versa.
OTHER_DAY_TYPE_WEIGHT = 0.05
# Pseudo-count that shrinks each hour-of-day estimate towards the series mean.
SHAPE_SHRINKAGE = 0.25


@dataclass(frozen=True)
class ForecastQuality:
    """Mean absolute errors of ln(1 + requests) on the holdout day; `None` if `hours` is zero."""

    hours: int
    forecast_error: float | None
    baseline_error: float | None


def forecast_traffic(
    metrics: DataFrame, service_name: str | None = None, as_of: datetime | None = None
) -> DataFrame:
    """Return `actual_requests` and `predicted_requests` for each hour of the latest date.

    On the ln(1 + requests) scale, the forecast is a seasonal component plus a level. The seasonal
    component is the typical deviation from the series mean at that hour of the day; the level is a
    weighted mean that favours recent days of the same type (weekday or weekend).
    `baseline_requests` comes from the unweighted mean on that scale. Series with traffic in fewer
    than `MIN_HISTORY_HOURS` earlier hours are excluded.
    """
    hourly_stats = _aggregate_by_hour_of_day(
        filter_by_service(metrics, service_name), resolve_window_end(metrics, as_of)
    )

    def sum_over_series(value: Column | str) -> Column:
        return F.sum(value).over(Window.partitionBy(*SERIES_COLUMNS))

    past_hours = col("past_hours")
    mean = col("mean")
    seasonal = (col("past_sum") - past_hours * mean) / (past_hours + SHAPE_SHRINKAGE)
    level = sum_over_series(
        col("weighted_sum") - col("weight") * seasonal
    ) / sum_over_series("weight")
    predicted_requests = expm1(greatest(level + seasonal, lit(0.0)))
    return (
        hourly_stats.withColumns(
            {"history": sum_over_series(past_hours), "sum": sum_over_series("past_sum")}
        )
        .where(col("history") >= MIN_HISTORY_HOURS)
        .withColumn("mean", col("sum") / col("history"))
        .select(
            *SERIES_COLUMNS,
            hour_start(col("hour")).alias("hour_start"),
            col("requests").try_cast("long").alias("actual_requests"),
            round_significand(predicted_requests).alias("predicted_requests"),
            expm1(mean).alias("baseline_requests"),
        )
        .where("hour_start IS NOT NULL")
    )


def forecast_quality(forecast: DataFrame) -> ForecastQuality:
    """Evaluate the forecast against a baseline that always predicts the series mean."""
    errors = (
        avg(F.abs(log1p(name) - log1p("actual_requests")))
        for name in ("predicted_requests", "baseline_requests")
    )
    quality = ForecastQuality(*forecast.agg(count("*"), *errors).first())
    log.info("%s", quality)
    return quality


def _aggregate_by_hour_of_day(metrics: DataFrame, window_end: datetime) -> DataFrame:
    """Aggregate history by series and hour of day, keeping the holdout `hour` and `requests`."""
    observed_metrics = metrics.where(
        has_timestamp() & (col("timestamp") <= timestamp_literal(window_end))
    )
    active_metrics = observed_metrics.where("total_count > 0")
    hourly_requests = group_by_series(
        active_metrics, to_epoch_hour().alias("hour")
    ).agg(F.max("total_count").alias("requests"))

    epoch_day = floor(col("hour") / 24).cast("int")
    age_days = (window_end - EPOCH).days - epoch_day
    same_day_type = (weekday(date_from_unix_date(epoch_day)) >= 5) == (
        window_end.weekday() >= 5
    )
    decay = greatest(F.pow(DAILY_DECAY, age_days), lit(MIN_DECAY))
    weight = when(
        age_days > 0, decay * when(same_day_type, 1.0).otherwise(OTHER_DAY_TYPE_WEIGHT)
    )
    past_log_requests = when(age_days > 0, log1p("requests"))
    # Each series is small at one row per hour, and the rest of the forecast reuses this one shuffle.
    return (
        hourly_requests.repartition(*SERIES_COLUMNS)
        .groupBy(*SERIES_COLUMNS, pmod("hour", lit(24)))
        .agg(
            count(past_log_requests).alias("past_hours"),
            zero_if_null(F.sum(past_log_requests)).alias("past_sum"),
            zero_if_null(F.sum(weight)).alias("weight"),
            zero_if_null(F.sum(weight * past_log_requests)).alias("weighted_sum"),
            F.max(when(age_days == 0, col("hour"))).alias("hour"),
            F.max(when(age_days == 0, col("requests"))).alias("requests"),
        )
    )
