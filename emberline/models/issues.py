"""Predict which services will breach a service level objective (SLO) on the next day."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    lag,
    least,
    lit,
    try_divide,
    when,
)

from emberline.functions.times import timestamp_literal, has_timestamp, utc_date
from emberline.operators.grouping import SERVICE_COLUMN, group_by_service
from emberline.operators.selection import resolve_window_end
from emberline.sources.scratch import checkpoint_rows

log = logging.getLogger(__name__)

FEATURES = (
    "issue_day_odds",
    "breaches_per_day",
    "usual_peak_consumption",
    "last_day_breach_share",
    "last_day_ended_in_breach",
)

# Partial sums are merged in nondeterministic order. Rounding the weights keeps the resulting
# floating-point noise out of the predictions.
_WEIGHT_DIGITS = 4

# Probabilities that are equal when rounded to this many decimal places count as ties for ROC AUC.
_RANKING_DIGITS = 4


@dataclass(frozen=True)
class PredictionQuality:
    """Evaluation metrics for the holdout day; `area_under_roc` is `None` with only one class."""

    services: int
    services_with_issue: int
    area_under_roc: float | None
    brier_score: float | None


def predict_issues(metrics: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each service's `issue_probability` and actual outcome for the latest date.

    Only services seen both on and before that date are included. A logistic regression is trained
    on all earlier (service, date) pairs to predict a breach from the preceding days. The latest
    date is excluded from both the features and the training set to prevent leakage.
    """
    window_end = resolve_window_end(metrics, as_of)
    holdout_date = window_end.date()
    examples = checkpoint_rows(
        _build_examples(
            metrics.where(col("timestamp") <= timestamp_literal(window_end))
        )
    )
    log_odds = _fit(examples.where(col("date") < holdout_date))
    return examples.where(col("date") == holdout_date).select(
        SERVICE_COLUMN,
        "had_issue",
        (1 / (1 + exp(-log_odds))).alias("issue_probability"),
    )


def evaluate_predictions(predictions: DataFrame) -> PredictionQuality:
    """Compute ROC AUC and the Brier score from a histogram of at most 10,001 probability bins."""
    error = col("issue_probability") - col("had_issue").cast("double")
    bins = sorted(
        predictions.groupBy(F.round("issue_probability", _RANKING_DIGITS))
        .agg(count_if("had_issue"), count_if(~col("had_issue")), F.sum(error * error))
        .collect()
    )
    num_positives = num_negatives = 0
    concordant_pairs = squared_error = 0.0
    for _, bin_positives, bin_negatives, bin_squared_error in bins:
        concordant_pairs += bin_positives * (num_negatives + bin_negatives / 2)
        num_positives += bin_positives
        num_negatives += bin_negatives
        squared_error += bin_squared_error
    num_services = num_positives + num_negatives
    num_pairs = num_positives * num_negatives
    quality = PredictionQuality(
        num_services,
        num_positives,
        concordant_pairs / num_pairs if num_pairs else None,
        squared_error / num_services if num_services else None,
    )
    log.info("%s", quality)
    return quality


def _build_examples(metrics: DataFrame) -> DataFrame:
    """Build one labelled row per service and date, with `FEATURES` computed from earlier days.

    Each service's first date is dropped because it has no history.
    """
    consumed_percent = greatest(
        "eb_consumed_percent", "response_consumed_percent", lit(0.0)
    )
    last_breach = F.max(when(col("eb_or_response_breached"), col("timestamp")))
    daily_metrics = group_by_service(
        metrics.where(has_timestamp()), utc_date().alias("date")
    ).agg(
        count("*").alias("hours"),
        count_if("eb_or_response_breached").alias("breaches"),
        least(F.max(consumed_percent) / 100, lit(1.0)).alias("peak_consumption"),
        last_breach.eqNullSafe(F.max("timestamp"))
        .cast("double")
        .alias("ended_in_breach"),
    )
    service_window = Window.partitionBy(SERVICE_COLUMN).orderBy("date")
    history_window = service_window.rowsBetween(Window.unboundedPreceding, -1)
    had_issue = col("breaches") > 0
    prior_days = count("*").over(history_window)
    prior_issue_days = count_if(had_issue).over(history_window)
    features = (
        F.log((prior_issue_days + 0.5) / (prior_days - prior_issue_days + 0.5)),
        F.log(try_divide(F.sum("breaches").over(history_window) + 0.5, prior_days)),
        avg("peak_consumption").over(history_window),
        lag(col("breaches") / col("hours")).over(service_window),
        lag("ended_in_breach").over(service_window),
    )
    return daily_metrics.select(
        SERVICE_COLUMN,
        "date",
        had_issue.alias("had_issue"),
        *(
            feature.alias(name)
            for name, feature in zip(FEATURES, features, strict=True)
        ),
    ).dropna(subset=FEATURES)


def _fit(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return the log odds of an issue as a column expression.

    Falls back to each service's historical log odds unless the training set has both classes.
    """
    if not train_df.selectExpr(
        "bool_or(had_issue) AND NOT bool_and(had_issue)"
    ).first()[0]:
        return col("issue_day_odds")
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(train_df.withColumn("label", col("had_issue").cast("double")))
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(assembled_df)
    terms = (
        col(name) * round(float(weight), _WEIGHT_DIGITS)
        for name, weight in zip(FEATURES, model.coefficients.toArray(), strict=True)
    )
    return sum(terms, lit(round(model.intercept, _WEIGHT_DIGITS)))
