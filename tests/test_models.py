from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pytest import approx

from emberline.functions.times import EPOCH
from emberline.models import issues, traffic_clusters, traffic_forecast
from emberline.sources.folder import read_metrics
from tests.builders import make_df, hour, collect_single_row, values
from tests.comparing import as_tuples, assert_same_rows, run_sql

HOLDOUT_SPLIT_SQL = """SELECT *, timestamp::DATE = max(timestamp::DATE) OVER () AS held_out
FROM transaction_metrics WHERE timestamp <> TIMESTAMP '1970-01-01'"""


@pytest.fixture(scope="module")
def metrics(spark, data_root):
    return read_metrics(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="module")
def with_another_last_day(metrics):
    """Return the metrics repartitioned, with modified values on the latest (holdout) date."""
    max_timestamp = metrics.agg(F.max("timestamp")).first()[0]
    is_last_day = col("timestamp").cast("date") == max_timestamp.date()
    overrides = {
        "total_count": col("total_count") * 50,
        "eb_consumed_percent": lit(100.0),
        "eb_or_response_breached": ~col("eb_or_response_breached"),
    }
    return metrics.repartition(5).withColumns(
        {
            name: when(is_last_day, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


def test_issue_prediction_meets_auc_threshold_on_holdout(metrics, data_root):
    predictions = issues.predict_issues(metrics)
    expected = run_sql(
        f"""SELECT transaction_name, bool_or(held_out AND eb_or_response_breached) FROM ({HOLDOUT_SPLIT_SQL})
        GROUP BY 1 HAVING bool_or(held_out) AND NOT bool_and(held_out)""",
        data_root / "sf0.1",
    )
    assert_same_rows(
        values(predictions, "service_name", "had_issue"), as_tuples(expected)
    )

    pdf = predictions.toPandas()
    positive_scores, negative_scores = (
        pdf.issue_probability[pdf.had_issue == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert pdf.issue_probability.between(0, 1).all()
    assert auc >= 0.8
    assert issues.evaluate_predictions(predictions).area_under_roc == approx(
        auc, abs=1e-3
    )


def test_issue_prediction_has_no_holdout_leakage(metrics, with_another_last_day):
    original_df, modified_df = (
        issues.predict_issues(df).drop("had_issue")
        for df in (metrics, with_another_last_day)
    )
    assert_same_rows(modified_df.collect(), original_df.collect())


@pytest.mark.parametrize("days", [2, 4])
def test_issue_prediction_handles_insufficient_training_data(spark, days):
    rows = [hour(24 * days_ago) for days_ago in range(days)]
    rows += [hour(0, "new"), hour(0, "new", timestamp=EPOCH)]
    predictions = issues.predict_issues(make_df(spark, rows))
    assert 0 < collect_single_row(predictions).issue_probability < 0.5
    assert issues.evaluate_predictions(predictions).area_under_roc is None


def test_traffic_forecast_beats_mean_baseline_on_holdout(metrics, data_root):
    forecast = traffic_forecast.forecast_traffic(metrics)
    expected = run_sql(
        f"""SELECT application_id, transaction_name, hour, trunc(requests)::BIGINT,
            exp(avg(ln(1 + requests)) FILTER (NOT held_out) OVER series) - 1
        FROM (
            SELECT application_id, transaction_name, date_trunc('hour', timestamp) AS hour,
                held_out, max(total_count) AS requests
            FROM ({HOLDOUT_SPLIT_SQL}) WHERE total_count > 0 GROUP BY ALL
        )
        WINDOW series AS (PARTITION BY application_id, transaction_name)
        QUALIFY held_out AND count_if(NOT held_out) OVER series >= 48""",
        data_root / "sf0.1",
    )
    assert_same_rows(forecast.drop("predicted_requests").collect(), as_tuples(expected))
    assert all(
        0 <= requests < float("inf")
        for requests in values(forecast, "predicted_requests")
    )
    quality = traffic_forecast.forecast_quality(forecast)
    assert quality.forecast_error <= 0.6 * quality.baseline_error


def test_traffic_forecast_has_no_holdout_leakage(metrics, with_another_last_day):
    original_df, modified_df = map(
        traffic_forecast.forecast_traffic, (metrics, with_another_last_day)
    )
    assert_same_rows(
        modified_df.drop("actual_requests").collect(),
        original_df.drop("actual_requests").collect(),
    )


def test_forecast_for_unseen_hour_falls_back_to_series_mean(spark):
    offset_hours = 20 * 365 * 24
    rows = [
        hour(0),
        *(hour(offset_hours + 24 * day + 1, total_count=30) for day in range(48)),
    ]
    rows += [hour(24 * day, "47 hours") for day in range(48)]
    forecast = traffic_forecast.forecast_traffic(make_df(spark, rows))
    assert collect_single_row(forecast).predicted_requests == approx(30)


def test_clusters_explain_most_traffic_profile_variance(metrics):
    pdf = metrics.select("transaction_name", "timestamp", "total_count").toPandas()
    pdf = pdf[(pdf.timestamp != EPOCH) & (pdf.total_count > 0)]
    by_hour = pdf.groupby(["transaction_name", pdf.timestamp.dt.hour])
    requests = by_hour.total_count.sum().unstack()
    requests = requests[requests.count(axis=1) >= 12].fillna(0)
    shares = requests.div(requests.sum(axis=1), axis=0)

    clusters = traffic_clusters.traffic_profile_clusters(metrics).toPandas()
    clusters = clusters.set_index("service_name").sort_index()

    assert list(clusters.index) == list(shares.index)
    assert list(clusters.peak_hour) == list(shares.idxmax(axis=1))
    assert list(clusters.peak_share) == approx(list(shares.max(axis=1)))
    assert set(clusters.cluster_id) == set(range(6))
    distances = (
        (shares - shares.groupby(clusters.cluster_id).transform("mean")) ** 2
    ).sum(axis=1)
    assert list(clusters.squared_distance) == approx(list(distances))
    assert distances.sum() <= 0.5 * ((shares - shares.mean()) ** 2).to_numpy().sum()


def test_clusters_are_independent_of_partitioning(metrics):
    original_df, repartitioned_df = map(
        traffic_clusters.traffic_profile_clusters, (metrics, metrics.repartition(7))
    )
    assert_same_rows(repartitioned_df.collect(), original_df.collect())


def test_fewer_distinct_profiles_than_clusters(spark):
    def make_hourly_rows(name, hours):
        return [
            hour(0, name, timestamp=datetime(2025, 3, 9, hour_of_day))
            for hour_of_day in hours
        ]

    rows = [
        *make_hourly_rows("a", range(12)),
        *make_hourly_rows("b", range(12)),
        *make_hourly_rows("c", range(12, 24)),
        *make_hourly_rows("d", range(11)),
    ]
    clusters = traffic_clusters.traffic_profile_clusters(make_df(spark, rows)).drop(
        "peak_share"
    )
    assert sorted(clusters.collect()) == [
        ("a", 0, 0, 0),
        ("b", 0, 0, 0),
        ("c", 12, 1, 0),
    ]
