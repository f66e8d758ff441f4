"""Boundary tests for values that lie exactly on a threshold."""

import pytest
from pyspark.sql.functions import col

from emberline.functions import labels
from emberline.operators import (
    degradation,
    fleet,
    outliers,
    quality,
    slo,
    traffic,
    trends,
)
from tests.builders import NOW, make_df, hour, collect_single_row, make_series, values

LAST_WEEK = 200


@pytest.mark.parametrize(
    ("label", "expected"),
    [
        (
            labels.alert_level,
            {2: "budget_only", 3: "high_risk", 5: "high_risk", 6: "critical"},
        ),
        (
            labels.health_grade,
            {29: "critical", 30: "poor", 50: "fair", 70: "good", 90: "excellent"},
        ),
        (
            labels.risk_level,
            {29: "low", 30: "medium", 50: "high", 69: "high", 70: "critical"},
        ),
    ],
)
def test_label_boundaries(spark, label, expected):
    df = make_df(spark, [{"figure": value} for value in expected], {"figure": "int"})
    assert dict(df.select("figure", label(col("figure"))).collect()) == expected


def test_mean_equal_to_target_meets_slo(spark):
    on_target = make_df(
        spark, [hour(error_rate=98, avg_response_time=1), hour(0, "no errors")]
    )
    assert collect_single_row(fleet.error_prone_services(on_target)).slo_met
    assert "BREACHED" not in values(
        degradation.service_health_report(on_target), "slo_status"
    )

    high_latency = make_df(spark, [hour(error_rate=98, avg_response_time=2)])
    assert len(collect_single_row(slo.slo_violations(high_latency)).violations) == 1


def test_budget_overview_excludes_exactly_80_percent_consumed(spark):
    assert (
        fleet.budget_overview(make_df(spark, [hour(eb_consumed_percent=80)])).count()
        == 0
    )


def test_change_of_exactly_20_percent_is_stable(spark):
    rows = [
        hour(LAST_WEEK, name, error_rate=5, short_target_slo=1)
        for name in ("up", "down")
    ]
    rows += [hour(0, "up", error_rate=6, short_target_slo=1)]
    rows += [hour(0, "down", error_rate=4, short_target_slo=1)]
    metrics = make_df(spark, rows)
    assert degradation.degrading_services(metrics).count() == 0
    assert (
        values(degradation.week_over_week_change(metrics), "burn_trend")
        == ["stable"] * 2
    )


def test_burn_rate_of_exactly_2_is_not_high(spark):
    burn_rate_inputs = {"error_rate": 2, "short_target_slo": 100}
    metrics = make_df(
        spark,
        [
            hour(LAST_WEEK, **burn_rate_inputs),
            hour(percentile_99=1, **burn_rate_inputs),
        ],
    )
    assert degradation.burning_and_degrading(metrics).count() == 0
    assert (
        collect_single_row(degradation.service_health_report(metrics)).slo_status
        == "DEGRADING"
    )
    assert collect_single_row(quality.load_health_counts(metrics)).high_burn_rows == 0


def test_risk_rules_trigger_only_above_threshold(spark):
    rows = [
        *make_series("at 70 percent", avg_response_time=[0.7] * 3),
        *make_series("deviation of 5", error_rate=[10, 5, 0]),
        *make_series("on target", avg_response_time=[1] * 3),
    ]
    scores = trends.risk_scores(make_df(spark, rows))
    assert values(scores, "service_name", "risk_score") == [("on target", 25)]


def test_forecast_with_exactly_exhausted_or_zero_monthly_budget(spark):
    last_hour = NOW.replace(day=31)
    rows = [
        hour(0, "used", short_target_slo=50, error_count=50),
        hour(0, "nil", timestamp=last_hour, short_target_slo=100),
    ]
    forecast = traffic.budget_exhaustion_forecast(make_df(spark, rows))
    assert values(forecast, "service_name", "days_left") == [("used", 0)]


def test_z_score_equal_to_threshold_is_not_an_outlier(spark):
    metrics = make_df(
        spark, make_series(error_rate=[0, 1, 2], avg_response_time=[0, 0, 3])
    )
    assert values(outliers.anomalies(metrics, None, 1), "anomaly_type") == [
        ["response_time"]
    ]
    assert outliers.error_spikes(metrics, threshold_std=1).count() == 0
