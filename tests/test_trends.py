import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pytest import approx

from emberline.functions.times import EPOCH
from emberline.operators import (
    baselines,
    distributions,
    incidents,
    outliers,
    skew,
    trends,
)
from emberline.operators.history import TARGET_COLUMNS, target_changes
from tests.builders import (
    ago,
    collect_by_service,
    configured,
    make_df,
    hour,
    collect_single_row,
    make_series,
    values,
)
from tests.comparing import assert_same_rows
from tests.measuring import rows_per_shuffle

DOUBLING_ERROR_RATE_ROWS = [
    hour(age, error_rate=2**n) for n, age in enumerate([100, 99, 50, 2, 0])
]


@pytest.fixture
def many_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def lopsided() -> list[dict]:
    """Return skewed rows with hot-key, heavily duplicated, constant and small services."""
    rng = random.Random(7)
    row_counts = {"hot": 900, "medium": 70, "pair": 2, "single": 1, "": 12}
    rows = [
        hour(
            rng.randrange(40),
            name,
            error_rate=rng.choice([0, 0, round(rng.uniform(0, 60), 1)]),
            avg_response_time=rng.lognormvariate(-2, 1),
        )
        for name, row_count in row_counts.items()
        for _ in range(row_count)
    ]
    rows += [hour(3, "copies", avg_response_time=0.3)] * 500 + [
        hour(1, "copies", avg_response_time=9)
    ]
    rows += [
        hour(age, "constant", error_rate=0.1, avg_response_time=0.7)
        for age in range(90)
    ]
    rng.shuffle(rows)
    return rows


def get_metric_history(rows: list[dict], service_name: str, column: str) -> np.ndarray:
    history = [row for row in rows if row["transaction_name"] == service_name]
    history.sort(
        key=lambda row: (row["timestamp"], row["error_rate"], row["avg_response_time"])
    )
    return np.array([row[column] for row in history], dtype=float)


def test_slope_is_per_observation(spark):
    assert collect_single_row(
        trends.trend_slopes(make_df(spark, DOUBLING_ERROR_RATE_ROWS))
    )[1:] == (5, approx(3.6), 0)


def test_slopes_across_partitions_match_numpy_polyfit(spark, lopsided, many_partitions):
    slopes = collect_by_service(
        trends.trend_slopes(make_df(spark, lopsided).repartition(5))
    )
    for name in ("hot", "medium", "pair", "copies", ""):
        latencies = get_metric_history(lopsided, name, "avg_response_time")
        expected = np.polyfit(np.arange(len(latencies)), latencies, 1)[0]
        assert slopes[name].response_time_slope == approx(expected, rel=1e-9)
    assert slopes["constant"][2:] == slopes["single"][2:] == (0, 0)


def test_risk_scores_are_independent_of_partitioning(spark, lopsided):
    single_partition_rows = trends.risk_scores(make_df(spark, lopsided)).collect()
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repartitioned_rows = trends.risk_scores(
            make_df(spark, lopsided).repartition(5)
        ).collect()
    assert any(
        "Error rate is volatile" in " ".join(row.risk_factors)
        for row in single_partition_rows
    )
    assert_same_rows(repartitioned_rows, single_partition_rows)


def test_risk_scoring_rules(spark):
    rows = [
        *make_series(
            "everything", error_rate=[0, 50, 100], avg_response_time=[0.5, 1, 2]
        ),
        *make_series("slow", avg_response_time=[2, 2, 2]),
        *make_series("near", avg_response_time=[0.8, 0.8, 0.8]),
        *make_series("rising", error_rate=[0, 1, 2]),
        *make_series("too short", avg_response_time=[2, 2]),
        *make_series("fine", avg_response_time=[0.1, 0.1, 0.1]),
    ]
    risks = collect_by_service(trends.risk_scores(make_df(spark, rows)))
    scores = {
        name: (r.risk_score, r.risk_level, len(r.risk_factors))
        for name, r in risks.items()
    }
    assert scores == {
        "everything": (195, "critical", 7),
        "slow": (65, "high", 2),
        "rising": (30, "medium", 1),
        "near": (25, "low", 1),
    }
    assert values(trends.predicted_issues(make_df(spark, rows)), "service_name") == [
        "everything",
        "slow",
    ]


def test_risk_factors_include_values_and_thresholds(spark):
    metrics_df = make_df(
        spark, make_series(error_rate=[0, 6, 12], avg_response_time=[0.8] * 3)
    )
    near_target_message = "Latency 0.800s is above 70% of its target 1.000s"
    expected = [
        ("error_trend", 30, 6.0, 0.1, None, "Error rate is trending up (slope 6.000)"),
        ("latency_near_target", 25, 0.8, 0.7, 1.0, near_target_message),
        (
            "error_volatility",
            15,
            6.0,
            5.0,
            None,
            "Error rate is volatile (deviation 6.00)",
        ),
    ]
    assert_same_rows(
        trends.risk_factor_details(metrics_df).drop("service_name").collect(), expected
    )
    assert collect_single_row(trends.risk_scores(metrics_df)).risk_factors == [
        row[-1] for row in expected
    ]


def test_percentiles_are_interpolated(spark):
    stats = collect_single_row(
        distributions.historical_stats(make_df(spark, DOUBLING_ERROR_RATE_ROWS))
    )
    actual = (
        stats.error_rate_std,
        stats.error_rate_p50,
        stats.error_rate_p95,
        stats.error_rate_p99,
    )
    assert actual == approx((6.09918, 4, 14.4, 15.68))


@pytest.mark.parametrize("max_group_rows", [0, 50, 10_000])
def test_percentiles_match_numpy_for_any_skew_threshold(
    spark, lopsided, many_partitions, max_group_rows
):
    stats = collect_by_service(
        distributions.historical_stats(make_df(spark, lopsided), None, max_group_rows)
    )
    assert len(stats) == 7
    for name, row in stats.items():
        for metric, column in (
            ("error_rate", "error_rate"),
            ("response_time", "avg_response_time"),
        ):
            expected = np.percentile(
                get_metric_history(lopsided, name, column), [50, 95, 99]
            )
            assert [row[f"{metric}_p{pct}"] for pct in (50, 95, 99)] == approx(expected)
    assert (stats["constant"].error_rate_std, stats["single"].error_rate_std) == (
        0,
        None,
    )


def test_anomaly_zscores(spark):
    rows = make_series(error_rate=[0] * 9 + [10], avg_response_time=[0.1] * 10)
    anomaly = collect_single_row(outliers.anomalies(make_df(spark, rows)))
    assert anomaly.anomaly_type == ["error_rate"]
    assert (anomaly.error_rate_zscore, anomaly.response_time_zscore) == (
        approx(2.84605),
        0,
    )
    assert outliers.anomalies(make_df(spark, rows), threshold_std=3).count() == 0


def test_error_rate_drop_is_an_anomaly_but_not_a_spike(spark):
    metrics_df = make_df(spark, make_series(error_rate=[10] * 9 + [0]))
    assert (
        outliers.anomalies(metrics_df).count(),
        outliers.error_spikes(metrics_df).count(),
    ) == (1, 0)


def test_constant_series_has_no_anomalies_despite_rounding_error(spark, lopsided):
    metrics_df = make_df(spark, lopsided).repartition(7)
    assert outliers.anomalies(metrics_df, "constant", threshold_std=0).count() == 0


def reference_sigma_clip(latencies: np.ndarray, max_passes: int) -> tuple:
    retained, passes = latencies, 0
    while passes < max_passes and retained.min() < retained.max():
        inliers = retained[abs(retained - retained.mean()) <= 2 * retained.std(ddof=1)]
        if len(inliers) == len(retained):
            break
        retained, passes = inliers, passes + 1
    stddev = float(retained.std(ddof=1)) if len(retained) > 1 else None
    return len(latencies), len(retained), passes, float(retained.mean()), stddev


@pytest.mark.parametrize("max_passes", [3, 10, 50])
def test_sigma_clipping_matches_reference_implementation(spark, lopsided, max_passes):
    idle_rows = [
        hour(0, "hot", total_count=0, avg_response_time=500),
        hour(0, "idle", total_count=0),
    ]
    baselines_df = baselines.clipped_baselines(
        make_df(spark, lopsided + idle_rows), max_passes=max_passes
    )
    expected = [
        (
            name,
            *reference_sigma_clip(
                get_metric_history(lopsided, name, "avg_response_time"), max_passes
            ),
        )
        for name in {row["transaction_name"] for row in lopsided}
    ]
    assert_same_rows(baselines_df.collect(), expected)


def test_sigma_clipping_removes_low_and_high_outliers(spark):
    metrics_df = make_df(spark, make_series(avg_response_time=[0, *[5] * 20, 10]))
    assert collect_single_row(baselines.clipped_baselines(metrics_df))[1:] == (
        22,
        20,
        1,
        5,
        0,
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_sigma_clipping_retains_boundary_values_despite_rounding_error(
    spark, partitions
):
    rows = [
        row
        for n in range(1, 30)
        for row in make_series(
            f"s{n}", avg_response_time=[n / 10, *[(n + 1) / 10] * 7, (n + 2) / 10]
        )
    ]
    baselines_df = baselines.clipped_baselines(
        make_df(spark, rows).repartition(partitions)
    )
    assert values(baselines_df, "kept_points") == [9] * 29


def test_target_changes_ignore_missing_targets_and_include_reverts(spark):
    rows = make_series(short_target_slo=[98, 0, 98, 95, 98]) * 2
    rows += [hour(1, short_target_slo=99, ingestion_time=ago(1)), hour(timestamp=EPOCH)]
    changes_df = target_changes(make_df(spark, rows)).orderBy("changed_at")
    assert values(
        changes_df, "previous_time", "changed_at", "old_value", "new_value"
    ) == [(ago(2), ago(1), 98, 95), (ago(1), ago(0), 95, 98)]


def test_only_series_with_changed_targets_are_shuffled_and_only_once(spark):
    unchanged_rows = make_series("steady", short_target_slo=[98, 0] * 20)
    changes_df = target_changes(
        make_df(spark, unchanged_rows + make_series(response_slo=[1, 1, 2]))
    )
    assert rows_per_shuffle(changes_df) == [3]


def make_target_edge_cases() -> tuple[list[dict], list[tuple]]:
    """Return edge-case rows and their expected target changes.

    The rows cover null keys, null values, duplicates and restated hours.
    """
    rows = [
        *make_series(None, response_slo=[1, None, 2]),
        *make_series("", response_slo=[2, -0.0, -1]),
        *make_series(None, application_id=[None] * 2, aspirational_slo=[99, 98]),
        *make_series("restated", response_slo=[1, 1, 1]),
        hour(1, "restated", response_slo=5, ingestion_time=None),
        hour(0, "restated", response_slo=3),
        hour(0, "restated", response_slo=0, ingestion_time=ago(-1)),
        hour(0, "undated"),
        hour(0, "undated", response_slo=7, timestamp=EPOCH),
        hour(0, "undated", response_slo=8, timestamp=None),
        *(
            row
            for column in TARGET_COLUMNS
            for row in make_series(column, **{column: [1, 2]})
        ),
    ]
    return rows * 2, [
        (1, None, "response_slo", ago(0), ago(2), 1.0, 2.0),
        (1, "", "response_slo", ago(0), ago(2), 2.0, -1.0),
        (None, None, "aspirational_slo", ago(0), ago(1), 99.0, 98.0),
        (1, "restated", "response_slo", ago(0), ago(1), 1.0, 3.0),
        *((1, column, column, ago(0), ago(1), 1.0, 2.0) for column in TARGET_COLUMNS),
    ]


@pytest.mark.parametrize("summary_bytes", [0, skew.MAX_BROADCAST_BYTES + 1])
def test_target_changes_handle_nulls_and_duplicates(spark, monkeypatch, summary_bytes):
    monkeypatch.setattr(skew, "_size_in_bytes", lambda _: summary_bytes)
    rows, expected = make_target_edge_cases()
    assert_same_rows(target_changes(make_df(spark, rows)).collect(), expected)
    assert target_changes(make_df(spark, rows), "undated").collect() == []
    assert target_changes(make_df(spark, [])).collect() == []


def test_target_changes_are_unaffected_by_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(0))
    rows, expected = make_target_edge_cases()
    assert_same_rows(target_changes(make_df(spark, rows)).collect(), expected)


def test_target_changes_preaggregate_skewed_series_before_shuffle(spark):
    rows = make_series(response_slo=[1, 2]) * 200 + make_series(
        "small", response_slo=[3, 3, 4]
    )
    changes_df = target_changes(make_df(spark, rows).coalesce(2), max_group_rows=100)
    assert max(rows_per_shuffle(changes_df)) <= 4
    assert sorted(values(changes_df, "old_value", "new_value")) == [(1, 2), (3, 4)]


def test_reload_counts_as_delay_but_not_as_first_load(spark):
    rows = [hour(2.5, ingestion_time=ago(2)), hour(3, ingestion_time=ago(0)), hour(0)]
    delay_stats = collect_single_row(distributions.load_delays(make_df(spark, rows)))
    assert delay_stats[1:] == approx((3, -3600, 1200, 0, 6480, 7056, 7200, 2, -180, 0))


def test_breach_episodes_end_at_healthy_or_missing_hour(spark):
    rows = [
        hour(7, eb_breached=True, error_count=5),
        hour(6.5, eb_breached=True, error_count=7),
        hour(6, response_breached=True, error_count=1),
        hour(5, error_count=99),
        hour(4, eb_breached=True),
        hour(0, response_breached=True),
        hour(timestamp=EPOCH, eb_breached=True),
    ]
    episodes_df = incidents.breach_episodes(make_df(spark, rows * 2)).orderBy(
        "start_hour"
    )
    columns = (
        "start_hour",
        "breached_hours",
        "breach_kind",
        "total_errors",
        "is_ongoing",
    )
    assert values(episodes_df, *columns) == [
        (ago(7), 2, "both", 8, False),
        (ago(4), 1, "error", 0, False),
        (ago(0), 1, "latency", 0, True),
    ]


def test_series_gaps_report_missing_hours_and_staleness(spark):
    rows = [*map(hour, (50, 49.5, 49, 45, 43)), hour(timestamp=EPOCH), hour(0, "other")]
    gaps = collect_single_row(incidents.series_gaps(make_df(spark, rows), "GET /cart"))
    assert gaps[2:] == (ago(50), ago(43), 4, 4, 2, 3, 43)
