from emberline import schema
from emberline.operators import degradation
from emberline.schema import HEALTHY, UNHEALTHY
from tests.builders import (
    ago,
    collect_by_service,
    make_df,
    hour,
    collect_single_row,
    values,
)

HOURS_PER_WEEK = 7 * 24


def make_baseline_and_recent_rows(name, column, baseline, recent):
    return [
        hour(HOURS_PER_WEEK + 1, name, **{column: baseline}),
        hour(0, name, **{column: recent}),
    ]


def test_severity_boundaries_and_descending_order(spark):
    rows = [
        row
        for recent in (4.5, 5, 6, 8, 9)
        for row in make_baseline_and_recent_rows(
            str(recent), "percentile_99", 4, recent
        )
    ]
    result = degradation.degrading_services(make_df(spark, rows))
    assert values(result, "response_time_p99_change_percent", "severity") == [
        (125, "critical"),
        (100, "warning"),
        (50, "minor"),
        (25, "minor"),
    ]


def test_increase_from_zero_baseline_is_warning(spark):
    result = degradation.degrading_services(
        make_df(spark, make_baseline_and_recent_rows("a", "error_rate", 0, 40))
    )
    assert values(result, "error_rate_change_percent", "severity") == [(100, "warning")]


def test_period_boundaries_and_single_period_services(spark):
    rows = [
        hour(2 * HOURS_PER_WEEK + 0.01, error_rate=90),
        hour(2 * HOURS_PER_WEEK, error_rate=1),
        hour(HOURS_PER_WEEK, error_rate=3),
        hour(0, "new", error_rate=50),
    ]
    result = collect_single_row(degradation.degrading_services(make_df(spark, rows)))
    assert (result.error_rate_baseline, result.error_rate_recent) == (1, 3)


def test_window_and_threshold_are_configurable(spark):
    metrics = make_df(spark, [hour(30, error_rate=10), hour(0, error_rate=11)])
    assert degradation.degrading_services(metrics, time_window_days=1).count() == 0
    assert degradation.degrading_services(metrics, 1, threshold_percent=5).count() == 1


def test_short_window_skips_null_metrics_and_null_service_names(spark):
    def make_log_row(minutes_ago, name, **metric_values):
        return {
            "id": "x",
            "service_name": name,
            "record_time": ago(minutes_ago / 60),
            **metric_values,
        }

    rows = [
        make_log_row(45, "a", error_rate=1),
        make_log_row(40, "a"),
        make_log_row(0, "a", error_rate=3, response_time_p99=9),
        make_log_row(45, None, error_rate=1),
        make_log_row(0, None, error_rate=9),
    ]
    result = degradation.short_window_degradation(
        make_df(spark, rows, schema.SERVICE_LOGS)
    )
    assert collect_single_row(result) == ("a", 200, 0, 0, 0, 0, 0, "critical")


def test_week_over_week_change_classifies_all_trends(spark):
    rows = [
        *make_baseline_and_recent_rows("increasing", "error_rate", 1, 2),
        *make_baseline_and_recent_rows("decreasing", "error_rate", 2, 1),
        *make_baseline_and_recent_rows("stable", "error_rate", 0, 0),
        hour(0, "new"),
        hour(HOURS_PER_WEEK + 1, "gone"),
    ]
    changes = collect_by_service(
        degradation.week_over_week_change(make_df(spark, rows))
    )
    assert [row.burn_trend for row in changes.values()] == list(changes)
    assert changes["gone"][1:] == (0, 100, None, None, None, None, 0, "gone")


def test_health_report_uses_first_matching_status_for_current_week(spark):
    unhealthy_baseline = {
        "eb_left_count": -1,
        "eb_health": HEALTHY,
        "aspirational_eb_health": UNHEALTHY,
    }
    rows = [
        hour(0, "BREACHED", avg_response_time=2, eb_left_count=-1),
        *make_baseline_and_recent_rows("AT RISK", "error_rate", 1, 3),
        *make_baseline_and_recent_rows("DEGRADING", "percentile_95", 0.1, 0.2),
        hour(HOURS_PER_WEEK + 1, "COMPLIANT", **unhealthy_baseline),
        hour(0, "COMPLIANT"),
        hour(HOURS_PER_WEEK + 1, "gone"),
    ]
    report = collect_by_service(degradation.service_health_report(make_df(spark, rows)))
    assert len(report) == 4
    assert [row.slo_status for row in report.values()] == list(report)
    assert report["COMPLIANT"].health_score == 0


def test_burning_and_degrading_requires_both_conditions(spark):
    rows = [
        *make_baseline_and_recent_rows("both", "error_rate", 2, 6),
        *make_baseline_and_recent_rows("burning", "error_rate", 6, 6),
        *make_baseline_and_recent_rows("degrading", "error_rate", 0.1, 1),
    ]
    assert values(
        degradation.burning_and_degrading(make_df(spark, rows)), "service_name"
    ) == ["both"]
