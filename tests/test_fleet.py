from pytest import approx

from emberline import schema
from emberline.operators import comparisons, fleet
from emberline.schema import (
    GREEN,
    HEALTH_COLUMNS,
    HEALTHY,
    RED,
    SEVERITY_COLUMNS,
    UNHEALTHY,
)
from tests.builders import (
    collect_by_service,
    make_df,
    hour,
    collect_single_row,
    make_series,
    values,
)


def test_burn_ranking_drops_services_without_errors_or_target(spark):
    rows = [
        hour(0, "down", error_rate=100),
        hour(0, "fine"),
        hour(0, "no target", error_rate=50, short_target_slo=0),
    ]
    ranking = fleet.services_by_burn_rate(make_df(spark, rows))
    assert values(ranking, "service_name", "avg_burn_rate") == [
        ("down", approx(102.040816))
    ]


def test_burn_ratio_keeps_all_services_and_sorts_missing_target_last(spark):
    rows = [hour(0, "a", short_target_slo=0), hour(0, "b"), hour(0, "c", error_rate=49)]
    assert values(fleet.burn_ratio_ranking(make_df(spark, rows)), "burn_rate") == [
        0.5,
        0,
        None,
    ]


def test_ties_sort_by_code_point_without_normalizing_names(spark):
    names = ["", "A", "a", "a ", "é", "é", "～", "\U0001f525"]
    rows = [hour(0, name) for name in reversed(names)]
    assert (
        values(fleet.top_services_by_volume(make_df(spark, rows), 7), "service_name")
        == names[:7]
    )


def test_means_differing_only_by_summation_order_are_tied(spark):
    rows = [
        *make_series("a", error_rate=[0.3, 0.2, 0.1]),
        *make_series("b", error_rate=[0.1, 0.2, 0.3]),
        *make_series("c", error_rate=[0.2000000001]),
        *make_series("d", error_rate=[1e308]),
        *make_series("e", error_rate=[1.1e308]),
    ]
    assert values(
        fleet.error_prone_services(make_df(spark, rows)), "service_name"
    ) == list("edcab")


def test_status_comes_from_latest_row(spark):
    rows = make_series(
        error_rate=[1, 2, 6], eb_health=[UNHEALTHY, UNHEALTHY, "DEGRADED"]
    )
    result = collect_single_row(fleet.services_by_burn_rate(make_df(spark, rows)))
    assert (result.eb_health, result.avg_error_rate) == ("DEGRADED", 3)


def test_burn_ranking_handles_nulls_in_caller_supplied_table(spark):
    rows = [
        hour(1, error_rate=None, eb_left_percent=None),
        hour(0, error_rate=4, eb_left_percent=None, eb_health=None),
    ]
    result = collect_single_row(fleet.services_by_burn_rate(make_df(spark, rows)))
    assert (result.avg_error_rate, result.avg_eb_left, result.eb_health) == (
        4,
        0,
        "UNKNOWN",
    )


def test_service_far_over_target_counts_as_degraded(spark):
    rows = [
        hour(0, "a", avg_response_time=0.9),
        hour(0, "b", avg_response_time=50, error_count=4),
    ]
    assert collect_single_row(fleet.health_overview(make_df(spark, rows))) == (
        2,
        1,
        1,
        0,
        200,
        4,
        2,
        50,
    )


def test_slowest_falls_back_to_mean_latency_only_without_percentiles(spark):
    rows = [
        hour(0, "null", avg_response_time=2, percentile_99=None),
        hour(0, "zero", avg_response_time=3),
        hour(0, "known", percentile_99=1),
    ]
    slowest = fleet.slowest_services(make_df(spark, rows))
    assert values(slowest, "service_name", "avg_response_time_p99", "slo_met") == [
        ("null", None, False),
        ("known", 1, True),
        ("zero", 0, True),
    ]


def test_slo_gap_aggregates_only_gap_hours(spark):
    rows = make_series(
        error_rate=[1.5, 50],
        eb_health=[HEALTHY, UNHEALTHY],
        aspirational_eb_health=[UNHEALTHY] * 2,
    )
    gap = collect_single_row(fleet.aspirational_slo_gap(make_df(spark, rows)))
    assert gap.avg_burn_rate == approx(1.530612)


def test_timeliness_aggregates_only_unhealthy_hours(spark):
    rows = make_series(
        timeliness_health=[UNHEALTHY, HEALTHY, "unhealthy"], percentile_95=[3, 1, 1]
    )
    assert (
        collect_single_row(fleet.timeliness_issues(make_df(spark, rows))).avg_p95 == 3
    )


def test_mean_remaining_budget_of_exhausted_hours_is_truncated_toward_zero(spark):
    rows = make_series(eb_left_count=[-1, -2, 5])
    exhausted = collect_single_row(
        fleet.budget_exhausted_services(make_df(spark, rows))
    )
    assert (exhausted.eb_left_count, exhausted.total_requests) == (-1, 200)


def test_breach_vs_error_classifies_issue_types(spark):
    rows = [
        hour(0, str(rate), response_error_rate=rate, error_rate=2) for rate in (1, 2, 3)
    ]
    assert values(fleet.breach_vs_error(make_df(spark, rows)), "issue_type") == [
        "LATENCY_ISSUE",
        "BALANCED",
        "RELIABILITY_ISSUE",
    ]


def test_one_healthy_hour_makes_a_dimension_healthy_and_green(spark):
    def make_status_row(hours_ago, health, severity):
        statuses = dict.fromkeys(HEALTH_COLUMNS, health) | dict.fromkeys(
            SEVERITY_COLUMNS, severity
        )
        return hour(hours_ago, **statuses)

    metrics = make_df(
        spark,
        [
            make_status_row(99, HEALTHY, GREEN),
            *(make_status_row(n, UNHEALTHY, RED) for n in range(99)),
        ],
    )
    scores = fleet.composite_health_score(metrics)
    assert values(scores, "health_score", "eb_health") == [(100, UNHEALTHY)]
    assert values(fleet.severity_heatmap(metrics), "red_count", "green_count") == [
        (5, 5)
    ]
    assert values(fleet.healthy_hours(metrics), "healthy_hours") == [1]


def test_health_scores_map_to_grades(spark):
    rows = [
        hour(0, str(n), **dict.fromkeys(HEALTH_COLUMNS[:n], HEALTHY)) for n in range(6)
    ]
    grades = fleet.health_grades(make_df(spark, rows)).orderBy("health_score")
    assert values(grades, "grade") == [
        "critical",
        "critical",
        "poor",
        "fair",
        "good",
        "excellent",
    ]


def test_governance_reports_worst_latency_health(spark):
    rows = make_series(response_health=[UNHEALTHY, HEALTHY, ""])
    assert (
        collect_single_row(
            fleet.slo_governance_status(make_df(spark, rows))
        ).response_health
        == UNHEALTHY
    )


def test_shared_service_name_is_evaluated_per_application(spark):
    rows = [
        hour(0, "GET /health", application_id=0, error_rate=99),
        hour(0, "GET /health"),
        hour(0, "A"),
    ]
    health = fleet.application_health(make_df(spark, rows)).orderBy("application_id")
    assert values(health, "healthy_services", "worst_service") == [
        (0, "GET /health"),
        (2, "A"),
    ]


def test_comparison_preserves_order_and_duplicates_and_skips_unknown_names(spark):
    metrics = make_df(
        spark,
        [hour(1, "a", response_slo=5), hour(0, "a", response_slo=2), hour(0, "b")],
    )
    names = ["b", "unknown", "a", None, "b"]
    expected = [(0, "b"), (2, "a"), (4, "b")]
    requests = [
        {"request_id": n, "service_names": services}
        for n, services in enumerate([names, [], None])
    ]

    batch = comparisons.compare_services(
        metrics, make_df(spark, requests, schema.COMPARISON_REQUESTS)
    )
    single = comparisons.compare_named_services(metrics, names)

    assert sorted(values(batch, "list_index", "service_name")) == expected
    assert values(single, "list_index", "service_name") == expected
    assert collect_by_service(single)["a"].response_time_target == 2
    assert comparisons.compare_named_services(metrics, []).collect() == []
