from datetime import timedelta, timezone

import pytest
from pytest import approx

from emberline.operators import slo, traffic
from tests.builders import (
    CART,
    ago,
    collect_by_service,
    make_df,
    hour,
    collect_single_row,
    make_series,
    values,
)


def test_means_are_not_weighted_by_requests(spark):
    rows = make_series(total_count=[1, 99], error_count=[1, 0], error_rate=[100, 0])
    sli = collect_single_row(slo.current_sli(make_df(spark, rows)))
    assert (sli.avg_error_rate, sli.total_requests, sli.total_errors) == (50, 100, 1)


def test_target_is_max_error_rate_except_in_availability_mode(spark):
    metrics_df = make_df(spark, [hour(error_rate=97, avg_response_time=1)])
    assert collect_single_row(slo.current_sli(metrics_df)).overall_slo_met
    availability_sli = collect_single_row(
        slo.current_sli(metrics_df, target_mode="availability")
    )
    assert availability_sli.error_slo_target == 2
    assert (availability_sli.error_slo_met, availability_sli.response_slo_met) == (
        False,
        True,
    )


def test_missing_target_allows_no_errors_in_availability_mode(spark):
    metrics_df = make_df(spark, [hour(error_rate=1, short_target_slo=0)])
    assert not collect_single_row(
        slo.current_sli(metrics_df, target_mode="availability")
    ).error_slo_met


def test_rejects_unknown_target_mode(spark):
    with pytest.raises(ValueError, match="target_mode"):
        slo.current_sli(make_df(spark, [hour()]), target_mode="strict")


def test_totals_are_truncated_after_summing_without_int32_overflow(spark):
    rows = make_series(total_count=[3e9 + 0.6, 3e9 + 0.6], error_count=[0.4, 0.4])
    sli = collect_single_row(slo.current_sli(make_df(spark, rows)))
    assert (sli.total_requests, sli.total_errors) == (6_000_000_001, 0)


@pytest.mark.parametrize(
    ("target", "requests", "expected"),
    [
        (98, 1000, (980, 970, approx(1.020408), "healthy")),
        (1, 1000, (10, 0, 100, "budget_exceeded")),
        (0, 1000, (0, -10, 0, "budget_exceeded")),
        (98, 0, (0, -10, 0, "budget_exceeded")),
    ],
)
def test_error_budget(spark, target, requests, expected):
    metrics_df = make_df(
        spark, [hour(short_target_slo=target, total_count=requests, error_count=10)]
    )
    columns = ("error_budget", "budget_remaining", "budget_consumed_percent", "status")
    assert values(slo.error_budget(metrics_df), *columns) == [expected]


def test_budget_window_has_inclusive_bounds_and_uses_latest_target(spark):
    rows = [
        hour(4.01),
        hour(4, short_target_slo=99),
        hour(short_target_slo=1),
        hour(short_target_slo=2),
    ]
    budget = collect_single_row(slo.error_budget(make_df(spark, rows)))
    assert (budget.total_requests, budget.error_slo_target_percent) == (300, 2)


def test_window_ends_at_table_max_timestamp_or_as_of(spark):
    metrics_df = make_df(spark, [hour(10), hour(9), hour(0, "other")])
    assert slo.error_budget(metrics_df, CART).collect() == []
    assert (
        collect_single_row(slo.error_budget(metrics_df, as_of=ago(10))).total_requests
        == 100
    )
    as_of_tokyo = (ago(10) + timedelta(hours=9)).replace(
        tzinfo=timezone(timedelta(hours=9))
    )
    assert (
        collect_single_row(
            slo.error_budget(metrics_df, as_of=as_of_tokyo)
        ).total_requests
        == 100
    )


def test_burn_severity_boundaries(spark):
    rows = [
        hour(0, str(n), short_target_slo=1, total_count=1000, error_count=n)
        for n in (5, 10, 20, 100)
    ]
    rows += [
        hour(0, "idle", total_count=0),
        hour(0, "no target", short_target_slo=0, error_count=9),
    ]
    assert dict(
        values(slo.burn_rate(make_df(spark, rows)), "service_name", "severity")
    ) == {
        "5": "healthy",
        "10": "warning",
        "20": "critical",
        "100": "emergency",
        "idle": "healthy",
        "no target": "healthy",
    }


def test_violations_list_errors_before_latency_and_sort_by_request_volume(spark):
    rows = [
        hour(0, "both", error_rate=99.456, avg_response_time=1.23456),
        hour(0, "slow", avg_response_time=2, total_count=500),
        hour(0, "fine", error_rate=98, avg_response_time=1),
    ]
    assert values(slo.slo_violations(make_df(spark, rows)), "violations") == [
        ["Response time 2.000s exceeds target 1.000s"],
        [
            "Error rate 99.46% exceeds target 98.00%",
            "Response time 1.235s exceeds target 1.000s",
        ],
    ]


def test_summary_includes_services_with_empty_windows(spark):
    rows = [hour(0, "live"), hour(2, "quiet"), hour(9, "gone")]
    summary = collect_by_service(slo.service_summary(make_df(spark, rows)))
    assert {
        name: (row.budget_status, row.burn_severity) for name, row in summary.items()
    } == {
        "live": ("healthy", "healthy"),
        "quiet": ("healthy", None),
        "gone": (None, None),
    }


def test_availability_budget_per_tier(spark):
    rows = [
        hour(total_count=1000, error_count=15, aspirational_slo=99),
        hour(0, "no budget", short_target_slo=100),
        hour(0, "idle", total_count=0),
    ]
    budgets_df = slo.availability_budget(make_df(spark, rows))
    columns = ("tier", "observed_availability", "budget_consumed_percent", "slo_met")
    assert values(budgets_df, *columns) == [
        ("standard", 98.5, 75, True),
        ("aspirational", 98.5, 150, False),
    ]


def test_burn_band_boundaries(spark):
    expected_bands = {
        0.99: "healthy",
        1: "warning",
        2: "warning",
        5: "high_risk",
        100: "critical",
        101: "extreme",
    }
    rows = [
        hour(0, str(rate), error_rate=rate, short_target_slo=100)
        for rate in expected_bands
    ]
    rows_by_service = collect_by_service(slo.burn_rate_bands(make_df(spark, rows)))
    assert {
        rate: rows_by_service[str(rate)].band for rate in expected_bands
    } == expected_bands


def test_budget_band_boundaries(spark):
    expected_bands = {
        51: "healthy",
        50: "warning",
        20: "warning",
        10: "high_risk",
        9: "critical",
        0: "exhausted",
    }
    rows = [
        hour(0, str(remaining_pct), eb_left_percent=remaining_pct)
        for remaining_pct in expected_bands
    ]
    assert (
        dict(values(slo.budget_bands(make_df(spark, rows)), "avg_eb_left", "band"))
        == expected_bands
    )


def test_budget_forecast_extrapolates_to_full_month(spark):
    def make_service_rows(service_name, earlier_errors, last_day_errors):
        return [
            hour(400, service_name, error_count=10_000),
            hour(24, service_name, total_count=900, error_count=earlier_errors),
            hour(23, service_name, error_count=last_day_errors),
        ]

    rows = [
        *make_service_rows("steady", 10, 2),
        *make_service_rows("spent", 70, 0),
        *make_service_rows("calm", 10, 0),
        hour(total_count=0),
    ]
    forecast = collect_by_service(
        traffic.budget_exhaustion_forecast(make_df(spark, rows))
    )
    assert forecast["steady"].error_budget == approx(20 * 31 / 10)
    assert {name: row.days_left for name, row in forecast.items()} == {
        "steady": approx(25),
        "spent": 0,
        "calm": None,
    }
