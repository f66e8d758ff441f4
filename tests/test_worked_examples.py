"""Test the simple reports on a five-row dataset against manually calculated results."""

import pytest

from emberline.operators import (
    access,
    distributions,
    fleet,
    quality,
    slo,
    traffic,
    trends,
)
from tests.builders import ago, make_df, hour, make_series, values
from tests.comparing import assert_same_rows

HOURS_PER_WEEK = 7 * 24
ROWS = [
    hour(0, "a", total_count=10.9, error_count=1, error_rate=10, avg_response_time=1),
    hour(24, "a", total_count=30, error_count=0, error_rate=0, avg_response_time=3),
    hour(
        HOURS_PER_WEEK,
        "a",
        total_count=60,
        error_count=18,
        error_rate=30,
        short_target_slo=100,
    ),
    hour(
        HOURS_PER_WEEK + 1,
        "b",
        total_count=5,
        error_count=5,
        error_rate=100,
        short_target_slo=0,
    ),
    hour(0, "B", total_count=70, avg_response_time=2),
]

EXPECTED = {
    access.all_services: [("B",), ("a",), ("b",)],
    quality.time_coverage: [(ago(HOURS_PER_WEEK + 1), ago(0), 3, 3)],
    quality.error_hours_burn_rate: [("a", 20.0, 100.0, 20.0), ("b", 100.0, 0.0, None)],
    traffic.volume_summary: [
        ("B", 7, 70, 0, 0.0, 2.0),
        ("a", 7, 100, 19, 40 / 3, 4 / 3),
    ],
    traffic.hourly_patterns: [
        ("B", 23, 0.0, 2.0, 70),
        ("a", 23, 40 / 3, 4 / 3, 100),
        ("b", 22, 100.0, 0.0, 5),
    ],
}
EXPECTED_IN_ORDER = {
    quality.records_per_service: [("a", 3), ("B", 1), ("b", 1)],
    quality.sample_rows: [
        ("B", 1, 0, ago(0), 70.0),
        ("a", 1, 0, ago(0), 10.9),
        ("a", 1, 0, ago(24), 30.0),
    ],
    traffic.volume_series: [
        ("B", ago(0), 70, 0, 0.0, 2.0),
        ("a", ago(HOURS_PER_WEEK), 60, 18, 30.0, 0.0),
        ("a", ago(24), 30, 0, 0.0, 3.0),
        ("a", ago(0), 10, 1, 10.0, 1.0),
    ],
}


@pytest.mark.parametrize(("report", "expected"), (EXPECTED | EXPECTED_IN_ORDER).items())
def test_report_returns_expected_rows(spark, report, expected):
    actual = report(make_df(spark, ROWS)).collect()
    assert_same_rows(actual, expected, ordered=report in EXPECTED_IN_ORDER)


@pytest.mark.parametrize(
    ("report", "column", "expected"),
    [
        (slo.current_sli, "total_requests", 6),
        (traffic.volume_series, "total_requests", 2),
        (trends.risk_scores, "total_requests", 2),
        (distributions.historical_stats, "peak_requests", 2),
        (fleet.breach_vs_error, "avg_error_count", 2),
    ],
)
def test_bigint_overflow_returns_null_only_for_affected_service(
    spark, report, column, expected
):
    rows = [
        row
        for name, counts in (("huge", [1e19] * 3), ("usual", [2] * 3))
        for row in make_series(
            name, total_count=counts, error_count=counts, error_rate=[100] * 3
        )
    ]
    actual = values(report(make_df(spark, rows)), "service_name", column)
    assert dict(actual) == {"huge": None, "usual": expected}
