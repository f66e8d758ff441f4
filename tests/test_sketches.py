import math
from collections import Counter
from datetime import timedelta

import pytest

from emberline.functions.times import EPOCH
from emberline.operators import distributions, sketches
from tests.builders import collect_by_service, make_df, hour, values


def test_approx_percentile_rank_error_is_within_half_a_percent(spark):
    metrics_df = spark.range(0, 90_000, 1, 12).selectExpr(
        "CASE WHEN id = 0 THEN 'single' WHEN id < 8 THEN '' ELSE string(least(id % 9, 3)) END"
        " AS transaction_name",
        "TIMESTAMP_NTZ '2025-03-10' AS timestamp",
        "1D AS total_count",
        "double(id) AS error_rate",
        "double(pmod(hash(id), 50)) AS avg_response_time",
    )
    service_groups = metrics_df.toPandas().groupby("transaction_name")
    estimates = collect_by_service(
        distributions.approx_historical_percentiles(metrics_df)
    )
    assert len(estimates) == len(service_groups)
    for name, service_pdf in service_groups:
        assert estimates[name].data_points == len(service_pdf)
        for metric, column in (
            ("error_rate", "error_rate"),
            ("response_time", "avg_response_time"),
        ):
            sorted_values = sorted(service_pdf[column])
            for label, quantile in distributions.PERCENTILES.items():
                min_rank = max(math.floor((quantile - 0.005) * len(service_pdf)), 1)
                max_rank = min(
                    math.ceil((quantile + 0.005) * len(service_pdf) + 1),
                    len(service_pdf),
                )
                assert (
                    sorted_values[min_rank - 1]
                    <= estimates[name][f"{metric}_{label}"]
                    <= sorted_values[max_rank - 1]
                )


def test_coverage_counts_empty_service_name_and_omits_dates_without_rows(spark):
    rows = [
        hour(0, ""),
        hour(0, ""),
        hour(6 * 24, eb_or_response_breached=True),
        hour(7 * 24, "old"),
    ]
    coverage_df = sketches.approx_daily_coverage(
        make_df(spark, [*rows, hour(timestamp=EPOCH)])
    )
    assert [row[1:] for row in sorted(coverage_df.collect())] == [
        (1, 1, 0, 1, 0),
        (1, 1, 1, 2, 1),
        (2, 1, 0, 2, 1),
    ]


def test_coverage_is_within_five_percent_of_exact_counts(spark):
    metrics_df = spark.range(0, 200_000, 1, 12).selectExpr(
        "string(pmod(hash(id), 30000) + id % 10 * 4000) AS transaction_name",
        "timestampadd(DAY, id % 10, TIMESTAMP_NTZ '2025-03-01') AS timestamp",
        "id % 7 = 0 AS eb_or_response_breached",
    )
    metrics_pdf = metrics_df.toPandas()
    estimates = sketches.approx_daily_coverage(metrics_df).collect()
    assert len(estimates) == 10
    for row in estimates:
        for suffix, lookback_days in (("", 0), ("_7d", 6)):
            active_pdf = metrics_pdf[
                metrics_pdf.timestamp.dt.date.between(
                    row.metric_date - timedelta(lookback_days), row.metric_date
                )
            ]
            for status, status_pdf in (
                ("active", active_pdf),
                ("breached", active_pdf[active_pdf.eb_or_response_breached]),
            ):
                assert row[f"{status}_services{suffix}"] == pytest.approx(
                    status_pdf.transaction_name.nunique(), rel=0.05
                )


def test_frequent_sources_meet_error_bounds_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    logs_df = spark.range(0, 400_000, 1, 3).selectExpr(
        "CASE id % 8 WHEN 0 THEN string(int(sqrt(id / 8))) WHEN 1 THEN '\"a\",' WHEN 2 THEN NULL"
        " ELSE string(-id) END AS service_name",
        "if(id % 64 = 1, NULL, '') AS error_codes",
    )
    exact_counts = Counter(values(logs_df.dropna(), "service_name", "error_codes"))
    total_rows = exact_counts.total()
    estimates = {
        row[:2]: row for row in sketches.frequent_error_sources(logs_df).collect()
    }

    assert 20 < len(
        heavy_hitters := {
            pair for pair, count in exact_counts.items() if count >= 0.001 * total_rows
        }
    )
    assert (
        heavy_hitters
        <= set(estimates)
        <= {
            pair for pair, count in exact_counts.items() if count >= 0.0008 * total_rows
        }
    )
    for pair, row in estimates.items():
        assert row.total_rows == total_rows
        assert abs(row.estimated_rows - exact_counts[pair]) <= 0.0002 * total_rows
