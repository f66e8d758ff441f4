from emberline import schema
from emberline.operators import errors
from tests.builders import (
    CART,
    ago,
    make_df,
    hour,
    collect_single_row,
    make_series,
    values,
)


def make_error_log_entry(code, count=1, hours_ago=0.0, name=CART, entry_id="e") -> dict:
    return {
        "id": entry_id,
        "service_name": name,
        "record_time": ago(hours_ago),
        "error_codes": code,
        "error_count": count,
    }


def make_error_logs_df(spark, *entries):
    return make_df(spark, list(entries), schema.ERROR_LOGS)


def test_error_codes_are_not_normalized(spark):
    error_logs = make_error_logs_df(
        spark,
        make_error_log_entry("500", 2),
        make_error_log_entry("500", None, name=None),
        make_error_log_entry("500 "),
        make_error_log_entry("", None),
        make_error_log_entry(None, 9),
    )
    assert errors.top_errors(error_logs).collect() == [
        ("500", 2, 2, 1),
        ("500 ", 1, 1, 1),
        ("", 0, 1, 1),
    ]


def test_distribution_window_ends_at_latest_entry_even_with_null_code(spark):
    error_logs = make_error_logs_df(
        spark,
        make_error_log_entry(None),
        make_error_log_entry("a", 3, 0.5),
        make_error_log_entry("b", 1, 0.2, "other"),
        make_error_log_entry("c", 1, 0.51),
    )
    assert sorted(errors.error_code_distribution(error_logs).collect()) == [
        ("a", 3, 75),
        ("b", 1, 25),
    ]
    assert collect_single_row(errors.error_code_distribution(error_logs, "other")) == (
        "b",
        1,
        100,
    )
    assert (
        collect_single_row(
            errors.error_code_distribution(
                make_error_logs_df(spark, make_error_log_entry("a", 0))
            )
        ).share_percent
        == 0
    )


def test_details_are_sorted_by_recency_with_nulls_first(spark):
    error_logs = make_error_logs_df(
        spark,
        make_error_log_entry("a", 5, 1),
        make_error_log_entry("a", 1),
        make_error_log_entry("a", None),
        make_error_log_entry("a", 9, entry_id="d"),
        make_error_log_entry("b"),
    )
    details = errors.error_details_by_code(error_logs, "a", limit=3).orderBy("recency")
    assert values(details, "error_count") == [9, None, 1]


def test_degrading_error_codes_include_logs_after_latest_metric_timestamp(spark):
    metrics = make_df(
        spark,
        [
            hour(200, error_rate=1),
            hour(0, error_rate=2),
            hour(200, "ok"),
            hour(0, "ok"),
        ],
    )
    error_logs = make_error_logs_df(
        spark,
        make_error_log_entry("a", 3, -0.5),
        make_error_log_entry("a", 7, 200),
        make_error_log_entry("b"),
        make_error_log_entry("gone", 1, 200),
        make_error_log_entry("a", name="ok"),
    )
    assert sorted(errors.degrading_error_codes(metrics, error_logs).collect()) == [
        (CART, "a", 100, 3, 7, 75),
        (CART, "b", 100, 1, 0, 25),
    ]


def test_anomaly_context_counts_null_codes_but_excludes_them_from_top_code(spark):
    metrics = make_df(spark, make_series(error_rate=[0] * 9 + [10]))
    error_logs = make_error_logs_df(
        spark,
        make_error_log_entry(None, 9),
        make_error_log_entry("b", 2, -0.9),
        make_error_log_entry("a", 2),
        make_error_log_entry("later", 9, -1),
    )
    columns = ("hour_start", "log_rows", "logged_errors", "top_error_code")
    assert values(errors.anomaly_error_context(metrics, error_logs), *columns) == [
        (ago(0), 3, 13, "a")
    ]
    assert values(
        errors.anomaly_error_context(metrics, make_error_logs_df(spark)), *columns
    ) == [(ago(0), 0, 0, None)]
