import pyarrow.parquet as pq
import pytest

from emberline import schema
from emberline.operators import access, fleet, quality
from emberline.operators.selection import rename_to_metric_columns
from emberline.plans import run_query
from emberline.sources import layouts
from emberline.sources.scratch import cached
from tests.builders import ago, make_df, hour, collect_single_row, values, write_rows
from tests.comparing import assert_same_rows

PER_SERVICE_REPORTS = (
    "anomalies",
    "breach_episodes",
    "breach_vs_error",
    "burn_rate",
    "current_sli",
    "error_budget",
    "historical_stats",
    "hourly_patterns",
    "series_gaps",
    "service_health_report",
    "service_log_view",
    "service_summary",
    "trend_slopes",
    "volume_series",
    "volume_summary",
)

WINDOWED_REPORTS = (
    "budget_exhaustion_forecast",
    "burn_rate",
    "degrading_error_codes",
    "degrading_services",
    "learned_issue_prediction",
    "service_health_report",
    "traffic_forecast",
    "volume_summary",
    "week_over_week_change",
)


@pytest.fixture
def metrics(spark):
    return make_df(
        spark, [hour(1, "GET /a/{id}"), hour(0, "it's; -- odd"), hour(2, "b")]
    )


def test_sql_preserves_order_and_supports_braces_comments_and_ctes(metrics):
    statement = """WITH named AS (SELECT transaction_name FROM transaction_metrics)
        SELECT * FROM named WHERE transaction_name <> 'GET /a/{id}' ORDER BY 1 DESC -- last first"""
    assert values(access.sql_query(metrics, statement), "service_name") == [
        "it's; -- odd",
        "b",
    ]


@pytest.mark.parametrize(
    "columns", ["count(*) AS n", "max(alias) transaction_name, 1 service_name"]
)
def test_sql_adds_service_name_only_when_needed(metrics, columns):
    result = access.sql_query(metrics, f"SELECT {columns} FROM transaction_metrics;")
    assert len(result.columns) == len(columns.split(","))


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE transaction_metrics",
        "CREATE TABLE copied AS SELECT * FROM transaction_metrics",
        "WITH t AS (SELECT 1) INSERT INTO transaction_metrics SELECT * FROM t",
        "SET spark.sql.shuffle.partitions = 1",
        "SELECT 1; SELECT 2",
        "FROM transaction_metrics -- ;\nINSERT INTO IDENTIFIER('copied') SELECT *",
        "/* /* */ SHOW */ DROP VIEW transaction_metrics",
        "EXPLAIN EXECUTE IMMEDIATE 'SET a = 1'",
        "BEGIN SELECT 1; END",
        "SELECT 1) INSERT INTO transaction_metrics (SELECT 1",
    ],
)
def test_sql_requires_single_read_only_statement(spark, metrics, statement):
    with pytest.raises(ValueError, match="read-only"):
        access.sql_query(metrics, statement)
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize(
    ("statement", "rows"),
    [
        ("DESCRIBE transaction_metrics", 81),
        ("-- which?\n show columns in transaction_metrics;", 81),
        ("/* plan */ EXPLAIN FORMATTED SELECT * FROM transaction_metrics", 1),
        ("SELECT count(*) FROM transaction_metrics; -- rows", 1),
        (
            "FROM transaction_metrics SELECT 1 WHERE transaction_name LIKE '%; -- odd';",
            1,
        ),
    ],
)
def test_sql_accepts_read_only_statements(metrics, statement, rows):
    assert access.sql_query(metrics, statement).count() == rows


def test_sql_uses_session_config_and_preserves_existing_temp_view(spark, metrics):
    spark.range(7).createTempView("transaction_metrics")
    try:
        statement = "SELECT count(*), current_timezone() FROM transaction_metrics"
        assert collect_single_row(access.sql_query(metrics, statement)) == (
            3,
            "America/New_York",
        )
        assert spark.table("transaction_metrics").count() == 7
    finally:
        spark.catalog.dropTempView("transaction_metrics")


def test_sql_does_not_unpersist_cached_input(metrics):
    with cached(metrics):
        access.sql_query(metrics, "SELECT * FROM transaction_metrics")
        assert metrics.storageLevel.useMemory


def test_reports_run_on_legacy_tables_renamed_to_metric_columns(spark):
    log_row = {
        "service_name": "a",
        "record_time": ago(0),
        "error_rate": 3,
        "target_error_slo_perc": 2,
    }
    renamed_logs = rename_to_metric_columns(
        make_df(spark, [log_row], schema.SERVICE_LOGS)
    )
    assert values(
        fleet.error_prone_services(renamed_logs), "service_name", "slo_met"
    ) == [("a", False)]


def test_log_view_filters_by_inclusive_range_and_exact_name(metrics):
    assert (
        access.service_log_view(metrics, start_time=ago(2), end_time=ago(1)).count()
        == 2
    )
    assert collect_single_row(
        access.service_log_view(metrics, "it's; -- odd")
    ).record_time == ago(0)
    assert access.service_log_view(metrics, "B").count() == 0


@pytest.mark.parametrize("name", PER_SERVICE_REPORTS)
def test_single_service_report_matches_filtered_full_report(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    all_rows = run_query(spark, data_dir, name).collect()
    service = max(row.service_name for row in all_rows)
    assert_same_rows(
        run_query(spark, data_dir, name, service_name=service).collect(),
        [row for row in all_rows if row.service_name == service],
    )


def test_missing_column_is_reported_without_raising(spark, tmp_path):
    columns = {
        name: data_type
        for name, data_type in schema.METRICS.items()
        if name != "eb_health"
    }
    write_rows(
        tmp_path / "transaction_metrics.parquet",
        [hour(error_rate=None, percentile_99=None)],
        columns,
    )
    fields = {
        row.field_name: row[2:]
        for row in run_query(spark, str(tmp_path), "required_fields").collect()
        if row.table_name == "transaction_metrics"
    }
    assert len(fields) == 17
    assert fields["eb_health"] == (False, None, "fail")
    assert fields["error_rate"] == (True, 1, "warning")
    assert fields["percentile_99"] == (True, 1, "pass")


def test_stored_table_has_all_required_fields(spark, folder):
    folder.table(layouts.METRICS).append(make_df(spark, [hour()]))
    fields = run_query(spark, folder.path, "required_fields")
    assert set(
        values(fields.where("table_name = 'transaction_metrics'"), "status")
    ) == {"pass"}


def test_missing_table_is_included_in_quality_reports(spark, folder):
    folder.table(layouts.METRICS).append(make_df(spark, [hour()]))

    def get_service_logs_results(name: str) -> list[tuple]:
        rows = (
            run_query(spark, folder.path, name)
            .where("table_name = 'service_logs'")
            .collect()
        )
        return [row[1:] for row in rows]

    assert get_service_logs_results("record_counts") == [(None, None)]
    assert get_service_logs_results("null_audit") == [(None,) * 5]
    assert [row[1:] for row in get_service_logs_results("required_fields")] == [
        (False, None, "fail")
    ] * 17


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("clipped_baselines", {"threshold_std": 0.5}),
        ("co_failing_groups", {"min_share": 0}),
        ("frequent_error_sources", {"tolerance": 0.01}),
        ("traffic_profile_clusters", {"clusters": 0}),
    ],
)
def test_rejects_invalid_option_values(spark, data_root, name, options):
    with pytest.raises(ValueError, match=next(iter(options))):
        run_query(spark, str(data_root / "sf0.001"), name, **options)


@pytest.mark.parametrize("name", WINDOWED_REPORTS)
def test_as_of_matches_report_on_historical_snapshot(spark, data_root, tmp_path, name):
    for table, time_column in (
        ("transaction_metrics", "timestamp"),
        ("error_logs", "record_time"),
    ):
        file = f"{table}.parquet"
        pq.write_table(
            pq.read_table(
                data_root / "sf0.01" / file, filters=[(time_column, "<=", ago(30))]
            ),
            tmp_path / file,
        )
    expected = run_query(spark, str(tmp_path), name).collect()
    assert expected
    assert_same_rows(
        run_query(spark, str(data_root / "sf0.01"), name, as_of=ago(30)).collect(),
        expected,
    )


def test_whitespace_name_is_not_empty_and_null_is_not_zero(spark):
    tables = {
        "t": make_df(
            spark,
            [hour(0, " ", total_count=0), hour(0, "", total_count=None), hour(0, None)],
        )
    }
    assert collect_single_row(quality.record_counts(tables)) == ("t", 3, 2)
    assert collect_single_row(quality.null_audit(tables)).zero_requests == 1
