import json

import pytest
from pyspark.errors import AnalysisException

from emberline.jobs.export import export_json
from emberline.plans import run_query
from tests.builders import NOW, collect_by_service, hour, write_rows


def test_json_lines_have_iso_timestamps_explicit_nulls_and_unchanged_names(
    spark, tmp_path
):
    special_name = 'GET /"a"\\\r\n\U0001f525'
    rows = [
        hour(0, special_name, short_target_slo=0),
        hour(0, "", timestamp=NOW.replace(microsecond=120_000)),
    ]
    write_rows(tmp_path / "transaction_metrics.parquet", rows)

    exported = collect_by_service(run_query(spark, str(tmp_path), "export_report_json"))

    assert json.loads(exported[special_name].json_line) == {
        "service_name": special_name,
        "last_update": "2025-03-10T23:00:00",
        "total_requests": 100,
        "avg_error_rate": 0,
        "avg_response_time": 0,
        "burn_rate": None,
    }
    assert exported[""].last_update == "2025-03-10T23:00:00.120000"
    for row in exported.values():
        assert json.loads(row.json_line) | {"json_line": row.json_line} == row.asDict()


def test_exports_nested_columns(spark, tmp_path):
    timestamp_literal = "TIMESTAMP_NTZ '2025-03-09 02:30:00'"
    report = spark.sql(
        f"""SELECT array(named_struct('at', {timestamp_literal}, 'note', string(NULL)), NULL) AS `a.b`,
        map('first', {timestamp_literal}) AS times, DATE '2025-03-09' AS day"""
    )
    export_json(report, tmp_path / "out")
    (file,) = (tmp_path / "out").glob("*.json")
    assert json.loads(file.read_text()) == {
        "a.b": [{"at": "2025-03-09T02:30:00", "note": None}, None],
        "times": {"first": "2025-03-09T02:30:00"},
        "day": "2025-03-09",
    }


def test_does_not_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        export_json(spark.range(1), tmp_path)
