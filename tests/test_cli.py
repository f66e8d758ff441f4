import json
import re

import pytest

from emberline.cli import main
from emberline.plans import QUERIES
from emberline.plans.equivalents import equivalent_sql
from tests.builders import CART, item, make_record
from tests.comparing import run_sql


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@name` to `tmp_path/name` and returns captured stdout."""

    def run_command(command: str, *extra_args: str) -> str:
        main(
            [
                *(arg.replace("@", f"{tmp_path}/") for arg in command.split()),
                *extra_args,
            ]
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def saved_response(tmp_path):
    (tmp_path / "saved").mkdir()
    hourly_items = [
        item(hours_ago, totalCount=100, errorCount=49, errorRate=49)
        for hours_ago in (0, 0, 30)
    ]
    (tmp_path / "saved" / "1.json").write_text(
        json.dumps({"data": [make_record(*hourly_items), 17]}, indent=2)
    )


def test_pipeline_steps_from_saved_responses_to_exported_report(
    run, saved_response, tmp_path
):
    assert (
        json.loads(run("publish --source @saved --topic @topic"))["messages_sent"] == 2
    )
    assert json.loads(run("create-table --data @data")) == {"rows": 0}
    assert json.loads(run("load --topic @topic --data @data"))["rows_after"] == 3
    assert json.loads(run("load --topic @topic --data @data"))["messages_read"] == 0
    assert json.loads(run("fold --data @data")) == {"days_folded": 0}
    assert "|not_object|17 " in run("table rejected_messages --data @data")
    assert json.loads(run("compact --data @data")) == {
        "rows_before": 3,
        "rows_after": 2,
    }
    assert json.loads(run("upsert --topic @topic --data @data"))["updated"] == 2
    assert json.loads(run("rollup --data @data")) == {
        "days_written": ["2025-03-09", "2025-03-10"]
    }
    superseded = run("superseded transaction_metrics --data @data")
    assert re.findall("write=(.*)", re.sub("[0-9a-f-]{36}", "stream", superseded)) == [
        "00000001.append.create",
        "00000002.append.stream-0/year_month=202503/day=9",
        "00000002.append.stream-0/year_month=202503/day=10",
        "00000002-00000003.patch.compact",
    ]
    assert CART in run(
        "sql --data @data", "SELECT DISTINCT transaction_name FROM transaction_metrics"
    )

    run(
        "report error_budget --data @data --output @out"
        " --time-window-hours 48 --target-mode availability"
    )
    (file,) = (tmp_path / "out").glob("*.json")
    assert json.loads(file.read_text())["budget_remaining"] == 4 - 98


def test_end_to_end_run_and_live_table(run, saved_response):
    assert f"|{CART}   |3          |50.0 " in run(
        "run --source @saved --topic @topic --data @data"
    )
    assert (
        run("report compare_services --data @data --service-names", CART, CART).count(
            CART
        )
        == 2
    )
    run("stream alerts --topic @topic --data @data --topic-option maxFilesPerTrigger 1")
    assert run("live alerts --data @data").count("critical") == 2


def test_refresh_from_feed_tables(run, data_root):
    exports_path, pages_path = (
        str(data_root / "sf0.001" / f"{name}.parquet")
        for name in ("search_exports", "daily_pages")
    )
    loaded_counts = [
        json.loads(run(f"refresh-logs {log_type} --data @data --source", exports_path))[
            "rows_loaded"
        ]
        for log_type in ("service", "error")
    ]
    assert json.loads(run("split-hits error --data @data --source", exports_path))[
        "rows_loaded"
    ] == sum(loaded_counts)
    assert (
        json.loads(run("refresh-daily --data @data --source", pages_path))[
            "services_loaded"
        ]
        > 0
    )

    hits = run_sql(equivalent_sql("refresh_error_logs"), data_root / "sf0.001")
    table_lines = run(
        "report top_errors --data @data --limit 99 --rows 99"
    ).splitlines()[3:-2]
    reported_codes = {line.split("|")[1].strip() for line in table_lines}
    assert reported_codes == {
        code.strip() for code in hits["error_codes"].drop_null().to_pylist()
    }


def test_lists_all_reports(run):
    assert [line.split()[0] for line in run("reports").splitlines()] == sorted(QUERIES)


@pytest.mark.parametrize(
    ("request_line", "complaint"),
    [
        ("no_such_report", "Unknown report"),
        ("time_range --limit 3", "has no option limit"),
    ],
)
def test_rejects_unknown_reports_and_options(run, capsys, request_line, complaint):
    with pytest.raises(SystemExit, match="2"):
        run(f"report {request_line} --data @data")
    assert complaint in capsys.readouterr().err
