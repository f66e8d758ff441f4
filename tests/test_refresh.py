"""Tests for refreshing the log and daily tables. The malformed documents are synthetic."""

import json
from datetime import datetime

from emberline import schema
from emberline.jobs import backfill, refresh
from emberline.operators.daily_records import read_daily_records, slo_approval_backlog
from emberline.operators.search_hits import read_hits
from emberline.sources import documents, layouts
from tests.builders import (
    NOW,
    ago,
    as_body,
    make_df,
    hour,
    item,
    collect_single_row,
    values,
    write_rows,
)

TIME = "2025-03-09T02:30:00"


def make_search_hit(hit_id="h", fields=None, **scripted_fields) -> dict:
    hit = {
        "_id": hit_id,
        "_source": {"scripted_metric": {"record_time": TIME, **scripted_fields}},
    }
    return hit | ({"fields": fields} if fields else {})


def make_search_page(*hits) -> dict:
    return {"hits": {"hits": list(hits)}}


def make_search_exports_df(spark, *bodies, kind="service"):
    rows = [
        {"export_id": n, "log_kind": kind, "body": as_body(b)}
        for n, b in enumerate(bodies)
    ]
    return make_df(spark, rows, schema.SEARCH_EXPORTS)


def day(days_ago=0, **overrides) -> dict:
    required = {
        "key": "k",
        "transactionName": "a",
        "totalCount": 9,
        "errorRate": 1,
        "burnRate": 1,
    }
    return item(24 * days_ago, **required | overrides)


def make_daily_pages_df(spark, *bodies):
    rows = [
        {"page_id": n, "application_id": 1, "fetched_at": NOW, "body": as_body(body)}
        for n, body in enumerate(bodies)
    ]
    return make_df(spark, rows, schema.DAILY_PAGES)


def test_falls_back_to_fields_only_when_scripted_value_is_missing_or_null(spark):
    fallback_fields = {
        "total_count": [1],
        "error_count": [2, "x"],
        "error_rate": [3],
        "sid": [4],
        "app_id": [],
    }
    body = make_search_page(
        make_search_hit(
            fields=fallback_fields, total_count=10, error_count=None, error_rate="n/a"
        )
    )
    row = collect_single_row(read_hits(make_search_exports_df(spark, body)))
    assert (row.total_count, row.error_count, row.error_rate, row.sid, row.app_id) == (
        10,
        2,
        None,
        4,
        None,
    )


def test_type_mismatches_parse_as_null(spark):
    body = make_search_page(
        make_search_hit(app_id=3.0, sid=2**63 - 1, service_name="", total_count=3),
        make_search_hit(app_id=3.5, sid="3", service_name=500, total_count=True),
    )
    hits_df = read_hits(make_search_exports_df(spark, body))
    assert values(hits_df, "app_id", "sid", "service_name", "total_count") == [
        (3, 2**63 - 1, "", 3),
        (None, None, None, None),
    ]


def test_parses_only_valid_timestamps_in_export_format(spark):
    cases = {
        TIME: datetime(2025, 3, 9, 2, 30),
        f"{TIME}Z": datetime(2025, 3, 9, 2, 30),
        f"{TIME}.123456789Z": datetime(2025, 3, 9, 2, 30, 0, 123456),
        "2025-02-30T00:00:00": None,
        "2025-03-09T24:00:00": None,
        "0000-01-01T00:00:00": None,
        "2025-03-09 02:30:00": None,
        "2025-03-09": None,
        f"{TIME}+01:00": None,
        f"{TIME}\n": None,
        1741487400000: None,
    }
    hits_df = read_hits(
        make_search_exports_df(
            spark,
            make_search_page(*(make_search_hit(record_time=time) for time in cases)),
        )
    )
    assert values(hits_df, "record_time") == list(cases.values())


def test_each_hit_is_routed_to_exactly_one_output(spark, folder):
    body = make_search_page(
        make_search_hit(),
        make_search_hit(),
        {"_id": "x", "fields": []},
        None,
        make_search_hit(None, record_time=""),
        make_search_hit(None),
    )
    malformed_bodies = (None, "<html>", {"hits": {"hits": {}}}, json.dumps(body)[:-1])
    report = refresh.split_hits(
        make_search_exports_df(spark, body, make_search_page(), *malformed_bodies),
        folder,
    )

    reason_counts = {
        "invalid_timestamp": 1,
        "missing_fields": 2,
        "null_id": 1,
        "unreadable_export": 4,
    }
    assert report == refresh.RefreshReport(2, 8, reason_counts)
    assert sorted(values(folder.read(layouts.VALID_HITS), "hit_index")) == [0, 1]
    assert sorted(values(folder.read(layouts.INVALID_HITS), "hit_index")) == [
        -1
    ] * 4 + [2, 3, 4, 5]


def test_refresh_overwrites_table_and_is_idempotent(spark, folder):
    write_rows(
        f"{folder.path}/error_logs.parquet",
        [{"id": "old", "record_time": NOW}],
        schema.ERROR_LOGS,
    )
    stack_trace = "Timeout\r\n\tat pool\n" * 5000
    exports_df = make_search_exports_df(
        spark,
        make_search_page(
            make_search_hit(error_details=stack_trace), make_search_hit(None)
        ),
        kind="error",
    ).union(
        make_search_exports_df(
            spark, make_search_page(make_search_hit("of another kind")), kind="Error"
        )
    )
    assert values(folder.read(layouts.ERROR_LOGS), "id") == ["old"]
    for _ in range(2):
        assert refresh.refresh_logs(
            exports_df, folder, "error"
        ) == refresh.RefreshReport(1, 1, {"null_id": 1})
        assert values(folder.read(layouts.ERROR_LOGS), "id", "error_details") == [
            ("h", stack_trace)
        ]
        assert folder.read(layouts.INVALID_HITS_BY_KIND["error"]).count() == 1


def test_daily_records_validate_required_fields(spark):
    body = [
        day(),
        None,
        json.dumps(day()),
        day(key=5),
        day(totalCount="9"),
        day(burnRate=None),
    ]
    records_df = read_daily_records(make_daily_pages_df(spark, body, [], {"error": 1}))
    assert values(records_df, "page_id", "record_index", "reason") == [
        (0, 0, None),
        (0, 1, "missing_record_key"),
        (0, 2, "missing_record_key"),
        (0, 3, "missing_record_key"),
        (0, 4, "missing_total_count"),
        (0, 5, "missing_burn_rate"),
        (2, -1, "unreadable_page"),
    ]


def test_mistyped_optional_field_is_nulled_without_rejecting_record(spark):
    mistyped_record = day(
        errorCount=[1],
        ebHealth=1,
        timestampStr=5,
        avgPercentiles={"95.0": "x", "99.0": 2},
        responseSlo=3,
    )
    row = collect_single_row(
        read_daily_records(make_daily_pages_df(spark, [mistyped_record]))
    )
    assert [row.error_count, row.eb_health, row.record_time, row.response_time_p95] == [
        None
    ] * 4
    assert (row.reason, row.response_time_p99, row.target_response_slo_sec) == (
        None,
        2,
        3,
    )


def test_daily_refresh_stores_every_field_and_reports_health(spark, folder, tmp_path):
    body = [
        day(burnRate=2.5, maxResponseTime=7, eBLeftCount=-3.0),
        day(1, ebHealth="UNHEALTHY"),
        {},
    ]
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "0.json").write_text(json.dumps(body, indent=1))
    for _ in range(2):
        report = refresh.refresh_daily_records(
            documents.read_daily_pages(spark, tmp_path / "pages"), folder
        )
        assert report == refresh.DailyRefreshReport(
            refresh.RefreshReport(2, 1, {"missing_record_key": 1}), 1, 1, 1
        )
    stored_df = folder.read(layouts.DAILY_RECORDS).orderBy("record_index")
    assert values(
        stored_df, "application_id", "response_time_max", "eb_left_count"
    ) == [(1, 7, -3), (1, None, None)]


def test_backlog_uses_latest_record_per_service(spark):
    first_page = [
        day(2, ebSloStatus="DRAFT"),
        day(1, ebSloStatus="APPROVED"),
        day(0, ebSloStatus="APPROVED"),
        day(1, ebSloStatus="DRAFT", transactionName="approved since"),
        day(0, ebSloStatus="APPROVED", transactionName="approved since"),
    ]
    second_page = [
        day(0, ebSloStatus="REJECTED"),
        day(0, ebSloStatus="UNDER_REVIEW", burnRate="n/a"),
        day(-1),
    ]
    backlog_df = slo_approval_backlog(
        make_daily_pages_df(spark, first_page, second_page)
    )
    assert collect_single_row(backlog_df) == (1, "a", "UNDER_REVIEW", ago(0), None, 2)


def test_backfill_prefers_hourly_rows_counts_skipped_input_and_is_idempotent(
    spark, folder
):
    folder.table(layouts.METRICS).append(
        make_df(spark, [hour(0, "a", error_count=11)] * 2)
    )
    records = [day(0), day(1), day(1, totalCount=10), day(2), day(timestampStr="x")]
    pages_df = make_daily_pages_df(spark, records, "[")
    for _ in range(2):
        report = backfill.backfill_daily_history(pages_df, folder, time_window_days=2)
        assert report == backfill.BackfillReport(
            3, unreadable_pages=1, unusable_records=1
        )
    history_df = folder.read(layouts.DAILY_HISTORY).orderBy("metric_date")
    assert values(
        history_df, "source", "total_requests", "requests_30d", "availability_30d"
    ) == [("daily", 9, 9, 100), ("daily", 10, 19, 100), ("hourly", 100, 110, 90)]
