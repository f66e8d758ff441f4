"""Synthetic edge-case tables that share only their schemas with the sample data.

One skewed name accounts for a third of the rows, timestamps are not hour-aligned and often tie,
counts are fractional, values can be negative, and statuses include unexpected values.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from emberline import schema
from emberline.functions.times import EPOCH
from tests.builders import as_body, to_epoch_millis, make_record, write_rows

LATEST = datetime(2024, 3, 10, 2, 41, 7, 250_000)

_NAMES = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "it's",
    '"{x}"\\',
    "\U0001f525",
    "～",
    *map("s{}".format, range(25)),
]
_CODES = [None, "", "500", "500 ", "500,503", "404", "timeout"]
_STATUSES = {
    "health": [
        schema.HEALTHY,
        schema.UNHEALTHY,
        schema.UNHEALTHY,
        "",
        "healthy",
        "UNKNOWN",
    ],
    "severity": [schema.GREEN, schema.RED, "", "#fd346e", "#FFAA00"],
}


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    generator = _RandomRowGenerator(seed)
    tables = {
        "transaction_metrics": (
            schema.METRICS,
            generator.with_copies(generator.stored_row, 1500),
        ),
        "service_logs": (
            schema.SERVICE_LOGS,
            generator.with_copies(generator.service_log, 400),
        ),
        "error_logs": (
            schema.ERROR_LOGS,
            generator.with_copies(generator.error_log, 900),
        ),
        "series_messages": (schema.MESSAGES, map(generator.message, range(-20, 100))),
        "api_responses": (schema.RESPONSES, map(generator.response, range(12))),
        "daily_pages": (schema.DAILY_PAGES, map(generator.page, range(12))),
        "search_exports": (schema.SEARCH_EXPORTS, map(generator.export, range(12))),
        "comparison_requests": (
            schema.COMPARISON_REQUESTS,
            map(generator.request, range(30)),
        ),
    }
    for name, (columns, rows) in tables.items():
        write_rows(output_dir / f"{name}.parquet", list(rows), columns)


class _RandomRowGenerator(random.Random):
    def with_copies(self, make_row, count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        return rows + self.choices(rows, k=count // 10) + rows[:1] * (count // 5)

    def name(self) -> str:
        skewed_index = min(self.randrange(len(_NAMES)) for _ in range(2))
        return "GET /health" if self.random() < 1 / 3 else _NAMES[skewed_index]

    def time(self, hours: int = 400) -> datetime:
        boundary_hours = self.choice([0, 0.5, 1, 4, 24, 7 * 24, 12 * 24, 14 * 24])
        random_hours = self.randrange(self.choice([6, hours]) * 3) / 3
        age = timedelta(hours=boundary_hours if self.random() < 0.15 else random_hours)
        return LATEST - age - timedelta(milliseconds=self.random() < 0.1)

    def tying_time(self) -> datetime:
        return LATEST + timedelta(seconds=self.randrange(3))

    def sometimes(self, value):
        return None if self.random() < 0.15 else value

    def value(self, column: str, dtype: str):
        if dtype == "string":
            return self.choice(
                _STATUSES.get(column.rpartition("_")[2], ["", "x", "17", "true"])
            )
        if dtype == "boolean":
            return self.random() < 0.5
        if dtype != "double":
            return (
                self.choice([0, 1, 1, 2**40])
                if dtype == "bigint"
                else self.randint(-1, 12)
            )
        if column in ("short_target_slo", "aspirational_slo"):
            return self.choice([0, 0, 0, -1, 0.5, 2, 98, 99.9])
        if column.endswith("_count"):
            return self.choice([0, self.randrange(4000) / 8, self.randrange(2**33)])
        scale = (
            1 if "time" in column or "percentile" in column or "slo" in column else 40
        )
        return self.choice([0, -0.1, 1, 1, 1, 1]) * self.lognormvariate(0, 1) * scale

    def stored_row(self) -> dict:
        timestamp = self.choices(
            [self.time(), EPOCH, EPOCH + timedelta(minutes=9)], [96, 3, 1]
        )[0]
        return {
            **{
                column: self.value(column, dtype)
                for column, dtype in schema.METRICS.items()
            },
            "transaction_name": self.name(),
            "timestamp": timestamp,
            "timestamp_str": to_epoch_millis(timestamp),
            "ingestion_time": self.tying_time(),
        }

    def item(self) -> dict:
        row = self.stored_row()
        fields = {field.json_key: row[field.column] for field in schema.ITEM_FIELDS}
        fields["avgPercentiles"] = {
            f.json_key: row[f.column] for f in schema.PERCENTILE_FIELDS
        }
        return {
            key: self.sometimes(value)
            for key, value in fields.items()
            if self.random() < 0.97
        }

    def series_record(self) -> dict:
        items = (self.item() for _ in range(self.randrange(12)))
        return make_record(*items, name=self.sometimes(self.name()))

    def message(self, message_id: int) -> dict:
        payload = self.sometimes(as_body(self.series_record()))
        return {
            "message_id": message_id,
            "published_at": self.tying_time(),
            "payload": payload,
        }

    def response(self, response_id: int) -> dict:
        records = [self.sometimes(self.series_record()) for _ in range(6)]
        body = self.choice(
            [records, {"data": records}, {"series": records}, records[0]]
        )
        return {
            "response_id": response_id,
            "application_id": 1,
            "fetched_at": LATEST,
            "body": as_body(body),
        }

    def page(self, page_id: int) -> dict:
        records = [
            {
                **self.item(),
                "transactionName": self.name(),
                "ebSloStatus": self.choice(
                    ["APPROVED", "approved", "DRAFT", "", None, 1]
                ),
                "burnRate": self.choice([0, 2.5, "3", None]),
            }
            for _ in range(20)
        ]
        return {
            "page_id": page_id,
            "application_id": page_id % 2,
            "page_number": 0,
            "fetched_at": self.tying_time(),
            "body": as_body(records),
        }

    def log_row(self, hours: int, **fields) -> dict:
        nullable_fields = {"service_name": self.name(), **fields}
        row = {
            column: self.sometimes(value) for column, value in nullable_fields.items()
        }
        return {"id": str(self.randrange(50)), "record_time": self.time(hours), **row}

    def service_log(self) -> dict:
        numeric_columns = {
            c: t for c, t in schema.SERVICE_LOGS.items() if t in ("bigint", "double")
        }
        return self.log_row(
            1, **{c: self.value(c, dtype) for c, dtype in numeric_columns.items()}
        )

    def error_log(self) -> dict:
        return self.log_row(
            400,
            error_codes=self.choice(_CODES),
            error_count=self.randrange(3),
            error_details=self.choice(["", "null", "line\nline"]),
        )

    def export(self, export_id: int) -> dict:
        log_kind, make_row = self.choice(
            [("service", self.service_log), ("error", self.error_log)]
        )

        def make_hit_fields() -> dict:
            return make_row() | {"record_time": self.sometimes(self.time().isoformat())}

        hits = [
            {
                "_id": self.sometimes("h"),
                "_source": {"scripted_metric": self.sometimes(make_hit_fields())},
                "fields": self.sometimes(
                    {column: [value] for column, value in make_hit_fields().items()}
                ),
            }
            for _ in range(25)
        ]
        body = as_body({"hits": {"hits": hits}})
        return {
            "export_id": export_id,
            "log_kind": log_kind,
            "exported_at": LATEST,
            "body": body,
        }

    def request(self, request_id: int) -> dict:
        names = [self.sometimes(self.name()) for _ in range(self.randrange(6))]
        return {
            "request_id": request_id,
            "requested_at": LATEST,
            "service_names": self.sometimes(names),
        }
