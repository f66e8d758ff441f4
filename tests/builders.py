"""Builders for synthetic test rows, messages and documents."""

import json
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from emberline import schema
from emberline.functions.times import EPOCH

NOW = datetime(2025, 3, 10, 23)
CART = "GET /cart"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_DEFAULTS_BY_TYPE = {"string": "", "boolean": False, "timestamp_ntz": NOW}


def ago(hours: float) -> datetime:
    return NOW - timedelta(hours=hours)


def hour(hours_ago: float = 0, name: str = CART, **values) -> dict:
    """Build an hourly metrics row with SLO targets of 98% and 1 s, and defaults for other columns."""
    return {
        **{
            column: _DEFAULTS_BY_TYPE.get(dtype, 0)
            for column, dtype in schema.METRICS.items()
        },
        "transaction_name": name,
        "application_id": 1,
        "timestamp": ago(hours_ago),
        "short_target_slo": 98,
        "response_slo": 1,
        "total_count": 100,
        **values,
    }


def make_series(name: str = CART, **columns) -> list[dict]:
    """Build consecutive hourly rows ending at `NOW` from equal-length lists of column values."""
    rows = list(zip(*columns.values(), strict=True))
    return [
        hour(len(rows) - 1 - index, name, **dict(zip(columns, row, strict=True)))
        for index, row in enumerate(rows)
    ]


def to_epoch_millis(timestamp: datetime) -> str:
    return str((timestamp - EPOCH) // timedelta(milliseconds=1))


def item(hours_ago: float = 0, **keys) -> dict:
    """Build a series item in the upstream payload format."""
    return {
        "applicationId": 1,
        "timestampStr": to_epoch_millis(ago(hours_ago)),
        "shortTargetSLO": 98,
        **keys,
    }


def make_record(*items: dict, name: str = CART) -> dict:
    return {"transactionName": name, "transactionSeries": list(items)}


def message(message_id: int, payload, minutes_later: int = 0) -> dict:
    """Build a topic message. Dict and list payloads become JSON; strings and None are unchanged."""
    return {
        "message_id": message_id,
        "published_at": NOW + timedelta(minutes=minutes_later),
        "payload": as_body(payload),
    }


def as_body(document) -> str | None:
    return json.dumps(document) if isinstance(document, dict | list) else document


def make_arrow_table(rows: list[dict], columns: schema.Columns) -> pa.Table:
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_df(
    spark, rows: list[dict], columns: schema.Columns = schema.METRICS
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, columns), schema.ddl(columns))


def write_rows(
    path, rows: list[dict], columns: schema.Columns = schema.METRICS
) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, columns), path)


def collect_by_service(df: DataFrame) -> dict:
    return {row.service_name: row for row in df.collect()}


def collect_single_row(df: DataFrame):
    (row,) = df.collect()
    return row


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or multiple columns as tuples, preserving row order."""
    rows = df.select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


@contextmanager
def configured(spark, settings: dict):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
