"""Date and time helpers for UTC timestamps stored as TIMESTAMP_NTZ.

`date_trunc`, `window` and `timestamp_millis` use the session time zone and shift timestamps that
fall in a daylight-saving gap. These helpers give the same results in every session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    hour,
    lit,
    minute,
    pmod,
    replace,
    rpad,
    timestamp_add,
    unix_date,
    when,
)

# Sentinel for rows whose timestamp could not be parsed.
EPOCH = datetime(1970, 1, 1)

_YEAR_10000_MILLIS = 253_402_300_800_000
_DIGITS = r"\A[0-9]+\z"
_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z?\z"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC; naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return as_utc(datetime.now(UTC))


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a literal that Spark can push down to a scan."""
    return expr(timestamp_literal_sql(dt))


def timestamp_literal_sql(dt: datetime) -> str:
    """Return the SQL string form of `timestamp_literal`."""
    return f"TIMESTAMP_NTZ '{as_utc(dt).isoformat()}'"


def has_timestamp(column: str = "timestamp") -> Column:
    """Check whether a row has a known timestamp rather than the `EPOCH` sentinel."""
    return col(column) != timestamp_literal(EPOCH)


def utc_date(column: str = "timestamp") -> Column:
    """Return the UTC date of a timestamp."""
    return col(column).cast("date")


def to_epoch_hour(column: str = "timestamp") -> Column:
    """Convert a timestamp to whole hours since the epoch, so consecutive hours differ by one."""
    return unix_date(utc_date(column)) * 24 + hour(column)


def hour_start(epoch_hour: Column) -> Column:
    """Convert a `to_epoch_hour` value to the timestamp at the start of that hour."""
    return timestamp_add("HOUR", epoch_hour, timestamp_literal(EPOCH))


def window_start(column: str, minutes: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains a timestamp."""
    epoch_minute = to_epoch_hour(column).cast("long") * 60 + minute(column)
    return timestamp_add(
        "MINUTE",
        epoch_minute - pmod(epoch_minute, lit(minutes)),
        timestamp_literal(EPOCH),
    )


def from_epoch_millis(text: Column) -> Column:
    """Parse ASCII digits as epoch milliseconds; null for other text or years after 9999."""
    millis = text.try_cast("long")
    is_valid = text.rlike(_DIGITS) & (millis < _YEAR_10000_MILLIS)
    return timestamp_add(
        "MILLISECOND", when(is_valid, millis), timestamp_literal(EPOCH)
    )


def from_iso_text(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss` with optional fractional seconds and `Z`; null if invalid."""
    return when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def to_iso_text(timestamp: Column) -> Column:
    """Format as `yyyy-MM-ddTHH:mm:ss`, appending six-digit microseconds only if non-zero."""
    text = replace(timestamp.cast("string"), lit(" "), lit("T"))
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)
