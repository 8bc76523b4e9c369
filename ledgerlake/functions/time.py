"""Time parsing and UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.column import Column as _Column

# ISO 8601 instant: date, 'T' or one blank, time, optional fraction, optional 'Z' or +-hh:mm.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
MICROS_PER_DAY = 86_400_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(text: str | Column) -> Column:
    """Parse ISO 8601 text to an instant; text without an offset is UTC; anything else is NULL.

    The strict shape check rejects the looser forms Spark's cast would accept; the conversion
    itself is Spark's built-in string-to-timestamp cast, which also turns impossible calendar
    values (Feb 30, hour 24) into NULL. Text without an offset gets an explicit 'Z', so the
    result is the same in every session time zone.
    """
    s = _col(text)
    has_offset = s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")
    normalized = F.when(s.rlike(ISO_TIMESTAMP_PATTERN),
                        F.when(has_offset, s).otherwise(F.concat(s, F.lit("Z"))))
    return normalized.try_cast("timestamp")


def parse_iso_date(text: str | Column) -> Column:
    """Parse `yyyy-MM-dd` text to a date; other text, impossible dates included, is NULL."""
    s = _col(text)
    return F.when(s.rlike(ISO_DATE_PATTERN), s).try_cast("date")


def as_timestamp(c: str | Column, dtype) -> Column:
    """Parse text columns as ISO instants and leave columns that are already timestamps alone."""
    from pyspark.sql.types import StringType

    return parse_iso_timestamp(c) if isinstance(dtype, StringType) else _col(c).cast("timestamp")


def _floor_div(a: Column, b: int) -> Column:
    return (a - F.pmod(a, F.lit(b))) / F.lit(b)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(_floor_div(micros, MICROS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Start of the UTC hour of an instant; a finer sequence cell than the day for keys that
    receive a large share of their rows within one day."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_midnight(d: str | Column) -> Column:
    """Instant of midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY))


def utc_wall_time(ts: str | Column) -> Column:
    """The UTC wall-clock time of an instant as a timestamp without time zone."""
    epoch_ntz = F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch_ntz)


def instant(value: datetime | str | Column) -> Column:
    """A timestamp literal for a Python datetime (naive means UTC), ISO text, or a Column."""
    if isinstance(value, _Column):
        return value
    if isinstance(value, str):
        return parse_iso_timestamp(F.lit(value))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")


def utc(value: datetime | str) -> datetime:
    """Normalise a parameter to an aware UTC datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)
