"""Timestamp arithmetic in integer microseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.columns import ColumnOrName, ceil_div, floor_div

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_UNIT_SECONDS = {"SECOND": 1, "MINUTE": 60, "HOUR": 3_600, "DAY": 86_400}
_INTERVAL = rf"(?i)\A *([0-9]{{1,6}}) +({'|'.join(_UNIT_SECONDS)})S? *\z"


def resolve_run_time(as_of: datetime | None = None) -> datetime:
    """Return ``as_of`` in UTC, defaulting to now. Naive datetimes are treated as UTC."""
    if as_of is None:
        return datetime.now(UTC)
    return as_of.astimezone(UTC) if as_of.tzinfo else as_of.replace(tzinfo=UTC)


def run_time_literal(as_of: datetime | None = None) -> Column:
    """Return :func:`resolve_run_time` as a literal so all stages and retries use the same time."""
    return F.lit(resolve_run_time(as_of))


def duration_to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), SECOND)


def ceil_minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the minutes from ``start`` to ``end``, rounded up."""
    return ceil_div(micros_between(start, end), MINUTE)


def add_micros(timestamp: ColumnOrName, micros: Column) -> Column:
    """Add ``micros`` microseconds to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(floor_div(F.unix_micros(timestamp), DAY).cast("int"))


def window_start(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the start of the UTC tumbling window of ``duration`` that contains ``timestamp``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(duration_to_micros(duration)))
    )


def to_iso_string(timestamp: ColumnOrName) -> Column:
    """Format ``timestamp`` as an ISO 8601 string with microseconds and a UTC offset."""
    return F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def schedule_seconds(schedule: ColumnOrName) -> Column:
    """Parse an interval such as ``15 MINUTE`` or ``2 hours`` into seconds, or null if invalid."""
    amount = F.regexp_extract(schedule, _INTERVAL, 1).try_cast("long")
    unit = F.upper(F.regexp_extract(schedule, _INTERVAL, 2))
    unit_seconds = F.create_map(
        *(F.lit(part) for entry in _UNIT_SECONDS.items() for part in entry)
    )
    return F.when(amount > 0, amount * F.try_element_at(unit_seconds, unit))
