"""Parse cron schedules and compute their previous and next fire times, without running a scheduler.

A schedule is ``USING CRON``, then minute, hour, day, month and weekday (0 to 6 from Sunday), then
an IANA time zone. A field lists numbers, three-letter names, ascending ranges ``a-b`` or ``*``, the
last two with an optional ``/step``. Unless day or weekday is ``*``, matching either is enough.

A schedule fires at every whole minute whose local time matches, so times skipped by a DST
transition do not fire and repeated times fire twice.
"""

from collections.abc import Sequence
from datetime import date, datetime
from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.columns import (
    ColumnOrName,
    all_not_null,
    to_column,
    with_pushdown_barrier,
)
from tallyward.functions.times import MINUTE, run_time_literal, resolve_run_time

# Cron fields in order, each mapped to (min value, max value, value names).
_FIELDS = {
    "minutes": (0, 59, ()),
    "hours": (0, 23, ()),
    "days": (1, 31, ()),
    "months": (1, 12, "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split()),
    "weekdays": (0, 6, "SUN MON TUE WED THU FRI SAT".split()),
}
_ITEM_PATTERN = r"\A(?:(\w+)|(?:\*|(\w+)-(\w+))(?:/(\d+))?)\z"

# The rarest date, February 29, occurs at least once every eight years.
_MAX_SEARCH_DAYS = 8 * 366 + 2
_MINUTES_PER_DAY = 24 * 60


def is_cron(schedule: ColumnOrName) -> Column:
    """Check whether a schedule starts with ``USING CRON``, without validating the rest."""
    return to_column(schedule).rlike(r"(?i)\A *USING +CRON")


def compute_cron_fire_times(
    checks_df: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compute ``previous_fire_at`` and ``next_fire_at`` for each distinct valid cron ``schedule``.

    These are the latest fire time at or before ``as_of`` and the earliest after it, or null if the
    schedule never fires. Each schedule is evaluated once, even if several checks share it.
    """
    as_of = resolve_run_time(as_of)
    today = (as_of.date() - date(1970, 1, 1)).days
    now = run_time_literal(as_of)
    past_days, future_days = (
        F.sequence(F.lit(today), F.lit(today + sign * _MAX_SEARCH_DAYS))
        for sign in (-1, 1)
    )

    def find_previous(acc: Column, day: Column) -> Column:
        return F.coalesce(
            acc, F.array_max(F.filter(_fire_times_on_day(day), lambda ts: ts <= now))
        )

    def find_next(acc: Column, day: Column) -> Column:
        return F.coalesce(
            acc, F.array_min(F.filter(_fire_times_on_day(day), lambda ts: ts > now))
        )

    null_timestamp = F.lit(None).cast("timestamp")
    return _parse_schedules(
        checks_df.filter(is_cron("schedule")).select("schedule").distinct()
    ).select(
        "schedule",
        F.aggregate(past_days, null_timestamp, find_previous).alias("previous_fire_at"),
        F.aggregate(future_days, null_timestamp, find_next).alias("next_fire_at"),
    )


def _parse_schedules(schedules_df: DataFrame) -> DataFrame:
    """Parse schedules into their field values and ``zone``, dropping invalid ones."""
    tokens = F.split(F.trim("schedule"), " +")
    raw_fields = {
        name: F.get(tokens, index) for index, name in enumerate([*_FIELDS, "zone"], 2)
    }
    fields = (
        _parse_field(raw_fields[name], *spec).alias(name)
        for name, spec in _FIELDS.items()
    )
    either_day = (raw_fields["days"] != "*") & (raw_fields["weekdays"] != "*")
    # Validate the IANA name against Python's list, then let Spark check that its JVM supports it.
    zones = F.lit(",".join(sorted(available_timezones())))
    zone = F.when(F.find_in_set(raw_fields["zone"], zones) > 0, raw_fields["zone"])
    parts = F.struct(*fields, either_day.alias("either_day"), zone.alias("zone"))
    zone_check = F.try_make_timestamp(*map(F.lit, (2000, 1, 1, 0, 0, 0)), F.col("zone"))
    return (
        schedules_df.filter(
            (F.size(tokens) == 8) & (F.upper(F.get(tokens, 1)) == "CRON")
        )
        .select("schedule", with_pushdown_barrier(parts).alias("parts"))
        .select("schedule", "parts.*")
        .filter(all_not_null(_FIELDS) & zone_check.isNotNull())
    )


def _parse_field(
    field: Column, min_value: int, max_value: int, names: Sequence[str]
) -> Column:
    """Expand a cron field into an array of values, or null if any item is invalid."""

    def parse_value(token: Column, default: int) -> Column:
        named_value = (
            F.nullifzero(F.find_in_set(F.upper(token), F.lit(",".join(names))))
            - 1
            + min_value
        )
        return F.when(token == "", default).otherwise(
            F.coalesce(token.try_cast("int"), named_value)
        )

    def expand_item(item: Column) -> Column:
        single, start, end, step = (
            F.regexp_extract(item, _ITEM_PATTERN, group) for group in (1, 2, 3, 4)
        )
        first = parse_value(F.concat(single, start), min_value)
        last = parse_value(F.concat(single, end), max_value)
        stride = F.when(step == "", 1).otherwise(
            F.least(step.try_cast("int"), F.lit(max_value + 1))
        )
        is_valid_range = (
            first.between(min_value, last) & (last <= max_value) & (stride > 0)
        )
        return F.when(
            item.rlike(_ITEM_PATTERN) & is_valid_range, F.sequence(first, last, stride)
        )

    return F.flatten(F.transform(F.split(field, ","), expand_item))


def _date_matches(day: Column) -> Column:
    dom_matches = F.array_contains("days", F.dayofmonth(day))
    dow_matches = F.array_contains("weekdays", F.dayofweek(day) - 1)
    day_matches = F.when(F.col("either_day"), dom_matches | dow_matches).otherwise(
        dom_matches & dow_matches
    )
    return F.array_contains("months", F.month(day)) & day_matches


def _fire_times_on_day(epoch_day: Column) -> Column:
    """Return the fire times on a UTC epoch day, or null if no local date within a day matches."""

    def matches_schedule(minute: Column) -> Column:
        epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
        utc_time = epoch + F.make_dt_interval(epoch_day, mins=minute)
        local_time = F.convert_timezone(F.lit("UTC"), F.col("zone"), utc_time)
        return (
            F.array_contains("minutes", F.minute(local_time))
            & F.array_contains("hours", F.hour(local_time))
            & _date_matches(local_time.cast("date"))
        )

    def minute_to_timestamp(minute: Column) -> Column:
        return F.timestamp_micros(
            (epoch_day.cast("long") * _MINUTES_PER_DAY + minute) * MINUTE
        )

    candidate_days = F.sequence(epoch_day - 1, epoch_day + 1)
    may_fire = F.exists(
        candidate_days, lambda day: _date_matches(F.date_from_unix_date(day))
    )
    minutes = F.filter(
        F.sequence(F.lit(0), F.lit(_MINUTES_PER_DAY - 1)), matches_schedule
    )
    return F.when(may_fire, F.transform(minutes, minute_to_timestamp))
