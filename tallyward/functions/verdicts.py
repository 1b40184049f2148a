"""Rules for deriving check verdicts from metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.columns import ColumnOrName, to_column
from tallyward.functions.times import ceil_minutes_between

FRESHNESS, UNIQUENESS, CONSISTENCY = CHECK_TYPES = (
    "FRESHNESS",
    "UNIQUENESS",
    "CONSISTENCY",
)

# Passed, failed and not evaluated, in order of increasing severity.
OK, KO, ERROR = VERDICTS = ("OK", "KO", "ERROR")

# The default applies when a definition omits its threshold; the fallback when it is invalid.
DEFAULT_THRESHOLD = 0.05
FALLBACK_THRESHOLD = 0.01


def passes_if(condition: Column) -> Column:
    """Return ``OK`` where ``condition`` is true, and ``KO`` where it is false or null."""
    return F.when(condition, OK).otherwise(KO)


def fails_if(condition: Column) -> Column:
    """Return ``KO`` where ``condition`` is true, and ``OK`` where it is false or null."""
    return F.when(condition, KO).otherwise(OK)


def severity(verdict: ColumnOrName) -> Column:
    """Map ``OK`` to 0, ``KO`` to 1, ``ERROR`` to 2 and anything else to null."""
    verdict = to_column(verdict)
    return F.when(verdict == OK, 0).when(verdict == KO, 1).when(verdict == ERROR, 2)


def severity_to_verdict(level: ColumnOrName) -> Column:
    """Map a severity level to its verdict; the inverse of :func:`severity`."""
    return F.get(F.lit(list(VERDICTS)), level)


def is_fresh(
    latest_timestamp: ColumnOrName, sla_minutes: ColumnOrName, now: ColumnOrName
) -> Column:
    """Check that ``latest_timestamp`` is at most ``sla_minutes`` old at ``now``, to the microsecond.

    Converts the age to minutes rather than the SLA to microseconds to avoid overflow on large SLAs.
    """
    return ceil_minutes_between(latest_timestamp, now) <= to_column(sla_minutes)


def relative_difference(source: ColumnOrName, target: ColumnOrName) -> Column:
    """Return ``|source - target| / |source|``.

    The result is null if either value is null, 0 if both are zero and 1 if only one is zero.
    """
    source = to_column(source).cast("double")
    target = to_column(target).cast("double")
    return (
        F.when(source == 0, (target != 0).cast("double"))
        .when(target == 0, (source != 0).cast("double"))
        .otherwise(F.abs(source - target) / F.abs(source))
    )


def effective_threshold(threshold: ColumnOrName) -> Column:
    """Return the configured threshold, or the fallback if it is null, NaN, zero or negative."""
    threshold = to_column(threshold)
    return F.when(~F.isnan(threshold) & (threshold > 0), threshold).otherwise(
        FALLBACK_THRESHOLD
    )
