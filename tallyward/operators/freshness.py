"""Freshness checks: verify that the latest timestamp in a table or group is within an SLA."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tallyward.functions.columns import ColumnOrName, ceil_div
from tallyward.functions.text import build_shared_scan
from tallyward.functions.times import (
    MINUTE,
    run_time_literal,
    to_iso_string,
    duration_to_micros,
    micros_between,
    seconds_between,
    add_micros,
)
from tallyward.functions.variants import variant_object
from tallyward.functions.verdicts import ERROR, is_fresh, passes_if
from tallyward.operators.sequences import OrderedWindow, apply_ordered_window
from tallyward.operators.skew import lookup_join
from tallyward.sources.workspace import materialize


def freshness_result(now: ColumnOrName) -> Column:
    """Check ``max_date`` against ``sla_minutes``. Future timestamps pass; null timestamps fail."""
    return passes_if(is_fresh("max_date", "sla_minutes", now))


def freshness_details() -> Column:
    """Build the details stored in the history for a freshness result."""
    return variant_object(
        MAX_DATE=to_iso_string("max_date"),
        SLA_MINUTES="sla_minutes",
        TOTAL_ROWS="total_rows",
    )


def measure_freshness(
    df: DataFrame, probes: Sequence[tuple[str, str | None]]
) -> DataFrame:
    """Compute ``max_date`` and ``total_rows`` for each (time expression, filter) pair in one scan.

    ``probe`` is the pair's index. Dates are treated as midnight and timestamps without a time zone
    as UTC. Rows that match no filter are skipped in the scan.
    """
    scan_df, filters = build_shared_scan(df, [where for _, where in probes])
    measures = [
        F.struct(
            F.lit(index).alias("probe"),
            _max_timestamp(df, expression, predicate).alias("max_date"),
            F.count_if(predicate).alias("total_rows"),
        )
        for index, ((expression, _), predicate) in enumerate(zip(probes, filters))
    ]
    return scan_df.agg(F.array(*measures).alias("measures")).select(
        F.inline("measures")
    )


def _max_timestamp(df: DataFrame, expression: str, predicate: Column) -> Column:
    return as_timestamp(
        df.filter(predicate), expression, F.max(F.when(predicate, F.expr(expression)))
    )


def as_timestamp(df: DataFrame, expression: str, value: Column) -> Column:
    """Cast ``value`` from the type of ``expression`` to a timestamp, defaulting to UTC."""
    types = [field.dataType for field in df.select(F.expr(expression)).schema]
    if types == [TimestampType()]:
        return value
    if types in ([DateType()], [TimestampNTZType()]):
        return F.concat(value.cast("timestamp_ntz").cast("string"), F.lit("Z")).cast(
            "timestamp"
        )
    raise ValueError(f"Not a date or a time: {expression}")


def check_freshness(
    df: DataFrame,
    time: str,
    sla_minutes: int,
    where: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Check the maximum of the SQL expression ``time`` against the SLA; return one result row."""
    return (
        measure_freshness(df, [(time, where)])
        .withColumn("sla_minutes", F.lit(sla_minutes).cast("long"))
        .withColumn("executed_at", run_time_literal(as_of))
        .withColumn("result", freshness_result("executed_at"))
        .select("result", "max_date", "sla_minutes", "total_rows", "executed_at")
    )


def measure_freshness_by_group(df: DataFrame, key: str, time: str) -> DataFrame:
    """Compute ``max_date`` and ``total_rows`` per ``key``. Also supports streaming DataFrames."""
    return df.groupBy(key).agg(
        F.max(time).alias("max_date"), F.count("*").alias("total_rows")
    )


def freshness_by_group(
    metrics_df: DataFrame, slas_df: DataFrame, key: str, as_of: datetime | None = None
) -> DataFrame:
    """Check the output of :func:`measure_freshness_by_group` against each group's ``sla_minutes``.

    Every row of ``slas_df`` gets a result: a group with no data fails and a null SLA is an error.
    """
    result = F.when(F.isnull("sla_minutes"), ERROR).otherwise(
        freshness_result(run_time_literal(as_of))
    )
    return slas_df.join(metrics_df, key, "left").select(
        key,
        "sla_minutes",
        "max_date",
        F.zeroifnull("total_rows").alias("total_rows"),
        result.alias("result"),
    )


def backfill_freshness(
    df: DataFrame,
    slas_df: DataFrame,
    key: str,
    time: str,
    first_run: datetime,
    last_run: datetime,
    every: timedelta,
) -> DataFrame:
    """Backfill each group's freshness results for runs at a fixed interval.

    Each row is assigned to the first run at or after its timestamp, and the runs are then
    aggregated cumulatively, so the table is scanned once regardless of the number of runs.
    """
    step = duration_to_micros(every)
    last_index = (last_run - first_run) // every
    run_index = F.greatest(
        ceil_div(micros_between(run_time_literal(first_run), time), step), F.lit(0)
    )
    arrivals_df = (
        df.filter(F.col(time) <= run_time_literal(last_run))
        .groupBy(key, run_index.alias("run"))
        .agg(F.max(time).alias("newest"), F.count("*").alias("arrived"))
    )
    runs_df = slas_df.filter(F.isnotnull("sla_minutes")).select(
        key,
        "sla_minutes",
        F.explode(F.sequence(F.lit(0), F.lit(last_index).cast("long"))).alias("run"),
    )
    cumulative_window = Window.partitionBy(key).orderBy("run")
    return (
        runs_df.join(arrivals_df, [key, "run"], "left")
        .select(
            key,
            "sla_minutes",
            add_micros(run_time_literal(first_run), F.col("run") * step).alias(
                "executed_at"
            ),
            F.max("newest").over(cumulative_window).alias("max_date"),
            F.sum(F.zeroifnull("arrived")).over(cumulative_window).alias("total_rows"),
        )
        .withColumn("result", freshness_result("executed_at"))
        .drop("sla_minutes")
    )


def find_time_gaps(df: DataFrame, key: str, time: str) -> DataFrame:
    """Pair each group's distinct timestamps, ``pause_from``, with the next, ``pause_until``.

    ``pause_until`` is null for the latest timestamp. Rows arrive in batches that share timestamps,
    so the distinct values are materialized first and the table is read only once.
    """

    def add_next_timestamp(
        timestamps_df: DataFrame, descending_window: OrderedWindow
    ) -> DataFrame:
        return descending_window.with_previous(timestamps_df, pause_until="pause_from")

    arrivals_df = materialize(
        df.select(key, F.col(time).alias("pause_from")).dropna().distinct()
    )
    return apply_ordered_window(
        arrivals_df, [key], -F.unix_micros("pause_from"), add_next_timestamp
    )


def find_stale_intervals(
    df: DataFrame,
    slas_df: DataFrame,
    key: str,
    time: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the exact intervals during which each group breached its freshness SLA.

    For an ongoing breach, ``stale_until`` is null and ``stale_seconds`` counts up to ``as_of``.
    """
    now = run_time_literal(as_of)
    gap_end = F.coalesce("pause_until", now)
    deadline = add_micros("pause_from", F.col("sla_minutes").cast("long") * MINUTE)
    gaps_df = find_time_gaps(df.filter(F.col(time) <= now), key, time)
    return (
        lookup_join(gaps_df, slas_df.select(key, "sla_minutes"), [key])
        .filter(~is_fresh("pause_from", "sla_minutes", gap_end))
        .select(
            key,
            deadline.alias("stale_from"),
            F.col("pause_until").alias("stale_until"),
            seconds_between(deadline, gap_end).alias("stale_seconds"),
        )
    )
