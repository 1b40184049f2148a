"""Uniqueness checks that detect duplicate keys. All key comparisons are null-safe.

Counts are partially aggregated before the shuffle, so even a heavily skewed key shuffles only one
row per task.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.columns import ColumnOrName, columns_except, union_all
from tallyward.functions.text import hash_if_long, row_filter, build_shared_scan
from tallyward.functions.times import run_time_literal, to_utc_date
from tallyward.functions.variants import variant_object
from tallyward.functions.verdicts import passes_if
from tallyward.schemas import STRING


def uniqueness_result() -> Column:
    """Return a verdict column that passes when ``duplicated_keys`` is zero."""
    return passes_if(F.col("duplicated_keys") == 0)


def uniqueness_details(key_text: ColumnOrName) -> Column:
    """Build the details object stored in the result history for a uniqueness check."""
    return variant_object(
        NUM_DUPLICADOS="duplicated_keys", CLAVES=key_text, TOTAL_ROWS="total_rows"
    )


def count_rows_by_key(
    rows: DataFrame, keys: Sequence[ColumnOrName], **aggs: Column
) -> DataFrame:
    """Return ``row_count`` per key, followed by any additional aggregates."""
    extra_aggs = [agg.alias(name) for name, agg in aggs.items()]
    return rows.groupBy(*keys).agg(F.count("*").alias("row_count"), *extra_aggs)


def duplicate_keys(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    where: str | None = None,
    **aggs: Column,
) -> DataFrame:
    """Return :func:`count_rows_by_key` for keys duplicated among the rows matching ``where``."""
    return count_rows_by_key(rows.filter(row_filter(where)), keys, **aggs).filter(
        "row_count > 1"
    )


def select_key_parts(rows: DataFrame, key_text: str, **extra_cols: Column) -> DataFrame:
    """Select the key components as ``part_0``, ``part_1``, etc., followed by ``extra_cols``.

    ``key_text`` is a comma-separated list of SQL expressions, which may themselves contain commas.
    """
    key = F.expr(f"struct({key_text}\n)")
    # Analyzing the groupBy rejects aggregates in the key. Flatten the struct for faster grouping.
    num_parts = len(rows.groupBy(key).count().schema[0].dataType)
    struct_df = rows.select(key, *extra_cols.values()).toDF("key", *extra_cols)
    return struct_df.select("key.*", *extra_cols).toDF(
        *(f"part_{n}" for n in range(num_parts)), *extra_cols
    )


def measure_uniqueness(
    rows: DataFrame, key_text: str, wheres: Sequence[str | None]
) -> DataFrame:
    """Compute ``duplicated_keys`` and ``total_rows`` for each filter in one scan and shuffle.

    ``probe`` is the filter's index. ``duplicated_keys`` counts keys, not their surplus rows. Long
    strings are compared by hash to avoid shuffling large text values.
    """
    scanned, filters = build_shared_scan(rows, wheres)
    filter_flags = {f"kept_{index}": cond for index, cond in enumerate(filters)}
    keyed_df = select_key_parts(scanned, key_text, **filter_flags)
    string_cols = [field.name for field in keyed_df.schema if field.dataType == STRING]
    metrics = [
        F.struct(
            F.lit(index).alias("probe"),
            F.count_if(F.col(name) > 1).alias("duplicated_keys"),
            F.zeroifnull(F.sum(name)).alias("total_rows"),
        )
        for index, name in enumerate(filter_flags)
    ]
    return (
        keyed_df.withColumns({name: hash_if_long(name) for name in string_cols})
        .groupBy(*columns_except(keyed_df, filter_flags))
        .agg(*(F.count_if(name).alias(name) for name in filter_flags))
        .agg(F.array(*metrics).alias("measures"))
        .select(F.inline("measures"))
    )


def check_uniqueness(
    rows: DataFrame,
    key_text: str,
    where: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return a one-row uniqueness verdict for a single, composite or computed key ``key_text``."""
    return measure_uniqueness(rows, key_text, [where]).select(
        uniqueness_result().alias("result"),
        "duplicated_keys",
        F.lit(key_text).alias("key_text"),
        "total_rows",
        run_time_literal(as_of).alias("executed_at"),
    )


def get_first_two_occurrences(
    rows: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return the two earliest rows for each key, numbered in ``occurrence``.

    Spark applies the rank limit within each task before the shuffle, so hot keys shuffle few rows.
    """
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(time_col))
    return rows.withColumn("occurrence", F.row_number().over(window)).filter(
        "occurrence <= 2"
    )


def backfill_uniqueness(
    rows: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Backfill the end-of-day uniqueness verdict for each load day of an append-only table.

    A key becomes a duplicate on the day of its second row, so days need not be checked separately.
    """
    loads = rows.filter(F.isnotnull(time_col)).select(
        *keys, to_utc_date(time_col).alias("load_day")
    )
    second_rows = get_first_two_occurrences(loads, keys, "load_day").filter(
        "occurrence = 2"
    )
    new_duplicates = second_rows.groupBy("load_day").agg(
        F.count("*").alias("newly_duplicated")
    )
    daily_counts = (
        count_rows_by_key(loads, ["load_day"])
        .join(new_duplicates, "load_day", "left")
        .fillna(0)
    )
    # Only one row per calendar day remains, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("load_day")
    return daily_counts.select(
        "load_day",
        F.sum("row_count").over(cumulative_window).alias("total_rows"),
        F.sum("newly_duplicated").over(cumulative_window).alias("duplicated_keys"),
        "newly_duplicated",
    ).withColumn("result", uniqueness_result())


def find_new_duplicates(
    prior_counts: DataFrame, new_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find non-unique keys in a new load, using its key counts and those of prior loads.

    ``kind`` is ``WITHIN_LOAD``, ``AGAINST_EARLIER`` or ``ALREADY_DUPLICATED`` for a key with zero,
    one or multiple prior rows, respectively.
    """
    counts = union_all(
        [
            prior_counts.withColumnRenamed("row_count", "earlier_rows"),
            new_counts.withColumnRenamed("row_count", "new_rows"),
        ]
    )
    earlier_rows = F.col("earlier_rows")
    kind = F.when(earlier_rows == 0, "WITHIN_LOAD").when(
        earlier_rows == 1, "AGAINST_EARLIER"
    )
    return (
        counts.groupBy(*keys)
        .agg(
            F.zeroifnull(F.sum("earlier_rows")).alias("earlier_rows"),
            F.sum("new_rows").alias("new_rows"),
        )
        .filter(earlier_rows + F.col("new_rows") > 1)
        .withColumn("kind", kind.otherwise("ALREADY_DUPLICATED"))
    )
