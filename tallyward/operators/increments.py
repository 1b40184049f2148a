"""Filters that prune a large stored history to the rows an incoming batch can affect."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyward.functions.columns import any_of
from tallyward.schemas import TIMESTAMP
from tallyward.sources.sizes import fits_broadcast, is_known_empty


def filter_to_incoming_ranges(
    stored: DataFrame, incoming: DataFrame, col_name: str
) -> DataFrame:
    """Filter ``stored`` to rows whose ``col_name`` falls in the ranges covered by ``incoming``.

    Nulls are kept if ``incoming`` has any. Bounds are collected first to allow predicate pushdown:
    if the column increases over time, as ids and timestamps do, most stored files are skipped.
    Integers and timestamps are bucketed by log2 of their distance from the maximum, giving at most
    65 ranges, so a very late row only adds its own range to the scan rather than all later history.
    """
    if is_known_empty(stored):
        return stored
    # Collect timestamps as epoch microseconds: Python's local times are ambiguous when DST ends.
    data_type = incoming.schema[col_name].dataType
    value = F.unix_micros(col_name) if data_type == TIMESTAMP else F.col(col_name)
    lateness_bucket = F.lit(None)
    if data_type == TIMESTAMP or isinstance(data_type, IntegralType):
        max_value = incoming.agg(F.max(value).cast("double")).first()[0]
        lateness_bucket = F.floor(F.log2(F.lit(max_value) - value + 1))
    ranges = (
        incoming.groupBy(value.isNull(), lateness_bucket)
        .agg(F.min(value), F.max(value))
        .collect()
    )

    def build_range_filter(is_null: bool, _: int | None, *bounds: Any) -> Column:
        typed_bounds = (
            F.timestamp_micros(F.lit(b)) if data_type == TIMESTAMP else b
            for b in bounds
        )
        return F.isnull(col_name) if is_null else F.col(col_name).between(*typed_bounds)

    return stored.filter(
        any_of([F.lit(False), *(build_range_filter(*bounds) for bounds in ranges)])
    )


def prefilter_by_incoming_keys(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``stored`` rows with a null-safe key match in ``incoming``.

    Rows are first pruned by the ranges of the first key column. If the incoming key hashes fit in
    a broadcast, a semi join filters the rest, so a small batch never shuffles the history.
    """
    in_range = filter_to_incoming_ranges(stored, incoming, keys[0])
    key_hashes = incoming.select(F.xxhash64(*keys).alias("_wanted"))
    if not fits_broadcast(key_hashes):
        return in_range
    return in_range.join(
        F.broadcast(key_hashes), F.xxhash64(*keys) == F.col("_wanted"), "left_semi"
    )
