"""Skew-aware window operations that never shuffle all rows of a hot key into one task.

A window partitioned by key sorts all rows of a key in a single task, which is fine without skew.
Rows of hot keys are range-partitioned into slices at quantiles of the ordering column, so bursty
data splits as evenly as uniform data. Slices are processed in parallel and exchange only a few rows.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyward.functions.columns import union_all
from tallyward.operators.skew import HotKeys

type Derivation = Callable[[DataFrame, WindowSpec], DataFrame]


class OrderedWindow:
    """Window functions partitioned by ``keys`` and ordered by the integer column ``order_col``."""

    def __init__(self, keys: Sequence[str], order_col: Column):
        self._keys = list(keys)
        self._position = order_col
        self._whole_key = Window.partitionBy(*keys).orderBy(order_col)

    def join(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Inner join ``df`` to ``lookup``, which must have one row per key."""
        # df is already partitioned by key. Without the merge hint, Spark might broadcast it.
        return df.join(lookup.hint("merge"), self._keys)

    def look_back(self, df: DataFrame, derive: Derivation, reach: int) -> DataFrame:
        """Apply ``derive(df, window)``, which adds columns from at most ``reach`` preceding rows."""
        return derive(df, self._whole_key)

    def with_previous(self, df: DataFrame, **lag_cols: str) -> DataFrame:
        """For each ``name=column`` pair, add ``name`` with the key's previous ``column`` value."""

        def add_lag_columns(input_df: DataFrame, window: WindowSpec) -> DataFrame:
            lagged = {
                name: F.lag(column).over(window) for name, column in lag_cols.items()
            }
            return input_df.withColumns(lagged)

        return self.look_back(df, add_lag_columns, reach=1)

    def with_running_max(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add ``name`` with the running maximum of ``value`` per key, including the current row."""
        return df.withColumn(
            name, F.max(value).over(_cumulative_window(self._whole_key))
        )


class SlicedOrderedWindow(OrderedWindow):
    """An :class:`OrderedWindow` that splits the rows of hot keys into evenly sized slices."""

    def __init__(self, hot_keys: HotKeys, order_col: Column):
        super().__init__(hot_keys.keys, order_col)
        self._skew = hot_keys
        self._in_slice = Window.partitionBy(*hot_keys.keys, "_slice").orderBy(order_col)
        boundaries = hot_keys.cuts() or [0.0]
        self._slicer = Bucketizer(
            splits=[-math.inf, *boundaries, math.inf],
            inputCol="_at",
            outputCol="_slice",
        )

    def join(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        return self._skew.join_in_place(df, lookup, "inner")

    def look_back(self, df: DataFrame, derive: Derivation, reach: int) -> DataFrame:
        """Apply ``derive`` per slice, computing each slice's first rows from the boundary rows."""
        flagged = self._sliced(df).withColumns(
            {
                "_opens": F.row_number().over(self._in_slice) <= reach,
                "_closes": F.lead(self._position, reach).over(self._in_slice).isNull(),
            }
        )
        remaining_rows = derive(flagged, self._in_slice).filter("NOT _opens")
        first_rows = derive(
            flagged.filter("_opens OR _closes"), self._whole_key
        ).filter("_opens")
        return remaining_rows.unionByName(first_rows).drop(
            "_slice", "_opens", "_closes"
        )

    def with_running_max(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running maximum, seeding each slice with the maximum of all preceding slices."""
        sliced = self._sliced(df).withColumn("_value", value)
        preceding_slices = _cumulative_window(
            Window.partitionBy(*self._keys).orderBy("_slice"), last=-1
        )
        seed_rows = (
            sliced.groupBy(*self._keys, "_slice")
            .agg(F.max("_value").alias("_value"))
            .withColumn("_value", F.max("_value").over(preceding_slices))
        )
        # Seed rows have a null ordering value, so they sort first.
        return (
            union_all([sliced, seed_rows])
            .withColumn(name, F.max("_value").over(_cumulative_window(self._in_slice)))
            .filter(self._position.isNotNull())
            .drop("_slice", "_value")
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        bucketizer_input = df.withColumn("_at", self._position.cast("double"))
        return (
            self._slicer.transform(bucketizer_input)
            .drop("_at")
            .withMetadata("_slice", {})
        )


def _cumulative_window(window: WindowSpec, last: int = Window.currentRow) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, last)


def apply_ordered_window(
    df: DataFrame,
    keys: Sequence[str],
    order_col: Column,
    transform: Callable[[DataFrame, OrderedWindow], DataFrame],
) -> DataFrame:
    """Apply ``transform(df, window)``, which must process each key independently.

    ``order_col`` must not be null; negate it to look ahead instead of back. ``transform`` must
    reduce its input to one row per key and ``order_col`` value before using the window.
    """
    hot_keys = HotKeys(df, keys, order_col)
    return hot_keys.per_key(
        df,
        work=lambda non_hot_df: transform(non_hot_df, OrderedWindow(keys, order_col)),
        hot_work=lambda hot_df: transform(
            hot_df, SlicedOrderedWindow(hot_keys, order_col)
        ),
    )


def as_of_join(points: DataFrame, events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum ``event`` at or before each ``at`` value in ``points``, per key.

    Both DataFrames need the keys, the ordering column ``at`` and a value column (``point`` or
    ``event``). Points with the same key and ``at`` are deduplicated, keeping the maximum. The inputs
    are unioned into one timeline per key to avoid joining each point to every event for its key.
    """

    def forward_fill(timeline: DataFrame, window: OrderedWindow) -> DataFrame:
        deduped = timeline.groupBy(*keys, "at").agg(
            F.max("point").alias("point"), F.max("event").alias("event")
        )
        return window.with_running_max(deduped, "event", F.col("event")).filter(
            "point IS NOT NULL"
        )

    return apply_ordered_window(
        union_all([points, events]), keys, F.col("at"), forward_fill
    )
