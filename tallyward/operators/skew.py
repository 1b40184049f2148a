"""Utilities for handling data skew, where a few keys account for a large share of the rows.

Hot keys are detected by sampling the key columns and processed separately from the other keys.
Sampling only affects the execution strategy: every row is processed and the result is the same.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tallyward.sources.sizes import fits_broadcast, is_small

# A key is hot if it has at least this many rows and would fill half a shuffle partition by itself.
HOT_KEY_ROWS = 10_000
# Caps the keys collected and broadcast. Any further key has under 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

_SAMPLES_PER_HOT_KEY = 30
_COPIES_PER_CHUNK = 10_000
_SIMPLE_KEY_TYPES = (IntegralType, StringType)

# Slices are hash-partitioned, so each partition needs several for the load to be balanced.
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 50_000

type Step = Callable[[DataFrame], DataFrame]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions, before any AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


class HotKeys:
    """Detect and handle values of ``keys``, including null, with too many rows for one task.

    Detection reads the key columns on first use, so ``rows`` should be a scan rather than the
    result of a shuffle. The methods accept any DataFrame with these columns. If ``order_col`` is
    given, the same sample is used to estimate its quantiles over the rows of the hot keys.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order_col: Column | None = None
    ):
        self.keys = list(keys)
        self._rows = rows
        self._position = order_col
        self._rate = min(_SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS, 1.0)
        self._quantiles: list[float] = []

    @cached_property
    def _fingerprint(self) -> Column:
        schema = self._rows.schema
        return F.xxhash64(
            *(F.col(key).try_cast(schema[key].dataType) for key in self.keys)
        )

    @cached_property
    def _found(self) -> list[Row]:
        """Each hot key's ``fingerprint``, estimated ``size`` and integer or string ``values``."""
        if is_small(self._rows):
            return []
        schema = self._rows.schema
        simple_keys = [
            key
            for key in self.keys
            if isinstance(schema[key].dataType, _SIMPLE_KEY_TYPES)
        ]
        order_col = F.lit(self._position).cast("double").alias("_at")
        sample = self._rows.select(*self.keys, order_col).sample(self._rate, seed=0)
        sample = sample.select(
            self._fingerprint.alias("fingerprint"),
            F.struct(*simple_keys).alias("values"),
            "_at",
        )
        if self._position is None:
            return self._largest(sample)
        try:
            if hot_keys := self._largest(sample.persist()):
                hot_df = sample.filter(
                    F.col("fingerprint").isin([key.fingerprint for key in hot_keys])
                )
                n = min(
                    _SLICES_PER_PARTITION * shuffle_partitions(hot_df.sparkSession),
                    _MAX_SLICES,
                )
                self._quantiles = hot_df.approxQuantile(
                    "_at", [k / n for k in range(n)], 0.1 / n
                )
            return hot_keys
        finally:
            sample.unpersist()

    def _largest(self, sample: DataFrame) -> list[Row]:
        # The empty grouping set adds a grand total row, which sorts first.
        total, *candidates = (
            sample.groupingSets(
                [["fingerprint", "values"], []], "fingerprint", "values"
            )
            .agg((F.count("*") / self._rate).alias("size"))
            .filter(F.col("size") >= HOT_KEY_ROWS)
            .orderBy(F.desc("size"), "fingerprint")
            .take(MAX_HOT_KEYS + 1)
        ) or [None]
        num_half_partitions = 2 * shuffle_partitions(sample.sparkSession)
        return [
            key for key in candidates if key.size * num_half_partitions >= total.size
        ]

    @cached_property
    def is_hot(self) -> Column:
        """Predicate matching hot keys. Its integer and string key filters support pushdown."""
        if not self._found:
            return F.lit(False)
        is_hot = self._fingerprint.isin([key.fingerprint for key in self._found])
        for name in self._found[0]["values"].asDict():
            values = {key["values"][name] for key in self._found}
            in_values = F.isnotnull(name) & F.col(name).isin(sorted(values - {None}))
            is_hot &= in_values | F.isnull(name) if None in values else in_values
        return is_hot

    def exist(self) -> bool:
        """Return whether any key is hot."""
        return bool(self._found)

    def cuts(self) -> list[float]:
        """Return range boundaries that split the rows of hot keys into roughly equal slices."""
        return sorted(set(self._quantiles)) if self._found else []

    def hot(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return rows.filter(self.is_hot)

    def ordinary(self, rows: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return rows.filter(~self.is_hot)

    def per_key(
        self, rows: DataFrame, work: Step, hot_work: Step | None = None
    ) -> DataFrame:
        """Apply ``work(rows)``, which must process each key independently.

        Non-hot rows are repartitioned by key once, so their aggregations, windows and joins need no
        further shuffle. Rows of hot keys stay distributed, and ``work`` reduces them with each
        aggregation. If ``work`` uses a window partitioned by key, pass ``hot_work`` for hot keys.
        """
        result = work(self.ordinary(rows).repartition(*self.keys))
        return (
            result.unionByName((hot_work or work)(self.hot(rows)))
            if self.exist()
            else result
        )

    def join_in_place(
        self, hot_rows: DataFrame, lookup: DataFrame, how: str
    ) -> DataFrame:
        """Join rows of hot keys by broadcasting their lookup rows, at most ``MAX_HOT_KEYS``."""
        return hot_rows.join(F.broadcast(self.hot(lookup)), self.keys, how)

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Perform a :func:`lookup_join`, reusing the detected hot keys across joins."""
        if fits_broadcast(lookup):
            return rows.join(F.broadcast(lookup), self.keys, how)
        non_hot_joined = self.ordinary(rows).join(lookup, self.keys, how)
        if not self.exist():
            return non_hot_joined
        return non_hot_joined.unionByName(
            self.join_in_place(self.hot(rows), lookup, how)
        )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a skew-aware join of ``rows`` to a ``lookup`` with at most one row per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A lookup within the session's
    broadcast threshold is broadcast in full. Otherwise, only its rows for hot keys (at most
    ``MAX_HOT_KEYS``) are broadcast, and the remaining keys use a shuffle join.
    """
    return HotKeys(rows, keys).join(rows, lookup, how)


def repeat_rows(rows: DataFrame, times: str) -> DataFrame:
    """Replicate each row by the count in column ``times``, splitting large counts across tasks."""
    count = F.col(times)
    chunk_starts = F.sequence(F.lit(1), count, F.lit(_COPIES_PER_CHUNK))
    chunks = rows.filter(count > 0).withColumn("_first", F.explode(chunk_starts))
    copy_indices = F.sequence(
        "_first", F.least(count, F.col("_first") + (_COPIES_PER_CHUNK - 1))
    )
    return (
        chunks.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        .withColumn("_copy", F.explode(copy_indices))
        .drop(times, "_first", "_copy")
    )
