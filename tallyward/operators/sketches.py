"""Approximate checks using bounded-size sketches, for tables too large to check exactly."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyward.functions.columns import ColumnOrName, all_not_null, union_all

# HyperLogLog with 2**16 registers: at most 64 KB per sketch and a standard error of 0.4%.
_LOG_REGISTERS = 16
# A theta sketch with 2**14 entries is faster to build and has a standard error of 0.8%.
_LOG_PROFILE_ENTRIES = 14
_QUANTILE_ACCURACY = 2_000

# Per-task sketches are first merged into this many buckets, so even with a million tasks, no merge
# in either stage combines more than a thousand sketches.
_NUM_MERGE_BUCKETS = 1_000

# Spark merges its built-in quantile summaries in a single stage, so cap the number of tasks.
_MAX_SKETCHING_TASKS = 10_000


def limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` so that a single task can merge the sketches from all partitions."""
    return df.coalesce(_MAX_SKETCHING_TASKS)


def _group_by_merge_bucket(df: DataFrame, *group_cols: ColumnOrName) -> GroupedData:
    return df.withColumn(
        "_bundle", F.spark_partition_id() % _NUM_MERGE_BUCKETS
    ).groupBy(*group_cols, "_bundle")


def _key_hash(keys: Sequence[str]) -> Column:
    # Spark's hash skips nulls, so (1, null) and (null, 1) would collide without the null flags.
    return F.xxhash64(*keys, *map(F.isnull, keys))


def profile_keys(df: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Return one row with ``total_rows`` and a ``distinct`` array of estimated key cardinalities.

    Null counts as a distinct value.
    """
    # Hash in a projection to use codegen; sketch aggregates interpret their argument row by row.
    hashes = {f"_hash_{index}": _key_hash(key) for index, key in enumerate(keys)}
    sketches = (
        F.theta_sketch_agg(name, _LOG_PROFILE_ENTRIES).alias(name) for name in hashes
    )
    merged = (F.theta_union_agg(name, _LOG_PROFILE_ENTRIES) for name in hashes)
    distinct_counts = F.array(*map(F.theta_sketch_estimate, merged)).alias("distinct")
    buckets = _group_by_merge_bucket(df.withColumns(hashes)).agg(
        F.count("*").alias("n"), *sketches
    )
    return buckets.agg(F.zeroifnull(F.sum("n")).alias("total_rows"), distinct_counts)


def build_key_sketches(
    df: DataFrame,
    group_cols: Sequence[ColumnOrName],
    keys: Sequence[str],
    count_nulls: bool = True,
) -> DataFrame:
    """Return the exact ``total_rows`` and a mergeable HLL ``sketch`` of the keys per group."""
    key_hash = (
        _key_hash(keys) if count_nulls else F.when(all_not_null(keys), _key_hash(keys))
    )
    sketch = F.hll_sketch_agg("_hash", _LOG_REGISTERS)
    buckets = _group_by_merge_bucket(df.withColumn("_hash", key_hash), *group_cols).agg(
        F.count("*").alias("total_rows"), sketch.alias("sketch")
    )
    return buckets.groupBy(*buckets.columns[: len(group_cols)]).agg(
        F.zeroifnull(F.sum("total_rows")).alias("total_rows"),
        F.hll_union_agg("sketch").alias("sketch"),
    )


def _merged_estimate(sketch: ColumnOrName) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def approx_uniqueness(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll up :func:`build_key_sketches` output to estimate distinct keys and surplus rows."""
    return (
        sketches.groupBy(*group_cols)
        .agg(
            F.sum("total_rows").alias("total_rows"),
            _merged_estimate("sketch").alias("estimate"),
        )
        .select(
            *group_cols,
            "total_rows",
            F.least("estimate", "total_rows").alias("approx_keys"),
        )
        .withColumn("approx_surplus", F.col("total_rows") - F.col("approx_keys"))
    )


def approx_key_overlap(
    source: DataFrame, target: DataFrame, group_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Estimate the distinct non-null keys on each side and in their intersection, per group.

    The intersection is computed by inclusion-exclusion (source + target - union), so its error is
    relative to the size of the union.
    """
    sketches = union_all(
        build_key_sketches(df, group_cols, keys, count_nulls=False).toDF(
            *group_cols, f"{side}_rows", side
        )
        for side, df in {"source": source, "target": target}.items()
    )
    source_count = F.col("approx_source_keys")
    target_count = F.col("approx_target_keys")
    overlap = F.least(
        source_count, target_count, source_count + target_count - F.col("in_either")
    )
    return (
        sketches.groupBy(*group_cols)
        .agg(
            F.zeroifnull(F.sum("source_rows")).alias("source_rows"),
            F.zeroifnull(F.sum("target_rows")).alias("target_rows"),
            _merged_estimate("source").alias("approx_source_keys"),
            _merged_estimate("target").alias("approx_target_keys"),
            _merged_estimate(F.coalesce("source", "target")).alias("in_either"),
        )
        .withColumn("approx_shared_keys", F.greatest(overlap, F.lit(0)))
        .drop("in_either")
    )


def approx_heavy_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Find heavy hitters: all values of ``key`` that account for at least ``share`` of the rows.

    Values below ``share / 2`` are never returned, and the error in ``approx_rows`` is at most
    ``total_rows * share / 4``. Null counts as a value. Each task builds a fixed-size frequent-items
    sketch, so no input rows are shuffled.
    """
    max_error = share / 4
    capacity = math.ceil(6 / max_error)
    top_items = F.expr(f"approx_top_k_estimate(sketch, {capacity})")
    return (
        _group_by_merge_bucket(df.select(F.col(key).alias("value")))
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {capacity}) sketch"),
            F.expr("count(*) n"),
        )
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {capacity}) sketch"),
            F.expr("sum(n) total_rows"),
        )
        .select(F.inline(top_items).alias(key, "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= F.col("total_rows") * (share - max_error))
    )


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return the non-null count (``samples``) and a column for each named quantile, per group.

    Each quantile is an actual input value, with a rank error of at most about 0.05%.
    """
    estimates = F.percentile_approx(
        "_value", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return (
        limit_partitions(df.withColumn("_value", value).filter("_value IS NOT NULL"))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("samples"), estimates.alias("estimates"))
        .select(*group_cols, "samples", *quantile_cols)
    )
