"""Reconciliation: find keys and values that differ between a source and its target."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.columns import ColumnOrName, all_not_null, union_all
from tallyward.functions.verdicts import passes_if
from tallyward.operators.consistency import aggregate_source_and_target
from tallyward.operators.skew import lookup_join
from tallyward.operators.uniqueness import count_rows_by_key
from tallyward.sources.workspace import materialize

SOURCE_ONLY = "SOURCE_ONLY"
TARGET_ONLY = "TARGET_ONLY"


def reconcile_keys(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys present on only one side, with their ``side`` and ``row_count``.

    Keys are compared as sets, using null-safe equality.
    """
    side = F.when(F.col("target_rows") == 0, SOURCE_ONLY).otherwise(TARGET_ONLY)
    return (
        aggregate_source_and_target(source, target, keys)
        .filter("source_rows = 0 OR target_rows = 0")
        .select(
            *keys,
            side.alias("side"),
            F.expr("source_rows + target_rows").alias("row_count"),
        )
    )


def reconciliation_verdict(unmatched_df: DataFrame, *group_cols: str) -> DataFrame:
    """Summarize the output of :func:`reconcile_keys` in one row, ``OK`` if all keys matched.

    With ``group_cols``, return one row per group.
    """
    counts = [
        F.count_if(F.col("side") == s).alias(s.lower())
        for s in (SOURCE_ONLY, TARGET_ONLY)
    ]
    return (
        unmatched_df.groupBy(*group_cols)
        .agg(*counts)
        .withColumn("result", _all_matched())
    )


def _all_matched() -> Column:
    return passes_if(F.expr("source_only = 0 AND target_only = 0"))


def reconcile_keys_by_group(
    source: DataFrame, target: DataFrame, keys: Sequence[str], group_col: ColumnOrName
) -> DataFrame:
    """Reconcile keys independently for each ``group_col`` value and return a verdict per group."""
    totals = aggregate_source_and_target(source, target, [group_col, *keys])
    return (
        totals.groupBy(totals.columns[0])
        .agg(
            F.expr("count_if(source_rows > 0)").alias("source_keys"),
            F.expr("count_if(target_rows > 0)").alias("target_keys"),
            F.expr("count_if(target_rows = 0)").alias("source_only"),
            F.expr("count_if(source_rows = 0)").alias("target_only"),
        )
        .withColumn("result", _all_matched())
    )


def reconcile_sample(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    share: float,
) -> DataFrame:
    """Compare row counts and totals for a sampled fraction (``share``) of the non-null keys.

    Sampling is by key hash and happens before any shuffle, so both sides select the same keys on
    every run. The key columns must have the same types on both sides.
    """
    in_sample = all_not_null(keys) & (F.xxhash64(*keys) / 2.0**64 + 0.5 <= share)
    totals_match = F.col(f"source_{amount_col}").eqNullSafe(
        F.col(f"target_{amount_col}")
    )
    totals = aggregate_source_and_target(
        source.filter(in_sample), target.filter(in_sample), keys, amount_col
    )
    return totals.withColumn(
        "agrees", totals_match & F.expr("source_rows = target_rows")
    )


def find_orphan_references(
    df: DataFrame, parents: Mapping[str, DataFrame], time_col: str
) -> DataFrame:
    """Return orphaned foreign key values with their row count and first and last ``time_col``.

    ``parents`` maps each foreign key column to the parent table that should contain its non-null
    values in a column of the same name. All foreign and parent keys are unioned and grouped in one
    scan and one shuffle.
    """
    fk_cols = list(parents)
    group_cols = ["_column", "missing_id"]
    references = df.select(F.posexplode(F.array(*fk_cols)).alias(*group_cols), time_col)
    parent_keys = (
        parents[name]
        .select(F.lit(index), name, F.lit(True))
        .toDF(*group_cols, "_known")
        for index, name in enumerate(fk_cols)
    )
    combined = union_all([references, *parent_keys]).filter(F.isnotnull("missing_id"))
    time_aggs = {
        f"first_{time_col}": F.min(time_col),
        f"last_{time_col}": F.max(time_col),
    }
    orphans = count_rows_by_key(
        combined, group_cols, _known=F.max("_known"), **time_aggs
    ).filter(F.isnull("_known"))
    column_name = F.get(F.lit(fk_cols), "_column").alias("column_name")
    return orphans.select(column_name, "missing_id", "row_count", *time_aggs)


def reconcile_row_values(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    group_col: str,
) -> DataFrame:
    """Count target rows that differ from their source row, per source ``group_col`` and column.

    ``source`` must have one row per key. ``lost_values`` counts mismatches where the target value
    is null. Null equals null and NaN equals NaN.
    """
    expected = source.select(*keys, group_col, F.struct(*columns)).toDF(
        *keys, "_group", "_source"
    )
    joined = lookup_join(
        target.select(*keys, *columns).filter(all_not_null(keys)), expected, keys
    )

    def count_mismatches(name: str) -> Column:
        is_mismatch = ~F.col(name).eqNullSafe(F.col("_source")[name])
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("pairs"),
            F.count_if(is_mismatch).alias("mismatches"),
            F.count_if(is_mismatch & F.isnull(name)).alias("lost_values"),
        )

    return (
        joined.groupBy("_group")
        .agg(F.array(*map(count_mismatches, columns)).alias("tallies"))
        .select(F.col("_group").alias(group_col), F.inline("tallies"))
        .withColumn("result", passes_if(F.col("mismatches") == 0))
    )


def missing_by_group(
    source: DataFrame, target: DataFrame, keys: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Count ``total`` and ``missing`` keys per group. ``source`` must have one row per key."""
    target_keys = target.select(*keys).distinct().withColumn("_arrived", F.lit(True))
    return (
        source.join(target_keys, list(keys), "left")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("total"),
            F.count_if(F.isnull("_arrived")).alias("missing"),
        )
    )


def explain_missing(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    dimensions: Sequence[str],
    min_missing: int = 5,
    min_lift: int = 2,
) -> DataFrame:
    """Find the source segments where keys missing from the target are concentrated.

    ``source`` must have one row per key. A segment is defined by the values of one or two
    ``dimensions``. Its ``lift`` is its missing-key rate divided by the overall rate.
    """
    counts = materialize(missing_by_group(source, target, keys, dimensions))
    sums = [F.sum(name).alias(name) for name in ("total", "missing")]
    label = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    grouping_sets = [
        list(names) for size in (1, 2) for names in combinations(dimensions, size)
    ]
    segments = counts.groupingSets(grouping_sets, *dimensions).agg(
        label.alias("dimensions"), *sums
    )

    # Keep the lift as an exact fraction. Use decimals, as a product of counts can overflow a long.
    numerator = F.col("missing").cast("decimal(19)") * F.col("_overall.total")
    denominator = F.col("total").cast("decimal(19)") * F.col("_overall.missing")
    lift = numerator.cast("double") / denominator.cast("double")
    return (
        segments.filter(F.col("missing") >= max(min_missing, 1))
        .withColumn("_overall", counts.agg(F.struct(*sums)).scalar())
        .filter(numerator >= denominator * min_lift)
        .select("dimensions", *dimensions, "total", "missing", lift.alias("lift"))
    )
