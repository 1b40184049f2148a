"""Consistency checks: compare source and target metrics within a tolerance."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, NullType, NumericType, StringType, StructType

from tallyward.functions.columns import ColumnOrName, union_all
from tallyward.functions.times import run_time_literal
from tallyward.functions.verdicts import (
    DEFAULT_THRESHOLD,
    ERROR,
    effective_threshold,
    fails_if,
    relative_difference,
)
from tallyward.schemas import DOUBLE, STRING, build_schema

METRICS_TYPE = MapType(STRING, DOUBLE)


def measure_metrics(query_df: DataFrame) -> DataFrame:
    """Return one row with a ``metrics`` map of the non-null columns of a single-row query.

    Names are upper-cased and values are cast to double. An empty query yields an empty map.
    Duplicate names or unsupported column types raise immediately; multiple rows fail at runtime.
    """
    names = _metric_names(query_df.schema)
    aliases = [f"metric_{index}" for index in range(len(names))]
    values = F.array(*(F.col(name).cast("double") for name in aliases))
    single_row = F.when(
        F.count("*") > 1, F.raise_error("A metric query returned more than one row.")
    ).otherwise(F.first(values))
    metrics = _non_null_metrics(names, single_row)
    # Two rows are enough to detect a multi-row result, so avoid evaluating the whole query.
    limited_df = query_df.toDF(*aliases).limit(2)
    return limited_df.agg(
        F.coalesce(metrics, F.create_map().cast(METRICS_TYPE)).alias("metrics")
    )


def to_metrics_map(row: Column, schema: StructType) -> Column:
    """Convert a row struct with the given ``schema`` to a :func:`measure_metrics` map."""
    names = _metric_names(schema)
    field_types = {f"metric_{index}": DOUBLE for index in range(len(names))}
    numeric_row = row.cast(build_schema(**field_types))
    return _non_null_metrics(
        names, F.array(*(numeric_row[name] for name in field_types))
    )


def _metric_names(schema: StructType) -> list[str]:
    names = [name.upper() for name in schema.names]
    if len(set(names)) < len(names):
        raise ValueError(f"Metric names repeat: {', '.join(names)}")
    for field in schema:
        if not isinstance(field.dataType, (NumericType, StringType, NullType)):
            raise ValueError(
                f"Metric {field.name} is a {field.dataType.simpleString()}"
            )
    return names


def _non_null_metrics(names: list[str], values: Column) -> Column:
    return F.map_filter(
        F.map_from_arrays(F.lit(names), values), lambda _, v: v.isNotNull()
    )


def compared_metrics() -> Column:
    """Map each metric in both ``source_metrics`` and ``target_metrics`` to its comparison.

    Each entry holds both values and their relative difference. The map is also stored in the
    history as the details of a consistency result.
    """
    paired = F.map_zip_with(
        "source_metrics",
        "target_metrics",
        lambda _, source, target: F.struct(
            source.alias("SOURCE_VALUE"),
            target.alias("TARGET_VALUE"),
            relative_difference(source, target).alias("REL_DIFF"),
        ),
    )
    return F.map_filter(paired, lambda _, pair: pair["REL_DIFF"].isNotNull())


def with_comparison(metrics_df: DataFrame) -> DataFrame:
    """Add columns comparing ``source_metrics`` with ``target_metrics`` against ``threshold``."""
    differences = F.map_values("compared")["REL_DIFF"]
    source_names = F.map_keys("source_metrics")
    target_names = F.map_keys("target_metrics")
    return metrics_df.withColumn("compared", compared_metrics()).withColumns(
        {
            "metrics_compared": F.array_size(differences).cast("long"),
            # Spark orders NaN above every number, so a NaN difference fails.
            "metrics_failed": F.array_size(
                F.filter(
                    differences, lambda difference: difference > F.col("threshold")
                )
            ).cast("long"),
            "max_rel_diff": F.array_max(differences),
            "source_only": F.sort_array(F.array_except(source_names, target_names)),
            "target_only": F.sort_array(F.array_except(target_names, source_names)),
        }
    )


def consistency_result(strict: bool = False) -> Column:
    """Return the check result for the columns added by :func:`with_comparison`.

    Metrics missing from either side are ignored, so an empty target with a null sum passes. With
    ``strict``, the check fails if a metric is missing or there are no metrics to compare.
    """
    failed = F.col("metrics_failed") > 0
    if strict:
        unmatched_count = F.array_size(F.concat("source_only", "target_only"))
        failed = failed | (unmatched_count > 0) | (F.col("metrics_compared") == 0)
    return fails_if(failed)


def explode_metrics(comparisons_df: DataFrame, *keys: str) -> DataFrame:
    """Explode ``compared`` into one row per metric, with ``keys`` as the leading columns."""
    exploded_df = comparisons_df.select(
        *keys, F.explode("compared").alias("metric", "pair")
    )
    return exploded_df.select(*keys, "metric", "pair.*").toDF(
        *keys, "metric", "source_value", "target_value", "rel_diff"
    )


def difference_at_scale(scale: int) -> Column:
    """Return the relative difference of source and target values rounded to ``scale`` decimals."""
    return relative_difference(
        F.round("source_value", scale), F.round("target_value", scale)
    )


def metric_diff(
    source: DataFrame, target: DataFrame, scale: int | None = None
) -> DataFrame:
    """Match the metrics of two single-row queries by name and compute relative differences."""
    metrics_df = explode_metrics(
        _combine_source_and_target(source, target).withColumn(
            "compared", compared_metrics()
        )
    )
    return (
        metrics_df
        if scale is None
        else metrics_df.withColumn("rel_diff", difference_at_scale(scale))
    )


def check_consistency(
    source: DataFrame,
    target: DataFrame,
    threshold: float | None = DEFAULT_THRESHOLD,
    strict: bool = False,
    as_of: datetime | None = None,
) -> DataFrame:
    """Check that two single-row queries match within ``threshold`` and return one result row."""
    tolerance = effective_threshold(F.lit(threshold).cast("double"))
    return with_comparison(
        _combine_source_and_target(source, target).withColumn("threshold", tolerance)
    ).select(
        consistency_result(strict).alias("result"),
        "threshold",
        "metrics_compared",
        "metrics_failed",
        "max_rel_diff",
        run_time_literal(as_of).alias("executed_at"),
    )


def _combine_source_and_target(source: DataFrame, target: DataFrame) -> DataFrame:
    queries = {"source_metrics": source, "target_metrics": target}
    union_df = union_all(measure_metrics(df).toDF(name) for name, df in queries.items())
    return union_df.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in queries)
    )


def aggregate_source_and_target(
    source: DataFrame, target: DataFrame, keys: Sequence[ColumnOrName], *amounts: str
) -> DataFrame:
    """Compute ``source_rows``, ``target_rows`` and each side's sum of every amount per key.

    Uses a union and aggregation instead of a join. This needs only one shuffle, matches null keys,
    reduces hot keys through partial aggregation and also supports streaming DataFrames.
    """
    union_df = source.select(
        *keys, *amounts, F.lit(True).alias("_from_source")
    ).unionByName(target.select(*keys, *amounts, F.lit(False).alias("_from_source")))
    sides = {"source": F.col("_from_source"), "target": ~F.col("_from_source")}
    counts = [
        F.count_if(is_side).alias(f"{side}_rows") for side, is_side in sides.items()
    ]
    sums = [
        F.sum(F.when(is_side, F.col(amount))).alias(f"{side}_{amount}")
        for amount in amounts
        for side, is_side in sides.items()
    ]
    return union_df.groupBy(*union_df.columns[: len(keys)]).agg(*counts, *sums)


def total_differences(*amounts: str) -> dict[str, Column]:
    """Build ``rows_rel_diff`` and ``<amount>_rel_diff`` for :func:`aggregate_source_and_target`."""
    return {
        f"{name}_rel_diff": relative_difference(f"source_{name}", f"target_{name}")
        for name in ("rows", *amounts)
    }


def consistency_by_group(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[ColumnOrName],
    amount: str,
    tolerances: DataFrame,
    owner: str,
) -> DataFrame:
    """Compare the source and target row counts and ``amount`` totals for each group.

    ``tolerances`` has one ``threshold_diff`` per value of ``owner``, which is one of the keys.
    Groups without an entry get the default tolerance.
    """
    differences = total_differences(amount)
    thresholds_df = tolerances.select(
        owner, effective_threshold("threshold_diff").alias("threshold")
    )
    return (
        aggregate_source_and_target(source, target, keys, amount)
        .withColumns(differences)
        .join(thresholds_df, owner, "left")
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .withColumn("result", fails_if(F.greatest(*differences) > F.col("threshold")))
    )


def reconcile_control_totals(
    manifests_df: DataFrame,
    df: DataFrame,
    key: str,
    amount: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Reconcile each delivery's ``declared_rows`` and ``declared_<amount>`` with the landed data.

    Manifests with the same key must be exact duplicates. A delivery without a manifest is an error.
    Totals that are null in the manifest are not checked.
    """
    declared_df = manifests_df.select(
        key, "declared_rows", f"declared_{amount}", F.lit(True).alias("announced")
    ).distinct()
    totals = {"rows": F.count("*"), amount: F.sum(amount)}
    landed_df = df.groupBy(key).agg(
        *(t.alias(f"landed_{name}") for name, t in totals.items())
    )
    zero_filled = {f"landed_{name}": F.zeroifnull(f"landed_{name}") for name in totals}
    differences = {
        f"{name}_rel_diff": relative_difference(f"declared_{name}", f"landed_{name}")
        for name in totals
    }
    result = F.when(F.col("announced"), fails_if(F.greatest(*differences) > threshold))
    return (
        declared_df.join(landed_df, key, "full")
        .withColumns(zero_filled)
        .withColumns(differences)
        .select(
            key, *zero_filled, *differences, result.otherwise(ERROR).alias("result")
        )
    )


def column_profile_diff(
    source: DataFrame, target: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compare the exact ``FILLED``, ``NULLS`` and ``DISTINCT`` counts of every shared column."""
    shared_columns = [name for name in source.columns if name in target.columns]
    return (
        _column_profile(source, shared_columns, "source_value")
        .join(
            _column_profile(target, shared_columns, "target_value"),
            ["column_name", "metric"],
        )
        .withColumn("rel_diff", relative_difference("source_value", "target_value"))
        .withColumn("result", fails_if(F.col("rel_diff") > threshold))
    )


def _column_profile(
    df: DataFrame, columns: Sequence[str], value_name: str
) -> DataFrame:
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(metric).alias("metric"),
            count.alias(value_name),
        )
        for name in columns
        for metric, count in (
            ("FILLED", F.count(name)),
            ("NULLS", F.count("*") - F.count(name)),
            ("DISTINCT", F.count_distinct(name)),
        )
    ]
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))
