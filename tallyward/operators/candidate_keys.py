"""Discover a table's candidate keys by checking column combinations for uniqueness."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import chain, combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.columns import union_all
from tallyward.operators.sketches import profile_keys
from tallyward.operators.skew import HotKeys
from tallyward.sources.workspace import materialize

# Columns above this ratio of distinct values to rows rule out most duplicates on their own.
_SELECTIVITY_THRESHOLD = 0.8

type Key = tuple[str, ...]


def discover_candidate_keys(
    df: DataFrame,
    columns: Sequence[str],
    max_width: int = 3,
    tolerance: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Compute exact duplicate counts for every combination of up to ``max_width`` columns.

    A combination is ``nearly_unique`` if its surplus rows are at most ``tolerance`` of all rows,
    and ``minimal`` if, in addition, none of its proper subsets is.
    """
    candidates = [
        key for width in range(max_width) for key in combinations(columns, width + 1)
    ]
    extensible_keys = [key for key in candidates if len(key) < max_width]
    total_rows, distinct_counts = profile_keys(df, extensible_keys).first()
    distinct_threshold = _SELECTIVITY_THRESHOLD * total_rows
    selective_keys = [
        key
        for key, count in zip(extensible_keys, distinct_counts)
        if count > distinct_threshold
    ]

    # Add a single-row placeholder group so candidates with no duplicates stay in the result.
    key_labels = F.explode(F.lit([",".join(key) for key in candidates])).alias(
        "key_text"
    )
    placeholders = df.sparkSession.range(1).select(
        key_labels, F.lit(1).alias("row_count")
    )
    surplus = F.col("surplus_rows")
    key_stats = (
        union_all(
            [placeholders, *_find_duplicate_groups(df, candidates, selective_keys)]
        )
        .groupBy("key_text")
        .agg(
            F.count_if(F.col("row_count") > 1).alias("duplicated_keys"),
            F.sum(F.col("row_count") - 1).alias("surplus_rows"),
        )
        .withColumn("nearly_unique", surplus <= int(total_rows * tolerance))
    )

    # Only one row per candidate remains, so an unpartitioned window is safe.
    key_columns = F.split("key_text", ",")
    nearly_unique_keys = F.collect_list(
        F.when(F.col("nearly_unique"), key_columns)
    ).over(Window.partitionBy())
    subsets = F.filter(
        "usable", lambda other: F.size(F.array_except(other, key_columns)) == 0
    )
    return key_stats.withColumn("usable", nearly_unique_keys).select(
        "key_text",
        (total_rows - surplus).alias("distinct_keys"),
        "duplicated_keys",
        "surplus_rows",
        "nearly_unique",
        (F.col("nearly_unique") & (F.size(subsets) == 1)).alias("minimal"),
    )


def _find_duplicate_groups(
    df: DataFrame, candidates: list[Key], selective_keys: list[Key]
) -> Iterator[DataFrame]:
    """Yield DataFrames with ``key_text`` and ``row_count`` for each candidate's duplicate groups.

    A row that is unique on a set of columns is unique on every superset. Candidates that contain
    a selective key therefore only need to check the few rows where that key is duplicated.
    """
    supersets_by_key: dict[Key, list[Key]] = {}
    for selective_key in selective_keys:
        if (
            len(
                supersets := [
                    key for key in candidates if set(selective_key) <= set(key)
                ]
            )
            > 1
        ):
            supersets_by_key[selective_key] = supersets
            candidates = [key for key in candidates if key not in supersets]
    if supersets_by_key:
        columns = _distinct_key_columns(list(chain(*supersets_by_key.values())))
        possible_duplicates = materialize(
            _filter_repeated_key_hashes(df.select(*columns), list(supersets_by_key))
        )
        for key_index, supersets in enumerate(supersets_by_key.values()):
            yield _count_duplicates_by_candidate(
                possible_duplicates.filter(F.col("_key") == key_index), supersets
            )
    if candidates:
        yield _count_duplicates_by_candidate(df, candidates)


def _filter_repeated_key_hashes(df: DataFrame, keys: list[Key]) -> DataFrame:
    """Return the rows with a duplicate hash for each key (indexed by ``_key``) in a single scan.

    Rows with a hot value are always duplicates. One sample detects the hot values of all keys.
    """

    def drop_unique_rows(non_hot_rows: DataFrame) -> DataFrame:
        group_size = F.count("*").over(Window.partitionBy("_key", "_hash"))
        return (
            non_hot_rows.withColumn("_rows", group_size)
            .filter("_rows > 1")
            .drop("_rows")
        )

    hashes = F.array(*(F.xxhash64(*key) for key in keys))
    hashed = df.select("*", F.posexplode(hashes).alias("_key", "_hash"))
    return HotKeys(hashed, ["_key", "_hash"]).per_key(
        hashed, drop_unique_rows, lambda hot_rows: hot_rows
    )


def _distinct_key_columns(keys: list[Key]) -> list[str]:
    return list(dict.fromkeys(name for key in keys for name in key))


def _count_duplicates_by_candidate(df: DataFrame, candidates: list[Key]) -> DataFrame:
    columns = _distinct_key_columns(candidates)
    key_labels = {
        sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in key
        ): ",".join(key)
        for key in candidates
    }
    label_by_grouping_id = F.create_map(
        *(F.lit(part) for entry in key_labels.items() for part in entry)
    )
    return (
        df.groupingSets([list(key) for key in candidates], *columns)
        .agg(
            F.grouping_id().cast("int").alias("grouping"),
            F.count("*").alias("row_count"),
        )
        .filter("row_count > 1")
        .select(label_by_grouping_id[F.col("grouping")].alias("key_text"), "row_count")
    )
