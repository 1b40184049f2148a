"""Deduplicate and cluster the duplicate records found by uniqueness checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.columns import ColumnOrName, all_not_null, union_all
from tallyward.operators.changes import last_rows
from tallyward.operators.graphs import connected_components
from tallyward.operators.skew import HotKeys, lookup_join, repeat_rows
from tallyward.operators.uniqueness import duplicate_keys, count_rows_by_key
from tallyward.sources.workspace import materialize


def split_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    record_id: str,
    payload: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return the last row by ``order_by`` per non-null key, and the rejected rows with ``reason``.

    Rows with the same ``record_id`` must be exact duplicates. The reason is ``NULL_KEY``,
    ``REPLAY`` for an extra copy of the retained row, ``RESENT`` for another record with the same
    ``payload``, or otherwise ``SUPERSEDED``. ``kept_<record_id>`` references the retained row.

    Duplicate keys are detected from the key columns alone, and only their rows are compared.
    """
    keyed_df = df.filter(all_not_null(keys))
    null_key_df = df.filter(~all_not_null(keys)).withColumn("reason", F.lit("NULL_KEY"))
    hot_keys = HotKeys(keyed_df, keys)
    duplicate_keys_df = materialize(duplicate_keys(keyed_df, keys).select(*keys))
    duplicates_df = materialize(hot_keys.join(keyed_df, duplicate_keys_df, "left_semi"))
    latest_df = materialize(last_rows(duplicates_df, keys, order_by))

    deduped_df = hot_keys.join(keyed_df, duplicate_keys_df, "left_anti").unionByName(
        latest_df
    )
    rejected_df = union_all(
        [
            _label_rejected_duplicates(
                duplicates_df, latest_df, hot_keys, record_id, payload
            ),
            null_key_df,
        ]
    )
    return deduped_df.select(*df.columns), rejected_df.select(
        *df.columns, f"kept_{record_id}", "reason"
    )


def _label_rejected_duplicates(
    duplicates_df: DataFrame,
    latest_df: DataFrame,
    hot_keys: HotKeys,
    record_id: str,
    payload: Sequence[str],
) -> DataFrame:
    retained_id = f"kept_{record_id}"
    retained_df = latest_df.select(*hot_keys.keys, record_id, F.struct(*payload))
    payload_matches = F.struct(*payload) == F.col("_kept")
    replaced_df = (
        hot_keys.join(
            duplicates_df, retained_df.toDF(*hot_keys.keys, retained_id, "_kept")
        )
        .filter(F.col(record_id) != F.col(retained_id))
        .withColumn("reason", F.when(payload_matches, "RESENT").otherwise("SUPERSEDED"))
    )

    # Exact duplicates are indistinguishable, so count them and emit n - 1 copies per retained row.
    replay_counts_df = duplicate_keys(duplicates_df, [record_id]).select(
        record_id, (F.col("row_count") - 1).alias("_further")
    )
    replays_df = repeat_rows(
        latest_df.join(replay_counts_df, record_id), "_further"
    ).withColumns({retained_id: F.col(record_id), "reason": F.lit("REPLAY")})
    return union_all([replaced_df, replays_df])


def find_duplicate_clusters(
    df: DataFrame, row_id: str, keys: Sequence[Column]
) -> DataFrame:
    """Cluster rows that match on any of the ``keys``, directly or transitively.

    ``row_id`` must be unique, and null keys never match. Rows in clusters of two or more are
    returned with ``cluster_id`` (the cluster's minimum row id) and ``cluster_size``.

    To avoid pairwise comparison, each shared key value is represented by its minimum row id. The
    connected components graph then only needs an edge where a row has two representatives.
    """
    key_strings = F.array(*(key.cast("string") for key in keys))
    key_values_df = df.select(
        row_id, F.posexplode(key_strings).alias("key", "value")
    ).dropna()
    shared_values_df = duplicate_keys(
        key_values_df, ["key", "value"], leader=F.min(row_id)
    )
    matched_df = materialize(
        lookup_join(key_values_df, shared_values_df, ["key", "value"])
        .groupBy(row_id)
        .agg(F.min("leader").alias("node"), F.collect_set("leader").alias("leaders"))
    )
    edges_df = matched_df.select(
        F.col("node").alias("src"), F.explode("leaders").alias("dst")
    )
    components_df = connected_components(edges_df.filter("src != dst").distinct())
    members_df = materialize(
        lookup_join(matched_df, components_df, ["node"], "left").select(
            row_id, F.coalesce("component", "node").alias("cluster_id")
        )
    )
    with_size_df = lookup_join(
        members_df, count_rows_by_key(members_df, ["cluster_id"]), ["cluster_id"]
    )
    return with_size_df.select(
        row_id, "cluster_id", F.col("row_count").alias("cluster_size")
    )
