"""Change data capture (CDC) for keyed tables: upserts, deletes, change logs and version histories.

A change row is a table row plus ``action`` (``INSERT`` or ``DELETE``) and ``version``, and
optionally a ``change_id`` that breaks ties. An update is a ``DELETE`` of the old row and an
``INSERT`` of the new one in the same version. Rows with any other action are ignored. When rows
are compared, null equals null and NaN equals NaN.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.columns import (
    ColumnOrName,
    all_not_null,
    to_column,
    columns_except,
    union_all,
)
from tallyward.functions.times import run_time_literal, resolve_run_time
from tallyward.operators.sequences import OrderedWindow, apply_ordered_window
from tallyward.operators.skew import HotKeys, lookup_join
from tallyward.operators.uniqueness import get_first_two_occurrences
from tallyward.sources.workspace import materialize

# Change log actions.
INSERT, DELETE = "INSERT", "DELETE"

# Per-row merge outcomes.
INSERTED = "INSERTED"
UPDATED = "UPDATED"
UNCHANGED = "UNCHANGED"
UNMATCHED = "UNMATCHED"


def last_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``. Supports streaming DataFrames."""
    return _select_row_per_key(
        df, keys, F.max_by(F.struct(*columns_except(df, keys)), F.struct(*order_by))
    )


def first_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``."""
    return _select_row_per_key(
        df, keys, F.min_by(F.struct(*columns_except(df, keys)), F.struct(*order_by))
    )


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(agg_expr.alias("_row"))
    return aggregated.select(*keys, "_row.*").select(*df.columns)


def drop_rows(current: DataFrame, ids: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove the rows of ``current`` whose key is in ``ids``. Unmatched keys are ignored."""
    remaining = lookup_join(current, ids.select(*keys).distinct(), keys, "left_anti")
    return remaining.select(*current.columns)


def upsert_rows(
    current: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    user: ColumnOrName | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Upsert ``incoming`` (one row per key), replacing all existing rows with a matching key.

    Audit columns present in ``current`` are maintained: ``updated_at`` and ``updated_by`` are set
    to ``as_of`` and the ``user`` column. New keys get the same values for ``created_at`` and
    ``created_by``, while existing keys keep those of their oldest row.
    """
    now = run_time_literal(as_of)
    user = F.lit(None).cast("string") if user is None else user
    audit_values = {
        "created_at": now,
        "created_by": user,
        "updated_at": now,
        "updated_by": user,
    }
    upserts = incoming.withColumns(
        {name: to_column(value) for name, value in audit_values.items()}
    )

    if creation_columns := [
        name for name in ("created_at", "created_by") if name in current.columns
    ]:
        nulls_last = [
            part for name in creation_columns for part in (F.isnull(name), name)
        ]
        oldest = F.min_by(F.struct(*creation_columns), F.struct(*nulls_last)).alias(
            "_oldest"
        )
        creation_values = F.coalesce("_oldest", F.struct(*creation_columns))
        upserts = upserts.join(
            current.groupBy(*keys).agg(oldest), list(keys), "left"
        ).withColumns({name: creation_values[name] for name in creation_columns})
    return drop_rows(current, incoming, keys).unionByName(
        upserts.select(*current.columns)
    )


def merge_rows(
    current: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    as_of: datetime | None = None,
) -> DataFrame:
    """Perform an idempotent upsert that leaves unchanged rows untouched.

    ``current`` has the columns ``created_at`` and ``updated_at``; ``incoming`` has its other
    columns and one row per key. ``outcome`` is ``INSERTED``, ``UPDATED``, ``UNCHANGED`` or, for a
    row with no incoming match, ``UNMATCHED``.

    Each side is shuffled once. Existing rows of an unmatched hot key are not shuffled. A matched
    hot key is reduced to its two oldest rows, which give the same outcome as the full set.
    """
    as_of = resolve_run_time(as_of)
    hot_keys = HotKeys(current, keys)
    if not hot_keys.exist():
        return _merge(current, incoming, keys, as_of)
    hot_matched = hot_keys.join_in_place(hot_keys.hot(current), incoming, "left_semi")
    hot_unmatched = hot_keys.join_in_place(hot_keys.hot(current), incoming, "left_anti")
    oldest_two = get_first_two_occurrences(hot_matched, keys, "created_at").drop(
        "occurrence"
    )
    merged = _merge(
        hot_keys.ordinary(current).unionByName(oldest_two), incoming, keys, as_of
    )
    return merged.unionByName(hot_unmatched.withColumn("outcome", F.lit(UNMATCHED)))


def _merge(
    current: DataFrame, incoming: DataFrame, keys: Sequence[str], as_of: datetime
) -> DataFrame:
    values = F.struct(*columns_except(current, [*keys, "created_at", "updated_at"]))
    oldest_first = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("created_at"))
    stored = current.select(
        *keys,
        "created_at",
        "updated_at",
        values.alias("_stored"),
        F.row_number().over(oldest_first).alias("_rank"),
        F.lead(F.lit(False), default=True).over(oldest_first).alias("_is_last"),
    )
    outcome = (
        F.when(F.isnull("_incoming"), UNMATCHED)
        .when(F.isnull("_stored"), INSERTED)
        .when(F.expr("_is_last AND _stored = _incoming"), UNCHANGED)
        .otherwise(UPDATED)
    )

    def set_audit_timestamp(name: str, *outcomes: str) -> Column:
        should_set = F.col("outcome").isin(*outcomes)
        return (
            F.when(should_set, run_time_literal(as_of))
            .otherwise(F.col(name))
            .alias(name)
        )

    return (
        stored.join(
            incoming.select(*keys, values.alias("_incoming")), list(keys), "full"
        )
        .filter("_incoming IS NULL OR _stored IS NULL OR _rank = 1")
        .withColumns({"outcome": outcome, "_row": F.coalesce("_incoming", "_stored")})
        .select(
            *keys,
            "_row.*",
            set_audit_timestamp("created_at", INSERTED),
            set_audit_timestamp("updated_at", INSERTED, UPDATED),
            "outcome",
        )
        .select(*current.columns, "outcome")
    )


def capture_changes(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    version: int = 1,
    after_is_grouped: bool = False,
) -> DataFrame:
    """Diff the distinct rows of the ``before`` and ``after`` snapshots into a change log.

    ``is_update`` flags the changes of non-null keys that have both a delete and an insert. Pass
    ``after_is_grouped`` if ``after`` is the direct result of grouping by the keys: it then needs
    neither hot key detection nor a second shuffle.
    """
    columns = before.columns
    sides = [
        before.withColumn("action", F.lit(DELETE)),
        after.select(*columns, F.lit(INSERT).alias("action")),
    ]
    unioned = union_all(sides)
    hot_keys = HotKeys(before if after_is_grouped else unioned, keys)
    inputs = sides if after_is_grouped else [unioned]
    has_insert = F.max(is_insert())
    has_delete = F.max(~is_insert())

    def compute_symmetric_diff(df: DataFrame) -> DataFrame:
        action = F.when(~has_delete, INSERT).when(~has_insert, DELETE).alias("action")
        return df.groupBy(*columns).agg(action).filter(F.isnotnull("action"))

    changes = compute_symmetric_diff(
        union_all(hot_keys.ordinary(df).repartition(*keys) for df in inputs)
    )
    key_window = Window.partitionBy(*keys)
    changes = changes.withColumn(
        "is_update", has_insert.over(key_window) & has_delete.over(key_window)
    )
    if hot_keys.exist():
        hot_changes = materialize(compute_symmetric_diff(hot_keys.hot(unioned)))
        update_flags = hot_changes.groupBy(*keys).agg(
            (has_insert & has_delete).alias("is_update")
        )
        changes = changes.unionByName(
            hot_keys.join_in_place(hot_changes, update_flags, "left")
        )
    return changes.withColumns(
        {
            "is_update": all_not_null(keys) & F.col("is_update"),
            "version": F.lit(version).cast("long"),
        }
    )


def is_insert() -> Column:
    """Return a predicate that matches ``INSERT`` changes."""
    return F.col("action") == INSERT


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep only the changes whose action is exactly ``INSERT`` or ``DELETE``."""
    return changes.filter(F.col("action").isin(INSERT, DELETE))


def change_order(changes: DataFrame) -> list[ColumnOrName]:
    """Return the sort order for applying changes: by version, deletes first, then ``change_id``."""
    tiebreaker = ["change_id"] if "change_id" in changes.columns else []
    return ["version", is_insert().alias("is_insert"), *tiebreaker]


def get_latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key, regardless of arrival order. Supports streaming."""
    return last_rows(filter_valid_changes(changes), keys, change_order(changes))


def apply_latest_changes(
    current: DataFrame, latest_changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the output of :func:`get_latest_changes` to ``current``."""
    inserts = latest_changes.filter(is_insert()).select(*current.columns)
    return drop_rows(current, latest_changes, keys).unionByName(inserts)


def apply_changes(
    current: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a batch of changes to a table. Order, redelivery and replay do not affect the result.

    The latest change for a key either replaces all its rows with one row or deletes them.
    """
    return apply_latest_changes(current, get_latest_changes(changes, keys), keys)


def compute_net_changes(
    changes: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Compact a change log to at most one ``DELETE`` and one ``INSERT`` per key.

    Keys that were created and then deleted, or have no net change in ``value_columns``, are omitted.
    """
    change = F.struct(*value_columns, "action", "version")
    sort_key = F.struct(*change_order(changes))
    first = F.min_by(change, sort_key)
    last = F.max_by(change, sort_key)
    row_images = (
        filter_valid_changes(changes)
        .groupBy(*keys)
        .agg(
            F.when(first["action"] == DELETE, first).alias("old"),
            F.when(last["action"] == INSERT, last).alias("new"),
        )
        .withColumn("is_update", all_not_null(["old", "new"]))
    )
    old, new = (
        F.struct(*(f"{image}.{name}" for name in value_columns))
        for image in ("old", "new")
    )
    return (
        row_images.filter(~F.col("is_update") | (old != new))
        .select(*keys, "is_update", F.inline(F.array_compact(F.array("old", "new"))))
        .select(*keys, *value_columns, "action", "is_update", "version")
    )


def extract_updates(
    changes: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return ``old`` and ``new`` structs for each key and version with a delete and an insert."""
    row = F.struct(*value_columns)
    sort_key = F.struct(*change_order(changes))
    return (
        filter_valid_changes(changes)
        .groupBy(*keys, "version")
        .agg(
            F.max_by(row, F.when(~is_insert(), sort_key)).alias("old"),
            F.max_by(row, F.when(is_insert(), sort_key)).alias("new"),
        )
        .filter(all_not_null(["old", "new"]))
    )


def build_version_history(
    baseline: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with every version of each key and its validity period.

    ``changes`` must have ``committed_at``. Rows of ``baseline`` come first, with null ``version``
    and ``valid_from``. ``ended_by`` is ``UPDATE``, ``DELETE``, or null for the current version.
    """
    changes = filter_valid_changes(changes).withColumnRenamed(
        "committed_at", "valid_from"
    )
    version_desc = F.bitwise_not("version")
    end_fields = F.struct(
        F.col("valid_from").alias("valid_to"),
        F.when(is_insert(), "UPDATE").otherwise(DELETE).alias("ended_by"),
    )

    def close_validity_periods(df: DataFrame, latest_first: OrderedWindow) -> DataFrame:
        versions = get_latest_changes(df, [*keys, "version"]).withColumn(
            "_ending", end_fields
        )
        return latest_first.with_previous(versions, _end="_ending").filter(is_insert())

    baseline_end = F.max_by(
        end_fields, F.struct(version_desc, *change_order(changes))
    ).alias("_end")
    history_parts = [
        lookup_join(baseline, changes.groupBy(*keys).agg(baseline_end), keys, "left"),
        apply_ordered_window(changes, keys, version_desc, close_validity_periods),
    ]
    return union_all(history_parts).select(
        *baseline.columns, "version", "valid_from", "_end.*"
    )
