"""Build a copy of a sample lake with synthetic data quality issues for testing.

The copy has nulls in nullable columns, duplicate rows, and hot keys covering a third of a table.
"""

import random
from dataclasses import dataclass
from pathlib import Path

import pyarrow
from pyarrow import parquet


@dataclass(frozen=True)
class _CorruptionSpec:
    never_null: tuple[str, ...] = ()
    # Columns to skew by assigning the same value to a third of the rows.
    hot: tuple[str, ...] = ()
    # Rows that share a value in this column must remain exact duplicates.
    identity: str | None = None
    may_repeat: bool = True


_CORRUPTION_SPECS = {
    "check_definitions": _CorruptionSpec(("check_id",), hot=("check_id",)),
    "previous_definitions": _CorruptionSpec(("check_id",), hot=("check_id",)),
    "check_suite": _CorruptionSpec(("check_id",)),
    "definition_changes": _CorruptionSpec(
        ("change_id", "check_id", "action", "is_update", "version", "committed_at"),
        hot=("check_id",),
        identity="change_id",
    ),
    "definition_requests": _CorruptionSpec(
        ("request_id", "requested_at", "operation"), hot=("check_id",), may_repeat=False
    ),
    "check_results": _CorruptionSpec(hot=("check_id",)),
    "reconciliation_specs": _CorruptionSpec(("spec_id",), may_repeat=False),
    "staged_readings": _CorruptionSpec(
        ("landing_id", "batch_id", "loaded_at"),
        hot=("reading_id", "feed_id", "meter_id", "batch_id"),
        identity="landing_id",
    ),
    "warehouse_readings": _CorruptionSpec(
        ("created_at", "updated_at"), hot=("reading_id", "feed_id")
    ),
    "batch_manifests": _CorruptionSpec(("batch_id",), identity="batch_id"),
    "meters": _CorruptionSpec(("meter_id",), hot=("serial_no",), may_repeat=False),
    "feeds": _CorruptionSpec(("feed_id",), may_repeat=False),
    "events": _CorruptionSpec(("event_id",)),
    "orders": _CorruptionSpec(("o_orderkey",), may_repeat=False),
    "lineitem": _CorruptionSpec(("l_orderkey",), hot=("l_orderkey",)),
    "documents": _CorruptionSpec(("doc_id",), hot=("text",), may_repeat=False),
}
_NULL_FRACTION = 0.04
_DUPLICATION_FACTORS = [1] * 18 + [2, 5]


def build_dirty_lake(source_dir: Path, target_dir: Path) -> str:
    """Copy the lake at ``source_dir`` to ``target_dir``, injecting nulls, duplicates and skew."""
    hot_values = {}
    for table_name, spec in _CORRUPTION_SPECS.items():
        table = parquet.read_table(source_dir / f"{table_name}.parquet")
        rows = table.to_pylist()
        for column in spec.hot:
            hot_values.setdefault(
                column, next(row[column] for row in rows if row[column])
            )

        dirty_rows = []
        for index, row in enumerate(rows):
            rng = random.Random(f"{table_name}:{row.get(spec.identity, index)}")
            for column in row:
                if column not in spec.never_null and rng.random() < _NULL_FRACTION:
                    row[column] = None
                elif column in spec.hot and rng.random() < 1 / 3:
                    row[column] = hot_values[column]
            dirty_rows += [row] * (
                rng.choice(_DUPLICATION_FACTORS) if spec.may_repeat else 1
            )
        random.Random(table_name).shuffle(dirty_rows)
        dirty_table = pyarrow.Table.from_pylist(dirty_rows, table.schema)
        parquet.write_table(dirty_table, target_dir / f"{table_name}.parquet")
    return str(target_dir)
