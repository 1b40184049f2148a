"""Tallyward: data-quality checks that are declared as rows of a table and run on Spark."""

from tallyward.operators.changes import (
    apply_changes,
    capture_changes,
    drop_rows,
    upsert_rows,
)
from tallyward.operators.consistency import check_consistency, metric_diff
from tallyward.operators.definitions import load_definitions, validate_definitions
from tallyward.operators.freshness import check_freshness
from tallyward.operators.reconciliation import reconcile_keys, reconciliation_verdict
from tallyward.operators.schedules import cron_status, due_checks
from tallyward.operators.uniqueness import check_uniqueness, duplicate_keys
from tallyward.plans.registry import CheckRegistry
from tallyward.plans.releases import GuardedTable
from tallyward.plans.results import ResultHistory, append_results
from tallyward.plans.specs import reconcile_parameterized
from tallyward.plans.suite import run_checks, run_due_checks
from tallyward.session import build_session
from tallyward.sources.catalogs import Catalog, FolderCatalog
from tallyward.sources.folder import ParquetFolder
from tallyward.streaming.changes import Dispatcher, EditFollower, stream_changes

__all__ = [
    "Catalog",
    "CheckRegistry",
    "Dispatcher",
    "EditFollower",
    "FolderCatalog",
    "GuardedTable",
    "ParquetFolder",
    "ResultHistory",
    "append_results",
    "apply_changes",
    "build_session",
    "capture_changes",
    "check_consistency",
    "check_freshness",
    "check_uniqueness",
    "cron_status",
    "drop_rows",
    "due_checks",
    "duplicate_keys",
    "load_definitions",
    "metric_diff",
    "reconcile_keys",
    "reconcile_parameterized",
    "reconciliation_verdict",
    "run_checks",
    "run_due_checks",
    "stream_changes",
    "upsert_rows",
    "validate_definitions",
]
