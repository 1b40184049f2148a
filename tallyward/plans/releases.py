"""Write-audit-publish: a new table version is published only if no check regresses."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.times import SECOND, micros_between
from tallyward.functions.verdicts import ERROR, FRESHNESS, UNIQUENESS, severity
from tallyward.operators.definitions import is_active, validate_definitions
from tallyward.plans.concurrency import run_concurrently
from tallyward.plans.declared import create_small_df
from tallyward.plans.probes import SharedScanCache
from tallyward.plans.suite import as_tasks, evaluate_tasks
from tallyward.schemas import DOUBLE, RESULTS_SCHEMA, STRING, build_schema
from tallyward.sources.catalogs import FolderCatalog
from tallyward.sources.folder import ParquetFolder
from tallyward.sources.tables import Table


class GuardedTable:
    """A table in a Parquet folder, with its later versions and audit results stored under ``path``.

    Each candidate is written once. Publishing appends a single pointer row instead of copying data,
    so after an interruption readers see either the old version or the validated new one.
    """

    def __init__(self, path: str, folder: ParquetFolder, schema: str, table_name: str):
        self._folder = folder
        self._schema = schema
        self._name = table_name
        self.candidates = Table(folder.spark, f"{path}/candidates")
        self.releases = Table(
            folder.spark, f"{path}/releases", build_schema(candidate=STRING)
        )
        verdicts_schema = build_schema(
            RESULTS_SCHEMA, measure=DOUBLE, candidate=STRING, side=STRING
        )
        self.verdicts = Table(folder.spark, f"{path}/verdicts", verdicts_schema)

    def read(self) -> DataFrame:
        """Read the latest published candidate, or the original table if none has been published."""
        return self._version(self._folder.read(self._name), self._live())

    def propose(
        self, df: DataFrame, definitions: DataFrame, as_of: datetime, candidate: str
    ) -> DataFrame:
        """Stage ``df``, audit the live and staged versions, and publish unless a check regresses.

        Runs the valid, active definitions that use this table as target or source. Returns each
        check's result and measure before and after, whether it ``regressed`` and whether the
        candidate was ``published``. Every step is idempotent per ``candidate`` name, and queries
        that do not read this table run once for both versions.
        """
        self.candidates.replace(df, candidate)
        references_table = F.lit(self._name).isin(
            F.col("target_table"), F.col("source_table")
        )
        valid_checks = validate_definitions(definitions).filter("reason IS NULL")
        tasks = as_tasks(valid_checks.filter(is_active() & references_table))
        live_version = self._live()
        scan_cache = SharedScanCache(self._name)
        before_df, after_df = run_concurrently(
            self._folder.spark,
            lambda: self._judge(
                tasks, live_version, as_of, candidate, "before", scan_cache
            ),
            lambda: self._judge(
                tasks, candidate, as_of, candidate, "after", scan_cache
            ),
        )
        comparison_df = before_df.join(after_df, ["check_id", "check_type"]).select(
            *("check_id", "check_type", "result_before", "result_after"),
            *("measure_before", "measure_after"),
            (severity("result_after") > severity("result_before")).alias("regressed"),
        )
        if passed := comparison_df.filter("regressed").isEmpty():
            release_df = create_small_df(
                self._folder.spark, [{"candidate": candidate}], self.releases.schema
            )
            self.releases.append(release_df, candidate)
        return comparison_df.withColumn("published", F.lit(passed))

    def _live(self) -> str | None:
        return next((commit.name for commit in reversed(self.releases.commits())), None)

    def _version(self, original_df: DataFrame, candidate: str | None) -> DataFrame:
        candidates = Table(original_df.sparkSession, self.candidates.path)
        return candidates.read_commit(candidate) if candidate else original_df

    def _judge(
        self,
        tasks: DataFrame,
        version: str | None,
        as_of: datetime,
        candidate: str,
        side: str,
        scan_cache: SharedScanCache,
    ) -> DataFrame:
        """Evaluate the tasks against one table version and return the stored results.

        The measure is an age in seconds, a duplicate key count or a relative difference.
        """
        commit_name = f"{candidate}-{side}"
        if not self.verdicts.has(commit_name):
            table_overrides = {
                self._name: lambda original_df: self._version(original_df, version)
            }
            catalog = FolderCatalog(self._folder, self._schema, **table_overrides)
            check_type = F.col("check_type")
            measure = (
                F.when(F.col("result") == ERROR, None)
                .when(
                    check_type == FRESHNESS,
                    micros_between("max_date", "executed_at") / SECOND,
                )
                .when(check_type == UNIQUENESS, F.col("duplicated_keys"))
                .otherwise(F.col("max_rel_diff"))
            )
            audit_columns = {
                "measure": measure,
                "candidate": F.lit(candidate),
                "side": F.lit(side),
            }
            results = evaluate_tasks(tasks, catalog, as_of, shared=scan_cache)
            self.verdicts.append(results.withColumns(audit_columns), commit_name)
        return self.verdicts.read_commit(commit_name).selectExpr(
            "check_id",
            "check_type",
            f"result AS result_{side}",
            f"measure AS measure_{side}",
        )
