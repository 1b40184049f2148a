"""Storage and compaction of the check result history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.columns import columns_except, union_all
from tallyward.functions.times import run_time_literal, resolve_run_time
from tallyward.operators.history import summarize_by_day
from tallyward.operators.measures import parse_details
from tallyward.operators.skew import repeat_rows
from tallyward.plans.concurrency import run_concurrently
from tallyward.schemas import RESULTS_SCHEMA, STRING, TIMESTAMP, VARIANT, build_schema
from tallyward.sources.sizes import is_known_empty
from tallyward.sources.tables import Table
from tallyward.sources.workspace import materialize

_LAST_RUNS_SCHEMA = build_schema(check_id=STRING, executed_at=TIMESTAMP)


def timestamped_commit_name(prefix: str, as_of: datetime) -> str:
    """Build a commit name from ``prefix`` and the ``as_of`` timestamp."""
    return f"{prefix}-{resolve_run_time(as_of):%Y%m%dT%H%M%S.%f}"


class ResultHistory(Table):
    """The append-only results table. ``details`` given as JSON text is stored as a variant."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        super().__init__(
            spark,
            path,
            RESULTS_SCHEMA,
            None if base is None else _normalize_details(base),
        )
        self._summaries = Table(spark, f"{self.path}/_last_runs", _LAST_RUNS_SCHEMA)

    def append(self, df: DataFrame, name: str | None = None) -> DataFrame:
        return super().append(_normalize_details(df), name)

    def append_missing(self, df: DataFrame, existing_df: DataFrame) -> None:
        """Append the rows of ``df`` that are not in ``existing_df``, a subset of this history.

        Uses ``EXCEPT ALL`` semantics: a row that appears three times and is already stored twice is
        appended once, so a growing export can be reimported. Skips the write if nothing is missing.
        """
        if is_known_empty(existing_df):
            self.append(df)
            return
        weighted_dfs = _normalize_details(df).withColumn(
            "n", F.lit(1)
        ), existing_df.withColumn("n", F.lit(-1))
        missing_df = materialize(
            union_all(weighted_dfs)
            .groupBy(
                *columns_except(existing_df, ["details"]),
                F.to_json("details").alias("json"),
            )
            .agg(F.first("details").alias("details"), F.sum("n").alias("n"))
            .filter("n > 0")
            .drop("json")
        )
        if not missing_df.isEmpty():
            self.append(repeat_rows(missing_df, "n"))

    def progress_folder(self, as_of: datetime, name: str | None = None) -> str:
        """Return the checkpoint folder for the ``as_of`` run that will be appended next."""
        return f"{self.path}/_progress/{timestamped_commit_name(name or 'run', as_of)}-{self.version()}"

    def last_runs(self, version: int | None = None) -> DataFrame:
        """Return the latest ``executed_at`` per ``check_id`` as of ``version`` (default: current).

        Each summary is cached by version in a subfolder. The next is computed incrementally from it
        and the rows appended since, so a scheduled cycle does not rescan the full history.
        """
        version = self.version() if version is None else version
        cached_versions = [int(commit.name) for commit in self._summaries.commits()]
        if version in cached_versions:
            return self._summaries.read_commit(str(version))
        base_version = max((v for v in cached_versions if v < version), default=-1)
        new_commits = [
            commit
            for commit in self.commits()
            if base_version < commit.version <= version
        ]
        if base_version < 0 or any(commit.replaces for commit in new_commits):
            runs_df = self.read(version)
        else:
            runs_df = union_all(
                [
                    self._summaries.read_commit(str(base_version)),
                    self._scan(new_commits),
                ]
            )
        latest_df = runs_df.groupBy("check_id").agg(
            F.max("executed_at").alias("executed_at")
        )
        return self._summaries.replace(latest_df, str(version))


def _normalize_details(results: DataFrame) -> DataFrame:
    return results.withColumn("details", parse_details(results))


def append_results(results: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Append results to the history at ``path``, once per commit ``name``, and return all its rows."""
    history = ResultHistory(results.sparkSession, path)
    history.append(results, name)
    return history.read()


def compact_history(
    history: DataFrame, keep_from: datetime, recent: Table, archive: Table
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the history, keep rows from ``keep_from`` onward and roll up older rows by day.

    Rows with a null ``executed_at`` count as recent. ``history`` is not modified and each output
    table is overwritten once per ``keep_from``, so a restart cannot lose or double-count rows.
    Returns the stored recent rows and daily summaries.
    """
    # Spark cannot compare variants, so they are compared as JSON text.
    is_variant = history.schema["details"].dataType == VARIANT
    comparable_df = (
        history.withColumn("details", F.to_json("details")) if is_variant else history
    )
    deduplicated_df = comparable_df.distinct()
    if is_variant:
        deduplicated_df = deduplicated_df.withColumn("details", F.parse_json("details"))

    is_old = (F.col("executed_at") < run_time_literal(keep_from)) & F.isnotnull(
        "executed_at"
    )
    commit_name = timestamped_commit_name("compaction", keep_from)
    recent_df, summaries_df = run_concurrently(
        history.sparkSession,
        lambda: recent.replace(deduplicated_df.filter(~is_old), commit_name),
        lambda: archive.replace(
            summarize_by_day(deduplicated_df.filter(is_old)), commit_name
        ),
    )
    return recent_df, summaries_df
