"""Streaming jobs end with the same table however their input arrives and wherever they stop."""

import random
import shutil
from pathlib import Path

import pytest
from pyarrow import parquet

from tallyward import Catalog, ResultHistory, run_due_checks
from tallyward.jobs import streams
from tallyward.operators.history import verdict_changes
from tallyward.session import default_settings
from tallyward.sources.tables import Table
from tallyward.streaming.verdicts import AlertMonitor, StatusMonitor
from tests.statements import REFERENCE_SQL
from tests.support import (
    NOW,
    assert_matches_sql,
    assert_rows_equal,
    crash_after,
    definition,
    definitions,
    create_df,
    minutes_ago,
)

NUM_BATCHES = 3
READING_TABLES = ["staged_readings", "warehouse_readings"]
STREAMED_TABLES = {
    streams.stream_definition_changes: ["definition_changes"],
    streams.stream_meter_freshness: ["staged_readings"],
    streams.stream_duplicate_keys: ["staged_readings"],
    streams.stream_consistency_windows: READING_TABLES,
    streams.stream_unpublished_readings: READING_TABLES,
    streams.stream_verdict_alerts: ["check_results"],
    streams.stream_status_board: ["check_results"],
}


def _append_batch(whole: Path, growing: Path, delivery: int) -> None:
    """Add a random share of a table's rows to its growing copy, so that most rows come late."""
    table = parquet.read_table(whole)
    order = random.Random(whole.name).sample(range(len(table)), len(table))
    growing.mkdir(exist_ok=True)
    parquet.write_table(
        table.take(order[delivery::NUM_BATCHES]), growing / f"{delivery}.parquet"
    )


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_shuffled_deliveries_with_a_crash_and_an_idle_start(
    spark, odd_lake, tmp_path, job
):
    lake = tmp_path / "lake"
    store = tmp_path / "store"
    streamed = [f"{name}.parquet" for name in STREAMED_TABLES[job]]
    shutil.copytree(odd_lake, lake, ignore=shutil.ignore_patterns(*streamed))

    def run():
        return job(spark, str(lake), store=str(store))

    for delivery in range(NUM_BATCHES):
        for name in streamed:
            _append_batch(Path(odd_lake, name), lake / name, delivery)
        if delivery == 1:
            with crash_after(1):
                run()
        assert_matches_sql(run(), lake, REFERENCE_SQL[job])

    written = set(store.rglob("*.parquet"))
    assert_matches_sql(run(), lake, REFERENCE_SQL[job])
    assert set(store.rglob("*.parquet")) == written


def test_defaults_yield_to_the_sessions_own_settings_and_leave_no_trace(spark):
    partitions = "spark.sql.shuffle.partitions"
    unset = "spark.sql.streaming.minBatchesToRetain"
    own = spark.conf.get(partitions)
    with default_settings(spark, {partitions: "1234", unset: "7"}):
        assert (spark.conf.get(partitions), spark.conf.get(unset)) == (own, "7")
    assert (spark.conf.get(partitions), spark.conf.get(unset, None)) == (own, None)


def test_a_board_follows_the_cycles_of_a_stored_history(spark, tmp_path):
    history = ResultHistory(spark, f"{tmp_path}/results")
    suite = definitions(spark, definition("a", "CONSISTENCY"))
    for minutes in (15, 0):
        run_due_checks(suite, Catalog(spark), history, minutes_ago(minutes))
    board = StatusMonitor(history.stream(), f"{tmp_path}/board").catch_up()
    assert_rows_equal(board.read(), [("a", "OK", NOW, NOW, 2, 0)])


class TestLateVerdicts:
    @pytest.fixture
    def results(self, spark, tmp_path):
        schema = create_df(
            spark, "check_id string, executed_at timestamp, result string", []
        ).schema
        return Table(spark, f"{tmp_path}/results", schema)

    @staticmethod
    def record(results: Table, *verdicts: tuple[int, str]) -> None:
        rows = [("a", minutes_ago(minutes), result) for minutes, result in verdicts]
        results.append(create_df(results.spark, results.schema, rows))

    def test_alerts_are_added_altered_and_withdrawn(self, results, tmp_path):
        def alerts():
            monitor = AlertMonitor(results.stream(), f"{tmp_path}/alerts")
            return monitor.catch_up().read().select("executed_at", "alert")

        self.record(results, (50, "OK"), (30, "KO"), (10, "OK"))
        assert_rows_equal(
            alerts(), [(minutes_ago(30), "OPENED"), (minutes_ago(10), "RECOVERED")]
        )

        self.record(results, (40, "KO"), (10, "ERROR"))
        with crash_after(2):
            alerts()
        revised = [(minutes_ago(40), "OPENED"), (minutes_ago(10), "CHANGED")]
        assert_rows_equal(alerts(), revised)

        self.record(results, (10, "OK"), (5, "ERROR"), (1, "ok"))
        assert_rows_equal(alerts(), revised)

    def test_late_rows_of_many_checks_all_take_their_place(self, results, tmp_path):
        for result, minutes in (("KO", 10), ("OK", 5), ("ERROR", 20)):
            rows = [(str(n), minutes_ago(minutes + 100 * n), result) for n in range(30)]
            results.append(create_df(results.spark, results.schema, rows))
            monitor = AlertMonitor(results.stream(), f"{tmp_path}/alerts").catch_up()
        counts = monitor.read().groupBy("alert").count()
        assert_rows_equal(counts, [("OPENED", 30), ("CHANGED", 30), ("RECOVERED", 30)])

    def test_ordering_a_batch_does_not_read_all_runs_again(
        self, results, tmp_path, monkeypatch, either_route
    ):
        self.record(results, (50, "OK"), (30, "KO"))
        monitor = AlertMonitor(results.stream(), f"{tmp_path}/alerts").catch_up()
        files = []

        def ordered(rows):
            files.extend(rows.inputFiles())
            return verdict_changes(rows)

        monkeypatch.setattr("tallyward.streaming.verdicts.verdict_changes", ordered)
        self.record(results, (20, "OK"), (20, "OK"), (10, None))
        assert_rows_equal(
            monitor.catch_up().read().select("alert"), [("OPENED",), ("RECOVERED",)]
        )
        assert files and set(files).isdisjoint(monitor.runs.read().inputFiles())

    def test_the_board_takes_back_a_pass_that_failed_after_all(self, results, tmp_path):
        def board():
            return (
                StatusMonitor(results.stream(), f"{tmp_path}/board").catch_up().read()
            )

        self.record(results, (30, "OK"), (20, "OK"))
        assert_rows_equal(
            board(), [("a", "OK", minutes_ago(20), minutes_ago(20), 2, 0)]
        )

        self.record(results, (20, "KO"), (40, "KO"), (30, "OK"))
        with crash_after(2):
            board()
        assert_rows_equal(
            board(), [("a", "KO", minutes_ago(20), minutes_ago(30), 3, 2)]
        )

        self.record(results, (20, "ERROR"), (30, "ERROR"))
        assert_rows_equal(board(), [("a", "ERROR", minutes_ago(20), None, 3, 3)])
