"""Storing verdicts and reading their details back."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyward import append_results
from tallyward.jobs.lake import TABLES
from tallyward.operators.measures import (
    extract_metric_rows,
    metric_samples,
    extract_typed_measures,
)
from tallyward.plans.results import ResultHistory, compact_history
from tallyward.sources.tables import Table
from tests.support import (
    NOW,
    assert_rows_equal,
    crash_after,
    create_df,
    minutes_ago,
    settings,
)


def _create_results_df(spark, *rows: dict):
    return create_df(spark, TABLES["check_results"], rows)


def test_a_measure_of_another_kind_reads_as_null(spark, tmp_path):
    noon = datetime(2024, 1, 30, 12)
    nothing = (None,) * 5
    # The broken details are made up for the test.
    cases = {
        '{"MAX_DATE":"2024-01-30T12:00:00Z","SLA_MINUTES":5,"TOTAL_ROWS":0}': (
            (noon, 5, 0, None, None, 0)
        ),
        '{"MAX_DATE":"2024-01-30T14:00+02:00"}': (noon, *nothing[1:], 0),
        '{"MAX_DATE":"2024-01-30T12:00:00"}': (noon, *nothing[1:], 0),
        '{"MAX_DATE":"2024-01-30"}': (datetime(2024, 1, 30), *nothing[1:], 0),
        '{"CLAVES":"a, b","NUM_DUPLICADOS":2}': (None, None, None, 2, "a, b", 0),
        '{"MAX_DATE":2024,"SLA_MINUTES":"5","TOTAL_ROWS":1.5,"CLAVES":7}': (
            *nothing,
            0,
        ),
        '{"MAX_DATE":"2024-13-45T00:00:00Z","total_rows":1,"NUM_DUPLICADOS":true}': (
            *nothing,
            0,
        ),
        '{"TOTAL_ROWS":{"REL_DIFF":0},"B":{},"C":[{}],"D":null}': (*nothing, 2),
        '{"TOTAL_ROWS":1': (*nothing, None),
        '{"TOTAL_ROWS":1} and more': (*nothing, None),
        '[{"TOTAL_ROWS":1}]': (*nothing, None),
        None: (*nothing, None),
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/Lima"}):
        exported = _create_results_df(
            spark, *({"check_id": text, "details": text} for text in cases)
        )
        typed = extract_typed_measures(append_results(exported, str(tmp_path)))
        assert_rows_equal(
            typed.drop("check_name", "check_type", "result", "executed_at"),
            [(text, *measures) for text, measures in cases.items()],
        )


def test_details_that_are_no_json_are_not_lost(spark, tmp_path):
    history = append_results(
        _create_results_df(spark, {"details": '{"cut'}), str(tmp_path)
    )
    assert_rows_equal(history.select(F.col("details").cast("string")), [('{"cut',)])


def test_only_objects_with_a_numeric_difference_are_metrics(spark):
    run = {"check_id": "c", "check_type": "CONSISTENCY", "executed_at": NOW}
    history = _create_results_df(
        spark,
        run
        | {
            "details": '{"a.b":{"REL_DIFF":1e-3},"B":{"REL_DIFF":"0.5"},"C":0.5,"D":{}}'
        },
        run | {"details": '{"a.b":{"REL_DIFF":0},"A.B":{"REL_DIFF":2}}'},
    )
    samples = metric_samples(extract_metric_rows(history))
    assert_rows_equal(samples, [("c", "a.b", NOW, 0.001), ("c", "A.B", NOW, 2.0)])


@pytest.mark.parametrize("writes", [1, 2])
def test_compaction_of_a_stored_history_survives_a_crash(spark, tmp_path, writes):
    def verdict(minutes: int | None, rows: int = 1) -> dict:
        time = None if minutes is None else minutes_ago(minutes)
        details = f'{{"TOTAL_ROWS":{rows}}}'
        return {
            "check_id": "a",
            "result": "OK",
            "executed_at": time,
            "details": details,
        }

    old = [verdict(90), verdict(90), verdict(90, rows=2), verdict(61)]
    verdicts = _create_results_df(spark, *old, verdict(60), verdict(60), verdict(None))
    history = append_results(verdicts, f"{tmp_path}/history")
    tables = Table(spark, f"{tmp_path}/recent"), Table(spark, f"{tmp_path}/archive")
    with crash_after(writes):
        compact_history(history, minutes_ago(60), *tables)
    recent, summaries = compact_history(history, minutes_ago(60), *tables)

    kept = extract_typed_measures(recent).select("executed_at", "total_rows")
    assert_rows_equal(kept, [(minutes_ago(60), 1), (None, 1)])
    first, last = minutes_ago(90), minutes_ago(61)
    assert_rows_equal(summaries, [("a", "OK", first.date(), 3, first, last)])


def test_last_runs_are_kept_current_without_reading_old_rows(spark, tmp_path):
    def ran(**minutes: int):
        return _create_results_df(
            spark,
            *(
                {"check_id": i, "executed_at": minutes_ago(m)}
                for i, m in minutes.items()
            ),
        )

    def expected(**minutes: int):
        return [(check_id, minutes_ago(ago)) for check_id, ago in minutes.items()]

    path = f"{tmp_path}/results"
    assert_rows_equal(
        ResultHistory(spark, path, ran(a=50, b=40)).last_runs(), expected(a=50, b=40)
    )

    unreadable = ran(a=50, b=40).withColumn(
        "check_id", F.raise_error("read again").cast("string")
    )
    history = ResultHistory(spark, path, unreadable)
    history.append(ran(a=10, b=90))
    history.append(ran(c=5))
    assert_rows_equal(history.last_runs(), expected(a=10, b=40, c=5))
    assert_rows_equal(history.last_runs(version=1), expected(a=10, b=40))

    history.clear()
    history.append(ran(a=70))
    assert_rows_equal(history.last_runs(), expected(a=70))
