"""Tests for running check suites against synthetic tables."""

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tallyward import (
    Catalog,
    FolderCatalog,
    ParquetFolder,
    ResultHistory,
    reconcile_parameterized,
    run_checks,
    run_due_checks,
)
from tallyward.plans import declared, probes
from tallyward.plans.evidence import report_duplicate_keys
from tests.support import (
    NOW,
    assert_rows_equal,
    crash_after,
    definition,
    definitions,
    create_df,
    minutes_ago,
    settings,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("lake")
    rows = [(1, "a", minutes_ago(10)), (2, "a", minutes_ago(90)), (3, "o'clock", None)]
    create_df(spark, "id long, label string, seen timestamp", rows).write.parquet(
        f"{path}/things.parquet"
    )
    create_df(spark, "id long", [(2,)]).write.parquet(f"{path}/watched.parquet")
    return ParquetFolder(spark, path)


@pytest.fixture(scope="module")
def catalog(folder):
    return FolderCatalog(folder, "lake")


def _make_freshness_check(check_id: str, **overrides) -> dict:
    return definition(check_id, "FRESHNESS", **{"columns_key": "seen", **overrides})


def _make_consistency_check(
    check_id: str, source_query: str, target_query: str = "select 3 as n"
) -> dict:
    return definition(
        check_id,
        "CONSISTENCY",
        consistency_source_query=source_query,
        consistency_target_query=target_query,
    )


def _collect_results(results_df) -> dict[str, str]:
    return dict(results_df.select("check_id", "result").collect())


def test_check_errors_do_not_block_other_checks(spark, catalog):
    valid_checks = {
        "OK": [
            _make_freshness_check("fresh"),
            definition("unique"),
            _make_consistency_check("text", "select '3' as n;"),
        ],
        "KO": [
            _make_freshness_check("stale", where_clause="id > 1"),
            definition("repeats", columns_key="label"),
        ],
    }
    invalid_checks = [
        _make_freshness_check("no table", target_table="nothing"),
        _make_freshness_check("no schema", target_schema="other"),
        _make_freshness_check("no column", columns_key="missing"),
        _make_freshness_check("no time", columns_key="id"),
        _make_freshness_check(
            "bad cast in a shared scan", columns_key="cast(label as timestamp)"
        ),
        _make_freshness_check("bad filter", where_clause="id = = 1"),
        _make_freshness_check("filter is no condition", where_clause="id"),
        definition("aggregate key", columns_key="count(*)"),
        definition("no expression", columns_key="*"),
        definition("bad cast", columns_key="cast(label as int)"),
        _make_consistency_check("two rows", "select id as n from things"),
        _make_consistency_check("boolean", "select true as n"),
        _make_consistency_check("word", "select 'three' as n"),
        _make_consistency_check("repeated name", "select 1 as n, 2 as N"),
        _make_consistency_check("statement", "drop view things"),
    ]
    suite = definitions(
        spark, *invalid_checks, *valid_checks["OK"], *valid_checks["KO"]
    )
    checks_by_result = valid_checks | {"ERROR": invalid_checks}
    expected = {
        c["check_id"]: result
        for result, checks in checks_by_result.items()
        for c in checks
    }
    assert _collect_results(run_checks(suite, catalog, as_of=NOW)) == expected


def test_history_stores_details_for_every_result_type(spark, catalog, tmp_path):
    suite = definitions(
        spark,
        _make_freshness_check("f"),
        definition("u", columns_key="label"),
        _make_consistency_check(
            "c", "select count(*) + 1 as n, 1 as spare from things"
        ),
        definition("invalid", columns_key="\xa0"),
        definition("off", is_active=False),
    )
    history = ResultHistory(spark, str(tmp_path))
    run_checks(suite, catalog, history, minutes_ago(5))
    run_checks(suite, catalog, history, NOW)

    assert history.read().count() == 8
    latest_df = history.read().filter(F.col("executed_at") == NOW)
    json_rows = latest_df.select("check_id", F.to_json("details")).collect()
    details = {check_id: json.loads(text) for check_id, text in json_rows}
    assert details == {
        "f": {
            "MAX_DATE": "2024-01-30T23:50:00.000000Z",
            "SLA_MINUTES": 60,
            "TOTAL_ROWS": 3,
        },
        "u": {"NUM_DUPLICADOS": 1, "CLAVES": "label", "TOTAL_ROWS": 3},
        "c": {"N": {"SOURCE_VALUE": 4, "TARGET_VALUE": 3, "REL_DIFF": 0.25}},
        "invalid": {"REASON": "MISSING_KEY", "MESSAGE": None},
    }


@pytest.fixture
def scan_sizes(monkeypatch) -> list[int]:
    """Record the number of probes measured by each completed scan."""
    sizes, original_measure = [], probes._measure

    def spy_measure(*args):
        measurements = original_measure(*args)
        sizes.append(len(measurements))
        return measurements

    monkeypatch.setattr(probes, "_measure", spy_measure)
    return sizes


def test_probes_are_deduplicated_and_share_one_scan_per_table(
    spark, catalog, scan_sizes
):
    suite = definitions(
        spark,
        *(_make_freshness_check(f"f{n}", where_clause=f"id = {n}") for n in (1, 2, 3)),
        *(definition(f"u{n}") for n in (1, 2)),
        *(_make_consistency_check(f"c{n}", "select 3 as n") for n in (1, 2)),
    )
    results = _collect_results(run_checks(suite, catalog, as_of=NOW))
    assert [results[f"f{n}"] for n in (1, 2, 3)] == ["OK", "KO", "KO"]
    assert sorted(scan_sizes) == [1, 4]


def test_checks_on_same_key_with_different_filters_share_scan(
    spark, catalog, scan_sizes
):
    filters = {
        "all": None,
        "later": "id > 1",
        "none": "id > 9",
        "timed": "seen is not null",
    }
    checks = (
        definition(i, columns_key="label", where_clause=f) for i, f in filters.items()
    )
    results_df = run_checks(definitions(spark, *checks), catalog, as_of=NOW)
    assert_rows_equal(
        results_df.select("check_id", "duplicated_keys", "total_rows"),
        [("all", 1, 3), ("later", 0, 2), ("none", 0, 0), ("timed", 1, 2)],
    )
    assert scan_sizes == [4]


def test_aggregates_on_same_column_share_scan(spark, catalog, scan_sizes):
    queries = {
        "all": "select count(*) as n, sum(id) as spare from things",
        "later": "select round(avg(ID)) as n from things where id between 2 and 3;",
        "timed": "select max(id) as n from things where seen is not null -- so far",
        "none": "select count(id) + 3 as n from things where label = 'z'",
    }
    suite = definitions(
        spark, *(_make_consistency_check(name, sql) for name, sql in queries.items())
    )
    results = _collect_results(run_checks(suite, catalog, as_of=NOW))
    assert results == {"all": "OK", "later": "OK", "timed": "KO", "none": "OK"}
    assert sorted(scan_sizes) == [1, 4]


@pytest.mark.parametrize(
    "rows", [[], [(1, "1"), (1, "1"), (None, None), (2, ""), (None, "x")]]
)
def test_shared_scan_aggregates_match_individual_queries(
    spark, tmp_path, monkeypatch, rows
):
    create_df(spark, "id long, label string", rows).coalesce(1).write.parquet(
        f"{tmp_path}/t.parquet"
    )
    queries = [
        "select sum(id), count(*), -min(id) as least from t",
        "select sum(id) as n, count(id) from t where label is null",
        "select sum(id) as n, count_if(true) as kept from t where id = 1",
        "select count(distinct id) as n from t where id = 1",
        "select sum(id) as n, length('count(*)') as text from t where id = 1",
        "select sum(id) as n from t where id > 0 group by label",
        "select sum(id) as n from t where id > 0 having n > 9",
        "select sum(id) over () as n from t where id = 2",
        "select sum(id) as n, max(id) as N from t",
        "select 1 / count(id) as n from t where id > 9",
        "select min(label) as n from t where id = 1",
        "select max(label) as n from t",
    ]
    suite = definitions(
        spark, *(_make_consistency_check(str(n), sql) for n, sql in enumerate(queries))
    )

    def run_suite() -> list:
        results_df = run_checks(
            suite, FolderCatalog(ParquetFolder(spark, tmp_path), "lake")
        )
        return results_df.select(
            "check_id", "result", "message", "source_metrics"
        ).collect()

    shared_scan_results = run_suite()
    monkeypatch.setattr(probes, "_PROBES_PER_SCAN", 1)
    assert_rows_equal(shared_scan_results, run_suite())


def test_cast_error_affects_only_checks_that_select_invalid_row(spark, catalog):
    key_expr = "cast(if(id = 3, label, '1') as int)"
    checks = (
        definition(str(n), columns_key=key_expr, where_clause=f"id <= {n}")
        for n in (1, 2, 3)
    )
    results_df = run_checks(definitions(spark, *checks), catalog, as_of=NOW)
    assert _collect_results(results_df) == {"1": "OK", "2": "KO", "3": "ERROR"}


def test_invalid_sql_does_not_trigger_extra_scans(spark, catalog, scan_sizes):
    suite = definitions(
        spark,
        *(_make_freshness_check(f"f{n}", where_clause=f"id = {n}") for n in range(7)),
        _make_freshness_check("mistyped", columns_key="sene"),
        _make_consistency_check(
            "half valid", "select count(*) as n from things", "select n from nothing"
        ),
    )
    results = _collect_results(run_checks(suite, catalog, as_of=NOW))
    assert results["mistyped"] == results["half valid"] == "ERROR"
    assert scan_sizes == [7]


@pytest.mark.parametrize(
    "neighbours", [[], [_make_freshness_check("other f"), definition("other u")]]
)
def test_filter_supports_subquery_on_another_table(spark, folder, neighbours):
    subquery_filter = "id in (select id from watched)"
    checks = _make_freshness_check("f", where_clause=subquery_filter), definition(
        "u", where_clause=subquery_filter
    )
    results_df = run_checks(
        definitions(spark, *checks, *neighbours),
        FolderCatalog(folder, "lake"),
        as_of=NOW,
    )
    assert_rows_equal(
        results_df.filter("check_id in ('f', 'u')").select(
            "check_id", "result", "total_rows"
        ),
        [("f", "KO", 1), ("u", "OK", 1)],
    )


@pytest.mark.parametrize("aborts, result", [(1, "OK"), (2, "ERROR")])
def test_aborted_spark_job_is_retried_once(spark, catalog, monkeypatch, aborts, result):
    # Simulate the job aborts Spark reports after a task repeatedly loses its executor.
    pending_failures = [
        spark._jvm.org.apache.spark.SparkException("ExecutorLostFailure")
    ] * aborts
    original_measure = probes._measure

    def flaky_measure(plan):
        if pending_failures:
            raise Py4JJavaError("Job aborted", pending_failures.pop())
        return original_measure(plan)

    monkeypatch.setattr(probes, "_measure", flaky_measure)
    assert _collect_results(
        run_checks(definitions(spark, definition("u")), catalog)
    ) == {"u": result}


def test_runs_suite_spanning_multiple_pages(spark, catalog, monkeypatch):
    monkeypatch.setattr(declared, "PAGE_SIZE", 2)
    suite = definitions(
        spark,
        *(_make_freshness_check(str(sla), reference_value=sla) for sla in range(8, 13)),
    )
    expected = {"8": "KO", "9": "KO", "10": "OK", "11": "OK", "12": "OK"}
    assert _collect_results(run_checks(suite, catalog, as_of=NOW)) == expected


def test_restarted_run_skips_completed_pages(
    spark, catalog, tmp_path, monkeypatch, scan_sizes
):
    monkeypatch.setattr(declared, "PAGE_SIZE", 1)
    suite = definitions(
        spark,
        *(_make_freshness_check(str(n), where_clause=f"id = {n}") for n in range(3)),
    )
    history = ResultHistory(spark, str(tmp_path))
    with crash_after(2):
        run_checks(suite, catalog, history, NOW)
    run_checks(suite, catalog, history, NOW)
    assert history.read().count() == len(scan_sizes) == 3
    run_checks(suite, catalog, history, NOW)
    assert history.read().count() == len(scan_sizes) == 6


def test_reports_duplicate_keys_for_failed_uniqueness_checks(spark, catalog):
    suite = definitions(
        spark,
        definition("passes"),
        definition("composite", columns_key="label, nullif(id, id)"),
        definition("filtered", columns_key="id > 0", where_clause="id > 1"),
        definition("off", columns_key="label", is_active=False),
        definition("broken", columns_key="cast(label as int)"),
    )
    duplicates_df = report_duplicate_keys(suite, catalog)
    assert_rows_equal(
        duplicates_df.withColumn(
            "message", F.col("message").contains("CAST_INVALID_INPUT")
        ),
        [
            ("composite", "KO", '["a",null]', 2, None),
            ("filtered", "KO", '["true"]', 2, None),
            ("broken", "ERROR", None, None, True),
        ],
    )
    assert report_duplicate_keys(definitions(spark), catalog).isEmpty()


def test_empty_suite_returns_no_results(spark, catalog):
    assert run_checks(definitions(spark), catalog).count() == 0


def test_folder_catalog_isolates_sql_config_and_views_from_session(spark, folder):
    suite = definitions(
        spark,
        definition("cast", columns_key="cast(label as int)"),
        _make_freshness_check("zone", where_clause="hour(seen) = 23"),
    )
    session_conf = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    with settings(spark, session_conf):
        results_df = run_checks(suite, FolderCatalog(folder, "lake"), as_of=NOW)
        assert _collect_results(results_df) == {"cast": "ERROR", "zone": "OK"}
        assert spark.conf.get("spark.sql.ansi.enabled") == "false"
    assert not spark.catalog.tableExists("things")


def test_runs_checks_on_session_catalog_tables(spark, folder):
    folder.read("things").createOrReplaceGlobalTempView("things")
    suite = definitions(spark, definition("u", target_schema="global_temp"))
    assert _collect_results(run_checks(suite, Catalog(spark))) == {"u": "OK"}


@pytest.mark.parametrize(
    "page_size, writes", [(declared.PAGE_SIZE, 1), (1, 1), (1, 2), (1, 3)]
)
def test_scheduled_run_writes_results_exactly_once_after_crash(
    spark, catalog, tmp_path, monkeypatch, page_size, writes
):
    monkeypatch.setattr(declared, "PAGE_SIZE", page_size)
    suite = definitions(
        spark,
        definition("due"),
        definition("early"),
        definition("cron", schedule="0 6 * * *"),
    )
    previous_runs = [
        ("due", minutes_ago(15)),
        ("early", minutes_ago(14)),
        ("cron", minutes_ago(1)),
    ]
    base_df = create_df(
        spark, "check_id string, executed_at timestamp", previous_runs
    ).withColumns(
        dict.fromkeys(["check_name", "check_type", "result", "details"], F.lit("x"))
    )
    history = ResultHistory(spark, str(tmp_path), base_df)
    with crash_after(writes):
        run_due_checks(suite, catalog, history, NOW)
    run_due_checks(suite, catalog, history, NOW)
    assert_rows_equal(
        history.read().select("check_id", "executed_at"),
        [*previous_runs, ("due", NOW), ("cron", NOW)],
    )


def test_parameters_are_bound_as_values(spark, catalog):
    source_query = "select id from things where label = :label"
    target_query = "select 1 as id"
    injection = "a' or '1' = '1"
    params = {
        "each": json.dumps(
            [{"label": "a"}, {"label": "o'clock", "spare": {"x": []}}, {}]
        ),
        "hostile": json.dumps({"label": injection}),
        "null": '{"label": null}',
        "none": "[]",
        "not objects": '[{"label": "a"}, 2]',
        "not json": '{"label": NaN}',
    }
    rows = [
        (name, source_query, target_query, " ID ", text)
        for name, text in params.items()
    ]
    rows += [
        ("blank", target_query, target_query, "id", " \t"),
        ("no query", None, target_query, "id", None),
        ("no keys", target_query, target_query, None, None),
    ]
    columns = ["spec_id", "source_query", "target_query", "key_fields", "params"]
    specs_df = create_df(spark, ", ".join(f"{name} string" for name in columns), rows)
    results_df = reconcile_parameterized(specs_df, catalog)

    error_fields = ("ERROR", None, None)
    assert_rows_equal(
        results_df.drop("reason"),
        [
            ("each", 1, "KO", 1, 0),
            ("each", 2, "KO", 1, 1),
            ("each", 3, *error_fields),
            ("hostile", 1, "KO", 0, 1),
            ("null", 1, "KO", 0, 1),
            ("blank", 1, "OK", 0, 0),
            *(
                (name, 1, *error_fields)
                for name in ("not objects", "not json", "no query", "no keys")
            ),
        ],
    )
    reason = (
        results_df.filter("spec_id = 'hostile'").select(F.to_json("reason")).first()[0]
    )
    assert json.loads(reason) == {
        "PARAMS": {"label": injection},
        "SOURCE_ONLY": 0,
        "TARGET_ONLY": 1,
        "ERROR": None,
    }
