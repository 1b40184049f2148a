"""Test that reconciliations return the same results with shared and separate scans."""

import json

import pytest
from pyspark.sql import functions as F

from tallyward import FolderCatalog, ParquetFolder, reconcile_parameterized
from tallyward.plans import specs
from tallyward.plans.selections import parse_select_query
from tests.support import assert_rows_equal, create_df, plan_of, settings

SPECS_SCHEMA = "spec_id string, source_query string, target_query string, key_fields string, params string"


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("lake")
    source_rows = [
        (1, 1, "1"),
        (1, 1, "1"),
        (None, 1, None),
        (2, 2, "a:feed"),
        (3, 2, ""),
        (4, None, "4"),
    ]
    target_rows = [
        (1, 1, "1"),
        (None, 1, None),
        (None, 2, "A:FEED"),
        (2, 2, ""),
        (5, 3, "5"),
    ]
    create_df(spark, "id int, feed int, label string", source_rows).write.parquet(
        f"{path}/sent.parquet"
    )
    create_df(spark, "id long, feed int, label string", target_rows).write.parquet(
        f"{path}/kept.parquet"
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        return FolderCatalog(ParquetFolder(spark, path), "lake")


def _make_spec_row(
    spec_id: str, query_template: str, key_fields: str, *feeds: int | str | None
) -> tuple:
    params = json.dumps([{"feed": feed} for feed in feeds])
    return (
        spec_id,
        query_template.format("sent"),
        query_template.format("kept"),
        key_fields,
        params,
    )


def test_iterations_with_same_tables_and_key_scan_each_table_once(
    spark, catalog, monkeypatch
):
    captured_dfs = []
    original_reconcile = specs.reconcile_keys
    monkeypatch.setattr(
        specs,
        "reconcile_keys",
        lambda *args: captured_dfs.append(original_reconcile(*args))
        or captured_dfs[-1],
    )
    spec_rows = [
        _make_spec_row(
            "ids", "select id from {} where feed = :feed", "ID", 1, 2, 9, None
        ),
        _make_spec_row(
            "later", "SELECT label, id\nFROM {} WHERE feed >= :feed;", " id", 2
        ),
    ]
    assert_rows_equal(
        reconcile_parameterized(
            create_df(spark, SPECS_SCHEMA, spec_rows), catalog
        ).drop("reason"),
        [
            ("ids", 1, "OK", 0, 0),
            ("ids", 2, "KO", 1, 1),
            ("ids", 3, "OK", 0, 0),
            ("ids", 4, "OK", 0, 0),
            ("later", 1, "KO", 1, 2),
        ],
    )
    (plan,) = map(plan_of, captured_dfs)
    assert (
        plan.count("FileScan") == plan.count("Or(EqualTo(feed,1),EqualTo(feed,2))") == 2
    )


def test_shared_scans_preserve_results_and_errors(spark, catalog, monkeypatch):
    spec_rows = [
        _make_spec_row(
            "labels",
            "select label from {} where feed <= :feed -- so far",
            "label",
            1,
            2,
            "x",
        ),
        _make_spec_row("all", "select label from {}", "label", None),
        _make_spec_row(
            "pairs",
            "select id, label from {} where feed >= :feed",
            "id, label, id",
            1,
            2,
        ),
        _make_spec_row(
            "cast", "select id from {} where if(id = :feed, label, '0') > 0", "id", 1, 3
        ),
        _make_spec_row("renamed", "select feed id from {} where feed = :feed", "id", 2),
        _make_spec_row("unlisted", "select id from {} where feed = :feed", "label", 2),
    ]

    def run_reconciliation() -> list:
        results_df = reconcile_parameterized(
            create_df(spark, SPECS_SCHEMA, spec_rows), catalog
        )
        return results_df.withColumn("reason", F.to_json("reason")).collect()

    shared_scan_results = run_reconciliation()
    monkeypatch.setattr(specs, "_ITERATIONS_PER_SCAN", 1)
    assert_rows_equal(shared_scan_results, run_reconciliation())
    error_iterations = {
        (row.spec_id, row.iteration)
        for row in shared_scan_results
        if row.result == "ERROR"
    }
    assert error_iterations == {("labels", 3), ("cast", 2), ("unlisted", 1)}


@pytest.mark.parametrize(
    "sql",
    [
        "select id from sent where feed = :feed limit 1",
        "select id from sent where feed = :feed group by id",
        "select id from sent where label = 'a:feed'",
        "select id from sent where rand(1) < 0.5",
        "select id from sent where id in (select id from kept)",
        "select id from sent join kept using (id)",
        "select id from sent where feed = :unbound",
        "select 1 as id -- from sent",
        None,
    ],
)
def test_parse_select_query_returns_none_for_unsupported_queries(catalog, sql):
    assert parse_select_query(catalog, sql, {"feed": 1}, "first_") is None
