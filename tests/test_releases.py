"""Test which queries the audit of a candidate table version runs, and how often."""

from collections import Counter

import pytest

from tallyward import GuardedTable, ParquetFolder
from tallyward.plans import probes
from tests.support import NOW, assert_rows_equal, definition, definitions, create_df


@pytest.fixture
def audit(spark, tmp_path):
    """Return a function that audits a four-row candidate against a two-row table.

    Each keyword argument defines a consistency check as a (source query, target query) pair.
    """
    candidate_df = create_df(spark, "id long", [(1,), (1,), (None,), (None,)])
    candidate_df.write.parquet(f"{tmp_path}/lake/origins.parquet")
    candidate_df.distinct().write.parquet(f"{tmp_path}/lake/things.parquet")
    folder = ParquetFolder(spark, f"{tmp_path}/lake")

    def run_audit(**queries: tuple[str, str]):
        checks = (
            definition(
                name,
                "CONSISTENCY",
                consistency_source_query=s,
                consistency_target_query=t,
            )
            for name, (s, t) in queries.items()
        )
        table = GuardedTable(f"{tmp_path}/store", folder, "lake", "things")
        audit_df = table.propose(
            candidate_df, definitions(spark, *checks), NOW, "grown"
        )
        return audit_df.select("check_id", "result_before", "result_after")

    return run_audit


def test_query_on_other_tables_runs_once_for_both_versions(audit, monkeypatch):
    executed_queries = []
    original_isolate = probes._isolate

    def isolate_spy(catalog, scan, plan):
        executed_queries.extend(probe.query for probe in scan)
        return original_isolate(catalog, scan, plan)

    monkeypatch.setattr(probes, "_isolate", isolate_spy)
    source_sql, target_sql = (
        f"select count(*) as n from {table}" for table in ("origins", "things")
    )
    multi_row_sql = "select id as n from origins"
    results_df = audit(
        rows=(source_sql, target_sql), failing=(multi_row_sql, target_sql)
    )
    assert_rows_equal(results_df, [("rows", "KO", "OK"), ("failing", "ERROR", "ERROR")])
    assert Counter(executed_queries) == {source_sql: 1, multi_row_sql: 1, target_sql: 2}


def test_all_table_reference_styles_resolve_to_each_version(audit):
    count_queries = {
        "capitals": "select count(*) as n from `THINGS`",
        "subquery": "select max((select count(*) from things)) as n from origins",
        "computed": "select count(*) as n from identifier('thi' || 'ngs')",
    }
    # Run jobs sequentially so the table's view is registered before identifier() resolves its name.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            probes, "map_concurrently", lambda _, func, items: list(map(func, items))
        )
        results_df = audit(
            **{name: ("select 4 as n", sql) for name, sql in count_queries.items()}
        )
    assert_rows_equal(results_df, [(name, "KO", "OK") for name in count_queries])
