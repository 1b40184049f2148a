"""Verify that each job with a reference SQL query matches the result computed by DuckDB.

Small jobs spend most of their time waiting, so the jobs in a test class run concurrently and each
test blocks on its own future.
"""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyarrow import parquet

from tests.statements import REFERENCE_SQL
from tests.support import assert_matches_sql, large_table_routes, plan_of, settings

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL, ids=lambda job: job.__name__
)

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@contextmanager
def _compare_selected_jobs(request, spark, lake: str) -> Iterator[dict]:
    def verify_job(job) -> None:
        result_df = job(spark, lake)
        plan = plan_of(result_df)
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        assert_matches_sql(result_df, lake, REFERENCE_SQL[job])

    selected_tests = (item for item in request.session.items if item.cls is request.cls)
    jobs = [item.callspec.params["job"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(verify_job, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


class TestSampleLake:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, data_root):
        with _compare_selected_jobs(
            request, spark, str(data_root / "sf0.01")
        ) as futures:
            yield futures

    @parametrize_jobs
    def test_job(self, comparisons, job):
        comparisons[job].result()


class TestOddLake:
    """Run jobs on dirty data, using the large-table code paths and a non-UTC session time zone."""

    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, odd_lake):
        with (
            large_table_routes(spark, hot_key_rows=8),
            settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}),
            _compare_selected_jobs(request, spark, odd_lake) as futures,
        ):
            yield futures

    @parametrize_jobs
    def test_job(self, comparisons, job):
        comparisons[job].result()


class TestEmptyLake:
    """Run jobs on empty tables, as in a newly created lake."""

    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, small_lake, tmp_path_factory):
        lake = tmp_path_factory.mktemp("empty")
        for table in Path(small_lake).glob("*.parquet"):
            parquet.write_table(
                parquet.read_schema(table).empty_table(), lake / table.name
            )
        with _compare_selected_jobs(request, spark, str(lake)) as futures:
            yield futures

    @parametrize_jobs
    def test_job(self, comparisons, job):
        comparisons[job].result()
