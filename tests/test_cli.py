"""Tests for the command-line interface."""

import json
from datetime import timedelta

import pytest

from tallyward.cli import main
from tallyward.jobs import discover_jobs
from tests.support import NOW, assert_rows_equal, definition, create_df


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_job_uses_as_of_time_and_writes_output(spark, small_lake, tmp_path):
    output_path = str(tmp_path / "verdicts")
    main(
        [
            "freshness_by_feed",
            small_lake,
            "--as-of",
            "2030-01-01T00:00",
            "--output",
            output_path,
        ]
    )
    results = {row.result for row in spark.read.parquet(output_path).collect()}
    assert results == {"KO", "ERROR"}


class TestRegistryCommands:
    @pytest.fixture
    def run(self, spark, tmp_path, tmp_path_factory):
        def run_command(command: str, *args):
            output_path = str(tmp_path_factory.mktemp("output") / "rows")
            main(
                [
                    command,
                    str(tmp_path / "registry"),
                    *map(str, args),
                    "--output",
                    output_path,
                ]
            )
            return spark.read.parquet(output_path)

        return run_command

    @pytest.fixture
    def file_of(self, tmp_path_factory):
        def write_jsonl(*lines: dict | str):
            path = tmp_path_factory.mktemp("checks") / "checks.jsonl"
            path.write_text(
                "\n".join(x if isinstance(x, str) else json.dumps(x) for x in lines)
            )
            return path

        return write_jsonl

    def test_checks_run_on_schedule_and_reflect_definition_updates(
        self, spark, tmp_path, run, file_of
    ):
        target_df = create_df(spark, "id long, seen timestamp", [(1, NOW), (1, None)])
        target_df.write.parquet(f"{tmp_path}/things.parquet")

        def run_cycle(minutes: int):
            as_of = (NOW + timedelta(minutes=minutes)).isoformat()
            return run("cycle", "--tables", tmp_path, "--as-of", as_of).select(
                "check_id", "result"
            )

        hourly_check = definition(
            "fresh", "FRESHNESS", columns_key="seen", schedule="1 HOUR"
        )
        definitions_path = file_of(
            hourly_check, "", definition("unique"), definition("off", is_active=False)
        )
        assert run("declare", definitions_path).count() == 3
        for _ in range(2):
            assert_rows_equal(run_cycle(0), [("fresh", "OK"), ("unique", "KO")])

        run("declare", file_of(definition("unique", columns_key="id, seen")))
        assert_rows_equal(run_cycle(15), [("unique", "OK")])
        rerun_df = run(
            "rerun", "unique", "off", "--tables", tmp_path, "--as-of", NOW.isoformat()
        )
        assert_rows_equal(rerun_df.select("check_id", "result"), [("unique", "OK")])

        assert_rows_equal(
            run("drop", "unique", "other"),
            [("unique", "DROPPED"), ("other", "NOT_FOUND")],
        )
        assert_rows_equal(run_cycle(61), [("fresh", "KO")])
        assert_rows_equal(
            run("status").select("check_id", "state", "result"),
            [("fresh", "DEPLOYED", "KO"), ("off", "SUSPENDED", None)],
        )

    def test_declare_rejects_entire_file_if_any_line_is_invalid(self, run, file_of):
        lines = [definition("good"), "{cut off", definition("keyless", columns_key=" ")]
        with pytest.raises(SystemExit) as exc_info:
            run("declare", file_of(*lines, definition("twice"), definition("twice")))
        reasons = sorted(
            line.partition(":")[0] for line in str(exc_info.value).splitlines()[1:]
        )
        assert reasons == ["DUPLICATE_ID", "DUPLICATE_ID", "MALFORMED", "MISSING_KEY"]
        assert run("status").isEmpty()
