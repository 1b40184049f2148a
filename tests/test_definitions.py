"""Tests for loading, validating and scheduling check definitions."""

import json
import math

from tallyward import due_checks, load_definitions, validate_definitions
from tallyward.functions.text import WHITE_SPACE
from tallyward.functions.times import schedule_seconds
from tallyward.jobs.lake import TABLES
from tallyward.operators.definitions import parse_requests
from tallyward.operators.schedules import find_missed_runs
from tallyward.schemas import DEFINITIONS_SCHEMA
from tests.support import (
    NOW,
    assert_rows_equal,
    definition,
    definitions,
    create_df,
    minutes_ago,
)


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    defaults_df = load_definitions(
        create_df(spark, "CHECK_ID int, note string", [(1, "x")]), NOW
    )
    assert defaults_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in DEFINITIONS_SCHEMA
    ]
    assert_rows_equal(
        defaults_df.select(
            "check_id", "threshold_diff", "is_active", "created_at", "schedule"
        ),
        [("1", 0.05, True, NOW, None)],
    )
    explicit_nulls_df = load_definitions(definitions(spark, definition("a")), NOW)
    assert_rows_equal(
        explicit_nulls_df.select("threshold_diff", "is_active"), [(None, None)]
    )


def test_validation_reports_first_failure_reason(spark):
    cases = [
        (definition("valid"), None),
        (definition("VALID", is_active=False), None),
        (definition("no schedule", "OTHER", schedule=None), "MISSING_REQUIRED"),
        (definition("twice", check_name=None), "MISSING_REQUIRED"),
        (definition("twice", "OTHER"), "DUPLICATE_ID"),
        (definition("lower case", "freshness", columns_key=None), "UNSUPPORTED_TYPE"),
        (definition("padded", "FRESHNESS "), "UNSUPPORTED_TYPE"),
        (definition("blank", columns_key=WHITE_SPACE), "MISSING_KEY"),
        (definition("zero width", columns_key="\u200b"), None),
        (
            definition("neither", "FRESHNESS", columns_key="", reference_value=None),
            "MISSING_KEY",
        ),
        (definition("no sla", "FRESHNESS", reference_value=None), "MISSING_SLA"),
        (
            definition("no query", "CONSISTENCY", consistency_target_query="\n"),
            "MISSING_QUERY",
        ),
        (definition("needs no key", "CONSISTENCY", columns_key=None), None),
    ]
    validated_df = validate_definitions(definitions(spark, *(row for row, _ in cases)))
    assert_rows_equal(
        validated_df.select("check_id", "reason"),
        [(row["check_id"], reason) for row, reason in cases],
    )


def test_invalid_thresholds_use_fallback_value(spark):
    thresholds = [None, math.nan, 0.0, -1.0, 0.2]
    rows = [definition(str(value), threshold_diff=value) for value in thresholds]
    validated_df = validate_definitions(definitions(spark, *rows))
    assert_rows_equal(
        validated_df.select("effective_threshold"), [(0.01,)] * 4 + [(0.2,)]
    )


def test_request_bodies_are_parsed_strictly(spark):
    def make_body(**fields) -> str:
        return json.dumps(definition("ignored", **fields))

    # The malformed bodies are synthetic test data.
    cases = {
        make_body(): ("LOADED", 0.05, True),
        make_body(threshold_diff=None, is_active=None): ("LOADED", None, None),
        make_body(threshold_diff=1, is_active=False): ("LOADED", 1.0, False),
        make_body(created_at=7, unknown=[1], IS_ACTIVE="no"): ("LOADED", 0.05, True),
        make_body(schedule=None): ("MISSING_REQUIRED",),
        "{}": ("MISSING_REQUIRED",),
        make_body(threshold_diff="0.1"): ("MALFORMED",),
        make_body(reference_value=7.5): ("MALFORMED",),
        make_body(reference_value=2**70): ("MALFORMED",),
        make_body(is_active="true"): ("MALFORMED",),
        make_body(is_active=1): ("MALFORMED",),
        make_body(schedule=15): ("MALFORMED",),
        make_body(where_clause=["a"]): ("MALFORMED",),
        make_body() + "}": ("MALFORMED",),
        make_body()[:-1]: ("MALFORMED",),
        f"[{make_body()}]": ("MALFORMED",),
        "null": ("MALFORMED",),
        "": ("MALFORMED",),
        None: ("MALFORMED",),
    }
    rows = [{"operation": "UPSERT", "check_id": "a", "body": text} for text in cases]
    rows.append({"operation": "upsert", "check_id": "a", "body": "not a request"})
    parsed_rows = parse_requests(
        create_df(spark, TABLES["definition_requests"], rows), NOW
    ).collect()
    assert {row.check_id for row in parsed_rows} == {"a"}
    assert {
        row.body: (row.status, row.threshold_diff, row.is_active)[
            : len(cases[row.body])
        ]
        for row in parsed_rows
    } == cases


def test_schedule_seconds_parses_only_valid_intervals(spark):
    interval_seconds = {
        "15 MINUTE": 900,
        " 2  hours ": 7200,
        "000001 Day": 86400,
        "999999 DAYS": 999999 * 86400,
        "1 second": 1,
    }
    invalid_intervals = [
        "0 MINUTE",
        "1.5 HOUR",
        "1000000 SECOND",
        "5MINUTE",
        "5\tMINUTE",
        "5 DAY\n",
        "",
        None,
    ]
    expected = interval_seconds | dict.fromkeys(invalid_intervals)
    schedules_df = create_df(spark, "schedule string", zip(expected))
    assert_rows_equal(
        schedules_df.select("schedule", schedule_seconds("schedule")), expected.items()
    )


def test_check_is_due_once_interval_has_elapsed(spark):
    definitions_df = definitions(
        spark,
        *map(definition, ["elapsed", "early", "never"]),
        definition("cron", schedule="USING CRON 0 6 * * * UTC"),
        definition("off", is_active=False),
    )
    runs = [
        ("elapsed", minutes_ago(15)),
        ("early", minutes_ago(14)),
        ("early", minutes_ago(99)),
    ]
    history_df = create_df(
        spark, "check_id string, executed_at timestamp", [*runs, ("cron", NOW)]
    )
    assert_rows_equal(
        due_checks(definitions_df, history_df, NOW).select(
            "check_id", "last_run", "due_at"
        ),
        [("elapsed", minutes_ago(15), NOW), ("never", None, None), ("cron", NOW, None)],
    )


def test_missed_run_requires_gap_of_at_least_one_and_a_half_intervals(spark):
    run_times = [minutes_ago(minutes) for minutes in (82.4, 60, 37.5, 0)]
    history_df = create_df(
        spark, "check_id string, executed_at timestamp", [("a", t) for t in run_times]
    )
    assert_rows_equal(
        find_missed_runs(definitions(spark, definition("a")), history_df),
        [
            ("a", run_times[1], run_times[2], 900, 1),
            ("a", run_times[2], run_times[3], 900, 2),
        ],
    )
