"""DuckDB reference queries for the result history jobs."""

from tallyward.jobs.catalog_sql import DEFINITION_FIELD_CHANGES
from tallyward.jobs.lake_sql import (
    LATEST_CHANGES,
    KNOWN_CHANGES,
    LAST_WEEK,
    METRIC_ROWS,
    METRIC_SAMPLES,
    MONTH_START,
    NOW,
    ROW_COUNTS,
    RUNS,
    TIMED_RESULTS,
    utc_date_sql,
    relative_difference_sql,
    json_field,
    json_object,
)

_INTERVAL = "'^ *([0-9]{1,6}) +(SECOND|MINUTE|HOUR|DAY)S? *$'"
_INTERVAL_SECONDS = f"""
    nullif(TRY_CAST(regexp_extract(upper(schedule), {_INTERVAL}, 1) AS BIGINT), 0)
    * CASE regexp_extract(upper(schedule), {_INTERVAL}, 2)
        WHEN 'SECOND' THEN 1 WHEN 'MINUTE' THEN 60 WHEN 'HOUR' THEN 3600 ELSE 86400 END"""

_UNIQUE_DEFINITIONS = (
    "FROM check_definitions QUALIFY count(*) OVER (PARTITION BY check_id) = 1"
)

TYPED_RESULTS = f"""
    SELECT check_id, check_name, check_type, result, executed_at,
        TRY_CAST({json_field("object", "MAX_DATE", "VARCHAR")} AS TIMESTAMPTZ) AS max_date,
        {json_field("object", "SLA_MINUTES", "BIGINT")} AS sla_minutes,
        {json_field("object", "TOTAL_ROWS", "BIGINT")} AS total_rows,
        {json_field("object", "NUM_DUPLICADOS", "BIGINT")} AS duplicated_keys,
        {json_field("object", "CLAVES", "VARCHAR")} AS key_text,
        CAST(len([kind FOR kind IN json_type(object, '$.*') IF kind = 'OBJECT']) AS INTEGER)
            AS metric_count
    FROM (SELECT *, {json_object("details")} AS object FROM check_results)"""

COMPACTED_RESULTS = f"""
    WITH once AS (SELECT DISTINCT *, {utc_date_sql("executed_at")} AS run_day FROM check_results)
    SELECT 'DAILY' AS tier, check_id, result, run_day, count(*) AS row_count,
        min(executed_at) AS first_at, max(executed_at) AS last_at
    FROM once WHERE executed_at < {LAST_WEEK} GROUP BY ALL
    UNION ALL
    SELECT 'DETAIL', check_id, result, run_day, 1, executed_at, executed_at
    FROM once WHERE executed_at >= {LAST_WEEK} OR executed_at IS NULL"""


def due_checks_query(table: str) -> str:
    """Build a query that selects the checks due to run from a definitions table."""
    return f"""
    SELECT * FROM (
        SELECT *, last_run + to_seconds({_INTERVAL_SECONDS}) AS due_at
        FROM {table}
        LEFT JOIN (SELECT check_id, max(executed_at) AS last_run FROM check_results GROUP BY ALL)
            USING (check_id))
    WHERE is_active IS NOT FALSE AND (due_at IS NULL OR due_at <= {NOW})"""


DUE_CHECKS = f"SELECT check_id, schedule, last_run, due_at FROM ({due_checks_query('check_definitions')})"

MISSED_RUNS = f"""
    WITH gaps AS (
        SELECT check_id, {_INTERVAL_SECONDS} AS interval_seconds, executed_at AS gap_until,
            lag(executed_at) OVER (PARTITION BY check_id ORDER BY executed_at) AS gap_from,
            (epoch_us(gap_until) - epoch_us(gap_from)) / (interval_seconds * 1000000) AS intervals
        FROM (SELECT DISTINCT check_id, executed_at FROM ({TIMED_RESULTS}))
        JOIN ({_UNIQUE_DEFINITIONS}) USING (check_id))
    SELECT check_id, gap_from, gap_until, interval_seconds,
        CAST(floor(intervals + 0.5) AS BIGINT) - 1 AS missed
    FROM gaps WHERE intervals >= 1.5"""

TABLE_HEALTH = f"""
    WITH watched AS (
        SELECT DISTINCT target_schema, target_table, check_id FROM check_definitions
        WHERE is_active IS NOT FALSE AND target_schema IS NOT NULL AND target_table IS NOT NULL),
    latest AS (FROM ({RUNS}) QUALIFY executed_at = max(executed_at) OVER (PARTITION BY check_id))
    SELECT target_schema, target_table,
        count(*) FILTER (result = 'OK') AS ok_checks, count(*) FILTER (result = 'KO') AS ko_checks,
        count(*) FILTER (result = 'ERROR') AS error_checks,
        count(*) FILTER (result IS NULL) AS never_run, max(executed_at) AS last_run,
        CASE WHEN ko_checks > 0 THEN 'KO' WHEN error_checks > 0 THEN 'ERROR'
             WHEN never_run > 0 THEN 'UNKNOWN' ELSE 'OK' END AS health
    FROM watched LEFT JOIN latest USING (check_id) GROUP BY target_schema, target_table"""

QUALITY_SCORECARD = f"""
    SELECT CAST(3 - grouping(target_schema) - grouping(check_type) - grouping(run_day) AS INTEGER)
            AS depth,
        target_schema, check_type, run_day, count(*) AS runs, count(DISTINCT check_id) AS checks,
        count(*) FILTER (result = 'KO') AS ko_runs,
        count(*) FILTER (result = 'ERROR') AS error_runs,
        count(*) FILTER (result = 'OK') / count(*) AS pass_rate
    FROM (SELECT *, {utc_date_sql("executed_at")} AS run_day FROM ({RUNS}))
    LEFT JOIN ({_UNIQUE_DEFINITIONS}) USING (check_id)
    GROUP BY ROLLUP (target_schema, check_type, run_day) HAVING count(*) > 0"""

FAILURE_INCIDENTS = f"""
    WITH numbered AS (
        SELECT *, count(*) FILTER (result = 'OK') OVER in_time AS passes_before,
            lead(executed_at) OVER in_time AS next_at, lead(result) OVER in_time AS next_result
        FROM ({RUNS}) WINDOW in_time AS (PARTITION BY check_id ORDER BY executed_at))
    SELECT check_id, min(executed_at) AS started_at, max(executed_at) AS last_failed_at,
        count(*) AS failed_runs, count(*) FILTER (result = 'ERROR') AS error_runs,
        max(next_at) FILTER (next_result = 'OK') AS resolved_at,
        (epoch_us(resolved_at) - epoch_us(started_at)) // 1000000 AS recovery_seconds
    FROM numbered WHERE result <> 'OK' GROUP BY check_id, passes_before"""

FLAPPING_CHECKS = f"""
    WITH trails AS (
        SELECT *, list(result) OVER (
            PARTITION BY check_id ORDER BY executed_at ROWS 9 PRECEDING) AS trail
        FROM ({RUNS}) WHERE result <> 'ERROR'),
    scored AS (
        SELECT *, len([i FOR i IN range(1, len(trail)) IF trail[i] <> trail[i + 1]]) AS score
        FROM trails)
    SELECT check_id, count(*) AS runs, count(*) FILTER (trail[-2] <> result) AS flips,
        CAST(max(score) AS INTEGER) AS peak_score,
        min(executed_at) FILTER (score >= 4) AS first_flapping_at,
        max(executed_at) FILTER (score >= 4) AS last_flapping_at
    FROM scored GROUP BY check_id HAVING peak_score >= 4"""

METRIC_DRIFT_DAILY = f"""
    SELECT *, lag(mean_rel_diff) OVER (PARTITION BY check_id, metric ORDER BY run_day)
        AS previous_mean
    FROM (
        SELECT check_id, metric, {utc_date_sql("executed_at")} AS run_day, count(*) AS samples,
            avg(rel_diff) AS mean_rel_diff, max(rel_diff) AS max_rel_diff
        FROM ({METRIC_SAMPLES}) GROUP BY ALL)"""

ROW_COUNT_JUMPS = f"""
    SELECT *, {relative_difference_sql("previous_rows", "total_rows")} AS rel_diff,
        if(total_rows > previous_rows, 'UP', 'DOWN') AS direction
    FROM (
        SELECT check_id, executed_at,
            lag(total_rows) OVER (PARTITION BY check_id ORDER BY executed_at) AS previous_rows,
            total_rows
        FROM ({ROW_COUNTS}))
    WHERE rel_diff > 0.05"""

THRESHOLD_WHAT_IF = f"""
    WITH judged AS (
        SELECT check_id, executed_at, max(rel_diff) AS worst, bool_or(result = 'KO') AS failed
        FROM ({METRIC_ROWS}) WHERE result IN ('OK', 'KO') GROUP BY ALL),
    tried AS (
        SELECT *, unnest([1, 2, 5, 10, 20]) AS threshold_percent,
            worst > unnest(CAST([0.01, 0.02, 0.05, 0.1, 0.2] AS DOUBLE[])) AS fails
        FROM judged)
    SELECT check_id, threshold_percent, count(*) AS runs, count(*) FILTER (fails) AS ko_runs,
        count(*) FILTER (fails AND NOT failed) AS newly_ko,
        count(*) FILTER (failed AND NOT fails) AS newly_ok
    FROM tried GROUP BY ALL"""

RUNS_WITH_DEFINITION_VERSION = f"""
    SELECT r.check_id, executed_at, result,
        CASE WHEN action = 'INSERT' THEN 'CHANGED' WHEN action = 'DELETE' THEN 'DELETED'
             WHEN r.check_id IN (SELECT check_id FROM check_definitions) THEN 'BASELINE'
             ELSE 'UNKNOWN' END AS definition_state,
        version, change_id
    FROM ({RUNS}) r
    LEFT JOIN ({KNOWN_CHANGES}) c ON r.check_id = c.check_id AND committed_at <= executed_at
    QUALIFY row_number() OVER (
        PARTITION BY r.check_id, executed_at
        ORDER BY version DESC, action DESC, change_id DESC) = 1"""

ORPHANED_TASKS = f"""
    WITH standing AS (
        SELECT check_id, executed_at, coalesce(committed_at, {MONTH_START}) AS since,
            CASE WHEN action = 'DELETE' THEN 'DELETED'
                 WHEN action = 'INSERT' THEN if(is_active IS FALSE, 'INACTIVE', NULL)
                 WHEN check_id NOT IN (
                     SELECT check_id FROM check_definitions
                     UNION SELECT check_id FROM check_suite) THEN 'UNDEFINED'
                 WHEN check_id IN (
                     SELECT check_id FROM check_definitions
                     GROUP BY check_id HAVING bool_and(is_active IS FALSE)) THEN 'INACTIVE'
            END AS problem
        FROM ({TIMED_RESULTS}) LEFT JOIN ({LATEST_CHANGES}) USING (check_id))
    SELECT check_id, problem, since, count(DISTINCT executed_at) AS stray_runs,
        max(executed_at) AS last_run
    FROM standing WHERE problem IS NOT NULL AND executed_at > since GROUP BY ALL"""

SILENCED_FAILURES = f"""
    WITH commits AS (
        SELECT check_id, version, arg_max(committed_at, change_id) AS committed_at
        FROM definition_changes WHERE action = 'INSERT' GROUP BY ALL),
    edits AS (
        SELECT * EXCLUDE (loosened)
        FROM ({DEFINITION_FIELD_CHANGES}) JOIN commits USING (check_id, version) WHERE loosened)
    SELECT e.*, executed_at AS failed_at
    FROM edits e ASOF JOIN ({RUNS}) r ON e.check_id = r.check_id AND committed_at >= executed_at
    WHERE result = 'KO'"""
