"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from tallyward.jobs.catalog_sql import PARSED_REQUESTS, deployment_query
from tallyward.jobs.lake_sql import (
    LATEST_CHANGES,
    DEFINITION_COLUMNS,
    NOW,
    RUNS,
    relative_difference_sql,
)

VERSIONED_DEFINITIONS = f"""
    WITH deciding AS ({LATEST_CHANGES})
    SELECT {DEFINITION_COLUMNS}, version FROM deciding WHERE action = 'INSERT'
    UNION ALL
    SELECT *, NULL FROM check_definitions ANTI JOIN deciding USING (check_id)"""

EDITED_TASKS = f"""
    WITH edits AS (
        FROM (
            FROM ({PARSED_REQUESTS}) WHERE status = 'LOADED'
            UNION ALL BY NAME
            FROM definition_requests WHERE operation = 'DROP' AND check_id IS NOT NULL)
        QUALIFY row_number() OVER (
            PARTITION BY check_id ORDER BY requested_at DESC, request_id DESC) = 1),
    edited AS (
        SELECT {DEFINITION_COLUMNS} FROM edits WHERE operation = 'UPSERT'
        UNION ALL
        SELECT * FROM check_definitions ANTI JOIN edits USING (check_id)),
    fates AS (
        FROM ({deployment_query("edited")})
        UNION ALL BY NAME
        SELECT check_id, 'DROPPED' AS state FROM edits WHERE operation = 'DROP')
    SELECT check_id, request_id, state NOT IN ('DROPPED', 'REMOVED') AS still_defined,
        fates.* EXCLUDE (check_id)
    FROM fates LEFT JOIN edits USING (check_id)"""

METER_FRESHNESS = f"""
    SELECT meter_id, max(read_at) AS max_date, count(landing_id) AS total_rows,
        if(max_date >= {NOW} - to_minutes(1440), 'OK', 'KO') AS result
    FROM meters LEFT JOIN staged_readings USING (meter_id) GROUP BY meter_id"""

DUPLICATED_READINGS = """
    SELECT reading_id, count(*) AS row_count, min(loaded_at) AS first_loaded_at,
        list_sort(list(loaded_at))[2] AS duplicated_at
    FROM (SELECT DISTINCT landing_id, reading_id, loaded_at FROM staged_readings)
    GROUP BY reading_id HAVING row_count > 1"""

_HOURLY_TOTALS = """
    SELECT date_trunc('hour', read_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
        count(*) AS n, CAST(sum(kwh) AS DECIMAL(22, 3)) AS kwh"""

CONSISTENCY_BY_HOUR = f"""
    SELECT window_start, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
        s.kwh AS source_kwh, t.kwh AS target_kwh,
        greatest({relative_difference_sql("source_rows", "target_rows")}, {relative_difference_sql("s.kwh", "t.kwh")})
            AS max_rel_diff,
        if(max_rel_diff > 0.05, 'KO', 'OK') AS result
    FROM ({_HOURLY_TOTALS} FROM staged_readings WHERE read_at IS NOT NULL GROUP BY ALL) s
    FULL JOIN ({_HOURLY_TOTALS} FROM warehouse_readings WHERE read_at IS NOT NULL GROUP BY ALL) t
        USING (window_start)"""

UNPUBLISHED_READINGS = f"""
    SELECT reading_id, landed_at, published_at, if(published_at IS NULL, 'MISSING', 'LATE') AS state
    FROM (SELECT reading_id, min(loaded_at) AS landed_at FROM staged_readings GROUP BY ALL)
    LEFT JOIN (
        SELECT reading_id, min(created_at) AS published_at FROM warehouse_readings GROUP BY ALL)
        USING (reading_id)
    WHERE reading_id IS NOT NULL AND coalesce(published_at, {NOW}) > landed_at + to_minutes(360)"""

VERDICT_ALERTS = f"""
    SELECT check_id, executed_at,
        lag(result) OVER (PARTITION BY check_id ORDER BY executed_at) AS previous_result, result,
        CASE WHEN result = 'OK' THEN 'RECOVERED'
             WHEN coalesce(previous_result, 'OK') = 'OK' THEN 'OPENED' ELSE 'CHANGED' END AS alert
    FROM ({RUNS}) QUALIFY result <> coalesce(previous_result, 'OK')"""

STATUS_BOARD = f"""
    SELECT check_id, arg_max(r.result, executed_at) AS result, max(executed_at) AS last_run,
        max(executed_at) FILTER (r.result = 'OK') AS last_ok_at,
        count(*) AS runs, count(*) FILTER (r.result <> 'OK') AS failed_runs
    FROM ({RUNS}) r GROUP BY check_id"""
