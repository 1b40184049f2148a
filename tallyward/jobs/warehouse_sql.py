"""DuckDB reference queries for the jobs that reconcile staging and the warehouse."""

from itertools import combinations

from tallyward.jobs.lake_sql import (
    LATEST_READINGS,
    NOW,
    READING_COLUMNS,
    utc_date_sql,
    relative_difference_sql,
    effective_threshold_sql,
)

_COLUMNS = READING_COLUMNS.split(", ")
_VALUES = _COLUMNS[1:]

UNMATCHED_KEYS = """
    WITH s AS (SELECT meter_id, read_at, count(*) AS row_count FROM staged_readings GROUP BY ALL),
    t AS (SELECT meter_id, read_at, count(*) AS row_count FROM warehouse_readings GROUP BY ALL)
    SELECT coalesce(s.meter_id, t.meter_id) AS meter_id, coalesce(s.read_at, t.read_at) AS read_at,
        if(t.row_count IS NULL, 'SOURCE_ONLY', 'TARGET_ONLY') AS side,
        coalesce(s.row_count, t.row_count) AS row_count
    FROM s FULL JOIN t
        ON s.meter_id IS NOT DISTINCT FROM t.meter_id AND s.read_at IS NOT DISTINCT FROM t.read_at
    WHERE s.row_count IS NULL OR t.row_count IS NULL"""

UNMATCHED_KEYS_BY_DAY = f"""
    WITH s AS (SELECT DISTINCT {utc_date_sql("read_at")} AS d, reading_id, 1 AS hit FROM staged_readings),
    t AS (SELECT DISTINCT {utc_date_sql("read_at")} AS d, reading_id, 1 AS hit FROM warehouse_readings)
    SELECT coalesce(s.d, t.d) AS read_day, count(s.hit) AS source_keys, count(t.hit) AS target_keys,
        count(*) - target_keys AS source_only, count(*) - source_keys AS target_only,
        if(source_only + target_only = 0, 'OK', 'KO') AS result
    FROM s FULL JOIN t
        ON s.d IS NOT DISTINCT FROM t.d AND s.reading_id IS NOT DISTINCT FROM t.reading_id
    GROUP BY read_day"""

_FEED_DAYS = f"""
    SELECT feed_id, {utc_date_sql("read_at")} AS d, count(*) AS n, CAST(sum(kwh) AS DECIMAL(22, 3)) AS kwh"""

CONSISTENCY_BY_FEED_DAY = f"""
    SELECT coalesce(s.feed_id, t.feed_id) AS feed_id, coalesce(s.d, t.d) AS read_day,
        coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
        s.kwh AS source_kwh, t.kwh AS target_kwh,
        {relative_difference_sql("source_rows", "target_rows")} AS rows_rel_diff,
        {relative_difference_sql("source_kwh", "target_kwh")} AS kwh_rel_diff,
        if(f.feed_id IS NULL, 0.05, {effective_threshold_sql("threshold_diff")}) AS threshold,
        if(rows_rel_diff > threshold OR kwh_rel_diff > threshold, 'KO', 'OK') AS result
    FROM ({_FEED_DAYS} FROM staged_readings GROUP BY ALL) s
    FULL JOIN ({_FEED_DAYS} FROM warehouse_readings GROUP BY ALL) t
        ON s.feed_id IS NOT DISTINCT FROM t.feed_id AND s.d IS NOT DISTINCT FROM t.d
    LEFT JOIN feeds f ON f.feed_id = coalesce(s.feed_id, t.feed_id)"""

_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{metric}' AS metric,
        (SELECT {count_expr} FROM staged_readings) AS source_value,
        (SELECT {count_expr} FROM warehouse_readings) AS target_value"""
    for name in _COLUMNS
    for metric, count_expr in (
        ("FILLED", f"count({name})"),
        ("NULLS", f"count(*) FILTER ({name} IS NULL)"),
        ("DISTINCT", f"count(DISTINCT {name})"),
    )
)

COLUMN_PROFILE_DIFF = f"""
    SELECT *, {relative_difference_sql("source_value", "target_value")} AS rel_diff,
        if(rel_diff > 0.05, 'KO', 'OK') AS result
    FROM ({_PROFILE})"""

VALUE_MISMATCHES = f"WITH s AS ({LATEST_READINGS})" + " UNION ALL ".join(
    f"""
    SELECT s.feed_id, '{name}' AS column_name, count(*) AS pairs,
        count(*) FILTER (s.{name} IS DISTINCT FROM t.{name}) AS mismatches,
        count(*) FILTER (s.{name} IS NOT NULL AND t.{name} IS NULL) AS lost_values,
        if(mismatches = 0, 'OK', 'KO') AS result
    FROM s JOIN warehouse_readings t USING (reading_id) GROUP BY s.feed_id"""
    for name in _VALUES
)

_SLICES = " UNION ALL BY NAME ".join(
    f"""
    SELECT '{",".join(group_cols)}' AS dimensions, {", ".join(group_cols)},
        count(*) AS readings, count(*) FILTER (lost) AS missing
    FROM described GROUP BY ALL"""
    for num_cols in (1, 2)
    for group_cols in combinations(["feed_id", "status", "load_day"], num_cols)
)

MISSING_READING_SLICES = f"""
    WITH described AS (
        SELECT feed_id, status, {utc_date_sql("loaded_at")} AS load_day,
            NOT EXISTS (FROM warehouse_readings t WHERE t.reading_id = s.reading_id) AS lost
        FROM staged_readings s WHERE reading_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY loaded_at, landing_id) = 1),
    slices AS (
        SELECT *, (SELECT count(*) FROM described) AS all_readings,
            (SELECT count(*) FROM described WHERE lost) AS all_missing
        FROM ({_SLICES}))
    SELECT dimensions, feed_id, status, load_day, readings, missing,
        (missing / readings) / (all_missing / all_readings) AS lift
    FROM slices WHERE missing >= 5 AND missing * all_readings >= 2 * all_missing * readings"""

_KEY_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{",".join(key_cols)}' AS key_text, count(*) AS distinct_keys,
        count(*) FILTER (n > 1) AS duplicated_keys,
        CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS surplus_rows,
        surplus_rows * 20 <= coalesce(sum(n), 0) AS nearly_unique
    FROM (SELECT count(*) AS n FROM warehouse_readings GROUP BY {", ".join(key_cols)})"""
    for num_cols in (1, 2, 3)
    for key_cols in combinations(
        ["reading_id", "feed_id", "meter_id", "read_at", "created_at"], num_cols
    )
)

CANDIDATE_KEYS = f"""
    WITH keys AS ({_KEY_COUNTS})
    SELECT *, nearly_unique AND NOT EXISTS (
        FROM keys smaller
        WHERE smaller.nearly_unique AND smaller.key_text <> keys.key_text
            AND list_has_all(split(keys.key_text, ','), split(smaller.key_text, ','))) AS minimal
    FROM keys"""

_SAME_VALUES = " AND ".join(
    f"s.{name} IS NOT DISTINCT FROM t.{name}" for name in _VALUES
)

MERGED_READINGS = f"""
    WITH s AS (SELECT {READING_COLUMNS} FROM ({LATEST_READINGS})),
    matched AS (
        SELECT s.*, min(created_at) AS created_at, min(updated_at) AS updated_at,
            CASE WHEN count(t.reading_id) = 0 THEN 'INSERTED'
                 WHEN count(*) = 1 AND bool_and({_SAME_VALUES}) THEN 'UNCHANGED'
                 ELSE 'UPDATED' END AS outcome
        FROM s LEFT JOIN warehouse_readings t ON s.reading_id = t.reading_id GROUP BY ALL)
    SELECT * REPLACE (
        coalesce(created_at, {NOW}) AS created_at,
        if(outcome = 'UNCHANGED', updated_at, {NOW}) AS updated_at)
    FROM matched
    UNION ALL
    SELECT *, 'UNMATCHED' FROM warehouse_readings ANTI JOIN s USING (reading_id)"""

READING_CHANGES = f"""
    WITH held AS (SELECT {READING_COLUMNS} FROM warehouse_readings WHERE reading_id IS NOT NULL),
    wanted AS (SELECT {READING_COLUMNS} FROM ({LATEST_READINGS}))
    SELECT *, count(DISTINCT action) OVER (PARTITION BY reading_id) = 2 AS is_update
    FROM (
        SELECT *, 'DELETE' AS action FROM (FROM held EXCEPT FROM wanted)
        UNION ALL
        SELECT *, 'INSERT' FROM (FROM wanted EXCEPT FROM held))"""

BATCHES_TO_RELOAD = f"""
    SELECT batch_id, count(*) AS readings, count(*) FILTER (published IS NULL) AS missing,
        missing = readings AS lost_whole
    FROM ({LATEST_READINGS})
    LEFT JOIN (SELECT DISTINCT reading_id, true AS published FROM warehouse_readings)
        USING (reading_id)
    GROUP BY batch_id HAVING missing > 0"""

SOURCED_READINGS = """
    SELECT * FROM warehouse_readings
    WHERE reading_id IS NULL OR reading_id IN (SELECT reading_id FROM staged_readings)"""

SYNCED_METERS = f"""
    WITH reports AS (
        SELECT meter_id, feed_id AS reported FROM staged_readings
        WHERE meter_id <> 0 AND feed_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY meter_id ORDER BY loaded_at DESC, landing_id DESC) = 1)
    SELECT meter_id, serial_no, radio_addr, coalesce(reported, m.feed_id) AS feed_id, site,
        installed_on,
        if(reported IS NULL OR reported = m.feed_id, updated_at, {NOW}) AS updated_at
    FROM meters m FULL JOIN reports USING (meter_id)"""
