"""DuckDB reference queries for the spot checks."""

from tallyward.jobs.lake_sql import NOW, relative_difference_sql
from tallyward.jobs.spot_checks import EXPECTED_UNIQUE_KEYS, FRESHNESS_SLAS, LOAD_STEPS

TABLE_FRESHNESS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name,
        if(max_date >= {NOW} - to_minutes({sla}), 'OK', 'KO') AS result,
        max_date, CAST({sla} AS BIGINT) AS sla_minutes, total_rows, {NOW} AS executed_at
    FROM (
        SELECT make_timestamptz(epoch_us(max({time_col}))) AS max_date, count(*) AS total_rows
        FROM {table})""" for table, time_col, sla in FRESHNESS_SLAS)

KEY_UNIQUENESS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, if(max(n) > 1, 'KO', 'OK') AS result,
        count(*) FILTER (n > 1) AS duplicated_keys, '{key}' AS key_text,
        CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows, {NOW} AS executed_at
    FROM (SELECT count(*) AS n FROM {table} GROUP BY {key})"""
    for table, key in EXPECTED_UNIQUE_KEYS
)

_TOTALS = """
    SELECT 'batch_manifests' AS name, sum(declared_rows) AS readings, sum(declared_kwh) AS kwh
    FROM batch_manifests
    UNION ALL SELECT 'staged_readings', count(*), sum(kwh) FROM staged_readings
    UNION ALL SELECT 'warehouse_readings', count(*), sum(kwh) FROM warehouse_readings"""

LOAD_CONSISTENCY = f"""
    WITH totals AS ({_TOTALS}),
    steps (source, target, threshold) AS (VALUES {", ".join(map(str, LOAD_STEPS))}),
    compared AS (
        SELECT target AS table_name, CAST(threshold AS DOUBLE) AS threshold,
            unnest([{relative_difference_sql("s.readings", "t.readings")}, {relative_difference_sql("s.kwh", "t.kwh")}]) AS d
        FROM steps JOIN totals s ON s.name = source JOIN totals t ON t.name = target)
    SELECT table_name, if(max(d) > threshold, 'KO', 'OK') AS result, threshold,
        count(d) AS metrics_compared, count(*) FILTER (d > threshold) AS metrics_failed,
        max(d) AS max_rel_diff, {NOW} AS executed_at
    FROM compared GROUP BY table_name, threshold"""
