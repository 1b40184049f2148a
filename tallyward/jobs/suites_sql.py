"""DuckDB reference query for the fixed check suite on the shared tables.

The other suites load their SQL from table rows, so no single query can reproduce their results.
"""

from tallyward.jobs.lake_sql import NOW, relative_difference_sql


def _freshness_query(
    check_id: str, time_col: str, from_clause: str, sla_minutes: int
) -> str:
    return f"""
    SELECT '{check_id}' AS check_id, max({time_col}) AT TIME ZONE 'UTC' AS max_date,
        count(*) AS total_rows,
        if(max_date >= {NOW} - to_minutes({sla_minutes}), 'OK', 'KO') AS result
    FROM {from_clause}"""


def _uniqueness_query(check_id: str, key: str, table: str) -> str:
    return f"""
    SELECT '{check_id}' AS check_id, count(*) FILTER (n > 1) AS duplicated_keys,
        CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows,
        if(duplicated_keys = 0, 'OK', 'KO') AS result
    FROM (SELECT count(*) AS n FROM {table} GROUP BY {key})"""


def _consistency_query(
    check_id: str, orders_expr: str, lineitem_expr: str, threshold: float
) -> str:
    return f"""
    SELECT '{check_id}' AS check_id, {relative_difference_sql("s", "t")} AS rel_diff,
        if(rel_diff > {threshold}, 'KO', 'OK') AS result
    FROM (SELECT (SELECT {orders_expr} FROM orders) AS s, (SELECT {lineitem_expr} FROM lineitem) AS t)"""


_CHECKS = [
    _freshness_query("F1", "ts", "events", 60),
    _freshness_query("F2", "ts", "events WHERE event_type = 'purchase'", 30),
    _freshness_query("F3", "o_orderdate", "orders", 1440),
    _uniqueness_query("U1", "o_orderkey", "orders"),
    _uniqueness_query("U2", "l_orderkey, l_linenumber", "lineitem"),
    _uniqueness_query("U3", "event_id", "events"),
    _uniqueness_query("U4", "text", "documents"),
    _consistency_query("C1", "count(*)", "count(DISTINCT l_orderkey)", 0.05),
    _consistency_query("C2", "count(*)", "count(DISTINCT l_orderkey)", 0.01),
    _consistency_query("C3", "sum(o_totalprice)", "sum(l_extendedprice)", 0.05),
]

SHARED_TABLE_VERDICTS = f"""
    SELECT check_id, result, max_date, duplicated_keys, total_rows, rel_diff
    FROM ({" UNION ALL BY NAME ".join(_CHECKS)})"""
