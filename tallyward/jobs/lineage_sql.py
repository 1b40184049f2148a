"""DuckDB reference queries for the lineage jobs, implemented by enumerating all paths."""

from tallyward.jobs.lake_sql import TIMED_RESULTS, utc_date_sql

_GRAPH = """
    named AS (
        SELECT check_id, source_schema || '.' || source_table AS src,
            target_schema || '.' || target_table AS dst
        FROM check_definitions),
    links AS (SELECT DISTINCT src, dst FROM named WHERE src <> dst)"""

_FAILING = f"""
    failing AS (
        SELECT DISTINCT dst AS node FROM named
        WHERE dst IS NOT NULL AND check_id IN (
            SELECT check_id FROM ({TIMED_RESULTS})
            QUALIFY result = 'KO'
                AND executed_at = max(executed_at) OVER (PARTITION BY check_id)))"""


def _paths_cte(start_nodes: str, edges: str) -> str:
    return f"""
    paths AS (
        SELECT node AS origin, node, 0 AS hops, [node] AS visited FROM {start_nodes}
        UNION ALL
        SELECT origin, dst, hops + 1, list_append(visited, dst)
        FROM paths JOIN {edges} ON src = node WHERE NOT list_contains(visited, dst))"""


DOWNSTREAM_IMPACT = f"""
    WITH RECURSIVE {_GRAPH}, {_FAILING}, {_paths_cte("failing", "links")}
    SELECT node AS table_name, hops, origin AS nearest_failing FROM paths
    QUALIFY row_number() OVER (PARTITION BY node ORDER BY hops, origin) = 1"""

FAILURE_ROOT_CAUSES = f"""
    WITH RECURSIVE {_GRAPH}, {_FAILING},
    kept AS (FROM links WHERE src IN (FROM failing) AND dst IN (FROM failing)),
    {_paths_cte("failing", "kept")},
    one_way AS (SELECT origin, node FROM paths EXCEPT SELECT node, origin FROM paths)
    SELECT node AS table_name, origin AS root_table, min(hops) AS hops FROM paths
    WHERE origin NOT IN (SELECT node FROM one_way) GROUP BY node, origin"""

CHECK_RUN_ORDER = f"""
    WITH RECURSIVE {_GRAPH},
    tables AS (
        SELECT DISTINCT node FROM (SELECT unnest([src, dst]) AS node FROM named)
        WHERE node IS NOT NULL),
    {_paths_cte("tables", "links")},
    members AS (
        SELECT node, min(origin) AS group_name, count(*) AS group_size
        FROM (SELECT origin, node FROM paths INTERSECT SELECT node, origin FROM paths)
        GROUP BY node),
    group_links AS (
        SELECT a.group_name AS upstream, b.group_name AS downstream
        FROM links JOIN members a ON a.node = src JOIN members b ON b.node = dst
        WHERE a.group_name <> b.group_name),
    depths AS (
        SELECT group_name, 0 AS depth FROM members
        UNION
        SELECT downstream, depth + 1 FROM depths JOIN group_links ON upstream = group_name)
    SELECT node AS table_name, group_name, group_size, max(depth) AS wave
    FROM members JOIN depths USING (group_name) GROUP BY ALL"""

FAILURE_SPREAD_BY_LINK = f"""
    WITH {_GRAPH},
    bad AS (
        SELECT DISTINCT dst AS node, {utc_date_sql("executed_at")} AS bad_day
        FROM named JOIN ({TIMED_RESULTS}) USING (check_id) WHERE result = 'KO')
    SELECT *, shared_days / nullif(source_days, 0) AS spread
    FROM (
        SELECT src AS source_name, dst AS target_name,
            (SELECT count(*) FROM bad WHERE node = src) AS source_days,
            (SELECT count(*) FROM bad WHERE node = dst) AS target_days,
            (SELECT count(*) FROM bad a JOIN bad b USING (bad_day)
             WHERE a.node = src AND b.node = dst) AS shared_days
        FROM links)"""
