"""DuckDB reference queries for the expected results of the catalog jobs."""

from tallyward.jobs.lake_sql import (
    LATEST_CHANGES,
    DEFINITION_COLUMNS,
    KNOWN_CHANGES,
    NOW,
    validation_error_sql,
    json_field,
    json_object,
    trim_sql,
    effective_threshold_sql,
    validation_query,
)
from tallyward.schemas import SETTING_COLUMNS

_VALIDATED = validation_query("check_definitions")

_SETTING_TYPES = dict.fromkeys(SETTING_COLUMNS, "VARCHAR") | {
    "threshold_diff": "DOUBLE",
    "is_active": "BOOLEAN",
    "reference_value": "BIGINT",
}
_TYPE_MISMATCH = " OR ".join(
    f"json_type(object, '$.{name}') != 'NULL' AND {json_field('object', name, sql_type)} IS NULL"
    for name, sql_type in _SETTING_TYPES.items()
)
_SETTINGS = ", ".join(
    f"{json_field('object', name, sql_type)} AS {name}"
    for name, sql_type in _SETTING_TYPES.items()
)

PARSED_REQUESTS = f"""
    SELECT * REPLACE (
            if(json_exists(object, '$.threshold_diff'), threshold_diff, 0.05) AS threshold_diff,
            if(json_exists(object, '$.is_active'), is_active, true) AS is_active),
        {NOW} AS created_at, {NOW} AS updated_at,
        requested_by AS created_by, requested_by AS updated_by,
        CASE WHEN object IS NULL OR {_TYPE_MISMATCH} THEN 'MALFORMED'
             WHEN check_id || check_name || check_type || target_schema || target_table || schedule
                 IS NULL THEN 'MISSING_REQUIRED'
             ELSE 'LOADED' END AS status
    FROM (
        SELECT *, {_SETTINGS}
        FROM (SELECT *, {json_object("body")} AS object FROM definition_requests)
        WHERE operation = 'UPSERT')"""

LOADED_DEFINITIONS = f"""
    WITH parsed AS ({PARSED_REQUESTS})
    SELECT * FROM (SELECT request_id, status, check_id FROM parsed)
    LEFT JOIN (SELECT request_id, {DEFINITION_COLUMNS} FROM parsed WHERE status = 'LOADED')
        USING (request_id, check_id)"""

VALIDATED_DEFINITIONS = f"""
    SELECT check_id, check_type, reason, {effective_threshold_sql("threshold_diff")} AS effective_threshold
    FROM ({_VALIDATED})"""


def deployment_query(definitions_table: str) -> str:
    """Build the query for the deployment outcome of each check ID in ``definitions_table``."""
    return f"""
    WITH validated AS ({validation_query(definitions_table)}),
    valid AS (
        SELECT *, if(is_active IS FALSE, 'SUSPENDED', 'DEPLOYED') AS state,
            'TASK_' || check_id AS task_name
        FROM validated WHERE reason IS NULL)
    SELECT DISTINCT check_id, if(reason = 'MISSING_KEY', 'REMOVED', 'REJECTED') AS state,
        if(copies > 1, 'DUPLICATE_ID', reason) AS reason
    FROM validated WHERE reason IS NOT NULL
    UNION ALL BY NAME
    SELECT check_id, state, task_name, check_type, schedule,
        target_schema || '.' || target_table AS target, columns_key,
        if({trim_sql("where_clause")} = '', NULL, where_clause) AS row_filter,
        if(check_type = 'FRESHNESS', reference_value, NULL) AS sla_minutes
    FROM valid WHERE check_type <> 'CONSISTENCY'
    UNION ALL BY NAME
    SELECT check_id, state, task_name, check_type, schedule,
        consistency_source_query AS source_query, consistency_target_query AS target_query,
        {effective_threshold_sql("threshold_diff")} AS threshold
    FROM valid WHERE check_type = 'CONSISTENCY'"""


DEPLOYED_CHECKS = deployment_query("check_definitions")

UPSERTED_DEFINITIONS = f"""
    WITH winners AS (
        SELECT {DEFINITION_COLUMNS} FROM ({PARSED_REQUESTS}) WHERE status = 'LOADED'
        QUALIFY row_number() OVER (
            PARTITION BY check_id ORDER BY requested_at DESC, request_id DESC) = 1),
    oldest AS (
        SELECT * FROM check_definitions
        QUALIFY row_number() OVER (
            PARTITION BY check_id ORDER BY created_at NULLS LAST, created_by NULLS LAST) = 1)
    SELECT * FROM check_definitions ANTI JOIN winners USING (check_id)
    UNION ALL
    SELECT * FROM winners ANTI JOIN oldest USING (check_id)
    UNION ALL
    SELECT winners.* REPLACE (oldest.created_at AS created_at, oldest.created_by AS created_by)
    FROM winners JOIN oldest USING (check_id)"""

REMAINING_DEFINITIONS = """
    SELECT * FROM check_definitions
    ANTI JOIN (SELECT * FROM definition_requests WHERE operation = 'DROP') USING (check_id)"""

CAPTURED_DEFINITION_CHANGES = """
    SELECT *, count(DISTINCT action) OVER (PARTITION BY check_id) = 2 AS is_update,
        CAST(1 AS BIGINT) AS version
    FROM (
        SELECT *, 'DELETE' AS action FROM (FROM previous_definitions EXCEPT FROM check_definitions)
        UNION ALL
        SELECT *, 'INSERT' FROM (FROM check_definitions EXCEPT FROM previous_definitions))"""

CHANGED_DEFINITIONS = f"""
    WITH deciding AS ({LATEST_CHANGES})
    SELECT * FROM check_definitions ANTI JOIN deciding USING (check_id)
    UNION ALL
    SELECT {DEFINITION_COLUMNS} FROM deciding WHERE action = 'INSERT'"""

DISPATCH_OUTCOMES = f"""
    WITH judged AS (
        SELECT *, if(action = 'INSERT', {validation_error_sql("false")}, NULL) AS reason,
            check_id IN (SELECT check_id FROM check_definitions) AS known
        FROM ({LATEST_CHANGES})),
    counted AS (
        SELECT check_id, count(DISTINCT change_id) AS changes FROM ({KNOWN_CHANGES}) GROUP BY ALL)
    SELECT check_id, changes, version,
        CASE WHEN action = 'DELETE' THEN if(known, 'DROPPED', 'NOT_FOUND')
             WHEN reason = 'MISSING_KEY' THEN 'REMOVED'
             WHEN reason IS NOT NULL THEN 'REJECTED'
             WHEN is_active IS FALSE THEN 'SUSPENDED'
             ELSE if(known, 'REPLACED', 'CREATED') END AS outcome,
        reason,
        if(outcome IN ('CREATED', 'REPLACED', 'SUSPENDED'), 'TASK_' || check_id, NULL) AS task_name
    FROM judged JOIN counted USING (check_id)"""

NET_DEFINITION_CHANGES = f"""
    WITH ends AS (
        SELECT * FROM (
            {KNOWN_CHANGES}
            QUALIFY row_number() OVER (
                PARTITION BY check_id ORDER BY version, action, change_id) = 1)
        WHERE action = 'DELETE'
        UNION ALL
        SELECT * FROM ({LATEST_CHANGES}) WHERE action = 'INSERT')
    SELECT {DEFINITION_COLUMNS}, action, count(*) OVER (PARTITION BY check_id) = 2 AS is_update,
        version
    FROM ends QUALIFY count(*) OVER (PARTITION BY {DEFINITION_COLUMNS}) = 1"""

DEFINITION_VERSIONS = f"""
    WITH steps AS (
        {KNOWN_CHANGES}
        QUALIFY row_number() OVER (
            PARTITION BY check_id, version ORDER BY action DESC, change_id DESC) = 1),
    states AS (
        SELECT {DEFINITION_COLUMNS}, version, committed_at AS valid_from
        FROM steps WHERE action = 'INSERT'
        UNION ALL BY NAME
        FROM check_definitions)
    SELECT * FROM states LEFT JOIN LATERAL (
        SELECT committed_at AS valid_to, if(action = 'INSERT', 'UPDATE', 'DELETE') AS ended_by
        FROM steps
        WHERE steps.check_id = states.check_id
            AND (steps.version > states.version OR states.version IS NULL)
        ORDER BY steps.version LIMIT 1) ON true"""

_LOOSENED = {
    "threshold_diff": f"{effective_threshold_sql('n.threshold_diff')} > {effective_threshold_sql('o.threshold_diff')}",
    "reference_value": "(n.reference_value > o.reference_value) IS TRUE",
    "is_active": "n.is_active IS FALSE",
}


def _format_setting(table_alias: str, col_name: str) -> str:
    cast_sql = f"CAST({table_alias}.{col_name} AS VARCHAR)"
    return (
        f"replace({cast_sql}, 'nan', 'NaN')"
        if _SETTING_TYPES[col_name] == "DOUBLE"
        else cast_sql
    )


DEFINITION_FIELD_CHANGES = """
    WITH halves AS (
        SELECT * FROM definition_changes
        QUALIFY row_number() OVER (
            PARTITION BY check_id, version, action ORDER BY change_id DESC) = 1)
""" + " UNION ALL ".join(
    f"""
    SELECT check_id, version, '{name}' AS column_name,
        {_format_setting("o", name)} AS old_value, {_format_setting("n", name)} AS new_value,
        n.updated_by, {_LOOSENED.get(name, "false")} AS loosened
    FROM halves o JOIN halves n USING (check_id, version)
    WHERE o.action = 'DELETE' AND n.action = 'INSERT' AND o.{name} IS DISTINCT FROM n.{name}"""
    for name in SETTING_COLUMNS
)

CHECK_COVERAGE = f"""
    WITH tables AS (
        SELECT target_schema AS table_schema, target_table AS table_name FROM check_definitions
        UNION
        SELECT source_schema, source_table FROM check_definitions),
    checks AS (SELECT *, reason IS NULL AND is_active IS NOT FALSE AS works FROM ({_VALIDATED}))
    SELECT table_schema, table_name,
        count(*) FILTER (works AND check_type = 'FRESHNESS') AS freshness_checks,
        count(*) FILTER (works AND check_type = 'UNIQUENESS') AS uniqueness_checks,
        count(*) FILTER (works AND check_type = 'CONSISTENCY') AS consistency_checks,
        count(*) FILTER (NOT works) AS idle_definitions,
        CASE count(DISTINCT check_type) FILTER (works)
            WHEN 3 THEN 'FULL' WHEN 0 THEN 'NONE' ELSE 'PARTIAL' END AS coverage
    FROM tables LEFT JOIN checks ON target_schema = table_schema AND target_table = table_name
    WHERE table_schema IS NOT NULL AND table_name IS NOT NULL
    GROUP BY table_schema, table_name"""

REDUNDANT_CHECKS = f"""
    SELECT check_id, check_type, min(check_id) OVER alike AS keep_check_id,
        count(*) OVER alike AS group_size
    FROM ({_VALIDATED}) WHERE reason IS NULL AND is_active IS NOT FALSE
    WINDOW alike AS (PARTITION BY check_type, CASE WHEN check_type = 'CONSISTENCY'
        THEN [{trim_sql("consistency_source_query")}, {trim_sql("consistency_target_query")},
              CAST({effective_threshold_sql("threshold_diff")} AS VARCHAR)]
        ELSE [{trim_sql("target_schema")}, {trim_sql("target_table")}, {trim_sql("columns_key")},
              {trim_sql("where_clause")},
              if(check_type = 'FRESHNESS', CAST(reference_value AS VARCHAR), '')] END)
    QUALIFY check_id <> keep_check_id"""
