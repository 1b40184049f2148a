"""DuckDB SQL fragments shared by the jobs' reference queries.

The queries favour simplicity over performance so that they independently verify the Spark plans.
They expect each lake table to be registered as a view of the same name.
"""

from tallyward.schemas import DEFINITIONS_SCHEMA

NOW = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"
LAST_WEEK = "TIMESTAMPTZ '2024-01-24 00:00:00+00'"
MONTH_START = "TIMESTAMPTZ '2024-01-01 00:00:00+00'"

DEFINITION_COLUMNS = ", ".join(DEFINITIONS_SCHEMA.names)
READING_COLUMNS = "reading_id, feed_id, meter_id, read_at, kwh, voltage, status"

_SPACE = r"[\t-\r\x{85}\pZ]"


def utc_date_sql(timestamp: str) -> str:
    """Build SQL that converts a timestamp to its UTC date."""
    return f"CAST({timestamp} AT TIME ZONE 'UTC' AS DATE)"


def trim_sql(text: str) -> str:
    """Build SQL that trims surrounding whitespace and converts null to an empty string."""
    return f"regexp_replace(coalesce({text}, ''), '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def effective_threshold_sql(threshold: str) -> str:
    """Build SQL that defaults a null, NaN or non-positive threshold to 0.01."""
    return f"CASE WHEN {threshold} > 0 AND NOT isnan({threshold}) THEN {threshold} ELSE 0.01 END"


def relative_difference_sql(source: str, target: str) -> str:
    """Build SQL for the relative difference between ``source`` and ``target``."""
    s = f"CAST({source} AS DOUBLE)"
    t = f"CAST({target} AS DOUBLE)"
    return f"""CASE
        WHEN {s} IS NULL OR {t} IS NULL THEN NULL
        WHEN {s} <> 0 AND {t} <> 0 THEN abs({s} - {t}) / abs({s})
        ELSE CAST({s} <> {t} AS DOUBLE) END"""


def validation_error_sql(duplicate_condition: str) -> str:
    """Build SQL that returns a definition's validation error code, or null if it is valid."""
    return f"""CASE
        WHEN check_id || check_name || check_type || target_schema || target_table || schedule
            IS NULL THEN 'MISSING_REQUIRED'
        WHEN {duplicate_condition} THEN 'DUPLICATE_ID'
        WHEN check_type NOT IN ('FRESHNESS', 'UNIQUENESS', 'CONSISTENCY') THEN 'UNSUPPORTED_TYPE'
        WHEN check_type IN ('FRESHNESS', 'UNIQUENESS') AND {trim_sql("columns_key")} = ''
            THEN 'MISSING_KEY'
        WHEN check_type = 'FRESHNESS' AND reference_value IS NULL THEN 'MISSING_SLA'
        WHEN check_type = 'CONSISTENCY'
            AND '' IN ({trim_sql("consistency_source_query")},
                       {trim_sql("consistency_target_query")}) THEN 'MISSING_QUERY' END"""


def validation_query(table: str) -> str:
    """Build a query that adds the row count per check ID and the error code to each definition."""
    return f"""
    SELECT *, {validation_error_sql("copies > 1")} AS reason
    FROM (SELECT *, count(*) OVER (PARTITION BY check_id) AS copies FROM {table})"""


KNOWN_CHANGES = "SELECT * FROM definition_changes WHERE action IN ('INSERT', 'DELETE')"

LATEST_CHANGES = f"""
    {KNOWN_CHANGES}
    QUALIFY row_number() OVER (
        PARTITION BY check_id ORDER BY version DESC, action DESC, change_id DESC) = 1"""

LATEST_READINGS = """
    SELECT * FROM staged_readings WHERE reading_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY reading_id ORDER BY loaded_at DESC, landing_id DESC) = 1"""

TIMED_RESULTS = (
    "SELECT * FROM check_results WHERE check_id IS NOT NULL AND executed_at IS NOT NULL"
)

RUNS = f"""
    SELECT check_id, executed_at,
        CASE WHEN bool_or(result = 'ERROR') THEN 'ERROR'
             WHEN bool_or(result = 'KO') THEN 'KO' ELSE 'OK' END AS result
    FROM ({TIMED_RESULTS}) WHERE result IN ('OK', 'KO', 'ERROR')
    GROUP BY check_id, executed_at"""


def json_object(text: str) -> str:
    """Build SQL that parses text as JSON, returning null unless it is a valid object."""
    parsed_json = f"CAST(CASE WHEN json_valid({text}) THEN {text} END AS JSON)"
    return f"CASE WHEN json_type({parsed_json}) = 'OBJECT' THEN {parsed_json} END"


JSON_KINDS = {
    "VARCHAR": "'VARCHAR'",
    "BOOLEAN": "'BOOLEAN'",
    "BIGINT": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def json_field(json_expr: str, name: str, sql_type: str) -> str:
    """Build SQL that extracts a JSON field as ``sql_type``, or null if its type is incompatible."""
    text = f"json_extract_string({json_expr}, '$.{name}')"
    can_cast = f"TRY_CAST({text} AS DOUBLE) % 1 = 0" if sql_type == "BIGINT" else "true"
    return f"""CASE WHEN json_type({json_expr}, '$.{name}') IN ({JSON_KINDS[sql_type]}) AND {can_cast}
        THEN TRY_CAST({text} AS {sql_type}) END"""


ROW_COUNTS = f"""
    SELECT check_id, executed_at, max({json_field("object", "TOTAL_ROWS", "BIGINT")}) AS total_rows
    FROM (SELECT *, {json_object("details")} AS object FROM ({TIMED_RESULTS}))
    GROUP BY check_id, executed_at HAVING total_rows IS NOT NULL"""

METRIC_ROWS = f"""
    SELECT * FROM (
        SELECT check_id, executed_at, result, metric,
            {json_field("entry", "REL_DIFF", "DOUBLE")} AS rel_diff
        FROM (
            SELECT *, unnest(json_keys(object)) AS metric,
                unnest(json_extract(object, '$.*')) AS entry
            FROM (SELECT *, {json_object("details")} AS object FROM ({TIMED_RESULTS}))
            WHERE check_type = 'CONSISTENCY'))
    WHERE rel_diff IS NOT NULL"""

METRIC_SAMPLES = f"""
    SELECT check_id, metric, executed_at, max(rel_diff) AS rel_diff
    FROM ({METRIC_ROWS}) GROUP BY ALL"""
