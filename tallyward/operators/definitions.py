"""Load and validate check definitions and convert them to tasks."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions import variants
from tallyward.functions.columns import (
    all_not_null,
    any_of,
    with_pushdown_barrier,
    columns_except,
)
from tallyward.functions.text import is_blank, qualified_name
from tallyward.functions.times import run_time_literal
from tallyward.functions.verdicts import (
    CHECK_TYPES,
    CONSISTENCY,
    DEFAULT_THRESHOLD,
    FRESHNESS,
    effective_threshold,
)
from tallyward.operators.skew import lookup_join
from tallyward.operators.uniqueness import duplicate_keys
from tallyward.schemas import (
    BOOLEAN,
    DEFINITION_KEY,
    DEFINITIONS_SCHEMA,
    DOUBLE,
    LONG,
    REQUIRED_COLUMNS,
    SETTING_COLUMNS,
    STRING,
    TASKS_SCHEMA,
)

# Load statuses of a submitted definition.
LOADED, MALFORMED = "LOADED", "MALFORMED"

# Validation errors that block deployment, in order of precedence.
MISSING_REQUIRED = "MISSING_REQUIRED"
DUPLICATE_ID = "DUPLICATE_ID"
UNSUPPORTED_TYPE = "UNSUPPORTED_TYPE"
MISSING_KEY = "MISSING_KEY"
MISSING_SLA = "MISSING_SLA"
MISSING_QUERY = "MISSING_QUERY"

# Deployment states. Only DEPLOYED and SUSPENDED definitions have a task.
DEPLOYED = "DEPLOYED"
SUSPENDED = "SUSPENDED"
REJECTED = "REJECTED"
REMOVED = "REMOVED"

_DEFAULTS = {"threshold_diff": DEFAULT_THRESHOLD, "is_active": True}
_VARIANT_CONVERTERS = {
    STRING: variants.as_text,
    DOUBLE: variants.as_number,
    LONG: variants.as_whole_number,
    BOOLEAN: variants.as_boolean,
}


def load_definitions(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Conform rows to the definitions schema. Defaults fill missing columns, not null values."""
    now = run_time_literal(as_of)
    defaults = {**_DEFAULTS, "created_at": now, "updated_at": now}
    input_columns = {name.lower() for name in df.columns}
    return df.select(
        *(
            (
                F.col(field.name)
                if field.name in input_columns
                else F.lit(defaults.get(field.name))
            )
            .cast(field.dataType)
            .alias(field.name)
            for field in DEFINITIONS_SCHEMA
        )
    )


def parse_requests(requests_df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add ``status`` and the definition columns to each ``UPSERT`` request.

    ``body`` is a JSON object of settings; unknown fields are ignored. A request is ``MALFORMED`` if
    the body is not an object or a setting has the wrong type, and ``MISSING_REQUIRED`` if it omits
    a required column. Defaults only fill missing fields, so explicit nulls are preserved.
    """
    raw_settings = {
        f"_{name}": variants.get_variant_field("_body", name)
        for name in SETTING_COLUMNS
    }
    typed_settings = {
        name: _VARIANT_CONVERTERS[DEFINITIONS_SCHEMA[name].dataType](f"_{name}")
        for name in SETTING_COLUMNS
    }
    has_type_mismatch = any_of(
        F.expr(
            f"{name} IS NULL AND _{name} IS NOT NULL AND NOT is_variant_null(_{name})"
        )
        for name in SETTING_COLUMNS
    )
    status = (
        F.when(~variants.is_object("_body") | has_type_mismatch, MALFORMED)
        .when(~all_not_null(REQUIRED_COLUMNS), MISSING_REQUIRED)
        .otherwise(LOADED)
    )
    defaulted_settings = {
        name: F.when(F.isnull(f"_{name}"), default).otherwise(F.col(name))
        for name, default in _DEFAULTS.items()
    }
    now = run_time_literal(as_of)
    user = F.col("requested_by")
    audit_columns = {
        "created_at": now,
        "updated_at": now,
        "created_by": user,
        "updated_by": user,
    }
    return (
        requests_df.filter(F.col("operation") == "UPSERT")
        .withColumn("_body", with_pushdown_barrier(variants.parse_json("body")))
        .withColumns(raw_settings)
        .withColumns(typed_settings)
        .withColumn("status", with_pushdown_barrier(status))
        .withColumns(defaulted_settings | audit_columns)
        .drop("_body", *raw_settings)
    )


def is_active() -> Column:
    """Return whether a check is active, treating null as active."""
    return F.expr("is_active IS NOT FALSE")


def task_name() -> Column:
    """Return the task name under which a check's results are recorded."""
    return F.concat(F.lit("TASK_"), "check_id")


def validation_error_reason(is_duplicate: Column | bool = False) -> Column:
    """Return the first validation error for a definition row, or null if it is valid."""
    check_type = F.col("check_type")
    is_consistency = check_type == CONSISTENCY
    missing_query = is_blank("consistency_source_query") | is_blank(
        "consistency_target_query"
    )
    return (
        F.when(~all_not_null(REQUIRED_COLUMNS), MISSING_REQUIRED)
        .when(F.lit(is_duplicate), DUPLICATE_ID)
        .when(~check_type.isin(*CHECK_TYPES), UNSUPPORTED_TYPE)
        .when(~is_consistency & is_blank("columns_key"), MISSING_KEY)
        .when((check_type == FRESHNESS) & F.isnull("reference_value"), MISSING_SLA)
        .when(is_consistency & missing_query, MISSING_QUERY)
    )


def validate_definitions(definitions_df: DataFrame) -> DataFrame:
    """Add the validation error ``reason`` (null for valid rows) and ``effective_threshold``."""
    duplicate_ids_df = duplicate_keys(definitions_df, DEFINITION_KEY)
    return lookup_join(definitions_df, duplicate_ids_df, DEFINITION_KEY, "left").select(
        *definitions_df.columns,
        validation_error_reason(F.isnotnull("row_count")).alias("reason"),
        effective_threshold("threshold_diff").alias("effective_threshold"),
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Return one row per ``check_id``. The row is arbitrary where ``repeated`` is true."""
    row = F.struct(*columns_except(df, DEFINITION_KEY))
    return (
        df.groupBy("check_id")
        .agg((F.count("*") > 1).alias("repeated"), F.first(row).alias("row"))
        .select("check_id", "repeated", "row.*")
    )


def filter_unique_definitions(definitions_df: DataFrame) -> DataFrame:
    """Return the definitions whose ``check_id`` occurs exactly once."""
    return _deduplicate_by_id(definitions_df).filter("NOT repeated").drop("repeated")


def get_valid_active_checks(
    definitions_df: DataFrame, *columns: str | Column
) -> DataFrame:
    """Select ``check_id`` and ``columns`` from the valid, active definitions."""
    is_runnable = (validation_error_reason().isNull() & is_active()).alias("works")
    unique_df = filter_unique_definitions(
        definitions_df.select("check_id", *columns, is_runnable)
    )
    return unique_df.filter("works").drop("works")


def task_parameters() -> Column:
    """Build a struct of a definition's task parameters. Those for other check types are null."""
    is_consistency = F.col("check_type") == CONSISTENCY
    parameters = {
        "task_name": task_name(),
        "check_type": F.col("check_type"),
        "schedule": F.col("schedule"),
        "target": F.when(
            ~is_consistency, qualified_name("target_schema", "target_table")
        ),
        "columns_key": F.when(~is_consistency, F.col("columns_key")),
        "row_filter": F.when(
            ~is_consistency & ~is_blank("where_clause"), F.col("where_clause")
        ),
        "sla_minutes": F.when(
            F.col("check_type") == FRESHNESS, F.col("reference_value")
        ),
        "source_query": F.when(is_consistency, F.col("consistency_source_query")),
        "target_query": F.when(is_consistency, F.col("consistency_target_query")),
        "threshold": F.when(is_consistency, effective_threshold("threshold_diff")),
    }
    return F.struct(*(value.alias(name) for name, value in parameters.items()))


def plan_deployment(definitions_df: DataFrame) -> DataFrame:
    """Return each check's deployment ``state``, ``reason`` and a snapshot of its task parameters.

    A definition without a key is ``REMOVED`` and any other invalid one is ``REJECTED``; neither
    gets a task. A valid one is ``DEPLOYED``, or ``SUSPENDED`` if it is inactive.
    """
    validated_df = definitions_df.select(
        "check_id",
        "is_active",
        validation_error_reason().alias("reason"),
        task_parameters().alias("task"),
    )
    reason = F.col("reason")
    state = (
        F.when(reason == MISSING_KEY, REMOVED)
        .when(reason.isNotNull(), REJECTED)
        .when(is_active(), DEPLOYED)
        .otherwise(SUSPENDED)
    )
    return (
        _deduplicate_by_id(validated_df)
        .withColumn("reason", F.when(F.col("repeated"), DUPLICATE_ID).otherwise(reason))
        .withColumns({"state": state, "task": F.when(reason.isNull(), F.col("task"))})
        .select("check_id", "state", "reason", "task.*")
    )


def get_deployed_tasks(deployment_df: DataFrame) -> DataFrame:
    """Select the deployed and suspended rows of :func:`plan_deployment` for the tasks table."""
    return deployment_df.filter(F.col("state").isin(DEPLOYED, SUSPENDED)).select(
        *TASKS_SCHEMA.names
    )
