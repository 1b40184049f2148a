"""Schemas of the control tables: definitions, tasks, changes and results."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``, all nullable."""
    types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


DEFINITIONS_SCHEMA = build_schema(
    check_id=STRING,
    check_name=STRING,
    check_type=STRING,
    target_schema=STRING,
    target_table=STRING,
    source_schema=STRING,
    source_table=STRING,
    columns_key=STRING,
    consistency_source_query=STRING,
    consistency_target_query=STRING,
    threshold_diff=DOUBLE,
    where_clause=STRING,
    schedule=STRING,
    is_active=BOOLEAN,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    created_by=STRING,
    updated_by=STRING,
    reference_value=LONG,
)
DEFINITION_KEY = ("check_id",)
REQUIRED_COLUMNS = (
    "check_id",
    "check_name",
    "check_type",
    "target_schema",
    "target_table",
    "schedule",
)
AUDIT_COLUMNS = ("created_at", "updated_at", "created_by", "updated_by")
SETTING_COLUMNS = tuple(
    name
    for name in DEFINITIONS_SCHEMA.names
    if name not in DEFINITION_KEY + AUDIT_COLUMNS
)

CHANGE_METADATA_SCHEMA = build_schema(action=STRING, is_update=BOOLEAN, version=LONG)
DEFINITION_CHANGES_SCHEMA = build_schema(DEFINITIONS_SCHEMA, CHANGE_METADATA_SCHEMA)

TASKS_SCHEMA = build_schema(
    check_id=STRING,
    state=STRING,
    task_name=STRING,
    check_type=STRING,
    schedule=STRING,
    target=STRING,
    columns_key=STRING,
    row_filter=STRING,
    sla_minutes=LONG,
    source_query=STRING,
    target_query=STRING,
    threshold=DOUBLE,
)

RESULTS_SCHEMA = build_schema(
    check_id=STRING,
    check_name=STRING,
    check_type=STRING,
    result=STRING,
    details=VARIANT,
    executed_at=TIMESTAMP,
)
