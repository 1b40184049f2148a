"""Strictly typed accessors for semi-structured (VARIANT) values.

Spark's built-in casts coerce the string ``"12"`` to a number and truncate 7.5 to 7. These
accessors return null on a type mismatch instead.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.columns import ColumnOrName, to_column, evaluate_once

_ISO_DATE = r"\d{4}-\d\d-\d\d"
_ISO_LOCAL_TIME = _ISO_DATE + r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_ISO_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"

# Appended to JSON input before parsing. Random so that the input cannot spoof the end marker.
_END_SENTINEL = uuid.uuid4().hex


def parse_json(text: ColumnOrName, path: str = "$", as_type: str = "variant") -> Column:
    """Extract the value at ``path``, or null if the JSON is invalid or the path is missing."""
    # Spark's parser ignores trailing content after the first value. Wrap the input in an array:
    # it is a single complete JSON value if and only if the sentinel is the second element.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )

    def extract_value(parsed: Column) -> Column:
        is_valid = F.try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL
        return F.when(
            is_valid,
            F.try_variant_get(parsed, "$[0]" + path.removeprefix("$"), as_type),
        )

    return evaluate_once(wrapped, extract_value)


def variant_object(**fields: ColumnOrName) -> Column:
    """Build a variant object with one field per keyword argument."""
    return F.to_variant_object(
        F.struct(*(to_column(value).alias(name) for name, value in fields.items()))
    )


def get_variant_field(value: ColumnOrName, name: str) -> Column:
    """Return the top-level field ``name``: SQL null if missing, variant null if explicitly null."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def is_object(value: ColumnOrName) -> Column:
    """Return true for a variant object, and false for any other type or null."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def as_text(value: ColumnOrName) -> Column:
    """Return the value if it is a string, otherwise null."""
    return F.when(
        F.schema_of_variant(value) == "STRING", to_column(value).cast("string")
    )


def as_boolean(value: ColumnOrName) -> Column:
    """Return the value if it is a boolean, otherwise null."""
    return F.when(
        F.schema_of_variant(value) == "BOOLEAN", to_column(value).try_cast("boolean")
    )


def as_number(value: ColumnOrName) -> Column:
    """Return a numeric value as a double. Strings keep their JSON quotes, so they cast to null."""
    return F.to_json(value).try_cast("double")


def as_whole_number(value: ColumnOrName) -> Column:
    """Return an integral value in any notation (12, 12.0 or 1.2E1) as a long, otherwise null."""

    def parse_integer(text: Column) -> Column:
        # Numbers with an exponent parse as doubles, and only doubles serialize as 12.0 or 1.2E7.
        number = F.when(
            text.endswith(".0") | text.contains("E"), text.try_cast("double")
        )
        is_integer = (number == F.rint(number)) & (F.abs(number) < 2.0**63)
        return F.coalesce(
            text.try_cast("long"), F.when(is_integer, number.try_cast("long"))
        )

    return evaluate_once(F.to_json(value), parse_integer)


def variant_to_timestamp(value: ColumnOrName) -> Column:
    """Parse an ISO 8601 string value as a timestamp, assuming UTC if it has no offset."""
    text = to_column(value).try_cast("string")
    utc_text = F.concat(text.try_cast("timestamp_ntz").cast("string"), F.lit("Z"))
    with_seconds = F.regexp_replace(text, r"([T ]\d\d:\d\d)(?!:)", "$1:00")
    return (
        F.when(text.rlike(rf"\A{_ISO_LOCAL_TIME}{_ISO_OFFSET}\z"), with_seconds)
        .when(text.rlike(rf"\A({_ISO_LOCAL_TIME}|{_ISO_DATE})\z"), utc_text)
        .try_cast("timestamp")
    )
