"""Helpers for blank strings, table names and user-supplied SQL filters in check definitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.columns import ColumnOrName, any_of, to_column

# Characters with the Unicode White_Space property. Spark's trim only removes U+0020 by default.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DIGEST_LENGTH = 64


def stripped(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, converting null to an empty string."""
    return F.coalesce(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Return true where ``text`` is null, empty or whitespace-only."""
    return stripped(text) == ""


def has_content(text: str | None) -> bool:
    """Return whether a Python string is non-blank, using the same rules as :func:`is_blank`."""
    return bool(text and text.strip(WHITE_SPACE))


def hash_if_long(text: ColumnOrName) -> Column:
    """Return a comparison key: the SHA-256 hex digest of ``text``, or ``text`` if it is shorter."""
    is_long = F.octet_length(text) >= _DIGEST_LENGTH
    return F.when(is_long, F.sha2(text, 256)).otherwise(to_column(text))


def row_filter(where_clause: str | None) -> Column:
    """Convert a SQL predicate to a Column. A blank predicate matches every row."""
    return F.expr(where_clause) if has_content(where_clause) else F.lit(True)


def build_shared_scan(
    df: DataFrame, where_clauses: Sequence[str | None]
) -> tuple[DataFrame, list[Column]]:
    """Return the rows matching any clause, plus one predicate per clause to select its subset."""
    filters = [row_filter(clause) for clause in where_clauses]
    if len(set(where_clauses)) == 1:
        return df.filter(filters[0]), [F.lit(True)] * len(filters)
    return df.filter(any_of(filters)), filters


def qualified_name(schema: ColumnOrName, table: ColumnOrName) -> Column:
    """Return ``schema.table``, or null if either part is null."""
    return F.concat(schema, F.lit("."), table)
