"""Helpers for column names, column expressions and DataFrame unions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quote_identifier(name: str) -> str:
    """Return ``name`` as a single SQL identifier, backtick-quoted if necessary."""
    return (
        name
        if name.isascii() and name.isidentifier()
        else f"`{name.replace('`', '``')}`"
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_not_null(col_names: Iterable[str]) -> Column:
    """Return true where all of the given columns are non-null."""
    return reduce(operator.and_, map(F.isnotnull, col_names))


def with_pushdown_barrier(col: Column) -> Column:
    """Wrap ``col`` in a generator so the optimizer does not inline it into downstream filters."""
    return F.explode(F.array(col))


def evaluate_once(col: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(col)`` as a single expression that evaluates ``col`` only once."""
    return F.transform(F.array(col), lambda x: func(x))[0]


def columns_except(df: DataFrame, col_names: Iterable[str]) -> list[str]:
    """Return the columns of ``df`` that are not in ``col_names``, in schema order."""
    excluded = set(col_names)
    return [name for name in df.columns if name not in excluded]


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide an integer by a positive divisor, rounding down without casting to double."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide an integer by a positive divisor, rounding up."""
    return -floor_div(-dividend, divisor)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
