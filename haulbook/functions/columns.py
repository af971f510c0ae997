"""General-purpose helpers for building filters and aggregates."""

from collections.abc import Callable, Collection, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    create_map,
    inline,
    lit,
    lower,
    nullifzero,
    struct,
    transform,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return is_true(condition).cast("int")


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", to_column(dividend), lit(divisor))


def integer_average(value: Column) -> Column:
    """Average an integer column, truncating toward zero. Returns null if there are no values."""
    return integer_divide(F.sum(value), nullifzero(count(value)))


def matches_filters(**filters: object) -> Column:
    """Check that each named column equals its filter value. Filters set to None are ignored."""
    predicates = (
        col(name) == lit(value) for name, value in filters.items() if value is not None
    )
    return reduce(and_, predicates, lit(True))


def filter_by_all(df: DataFrame, **filters: object) -> DataFrame:
    return df.where(matches_filters(**filters))


def filter_by_any(df: DataFrame, **filters: object) -> DataFrame:
    """Return the rows that match any non-None filter, or all rows if no filter is set."""
    predicates = [
        col(name) == lit(value) for name, value in filters.items() if value is not None
    ]
    return df.where(reduce(or_, predicates)) if predicates else df


def as_map(entries: Mapping[str, object]) -> Column:
    """Build a map column from a mapping of names to columns or literals."""
    return create_map(*(lit(item) for entry in entries.items() for item in entry))


def require_one_of(label: str, value: object, allowed: Collection[str]) -> None:
    if value not in allowed:
        raise ValueError(f"{label} must be one of {', '.join(allowed)}; got {value!r}")


def build_sort_order(
    df: DataFrame, sort_by: str, direction: str, allowed: Collection[str]
) -> Column:
    """Build a sort expression from user input, validated against an allowlist. Strings sort case-insensitively."""
    require_one_of("sort column", sort_by, allowed)
    require_one_of("sort direction", direction, ["asc", "desc"])
    sort_key = lower(sort_by) if dict(df.dtypes)[sort_by] == "string" else col(sort_by)
    return sort_key.asc() if direction == "asc" else sort_key.desc()


def with_columns_no_pushdown(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier so that Spark does not recompute them for every filter.

    Spark pushes filters through a projection by inlining its expressions, but not through a generator.
    """
    values = struct(*(expr.alias(name) for name, expr in exprs.items()))
    return df.select("*", inline(array(values)))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` only once regardless of how often `func` references it."""
    return transform(array(expr), lambda value: func(value))[0]
