"""String formatting helpers and predicates."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, trim, when

from haulbook.functions.columns import ColumnOrName, is_true


def format_template(template: str, **values: Column) -> Column:
    """Fill each `{name}` placeholder from `values`, falling back to the column with that name.

    The result is null if any value is null, so that a partial address, for example, never appears complete.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append(values.get(name, col(name)).cast("string"))
    return concat(*parts)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is null, empty or contains only spaces."""
    return ~is_true(trim(text) != "")


def concat_non_null(separator: str, *cols: ColumnOrName) -> Column:
    """Concatenate the non-null values with `separator`. Returns null if all values are null."""
    return when(coalesce(*cols).isNotNull(), concat_ws(separator, *cols))
