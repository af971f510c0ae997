"""Exact decimal arithmetic. Amounts have four decimal places and are rounded half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullifzero, when, zeroifnull

from haulbook.functions.columns import ColumnOrName, to_column, integer_divide

MONEY = "decimal(19,4)"


def to_money(amount: ColumnOrName | Decimal | int | None) -> Column:
    """Cast a column or literal to the MONEY type."""
    return (col(amount) if isinstance(amount, str) else lit(amount)).cast(MONEY)


def to_cents(amount: Column) -> Column:
    return to_money(F.round(amount, 2))


def percent_to_fraction(percent: ColumnOrName) -> Column:
    """Convert a percentage to a fraction. Uses multiplication because decimal division can lose precision."""
    return to_column(percent) * lit(Decimal("0.01"))


def money_sum(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the amounts, optionally only for rows matching `where`. Returns 0 if there are no values."""
    filtered_amount = (
        to_column(amount) if where is None else when(where, to_column(amount))
    )
    return to_money(zeroifnull(F.sum(filtered_amount)))


def percentage(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return 100 * count / total, rounded half up to one decimal place, or null if `total` is 0."""
    tenths = integer_divide(
        to_column(count) * 2000 + to_column(total), nullifzero(total) * 2
    )
    return (tenths * lit(Decimal("0.1"))).cast("decimal(5,1)")
