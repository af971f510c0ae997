"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

`date_trunc`, `timestampdiff` and `date_format` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. The expressions in this module avoid those functions.
"""

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    datediff,
    dayofweek,
    dayofyear,
    hour,
    lit,
    make_dt_interval,
    minute,
    second,
    substring_index,
    translate,
    trunc,
)

from haulbook.functions.columns import ColumnOrName, to_column, integer_divide

EPOCH = date(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def timestamp_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def as_date(ts: ColumnOrName) -> Column:
    return to_column(ts).cast("date")


def in_date_range(ts: ColumnOrName, first_day: date, last_day: date) -> Column:
    """Check whether `ts` is in the inclusive date range, using a predicate that can be pushed down to the scan."""
    return (to_column(ts) >= timestamp_literal(first_day)) & (
        to_column(ts) < timestamp_literal(last_day + timedelta(days=1))
    )


def on_date(ts: ColumnOrName, day: date) -> Column:
    return in_date_range(ts, day, day)


def in_month(ts: ColumnOrName, reference_date: date) -> Column:
    first_day = reference_date.replace(day=1)
    return in_date_range(ts, first_day, add_months(first_day, 1) - timedelta(days=1))


def trunc_to_month(ts: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(as_date(ts), "month")


def second_of_day(ts: ColumnOrName) -> Column:
    return hour(ts) * 3600 + minute(ts) * 60 + second(ts)


def sunday_week(day: ColumnOrName) -> Column:
    """Return the week of the year, where weeks start on Sunday and week 1 contains January 1."""
    days_since_week_one = dayofyear(day) + dayofweek(trunc(day, "year")) - 2
    return (integer_divide(days_since_week_one, 7) + 1).cast("int")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(as_date(end), as_date(start))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the hour boundaries crossed, e.g. 10:59 to 11:01 is one hour."""
    return days_between(start, end).cast("bigint") * 24 + hour(end) - hour(start)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the minute boundaries crossed, e.g. 10:00:59 to 10:01:01 is one minute."""
    return hours_between(start, end) * 60 + minute(end) - minute(start)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in microseconds."""
    return (
        (to_column(end) - to_column(start)).cast("decimal(18,6)") * MICROS_PER_SECOND
    ).cast("bigint")


def epoch_micros(ts: ColumnOrName) -> Column:
    return micros_between(timestamp_literal(EPOCH), ts)


def add_interval(ts: ColumnOrName, days: int = 0, hours: Column | int = 0) -> Column:
    return to_column(ts) + make_dt_interval(lit(days), lit(hours).cast("int"))


def format_timestamp(ts: ColumnOrName) -> Column:
    """Format the timestamp as 'yyyy-MM-dd HH:mm:ss', truncating fractional seconds."""
    return substring_index(to_column(ts).cast("string"), ".", 1)


def format_iso_timestamp(ts: ColumnOrName) -> Column:
    """Format the timestamp as 'yyyy-MM-ddTHH:mm:ssZ', assuming it is in UTC."""
    return concat(translate(format_timestamp(ts), " ", "T"), lit("Z"))


def filter_between(
    df: DataFrame, ts_col: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to rows where `ts_col` is between `start` and `end`, inclusive. None means unbounded."""
    if start is not None:
        df = df.where(col(ts_col) >= timestamp_literal(start))
    if end is not None:
        df = df.where(col(ts_col) <= timestamp_literal(end))
    return df


def add_months(start: date, months: int) -> date:
    """Add months to a date or datetime, clamping the day to the end of the target month."""
    year, month_index = divmod(start.year * 12 + start.month - 1 + months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return start.replace(year=year, month=month_index + 1, day=min(start.day, last_day))
