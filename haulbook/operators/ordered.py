"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task. That is the best plan for typical groups, so
they use a plain window. Groups larger than `spark.haulbook.maxGroupRows` are instead range-sorted and
split into consecutive slices of at most that many rows. Each slice is scanned independently and reduced
to one partial aggregate; scanning the partial aggregates gives each slice its carry-in value from the
preceding slices. This parallel prefix scan produces the same result as the window function.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from haulbook.functions.columns import ColumnOrName, to_column
from haulbook.limits import MAX_GROUP_ROWS
from haulbook.operators.joins import fits_broadcast
from haulbook.operators.numbering import with_position
from haulbook.operators.scratch import materialize

GROUP = "_group"
SLICE = "_slice"
_PLACE = "_place"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate within a group: either a cumulative sum or the nearest non-null value."""

    value: Column
    summed: bool = False
    backwards: bool = False
    inclusive: bool = True

    def over(self, by: Sequence[str], order: Sequence[str]) -> Column:
        direction = desc if self.backwards else asc
        window = Window.partitionBy(*by).orderBy(*map(direction, order))
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        return (
            F.sum(self.value) if self.summed else last(self.value, ignorenulls=True)
        ).over(frame)

    def summary(self, order: Sequence[str]) -> Column:
        """Return the expression that reduces a slice to its partial aggregate."""
        if self.summed:
            return F.sum(self.value)
        last_by = min_by if self.backwards else max_by
        return last_by(self.value, when(self.value.isNotNull(), struct(*order)))

    def combine(self, within_slice: Column, carry_in: Column) -> Column:
        if self.summed:
            return coalesce(within_slice + carry_in, within_slice, carry_in)
        return coalesce(within_slice, carry_in)


def total(value: ColumnOrName) -> RunningAggregate:
    """Return the cumulative sum up to and including the current row."""
    return RunningAggregate(to_column(value), summed=True)


def running_row_number() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return total(lit(1))


def last_non_null(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value up to and including the current row."""
    return RunningAggregate(to_column(value))


def previous_non_null(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(to_column(value), inclusive=False)


def next_non_null(value: ColumnOrName) -> RunningAggregate:
    """Return the first non-null value after the current row."""
    return RunningAggregate(to_column(value), backwards=True, inclusive=False)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped on the `by` columns and sorted ascending by `order`, which must be unique within a group.

    `whole` holds the groups that fit in a single task and `sliced` holds the oversized groups, if any.
    """

    by: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        limit: int | None = None,
        superset: DataFrame | None = None,
        group_size_bound: int | None = None,
    ) -> "OrderedGroups":
        """Count the rows per group and split oversized groups into slices.

        Counting re-evaluates `df`, so materialize it first if it is expensive, or pass a cheaper `superset` to count.
        The count is skipped if `group_size_bound`, a known upper bound on rows per group, is within `limit`.
        """
        limit = limit or MAX_GROUP_ROWS.value(df.sparkSession)
        if group_size_bound is not None and group_size_bound <= limit:
            return cls(by, order, df, None)
        keyed = df.withColumn(GROUP, struct(*by))
        group_sizes = (
            (df if superset is None else superset)
            .groupBy(struct(*by).alias(GROUP))
            .count()
        )
        skewed_keys = group_sizes.where(col("count") > limit).select(GROUP)
        if skewed_keys.isEmpty():
            return cls(by, order, df, None)
        skewed_keys = materialize(skewed_keys)
        if fits_broadcast(skewed_keys):
            skewed_keys = broadcast(skewed_keys)
        whole = keyed.join(skewed_keys, GROUP, "left_anti").drop(GROUP)
        numbered = with_position(
            keyed.join(skewed_keys, GROUP, "left_semi"),
            [*by, *order],
            _PLACE,
            reused=True,
        )
        sliced = numbered.withColumn(SLICE, expr(f"{_PLACE} div {limit}")).drop(_PLACE)
        return cls(by, order, whole, sliced)

    @property
    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(GROUP, SLICE))

    def scan(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add a column for each running aggregate."""
        whole = self.whole.withColumns(
            {name: agg.over(self.by, self.order) for name, agg in aggregates.items()}
        )
        sliced = (
            None if self.sliced is None else materialize(self._scan_slices(aggregates))
        )
        return replace(self, whole=whole, sliced=sliced)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        """Apply a row-wise filter or projection between scans, preserving the slices."""
        sliced = None if self.sliced is None else func(self.sliced)
        return replace(self, whole=func(self.whole), sliced=sliced)

    def where(self, condition: Column) -> "OrderedGroups":
        return self.transform(lambda df: df.where(condition))

    def _scan_slices(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        summaries = self.sliced.groupBy(
            col(GROUP).alias("group"), col(SLICE).alias("slice")
        ).agg(
            struct(
                *(
                    agg.summary(self.order).alias(name)
                    for name, agg in aggregates.items()
                )
            ).alias("summary")
        )
        carry_aggs = {
            f"_before_{name}": replace(agg, value=col("summary")[name], inclusive=False)
            for name, agg in aggregates.items()
        }
        carry_ins = (
            OrderedGroups.of(materialize(summaries), ["group"], ["slice"])
            .scan(**carry_aggs)
            .rows
        )
        carry_ins = carry_ins.select(
            col("group").alias(GROUP), col("slice").alias(SLICE), *carry_aggs
        )

        within_slice = {
            name: agg.over([GROUP, SLICE], self.order)
            for name, agg in aggregates.items()
        }
        combined = {
            name: agg.combine(col(name), col(f"_before_{name}"))
            for name, agg in aggregates.items()
        }
        scanned = self.sliced.withColumns(within_slice).join(carry_ins, [GROUP, SLICE])
        return scanned.withColumns(combined).drop(*carry_aggs)
