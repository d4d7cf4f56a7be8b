"""Ranking, running aggregates and lag over groups of any size.

A window function sorts a whole group in one task. That suits almost every playlist, but not a skewed one that holds
a third of the table. `prepare_ordered_groups` detects such groups and range-partitions them into consecutive slices,
which are processed in parallel and combined using one summary row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tunetable.operators.skew import find_large_groups, get_task_limit
from tunetable.sources.scratch import materialize

_SLICE = "_slice"
_CARRIED = "_carried"

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit in every task before the shuffle, so a hot group shuffles only `limit` rows per task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1, "_rank").drop("_rank")


def top_global(df: DataFrame, order: Order, limit: int, rank_col: str) -> DataFrame:
    """Return the first `limit` rows overall, numbered from 1 in `rank_col`. Only these rows move to a single task."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn(rank_col, F.row_number().over(global_window(order)))
    )


def global_window(order: Order) -> WindowSpec:
    """Return an unpartitioned window. Use only for inputs that are known to be small."""
    return Window.orderBy(*order)


@dataclass(frozen=True)
class OrderedGroups:
    """Totally ordered groups; see `prepare_ordered_groups`. Each method adds a column; `rows` returns the result."""

    keys: Sequence[str]
    order: Order
    small: DataFrame | None
    sliced: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        if self.sliced is None:
            return self.small
        large = self.sliced.drop(_SLICE)
        return large if self.small is None else self.small.unionByName(large)

    def row_number(self, name: str) -> "OrderedGroups":
        """Number the rows of each group from 1, as a bigint."""
        return self.running_sum(name, F.lit(1))

    def running_sum(self, name: str, value: Column) -> "OrderedGroups":
        """Add the cumulative sum of a non-null value within each group, including the current row."""
        return self._running(
            name,
            F.sum,
            value,
            lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
        )

    def running_max(self, name: str, value: Column) -> "OrderedGroups":
        """Add the cumulative maximum within each group, including the current row and ignoring nulls."""
        return self._running(name, F.max, value, F.greatest)

    def previous(self, name: str, column: str) -> "OrderedGroups":
        """Add the previous row's value of a non-null column, or null for the first row of a group."""
        small, sliced = self.small, self.sliced
        if small is not None:
            small = small.withColumn(name, F.lag(column).over(self._window()))
        if sliced is not None:
            window = self._window(_SLICE)
            numbered = replace(
                self, sliced=sliced.withColumn(name, F.row_number().over(window))
            )
            carried = numbered._carry(
                F.max_by(column, name), F.lag(_CARRIED).over(self._slices())
            )
            sliced = carried.withColumn(
                name, F.coalesce(F.lag(column).over(window), _CARRIED)
            ).drop(_CARRIED)
        return replace(self, small=small, sliced=sliced)

    def _running(
        self, name: str, aggregate: Callable, value: Column, combine: Callable
    ) -> "OrderedGroups":
        """Add a running aggregate. `combine` merges the result within a slice with that of the preceding slices."""

        def accumulate(window: WindowSpec) -> Column:
            return aggregate(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )

        small, sliced = self.small, self.sliced
        if small is not None:
            small = small.withColumn(name, accumulate(self._window()))
        if sliced is not None:
            preceding_agg = aggregate(_CARRIED).over(
                self._slices().rowsBetween(Window.unboundedPreceding, -1)
            )
            carried = self._carry(aggregate(value), preceding_agg)
            sliced = carried.withColumn(
                name, combine(accumulate(self._window(_SLICE)), F.col(_CARRIED))
            ).drop(_CARRIED)
        return replace(self, small=small, sliced=sliced)

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _slices(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys).orderBy(_SLICE)
            if self.keys
            else global_window([_SLICE])
        )

    def _carry(self, slice_agg: Column, carry_expr: Column) -> DataFrame:
        """Aggregate each slice, evaluate `carry_expr` over the preceding slices, and join the result to its rows."""
        slices = self.sliced.groupBy(*self.keys, _SLICE).agg(slice_agg.alias(_CARRIED))
        return self.sliced.join(
            slices.withColumn(_CARRIED, carry_expr), [*self.keys, _SLICE]
        )


def prepare_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    sized_like: DataFrame | None = None,
) -> OrderedGroups:
    """Prepare a DataFrame for window calculations. Triggers a Spark job to find the large groups.

    Args:
        keys: Non-null grouping columns. If empty, all rows form one group, which is always sliced.
        order: A total order within each group.
        sized_like: A table that is cheaper to scan than `df` and whose groups are at least as large.
    """
    if not keys:
        return prepare_sliced_groups(df, keys, order)
    large_groups = find_large_groups(
        df if sized_like is None else sized_like, keys, get_task_limit(df.sparkSession)
    )
    if large_groups is None:
        return OrderedGroups(keys, order, df, None)
    sliced = _slice(df.join(large_groups, list(keys), "left_semi"), [*keys, *order])
    return OrderedGroups(
        keys, order, df.join(large_groups, list(keys), "left_anti"), sliced
    )


def prepare_sliced_groups(
    df: DataFrame, keys: Sequence[str], order: Order
) -> OrderedGroups:
    """Like `prepare_ordered_groups`, but slice every group. Use when most groups are large."""
    return OrderedGroups(keys, order, None, _slice(df, [*keys, *order]))


def _slice(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition rows into slices. The result is materialized because a retry may sample different bounds."""
    return materialize(
        df.repartitionByRange(*order).withColumn(_SLICE, F.spark_partition_id())
    )
