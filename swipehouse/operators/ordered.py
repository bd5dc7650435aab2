"""Skew-safe window functions over ordered groups of any size.

A standard window sorts each group in one task, which fails when one card holds a third of the table. Here non-hot
groups still use a standard window, while hot groups are range-partitioned into consecutive slices of equal size.
Each slice is computed independently and then adjusted using one summary row from every other slice.

    OrderedGroups.of(transactions, ["card_number"], TIME_ORDER).measure(
        spent=running_total(cents()), last_seen=previous("transaction_date")
    ).rows
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from swipehouse.functions import as_column
from swipehouse.operators.hot_keys import MAX_SHUFFLE_PARTITIONS, HotKeys
from swipehouse.scratch import materialize, materialize_with_count

_SLICE = "_slice"
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be computed per slice and then merged."""

    over_rows: Callable[[WindowSpec], Column]
    """Evaluate the window function over the ordered rows of one slice."""
    summary: Callable[[Column], Column]
    """Build the partial aggregate that other slices need from this one, given the rows' sort key."""
    over_slices: Callable[[Column, WindowSpec], Column]
    """Compute a slice's carry-over value from the ordered summaries of its group."""
    combine: Callable[[Column, Column], Column] = F.coalesce
    """Merge a row's slice-local result with its slice's carry-over value."""
    finish: Callable[[Column], Column] = as_column
    """Finalize the result; applied to both sliced and unsliced groups."""
    restart: tuple[str, ...] = ()
    """Columns that increase with the sort order, such as the month; the calculation resets when they change."""

    def within(self, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        return self.over_rows(
            Window.partitionBy(*keys, *self.restart).orderBy(*order_by)
        )


def _coalesce_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def running_total(value: Column | str, restart: Sequence[str] = ()) -> WindowMeasure:
    """Return the cumulative sum through the current row, or 0 until the first non-null value."""
    return WindowMeasure(
        over_rows=lambda window: F.sum(value).over(window.rowsBetween(_FIRST, 0)),
        summary=lambda sort_key: F.sum(value),
        over_slices=lambda slice_total, window: F.sum(slice_total).over(
            window.rowsBetween(_FIRST, -1)
        ),
        combine=lambda local, carry: _coalesce_zero(local) + _coalesce_zero(carry),
        finish=_coalesce_zero,
        restart=tuple(restart),
    )


def group_total(value: Column | str) -> WindowMeasure:
    """Return the sum over the row's entire group, or 0 if all values are null."""
    return WindowMeasure(
        over_rows=lambda window: F.sum(value).over(window.rowsBetween(_FIRST, _LAST)),
        summary=lambda sort_key: F.sum(value),
        over_slices=lambda slice_total, window: F.sum(slice_total).over(
            window.rowsBetween(_FIRST, _LAST)
        ),
        combine=lambda local, carry: carry,
        finish=_coalesce_zero,
    )


def place() -> WindowMeasure:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return running_total(F.lit(1))


def group_size() -> WindowMeasure:
    return group_total(F.lit(1))


def running_min(value: Column | str, restart: Sequence[str] = ()) -> WindowMeasure:
    """Return the minimum non-null value up to and including the current row."""
    return WindowMeasure(
        over_rows=lambda window: F.min(value).over(window.rowsBetween(_FIRST, 0)),
        summary=lambda sort_key: F.min(value),
        over_slices=lambda slice_min, window: F.min(slice_min).over(
            window.rowsBetween(_FIRST, -1)
        ),
        combine=F.least,
        restart=tuple(restart),
    )


def latest(value: Column | str) -> WindowMeasure:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return WindowMeasure(
        over_rows=lambda window: F.last(value, ignorenulls=True).over(
            window.rowsBetween(_FIRST, 0)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(F.isnotnull(value), sort_key)),
        over_slices=lambda slice_last, window: F.last(
            slice_last, ignorenulls=True
        ).over(window.rowsBetween(_FIRST, -1)),
    )


def _offset_measure(
    value: Column | str, offset_fn: Callable, boundary_fn: Callable
) -> WindowMeasure:
    # Wrap the value in a struct to distinguish a null in the adjacent row from a missing row.
    wrapped = F.struct(as_column(value).alias("value"))
    return WindowMeasure(
        over_rows=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_fn(wrapped, sort_key),
        over_slices=lambda boundary_value, window: offset_fn(boundary_value).over(
            window
        ),
        finish=lambda result: result["value"],
    )


def previous(value: Column | str) -> WindowMeasure:
    """Return the previous row's value (lag), or null for the first row of a group."""
    return _offset_measure(value, F.lag, F.max_by)


def following(value: Column | str) -> WindowMeasure:
    """Return the next row's value (lead), or null for the last row of a group."""
    return _offset_measure(value, F.lead, F.min_by)


@dataclass(frozen=True)
class _RangeSlices:
    """The rows of hot groups, range-partitioned into ``count`` consecutive slices.

    Windows run on ``placed``, which has one partition per slice. Summaries read ``source``, which holds the same
    rows but skips that shuffle until a measure has been added.
    """

    count: int
    source: DataFrame
    placed: DataFrame

    @classmethod
    def cut(cls, df: DataFrame, slice_count: int, *order_by: str) -> _RangeSlices:
        # Range boundaries are resampled on every evaluation, so materialize the slices before using them.
        sliced_df = materialize(
            df.repartitionByRange(slice_count, *order_by).withColumn(
                _SLICE, F.spark_partition_id()
            )
        )
        return cls(
            slice_count, sliced_df, sliced_df.repartitionById(slice_count, _SLICE)
        )

    def where(self, condition: Column) -> _RangeSlices:
        return _RangeSlices(
            self.count, self.source.where(condition), self.placed.where(condition)
        )

    def measure(
        self,
        keys: Sequence[str],
        order_by: Sequence[str],
        measures: Mapping[str, WindowMeasure],
    ) -> _RangeSlices:
        df = self.placed.withColumns(
            {
                name: measure.within([*keys, _SLICE], order_by)
                for name, measure in measures.items()
            }
        )
        for restart in dict.fromkeys(measure.restart for measure in measures.values()):
            group_measures = {
                name: measure
                for name, measure in measures.items()
                if measure.restart == restart
            }
            group_cols = (*keys, *restart)
            # Safe to broadcast: slices are consecutive, so this has one row per slice plus one per hot group and restart.
            carry_df = F.broadcast(
                self._inheritance(group_cols, order_by, group_measures)
            )
            merged_cols = {
                name: measure.finish(
                    measure.combine(F.col(name), F.col("_inherited")[name])
                )
                for name, measure in group_measures.items()
            }
            df = df.join(
                carry_df, F.struct(*group_cols, _SLICE) == F.col("_heir"), "left"
            )
            df = df.withColumns(merged_cols).drop("_heir", "_inherited")
        return _RangeSlices(self.count, df, df)

    def _inheritance(
        self,
        group_cols: Sequence[str],
        order_by: Sequence[str],
        measures: Mapping[str, WindowMeasure],
    ) -> DataFrame:
        sort_key = F.struct(*order_by)
        window = Window.partitionBy(*group_cols).orderBy(_SLICE)
        summaries = self.source.groupBy(*group_cols, _SLICE).agg(
            *[
                measure.summary(sort_key).alias(name)
                for name, measure in measures.items()
            ]
        )
        carry_cols = [
            measure.over_slices(F.col(name), window).alias(name)
            for name, measure in measures.items()
        ]
        return summaries.select(
            F.struct(*group_cols, _SLICE).alias("_heir"),
            F.struct(*carry_cols).alias("_inherited"),
        )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``. Chained operations share one shuffle."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    slices: _RangeSlices | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        hot: HotKeys | None = None,
        expand: Callable[[DataFrame], DataFrame] | None = None,
    ) -> OrderedGroups:
        """Group ``df``, which should contain only the required columns. ``order_by`` must be unique within a group.

        ``expand`` explodes each row into several rows of the same group before sorting. For non-hot groups
        it runs after the shuffle, so that the additional rows are not sent over the network.
        """
        hot = HotKeys.find(df, keys) if hot is None else hot
        non_hot_rows, hot_rows = hot.split(df)
        groups = cls(
            tuple(keys),
            tuple(order_by),
            expand(non_hot_rows.repartition(*keys)) if expand else non_hot_rows,
        )
        if not hot:
            return groups
        slice_count = min(
            max(hot.shares, df.sparkSession.sparkContext.defaultParallelism),
            MAX_SHUFFLE_PARTITIONS,
        )
        return replace(
            groups,
            slices=_RangeSlices.cut(
                expand(hot_rows) if expand else hot_rows, slice_count, *keys, *order_by
            ),
        )

    @classmethod
    def of_costly(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Like ``of``, but materialize ``df`` first to avoid recomputing an expensive input such as an aggregate."""
        materialized_df, row_count = materialize_with_count(df)
        return cls.of(
            materialized_df,
            keys,
            order_by,
            hot=HotKeys.find(materialized_df, keys, row_count),
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self.ordinary.unionByName(self.slices.placed.drop(_SLICE))
            if self.slices
            else self.ordinary
        )

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by ``condition``; subsequent measures see only the matching rows."""
        slices = self.slices and self.slices.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), slices=slices)

    def reordered(self, **order_by: Column) -> OrderedGroups:
        """Add the given columns and order each group by them. Non-hot groups are re-sorted without another shuffle."""
        hot_slices = self.slices
        slices = hot_slices and _RangeSlices.cut(
            hot_slices.placed.withColumns(order_by),
            hot_slices.count,
            *self.keys,
            *order_by,
        )
        return OrderedGroups(
            self.keys, tuple(order_by), self.ordinary.withColumns(order_by), slices
        )

    def measure(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one column per measure."""
        columns = {
            name: measure.finish(measure.within(self.keys, self.order))
            for name, measure in measures.items()
        }
        slices = self.slices and self.slices.measure(self.keys, self.order, measures)
        return replace(self, ordinary=self.ordinary.withColumns(columns), slices=slices)


def with_doubled_median(groups: OrderedGroups, output_col: str) -> OrderedGroups:
    """Add ``group_rows`` and the exact median of the first sort column, doubled so that it stays an integer."""
    row_number = F.col("_place")
    row_count = F.col("group_rows")
    is_lower_median = row_number == F.shiftright(row_count + 1, 1)
    is_upper_median = row_number == F.shiftright(row_count, 1) + 1
    median_weight = is_lower_median.cast("int") + is_upper_median.cast("int")
    numbered_groups = groups.measure(_place=place(), group_rows=group_size())
    return numbered_groups.measure(
        **{output_col: group_total(F.col(groups.order[0]) * median_weight)}
    )
