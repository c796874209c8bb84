"""Window functions that can be computed per slice; see ``OrderedGroups``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from jobloom.names import ColumnOrName, as_column

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


class SliceWindows:
    """Window specs over a key's slice summaries, relative to the current slice."""

    def __init__(self, group_col: str, slice_col: str, *salt_cols: str):
        self._slice = slice_col
        self._lane = salt_cols
        self.all = Window.partitionBy(group_col)

    @property
    def through(self) -> WindowSpec:
        """Window over the preceding slices and the current one."""
        return self.all.orderBy(self._slice)

    @property
    def before(self) -> WindowSpec:
        """Window over the preceding slices."""
        return self.through.rangeBetween(_START, -1)

    @property
    def after(self) -> WindowSpec:
        """Window over the following slices."""
        return self.all.orderBy(F.desc(self._slice)).rangeBetween(_START, -1)

    @property
    def lanes_before(self) -> WindowSpec:
        """Window over the preceding slices and the current slice's preceding salt buckets."""
        return self.all.orderBy(self._slice, *self._lane).rowsBetween(_START, -1)

    def reached(self, aggregate: Column) -> Column:
        """Evaluate ``aggregate`` over the preceding slices, including the current one if it holds boundary ties."""
        return F.when(
            F.col(self._slice) % 2 == 1, aggregate.over(self.through)
        ).otherwise(aggregate.over(self.before))


@dataclass(frozen=True, eq=False)
class SlicedWindowFunction:
    """A window function decomposed into four steps.

    ``local`` computes the result within a slice, which is final for a key that is not hot. ``summary`` aggregates a
    slice, and ``carry`` combines a key's slice summaries. ``merge`` takes the local result, the carry, and whether all
    rows in the slice tie. Functions that distinguish tied rows set ``counts_lanes`` to get a summary per salt bucket.
    """

    local: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, SliceWindows], Column]
    merge: Callable[[Column, Column, Column], Column]
    counts_lanes: bool = False


def row_number() -> SlicedWindowFunction:
    """Number rows from 1, breaking ties arbitrarily. Unlike Spark's ``row_number``, the result is 64-bit."""
    return SlicedWindowFunction(
        local=lambda window: F.row_number().over(window).cast("long"),
        summary=F.count("*"),
        carry=lambda row_count, slices: F.sum(row_count).over(slices.lanes_before),
        merge=_add_offset,
        counts_lanes=True,
    )


def rank() -> SlicedWindowFunction:
    """Rank rows with gaps: one plus the number of rows strictly before the current row."""
    return SlicedWindowFunction(
        local=lambda window: F.rank().over(window).cast("long"),
        summary=F.count("*"),
        carry=lambda row_count, slices: F.sum(row_count).over(slices.before),
        merge=_add_offset,
    )


def dense_rank(order_values: Sequence[Column]) -> SlicedWindowFunction:
    """Rank rows without gaps. ``order_values`` are the columns that the groups are ordered by."""
    return SlicedWindowFunction(
        local=lambda window: F.dense_rank().over(window).cast("long"),
        summary=F.count_distinct(F.struct(*order_values)),
        carry=lambda distinct_count, slices: F.sum(distinct_count).over(slices.before),
        merge=_add_offset,
    )


def is_first() -> SlicedWindowFunction:
    """Flag the rows ranked first in their group. Filtering on this flag prunes rows before the shuffle."""
    return SlicedWindowFunction(
        local=lambda window: F.rank().over(window) == 1,
        summary=F.count("*"),
        carry=lambda row_count, slices: F.sum(row_count).over(slices.before),
        merge=lambda first_in_slice, rows_before, _: first_in_slice
        & rows_before.isNull(),
    )


def group_sum(value: ColumnOrName) -> SlicedWindowFunction:
    """Sum ``value`` over the whole group."""
    return SlicedWindowFunction(
        local=lambda window: F.sum(value).over(window.rowsBetween(_START, _END)),
        summary=F.sum(value),
        carry=lambda slice_sum, slices: F.sum(slice_sum).over(slices.all),
        merge=lambda local, total, _: F.coalesce(total, local),
    )


def running_sum(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the cumulative sum of ``value``, including ties with the current row; null while all values are null."""

    def merge(local: Column, carry: Column, all_tied: Column) -> Column:
        return F.when(all_tied, carry).otherwise(
            F.coalesce(local + carry, local, carry)
        )

    return SlicedWindowFunction(
        local=lambda window: F.sum(value).over(window),
        summary=F.sum(value),
        carry=lambda slice_sum, slices: slices.reached(F.sum(slice_sum)),
        merge=merge,
    )


def running_extreme(value: ColumnOrName, greatest: bool) -> SlicedWindowFunction:
    """Compute the running maximum or minimum of ``value``, including ties with the current row."""
    agg_fn, merge_fn = (F.max, F.greatest) if greatest else (F.min, F.least)
    return SlicedWindowFunction(
        local=lambda window: agg_fn(value).over(window),
        summary=agg_fn(value),
        carry=lambda slice_extreme, slices: slices.reached(agg_fn(slice_extreme)),
        merge=lambda local, carry, _: merge_fn(local, carry),
    )


def previous(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute ``lag(value)``. ``value`` must strictly increase in sort order, like a struct led by a unique sort key."""
    return SlicedWindowFunction(
        local=lambda window: F.lag(value).over(window),
        summary=F.max(value),
        carry=lambda slice_max, slices: F.max(slice_max).over(slices.before),
        merge=_coalesce_across_slices,
    )


def following(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute ``lead(value)``. ``value`` must strictly increase in sort order."""
    return SlicedWindowFunction(
        local=lambda window: F.lead(value).over(window),
        summary=F.min(value),
        carry=lambda slice_min, slices: F.min(slice_min).over(slices.after),
        merge=_coalesce_across_slices,
    )


def greatest_below(value: ColumnOrName) -> SlicedWindowFunction:
    """Find the group's largest ``value`` below the current row's. Where not null, it must be the ascending sort key."""

    def local(window: WindowSpec) -> Column:
        preceding_max = F.max(value).over(window.rowsBetween(_START, -1))
        return F.max(F.when(preceding_max < as_column(value), preceding_max)).over(
            window
        )

    return SlicedWindowFunction(
        local=local,
        summary=F.max(value),
        carry=lambda slice_max, slices: F.max(slice_max).over(slices.before),
        merge=_coalesce_across_slices,
    )


def within_slice(function: Column) -> SlicedWindowFunction:
    """Evaluate a window function over only the current row's slice and salt bucket."""
    return SlicedWindowFunction(
        local=function.over,
        summary=F.count("*"),
        carry=lambda row_count, _: row_count,
        merge=lambda local, *_: local,
    )


def _add_offset(local: Column, before: Column, _: Column) -> Column:
    return local + F.zeroifnull(before)


def _coalesce_across_slices(
    in_slice: Column, in_other_slice: Column, _: Column
) -> Column:
    return F.coalesce(in_slice, in_other_slice)
