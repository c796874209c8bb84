"""Skew-tolerant window functions over groups of any size.

The window is partitioned by key and slice (see ``cuts``). State that a slice needs from the other slices of its key,
such as the preceding row count or maximum value, is aggregated to one row per slice and broadcast. The input rows are
shuffled only once, as with a regular window.

Large inputs are scanned more than once, so non-deterministic ones are checkpointed first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.names import ColumnOrName, all_of, as_column, numbered_names
from jobloom.ordering import Order, SortKey, ordered_window, parse_sort_keys
from jobloom.sizing import is_deterministic, is_small, repartition_if_dense
from jobloom.skew.cuts import SliceBoundaries
from jobloom.skew.figures import (
    SlicedWindowFunction,
    SliceWindows,
    row_number,
    within_slice,
)
from jobloom.storage import checkpoint

# ``with_shifted`` broadcasts up to this many values per slice.
MAX_LAG_OFFSET = 128


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """Rows grouped by key and ordered within each group.

    ``OrderedGroups.of(df, ["id"], "timestamp desc").with_figures({"rank": figures.rank()}).to_frame()``
    """

    _rows: DataFrame
    _keys: list[Column]
    _order: list[SortKey]
    _cuts: SliceBoundaries | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[ColumnOrName], order: Order
    ) -> OrderedGroups:
        """Group ``df`` by ``keys``. Triggers a Spark job to detect hot keys unless ``df`` is small."""
        return cls._cut(df, keys, order, first_only=False)

    @classmethod
    def heads_of(
        cls, df: DataFrame, keys: Sequence[ColumnOrName], order: Order
    ) -> OrderedGroups:
        """Like ``of``, but drop rows past a hot key's first slice boundary, for callers that only need the top rows.

        Each boundary is an actual row, so no row after it can rank first. The remaining rows only need splitting if a
        very large number of them tie with the boundary.
        """
        groups = cls._cut(df, keys, order, first_only=True)
        if groups._cuts is None:
            return groups
        pruned = groups.where(F.col(groups._cuts.slice) <= 1)
        return (
            pruned
            if groups._cuts.has_lanes
            else replace(pruned, _rows=pruned.to_frame(), _cuts=None)
        )

    @classmethod
    def _cut(
        cls, df: DataFrame, keys: Sequence[ColumnOrName], order: Order, first_only: bool
    ) -> OrderedGroups:
        keys = [as_column(key) for key in keys]
        order = parse_sort_keys(order)
        if is_small(df):
            return cls(df, keys, order, None)
        stable_df = df if is_deterministic(df) else checkpoint(df)
        bounds = SliceBoundaries.find(stable_df, keys, order, first_only)
        return cls(
            (
                bounds.assign(repartition_if_dense(stable_df), keys, order)
                if bounds
                else stable_df
            ),
            keys,
            order,
            bounds,
        )

    def with_figures(self, funcs: Mapping[str, SlicedWindowFunction]) -> OrderedGroups:
        """Add one column per window function. Subsequent calls reuse the partitioning of the first."""
        bounds = self._cuts
        window = ordered_window(
            [*self._keys, bounds.slice, bounds.lane] if bounds else self._keys,
            self._order,
        )
        local_cols = {name: func.local(window) for name, func in funcs.items()}
        if bounds is None:
            return replace(self, _rows=self._rows.withColumns(local_cols))

        carry_names = dict(zip(funcs, numbered_names(f"{bounds.stem}_carried", funcs)))
        df = self._with_carries(
            {carry_names[name]: func for name, func in funcs.items()}
        )
        is_tie_slice = F.col(bounds.slice) % 2 == 1
        merged = {
            name: func.merge(local_cols[name], F.col(carry_names[name]), is_tie_slice)
            for name, func in funcs.items()
        }
        # Merging widens decimals. Cast back so the result type does not depend on whether any key is hot.
        result_schema = self._rows.select(
            *[value.alias(name) for name, value in local_cols.items()]
        ).schema
        merged = {
            name: value.cast(result_schema[name].dataType)
            for name, value in merged.items()
        }
        return replace(self, _rows=df.withColumns(merged).drop(*carry_names.values()))

    def with_shifted(self, name: str, value: Column, offset: int) -> DataFrame:
        """Add a column that lags ``value`` by ``offset`` rows, or leads it if ``offset`` is negative.

        The new column is a struct with the field ``value``, or null if there is no row at that offset. Other slices
        only need the rows at a slice's edge, so only those are broadcast, along with their positions in the group.
        """
        if abs(offset) > MAX_LAG_OFFSET:
            raise ValueError(f"values can be shifted by at most {MAX_LAG_OFFSET} rows")
        bounds = self._cuts
        value_struct = F.struct(value.alias("value"))
        funcs = {name: within_slice(F.lag(value_struct, offset))}
        if bounds is None:
            return self.with_figures(funcs).to_frame()

        row_num, is_inner, *edge_cols = (
            f"{bounds.stem}_{suffix}"
            for suffix in ("place", "inner", "to_group", "to_place", "value")
        )
        funcs |= {
            row_num: row_number(),
            is_inner: within_slice(F.lead(F.lit(True), offset)),
        }
        # Ties are ordered non-deterministically. Checkpoint so both sides of the join see the same order.
        df = checkpoint(self.with_figures(funcs)._rows)
        edge_df = df.where(F.isnotnull(bounds.group) & F.isnull(is_inner))
        lookup_df = edge_df.select(
            bounds.group, F.col(row_num) + offset, value_struct
        ).toDF(*edge_cols)
        join_condition = (F.col(bounds.group) == F.col(edge_cols[0])) & (
            F.col(row_num) == F.col(edge_cols[1])
        )
        filled_df = df.join(F.broadcast(lookup_df), join_condition, "left").withColumn(
            name, F.coalesce(name, edge_cols[2])
        )
        return replace(
            self, _rows=filled_df.drop(row_num, is_inner, *edge_cols)
        ).to_frame()

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by ``condition``. Window functions added later see only the remaining rows."""
        return replace(self, _rows=self._rows.where(condition))

    def to_frame(self) -> DataFrame:
        """Return the DataFrame with its window function results, dropping the helper columns."""
        return (
            self._rows.drop(self._cuts.group, self._cuts.slice, self._cuts.lane)
            if self._cuts
            else self._rows
        )

    def _with_carries(self, funcs: Mapping[str, SlicedWindowFunction]) -> DataFrame:
        """Add one carry column per window function, holding the state it needs from a hot key's other slices."""
        bounds = self._cuts
        df = self._rows
        lane_funcs = {
            name: func
            for name, func in funcs.items()
            if func.counts_lanes and bounds.has_lanes
        }
        slice_funcs = {
            name: func for name, func in funcs.items() if name not in lane_funcs
        }
        if lane_funcs:
            # Identical rows differ only by physical location. Checkpoint so every pass sees the same lane assignment.
            df = df.where(F.col(bounds.lane) == 0).union(
                checkpoint(df.where(F.col(bounds.lane) > 0))
            )
        hot_df = df.where(F.isnotnull(bounds.group))
        if slice_funcs:
            df = _join_carries(df, hot_df, [bounds.group, bounds.slice], slice_funcs)
        if lane_funcs:
            df = _join_carries(
                df, hot_df, [bounds.group, bounds.slice, bounds.lane], lane_funcs
            )
        return df


def _join_carries(
    df: DataFrame,
    hot_df: DataFrame,
    join_keys: list[str],
    funcs: Mapping[str, SlicedWindowFunction],
) -> DataFrame:
    """Compute the carry values for hot keys and broadcast-join them to ``df``.

    The broadcast has one row per slice or lane: a small multiple of ``settings.max_slices`` regardless of input size.
    """
    summary_keys = [f"{name}_summarised" for name in join_keys]
    windows = SliceWindows(*summary_keys)
    carry_df = (
        hot_df.groupBy(
            *[F.col(name).alias(alias) for name, alias in zip(join_keys, summary_keys)]
        )
        .agg(*[func.summary.alias(name) for name, func in funcs.items()])
        .withColumns(
            {name: func.carry(F.col(name), windows) for name, func in funcs.items()}
        )
    )
    join_condition = all_of(
        F.col(name) == F.col(alias) for name, alias in zip(join_keys, summary_keys)
    )
    return df.join(F.broadcast(carry_df), join_condition, "left").drop(*summary_keys)
