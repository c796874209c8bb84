"""Skew-aware joins of every type that never broadcast a side without checking its size."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.names import (
    all_of,
    exact_column,
    numbered_names,
    quoted,
    unique_column_name,
)
from jobloom.sizing import (
    is_nested_loop_join,
    estimated_bytes,
    fits_broadcast,
    is_deterministic,
    is_small,
    spark_will_broadcast,
)
from jobloom.skew.salting import JoinOn, JoinSide, Salt, coerce_join_keys
from jobloom.storage import checkpoint, materialize

log = logging.getLogger(__name__)

# Spark's join type aliases, lowercased and without underscores.
_JOIN_TYPES = {
    "inner": "inner",
    "cross": "inner",
    "left": "left",
    "leftouter": "left",
    "right": "right",
    "rightouter": "right",
    "outer": "full",
    "full": "full",
    "fullouter": "full",
    "semi": "semi",
    "leftsemi": "semi",
    "anti": "anti",
    "leftanti": "anti",
}
KEEP_UNMATCHED_LEFT = ("left", "full")
KEEP_UNMATCHED_RIGHT = ("right", "full")
LEFT_FILTER_JOINS = ("semi", "anti")

# Equi-join keys as (left column name, right column name) pairs.
KeyPairs = Sequence[tuple[str, str]]


def normalize_join_type(how: str) -> str:
    """Normalize to inner, left, right, full, semi or anti. A cross join with a condition is an inner join."""
    try:
        return _JOIN_TYPES[how.lower().replace("_", "")]
    except KeyError:
        raise ValueError(f"unknown join type {how!r}") from None


def join(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    *,
    keys: KeyPairs = (),
    condition: Column | None = None,
    salt: bool = True,
) -> DataFrame:
    """Join on the equi-join ``keys`` and an optional extra ``condition``.

    Unless Spark will broadcast a side, the key columns are sampled and hot keys are salted. Pass ``salt=False`` to
    skip sampling when the keys are known to be evenly distributed.
    """
    return (
        JoinChain(left)
        .join(right, how, keys=keys, condition=condition, salt=salt)
        .to_frame()
    )


def join_using(
    left: DataFrame,
    right: DataFrame,
    key_names: Sequence[str],
    how: str = "inner",
    *,
    salt: bool = True,
) -> DataFrame:
    """Join on columns shared by both sides. Each key column appears once, at the start of the result."""
    return JoinChain(left).join_using(right, key_names, how, salt=salt).to_frame()


class Lookup:
    """A lookup table for repeated inner joins on the shared columns ``key_names``.

    Its hot keys are detected once. The DataFrames joined to it are never sampled, so they can be expensive to compute.
    """

    def __init__(self, table: DataFrame, key_names: Sequence[str]):
        self._names = list(key_names)
        self._side = JoinSide(
            table, [exact_column(name) for name in key_names], splittable=True
        )
        self._salt = (
            None
            if spark_will_broadcast(table)
            else Salt.find(self._other_side(table), self._side)
        )

    def join(self, df: DataFrame) -> DataFrame:
        """Join ``df`` to the table. Key columns come first, then the other columns of ``df``, then the table's."""
        if self._salt is None:
            return df.join(self._side.rows, self._names)
        joined_df = self._salt.join(
            self._other_side(df), self._side, self._names, "inner"
        )
        return joined_df.drop(self._salt.left_lane)

    def _other_side(self, df: DataFrame) -> JoinSide:
        return JoinSide(df, self._side.keys, splittable=False)


@dataclass(frozen=True, eq=False)
class JoinChain:
    """A sequence of joins, each applied to the previous result.

    A join on an already salted key reuses the existing salt buckets. The large side is then sampled and shuffled once
    for the whole chain rather than once per join.
    """

    _rows: DataFrame
    _salt: Salt | None = None
    # Maps each tuple of column names that holds the salted key to its salt bucket column.
    _lanes: Mapping[tuple[str, ...], str] = field(default_factory=dict)

    def join(
        self,
        right: DataFrame,
        how: str,
        *,
        keys: KeyPairs = (),
        condition: Column | None = None,
        salt: bool = True,
    ) -> JoinChain:
        """Add a join to the chain. See the module-level ``join``."""
        how = normalize_join_type(how)
        extra_conditions = [] if condition is None else [condition]
        on = _join_condition(keys, extra_conditions)
        if keys and not self._will_shuffle(right, how):
            return self._plain(right, on, how)
        # A join key that folds to a constant also leaves Spark without a shuffle key.
        if not keys or is_nested_loop_join(self._rows.join(right, on, how)):
            return JoinChain(_join_on_condition(self.to_frame(), right, on, how))
        if (
            not extra_conditions
            and (
                joined_df := _try_broadcast_outer_join(
                    self.to_frame(), right, keys, how
                )
            )
            is not None
        ):
            return JoinChain(joined_df)
        if not salt:
            return self._plain(right, on, how)

        if how in LEFT_FILTER_JOINS and not extra_conditions:
            # Semi and anti joins only test whether a key exists, so deduplicate the right keys before the shuffle.
            key_aliases = numbered_names(
                unique_column_name("partner", self._rows), keys
            )
            right = (
                right.select(*[name for _, name in keys]).toDF(*key_aliases).distinct()
            )
            keys = [(name, alias) for (name, _), alias in zip(keys, key_aliases)]
        return self._salted(
            right,
            keys,
            _join_condition(keys, extra_conditions),
            how,
            keys_decide=not extra_conditions,
        )

    def join_using(
        self, right: DataFrame, key_names: Sequence[str], how: str, *, salt: bool = True
    ) -> JoinChain:
        """Add a join on shared columns to the chain. See the module-level ``join_using``."""
        how = normalize_join_type(how)
        keys = [quoted(name) for name in key_names]
        if not (salt and self._will_shuffle(right, how)):
            return self._plain(right, list(key_names), how)
        if how in LEFT_FILTER_JOINS:
            right = right.select(*keys).distinct()
        return self._salted(
            right, list(zip(keys, keys)), list(key_names), how, keys_decide=True
        )

    def to_frame(self) -> DataFrame:
        """Return the joined DataFrame without the salt columns."""
        return (
            self._rows.drop(self._salt.left_lane, self._salt.right_lane)
            if self._salt
            else self._rows
        )

    def _will_shuffle(self, right: DataFrame, how: str) -> bool:
        """Return False for broadcast joins (no shuffle to skew) and streams (cannot be sampled, so left to AQE)."""
        return not (
            self._rows.isStreaming
            or (how not in KEEP_UNMATCHED_RIGHT and spark_will_broadcast(right))
            or (how in ("inner", "right") and spark_will_broadcast(self._rows))
        )

    def _plain(self, right: DataFrame, on: JoinOn, how: str) -> JoinChain:
        if how in KEEP_UNMATCHED_RIGHT:
            return JoinChain(self.to_frame().join(right, on, how))
        return replace(self, _rows=self._rows.join(right, on, how))

    def _salted(
        self, right: DataFrame, keys: KeyPairs, on: JoinOn, how: str, keys_decide: bool
    ) -> JoinChain:
        left_keys, right_keys = zip(*keys)
        # Salting one side replicates rows of the other. If the join preserves that other side's unmatched rows, this is
        # only safe for a pure equi-join.
        can_split_left = keys_decide or how not in KEEP_UNMATCHED_RIGHT
        can_split_right = how not in LEFT_FILTER_JOINS and (
            keys_decide or how not in KEEP_UNMATCHED_LEFT
        )
        sides = coerce_join_keys(
            JoinSide(
                self.to_frame(), [F.col(name) for name in left_keys], can_split_left
            ),
            JoinSide(right, [F.col(name) for name in right_keys], can_split_right),
        )
        if sides is None:
            return self._plain(right, on, how)

        left_side, right_side = sides
        if not keys_decide and _has_unsplittable_skew(left_side, right_side):
            return JoinChain(
                _join_via_inner(
                    left_side.rows, right, how, partial(join, keys=keys, condition=on)
                )
            )

        salt_col = None if how in KEEP_UNMATCHED_RIGHT else self._lanes.get(left_keys)
        can_reuse_salt = salt_col and self._salt.has_keys_like(right_side)
        if (
            can_reuse_salt
            and Salt.find(replace(left_side, splittable=False), right_side) is None
        ):
            return replace(
                self,
                _rows=self._salt.join_again(self._rows, salt_col, right_side, on, how),
            )

        salt = Salt.find(left_side, right_side)
        if salt is None:
            return self._plain(right, on, how)
        salt_cols = {right_keys: salt.right_lane} if how == "inner" else {}
        if how not in KEEP_UNMATCHED_RIGHT:
            salt_cols[left_keys] = salt.left_lane
        return JoinChain(salt.join(left_side, right_side, on, how), salt, salt_cols)


def _join_condition(keys: KeyPairs, extra_conditions: list[Column]) -> Column:
    return all_of(
        [*(F.col(left) == F.col(right) for left, right in keys), *extra_conditions]
    )


def _try_broadcast_outer_join(
    left: DataFrame, right: DataFrame, keys: KeyPairs, how: str
) -> DataFrame | None:
    """Build an outer join that preserves a small side without shuffling the large one. Return None if not applicable.

    Spark cannot broadcast the preserved side of an outer join. Instead, a second pass over only the large side's keys
    finds the small side's unmatched rows, and a broadcast join produces all other rows.
    """
    on = _join_condition(keys, [])
    left_keys, right_keys = zip(*keys)
    if how in KEEP_UNMATCHED_RIGHT and _can_broadcast_small_side(left, right):
        unmatched_df = _unmatched_rows(
            right, right_keys, left.join(right, on, "semi").select(*left_keys)
        )
        return left.join(right, on, "left" if how == "full" else "inner").union(
            left.limit(0).join(unmatched_df, on, "right")
        )
    if how in KEEP_UNMATCHED_LEFT and _can_broadcast_small_side(right, left):
        unmatched_df = _unmatched_rows(
            left, left_keys, right.join(left, on, "semi").select(*right_keys)
        )
        return left.join(right, on, "right" if how == "full" else "inner").union(
            unmatched_df.join(right.limit(0), on, "left")
        )
    return None


def _can_broadcast_small_side(large: DataFrame, small: DataFrame) -> bool:
    return (
        spark_will_broadcast(small)
        and not is_small(large)
        and is_deterministic(large)
        and is_deterministic(small)
    )


def _unmatched_rows(
    df: DataFrame, keys: Sequence[str], matched_keys_df: DataFrame
) -> DataFrame:
    key_aliases = numbered_names(unique_column_name("partner", df), keys)
    return df.join(
        matched_keys_df.toDF(*key_aliases).distinct(),
        _join_condition(list(zip(keys, key_aliases)), []),
        "anti",
    )


def _join_on_condition(
    left: DataFrame, right: DataFrame, on: Column, how: str
) -> DataFrame:
    """Join on a condition, checking sizes first: Spark broadcasts a side of a non-equi outer join however large."""
    joined_df = left.join(right, on, how)
    if left.isStreaming or not is_nested_loop_join(joined_df):
        return joined_df
    for side in sorted([right, left], key=estimated_bytes):
        if fits_broadcast(side):
            return (
                left.join(F.broadcast(right), on, how)
                if side is right
                else F.broadcast(left).join(right, on, how)
            )
    log.warning(
        "both sides of a join without an equality are large; its work grows with the product of their sizes"
    )
    return _join_via_inner(
        left,
        right,
        how,
        lambda lhs, rhs: lhs.join(rhs.hint("shuffle_replicate_nl"), on),
    )


def _has_unsplittable_skew(left: JoinSide, right: JoinSide) -> bool:
    return (
        Salt.find(
            *[replace(side, splittable=not side.splittable) for side in (left, right)]
        )
        is not None
    )


def _join_via_inner(
    left: DataFrame,
    right: DataFrame,
    how: str,
    inner_join: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Implement any join type by finding matches with an inner join, then joining back on checkpointed row IDs."""
    if how == "inner":
        return inner_join(left, right)

    left_id_col = unique_column_name("left_row", left, right)
    left = checkpoint(left.withColumn(left_id_col, F.monotonically_increasing_id()))
    if how in LEFT_FILTER_JOINS:
        return left.join(
            inner_join(left, right).select(left_id_col).distinct(), left_id_col, how
        ).drop(left_id_col)

    right_id_col = unique_column_name("right_row", left, right)
    right = checkpoint(right.withColumn(right_id_col, F.monotonically_increasing_id()))
    matches_df = materialize(
        inner_join(left, right).select(left_id_col, right_id_col), "matches"
    )
    left_matches_df = join_using(
        left,
        matches_df,
        [left_id_col],
        "left" if how in KEEP_UNMATCHED_LEFT else "inner",
    )
    return join_using(left_matches_df, right, [right_id_col], how).drop(
        left_id_col, right_id_col
    )
