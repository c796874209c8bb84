"""Sort orders that can be reversed and compared, unlike Spark's native sort expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from jobloom.names import ColumnOrName, as_column, as_list

_SORT_KEY_PATTERN = re.compile(
    r"(.+?)(?:\s+(asc|desc))?(?:\s+nulls\s+(first|last))?", re.IGNORECASE | re.DOTALL
)


@dataclass(frozen=True, eq=False)
class SortKey:
    """A sort column with its direction and null ordering."""

    column: ColumnOrName
    descending: bool = False
    nulls_first: bool = True

    @classmethod
    def parse(cls, text: str) -> SortKey:
        """Parse ``name [asc|desc] [nulls first|last]``. As in Spark SQL, nulls sort lowest by default."""
        name, direction, null_order = _SORT_KEY_PATTERN.fullmatch(text.strip()).groups()
        descending = (direction or "").lower() == "desc"
        return cls(
            name,
            descending,
            null_order.lower() == "first" if null_order else not descending,
        )

    @property
    def value(self) -> Column:
        return as_column(self.column)

    def sort_order(self) -> Column:
        """Return this key as a sort expression for ``orderBy``."""
        if self.descending:
            return (
                self.value.desc_nulls_first()
                if self.nulls_first
                else self.value.desc_nulls_last()
            )
        return (
            self.value.asc_nulls_first()
            if self.nulls_first
            else self.value.asc_nulls_last()
        )

    def reversed(self) -> SortKey:
        """Return this key with both its direction and null ordering reversed."""
        return SortKey(self.column, not self.descending, not self.nulls_first)


Order = str | SortKey | Sequence[str | SortKey]


def parse_sort_keys(order: Order) -> list[SortKey]:
    """Normalize one or more sort keys to a list. Each may be a ``SortKey`` or a string such as ``timestamp desc``."""
    return [
        SortKey.parse(key) if isinstance(key, str) else key for key in as_list(order)
    ]


def ordered_window(keys: Sequence[ColumnOrName], order: Order) -> WindowSpec:
    """Return a native Spark window partitioned by ``keys`` and sorted by ``order``."""
    return Window.partitionBy(*keys).orderBy(
        *[key.sort_order() for key in parse_sort_keys(order)]
    )


def sorts_after(sort_keys: Sequence[SortKey], boundary: Sequence[Column]) -> Column:
    """Return whether a row sorts strictly after ``boundary`` (one value per sort key). The result is never null."""
    is_after = F.lit(False)
    for key, bound in reversed(list(zip(sort_keys, boundary))):
        after_by_value = key.value < bound if key.descending else key.value > bound
        after_by_null = (bound if key.nulls_first else key.value).isNull()
        is_after = F.when(key.value.eqNullSafe(bound), is_after).otherwise(
            F.coalesce(after_by_value, after_by_null)
        )
    return is_after
