"""The join step of a job document."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from jobloom.names import all_of, fold_case
from jobloom.operators.joins import KEEP_UNMATCHED_RIGHT, JoinChain
from jobloom.plans.conditions import parse_join_terms

# An unqualified column name, optionally quoted.
_BARE_IDENTIFIER = re.compile(r"""\s*(['"`]?)(?P<name>[^\W\d]\w*)\1\s*""")


@dataclass(frozen=True)
class JoinStep:
    """A join with the input ``other``. ``on`` holds either conditions combined with AND or shared column names."""

    how: str
    other: str
    on: Sequence[str]
    salt: bool
    expression: Callable[[str], Column]

    def extend(self, chain: JoinChain, right_df: DataFrame) -> JoinChain:
        """Append this join to a chain of consecutive joins."""
        left_df = chain.to_frame()
        if join_keys := self._shared_columns(left_df, right_df):
            return chain.join_using(right_df, join_keys, self.how, salt=self.salt)

        terms = parse_join_terms(self.on, left_df.columns, right_df.columns, self.other)
        residual_predicates = terms.rest
        if self.how in KEEP_UNMATCHED_RIGHT:
            residual_predicates = [*residual_predicates, *terms.right_only]
        elif terms.right_only:
            right_df = right_df.where(all_of(map(self.expression, terms.right_only)))
        condition = (
            all_of(map(self.expression, residual_predicates))
            if residual_predicates
            else None
        )
        return chain.join(
            right_df, self.how, keys=terms.keys, condition=condition, salt=self.salt
        )

    def _shared_columns(self, left_df: DataFrame, right_df: DataFrame) -> list[str]:
        """Return the names in ``on`` if every entry is a column on both sides, otherwise an empty list."""
        names = [
            match["name"] for match in map(_BARE_IDENTIFIER.fullmatch, self.on) if match
        ]
        spark = left_df.sparkSession
        common_columns = set(fold_case(spark, left_df.columns)) & set(
            fold_case(spark, right_df.columns)
        )
        return (
            names
            if len(names) == len(self.on)
            and common_columns.issuperset(fold_case(spark, names))
            else []
        )
