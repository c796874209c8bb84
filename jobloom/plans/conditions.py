"""Extract join keys from a join step's ``on`` conditions so the join can detect skewed keys.

A join key is an equality between two columns that the condition requires, wherever it appears in the condition. All
other predicates are passed to Spark unchanged, which produces the same rows.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import ParseException
from pyspark.sql import SparkSession

from jobloom.functions.expressions import is_sql
from jobloom.jvm import find_equality_conjuncts

NAME = r"(?:[^\W\d]\w*|`[^`]+`)(?:\.(?:[^\W\d]\w*|`[^`]+`))*"

_EQUALITY = re.compile(rf"({NAME})\s*==?\s*({NAME})")
# A parenthesized comparison that has the same meaning in SQL and PySpark syntax.
_SIMPLE_COMPARISON = (
    rf"\s*\(\s*{NAME}\s*(?:==|!=|<=?|>=?)\s*(?:{NAME}|-?\d+|'\w*')\s*\)\s*"
)
_SIMPLE_COMPARISONS = re.compile(rf"{_SIMPLE_COMPARISON}(?:&{_SIMPLE_COMPARISON})*")


@dataclass
class JoinTerms:
    """The conjuncts of a join condition: equi-join keys, right-side filters and residual predicates."""

    keys: list[tuple[str, str]] = field(default_factory=list)
    right_only: list[str] = field(default_factory=list)
    rest: list[str] = field(default_factory=list)


def parse_join_terms(
    conditions: Sequence[str],
    left_columns: Sequence[str],
    right_columns: Sequence[str],
    right_alias: str,
) -> JoinTerms:
    """Split conditions such as ``a.id = b.id AND b.amount < 0`` into join keys and other predicates."""
    right_column_pattern = re.compile(
        rf"(?<![\w.`])`?{re.escape(right_alias)}`?\.{NAME}", re.IGNORECASE
    )

    def references_left(expr: str) -> bool:
        alias_is_column = _references_columns(right_alias, left_columns)
        return "*" in expr or _references_columns(
            expr if alias_is_column else right_column_pattern.sub(" ", expr),
            left_columns,
        )

    def is_right_column(name: str) -> bool:
        return not references_left(name) and _references_columns(name, right_columns)

    terms = JoinTerms()
    for condition in conditions:
        condition = (
            condition.replace("&", " AND ")
            if _SIMPLE_COMPARISONS.fullmatch(condition)
            else condition
        )
        spans, keys = _conjunct_spans(condition), []
        for span in filter(None, reversed(spans)):
            if equality := _EQUALITY.fullmatch(condition[span]):
                left_key, right_key = sorted(equality.groups(), key=is_right_column)
                if references_left(left_key) and is_right_column(right_key):
                    keys.insert(0, (left_key, right_key))
                    condition = (
                        f"{condition[: span.start]}(true){condition[span.stop :]}"
                    )
        terms.keys += keys
        if len(keys) < len(spans):
            (terms.rest if references_left(condition) else terms.right_only).append(
                condition.strip()
            )
    return terms


def _conjunct_spans(expr: str) -> list[slice | None]:
    """Return the span of each equality conjunct, with ``None`` for other conjuncts.

    Spark's parser would substitute ``${name}`` and shift the offsets, so ``${`` is masked with two other characters.
    """
    if _EQUALITY.fullmatch(expr):
        return [slice(0, len(expr))]
    try:
        return (
            find_equality_conjuncts(SparkSession.active(), expr.replace("${", "__"))
            if is_sql(expr)
            else [None]
        )
    except ParseException:
        return [None]


def _references_columns(expr: str, columns: Sequence[str]) -> bool:
    return any(
        re.search(rf"(?<!\w){re.escape(name)}(?!\w)", expr, re.IGNORECASE)
        for name in columns
    )
