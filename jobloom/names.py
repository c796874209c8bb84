"""Helpers for columns and their names."""

import operator
from collections import Counter
from collections.abc import Callable, Iterable, Sequence, Sized
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a name to a Column using Spark's resolution rules, so ``a.b`` is a struct field or a qualified column."""
    return F.col(column) if isinstance(column, str) else column


def as_list(value) -> list:
    """Normalize ``None``, a single item, a list or a tuple to a list."""
    if value is None:
        return []
    return list(value) if isinstance(value, (list, tuple)) else [value]


def quoted(name: str) -> str:
    """Quote an identifier with backticks, as SQL and ``col`` require for names containing dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def exact_column(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not a prefix of any column in ``dfs``, so adding a suffix is also safe."""
    existing_columns = [column.lower() for df in dfs for column in df.columns]
    name = f"_{base_name}"
    while any(column.startswith(name) for column in existing_columns):
        name = f"_{name}"
    return name


def numbered_names(prefix: str, items: Sized) -> list[str]:
    """Generate one name per item: ``<prefix>0``, ``<prefix>1`` and so on."""
    return [f"{prefix}{index}" for index in range(len(items))]


def fold_case(spark: SparkSession, names: Iterable[str]) -> list[str]:
    """Lowercase the names unless ``spark.sql.caseSensitive`` is enabled."""
    case_sensitive = spark.conf.get("spark.sql.caseSensitive").lower() == "true"
    return [name if case_sensitive else name.lower() for name in names]


def find_duplicate_names(spark: SparkSession, names: Sequence[str]) -> list[str]:
    """Return the duplicate names, respecting the session's case sensitivity."""
    return [
        name for name, count in Counter(fold_case(spark, names)).items() if count > 1
    ]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning a true literal if there are none."""
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else F.lit(True)


def null_safe_equal(
    left: Iterable[ColumnOrName], right: Iterable[ColumnOrName]
) -> Column:
    """Build a condition that checks the columns pairwise for null-safe equality."""
    return all_of(
        as_column(a).eqNullSafe(as_column(b)) for a, b in zip(left, right, strict=True)
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once per row however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Catalyst's predicate pushdown inlines a projected expression into the filter once per reference. It does not push
    such a filter through a generator, and exploding a single-element array leaves the rows unchanged.
    """
    return df.withColumn(name, F.explode(F.array(value)))
