"""Deduplication that keeps the latest or top-ranked rows per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.names import ColumnOrName, as_list, quoted, unique_column_name
from jobloom.ordering import Order, SortKey, ordered_window, parse_sort_keys
from jobloom.skew import figures
from jobloom.skew.ordered_groups import OrderedGroups

RANKINGS = ("row_number", "rank", "dense_rank", "cume_dist", "percent_rank")

# Columns added in debug mode, and the two values of the keep flag.
RANK_COLUMN = "_rn"
KEEP_FLAG_COLUMN = "keep_record"
KEEP = "keep"
DROP = "drop"

_RANKING_NAMES = {getattr(F, name): name for name in RANKINGS}
_DESCENDING_AND_NULLS_FIRST = {
    F.asc: (False, True),
    F.asc_nulls_first: (False, True),
    F.asc_nulls_last: (False, False),
    F.desc: (True, False),
    F.desc_nulls_first: (True, True),
    F.desc_nulls_last: (True, False),
}

Columns = ColumnOrName | Sequence[ColumnOrName] | None


def dedupe(
    df: DataFrame,
    partition_col: Columns = None,
    order_col: Columns = None,
    order_func: Callable[[ColumnOrName], Column] = F.desc,
    window_func: Callable[[], Column] = F.row_number,
    debug: bool = False,
) -> DataFrame:
    """Keep the rows where ``window_func`` is 1 within their group; by default, the single latest row per key.

    Wraps ``deduplicate_by_rank``, taking the sort order and ranking as PySpark functions. Anything other than Spark's
    six sort orders and five ranking functions falls back to a plain window, since hot keys cannot be split safely.
    """
    keys = _keys_or_first_column(df, partition_col)
    order_columns = _normalize_columns(order_col) or keys
    if order_func in _DESCENDING_AND_NULLS_FIRST and window_func in _RANKING_NAMES:
        order = [
            SortKey(column, *_DESCENDING_AND_NULLS_FIRST[order_func])
            for column in order_columns
        ]
        return deduplicate_by_rank(df, keys, order, _RANKING_NAMES[window_func], debug)

    rank_expr = window_func().over(
        Window.partitionBy(*keys).orderBy(*map(order_func, order_columns))
    )
    return (
        _with_keep_flag(df, rank_expr)
        if debug
        else _filter_by_window(df, rank_expr == 1)
    )


def deduplicate_by_rank(
    df: DataFrame,
    keys: Columns = None,
    order: Order = (),
    ranking: str = "row_number",
    debug: bool = False,
    number_type: str = "int",
) -> DataFrame:
    """Keep the rows whose ``ranking`` is 1 within each group of ``keys``. Null keys are grouped like any other value.

    ``row_number`` keeps one first row, ``rank`` and ``dense_rank`` keep all rows tied for first, ``cume_dist`` keeps
    all rows tied for last, and ``percent_rank`` keeps the last row if it is untied and its group has multiple rows.
    ``keys`` defaults to the first column and ``order`` to the keys. With ``debug``, all rows are returned, with the
    rank in ``_rn`` and ``keep`` or ``drop`` in ``keep_record``. Integer ranks are cast to ``number_type``, which must
    be ``bigint`` if a key can have more than two billion rows.
    """
    if ranking not in RANKINGS:
        raise ValueError(
            f"unknown ranking {ranking!r}; use one of {', '.join(RANKINGS)}"
        )
    keys = _keys_or_first_column(df, keys)
    order = parse_sort_keys(order) or [SortKey(key) for key in keys]
    if debug:
        return _with_rankings(df, keys, order, ranking, number_type)
    if ranking == "row_number":
        return keep_top_n(df, keys, order)
    if ranking in ("rank", "dense_rank"):
        return keep_top_with_ties(df, keys, order)
    reversed_order = [key.reversed() for key in order]
    if ranking == "cume_dist":
        return keep_top_with_ties(df, keys, reversed_order)
    last_two = keep_top_n(df, keys, reversed_order, count=2)
    return _filter_by_window(
        last_two, F.percent_rank().over(ordered_window(keys, order)) == 1
    )


def keep_top_n(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Order, count: int = 1
) -> DataFrame:
    """Return the top ``count`` rows per key, breaking ties arbitrarily."""
    rank_col = unique_column_name("place", df)
    return rank_top_n(df, keys, order, count, rank_col).drop(rank_col)


def keep_top_with_ties(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Order
) -> DataFrame:
    """Return all rows tied for first per key, with no limit on the number of ties."""
    is_first_col = unique_column_name("first", df)
    candidates = OrderedGroups.heads_of(df, keys, order).with_figures(
        {is_first_col: figures.is_first()}
    )
    return candidates.where(F.col(is_first_col)).to_frame().drop(is_first_col)


def rank_top_n(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Order, count: int, rank_col: str
) -> DataFrame:
    """Return the top ``count`` rows per key, with their 1-based row number in ``rank_col``.

    Spark plans this pattern with a partial ``WindowGroupLimit`` before the shuffle, so each task emits at most
    ``count`` rows per key, even for hot keys.
    """
    return df.withColumn(
        rank_col, F.row_number().over(ordered_window(keys, order))
    ).where(F.col(rank_col) <= count)


def _with_rankings(
    df: DataFrame,
    keys: list[ColumnOrName],
    order: list[SortKey],
    ranking: str,
    number_type: str,
) -> DataFrame:
    """Add the debug columns. Rows cannot be filtered before the shuffle here, so hot keys are ranked in slices."""
    rank_col = unique_column_name("place", df)
    size_col = unique_column_name("size", df)
    one = F.lit(1)
    if ranking == "cume_dist":
        window_columns = {
            rank_col: figures.running_sum(one),
            size_col: figures.group_sum(one),
        }
        rank_expr = F.col(rank_col) / F.col(size_col)
    elif ranking == "percent_rank":
        window_columns = {rank_col: figures.rank(), size_col: figures.group_sum(one)}
        rank_expr = (F.col(rank_col) - 1) / F.greatest(F.col(size_col) - 1, one)
    else:
        ranking_functions = {
            "row_number": figures.row_number(),
            "rank": figures.rank(),
            "dense_rank": figures.dense_rank([key.value for key in order]),
        }
        window_columns = {rank_col: ranking_functions[ranking]}
        rank_expr = F.col(rank_col).cast(number_type)
    ranked = OrderedGroups.of(df, keys, order).with_figures(window_columns).to_frame()
    return _with_keep_flag(ranked, rank_expr).drop(*window_columns)


def _with_keep_flag(df: DataFrame, rank_expr: Column) -> DataFrame:
    return df.withColumns(
        {
            RANK_COLUMN: rank_expr,
            KEEP_FLAG_COLUMN: F.when(rank_expr == 1, KEEP).otherwise(DROP),
        }
    )


def _filter_by_window(df: DataFrame, condition: Column) -> DataFrame:
    condition_col = unique_column_name("kept", df)
    return (
        df.withColumn(condition_col, condition)
        .where(F.col(condition_col))
        .drop(condition_col)
    )


def _keys_or_first_column(df: DataFrame, keys: Columns) -> list[ColumnOrName]:
    if not df.columns:
        raise IndexError("a frame without columns has nothing to deduplicate by")
    return _normalize_columns(keys) or [quoted(df.columns[0])]


def _normalize_columns(columns: Columns) -> list[ColumnOrName]:
    return [
        column for column in as_list(columns) if isinstance(column, Column) or column
    ]
