"""Shard rows along a Hilbert curve over several metadata columns, so that a filter on any of them skips most files.

Each column is quantised by rank using its exact distribution. This gives frequent values a larger share of the grid,
preserves order, and works for strings as well as numbers. Rows are sorted by the Hilbert index of their grid cell and
then split into contiguous ranges.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.frames import with_prefix_sums
from jobloom.names import exact_column, numbered_names, unique_column_name
from jobloom.storage import materialize

GRID_BITS = 8
FILE_ROWS = 100_000


def hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    weight: str | None = None,
    tiebreakers: Sequence[str] = ("doc_id",),
    bits: int = GRID_BITS,
) -> DataFrame:
    """Add or replace the columns ``curve_index``, ``shard`` and ``slot`` (the row's consecutive index in its shard).

    Shard row counts differ by at most one. With a ``weight`` column, each shard's total weight is instead within one
    row's weight of the mean; null and negative weights count as 0. Nulls sort first in every dimension. Rows in the
    same cell are ordered by ``tiebreakers`` and may span several shards, so hot keys and duplicates do not cause skew.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "there must be a shard, and the dimensions together must take between 1 and 63 bits"
        )
    input_df = materialize(df, "unsharded")
    cells = [
        _cell_index(exact_column(name), cuts)
        for name, cuts in zip(dimensions, _cut_points(input_df, dimensions, bits))
    ]
    indexed_df = input_df.withColumn("curve_index", _hilbert_index_column(cells, bits))

    rank_col = unique_column_name("rank", indexed_df)
    prefix_col = unique_column_name("before", indexed_df)
    size = (
        F.greatest(exact_column(weight).cast("long"), F.lit(0)) if weight else F.lit(1)
    )
    ranked_df, totals = with_prefix_sums(
        indexed_df,
        ["curve_index", *tiebreakers],
        {rank_col: F.lit(1), prefix_col: size},
    )
    # Assign each row to the shard that contains the midpoint of its cumulative weight range.
    midpoint_x2 = (2 * F.col(prefix_col) + size).cast("decimal(38,0)")
    shard = F.least(
        F.call_function(
            "div", midpoint_x2 * num_shards, F.lit(max(2 * totals[prefix_col], 1))
        ),
        F.lit(num_shards - 1),
    )
    sharded_df = ranked_df.withColumn("shard", shard.cast("int")).drop("slot")
    offsets_df = sharded_df.groupBy("shard").agg(F.min(rank_col).alias("slot"))
    result_df = sharded_df.join(F.broadcast(offsets_df), "shard").withColumn(
        "slot", F.col(rank_col) - F.col("slot")
    )
    added_cols = ["curve_index", "shard", "slot"]
    return result_df.select(
        *map(exact_column, df.drop(*added_cols).columns), *added_cols
    )


def write_shards(sharded_df: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write a new Parquet dataset partitioned by shard. Readers can skip files using their column statistics.

    Each file holds at most ``file_rows`` consecutive slots, so a large shard is written by many tasks.
    """
    sorted_df = sharded_df.repartition(
        "shard", F.floor(F.col("slot") / file_rows)
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", file_rows).partitionBy("shard").parquet(
        path
    )


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard statistics for file pruning: the ``rows`` count and each dimension's ``min`` and ``max``."""
    ranges = [
        F.struct(
            F.min(exact_column(name)).alias("min"),
            F.max(exact_column(name)).alias("max"),
        ).alias(name)
        for name in dimensions
    ]
    return sharded_df.groupBy("shard").agg(F.count("*").alias("rows"), *ranges)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of ``cells``, which has one row per dimension (Skilling, 2004)."""
    axes = cells.astype(np.int64)
    levels = [1 << level for level in range(bits - 1, 0, -1)]
    for level in levels:
        for axis in axes:
            is_set = (axis & level) != 0
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(is_set, level - 1, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    last_axis = axes[-1].copy()
    for level in levels:
        axes ^= np.where(last_axis & level, level - 1, 0)
    index = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            index = (index << 1) | ((axis >> bit) & 1)
    return index


def _hilbert_index_column(cells: list[Column], bits: int) -> Column:
    def curve_index(*columns: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.stack([column.to_numpy() for column in columns]), bits)
        )

    return F.arrow_udf(curve_index, "long")(*cells)


def _cut_points(
    df: DataFrame, dimensions: Sequence[str], bits: int
) -> list[list[tuple[int, object]]]:
    """Return (cell, minimum value) for each dimension's non-empty cells. Values are bucketed by their midrank."""
    names = numbered_names("value", dimensions)
    values_df = df.select(*map(exact_column, dimensions)).toDF(*names)
    dimension_index = sum(
        index * (1 - F.grouping(name)) for index, name in enumerate(names)
    )
    counts_df = values_df.groupingSets([[name] for name in names], *names).agg(
        dimension_index.alias("dimension"), F.count("*").alias("rows")
    )
    ranked_df, totals = with_prefix_sums(
        counts_df, ["dimension", *names], {"before": F.col("rows")}
    )
    num_rows = max(totals["before"] // len(names), 1)
    midrank = (
        F.col("before") - F.col("dimension").cast("long") * num_rows + F.col("rows") / 2
    )
    cells = ranked_df.groupBy(
        "dimension", F.floor(midrank / num_rows * (1 << bits)).alias("cell")
    )
    lower_bounds = sorted(
        cells.agg(*[F.min(name).alias(name) for name in names]).collect(),
        key=lambda row: row.cell,
    )
    return [
        [(row.cell, row[name]) for row in lower_bounds if row[name] is not None]
        for name in names
    ]


def _cell_index(value: Column, cut_points: list[tuple[int, object]]) -> Column:
    """Find a value's cell by binary search in nested ``when`` clauses. Nulls fail every comparison and map to cell 0."""

    def search(default: int, cuts: list[tuple[int, object]]) -> Column:
        if not cuts:
            return F.lit(default)
        mid = len(cuts) // 2
        cell, lower_bound = cuts[mid]
        return F.when(
            value >= F.lit(lower_bound), search(cell, cuts[mid + 1 :])
        ).otherwise(search(default, cuts[:mid]))

    return search(0, cut_points)
