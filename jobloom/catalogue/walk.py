"""Level-by-level traversal of graphs of arbitrary size and depth."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from jobloom.storage import read_folders, scratch_folder

# Compact the stored passes at this many directories to keep file listing bounded in deep traversals.
MAX_FOLDERS = 24


class LevelTraversal:
    """Iterative traversal where level 1 is ``start`` and ``step_fn`` maps each level to the next, with the same columns.

    Each pass is materialized in the shared directory, so query plans stay short and losing an executor only recomputes
    part of one pass. With ``once_only``, a row is kept only at the first level that reaches it.
    """

    def __init__(
        self,
        start: DataFrame,
        step_fn: Callable[[DataFrame], DataFrame],
        once_only: bool = False,
    ):
        self.sizes: list[int] = []
        self._spark = start.sparkSession
        self._schema = start.withColumn("level", F.lit(0)).schema
        self._next_rows = start
        self._step = step_fn
        self._once_only = once_only
        self._root = scratch_folder(self._spark, "walk")
        self._folders: list[str] = []

    def advance(self, num_levels: int = 1) -> None:
        """Materialize the next ``num_levels`` levels in one pass and append their row counts to ``sizes``."""
        levels = range(len(self.sizes) + 1, len(self.sizes) + 1 + num_levels)
        level_dfs = [self._next_rows]
        while len(level_dfs) < num_levels:
            level_dfs.append(self._step(level_dfs[-1]))
        pass_df = reduce(
            DataFrame.union,
            [df.withColumn("level", F.lit(n)) for n, df in zip(levels, level_dfs)],
        )
        if self._once_only:
            grouped_visits = pass_df.union(self.rows()).groupBy(
                *self._next_rows.columns
            )
            pass_df = grouped_visits.agg(F.min("level").alias("level")).where(
                F.col("level") >= levels[0]
            )
        materialized_df = self._store(pass_df, levels)
        self._next_rows = self._step(
            materialized_df.where(F.col("level") == levels[-1]).drop("level")
        )

    def rows(self) -> DataFrame:
        """Return all rows visited so far, each with its ``level``."""
        return read_folders(self._spark, self._folders, self._schema)

    def _store(self, df: DataFrame, levels: range) -> DataFrame:
        """Write one pass to Parquet and read it back, collecting per-level row counts during the write."""
        if len(self._folders) >= MAX_FOLDERS:
            compacted_dir = f"{self._root}/before-{levels[0]}"
            self.rows().write.parquet(compacted_dir)
            self._folders = [compacted_dir]
        pass_dir = f"{self._root}/from-{levels[0]}"
        observation = Observation()
        row_counts = F.array(*[F.count_if(F.col("level") == level) for level in levels])
        df.observe(observation, row_counts.alias("sizes")).write.parquet(pass_dir)
        self._folders.append(pass_dir)
        self.sizes += observation.get["sizes"]
        return read_folders(self._spark, [pass_dir], self._schema)
