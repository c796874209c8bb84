"""Dimension tables with surrogate keys, and surrogate key lookups for fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.names import exact_column, quoted
from jobloom.operators.joins import join_using
from jobloom.skew import figures
from jobloom.skew.ordered_groups import OrderedGroups
from jobloom.storage import SUCCESS, Location, materialize

UNKNOWN_KEY = 0


class Dimension:
    """A persisted dimension table mapping each ``natural`` key to a permanent, sequential ``surrogate`` key from 1.

    Each load is written to its own folder and is visible only once complete, so interrupted loads can be retried. The
    first load also writes the unknown member row (``UNKNOWN_KEY``), which unmatched facts reference.
    """

    def __init__(self, spark: SparkSession, folder: str, natural: str, surrogate: str):
        self._spark = spark
        self._folder = Location(spark, folder)
        self._natural = natural
        self._surrogate = surrogate

    def read(self) -> DataFrame:
        """Read each member's surrogate key, natural key and the ``load_no`` that added it."""
        return self._spark.read.parquet(*self._complete_loads())

    def load(self, batch: DataFrame, load_no: int) -> None:
        """Assign surrogate keys to new, non-null natural keys in ascending order, continuing from the stored maximum."""
        load_path = str(self._folder / f"load-{load_no}")
        completed_loads = self._complete_loads()
        if load_path in completed_loads:
            return
        natural_key = exact_column(self._natural)
        new_members = (
            batch.select(natural_key).where(natural_key.isNotNull()).distinct()
        )
        max_key = UNKNOWN_KEY
        if completed_loads:
            existing_members = self.read()
            new_members = new_members.join(existing_members, self._natural, "anti")
            (max_key,) = existing_members.agg(
                F.max(exact_column(self._surrogate))
            ).first()
        ordered = OrderedGroups.of(
            materialize(new_members, "members"), [], quoted(self._natural)
        )
        numbered = ordered.with_figures(
            {self._surrogate: figures.row_number()}
        ).to_frame()
        surrogate_key = (exact_column(self._surrogate) + max_key).alias(self._surrogate)
        members = numbered.select(
            surrogate_key, natural_key, F.lit(load_no).alias("load_no")
        )
        if not completed_loads:
            unknown_member = self._spark.range(
                UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1
            ).toDF(self._surrogate)
            members = members.unionByName(unknown_member, allowMissingColumns=True)
        members.write.parquet(load_path, "overwrite")

    def keyed(self, facts: DataFrame) -> DataFrame:
        """Replace the natural key in ``facts`` with the surrogate key, placed as the first column."""
        joined = join_using(facts, self.read().drop("load_no"), [self._natural], "left")
        surrogate_key = F.coalesce(
            exact_column(self._surrogate), F.lit(UNKNOWN_KEY)
        ).alias(self._surrogate)
        return joined.select(
            surrogate_key, *map(exact_column, facts.drop(self._natural).columns)
        )

    def _complete_loads(self) -> list[str]:
        return [
            str(load) for load in self._folder.children() if (load / SUCCESS).exists()
        ]
