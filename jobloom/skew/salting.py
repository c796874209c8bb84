"""Salting for equi-joins with skewed keys.

Adaptive query execution only splits a skewed partition on the sides that the join type allows. It never does so in a
full join, or when the join shares its partitioning with an aggregate or another join. Salting covers all of these cases.

Sampling determines how many splits each side of a hot key needs. The key gets one salt value (a *lane*) per pair of
left and right splits, and the salt becomes an additional join key. Each row is assigned to one split on its own side
and replicated across that split's salt values, so every pair of rows is joined exactly once. All other rows get salt 0
and are not replicated. Only a bounded number of the hottest keys are salted; any other key accounts for a tiny share
of the rows and is joined normally.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from jobloom import settings
from jobloom.names import all_of, numbered_names, null_safe_equal, unique_column_name
from jobloom.sizing import is_small, repartition_if_dense
from jobloom.storage import checkpoint_and_measure

# A join condition, or the names of join columns present on both sides.
JoinOn = Column | list[str]

# A task emits joined pairs much faster than it reads rows, so a salt bucket may output this multiple of a slice's rows.
_PAIRS_PER_ROW = 64
# A key sampled only once or twice on a side may be just as rare in the full input.
_MIN_SIGNIFICANT_SAMPLES = 3


@dataclass(frozen=True, eq=False)
class JoinSide:
    """One side of a join. It is ``splittable`` if the other side's rows may be replicated."""

    rows: DataFrame
    keys: list[Column]
    splittable: bool

    @property
    def key_types(self) -> list[DataType]:
        """The data type of each join key."""
        return [field.dataType for field in self.rows.select(*self.keys).schema]


def coerce_join_keys(
    left: JoinSide, right: JoinSide
) -> tuple[JoinSide, JoinSide] | None:
    """Cast both sides' join keys to the types Spark compares them in, or return None if those types are uncertain.

    Hot keys are looked up by value, so keys that the join treats as equal, such as 7 and "007", must match here too.
    """
    left_keys = list(left.keys)
    right_keys = list(right.keys)
    for i, types in enumerate(zip(left.key_types, right.key_types)):
        if types[0] == types[1]:
            continue
        if not all(
            isinstance(key_type, IntegralType) or key_type == StringType()
            for key_type in types
        ):
            return None
        left_keys[i] = left_keys[i].cast("long")
        right_keys[i] = right_keys[i].cast("long")
    return replace(left, keys=left_keys), replace(right, keys=right_keys)


class Salt:
    """Up to ``settings.max_slices`` hot keys of a join, each with its split count for both sides.

    Joined rows keep the salt columns ``left_lane`` and ``right_lane``. Spark knows the result is partitioned by each
    side's join keys and salt, which lets ``join_again`` avoid a shuffle.
    """

    def __init__(
        self,
        hot_keys: DataFrame,
        prefix: str,
        split_sides: set[str],
        many_to_many: bool,
    ):
        self._hot_keys = hot_keys
        self._stem = prefix
        self._split_sides = split_sides
        self._many_to_many = many_to_many
        self.left_lane = f"{prefix}_left_lane"
        self.right_lane = f"{prefix}_right_lane"

    @classmethod
    def find(cls, left: JoinSide, right: JoinSide) -> Salt | None:
        """Detect hot keys by sampling the splittable sides' join keys in one Spark job. Return None if no key is hot.

        A key is hot if it has a very large row count on one side or in the join output.
        """
        spark = left.rows.sparkSession
        prefix = unique_column_name("salt", left.rows, right.rows)
        samples_per_split, fraction = settings.slice_sampling(spark)
        max_slices = settings.max_slices(spark)
        sides = {"left": left, "right": right}
        key_names = numbered_names(f"{prefix}_key", left.keys)
        splittable = {label: side for label, side in sides.items() if side.splittable}
        if all(is_small(side.rows) for side in splittable.values()):
            return None
        samples = [
            side.rows.select(*side.keys, F.lit(label))
            .toDF(*key_names, "side")
            .sample(fraction, seed=1)
            for label, side in splittable.items()
        ]

        counts = {label: F.count_if(F.col("side") == label) for label in sides}
        has_fanout = all_of(map(F.isnotnull, key_names)) & (
            F.least(*counts.values()) >= _MIN_SIGNIFICANT_SAMPLES
        )
        estimated_pairs = F.when(
            has_fanout, counts["left"] / fraction * counts["right"] / fraction
        ).otherwise(0)
        fanout_splits = F.ceil(
            F.sqrt(
                F.least(
                    estimated_pairs / (_PAIRS_PER_ROW * settings.slice_rows(spark)),
                    F.lit(max_slices),
                )
            )
        )

        def estimate_splits(label: str) -> Column:
            required_splits = F.greatest(
                F.floor(counts[label] / samples_per_split), fanout_splits, F.lit(1)
            )
            return (
                F.least(required_splits, F.lit(max_slices))
                .cast("int")
                .alias(f"{prefix}_{label}_parts")
            )

        num_salts = F.col(f"{prefix}_left_parts").cast("long") * F.col(
            f"{prefix}_right_parts"
        )
        key_stats = reduce(DataFrame.union, samples).groupBy(*key_names)
        key_stats = key_stats.agg(
            *map(estimate_splits, sides),
            (fanout_splits > 1).alias(f"{prefix}_many_to_many"),
        )
        hot_keys, metrics = checkpoint_and_measure(
            key_stats.where(num_salts > 1).orderBy(num_salts.desc()).limit(max_slices),
            many_to_many=F.max(f"{prefix}_many_to_many"),
            **{label: F.max(f"{prefix}_{label}_parts") for label in sides},
        )
        split_sides = {label for label in sides if (metrics[label] or 1) > 1}
        return (
            cls(hot_keys, prefix, split_sides, metrics["many_to_many"])
            if split_sides
            else None
        )

    def join(self, left: JoinSide, right: JoinSide, on: JoinOn, how: str) -> DataFrame:
        """Return the salted equivalent of ``left.rows.join(right.rows, on, how)``. ``on`` must imply equal keys."""
        left_df = self._into_lanes(left, "left", "right")
        right_df = self._into_lanes(right, "right", "left")
        joined_df = _join_within_lanes(
            left_df, self.left_lane, right_df, self.right_lane, on, how
        )
        left_replicated = f"{self._stem}_left_copied"
        right_replicated = f"{self._stem}_right_copied"
        if how in ("left", "right", "full"):
            # A row is only replicated if its key was sampled on the other side, so a replica with no match in its salt
            # bucket is not a true unmatched row. In an unmatched row, the missing side's flag is null.
            is_matched = F.isnotnull(left_replicated) & F.isnotnull(right_replicated)
            joined_df = joined_df.where(
                is_matched | ~F.coalesce(left_replicated, right_replicated)
            )
        return joined_df.drop(left_replicated, right_replicated)

    def has_keys_like(self, side: JoinSide) -> bool:
        """Return whether the join keys of ``side`` can be matched against the hot keys without casting."""
        return side.key_types == [
            field.dataType for field in self._hot_keys.schema[: len(side.keys)]
        ]

    def join_again(
        self, joined_df: DataFrame, salt_col: str, right: JoinSide, on: JoinOn, how: str
    ) -> DataFrame:
        """Join another input to the result of ``join``, on the keys of the side that ``salt_col`` belongs to.

        The input is replicated across all salt values of a hot key, so ``how`` must not preserve its unmatched rows.
        """
        num_salts = self._parts("left") * self._parts("right")
        right_salt_col = f"{self._stem}_further_lane"
        replicated_df = self._with_parts(right).withColumn(
            right_salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        replicated_df = replicated_df.drop(*self._hot_keys.columns)
        return _join_within_lanes(
            joined_df, salt_col, replicated_df, right_salt_col, on, how
        ).drop(right_salt_col)

    def _into_lanes(self, side: JoinSide, label: str, other_label: str) -> DataFrame:
        """Replicate each row across its salt values, adding the salt column and a flag marking replicated rows."""
        keys_not_null = all_of(key.isNotNull() for key in side.keys)
        num_replicas = F.when(keys_not_null, self._parts(other_label)).otherwise(1)
        replica_col = f"{self._stem}_copy"
        replica_id = (
            F.explode(F.sequence(F.lit(0), num_replicas - 1))
            if other_label in self._split_sides
            else F.lit(0)
        )
        # Derive the split from the partition ID. Unlike a random number, it is stable across task retries, and unlike
        # a row hash, it also distributes identical rows.
        split_id = (
            F.spark_partition_id() % self._parts(label)
            if label in self._split_sides
            else F.lit(0)
        )
        split_ids = {label: split_id, other_label: F.col(replica_col)}
        salt = split_ids["left"] * self._parts("right") + split_ids["right"]
        # A key that is hot only because of join fan-out may have all its rows in one partition.
        num_partitions = settings.shuffle_partitions(side.rows.sparkSession)
        df = (
            side.rows.repartition(num_partitions)
            if self._many_to_many
            else repartition_if_dense(side.rows)
        )
        return (
            self._with_parts(replace(side, rows=df))
            .withColumn(replica_col, replica_id)
            .withColumns(
                {
                    f"{self._stem}_{label}_lane": salt,
                    f"{self._stem}_{label}_copied": num_replicas > 1,
                }
            )
            .drop(replica_col, *self._hot_keys.columns)
        )

    def _with_parts(self, side: JoinSide) -> DataFrame:
        is_hot = null_safe_equal(
            side.keys, numbered_names(f"{self._stem}_key", side.keys)
        )
        return side.rows.join(F.broadcast(self._hot_keys), is_hot, "left")

    def _parts(self, label: str) -> Column:
        return F.coalesce(F.col(f"{self._stem}_{label}_parts").cast("long"), F.lit(1))


def _join_within_lanes(
    left: DataFrame,
    left_salt_col: str,
    right: DataFrame,
    right_salt_col: str,
    on: JoinOn,
    how: str,
) -> DataFrame:
    if isinstance(on, Column):
        return left.join(
            right, on & (F.col(left_salt_col) == F.col(right_salt_col)), how
        )
    return left.join(
        right.withColumnRenamed(right_salt_col, left_salt_col),
        [*on, left_salt_col],
        how,
    )
