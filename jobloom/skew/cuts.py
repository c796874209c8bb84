"""Range-partition the hot keys of a window into slices by sort order.

Sampling yields boundaries (*cuts*): points about one slice apart in each hot key's sort order. A key's slices are
numbered from 0 in that order. Even slices hold the rows between two boundaries and odd slices hold the rows that tie
with a boundary, so tied rows are never in different slices::

    rows    1  2  3 | 4  4 | 5  6  7 | 8  8  8  8  8  8 | 9
    cuts              4                8
    slice      0       1        2             3           4

A slice with very many ties, such as a record redelivered a billion times, is split into salt buckets (*lanes*).
"""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom import settings
from jobloom.names import (
    numbered_names,
    null_safe_equal,
    unique_column_name,
    with_column_once,
)
from jobloom.ordering import SortKey, ordered_window, sorts_after
from jobloom.storage import checkpoint_and_measure


class SliceBoundaries:
    """The slice boundaries of all hot keys, limited to about ``settings.max_slices`` regardless of input size.

    ``group``, ``slice`` and ``lane`` name the helper columns that ``assign`` adds. The group is a hot key's index, or
    null for other keys. The lane is a salt that starts at 1 in a salted slice and is 0 elsewhere.
    """

    def __init__(self, table: DataFrame, prefix: str, longest: int, has_lanes: bool):
        """``table`` has a single row listing the ``hot_keys``, each with at most ``longest`` boundaries in ``cuts``."""
        self._table = table
        self._longest = longest
        self.stem = prefix
        self.has_lanes = has_lanes
        self.group = f"{prefix}_group"
        self.slice = f"{prefix}_slice"
        self.lane = f"{prefix}_lane"

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: list[Column],
        order: list[SortKey],
        first_only: bool = False,
    ) -> SliceBoundaries | None:
        """Find all boundaries, or each key's first, in one scan of the key and order columns; None if no key is hot."""
        spark = df.sparkSession
        samples_per_slice, _ = settings.slice_sampling(spark)
        key_names = numbered_names("key", keys)
        value_names = numbered_names("value", order)
        sample = _bounded_sample(
            df.select(*keys, *[key.value for key in order]).toDF(
                *key_names, *value_names
            )
        )
        if sample.size < samples_per_slice:
            return None

        min_hot_key_samples = (
            settings.window_key_rows(spark, sample.size / sample.fraction)
            * sample.fraction
        )
        window = ordered_window(
            key_names,
            [replace(key, column=name) for key, name in zip(order, value_names)],
        )
        boundaries = F.sort_array(
            F.collect_list(F.struct("place", "lanes", *value_names))
        )
        # A boundary value selected n times covers n slices' worth of rows, so it gets n salt buckets.
        table, metrics = checkpoint_and_measure(
            sample.rows.withColumn("place", F.row_number().over(window))
            .where(F.col("place") % samples_per_slice == 0)
            .groupBy(*key_names, *value_names)
            .agg(F.min("place").alias("place"), F.count("*").cast("int").alias("lanes"))
            .groupBy(*key_names)
            .agg(
                (F.slice(boundaries, 1, 1) if first_only else boundaries).alias("cuts"),
                F.sum("lanes").alias("slices"),
            )
            .where(F.col("slices") * samples_per_slice >= min_hot_key_samples)
            .agg(F.collect_list(F.struct(*key_names, "cuts")).alias("hot_keys")),
            longest=F.max(F.array_max(F.transform("hot_keys.cuts", F.array_size))),
            lanes=F.max(F.array_max(F.flatten("hot_keys.cuts")["lanes"])),
        )
        if not metrics["longest"]:
            return None
        return cls(
            table,
            unique_column_name("cut", df),
            metrics["longest"],
            has_lanes=metrics["lanes"] > 1,
        )

    def assign(
        self, df: DataFrame, keys: list[Column], order: list[SortKey]
    ) -> DataFrame:
        """Add the group, slice and lane columns without a shuffle."""
        index_col, boundary_col, slice_info_col = (
            f"{self.stem}_{name}" for name in ("passed", "next", "found")
        )
        # A scalar subquery makes the boundaries one constant per task; a join would copy them into every row.
        key_boundaries = F.get(
            self._table.select("hot_keys.cuts").scalar(), F.col(self.group)
        )
        boundary_values = [
            F.col(boundary_col)[name] for name in numbered_names("value", order)
        ]
        is_after_boundary = F.isnotnull(boundary_col) & sorts_after(
            order, boundary_values
        )
        is_on_boundary = F.isnotnull(boundary_col) & null_safe_equal(
            [key.value for key in order], boundary_values
        )

        # Binary search for the number of boundaries before the row, unrolled so that it stays in generated code.
        result_df = self._with_group(df, keys).withColumn(index_col, F.lit(0))
        for step in (2**power for power in reversed(range(self._longest.bit_length()))):
            result_df = result_df.withColumn(
                boundary_col, F.get(key_boundaries, F.col(index_col) + (step - 1))
            )
            result_df = result_df.withColumn(
                index_col,
                F.col(index_col) + F.when(is_after_boundary, step).otherwise(0),
            )
        result_df = result_df.withColumn(
            boundary_col, F.get(key_boundaries, F.col(index_col))
        )

        slice_info = F.struct(
            (2 * F.col(index_col) + is_on_boundary.cast("int")).alias("slice"),
            F.when(is_on_boundary, F.col(boundary_col)["lanes"]).alias("lanes"),
        )
        num_salts = F.col(slice_info_col)["lanes"]
        # Salt by partition ID because, unlike a random number, it is stable across task retries.
        salt = (
            F.when(num_salts > 1, 1 + F.spark_partition_id() % num_salts).otherwise(0)
            if self.has_lanes
            else F.lit(0)
        )
        return (
            with_column_once(result_df, slice_info_col, slice_info)
            .withColumns({self.slice: F.col(slice_info_col)["slice"], self.lane: salt})
            .drop(index_col, boundary_col, slice_info_col)
        )

    def _with_group(self, df: DataFrame, keys: list[Column]) -> DataFrame:
        key_names = numbered_names(f"{self.stem}_key", keys)
        hot_keys_df = (
            self._table.select(F.posexplode("hot_keys").alias("number", "hot"))
            .select("number", *numbered_names("hot.key", keys))
            .toDF(self.group, *key_names)
        )
        return df.join(
            F.broadcast(hot_keys_df), null_safe_equal(keys, key_names), "left"
        ).drop(*key_names)


class _Sample(NamedTuple):
    """A sample of approximately ``size`` rows, representing ``fraction`` of the input."""

    rows: DataFrame
    size: int
    fraction: float


def _bounded_sample(df: DataFrame) -> _Sample:
    """Sample ``df``, downsampling very large inputs so that slices grow in size rather than in number."""
    samples_per_slice, fraction = settings.slice_sampling(df.sparkSession)
    max_samples = samples_per_slice * settings.max_slices(df.sparkSession)
    sample_df, metrics = checkpoint_and_measure(
        df.sample(fraction, seed=1).hint("rebalance"), size=F.count("*")
    )
    if metrics["size"] <= max_samples:
        return _Sample(sample_df, metrics["size"], fraction)
    downsample_fraction = max_samples / metrics["size"]
    return _Sample(
        sample_df.sample(downsample_fraction, seed=2),
        max_samples,
        fraction * downsample_fraction,
    )
