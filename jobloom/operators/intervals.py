"""Range joins that match rows to the intervals containing their value, e.g. amounts to price bands or times to periods.

A range join has no equality key, so Spark compares every row with every interval. That is the best plan for a small
number of intervals. Larger sets use equi-joins on bins with power-of-two sizes: each interval is assigned to one or two
bins of the smallest size that fits it, and each value probes its bin at every size in use.
"""

import math
import sys
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from jobloom.names import unique_column_name
from jobloom.operators.joins import (
    KEEP_UNMATCHED_RIGHT,
    join,
    normalize_join_type,
    join_using,
)
from jobloom.storage import materialize

SMALL_INTERVAL_COUNT = 256

_LEAST, _GREATEST = -(2**63), 2**63 - 1
# Two bins of size 2^63 cover the full 64-bit range.
_MAX_BITS = 63
_STEPS_PER_INTERVAL = 64


@dataclass(frozen=True)
class _Axis:
    """An order-preserving mapping (``position``) from values to 64-bit integers."""

    position: Callable[[Column], Column]

    def ends(self, low: Column, high: Column) -> tuple[Column, Column]:
        return F.coalesce(self.position(low), F.lit(_LEAST)), F.coalesce(
            self.position(high), F.lit(_GREATEST)
        )

    def bits(self, low: Column, high: Column) -> Column:
        """Return the bit length of the interval's width. The interval spans at most two bins of size 2^bits."""
        start, end = self.ends(low, high)
        return F.least(F.length(F.bin(F.try_subtract(end, start))), F.lit(_MAX_BITS))


_AXES = {
    IntegralType: _Axis(lambda col: col.cast("long")),
    DateType: _Axis(lambda col: F.unix_date(col).cast("long")),
    TimestampType: _Axis(F.unix_micros),
    TimestampNTZType: _Axis(
        lambda col: F.timestamp_diff(
            "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01'"), col
        )
    ),
}


def join_intervals(
    rows: DataFrame,
    intervals: DataFrame,
    how: str = "inner",
    *,
    value: str,
    low: str,
    high: str,
    closed: bool = False,
) -> DataFrame:
    """Join on ``low <= value < high``, or on ``low <= value <= high`` if ``closed`` is set.

    A null bound means unbounded, and a null value matches no interval. Intervals may overlap, be empty or leave gaps.
    Binning requires the three columns to be all numeric, all dates or all the same timestamp type; other types fall
    back to a regular join.
    """
    values_df = rows.select(F.col(value).alias("value"))
    bounds_df = intervals.select(F.col(low).alias("low"), F.col(high).alias("high"))
    if (
        rows.isStreaming
        or bounds_df.count() <= SMALL_INTERVAL_COUNT
        or (axis := _common_axis(values_df, bounds_df)) is None
    ):
        return join(
            rows,
            intervals,
            how,
            condition=_in_interval(F.col(value), F.col(low), F.col(high), closed),
        )

    prefix = unique_column_name("interval", rows, intervals)
    value_col = f"{prefix}_value"
    bounds_col = f"{prefix}_bounds"
    pairs_df = materialize(
        _matching_pairs(values_df.distinct(), bounds_df.distinct(), axis, closed),
        "intervals",
    )
    matches_df = join_using(
        intervals.withColumn(
            bounds_col, F.struct(F.col(low).alias("low"), F.col(high).alias("high"))
        ),
        pairs_df.select(
            F.col("value").alias(value_col), F.struct("low", "high").alias(bounds_col)
        ),
        [bounds_col],
        "left" if normalize_join_type(how) in KEEP_UNMATCHED_RIGHT else "inner",
    )
    return join(rows, matches_df.drop(bounds_col), how, keys=[(value, value_col)]).drop(
        value_col
    )


def _common_axis(values_df: DataFrame, bounds_df: DataFrame) -> _Axis | None:
    dtypes = [field.dataType for field in [*values_df.schema, *bounds_df.schema]]
    for type_class, axis in _AXES.items():
        if all(isinstance(dtype, type_class) for dtype in dtypes):
            return axis
    return (
        _scaled_axis(bounds_df)
        if all(isinstance(dtype, NumericType) for dtype in dtypes)
        else None
    )


def _scaled_axis(bounds_df: DataFrame) -> _Axis:
    """Quantize fractional values in steps well below the median interval width, clamping extreme values and NaN."""
    width = F.col("high").cast("double") - F.col("low").cast("double")
    (median_width,) = bounds_df.agg(
        F.approx_percentile(F.when((width > 0) & (width < math.inf), width), 0.5)
    ).first()
    step = max((median_width or 1) / _STEPS_PER_INTERVAL, sys.float_info.min)
    limits = F.lit(-(2.0**62)), F.lit(2.0**62)
    return _Axis(
        lambda col: F.floor(
            F.least(F.greatest(col.cast("double") / step, limits[0]), limits[1])
        )
    )


def _matching_pairs(
    values_df: DataFrame, bounds_df: DataFrame, axis: _Axis, closed: bool
) -> DataFrame:
    """Pair each ``value`` with the ``low`` and ``high`` of every interval that contains it."""
    value, low, high = map(F.col, ("value", "low", "high"))

    def to_bin(position: Column) -> Column:
        return F.call_function("shiftright", position, F.col("bits"))

    sized_df = bounds_df.where(F.coalesce(low <= high, F.lit(True))).withColumn(
        "bits", axis.bits(low, high)
    )
    (distinct_bits,) = sized_df.agg(F.collect_set("bits")).first()
    covered_bins = F.array_distinct(F.array(*map(to_bin, axis.ends(low, high))))
    probe_df = values_df.withColumn(
        "bits", F.explode(F.lit(distinct_bits).cast("array<int>"))
    )
    candidates_df = join_using(
        probe_df.withColumn("bin", to_bin(axis.position(value))),
        sized_df.withColumn("bin", F.explode(covered_bins)),
        ["bits", "bin"],
    )
    return candidates_df.where(_in_interval(value, low, high, closed)).select(
        value, low, high
    )


def _in_interval(value: Column, low: Column, high: Column, closed: bool) -> Column:
    within_upper_bound = value <= high if closed else value < high
    return (
        value.isNotNull()
        & (low.isNull() | (low <= value))
        & (high.isNull() | within_upper_bound)
    )
