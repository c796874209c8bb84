"""Cumulative and rolling metrics per key, ordered by time."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from jobloom.names import ColumnOrName, as_column, unique_column_name
from jobloom.skew import figures
from jobloom.skew.figures import SlicedWindowFunction
from jobloom.skew.ordered_groups import OrderedGroups


@dataclass(frozen=True)
class Count:
    """Running record count, optionally limited to records less than ``within`` older than the current one.

    ``within`` is in days for a date column and in seconds for a timestamp column.
    """

    within: int | None = None

    def __post_init__(self):
        if self.within is not None and self.within <= 0:
            raise ValueError("a trailing count needs a positive span")


@dataclass(frozen=True)
class Sum:
    """Running sum of ``column``."""

    column: str


@dataclass(frozen=True)
class Max:
    """Running maximum of ``column``."""

    column: str


@dataclass(frozen=True)
class Min:
    """Running minimum of ``column``."""

    column: str


@dataclass(frozen=True)
class PreviousTime:
    """The latest time strictly before the current record's time."""


RunningMetric = Count | Sum | Max | Min | PreviousTime


def with_running_metrics(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    time: ColumnOrName,
    metrics: Mapping[str, RunningMetric],
) -> DataFrame:
    """Add a column for each of ``metrics``, computed over records with the same key up to the current ``time``.

    Records with equal times get the same values. Records with a null time cannot be ordered and are dropped. A rolling
    count is the running sum of +1 when a record arrives and -1 when it expires. This takes linear time, whereas Spark's
    sliding frame recounts for every row, and only a sum has to be carried between adjacent slices.
    """
    time = as_column(time)
    durations = sorted(
        {
            metric.within
            for metric in metrics.values()
            if isinstance(metric, Count) and metric.within
        }
    )
    offset_col = unique_column_name("age", df)
    event_time_col = unique_column_name("moment", df)
    (time_field,) = df.select(time).schema
    events_df = (
        df.where(time.isNotNull())
        .withColumn(offset_col, F.explode(F.lit([0, *durations])))
        .withColumn(
            event_time_col, _add_interval(time, time_field.dataType, F.col(offset_col))
        )
        .where(F.col(event_time_col).isNotNull())
    )
    groups = OrderedGroups.of(events_df, keys, event_time_col)
    with_metrics = groups.with_figures(
        {
            name: _to_window_function(metric, time, F.col(offset_col))
            for name, metric in metrics.items()
        }
    )
    return (
        with_metrics.where(F.col(offset_col) == 0)
        .to_frame()
        .drop(offset_col, event_time_col)
    )


def _add_interval(time: Column, time_type: DataType, offset: Column) -> Column:
    """Add ``offset`` to ``time``, returning null on overflow. Seconds are unaffected by session time zone DST."""
    match time_type:
        case TimestampType():
            return F.timestamp_micros(
                F.try_add(F.unix_micros(time), offset.cast("long") * 1_000_000)
            )
        case TimestampNTZType():
            return F.try_add(time, F.expr("INTERVAL '1' SECOND") * offset)
    return F.try_add(time, offset)


def _to_window_function(
    metric: RunningMetric, time: Column, offset: Column
) -> SlicedWindowFunction:
    is_arrival = offset == 0
    match metric:
        case Count(None):
            return figures.running_sum(is_arrival.cast("int"))
        case Count(duration):
            return figures.running_sum(
                F.when(is_arrival, 1).when(offset == duration, -1).otherwise(0)
            )
        case Sum(column):
            return figures.running_sum(F.when(is_arrival, F.col(column)))
        case Max(column) | Min(column):
            return figures.running_extreme(column, greatest=isinstance(metric, Max))
        case PreviousTime():
            return figures.greatest_below(F.when(is_arrival, time))
    raise TypeError(f"{metric!r} is not a running figure")
