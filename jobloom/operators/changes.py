"""Change detection between full snapshots and over time in an update log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom import settings
from jobloom.names import (
    ColumnOrName,
    as_column,
    exact_column,
    numbered_names,
    null_safe_equal,
    unique_column_name,
)
from jobloom.sizing import is_small, spark_will_broadcast
from jobloom.skew import figures
from jobloom.skew.ordered_groups import OrderedGroups
from jobloom.storage import materialize


def diff_rows(current: DataFrame, prior: DataFrame, label: str = "change") -> DataFrame:
    """Return the rows ``added`` and ``removed`` between two snapshots, each repeated by the change in its count.

    Equivalent to ``exceptAll`` in both directions, using a single aggregation and null-safe equality.
    """
    delta_col = unique_column_name("surplus", current)
    columns = [exact_column(name) for name in current.columns]
    count_deltas = (
        current.withColumn(delta_col, F.lit(1))
        .unionByName(prior.withColumn(delta_col, F.lit(-1)))
        .groupBy(*columns)
        .agg(F.sum(delta_col).alias(delta_col))
    )
    change_type = F.when(F.col(delta_col) > 0, "added").otherwise("removed")
    return repeat_rows(count_deltas, F.abs(delta_col)).select(
        change_type.alias(label), *columns
    )


def find_new_rows(
    batch: DataFrame, known: DataFrame, least: str | None = None
) -> DataFrame:
    """Return the distinct rows of ``batch`` that are not in ``known``, using null-safe equality.

    ``subtract`` would shuffle all known rows and send all duplicates of a row to one task. Instead, a small batch
    prefilters ``known`` with a broadcast semi join, and duplicates are combined before the shuffle. The ``least``
    column exists only in the batch and is excluded from the comparison; each new row gets its minimum value.
    """
    columns = [exact_column(name) for name in batch.columns if name != least]
    is_known_col = unique_column_name("is_known", batch)
    if spark_will_broadcast(batch):
        batch_keys = batch.select(*columns).toDF(
            *numbered_names(unique_column_name("wanted", batch), columns)
        )
        known = known.join(
            batch_keys, null_safe_equal(columns, batch_keys.columns), "semi"
        )
    flagged_dfs = batch.withColumn(is_known_col, F.lit(False)), known.withColumn(
        is_known_col, F.lit(True)
    )
    grouped = DataFrame.unionByName(
        *flagged_dfs, allowMissingColumns=bool(least)
    ).groupBy(*columns)
    extra_aggs = [F.min(exact_column(least)).alias(least)] if least else []
    return (
        grouped.agg(F.max(is_known_col).alias(is_known_col), *extra_aggs)
        .where(~F.col(is_known_col))
        .drop(is_known_col)
    )


def repeat_rows(df: DataFrame, times: ColumnOrName) -> DataFrame:
    """Repeat each row ``times`` times, the inverse of a group-by count.

    Rows are replicated within their partition, except that large counts are split into chunks across several tasks.
    """
    times = as_column(times).cast("long")
    chunk_size = F.lit(settings.slice_rows(df.sparkSession)).cast("long")
    start_col = unique_column_name("start", df)
    copy_col = unique_column_name("copy", df)
    chunks = df.where(times > chunk_size).withColumn(
        start_col, F.explode(F.sequence(F.lit(0).cast("long"), times - 1, chunk_size))
    )
    # Set the partition count explicitly, since AQE would coalesce partitions based on their size before the explode.
    repartitioned = chunks.repartition(settings.shuffle_partitions(df.sparkSession))
    copies = F.array_repeat(
        F.lit(True), F.least(chunk_size, times - F.col(start_col)).cast("int")
    )
    single_chunk_rows = df.where((times > 0) & (times <= chunk_size)).withColumn(
        start_col, F.lit(0).cast("long")
    )
    return (
        single_chunk_rows.union(repartitioned)
        .withColumn(copy_col, F.explode(copies))
        .drop(start_col, copy_col)
    )


def build_validity_periods(
    updates: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Build SCD Type 2 validity periods for each key's ``value_col`` from updates that may be unordered or duplicated.

    Returns the keys, a 1-based ``version``, the value, ``previous_<value_col>``, ``valid_from`` and ``valid_to``
    (the start of the next period, or null). Updates with the same timestamp resolve to the maximum value, with nulls
    ranked lowest. Updates with a null timestamp are dropped.
    """
    key_names = numbered_names("key", keys)
    states = (
        updates.select(*map(exact_column, [*keys, time_col, value_col]))
        .toDF(*key_names, "time", "value")
        .where(F.col("time").isNotNull())
        .groupBy(*key_names, "time")
        .agg(F.max("value").alias("value"))
    )
    if not is_small(states):
        states = materialize(states, "states")
    previous_state = F.col("before")
    return (
        OrderedGroups.of(states, key_names, "time")
        .with_figures({"before": figures.previous(F.struct("time", "value"))})
        .where(
            previous_state.isNull()
            | ~previous_state["value"].eqNullSafe(F.col("value"))
        )
        .with_figures(
            {"version": figures.row_number(), "until": figures.following("time")}
        )
        .to_frame()
        .select(
            *key_names,
            F.col("version").cast("int"),
            "value",
            previous_state["value"],
            "time",
            "until",
        )
        .toDF(
            *keys,
            "version",
            value_col,
            f"previous_{value_col}",
            "valid_from",
            "valid_to",
        )
    )
