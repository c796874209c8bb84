"""Join, sampling and prefix sum helpers shared by the corpus operators."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.names import exact_column, unique_column_name
from jobloom.operators.joins import join_using
from jobloom.sizing import fits_broadcast
from jobloom.storage import materialize

# Maximum fraction of a sample's byte budget that a single text may use.
_MAX_SAMPLE_ROW_FRACTION = 1 / 16


def document_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate IDs. Sorts by ID, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized lookup table, broadcasting it if it is small enough and salting hot keys otherwise."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return join_using(df, lookup_df, join_keys, how)


def filter_by_key(docs_df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join of ``document_key`` to the materialized ``key`` column of ``keys``."""
    join_key = unique_column_name("key", docs_df)
    return join_lookup_table(
        docs_df.withColumn(join_key, document_key()),
        keys.select(F.col("key").alias(join_key)),
        [join_key],
        how,
    ).drop(join_key)


def collect_sample(df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Collect a deduplicated training sample of at most ``max_rows`` rows and ``max_bytes`` bytes of ``text``.

    Rows are selected and ordered by content hash, so the sample is independent of the data's physical layout.
    Texts are never truncated; any text larger than 1/16 of ``max_bytes`` is skipped.
    """
    hashed_df = df.withColumns(
        {"draw": F.xxhash64("*"), "bytes": F.zeroifnull(F.octet_length("text"))}
    )
    eligible_df = materialize(
        hashed_df.where(
            F.col("bytes") <= max_bytes * _MAX_SAMPLE_ROW_FRACTION
        ).distinct(),
        "sample",
    )
    top_rows = (
        eligible_df.select("draw", "bytes").orderBy("draw").limit(max_rows).collect()
    )
    sampled_hashes = [
        row.draw
        for row, total in zip(top_rows, accumulate(row.bytes for row in top_rows))
        if total <= max_bytes
    ]
    sample_df = eligible_df.where(
        F.col("draw") <= sampled_hashes[-1] if sampled_hashes else F.lit(False)
    )
    return sample_df.toArrow().sort_by("draw").select(df.columns)


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], weights: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive prefix sum column per named weight, ordered by ``order_by``, and also return the grand totals.

    Rows are range-partitioned. Each partition is summed in its own task, and only one row per partition is collected.
    Rows with equal sort keys are also spread across partitions. ``df`` is evaluated twice, so it should be cheap.
    """
    partition_col = unique_column_name("range", df)
    sort_cols = [exact_column(name) for name in order_by]
    partitioned_df = df.withColumn(
        partition_col, F.spark_partition_id()
    ).repartitionByRange(*sort_cols, partition_col)
    materialized_df = materialize(
        partitioned_df.withColumn(partition_col, F.spark_partition_id()), "ranges"
    )
    subtotals = sorted(
        materialized_df.groupBy(partition_col)
        .agg(*[F.sum(weight).alias(name) for name, weight in weights.items()])
        .collect()
    )
    running_totals = {
        name: list(accumulate((row[name] for row in subtotals), initial=0))
        for name in weights
    }
    offsets = {
        name: pa.array(values[:-1], pa.int64())
        for name, values in running_totals.items()
    }
    offsets[partition_col] = pa.array(
        [row[partition_col] for row in subtotals], pa.int32()
    )
    offsets_df = df.sparkSession.createDataFrame(pa.table(offsets))
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums = {
        name: F.col(name) + F.sum(weight).over(window) - weight
        for name, weight in weights.items()
    }
    result_df = (
        materialized_df.join(F.broadcast(offsets_df), partition_col)
        .withColumns(prefix_sums)
        .drop(partition_col)
    )
    return result_df, {name: values[-1] for name, values in running_totals.items()}
