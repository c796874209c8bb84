"""DataFrame size estimates and query plan checks that operators use to choose a safe execution strategy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom import jvm, settings

# Logical operators whose result can depend on input row order.
_ORDER_DEPENDENT = {"Aggregate", "GlobalLimit", "Offset", "Sample", "Window"}
# Per-field overhead in a Spark row, on top of the value's string length.
_BYTES_PER_FIELD = 8
# Uncompressed file extensions, and the maximum number of Parquet files whose row counts are read from footers.
_UNCOMPRESSED = (".csv", ".json", ".txt")
_SMALL_FILE_COUNT = 32


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate. It is based on file sizes, so it needs no scan; filters do not reduce it."""
    return jvm.estimate_size_in_bytes(df)


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` fits in one task, in which case key skew is not a concern."""
    return _is_small_by_bytes(df) and not _exceeds_task_rows(df)


def repartition_if_dense(df: DataFrame) -> DataFrame:
    """Repartition highly compressed input that Spark, which splits files by size, would read in a single task."""
    is_dense = _is_small_by_bytes(df) and _exceeds_task_rows(df)
    return (
        df.repartition(settings.shuffle_partitions(df.sparkSession)) if is_dense else df
    )


def spark_will_broadcast(df: DataFrame) -> bool:
    """Return whether Spark automatically broadcasts ``df`` when the join type allows it."""
    return estimated_bytes(df) <= settings.auto_broadcast_bytes(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of ``df``, measured in one pass, is within the broadcast limit."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _BYTES_PER_FIELD * len(
        df.columns
    )
    (total_bytes,) = df.agg(F.zeroifnull(F.sum(row_bytes))).first()
    return total_bytes <= settings.broadcast_bytes(df.sparkSession)


def is_deterministic(df: DataFrame) -> bool:
    """Return whether recomputing ``df`` is guaranteed to produce the same rows."""
    return jvm.is_deterministic(df) and _ORDER_DEPENDENT.isdisjoint(
        jvm.get_logical_operators(df)
    )


def is_nested_loop_join(joined_df: DataFrame) -> bool:
    """Return whether Spark found no equi-join keys to shuffle or hash on in the last join of ``joined_df``."""
    joins = [
        name
        for name in jvm.get_physical_operators(joined_df)
        if name.endswith(("Join", "CartesianProduct"))
    ]
    return bool(joins) and joins[0] in ("BroadcastNestedLoopJoin", "CartesianProduct")


def _is_small_by_bytes(df: DataFrame) -> bool:
    return estimated_bytes(df) <= settings.small_input_bytes(df.sparkSession)


def _exceeds_task_rows(df: DataFrame) -> bool:
    """Return whether small input files hold too many rows for one task, as they can when duplicates compress well."""
    spark = df.sparkSession
    files = [file for file in df.inputFiles() if not file.endswith(_UNCOMPRESSED)]
    use_footers = len(files) <= _SMALL_FILE_COUNT and all(
        file.endswith(".parquet") for file in files
    )
    row_count = (
        sum(jvm.parquet_rows(spark, file) for file in files)
        if use_footers
        else df.count()
    )
    return row_count * _BYTES_PER_FIELD > settings.small_input_bytes(spark)
