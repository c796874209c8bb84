"""Tuning settings read from the Spark session. They affect how work is distributed, never a job's result."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SMALL_INPUT_BYTES = "spark.jobloom.smallInputBytes"
SLICE_ROWS = "spark.jobloom.sliceRows"
WINDOW_KEY_ROWS = "spark.jobloom.windowKeyRows"
BROADCAST_BYTES = "spark.jobloom.broadcastBytes"

# Rows sampled per slice of a hot key; 32 samples estimate a slice's size to within about 20%.
_SAMPLES_PER_SLICE = 32
# Defaults are derived from Spark's advisory partition size. They allow for files that expand 8x when decompressed,
# and for wide rows.
FILE_COMPRESSION_RATIO = 8
_WIDE_ROW_BYTES = 640


def small_input_bytes(spark: SparkSession) -> int:
    """Return the maximum input size that fits in one task. Such inputs skip hot key detection."""
    configured = spark.conf.get(SMALL_INPUT_BYTES, None)
    return (
        _parse_bytes(configured)
        if configured
        else _advisory_partition_bytes(spark) // FILE_COMPRESSION_RATIO
    )


def slice_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows per slice of a hot key. Smaller keys are never split."""
    configured = spark.conf.get(SLICE_ROWS, None)
    return (
        int(configured)
        if configured
        else max(
            _SAMPLES_PER_SLICE, _advisory_partition_bytes(spark) // _WIDE_ROW_BYTES
        )
    )


def window_key_rows(spark: SparkSession, all_rows: float) -> float:
    """Return the maximum rows per key that a window over ``all_rows`` rows processes in a single task.

    Splitting a window costs an extra pass, which is only worthwhile for a key that is large in absolute terms or has
    more than one core's share of the rows.
    """
    return min(
        int(spark.conf.get(WINDOW_KEY_ROWS, "5000000")),
        all_rows / spark.sparkContext.defaultParallelism,
    )


def slice_sampling(spark: SparkSession) -> tuple[int, float]:
    """Return the number of samples per slice and the corresponding sampling fraction."""
    rows_per_slice = slice_rows(spark)
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    return samples_per_slice, samples_per_slice / rows_per_slice


def max_slices(spark: SparkSession) -> int:
    """Return the maximum slices per operator. This bounds the broadcast hot key metadata regardless of data size."""
    return max(1024, 2 * shuffle_partitions(spark))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size for which this library adds a broadcast hint."""
    return _parse_bytes(spark.conf.get(BROADCAST_BYTES, "32m"))


def auto_broadcast_bytes(spark: SparkSession) -> int:
    """Return Spark's estimated-size threshold for automatic broadcast joins; negative if they are disabled."""
    return _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions, or its default parallelism if set to ``auto``."""
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    return (
        int(configured)
        if configured.isdigit()
        else spark.sparkContext.defaultParallelism
    )


@contextmanager
def keeping_files_open(spark: SparkSession, files: int) -> Iterator[None]:
    """Temporarily allow each task ``files`` concurrent writers before it falls back to sorting by output partition."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    previous_value = spark.conf.get(key)
    spark.conf.set(key, files)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def _advisory_partition_bytes(spark: SparkSession) -> int:
    return _parse_bytes(
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) or "64m"
    )


def _parse_bytes(size: str) -> int:
    match = re.fullmatch(r"(-?\d+)([kmgt]?)b?", size.strip().lower())
    if not match:
        raise ValueError(f"{size!r} is not a size such as 512k or 32m")
    return int(match[1]) * 1024 ** ["", "k", "m", "g", "t"].index(match[2])
