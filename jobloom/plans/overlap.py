"""Detect overlap between input and output paths.

Spark clears an output directory before reading the inputs, so a job that overwrites its own input loses that data.
"""

from pyspark.sql import SparkSession

from jobloom.jvm import get_hadoop_class
from jobloom.storage import Location


def same_place(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths resolve to the same file or directory."""
    return str(Location(spark, first)) == str(Location(spark, second))


def overlaps(spark: SparkSession, pattern: str, folder: str) -> bool:
    """Return whether ``folder`` equals, contains or is under a path ``pattern`` can match, without listing files."""
    glob = get_hadoop_class(spark, "GlobPattern")
    path_parts = str(Location(spark, folder)).rstrip("/").split("/")
    for expanded_pattern in (
        get_hadoop_class(spark, "GlobExpander")
        .expand(str(Location(spark, pattern)))
        .toArray()
    ):
        part_pairs = zip(expanded_pattern.rstrip("/").split("/"), path_parts)
        if all(
            glob_part == path_part or glob(glob_part).matches(path_part)
            for glob_part, path_part in part_pairs
        ):
            return True
    return False
