"""Parse the jobs in a catalogue and extract the datasets they reference."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.json_values import (
    is_json_object,
    json_list,
    json_string,
    parse_strict_json,
)
from jobloom.functions.second_parse import with_parsed_json


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read all ``.json`` files under a directory, one row per file."""
    files_df = (
        spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.json")
        .format("binaryFile")
        .load(directory)
    )
    return files_df.select(
        F.col("path").alias("spec_file"), F.col("content").cast("string").alias("body")
    )


def parse_entries(catalogue: DataFrame) -> DataFrame:
    """Return ``spec_file`` and ``entries``: the top-level array, or a single value wrapped in one; null if invalid JSON."""
    parsed_df = with_parsed_json(
        catalogue, "document", F.col("body"), parse_strict_json
    )
    return parsed_df.select(
        "spec_file", as_json_array(F.col("document"), "$").alias("entries")
    )


def as_json_array(value: Column, path: str) -> Column:
    """Return the JSON array at ``path``, wrapping any other value in a single-element array."""
    return F.coalesce(
        json_list(value, path), F.array(F.try_variant_get(value, path, "variant"))
    )


def extract_job_datasets(catalogue: DataFrame) -> DataFrame:
    """Return one row per job: ``spec_file``, ``job_index``, distinct inputs (``reads``) and output (``writes``).

    Invalid jobs contribute any paths that can be extracted, since those still indicate intended dependencies.
    """
    job = F.col("job")
    paths = F.flatten(
        F.transform(
            as_json_array(job, "$.input"),
            lambda source: as_json_array(source, "$.path"),
        )
    )
    reads = F.array_distinct(
        F.array_compact(
            F.transform(paths, lambda path: _normalize_dataset_path(json_string(path)))
        )
    )
    writes = _normalize_dataset_path(json_string(job, "$.output.path"))
    return (
        parse_entries(catalogue)
        .select("spec_file", F.posexplode("entries").alias("job_index", "job"))
        .where(is_json_object(job))
        .select("spec_file", "job_index", reads.alias("reads"), writes.alias("writes"))
    )


def _normalize_dataset_path(path: Column) -> Column:
    """Truncate a path at its first wildcard and strip trailing slashes. Return null if the result is empty."""
    return F.nullif(F.rtrim(F.substring_index(path, "*", 1), F.lit("/")), F.lit(""))
