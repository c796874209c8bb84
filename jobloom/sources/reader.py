"""Read job inputs as DataFrames, in any format that the Spark session supports."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobloom.errors import RestartError
from jobloom.names import exact_column
from jobloom.sinks.keyed_table import KEYED_FORMAT, KeyedTable
from jobloom.sources.lines import parse_lines
from jobloom.storage import UNFINISHED, Location, read_folders

DEFAULT_FORMAT = "text"
# Formats whose datasets consist only of the files in a directory.
FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv", "xml", "text", "binaryfile")


@dataclass(frozen=True)
class Source:
    """Configuration for reading an input. ``paths`` may contain globs; some connectors only need ``options``.

    ``partition_schema`` declares the types of partition columns. Spark puts those columns last unless
    ``in_schema_order`` is set. ``bad_lines`` names the column for lines that do not match ``schema``. If
    ``empty_schema`` is set, an empty input yields an empty DataFrame with that schema instead of an error. With
    ``must_match``, it is still an error if the base directory contains data files but the glob matches none of them.
    """

    paths: tuple[str, ...] = ()
    format: str = DEFAULT_FORMAT
    table: str | None = None
    schema: StructType | None = None
    partition_schema: StructType | None = None
    empty_schema: StructType | None = None
    must_match: bool = False
    in_schema_order: bool = False
    bad_lines: str | None = None
    options: Mapping[str, Any] = field(default_factory=dict)


def read(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``source`` lazily. Only file listing and, if no schema is declared, schema inference run eagerly."""
    if source.table:
        return spark.read.options(**source.options).table(source.table)
    if source.format == KEYED_FORMAT:
        return KeyedTable.open(spark, *source.paths).read()
    for path in source.paths if source.format in FILE_FORMATS else ():
        _check_no_incomplete_append(spark, path)
    try:
        df = _read_format(spark, source)
        if df.columns or source.empty_schema is None:
            return df
    except AnalysisException as error:
        if source.empty_schema is None or not _is_empty_input_error(
            spark, source, error
        ):
            raise
    return read_folders(spark, [], source.empty_schema)


def read_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``source`` as a streaming DataFrame."""
    reader = spark.readStream.options(**source.options)
    if source.table:
        return reader.table(source.table)
    if source.bad_lines:
        partition_fields = (
            source.partition_schema.fields if source.partition_schema else []
        )
        text_reader = reader.format("text").schema(
            StructType([*StructType().add("value", "string"), *partition_fields])
        )
        return parse_lines(
            text_reader.load(*source.paths),
            source.format,
            source.schema,
            source.options,
            source.bad_lines,
        )
    return reader.load(*source.paths, format=source.format, schema=source.schema)


def _read_format(spark: SparkSession, source: Source) -> DataFrame:
    if source.bad_lines:
        text_source = replace(
            source,
            format="text",
            schema=None,
            partition_schema=_drop_value_field(source.schema),
        )
        return parse_lines(
            _load(spark, text_source),
            source.format,
            source.schema,
            source.options,
            source.bad_lines,
        )
    df = _load(spark, source)
    return (
        df.select(*map(exact_column, source.schema.names))
        if source.in_schema_order
        else df
    )


def _check_no_incomplete_append(spark: SparkSession, path: str) -> None:
    """Raise ``RestartError`` if the dataset has a partially committed append.

    The marker file is at the dataset root, above any partition directories or globs in ``path``.
    """
    segments = re.split(r"/[^/]*[*?\[{]", path)[0].rstrip("/").split("/")
    while len(segments) > 1 and "=" in segments[-1]:
        segments.pop()
    dataset_root = Location(spark, "/".join(segments) + "/")
    if (
        dataset_root.exists()
        and dataset_root.is_folder()
        and (dataset_root / UNFINISHED).exists()
    ):
        raise RestartError(
            f"an append to {dataset_root} has not finished; resume the list of jobs that makes it"
        )


def _is_empty_input_error(
    spark: SparkSession, source: Source, error: AnalysisException
) -> bool:
    """Return whether ``error`` indicates an empty input.

    A path that matches nothing may be a typo, so it only counts as empty under an existing ``basePath``.
    """
    if error.getCondition() == "PATH_NOT_FOUND" and len(source.paths) == 1:
        base_paths = [
            Location(spark, base)
            for key, base in source.options.items()
            if key.lower() == "basepath"
        ]
        return any(
            base.exists() and not (source.must_match and base.holds_data())
            for base in base_paths
        )
    return error.getCondition() == "UNABLE_TO_INFER_SCHEMA"


def _load(spark: SparkSession, source: Source) -> DataFrame:
    def load(schema: StructType | None) -> DataFrame:
        paths = (
            source.paths[0] if len(source.paths) == 1 else list(source.paths) or None
        )
        return spark.read.options(**source.options).load(paths, source.format, schema)

    df = load(source.schema)
    # Spark infers a partition column's type from its values, so values that all look numeric would change the type.
    declared_types = {
        column.name: column.dataType for column in source.partition_schema or ()
    }
    if all(
        declared_types.get(column.name, column.dataType) == column.dataType
        for column in df.schema
    ):
        return df
    corrected_schema = StructType()
    for column in df.schema:
        corrected_schema.add(
            column.name, declared_types.get(column.name, column.dataType)
        )
    return load(corrected_schema)


def _drop_value_field(schema: StructType) -> StructType:
    """Drop ``value`` from the schema, since the text reader always uses that name for the raw line."""
    return StructType([column for column in schema if column.name != "value"])
