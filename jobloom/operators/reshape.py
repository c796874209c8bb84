"""Column transformations that preserve a DataFrame's rows. Each is a single projection."""

import logging
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, UserDefinedType

from jobloom.names import quoted, find_duplicate_names

log = logging.getLogger(__name__)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so names can be swapped. Column order is preserved; unknown names are ignored."""
    names = [mapping.get(name, name) for name in df.columns]
    _check_no_duplicate_names(df, names, "renaming")
    return df.toDF(*names)


def flatten_structs(df: DataFrame, depth: int = 1) -> DataFrame:
    """Flatten each struct into scalar columns named ``struct.field``, preserving column order.

    Arrays, maps and structs nested deeper than ``depth`` are not scalar, so they are dropped with a warning.
    Downstream steps must quote the new column names with backticks.
    """
    paths = list(_scalar_field_paths(df.schema, (), depth))
    names = [".".join(path) for path in paths]
    _check_no_duplicate_names(df, names, "flattening")
    return df.select(
        *[
            F.col(".".join(map(quoted, path))).alias(name)
            for path, name in zip(paths, names)
        ]
    )


def _scalar_field_paths(
    schema: StructType, parent_path: tuple[str, ...], depth: int
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        path = (*parent_path, field.name)
        if not isinstance(
            field.dataType, (StructType, ArrayType, MapType, UserDefinedType)
        ):
            yield path
        elif isinstance(field.dataType, StructType) and len(parent_path) < depth:
            yield from _scalar_field_paths(field.dataType, path, depth)
        else:
            log.warning(
                "flattening leaves out %s of type %s",
                ".".join(path),
                field.dataType.simpleString(),
            )


def _check_no_duplicate_names(df: DataFrame, names: list[str], operation: str) -> None:
    if duplicates := find_duplicate_names(df.sparkSession, names):
        raise ValueError(
            f"{operation} would give several columns one name: {', '.join(duplicates)}"
        )
