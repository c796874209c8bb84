"""Helpers for applying Python functions to text columns as Arrow UDFs. Nulls are passed as empty strings."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from jobloom.names import ColumnOrName, as_column


def readable(text: ColumnOrName) -> Column:
    """Sanitize text for Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text), F.lit("")))


def map_texts(
    func: Callable[..., Any], return_type: str, *text_columns: ColumnOrName
) -> Column:
    """Apply ``func`` to each row of ``text_columns``, returning a ``return_type`` column. Decodes one row at a time."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*[text.as_py() for text in row]) for row in zip(*columns)], arrow_type
        )

    return F.arrow_udf(process_batch, spark_type)(*map(readable, text_columns))


def chunk_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, each exceeding ``target_bytes`` by at most one text."""
    lengths = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(lengths) - lengths) // target_bytes
    for _, start, count in zip(
        *np.unique(chunk_ids, return_index=True, return_counts=True)
    ):
        yield texts.slice(start, count)


def sum_per_list(lists: pa.ListArray, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` within each list. ``values`` has one entry per element of the flattened ``lists``."""
    offsets = lists.offsets.to_numpy()
    return np.diff(
        np.cumulative_sum(values, dtype=np.int64, include_initial=True)[
            offsets - offsets[0]
        ]
    )
