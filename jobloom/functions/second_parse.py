"""Fallback parsing for valid JSON that Spark's parser rejects.

Spark rejects very long numbers, keys and strings, very deep nesting and, for variants, duplicate keys.
Only rejected inputs are sent to Python, which re-serializes the valid ones in a form that Spark accepts.
"""

import hashlib
import json
import sys
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.names import unique_column_name, with_column_once

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Thresholds safely within the parser's limits. Input shorter than MAX_NUMBER_LENGTH cannot exceed any parser limit.
MAX_NUMBER_LENGTH = 1000
_MAX_NAME_LENGTH = 10_000
_MAX_STRING_LENGTH = 5_000_000
_MAX_NESTING_DEPTH = 200

_NORMALIZED_JSON_TYPE = pa.struct(
    {"json": pa.string(), "long_texts": pa.map_(pa.string(), pa.string())}
)


class _RawNumber(str):
    """A JSON number preserved as its source text."""


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, parse_fn: Callable[[Column], Column]
) -> DataFrame:
    """Add ``parse_fn(text)`` as ``output_col``. Where it is null, fall back to parsing the ``normalize_json`` output."""
    first_parse_col = unique_column_name("first_parse", df)
    fallback = parse_fn(normalize_json(F.when(F.isnull(first_parse_col), text))["json"])
    return with_column_once(
        with_column_once(df, first_parse_col, parse_fn(text)),
        output_col,
        F.coalesce(first_parse_col, fallback),
    ).drop(first_parse_col)


def normalize_json(text: Column) -> Column:
    """Rewrite JSON to fit the parser's limits, as a struct of ``json`` and ``long_texts``; null if not strict JSON.

    Duplicate keys keep their last value. Oversized numbers are rounded to the nearest double, and arrays and objects at
    depth 200 are emptied. Oversized keys and strings are replaced by their SHA-256 hash, which ``long_texts`` maps back
    to the original.
    """

    def normalize_batch(texts: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for row_index in texts.is_valid().to_numpy(zero_copy_only=False).nonzero()[0]:
            results[row_index] = _normalize_json_text(texts[row_index].as_py())
        return pa.array(results, _NORMALIZED_JSON_TYPE)

    return F.arrow_udf(normalize_batch, "json string, long_texts map<string,string>")(
        F.try_validate_utf8(text)
    )


def _normalize_json_text(text: str) -> tuple[str, dict[str, str]] | None:
    long_texts = {}

    def serialize_string(value: str, max_length: int) -> str:
        if len(value) > max_length:
            encoded = value.encode(errors="replace")
            long_texts[value := hashlib.sha256(encoded).hexdigest()] = encoded.decode()
        return json.dumps(value)

    def serialize(value: Any, depth: int) -> str:
        match value:
            case dict() | list() if depth == _MAX_NESTING_DEPTH:
                return json.dumps(type(value)())
            case dict():
                fields = [
                    f"{serialize_string(key, _MAX_NAME_LENGTH)}:{serialize(item, depth + 1)}"
                    for key, item in value.items()
                ]
                return "{" + ",".join(fields) + "}"
            case list():
                return (
                    "[" + ",".join([serialize(item, depth + 1) for item in value]) + "]"
                )
            case _RawNumber():
                return (
                    value
                    if len(value) < MAX_NUMBER_LENGTH
                    else repr(float(value)).replace("inf", "1e999")
                )
            case str():
                return serialize_string(value, _MAX_STRING_LENGTH)
        return json.dumps(value)

    try:
        # NaN and Infinity are not valid JSON; ``parse_constant=int`` rejects them.
        return (
            serialize(
                json.loads(
                    text,
                    parse_int=_RawNumber,
                    parse_float=_RawNumber,
                    parse_constant=int,
                ),
                0,
            ),
            long_texts,
        )
    except (ValueError, RecursionError):
        return None
