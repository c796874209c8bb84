"""Strict parsing and typed getters for JSON with mixed-type fields, built on Spark's variant type.

``variant_get`` coerces types, so both ``"7"`` and ``7.5`` are read as the integer 7. These getters return a value only
if its JSON type matches the requested type, and null otherwise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.names import ColumnOrName, as_column, evaluate_once

_END_SENTINEL = "end of the JSON text"


def parse_strict_json(text: ColumnOrName) -> Column:
    """Parse a single JSON value into a variant. Return null for malformed JSON, duplicate keys or trailing content."""
    # Spark stops parsing after the first value. Wrap the text in an array with a sentinel to detect trailing content.
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), as_column(text), F.lit(f',"{_END_SENTINEL}"]'))
    )

    def extract_single_value(items: Column) -> Column:
        return F.when(
            (F.size(items) == 2)
            & (F.get(items, 1).try_cast("string") == _END_SENTINEL),
            F.get(items, 0),
        )

    return evaluate_once(wrapped_json.try_cast("array<variant>"), extract_single_value)


def json_string(value: ColumnOrName, path: str = "$") -> Column:
    """Extract a decoded string. Only strings can be cast to binary, and the cast is much faster than a type check."""
    return F.try_variant_get(value, path, "binary").cast("string")


def json_integer(value: ColumnOrName, path: str = "$") -> Column:
    """Extract an integer literal that fits in 64 bits."""
    return _get_typed_value(value, path, "BIGINT")


def json_boolean(value: ColumnOrName, path: str = "$") -> Column:
    """Extract a boolean literal (unquoted ``true`` or ``false``)."""
    return _get_typed_value(value, path, "BOOLEAN")


def json_list(value: ColumnOrName, path: str = "$") -> Column:
    """Extract a JSON array as an array of variants."""
    return F.try_variant_get(value, path, "array<variant>")


def json_object(value: ColumnOrName, path: str = "$") -> Column:
    """Extract a JSON object as a map from keys to variants."""
    return F.try_variant_get(value, path, "map<string,variant>")


def is_json_object(value: ColumnOrName, path: str = "$") -> Column:
    """Return whether the value at ``path`` is a JSON object. The result is never null."""
    return F.try_variant_get(value, path, "struct<>").isNotNull()


def _get_typed_value(value: ColumnOrName, path: str, sql_type: str) -> Column:
    actual_type = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(actual_type == sql_type, F.try_variant_get(value, path, sql_type))
