"""Load job documents and provide typed access to their sections, with errors that report the location."""

from __future__ import annotations

import json
import logging
import os
import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from jobloom.errors import DocumentError, MissingKeyError
from jobloom.names import as_list
from jobloom.storage import Location

log = logging.getLogger(__name__)

# The path of a JSON file, or its parsed content: one job or a list of jobs.
Document = str | os.PathLike | Mapping[str, Any] | Sequence[Mapping[str, Any]]
Parameters = Mapping[str, Any]

_PLACEHOLDER = re.compile(
    r"(?P<escape>\$?)\$\{(?P<name>[A-Za-z_]\w*)(?::-(?P<default>[^}]*))?\}"
)
_JSON_TYPE_NAMES = {
    str: "a text",
    bool: "true or false",
    int: "a whole number",
    list: "a list",
    dict: "an object",
}


def load_document(
    spark: SparkSession, document: Document, parameters: Parameters | None = None
) -> Any:
    """Load a document from a JSON file on any file system, or from parsed content, and substitute its parameters.

    In any string value, ``${name}`` is replaced by that parameter, ``${name:-default}`` supplies a default, and
    ``$${name}`` produces the literal ``${name}``.
    """
    if isinstance(document, (str, os.PathLike)):
        file = Location(spark, document)
        if not file.exists():
            raise DocumentError(f"there is no job document at {file}")
        try:
            document = json.loads(file.read_text())
        except ValueError as error:
            raise DocumentError(f"{file} is not valid JSON: {error}") from error
    return _substitute_parameters(document, parameters or {})


def _substitute_parameters(value: Any, parameters: Parameters) -> Any:
    match value:
        case str() | os.PathLike():
            return _PLACEHOLDER.sub(
                lambda match: _resolve_placeholder(match, parameters), os.fspath(value)
            )
        case Mapping():
            return {
                key: _substitute_parameters(item, parameters)
                for key, item in value.items()
            }
        case list() | tuple():
            return [_substitute_parameters(item, parameters) for item in value]
    return value


def _resolve_placeholder(placeholder: re.Match, parameters: Parameters) -> str:
    if placeholder["escape"]:
        return placeholder[0].removeprefix("$")
    value = parameters.get(placeholder["name"], placeholder["default"])
    if value is None:
        raise DocumentError(f"the document needs the parameter {placeholder['name']}")
    return str(value)


class Section:
    """A JSON object in a document. ``place`` is its location in error messages, such as ``job 2, step 3``.

    A key whose value is null or an empty string is treated as missing.
    """

    def __init__(self, content: Any, place: str):
        self.content = content
        self.place = place
        self._known_keys = {"description"}
        self._parts = []
        if not isinstance(content, dict):
            raise self.fault(f"expected an object, not {content!r}")

    def __contains__(self, key: str) -> bool:
        return key in self.content

    def part(self, content: Any, name: str) -> Section:
        """Register and return a nested section."""
        self._parts.append(Section(content, f"{self.place}, {name}"))
        return self._parts[-1]

    def fault(self, message: str) -> DocumentError:
        """Build an error prefixed with this section's location."""
        return DocumentError(f"{self.place}: {message}")

    def missing(self, key: str) -> MissingKeyError:
        """Build the error for a key missing from this section."""
        return MissingKeyError(f"{self.place}: `{key}` is missing or empty")

    def optional(self, key: str, *types: type, default: Any = None) -> Any:
        """Return the value of ``key``, validated against ``types``, or ``default`` if it is missing."""
        self._known_keys.add(key)
        value = self.content.get(key)
        if value is None or value == "":
            return default
        if not isinstance(value, types):
            raise self.fault(
                f"`{key}` must be {' or '.join(_JSON_TYPE_NAMES[t] for t in types)}, not {value!r}"
            )
        return value

    def required(self, key: str, *types: type) -> Any:
        """Like ``optional``, but raise ``MissingKeyError`` if the key is missing."""
        value = self.optional(key, *types)
        if value is None:
            raise self.missing(key)
        return value

    def texts(self, key: str, required: bool = False) -> tuple[str, ...]:
        """Read a string or a list of non-empty strings as a tuple."""
        values = as_list(self.optional(key, str, list))
        if not all(isinstance(value, str) and value for value in values):
            raise self.fault(
                f"`{key}` must list texts that are not empty, not {values!r}"
            )
        if required and not values:
            raise self.missing(key)
        return tuple(values)

    def named_texts(self, key: str) -> dict[str, str]:
        """Read a mapping whose values are non-empty strings."""
        mapping = self.optional(key, dict, default={})
        if not all(isinstance(value, str) and value for value in mapping.values()):
            raise self.fault(f"the values of `{key}` must be texts that are not empty")
        return mapping

    def schema(self, key: str) -> StructType | None:
        """A schema in Spark's JSON form or as text such as ``id bigint not null, city string``."""
        raw_schema = self.optional(key, dict, str)
        if not raw_schema:
            return None
        try:
            schema = (
                StructType.fromDDL(raw_schema)
                if isinstance(raw_schema, str)
                else StructType.fromJson(raw_schema)
            )
        except (PySparkException, KeyError, TypeError) as error:
            raise self.fault(f"`{key}` is not a schema: {error}") from error
        if not isinstance(schema, StructType):
            raise self.fault(
                f"`{key}` must list columns, not be the single type {schema.simpleString()}"
            )
        return schema

    def warn_of_unused_keys(self) -> None:
        """Warn about keys never read in this section or its nested sections. These are usually typos."""
        if unused_keys := [key for key in self.content if key not in self._known_keys]:
            log.warning("%s: ignoring the keys %s", self.place, unused_keys)
        for subsection in self._parts:
            subsection.warn_of_unused_keys()
