"""Column functions for parsing potentially malformed XML.

Spark's ``xpath`` functions fail the job on a malformed document, while ``from_xml`` ignores content after the root
element and matches names case-insensitively. This is therefore the only function implemented as a Python (Arrow) UDF.
"""

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from jobloom.names import ColumnOrName

_ELEMENT_SCHEMA = "name string, attributes map<string,string>, children array<struct<name:string,text:string>>"


def xml_outline(text: ColumnOrName) -> Column:
    """Parse XML into the root's ``name``, ``attributes`` and ``children`` (with trimmed text), or null if malformed."""
    return_type = StructType.fromDDL(_ELEMENT_SCHEMA)
    arrow_type = to_arrow_type(return_type)

    # Nested functions are serialized with the task, so executors do not need this package installed.
    def parse_document(document: str | None) -> tuple | None:
        try:
            root = ElementTree.fromstring(document or "")
        except ElementTree.ParseError:
            return None
        return (
            root.tag,
            root.items(),
            [(child.tag, "".join(child.itertext()).strip(" \t\r\n")) for child in root],
        )

    def parse_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [parse_document(document) for document in documents.to_pylist()], arrow_type
        )

    return F.arrow_udf(parse_batch, return_type)(text)
