"""Line-by-line parsing of JSON Lines and CSV input that preserves corrupt records.

Spark's permissive mode partially populates a corrupt record and only validates the columns that a query uses, so two
queries can disagree on which lines are corrupt. Here, each line is accepted or rejected as a whole.
"""

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from jobloom.functions.second_parse import MAX_NUMBER_LENGTH, normalize_json
from jobloom.functions.text import is_full_match, parse_whole_number
from jobloom.names import (
    all_of,
    evaluate_once,
    exact_column,
    quoted,
    unique_column_name,
    with_column_once,
)

LINE_FORMATS = ("json", "csv")

_CORRUPT_RECORD_COLUMN = "_rejected_line"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": False, "allowNonNumericNumbers": False}
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_lines(
    lines: DataFrame,
    line_format: str,
    schema: StructType,
    options: Mapping[str, Any],
    corrupt_col: str,
) -> DataFrame:
    """Parse the first column of ``lines`` and pass through the others, such as partition columns.

    The result has the schema's columns followed by ``corrupt_col``. A valid line populates the schema's columns. A line
    that is malformed, has a value of the wrong type or is missing a non-nullable field populates only ``corrupt_col``,
    with its raw text. Blank lines are skipped.
    """
    line = exact_column(lines.columns[0])
    passthrough_cols = lines.columns[1:]
    fields = [field for field in schema if field.name not in passthrough_cols]
    # Spark's CSV reader accepts digits from any Unicode script, so read integers as strings and validate them here.
    integer_cols = [
        field.name
        for field in fields
        if line_format == "csv" and isinstance(field.dataType, IntegralType)
    ]
    read_schema = StructType(
        [
            StructField(f.name, StringType() if f.name in integer_cols else f.dataType)
            for f in fields
        ]
    )

    record_name = unique_column_name("record", lines)
    with_record = _with_json_record if line_format == "json" else _with_csv_record
    parsed_df = with_record(
        lines.where(line.rlike(r"(?U)\S")),
        record_name,
        line,
        read_schema.add(_CORRUPT_RECORD_COLUMN, "string"),
        options,
    )
    record = F.col(record_name)

    values = {}
    checks = [record.isNotNull(), record[_CORRUPT_RECORD_COLUMN].isNull()]
    for field in fields:
        value = record[field.name]
        if field.name in integer_cols:
            value = parse_whole_number(value, field.dataType)
            checks.append(value.isNotNull() | record[field.name].isNull())
        if not field.nullable:
            checks.append(value.isNotNull())
        values[field.name] = value

    is_valid = all_of(checks)
    names = [
        *schema.names,
        *(name for name in passthrough_cols if name not in schema.names),
    ]
    columns = [
        (
            F.when(is_valid, values[name]).alias(name)
            if name in values
            else exact_column(name)
        )
        for name in names
    ]
    return parsed_df.select(*columns, F.when(~is_valid, line).alias(corrupt_col))


def _with_json_record(
    rows: DataFrame, name: str, line: Column, schema: StructType, options: Mapping
) -> DataFrame:
    """Parse ``line`` as JSON into column ``name``, retrying rejected lines long enough to have hit a parser limit."""

    def parse(text: Column) -> Column:
        return F.from_json(
            text, schema, {**_STRICT_JSON_OPTIONS, **options, **_PERMISSIVE_OPTIONS}
        )

    first_parse = F.col(f"{name}_first")
    normalized = F.col(f"{name}_again")
    needs_retry = (
        first_parse.isNull() | first_parse[_CORRUPT_RECORD_COLUMN].isNotNull()
    ) & (F.octet_length(line) > MAX_NUMBER_LENGTH)
    rows = with_column_once(rows, f"{name}_first", parse(line))
    rows = with_column_once(
        rows, f"{name}_again", normalize_json(F.when(needs_retry, line))
    )

    def restore_long_strings(record: Column) -> Column:
        restored = record
        for field_name in (
            field.name for field in schema if field.dataType == StringType()
        ):
            restored = restored.withField(
                quoted(field_name),
                F.coalesce(
                    normalized["long_texts"][record[field_name]], record[field_name]
                ),
            )
        return restored

    second_parse = evaluate_once(parse(normalized["json"]), restore_long_strings)
    return with_column_once(
        rows, name, F.when(normalized.isNull(), first_parse).otherwise(second_parse)
    )


def _with_csv_record(
    rows: DataFrame, name: str, line: Column, schema: StructType, options: Mapping
) -> DataFrame:
    """Parse ``line`` as CSV into column ``name``.

    Lines with too many fields are rejected without parsing, because Spark's parser fails the job on very wide lines.
    """
    within_field_limit = is_full_match(line, _csv_line_pattern(len(schema), options))
    return with_column_once(
        rows,
        name,
        F.from_csv(
            F.when(within_field_limit, line),
            schema.toDDL(),
            {**options, **_PERMISSIVE_OPTIONS},
        ),
    )


def _csv_line_pattern(max_fields: int, options: Mapping[str, Any]) -> str:
    """Build a regex that matches CSV lines with at most ``max_fields`` fields.

    A separator ends a field unless it is inside quotes opened at the start of that field.
    """
    csv_options = {key.lower(): str(value) for key, value in options.items()}
    separator = re.escape(
        csv_options.get("sep", csv_options.get("delimiter", ",")).replace(r"\t", "\t")
    )
    quote, escape = (
        re.escape(csv_options.get(key, default) or "\0")
        for key, default in (("quote", '"'), ("escape", "\\"))
    )
    padding = (
        rf"(?:(?!{separator})\s)*+"
        if csv_options.get("ignoreleadingwhitespace", "").lower() == "true"
        else ""
    )
    in_quotes = rf"{padding}{quote}(?:{escape}[{quote}{escape}]|[^{quote}])*+"
    field = rf"(?:{in_quotes})?+(?:(?!{separator}).)*+"
    return rf"(?s){field}(?:{separator}{field}){{0,{max_fields - 1}}}+"
