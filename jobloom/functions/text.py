"""Strict parsers for string columns. Invalid input returns null and never fails a job.

Patterns are anchored with ``\\z`` because ``$`` would also allow a trailing newline.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from jobloom.names import ColumnOrName, as_column, evaluate_once

# Whole-dollar amounts below one billion, with dots as thousands separators: $12.480 or -$75.
MONEY_PATTERN = r"-?[$][0-9]{1,3}([.][0-9]{3}){0,2}"
INTEGER_PATTERN = r"[+-]?[0-9]+"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_money(text: ColumnOrName) -> Column:
    """Parse a currency string such as ``-$1.250`` into a signed integer amount."""
    digits = F.replace(F.replace(text, F.lit("$")), F.lit("."))
    return F.when(is_full_match(text, MONEY_PATTERN), digits.try_cast("long"))


def parse_whole_number(
    text: ColumnOrName, integer_type: DataType | str = "long"
) -> Column:
    """Parse optionally signed ASCII digits that fit the type. A plain cast also accepts padding and non-ASCII digits."""
    return F.when(
        is_full_match(text, INTEGER_PATTERN), as_column(text).try_cast(integer_type)
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-mm-dd date in years 1 to 9999. A plain cast also accepts ``2003`` or ``2003-1``."""
    return F.when(
        is_full_match(text, ISO_DATE_PATTERN), as_column(text).try_cast("date")
    )


def squeeze_white_space(text: ColumnOrName) -> Column:
    """Collapse each run of spaces, tabs and line breaks into a single space, and trim the result."""
    return F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " "))


def parse_key_values(text: ColumnOrName) -> Column:
    """Parse ``a=1;b;a=2`` into a key-sorted map. Duplicate keys keep the last value, where ``str_to_map`` would fail.

    Entries without ``=`` get a null value, and entries with an empty key are ignored.
    """

    def build_entry(parts: Column, index: Column) -> Column:
        return F.struct(
            parts[0].alias("key"), (-index).alias("age"), F.get(parts, 1).alias("value")
        )

    def build_deduplicated_map(sorted_entries: Column) -> Column:
        latest_entries = F.filter(
            sorted_entries,
            lambda e, i: (e["key"] != "")
            & ~e["key"].eqNullSafe(F.get(sorted_entries, i - 1)["key"]),
        )
        return F.map_from_entries(
            F.transform(latest_entries, lambda e: F.struct(e["key"], e["value"]))
        )

    pairs = F.transform(F.split(text, ";"), lambda pair: F.split(pair, "=", 2))
    return evaluate_once(
        F.sort_array(F.transform(pairs, build_entry)), build_deduplicated_map
    )
