"""Row-level transformations of names and ids in the friends table. None of these jobs requires a shuffle."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.jobs.common import columns, job, select, table
from jobloom.plans.job import evaluate

FULL_NAMES_SQL = """
select id, firstname, lastname, concat_ws(' ', firstname, lastname) as full_name,
       cast(length(full_name) as int) as name_length
from (select * replace (trim(lastname, ' ') as lastname) from friends)"""


def full_names(spark: SparkSession, tables: str) -> DataFrame:
    """Trim the last name in place, then derive the full name and its length."""
    steps = columns(
        lastname="trim(lastname)",
        full_name="concat_ws(' ', firstname, lastname)",
        name_length="length(full_name)",
    )
    return evaluate(spark, job(table(tables, "friends"), *steps))


TIDY_LAST_NAMES_SQL = r"""
select id, trim(regexp_replace(lastname, '[ \t\r\n]+', ' ', 'g'), ' ') as clean_name,
       cast(case when clean_name = '' then 0 else len(string_split(clean_name, ' ')) end as int) as word_count,
       lower(string_split(clean_name, ' ')[-1]) as sort_name, rpad(clean_name, 8, '*') as code,
       cast(strlen(clean_name) as int) as utf8_bytes
from friends"""


def tidy_last_names(spark: SparkSession, tables: str) -> DataFrame:
    """Normalize whitespace in last names and derive a word count, sort key, fixed-width code and byte length."""
    document = job(
        table(tables, "friends"),
        *columns(
            clean_name="squeeze_white_space(lastname)",
            word_count="if(clean_name = '', 0, array_size(split(clean_name, ' ')))",
            sort_name="lower(substring_index(clean_name, ' ', -1))",
            code="rpad(clean_name, 8, '*')",
            utf8_bytes="octet_length(clean_name)",
        ),
        {"drop": ["firstname", "lastname"]},
    )
    return evaluate(spark, document)


IDS_WITH_CHECK_DIGIT_SQL = """
select id, lastname,
       case when id >= 0 then cast((10 - list_sum(list_transform(
           string_split(reverse(ltrim(cast(id as varchar), '-')), ''),
           lambda d, n: case when n % 2 = 0 then d::int when d::int < 5 then 2 * d::int else 2 * d::int - 9 end
       )) % 10) % 10 as int) end as check_digit
from friends"""


def luhn_check_digit(number: Column) -> Column:
    """Return the Luhn check digit for ``number``, or null if it is negative."""
    checksum = F.lit(0)
    for position in range(19):
        digit = F.call_function("div", number, F.lit(10**position)) % 10
        # Lookup table for doubling a digit and subtracting 9 if the result exceeds 9.
        checksum += (
            F.get(F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9]), digit.cast("int"))
            if position % 2 == 0
            else digit
        )
    return F.when(number >= 0, F.pmod(-checksum, F.lit(10)).cast("int"))


def ids_with_check_digit(spark: SparkSession, tables: str) -> DataFrame:
    """Add a check digit for each id using a custom column function that is evaluated entirely in the JVM."""
    document = job(
        table(tables, "friends"),
        select("id", "lastname"),
        *columns(check_digit="luhn(id)"),
    )
    return evaluate(spark, document, functions={"luhn": luhn_check_digit})


COMPOSED_LAST_NAMES_SQL = """
select id, lastname, nfc_normalize(lastname) as composed, composed <> lastname as was_decomposed from friends"""


def composed_last_names(spark: SparkSession, tables: str) -> DataFrame:
    """Normalize last names to Unicode NFC so that canonically equivalent names compare equal.

    Spark has no built-in for this, so a UDF is registered on the session, where any SQL expression can call it.
    """

    def normalize_nfc(names: pa.Array) -> pa.Array:
        return pa.array(
            [name and unicodedata.normalize("NFC", name) for name in names.to_pylist()],
            pa.string(),
        )

    spark.udf.register("compose_unicode", F.arrow_udf(normalize_nfc, "string"))
    steps = columns(
        composed="compose_unicode(lastname)", was_decomposed="composed <> lastname"
    )
    return evaluate(
        spark, job(table(tables, "friends"), select("id", "lastname"), *steps)
    )
