"""Helpers for building job documents in Python, plus schemas and expressions shared across jobs."""

from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from jobloom.storage import scratch_folder

# Explicit schemas avoid the extra Spark job needed for schema inference.
SCHEMAS = {
    "friends": "id bigint, firstname string, lastname string",
    "friend_updates": "id bigint, firstname string, lastname string, timestamp bigint, batch_no int",
    "friend_lines": "delivered date, line string",
    "houses": "id bigint, city string",
    "prior_houses": "id bigint, city string",
    "house_lines": "delivered date, line string",
    "balances": """id bigint, money string, timestamp bigint,
        structtype struct<number1:string,number2:string,number3:string>,
        rootstructtype struct<nestedstructtype:struct<fieldtype:string>>, arraytype array<string>""",
    "profiles": """id bigint, email string, homepage string, born string, height string, joined_at timestamp_ntz,
        tz_name string, verified boolean, flags int, deposit decimal(12,2), lat double, lon double,
        settings string, prefs string, card string""",
    "cities": "city string, province string, population bigint",
    "money_bands": "band string, low_amount bigint, high_amount bigint",
    "id_ranges": "range_id bigint, first_id bigint, last_id bigint, reason string",
    "job_specs": "spec_file string, body string",
}

# Expressions for the account kind and the parsed numeric amount.
KIND = "rootstructtype.nestedstructtype.fieldtype"
AMOUNT = "parse_money(money)"
AMOUNT_SQL = """
    case when regexp_full_match(money, '-?[$][0-9]{1,3}([.][0-9]{3}){0,2}')
         then cast(regexp_replace(money, '[$.]', '', 'g') as bigint) end"""
DAY_SQL = "cast((timestamp::hugeint - (timestamp % 86400 + 86400) % 86400) // 86400 as bigint)"


def get_bundled_document_path(name: str) -> str:
    """Return the path of a JSON job document bundled with this package."""
    return f"file:{Path(__file__).resolve().parent / 'documents' / name}.json"


def get_table_path(tables: str, name: str) -> str:
    """Return the path of table ``name`` in the ``tables`` directory."""
    return f"{tables}/{name}.parquet"


def table(tables: str, name: str, **overrides: Any) -> dict:
    """Build an input spec for a Parquet table. The alias defaults to the table name unless set in ``overrides``."""
    return {
        "alias": name,
        "format": "parquet",
        "path": get_table_path(tables, name),
        "schema": SCHEMAS[name],
        **overrides,
    }


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a table as a DataFrame, for jobs written in Python rather than as a job document."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(tables, name))


def job(inputs: dict | list[dict], *steps: dict, **overrides: Any) -> dict:
    """Build a job document. ``overrides`` sets additional top-level keys, such as ``output``."""
    return {"input": inputs, "transformations": list(steps), **overrides}


def columns(**values: str) -> list[dict]:
    """Build one column step per keyword argument, preserving order."""
    return [{"col": name, "value": value} for name, value in values.items()]


def select(*names: str) -> dict:
    """Build a step that selects the given columns in order."""
    return {"select": list(names)}


def build_overwrite_output(
    spark: SparkSession, folder: str | None, **overrides: Any
) -> dict:
    """Build an output spec that overwrites ``folder``, defaulting to a session-scoped temporary directory."""
    return {
        "path": folder or scratch_folder(spark, "export"),
        "mode": "overwrite",
        **overrides,
    }
