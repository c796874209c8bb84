"""Ingestion jobs for raw text files, partitioned directories, and Parquet files that differ from the target schema."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.jobs.common import columns, job, table, get_table_path
from jobloom.plans.job import evaluate
from jobloom.sources.drift import infer_json_fields


def read_lines_with_length(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines of all files in ``folder`` and add their length. The input format defaults to text."""
    return evaluate(
        spark, job({"alias": "lines", "path": folder}, *columns(chars="length(value)"))
    )


def validate_friend_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read friends from JSON Lines in ``delivered=DATE`` partitions, capturing malformed lines in ``bad_line``."""
    source = {
        "alias": "friends",
        "format": "json",
        "path": folder,
        "schema": "id bigint, firstname string, lastname string, delivered date",
        "badLines": "bad_line",
    }
    return evaluate(spark, job(source))


def validate_house_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read houses from headerless CSV in ``delivered=DATE`` partitions, capturing malformed lines in ``bad_line``."""
    source = {
        "alias": "houses",
        "format": "csv",
        "path": folder,
        "schema": "id bigint, city string, delivered date",
        "badLines": "bad_line",
        "options": {"quote": '"', "escape": '"'},
    }
    return evaluate(spark, job(source))


def profile_inferred_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the schema of the JSON Lines in ``folder`` and report each field's type and how often it is populated."""
    return evaluate(spark, job({"alias": "lines", "path": folder}), infer_json_fields)


def read_houses_for_cities(
    spark: SparkSession, folder: str, city_glob: str
) -> DataFrame:
    """Read houses from the ``city=VALUE`` partitions matching ``city_glob``, without opening any other files."""
    source = {
        "alias": "houses",
        "format": "csv",
        "path": f"{folder}/city={city_glob}/*.csv",
        "partitionSchema": "city string",
        "emptySchema": "id string, city string",
        "options": {"basePath": folder, "header": True},
    }
    return evaluate(spark, job(source))


FRIENDS_AND_UPDATES_SQL = (
    "select * from friends union all by name select * from friend_updates"
)


def friends_and_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Read friends and their updates as one input with schema merging. Update-only columns are null for friends."""
    paths = [get_table_path(tables, name) for name in ("friends", "friend_updates")]
    source = {
        "alias": "people",
        "format": "parquet",
        "path": paths,
        "options": {"mergeSchema": True},
    }
    return evaluate(spark, job(source))


NARROWED_BALANCES_SQL = """
select timestamp, id, case when structtype is not null then {number2: structtype.number2} end as structtype,
       null::varchar as note
from balances"""


def narrowed_balances(spark: SparkSession, tables: str) -> DataFrame:
    """Read balances with a schema that reorders, prunes and adds columns. ``not null`` is not enforced on read."""
    schema = "timestamp bigint, id bigint not null, structtype struct<number2:string>, note string"
    return evaluate(spark, job(table(tables, "balances", schema=schema)))
