"""Jobs that enforce a consumer-defined output schema on write. Each reads back and returns the written data.

If ``output`` is omitted, they write to a scratch directory that exists for the lifetime of the application.
"""

import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.errors import OutputError
from jobloom.jobs.common import job, build_overwrite_output, select, table
from jobloom.plans.job import run_job
from jobloom.sinks.schema import ERROR_COLUMN
from jobloom.sources.reader import read
from jobloom.storage import Location, read_folders, scratch_folder

log = logging.getLogger(__name__)

PROFILE_EXTRACT_SQL = """
select id::varchar as person_ref, flags::bigint as flag_bits, joined_at::date as joined_on,
       deposit::varchar as deposit_text, verified::varchar as verified_text, lat::float as latitude
from profiles"""


def profile_extract(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write six profile columns, renamed and cast to match the output schema."""
    schema = """person_ref string, flag_bits bigint, joined_on date, deposit_text string, verified_text string,
        latitude float"""
    document = job(
        table(tables, "profiles"),
        select("id", "flags", "joined_at", "deposit", "verified", "lat"),
        output=build_overwrite_output(spark, output, schema=schema),
    )
    return read(spark, run_job(spark, document))


ACCOUNT_RECORDS_SQL = """
select id as account, money, timestamp::varchar as created_at,
       case when structtype is not null
            then {a: structtype.number1, b: structtype.number2, c: structtype.number3} end as codes,
       case when rootstructtype is not null
            then {detail: case when rootstructtype.nestedstructtype is not null
                               then {kind: rootstructtype.nestedstructtype.fieldtype} end} end as origin,
       arraytype as tags
from balances"""


def account_records(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write balances with columns and nested struct fields renamed to match the output schema."""
    schema = """account bigint, money string, created_at string, codes struct<a:string,b:string,c:string>,
        origin struct<detail:struct<kind:string>>, tags array<string>"""
    return read(
        spark,
        run_job(
            spark,
            job(
                table(tables, "balances"),
                output=build_overwrite_output(spark, output, schema=schema),
            ),
        ),
    )


VETTED_CONTACTS_SQL = """
select id, email, flags,
       case when id is null then 'id is null but declared not null'
            when try_cast(id as int) is null then 'id is out of range for int'
            when email is null then 'email is null but declared not null'
            when flags not between -32768 and 32767 then 'flags is out of range for smallint' end as fault
from profiles"""


def vetted_contacts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write contacts with narrower types, quarantining rows that violate the schema instead of failing.

    The result includes every profile: ``fault`` is null for valid rows and holds the error for quarantined rows.
    """
    output_dir = output or scratch_folder(spark, "contacts")
    schema = "id int not null, email string not null, flags smallint"
    quarantine_dir = f"{output_dir}/rejected"
    document = job(
        table(tables, "profiles"),
        select("id", "email", "flags"),
        output=build_overwrite_output(
            spark, f"{output_dir}/delivered", schema=schema, quarantine=quarantine_dir
        ),
    )
    valid_df = read(spark, run_job(spark, document))
    quarantined_df = spark.read.parquet(quarantine_dir).withColumnRenamed(
        ERROR_COLUMN, "fault"
    )
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True)


class SchemaCandidate(NamedTuple):
    """An output schema, and the condition on the rows that would be delivered under it."""

    schema: str
    rows: str = "true"


HOUSE_SCHEMA_CANDIDATES = {
    "same": SchemaCandidate("id bigint, city string"),
    "id_string": SchemaCandidate("id string, city string"),
    "too_few": SchemaCandidate("id bigint"),
    "too_many": SchemaCandidate("id bigint, city string, note string"),
    "id_double": SchemaCandidate("id double, city string"),
    "city_bigint": SchemaCandidate("id bigint, city bigint"),
    "id_int": SchemaCandidate("id int, city string"),
    "city_not_null": SchemaCandidate("id bigint, city string not null"),
    "city_not_null_filtered": SchemaCandidate(
        "id bigint, city string not null", rows="city IS NOT NULL"
    ),
}

TRY_HOUSE_SCHEMAS_SQL = """
select attempt, accepted, case when accepted then n else 0 end as rows_written from (
    select unnest(['same', 'id_string']) as attempt, true as accepted, (select count(*) from houses) as n
    union all select unnest(['too_few', 'too_many', 'id_double', 'city_bigint']), false, 0
    union all select 'id_int', count(try_cast(id as int)) = count(id), count(*) from houses
    union all select 'city_not_null', count(city) = count(*), count(*) from houses
    union all select 'city_not_null_filtered', true, count(city) from houses)"""


def try_house_schemas(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Check which candidate schemas are compatible with the houses table by attempting a write with each.

    Returns one row per ``attempt``, with an ``accepted`` flag and the row count read back from its output directory.
    An ``OutputError`` is logged and reported as a rejection; any other exception propagates.
    """
    base_dir = output or scratch_folder(spark, "trials")

    def try_write(name: str, candidate: SchemaCandidate) -> DataFrame:
        output_dir = f"{base_dir}/{name}"
        accepted = True
        output_config = {"path": output_dir, "schema": candidate.schema}
        try:
            run_job(
                spark,
                job(
                    table(tables, "houses"),
                    {"filter": candidate.rows},
                    output=output_config,
                ),
            )
        except OutputError as error:
            log.info("%s is refused: %s", name, error)
            accepted = False
        existing_dirs = [output_dir] if Location(spark, output_dir).exists() else []
        written_df = read_folders(spark, existing_dirs, candidate.schema)
        return written_df.select(F.lit(name), F.lit(accepted), F.count("*")).toDF(
            "attempt", "accepted", "rows_written"
        )

    return reduce(
        DataFrame.union,
        [
            try_write(name, candidate)
            for name, candidate in HOUSE_SCHEMA_CANDIDATES.items()
        ],
    )
