"""Jobs that export a table to a different format, schema or layout. Each job reads its output back and returns it.

If ``output`` is omitted, they write to a temporary directory that exists for the lifetime of the application.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.jobs.common import SCHEMAS, columns, job, build_overwrite_output, table
from jobloom.operators.reshape import rename_columns
from jobloom.plans.chain import run_jobs
from jobloom.plans.job import evaluate, read_inputs, run_job, writing_to
from jobloom.sources.arrow_dataset import ArrowDataset
from jobloom.sources.reader import read
from jobloom.storage import scratch_folder

ALL_BALANCES_SQL = "select * from balances"
ALL_FRIENDS_SQL = "select * from friends"

# At the default compression level, gzip takes longer than the rest of the export combined.
_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def balances_as_json_and_orc(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Losslessly convert the nested balances table to compressed JSON Lines, then to ORC."""
    folder = output or scratch_folder(spark, "export")
    json_spec = {"path": f"{folder}/json", "format": "json", "options": _FAST_GZIP}
    orc_spec = {
        "path": f"{folder}/orc",
        "format": "orc",
        "options": {"orc.dictionary.implementation": "hash"},
    }
    documents = [
        job(table(tables, "balances"), output={**json_spec, "mode": "overwrite"}),
        job(
            {**json_spec, "alias": "lines", "schema": SCHEMAS["balances"]},
            output={**orc_spec, "mode": "overwrite"},
        ),
    ]
    run_jobs(spark, documents)
    return evaluate(
        spark, job({**orc_spec, "alias": "converted", "schema": SCHEMAS["balances"]})
    )


def friends_through_connector(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write friends to a custom data source registered on the session and configured via options, like a database."""
    spark.dataSource.register(ArrowDataset)
    connector = {
        "format": ArrowDataset.name(),
        "options": {"dataset": output or scratch_folder(spark, "export")},
    }
    run_job(
        spark, job(table(tables, "friends"), output={**connector, "mode": "overwrite"})
    )
    return evaluate(spark, job({**connector, "alias": "copy"}))


# By default, Spark's CSV writer trims values and its reader treats every line break as the end of a record.
_EXACT_CSV = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
}

HOUSES_AS_BARE_CSV_SQL = (
    "select id::varchar as _c0, nullif(city, '') as _c1 from houses"
)


def houses_as_bare_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export houses as headerless CSV and read them back without a schema, as string columns ``_c0`` and ``_c1``."""
    target = build_overwrite_output(spark, output, format="csv", options=_EXACT_CSV)
    run_job(spark, job(table(tables, "houses"), output=target))
    source = {
        "alias": "bare",
        "format": "csv",
        "path": target["path"],
        "emptySchema": "_c0 string, _c1 string",
        "options": _EXACT_CSV,
    }
    return evaluate(spark, job(source))


def friends_as_exact_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export friends as compressed, semicolon-delimited CSV that round-trips names with special characters.

    Nulls are written as empty fields and empty strings as a pair of quotes. Spark's reader only distinguishes them
    when given a different ``nullValue``, so use a random sentinel that will not match any name.
    """
    options = {**_EXACT_CSV, **_FAST_GZIP, "sep": ";", "header": True}
    target = build_overwrite_output(spark, output, format="csv", options=options)
    run_job(spark, job(table(tables, "friends"), output=target))
    source = {
        "alias": "exported",
        "format": "csv",
        "path": target["path"],
        "schema": SCHEMAS["friends"],
        "options": {**options, "nullValue": uuid.uuid4().hex},
    }
    return evaluate(spark, job(source))


BALANCES_BY_MONTH_SQL = """
select year(day)::int as utc_year, month(day)::int as utc_month, count(*) as records, count(distinct id) as ids,
       min(timestamp) as first_timestamp, max(timestamp) as last_timestamp
from (select *, case when timestamp between 0 and 253402300799 then timestamp // 86400 end as day_number,
             date '1970-01-01' + day_number::int as day
      from balances)
group by all"""


def balances_by_month(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write all balances partitioned by UTC year and month, and return summary statistics for each partition."""
    document = job(
        table(tables, "balances"),
        *columns(
            utc_year="year(utc_date(timestamp))", utc_month="month(utc_date(timestamp))"
        ),
        output=build_overwrite_output(
            spark, output, partitionBy=["utc_year", "utc_month"], rebalance="auto"
        ),
    )
    written = run_job(spark, document)
    aggregations = {
        "records": "count(*)",
        "ids": "count(DISTINCT id)",
        "first_timestamp": "min(timestamp)",
        "last_timestamp": "max(timestamp)",
    }
    source = {
        "alias": "stored",
        "format": "parquet",
        "path": written.paths,
        "schema": written.schema.jsonValue(),
    }
    return evaluate(
        spark, job(source, {"group": ["utc_year", "utc_month"], "agg": aggregations})
    )


def export_houses_with_audit_columns(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export houses with a surrogate key, source file and load timestamp. The keys have gaps but need no shuffle."""
    audit_steps = columns(
        row_key="monotonically_increasing_id()",
        source_file="input_file_name()",
        loaded_at="current_timestamp()",
    )
    return read(
        spark,
        run_job(
            spark,
            job(
                table(tables, "houses"),
                *audit_steps,
                output=build_overwrite_output(spark, output),
            ),
        ),
    )


def build_houses_copy_document(tables: str, output: str, **overrides) -> dict:
    """Build a job that copies houses to a Parquet directory. ``overrides`` sets additional keys in the output spec."""
    return job(table(tables, "houses"), output={"path": output, **overrides})


def build_city_reload_document(tables: str, output: str) -> dict:
    """Build a job that overwrites only the city partitions present in the incoming houses data."""
    write_options = {"partitionOverwriteMode": "dynamic"}
    return build_houses_copy_document(
        tables, output, mode="overwrite", partitionBy="city", options=write_options
    )


def build_registered_houses_document(tables: str, output: str) -> dict:
    """Build a job that inner joins houses to the cities lookup table and overwrites ``output`` with the result."""
    return job(
        [table(tables, "houses"), table(tables, "cities")],
        {"join": "inner", "other": "cities", "on": "houses.city = cities.city"},
        {"drop": "cities.city"},
        output={"path": output, "mode": "overwrite"},
    )


HOUSES_BY_DELIVERY_SQL = """
select id as owner_id, city, 'prior' as delivery from prior_houses union all select id, city, 'current' from houses"""


def houses_by_delivery(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Append the prior and current house snapshots to one dataset, using two transform chains that share a writer."""
    folder = output or f"{scratch_folder(spark, 'export')}/houses"
    append_to_output = writing_to(
        {"path": folder, "mode": "append", "partitionBy": "delivery"}
    )
    for table_name, delivery in (("prior_houses", "prior"), ("houses", "current")):
        output_df = (
            read_inputs(spark, table(tables, table_name))[table_name]
            .transform(rename_columns, {"id": "owner_id"})
            .withColumn("delivery", F.lit(delivery))
            .transform(append_to_output)
        )
    return output_df
