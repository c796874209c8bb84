"""Data warehouse jobs: incremental loads, a star schema, snapshots, wide tables and data quality audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.time import utc_date
from jobloom.jobs.common import (
    AMOUNT,
    AMOUNT_SQL,
    KIND,
    columns,
    job,
    read_table,
    build_overwrite_output,
    get_bundled_document_path,
    table,
)
from jobloom.operators.dimensions import Dimension
from jobloom.operators.snapshots import month_end_snapshots
from jobloom.plans.audit import run_audit
from jobloom.plans.incremental import run_incremental
from jobloom.plans.job import run_job, write_output
from jobloom.sources.reader import read
from jobloom.storage import scratch_folder

ACCOUNT_KINDS = [
    "current",
    "savings",
    "joint",
    "loan",
    "deposit",
    "pension",
    "credit",
    "escrow",
]


def load_friend_updates(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Append updates not yet loaded from new ``batch_no=N`` JSON Lines partitions and return the full load log."""
    parameters = {"arrivals": input_dir, "output": f"{output}/updates"}
    load_log_df = run_incremental(
        spark,
        get_bundled_document_path("friend_updates_load"),
        state=f"{output}/state",
        parameters=parameters,
    )
    return load_log_df.drop("folder")


OWNER_STAR_SQL = """
with loaded as (
    select id, min(load_no) as load_no
    from (select id, 1 as load_no from prior_houses union all select id, 2 from houses)
    where id is not null group by id),
owners as (select row_number() over (order by load_no, id) as owner_key, * from loaded union all select 0, null, null),
facts as (select coalesce(owner_key, 0) as fact_key, timestamp from balances left join owners using (id))
select owner_key, id, load_no, count(fact_key) as records, max(timestamp) as last_timestamp
from owners left join facts on fact_key = owner_key group by all"""


def owner_star(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the owner dimension from ``prior_houses`` and ``houses``, and write balances as the fact table.

    Returns each owner with their fact row count and latest fact timestamp. Surrogate key 0 is the unknown member,
    used for balances with no matching owner.
    """
    output_dir = output or scratch_folder(spark, "star")
    owner_dim = Dimension(
        spark, f"{output_dir}/owners", natural="id", surrogate="owner_key"
    )
    for load_no, table_name in enumerate(("prior_houses", "houses"), 1):
        owner_dim.load(read_table(spark, tables, table_name), load_no)
    write_result = write_output(
        owner_dim.keyed(read_table(spark, tables, "balances")),
        build_overwrite_output(spark, f"{output_dir}/balances"),
    )
    facts_by_owner = read(spark, write_result).groupBy("owner_key")
    activity_df = facts_by_owner.agg(
        F.count("*").alias("records"), F.max("timestamp").alias("last_timestamp")
    )
    return owner_dim.read().join(activity_df, "owner_key", "left").fillna(0, "records")


MONTH_END_BALANCES_SQL = f"""
with used as (
    select id, timestamp, amount, date_trunc('month', date '1970-01-01' + (timestamp // 86400)::int) as month
    from (select *, {AMOUNT_SQL} as amount from balances where timestamp between 1 and 253402300799)
    where id is not null and amount is not null),
closed as (
    select id, ends.month, amount as closing, used.month < ends.month as carried
    from used join (select distinct month from used) ends on used.month <= ends.month
    qualify row_number() over (partition by id, ends.month order by timestamp desc, amount desc) = 1)
select id, year(month)::int as utc_year, month(month)::int as utc_month, closing, carried,
       closing - lag(closing) over (partition by id order by month) as change
from closed"""


def month_end_balances(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each id's closing balance per UTC month, forward-filling months in which the id has no records."""

    def build_snapshots(balances_df: DataFrame) -> DataFrame:
        snapshots_df = month_end_snapshots(
            balances_df, ["id"], utc_date("timestamp"), "timestamp", "amount"
        )
        year = F.year("month").alias("utc_year")
        month = F.month("month").alias("utc_month")
        return snapshots_df.select("id", year, month, "closing", "carried", "change")

    document = job(
        table(tables, "balances"),
        *columns(amount=AMOUNT),
        {"filter": "id IS NOT NULL AND amount IS NOT NULL AND timestamp > 0"},
        output=build_overwrite_output(
            spark, output, partitionBy=["utc_year", "utc_month"]
        ),
    )
    return read(spark, run_job(spark, document, build_snapshots))


ACCOUNTS_BY_KIND_SQL = f"""
select id, {", ".join(f"max(amount) filter (kind = '{kind}') as {kind}_amount" for kind in ACCOUNT_KINDS)},
       (sum(amount) filter (kind is null or kind not in {tuple(ACCOUNT_KINDS)}))::bigint as other_amount
from (select * from (select id, timestamp, {KIND} as kind, {AMOUNT_SQL} as amount from balances)
      where id is not null and amount is not null
      qualify row_number() over (partition by id, kind order by timestamp desc nulls last, amount desc) = 1)
group by id"""


def accounts_by_kind(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each id's latest amounts pivoted by account kind, summing unlisted kinds into ``other_amount``."""
    document = job(
        table(tables, "balances"),
        {"select": ["id", "timestamp", f"{KIND} AS kind", f"{AMOUNT} AS amount"]},
        {"filter": "id IS NOT NULL AND amount IS NOT NULL"},
        {"dedupe": ["id", "kind"], "order": ["timestamp desc", "amount desc"]},
        {
            "pivot": "kind",
            "values": ACCOUNT_KINDS,
            "rest": "other",
            "by": "id",
            "cells": {"amount": "sum(amount)"},
        },
        output=build_overwrite_output(spark, output),
    )
    return read(spark, run_job(spark, document))


QUALITY_REPORT_SQL = f"""
with judged as (
    select 'id_filled' as rule, id, id is null as breaks from friends
    union all select 'id_unique', id, count(id) over (partition by id) > 1 from friends
    union all select 'owner_known', id, id is not null and not exists (from friends f where f.id = h.id) from houses h
    union all select 'city_registered', id, city is not null and city not in (select city from cities) from houses
    union all select 'money_readable', id, money is not null and {AMOUNT_SQL} is null from balances
    union all select 'versions_agree', id, id is not null and timestamp is not null and money is not null
                     and count(distinct money) over (partition by id, timestamp) > 1 from balances)
select rule, count(*) as checked, count(*) filter (breaks) as broken, count(distinct id) filter (breaks) as ids
from judged group by rule"""


def quality_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the data quality checks in ``documents/quality_audit.json`` and write the failing rows and the report."""
    parameters = {"tables": tables, "output": output or scratch_folder(spark, "audit")}
    return run_audit(
        spark, get_bundled_document_path("quality_audit"), parameters=parameters
    )
