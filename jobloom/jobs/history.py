"""Jobs that track records over time: running aggregates, snapshot diffs and upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.jobs.common import (
    AMOUNT,
    AMOUNT_SQL,
    KIND,
    columns,
    job,
    read_table,
    select,
    table,
)
from jobloom.operators.as_of import join_as_of
from jobloom.operators.changes import diff_rows, build_validity_periods
from jobloom.plans.job import evaluate
from jobloom.sinks.keyed_table import KeyedTable
from jobloom.storage import scratch_folder

SECONDS_PER_WEEK = 604800

RUNNING_BALANCE_FIGURES_SQL = f"""
select id, timestamp, amount,
       count(*) over so_far as records_so_far,
       max(amount) over so_far as peak_so_far,
       count(*) over (timeline range between {SECONDS_PER_WEEK - 1} preceding and current row) as records_last_week,
       max(timestamp) over (timeline range between unbounded preceding and 1 preceding) as previous_timestamp
from (select *, {AMOUNT_SQL} as amount from balances where id is not null and timestamp is not null)
window timeline as (partition by id order by timestamp::hugeint),
       so_far as (partition by id order by timestamp)"""


def running_balance_figures(spark: SparkSession, tables: str) -> DataFrame:
    """Add the per-id running count and maximum, rolling 7-day count and previous timestamp to timestamped records."""
    aggregations = {
        "records_so_far": "count",
        "peak_so_far": {"max": "amount"},
        "records_last_week": {"count_within": SECONDS_PER_WEEK},
        "previous_timestamp": "previous_time",
    }
    document = job(
        table(tables, "balances"),
        {"filter": "id IS NOT NULL"},
        *columns(amount=AMOUNT),
        select("id", "timestamp", "amount"),
        {"running": aggregations, "by": "id", "time": "timestamp"},
    )
    return evaluate(spark, document)


RUNNING_TOTALS_PER_KIND_SQL = f"""
select kind, timestamp, amount, cast(sum(amount) over so_far as bigint) as total_so_far,
       min(amount) over so_far as lowest_so_far
from (select {KIND} as kind, timestamp, {AMOUNT_SQL} as amount from balances where timestamp is not null)
window so_far as (partition by kind order by timestamp)"""


def running_totals_per_kind(spark: SparkSession, tables: str) -> DataFrame:
    """Add the running total and running minimum amount per account kind to timestamped records.

    ``kind`` has low cardinality, so a standard window would send most of the table to a single task.
    """
    aggregations = {
        "total_so_far": {"sum": "amount"},
        "lowest_so_far": {"min": "amount"},
    }
    document = job(
        table(tables, "balances"),
        *columns(kind=KIND, amount=AMOUNT),
        select("kind", "timestamp", "amount"),
        {"running": aggregations, "by": "kind", "time": "timestamp"},
    )
    return evaluate(spark, document)


HOUSE_CHANGES_SQL = """
select 'added' as change, * from (select * from houses except all select * from prior_houses)
union all
select 'removed', * from (select * from prior_houses except all select * from houses)"""


def house_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rows added and removed between the prior and current house snapshots."""
    return diff_rows(
        *(read_table(spark, tables, name) for name in ("houses", "prior_houses"))
    )


LAST_NAME_HISTORY_SQL = """
with states as (
    select id, timestamp, max(lastname) as lastname from friend_updates
    where id is not null and timestamp is not null group by all),
starts as (
    select * from states window w as (partition by id order by timestamp)
    qualify row_number() over w = 1 or lastname is distinct from lag(lastname) over w)
select id, cast(row_number() over w as int) as version, lastname, lag(lastname) over w as previous_lastname,
       timestamp as valid_from, lead(timestamp) over w as valid_to
from starts window w as (partition by id order by timestamp)"""


def last_name_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build an SCD Type 2 history of each friend's last name, handling late-arriving and duplicate updates."""
    updates_df = read_table(spark, tables, "friend_updates").where(
        F.col("id").isNotNull()
    )
    return build_validity_periods(updates_df, ["id"], "timestamp", "lastname")


BALANCES_WITH_NAME_AT_THE_TIME_SQL = """
with names as (
    select id, timestamp as name_since, max(lastname) as lastname from friend_updates
    where id is not null and timestamp is not null group by all)
select b.id, b.money, b.timestamp, n.name_since, n.lastname
from balances b asof left join names n on b.id = n.id and b.timestamp >= n.name_since"""


def balances_with_name_at_the_time(spark: SparkSession, tables: str) -> DataFrame:
    """Left join each balance record to its owner's last name as of the record's timestamp."""
    balances_df = read_table(spark, tables, "balances").select(
        "id", "money", "timestamp"
    )
    names_df = read_table(spark, tables, "friend_updates").select(
        "id", F.col("timestamp").alias("name_since"), "lastname"
    )
    return join_as_of(
        balances_df, names_df, ["id"], time="timestamp", since="name_since"
    )


MERGED_FRIENDS_SQL = """
select * from (
    select id, firstname, lastname, null::bigint as timestamp, false as updated from friends
    union all
    select id, firstname, lastname, timestamp, true from friend_updates)
where id is not null
qualify row_number() over (
    partition by id
    order by updated desc, timestamp desc nulls last, lastname desc nulls last, firstname desc nulls last) = 1"""


def merge_friend_updates(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write friends deduplicated by id, then upsert the updates one batch at a time.

    Updates take precedence over original rows and newer updates over older ones, with names as tie-breakers. The merge
    is therefore idempotent: rerunning on the same ``output``, e.g. after an interruption, leaves merged data unchanged.
    """
    order_by = ["updated desc", "timestamp desc", "lastname desc", "firstname desc"]
    target_table = KeyedTable(
        spark, output or scratch_folder(spark, "friends"), ["id"], order_by
    )
    friends_df, updates_df = (
        read_table(spark, tables, name).where(F.col("id").isNotNull())
        for name in ("friends", "friend_updates")
    )
    target_table.merge(
        friends_df.withColumns(
            {"timestamp": F.lit(None).cast("long"), "updated": F.lit(False)}
        )
    )
    for (batch_no,) in sorted(updates_df.select("batch_no").distinct().collect()):
        target_table.merge(
            updates_df.where(F.col("batch_no") == batch_no)
            .drop("batch_no")
            .withColumn("updated", F.lit(True))
        )
    return target_table.read()
