"""Jobs that deduplicate and rank records in tables with multiple versions per key."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.jobs.common import columns, job, select, table
from jobloom.operators.dedupe import dedupe
from jobloom.operators.reshape import flatten_structs, rename_columns
from jobloom.plans.job import evaluate, run_job
from jobloom.sources.reader import read
from jobloom.storage import scratch_folder

_LATEST_PER_ID = {"dedupe": "id", "order": "timestamp desc"}
_SELECT_SCALAR_COLUMNS = select("id", "money", "timestamp")


def get_latest_balances(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest record per id with all its columns, breaking timestamp ties arbitrarily."""
    return evaluate(spark, job(table(tables, "balances"), _LATEST_PER_ID))


LATEST_BALANCES_WITH_TIES_SQL = """
select * from balances qualify rank() over (partition by id order by timestamp desc nulls last) = 1"""


def latest_balances_with_ties(spark: SparkSession, tables: str) -> DataFrame:
    """Return all records tied for the latest timestamp per id."""
    return evaluate(
        spark, job(table(tables, "balances"), {**_LATEST_PER_ID, "ranking": "rank"})
    )


def get_earliest_balances(spark: SparkSession, tables: str) -> DataFrame:
    """Return the single earliest record per id. Null timestamps sort first."""
    return evaluate(
        spark,
        job(
            table(tables, "balances"),
            _SELECT_SCALAR_COLUMNS,
            {"dedupe": "id", "order": "timestamp asc"},
        ),
    )


def flag_duplicate_balances(spark: SparkSession, tables: str) -> DataFrame:
    """Number all records per id, latest first, and flag whether ``get_latest_balances`` would keep or drop each."""
    return evaluate(
        spark,
        job(
            table(tables, "balances"),
            _SELECT_SCALAR_COLUMNS,
            {**_LATEST_PER_ID, "debug": True},
        ),
    )


BALANCE_VERSION_NUMBERS_SQL = """
select id, money, timestamp, cast(dense_rank() over (partition by id order by timestamp desc nulls last) as int) as _rn,
       case when _rn = 1 then 'keep' else 'drop' end as keep_record
from balances"""


def balance_version_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each record a version number per id using ``dense_rank``, latest first. Ties share a version."""
    rank_step = {**_LATEST_PER_ID, "ranking": "dense_rank", "debug": True}
    return evaluate(
        spark, job(table(tables, "balances"), _SELECT_SCALAR_COLUMNS, rank_step)
    )


def deduplicate_friends(spark: SparkSession, tables: str) -> DataFrame:
    """Keep one arbitrary row per id. The deduplication key defaults to the first column, which is id."""
    return evaluate(spark, job(table(tables, "friends")), dedupe)


def get_latest_update_per_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest update per friend and batch, breaking timestamp ties arbitrarily."""
    dedupe_step = {"dedupe": ["id", "batch_no"], "order": "timestamp desc"}
    return evaluate(spark, job(table(tables, "friend_updates"), dedupe_step))


UPDATES_OF_NEWEST_BATCH_SQL = """
select * from friend_updates qualify dense_rank() over (partition by id order by batch_no desc) = 1"""


def updates_of_newest_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Return all updates for each friend from the latest batch that contains their id."""
    dedupe_step = {"dedupe": "id", "order": "batch_no desc", "ranking": "dense_rank"}
    return evaluate(spark, job(table(tables, "friend_updates"), dedupe_step))


OLDEST_BALANCES_BY_RULE_SQL = """
select 'cumulative' as rule, id, money, timestamp from balances
qualify cume_dist() over (partition by id order by timestamp desc nulls last) = 1
union all
select 'relative', id, money, timestamp from balances
qualify percent_rank() over (partition by id order by timestamp desc nulls last) = 1"""


def oldest_balances_by_rule(spark: SparkSession, tables: str) -> DataFrame:
    """Return the oldest records per id: those where ``cume_dist`` or ``percent_rank`` is 1, ordered latest first.

    The ``cumulative`` rule (``cume_dist``) keeps all records tied for oldest. The ``relative`` rule (``percent_rank``)
    keeps the oldest record only if it has no ties and the id has more than one record.
    """

    def dedupe_by_rule(rule: str, ranking: str) -> DataFrame:
        steps = [
            _SELECT_SCALAR_COLUMNS,
            {**_LATEST_PER_ID, "ranking": ranking},
            select(f"'{rule}' AS rule", "*"),
        ]
        return evaluate(spark, job(table(tables, "balances"), *steps))

    return dedupe_by_rule("cumulative", "cume_dist").union(
        dedupe_by_rule("relative", "percent_rank")
    )


FLAT_LATEST_BALANCES_SQL = """
select id, money, timestamp as created_at, structtype.number1, cast(len(arraytype) as int) as tag_count
from balances where id is not null and money is not null
qualify rank() over (partition by id order by timestamp desc nulls last) = 1"""


def flat_latest_balances(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a flattened extract of each id's latest records with non-null ``money``.

    The job document is extended with Python transformations.
    """
    output_config = {
        "path": output or scratch_folder(spark, "extract"),
        "mode": "overwrite",
    }
    write_result = run_job(
        spark,
        job(
            table(tables, "balances"),
            *columns(tag_count="array_size(arraytype)"),
            output=output_config,
        ),
        lambda df: df.dropna(subset=["id", "money"]),
        partial(dedupe, partition_col="id", order_col="timestamp", window_func=F.rank),
        flatten_structs,
        partial(
            rename_columns,
            mapping={"timestamp": "created_at", "structtype.number1": "number1"},
        ),
        lambda df: df.select("id", "money", "created_at", "number1", "tag_count"),
    )
    return read(spark, write_result)
