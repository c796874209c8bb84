"""Row-level transformations of the nested balances table. None of these jobs requires a shuffle."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.jobs.common import AMOUNT, AMOUNT_SQL, columns, job, select, table
from jobloom.plans.job import evaluate


def _transform_balances(spark: SparkSession, tables: str, *steps: dict) -> DataFrame:
    return evaluate(spark, job(table(tables, "balances", alias="b"), *steps))


WITHOUT_NESTED_COLUMNS_SQL = "select id, money, timestamp from balances"


def without_nested_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Drop the nested columns. Names are case-insensitive and may be alias-qualified; unknown names are ignored."""
    columns_to_drop = ["structtype", "b.rootstructtype", "ARRAYTYPE", "no_such_column"]
    return _transform_balances(
        spark, tables, *[{"drop": name} for name in columns_to_drop]
    )


WITH_SWAPPED_NAMES_SQL = """
select id as money, money as id, timestamp as created_at, structtype, rootstructtype, arraytype as myarray
from balances"""


def with_swapped_names(spark: SparkSession, tables: str) -> DataFrame:
    """Rename two columns and swap the names of two others in a single mapping."""
    mapping = {
        "id": "money",
        "money": "id",
        "timestamp": "created_at",
        "arraytype": "myarray",
    }
    return _transform_balances(spark, tables, {"rename": mapping})


FLATTENED_SQL = """
select id, money, timestamp, structtype.number1 as "structtype.number1", structtype.number2 as "structtype.number2",
       structtype.number3 as "structtype.number3"
from balances"""


def flattened(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten one level of nesting and keep only scalar columns, for consumers that cannot read structs or arrays."""
    return _transform_balances(spark, tables, {"flatten": 1})


PARSED_AMOUNTS_SQL = f"""
select id, timestamp, money, {AMOUNT_SQL} as amount,
       case when coalesce(money, '') = '' then 'missing' when amount is null then 'malformed'
            when amount < 0 then 'negative' when amount = 0 then 'zero' else 'positive' end as status
from balances"""


def parsed_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the money string into a number and add a status that distinguishes missing from malformed values."""
    return _transform_balances(
        spark,
        tables,
        select("id", "timestamp", "money"),
        *columns(
            amount=AMOUNT,
            status="""CASE WHEN money IS NULL OR money = '' THEN 'missing' WHEN amount IS NULL THEN 'malformed'
                           WHEN amount < 0 THEN 'negative' WHEN amount = 0 THEN 'zero' ELSE 'positive' END""",
        ),
    )


TAG_SUMMARIES_SQL = """
select id, timestamp, cast(len(arraytype) as int) as tag_count, arraytype[1] as first_tag, arraytype[-1] as last_tag,
       list_sort(list_distinct(arraytype)) as distinct_tags,
       len(list_filter(arraytype, lambda t: t = 'rent')) > 0 as has_rent,
       case when arraytype is not null then coalesce(list_aggregate(arraytype, 'string_agg', '|'), '') end as joined
from balances"""


def tag_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each record's tags: count, first and last tag, sorted distinct tags, rent flag and joined string.

    All derived columns are null when the array is null.
    """
    return _transform_balances(
        spark,
        tables,
        select("id", "timestamp", "arraytype AS tags"),
        *columns(
            tag_count="array_size(tags)",
            first_tag="try_element_at(tags, 1)",
            last_tag="try_element_at(tags, -1)",
            distinct_tags="sort_array(array_except(tags, array(NULL)))",
            has_rent="array_contains(distinct_tags, 'rent')",
            joined="array_join(tags, '|')",
        ),
        {"drop": "tags"},
    )


CLEANED_TAGS_SQL = """
select id, timestamp, clean_tags,
       cast(list_sum(list_transform(clean_tags, lambda t: length(t)) || [0]) as int) as total_chars,
       len(list_filter(clean_tags, lambda t: length(t) > 6)) > 0 as any_long,
       len(list_filter(clean_tags, lambda t: not regexp_full_match(t, '[a-z]+'))) = 0 as all_plain
from (select *, list_filter(list_transform(arraytype, lambda t: lower(trim(t, ' '))), lambda t: t <> '') as clean_tags
      from balances)"""


def cleaned_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Trim and lowercase each record's tags, drop null or empty ones, and add length and character checks."""
    return _transform_balances(
        spark,
        tables,
        select("id", "timestamp", "arraytype AS clean_tags"),
        *columns(
            clean_tags="filter(transform(clean_tags, tag -> lower(trim(tag))), tag -> tag <> '')",
            total_chars="length(array_join(clean_tags, ''))",
            any_long="exists(clean_tags, tag -> length(tag) > 6)",
            all_plain="NOT array_join(clean_tags, '') RLIKE '[^a-z]'",
        ),
    )


ONE_ROW_PER_TAG_SQL = """
select id, timestamp, cast(unnest(range(len(arraytype))) as int) as position, unnest(arraytype) as tag from balances
union all
select id, timestamp, null, null from balances where coalesce(len(arraytype), 0) = 0"""


def one_row_per_tag(spark: SparkSession, tables: str) -> DataFrame:
    """Explode tags into rows with their zero-based position. Records without tags still produce one row."""
    return _transform_balances(
        spark,
        tables,
        {"col": ["position", "tag"], "value": "posexplode_outer(arraytype)"},
        select("id", "timestamp", "position", "tag"),
    )
