"""Reports and exports that combine several tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobloom.functions.text import parse_money
from jobloom.jobs.common import AMOUNT_SQL, read_table, get_bundled_document_path
from jobloom.operators.dedupe import keep_top_n, rank_top_n
from jobloom.operators.joins import join_using
from jobloom.plans.job import run_job
from jobloom.sinks.writer import Sink, write
from jobloom.sources.reader import read
from jobloom.storage import scratch_folder

TOP_OWNERS = 10

CURRENT_AMOUNTS_SQL = f"""
select id, amount from (select id, timestamp, {AMOUNT_SQL} as amount from balances)
where id is not null and amount is not null
qualify row_number() over (partition by id order by timestamp desc nulls last, amount desc) = 1"""


def get_current_amounts(balances_df: DataFrame) -> DataFrame:
    """Return the latest parseable amount for each id, breaking timestamp ties by highest amount."""
    valid_df = balances_df.select(
        "id", "timestamp", parse_money("money").alias("amount")
    ).dropna(subset=["id", "amount"])
    return keep_top_n(valid_df, ["id"], ["timestamp desc", "amount desc"]).drop(
        "timestamp"
    )


AMOUNTS_BY_AREA_SQL = f"""
with owned as (
    select distinct province, city, id, amount
    from houses join cities using (city) join ({CURRENT_AMOUNTS_SQL}) using (id))
select 'city' as level, province, city, count(*) as owners, sum(amount)::bigint as total from owned group by all
union all
select 'province', province, null, count(*), sum(amount)::bigint
from (select distinct province, id, amount from owned) group by province
union all
select 'all', null, null, count(*), coalesce(sum(amount), 0)::bigint from (select distinct id, amount from owned)"""


def amounts_by_area(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the number of owners and the sum of their current amounts per city, per province and overall.

    An owner is counted once in each area where they have a house, so totals are not additive across levels.
    """
    balances_df, houses_df, cities_df = _read_tables(
        spark, tables, "balances", "houses", "cities"
    )
    locations_df = join_using(
        houses_df.dropna(), cities_df.select("city", "province"), ["city"]
    ).distinct()
    owners_df = join_using(
        locations_df, get_current_amounts(balances_df), ["id"], salt=False
    )

    # Each owner has at most one row per registered city, so the join above and these windows have no key skew. They
    # also share the same partitioning. Flagging one row per owner and area lets every level use a plain sum.
    def is_first_owner_row(*area_cols: str):
        return (
            F.row_number().over(
                Window.partitionBy("id", *area_cols).orderBy("province", "city")
            )
            == 1
        )

    def build_area_key(level: str, province, city):
        return F.struct(
            F.lit(level).alias("level"), province.alias("province"), city.alias("city")
        )

    null_string = F.lit(None).cast("string")
    grand_total_key = build_area_key("all", null_string, null_string)
    area_keys = F.array(
        build_area_key("city", F.col("province"), F.col("city")),
        F.when(
            is_first_owner_row("province"),
            build_area_key("province", F.col("province"), null_string),
        ),
        F.when(is_first_owner_row(), grand_total_key),
    )
    exploded_df = owners_df.select(area_keys.alias("areas"), "amount").select(
        F.explode("areas").alias("area"), "amount"
    )
    default_total_df = spark.range(1, numPartitions=1).select(
        grand_total_key, F.lit(None)
    )
    report_df = (
        exploded_df.where(F.col("area").isNotNull())
        .union(
            default_total_df
        )  # Emit the grand total row even when there are no owners.
        .groupBy("area.level", "area.province", "area.city")
        .agg(
            F.count("amount").alias("owners"),
            F.zeroifnull(F.sum("amount")).alias("total"),
        )
    )
    return _write_and_reload(
        report_df, output or scratch_folder(spark, "areas"), "parquet"
    )


TOP_OWNERS_PER_CITY_SQL = f"""
select city, cast(row_number() over (partition by city order by amount desc, id) as int) as place, id, amount
from (select distinct id, city from houses where city is not null) join ({CURRENT_AMOUNTS_SQL}) using (id)
qualify place <= {TOP_OWNERS}"""


def top_owners_per_city(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten owners by current amount in each city, breaking ties by lowest id."""
    balances_df, houses_df = _read_tables(spark, tables, "balances", "houses")
    owners_df = join_using(
        houses_df.dropna().distinct(),
        get_current_amounts(balances_df),
        ["id"],
        salt=False,
    )
    ranked_df = rank_top_n(
        owners_df, ["city"], ["amount desc", "id"], TOP_OWNERS, "place"
    )
    return ranked_df.select("city", "place", "id", "amount")


FRIEND_DOCUMENTS_SQL = """
with names as (
    select id, list({firstname: firstname, lastname: lastname}
                    order by firstname nulls first, lastname nulls first) as names
    from (select distinct * from friends where id is not null) group by id),
homes as (
    select id, list({city: city, houses: houses} order by city) as homes
    from (select id, city, count(*) as houses from houses where city is not null group by all) group by id)
select id, names.names, coalesce(homes.homes, []) as homes from names left join homes using (id)"""


def friend_documents(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write one JSON document per friend, with their distinct names and house counts per city.

    Rows are deduplicated before ``collect_list``, so a task buffers no more data per id than its document contains.
    """
    friends_df, houses_df = _read_tables(spark, tables, "friends", "houses")
    names_df = friends_df.dropna(subset=["id"]).select(
        "id", F.struct("firstname", "lastname").alias("name")
    )
    counts_df = (
        names_df.unionByName(houses_df.dropna(), allowMissingColumns=True)
        .groupBy("id", "name", "city")
        .agg(F.count("*").alias("houses"))
    )
    home = F.when(F.col("city").isNotNull(), F.struct("city", "houses"))
    documents_df = (
        counts_df.groupBy("id")
        .agg(
            F.sort_array(F.collect_list("name")).alias("names"),
            F.sort_array(F.collect_list(home)).alias("homes"),
        )
        .where(F.size("names") > 0)
    )
    return _write_and_reload(
        documents_df, output or scratch_folder(spark, "documents"), "json"
    )


ORDERS_BY_REGION_SQL = """
select cast(year(o_orderdate) as int) as order_year, r_name, c_mktsegment, count(*) as order_count,
       count(distinct c_custkey) as customers, sum(o_totalprice) filter (isfinite(o_totalprice)) as revenue
from orders join customer on o_custkey = c_custkey join nation on c_nationkey = n_nationkey
join region on n_regionkey = r_regionkey
group by all"""


def orders_by_region(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write order counts, customer counts and revenue per year, region and market segment, partitioned by year."""
    parameters = {"tables": tables, "output": output or scratch_folder(spark, "orders")}
    return read(
        spark,
        run_job(
            spark, get_bundled_document_path("orders_by_region"), parameters=parameters
        ),
    )


def _read_tables(spark: SparkSession, tables: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables, name) for name in names]


def _write_and_reload(df: DataFrame, output_dir: str, file_format: str) -> DataFrame:
    return read(df.sparkSession, write(df, Sink(output_dir, file_format, "overwrite")))
