"""Jobs that join friends, houses, cities and balances, covering each join type."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobloom import settings
from jobloom.jobs.common import (
    AMOUNT,
    AMOUNT_SQL,
    columns,
    job,
    build_overwrite_output,
    select,
    table,
)
from jobloom.operators.changes import repeat_rows
from jobloom.plans.job import evaluate, preview, run_job
from jobloom.storage import scratch_folder

BALANCES_WITH_NAMES_SQL = """
select b.id, b.money, b.timestamp, f.firstname, f.lastname from balances b join friends f on b.id = f.id"""


def balances_with_names(spark: SparkSession, tables: str) -> DataFrame:
    """Inner join balances to friend names on id. The join key is skewed: one id has a large share of the records."""
    document = job(
        [table(tables, "balances"), table(tables, "friends")],
        {"join": "inner", "other": "friends", "on": "balances.id = friends.id"},
        {"drop": "friends.id"},
        select("id", "money", "timestamp", "firstname", "lastname"),
    )
    return evaluate(spark, document)


FRIENDS_WITH_ANY_HOUSES_SQL = """
select f.id, f.firstname, f.lastname, h.id as house_id, h.city from friends f left join houses h on f.id = h.id"""


def friends_with_any_houses(spark: SparkSession, tables: str) -> DataFrame:
    """Left join friends to houses on id. A friend with no house appears once."""
    document = job(
        [table(tables, "friends"), table(tables, "houses")],
        {"join": "left", "other": "houses", "on": "friends.id = houses.id"},
        select("friends.id", "firstname", "lastname", "houses.id AS house_id", "city"),
    )
    return evaluate(spark, document)


CITIES_WITH_ANY_HOUSES_SQL = """
select h.id, h.city as house_city, c.city, c.province from houses h right join cities c on h.city = c.city"""


def cities_with_any_houses(spark: SparkSession, tables: str) -> DataFrame:
    """Right join houses to registered cities on city. A city with no house appears once."""
    document = job(
        [table(tables, "houses"), table(tables, "cities")],
        {"join": "right", "other": "cities", "on": "houses.city = cities.city"},
        select("id", "houses.city AS house_city", "cities.city", "province"),
    )
    return evaluate(spark, document)


RECONCILE_FRIENDS_AND_HOUSES_SQL = """
select f.id as friend_id, f.firstname, f.lastname, h.id as house_id, h.city
from friends f full join houses h on f.id = h.id"""


def reconcile_friends_and_houses(spark: SparkSession, tables: str) -> DataFrame:
    """Full outer join friends and houses on id, keeping friends with no house and houses with no known owner."""
    document = job(
        [table(tables, "friends"), table(tables, "houses")],
        {"join": "full", "other": "houses", "on": "friends.id = houses.id"},
        select(
            "friends.id AS friend_id",
            "firstname",
            "lastname",
            "houses.id AS house_id",
            "city",
        ),
    )
    return evaluate(spark, document)


FRIENDS_EVER_OVERDRAWN_SQL = """
select * from friends f where exists (select 1 from balances b where b.id = f.id and starts_with(b.money, '-'))"""


def friends_ever_overdrawn(spark: SparkSession, tables: str) -> DataFrame:
    """Return friends with at least one balance whose ``money`` string starts with a minus sign, using a semi join."""
    document = job(
        [table(tables, "friends"), table(tables, "balances")],
        {
            "join": "semi",
            "other": "balances",
            "on": "friends.id = balances.id AND startswith(balances.money, '-')",
        },
    )
    return evaluate(spark, document)


ORPHANED_BALANCES_SQL = """
select id, money, timestamp from balances b where not exists (select 1 from friends f where f.id = b.id)"""


def orphaned_balances(spark: SparkSession, tables: str) -> DataFrame:
    """Return balance records with no matching friend, including those with a null id, using an anti join."""
    document = job(
        [table(tables, "balances"), table(tables, "friends")],
        {"join": "anti", "other": "friends", "on": "balances.id = friends.id"},
        select("id", "money", "timestamp"),
    )
    return evaluate(spark, document)


FRIEND_BAND_GRID_SQL = (
    "select f.id, f.lastname, m.* from friends f cross join money_bands m"
)


def friend_band_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Cross join friends and money bands. The small bands table is size-checked and broadcast to avoid a shuffle."""
    document = job(
        [table(tables, "friends"), table(tables, "money_bands")],
        {"join": "cross", "other": "money_bands", "on": "true"},
        select("id", "lastname", "band", "low_amount", "high_amount"),
    )
    return evaluate(spark, document)


BALANCES_IN_BANDS_SQL = f"""
select id, timestamp, amount, band
from (select *, {AMOUNT_SQL} as amount from balances)
left join money_bands
  on amount is not null and coalesce(low_amount <= amount, true) and coalesce(amount < high_amount, true)"""


def balances_in_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Left join each balance record to every band whose range contains its amount. A null bound means unbounded."""
    range_condition = {"value": "amount", "low": "low_amount", "high": "high_amount"}
    document = job(
        [table(tables, "balances"), table(tables, "money_bands")],
        *columns(amount=AMOUNT),
        {"join": "left", "other": "money_bands", "on": range_condition},
        select("id", "timestamp", "amount", "band"),
    )
    return evaluate(spark, document)


BALANCES_IN_ID_RANGES_SQL = """
select id, money, timestamp, range_id, reason from balances left join id_ranges on id between first_id and last_id"""


def balances_in_id_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Left join each balance record to every inclusive range containing its id, ignoring ranges with a null bound."""
    bounds_filter = [{"filter": "first_id IS NOT NULL AND last_id IS NOT NULL"}]
    range_condition = {
        "value": "id",
        "low": "first_id",
        "high": "last_id",
        "closed": True,
    }
    document = job(
        [
            table(tables, "balances"),
            table(tables, "id_ranges", transformations=bounds_filter),
        ],
        {"join": "left", "other": "id_ranges", "on": range_condition},
        select("id", "money", "timestamp", "range_id", "reason"),
    )
    return evaluate(spark, document)


BUCKETED_BALANCES_AND_HOUSES_SQL = (
    "select id, money, timestamp, city from balances join houses using (id)"
)


def bucketed_balances_and_houses(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write balances and houses as catalog tables bucketed by id, then join them without a shuffle.

    The tables are named ``balances_by_id`` and ``houses_by_id``, and are overwritten if they exist. If ``output`` is
    omitted, they are written to a scratch directory and their names get a unique suffix. ``buckets`` defaults to the
    number of shuffle partitions, with a minimum of two.
    """
    output_dir, suffix = (
        (output, "")
        if output
        else (scratch_folder(spark, "bucketed"), f"_{uuid.uuid4().hex}")
    )
    bucket_spec = {
        "bucketBy": "id",
        "buckets": buckets or max(settings.shuffle_partitions(spark), 2),
    }
    table_names = {name: f"{name}_by_id{suffix}" for name in ("balances", "houses")}
    for name, bucketed_name in table_names.items():
        run_job(
            spark,
            job(
                table(tables, name),
                output=build_overwrite_output(
                    spark, f"{output_dir}/{name}", table=bucketed_name, **bucket_spec
                ),
            ),
        )
    document = job(
        [
            {"alias": name, "table": bucketed_name}
            for name, bucketed_name in table_names.items()
        ],
        {
            "join": "inner",
            "other": "houses",
            "on": "balances.id = houses.id",
            "salt": False,
        },
        {"drop": "houses.id"},
        select("id", "money", "timestamp", "city"),
    )
    return evaluate(spark, document)


BALANCES_WITH_OWNER_AND_PLACE_SQL = """
select b.id, b.money, b.timestamp, f.lastname, h.city, c.province
from balances b join friends f on b.id = f.id left join houses h on f.id = h.id left join cities c on h.city = c.city"""


def balances_with_owner_and_place(spark: SparkSession, tables: str) -> DataFrame:
    """Inner join balances to friends, then left join the city and province of each house they own."""
    document = job(
        [table(tables, name) for name in ("balances", "friends", "houses", "cities")],
        {"join": "inner", "other": "friends", "on": "balances.id = friends.id"},
        {"join": "left", "other": "houses", "on": "friends.id = houses.id"},
        {"join": "left", "other": "cities", "on": "houses.city = cities.city"},
        select(
            "balances.id", "money", "timestamp", "lastname", "houses.city", "province"
        ),
    )
    return evaluate(spark, document)


OWNER_CITY_PAIRS_SQL = """
select a.id, a.city as city_a, b.city as city_b from houses a join houses b on a.id = b.id and a.city < b.city"""


def owner_city_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per pair of houses with the same owner in different cities.

    Houses are pre-aggregated by owner and city, so the self-join compares cities rather than individual houses.
    """
    count_by_city = [{"group": ["id", "city"], "agg": {"houses": "count(*)"}}]
    document = job(
        [
            table(tables, "houses", alias=alias, transformations=count_by_city)
            for alias in ("a", "b")
        ],
        {"join": "inner", "other": "b", "on": "a.id = b.id AND a.city < b.city"},
        select(
            "a.id",
            "a.city AS city_a",
            "b.city AS city_b",
            "a.houses * b.houses AS pairs",
        ),
    )
    return evaluate(spark, document, partial(repeat_rows, times="pairs")).drop("pairs")


FRIENDS_AND_PROFILES_SQL = """
select id, firstname, lastname, email, verified from friends full join profiles using (id)"""


def friends_and_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Full outer join friends and profiles, coalescing the join key into a single id column."""
    document = job(
        [table(tables, "friends"), table(tables, "profiles")],
        {"join": "full", "other": "profiles", "on": ["id"]},
        select("id", "firstname", "lastname", "email", "verified"),
    )
    return evaluate(spark, document)


HOUSES_MATCHED_TO_REGISTER_SQL = """
select h.id, h.city, lower(trim(h.city, ' ')) as city_key, c.city as registered_city, c.province
from houses h left join cities c on lower(trim(h.city, ' ')) = lower(c.city)"""


def houses_matched_to_register(spark: SparkSession, tables: str) -> DataFrame:
    """Left join houses to registered cities on the house's trimmed city name, ignoring case."""
    document = job(
        [
            table(tables, "houses"),
            table(
                tables, "cities", transformations=columns(register_key="lower(city)")
            ),
        ],
        *columns(city_key="lower(trim(city))"),
        {"join": "left", "other": "cities", "on": "city_key = cities.register_key"},
        select(
            "id",
            "houses.city",
            "city_key",
            "cities.city AS registered_city",
            "province",
        ),
    )
    return evaluate(spark, document)


def build_owners_document(tables: str, output: str) -> dict:
    """Build the job document that inner joins friends to their houses and writes the result to ``output``."""
    return job(
        [table(tables, "friends"), table(tables, "houses")],
        {"join": "inner", "other": "houses", "on": "friends.id = houses.id"},
        {"drop": "houses.id"},
        output={"path": output, "mode": "overwrite"},
    )


def preview_owners(
    spark: SparkSession, tables: str, output: str = "owners"
) -> DataFrame:
    """Preview up to 20 rows of the owners job without writing to ``output``."""
    return preview(spark, build_owners_document(tables, output))
