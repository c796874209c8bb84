"""Jobs that aggregate houses and balances using a declarative group step."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.text import parse_money
from jobloom.jobs.common import (
    AMOUNT,
    AMOUNT_SQL,
    DAY_SQL,
    KIND,
    columns,
    job,
    select,
    table,
)
from jobloom.plans.job import evaluate, run_job
from jobloom.storage import scratch_folder

# Sketches with 2^14 entries have a standard error of 0.8%, about one sixth of the 5% error tolerance for estimates.
SKETCH_BITS = 14

HOUSES_PER_CITY_SQL = "select city, count(*) as count from houses group by city"


def houses_per_city(spark: SparkSession, tables: str) -> DataFrame:
    """Count houses per city, without normalizing city names."""
    return evaluate(
        spark,
        job(table(tables, "houses"), {"group": "city", "agg": {"count": "count(*)"}}),
    )


CITY_GROWTH_SQL = """
select city, count(*) filter (not is_prior) as houses, count(*) filter (is_prior) as prior_houses,
       count(*) filter (not is_prior) - count(*) filter (is_prior) as growth
from (select city, false as is_prior from houses union all select city, true from prior_houses) group by city"""


def city_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Compare house counts per city between the current and prior snapshots, using a union to avoid a full join."""
    document = job(
        [
            table(tables, "houses", transformations=columns(is_prior="false")),
            table(tables, "prior_houses", transformations=columns(is_prior="true")),
        ],
        {"union": "prior_houses"},
        {
            "group": "city",
            "agg": {
                "houses": "count_if(NOT is_prior)",
                "prior_houses": "count_if(is_prior)",
            },
        },
        *columns(growth="houses - prior_houses"),
    )
    return evaluate(spark, document)


AMOUNT_STATISTICS_SQL = f"""
select {KIND} as kind, structtype.number1, count(*) as records, count(amount) as amounts,
       cast(sum(amount) as bigint) as total, min(amount) as smallest, max(amount) as largest, avg(amount) as mean,
       median(amount::double) as median, stddev_samp(amount) as spread
from (select *, {AMOUNT_SQL} as amount from balances) group by all"""


def amount_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact amount statistics, including the median, per account kind and ``number1`` code."""
    aggregations = {
        "records": "count(*)",
        "amounts": "count(amount)",
        "total": "sum(amount)",
        "smallest": "min(amount)",
        "largest": "max(amount)",
        "mean": "avg(amount)",
        "median": "median(amount)",
        "spread": "stddev_samp(amount)",
    }
    document = job(
        table(tables, "balances"),
        *columns(amount=AMOUNT),
        {"group": {"kind": KIND, "number1": "structtype.number1"}, "agg": aggregations},
    )
    return evaluate(spark, document)


AMOUNTS_BY_BAND_AND_SIZE_SQL = f"""
select band, 'money' || length(abs(amount)::varchar) as size, count(*) as records,
       count(*) filter (amount % 100 = 0) as round_records, sum(amount)::bigint as total,
       median(amount::double) as median
from (select {AMOUNT_SQL} as amount from balances)
join money_bands on amount is not null and coalesce(low_amount <= amount, true) and coalesce(amount < high_amount, true)
group by all"""


def digit_count(number: Column) -> Column:
    """Return the number of decimal digits in an integer, ignoring its sign."""
    return F.length(F.ltrim(number.cast("string"), F.lit("-")))


def amounts_by_band_and_size(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate amounts by money band and digit count, using custom functions in SQL expressions."""
    join_expr = "coalesce(low_amount <= amount(money), true) AND coalesce(amount(money) < high_amount, true)"
    aggregations = {
        "records": "count(*)",
        "round_records": "count(CASE WHEN amount(money) % 100 = 0 THEN 1 END)",
        "total": "sum(amount(money))",
        "median": "median(amount(money))",
    }
    document = job(
        [table(tables, "balances"), table(tables, "money_bands")],
        {"filter": "amount(money) IS NOT NULL"},
        {"join": "inner", "other": "money_bands", "on": join_expr},
        {
            "group": {
                "band": "band",
                "size": "concat('money', cast(digits(amount(money)) AS string))",
            },
            "agg": aggregations,
        },
    )
    return evaluate(
        spark, document, functions={"amount": parse_money, "digits": digit_count}
    )


BALANCES_PROFILE_SQL = """
select count(*) as records, count(*) - count(id) as null_ids, count(*) - count(money) as null_money,
       count(*) - count(timestamp) as null_timestamps, min(timestamp) as first_timestamp,
       max(timestamp) as last_timestamp, cast(coalesce(sum(len(arraytype)), 0) as bigint) as tags
from balances"""


def balances_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return a single-row profile of the balances table: row count, null counts, time range and tag count."""
    aggregations = {
        "records": "count(*)",
        "null_ids": "count_if(id IS NULL)",
        "null_money": "count_if(money IS NULL)",
        "null_timestamps": "count_if(timestamp IS NULL)",
        "first_timestamp": "min(timestamp)",
        "last_timestamp": "max(timestamp)",
        "tags": "coalesce(sum(array_size(arraytype)), 0)",
    }
    return evaluate(spark, job(table(tables, "balances"), {"agg": aggregations}))


DISTINCT_COUNTS_SQL = f"""
select {KIND} as kind, count(*) as records, count(distinct id) as ids, count(distinct money) as money_texts,
       count(distinct (id, timestamp)) filter (id is not null and timestamp is not null) as versions
from balances group by all"""


def distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact distinct counts of ids, money strings and versions per kind.

    Spark shuffles by both kind and value, so a large kind does not cause skew.
    """
    aggregations = {
        "records": "count(*)",
        "ids": "count(DISTINCT id)",
        "money_texts": "count(DISTINCT money)",
        "versions": "count(DISTINCT id, timestamp)",
    }
    return evaluate(
        spark,
        job(table(tables, "balances"), {"group": {"kind": KIND}, "agg": aggregations}),
    )


def estimate_ids_per_code(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct ids per ``number1`` code using a Theta sketch, which has bounded size and ignores duplicates."""
    aggregations = {
        "records": "count(*)",
        "approx_ids": f"theta_sketch_estimate(theta_sketch_agg(id, {SKETCH_BITS}))",
    }
    return evaluate(
        spark,
        job(
            table(tables, "balances"),
            {"group": "structtype.number1", "agg": aggregations},
        ),
    )


def estimate_amount_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per kind, with a rank error of at most 0.1%."""
    aggregations = {
        "amounts": "count(amount)",
        "quantiles": "percentile_approx(amount, array(0.5, 0.9, 0.99), 5000)",
    }
    document = job(
        table(tables, "balances"),
        *columns(amount=AMOUNT),
        {"group": {"kind": KIND}, "agg": aggregations},
        {"filter": "amounts > 0"},
        select(
            "kind",
            "amounts",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        ),
    )
    return evaluate(spark, document)


def build_daily_sketches_document(tables: str, sketches_path: str) -> dict:
    """Build a job that writes the row count and a mergeable HyperLogLog sketch of the ids per kind and day."""
    return job(
        table(tables, "balances"),
        {"filter": "id IS NOT NULL AND timestamp IS NOT NULL"},
        {
            "group": {"kind": KIND, "day": "epoch_day(timestamp)"},
            "agg": {"records": "count(*)", "ids": f"hll_sketch_agg(id, {SKETCH_BITS})"},
        },
        output={"path": sketches_path, "mode": "overwrite"},
    )


def merge_daily_sketches(spark: SparkSession, sketches_path: str) -> DataFrame:
    """Roll up the stored daily sketches into day, record and approximate distinct id counts per kind."""
    aggregations = {
        "days": "count(*)",
        "records": "sum(records)",
        "approx_ids": "hll_sketch_estimate(hll_union_agg(ids))",
    }
    source = {"alias": "days", "format": "parquet", "path": sketches_path}
    return evaluate(spark, job(source, {"group": "kind", "agg": aggregations}))


def estimate_ids_over_all_days(
    spark: SparkSession, tables: str, sketches_path: str | None = None
) -> DataFrame:
    """Write the daily sketches, then merge them to estimate the number of distinct ids per kind."""
    sketches_path = sketches_path or scratch_folder(spark, "sketches")
    run_job(spark, build_daily_sketches_document(tables, sketches_path))
    return merge_daily_sketches(spark, sketches_path)


AMOUNT_TRENDS_SQL = f"""
select id, count(*) as points, avg(day) as mean_day, avg(amount) as mean_amount, regr_slope(amount, day) as slope
from (select id, {DAY_SQL} as day, {AMOUNT_SQL} as amount from balances where id is not null and timestamp > 0)
where amount is not null group by id having count(distinct day) >= 3"""


def amount_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a least-squares regression of amount on day for each id with at least three distinct days.

    The fit is computed from mergeable sums.
    """
    aggregations = {
        "days": "count(DISTINCT day)",
        "points": "count(*)",
        "mean_day": "avg(day)",
        "mean_amount": "avg(amount)",
        "slope": "if(min(amount) = max(amount), 0d, regr_slope(amount, day))",
    }
    document = job(
        table(tables, "balances"),
        *columns(amount=AMOUNT, day="epoch_day(timestamp)"),
        {"filter": "id IS NOT NULL AND timestamp > 0 AND amount IS NOT NULL"},
        {"group": "id", "agg": aggregations},
        {"filter": "days >= 3"},
        {"drop": "days"},
    )
    return evaluate(spark, document)


MONTHLY_PEAK_CHANGES_SQL = f"""
with months as (
    select id, cast(date_trunc('month', date '1970-01-01' + cast(timestamp // 86400 as int)) as date) as month,
           max({AMOUNT_SQL}) as peak
    from balances where id is not null and timestamp between 1 and 253402300799 group by all)
select *, peak - lag(peak) over (partition by id order by month) as change from months where peak is not null"""


def monthly_peak_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the maximum amount per id and UTC month, and the change from the id's previous month with an amount.

    The aggregation leaves one row per id and month, so the window has no hot keys. Salting is disabled to skip the
    skew detection pass.
    """
    document = job(
        table(tables, "balances"),
        {"filter": "id IS NOT NULL AND timestamp > 0"},
        *columns(amount=AMOUNT, month="trunc(utc_date(timestamp), 'month')"),
        {"group": ["id", "month"], "agg": {"peak": "max(amount)"}},
        {"filter": "month IS NOT NULL AND peak IS NOT NULL"},
        {
            "col": "change",
            "value": "peak - lag(peak) OVER (PARTITION BY id ORDER BY month)",
            "salt": False,
        },
    )
    return evaluate(spark, document)
