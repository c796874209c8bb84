import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobloom import dedupe, settings
from jobloom.operators.dedupe import deduplicate_by_rank
from jobloom.ordering import parse_sort_keys
from jobloom.skew.cuts import SliceBoundaries
from tests.support import (
    assert_same_rows,
    configured,
    create_df,
    get_largest_partition_fraction,
    get_executed_plan,
    collect_rows,
)

SCHEMA = "id bigint, money string, timestamp bigint"
ROWS = [
    (1, "a", 17),
    (1, "b", 17),
    (1, "c", 16),
    (2, "d", 17),
    (2, "e", None),
    (None, "f", 3),
    (None, "f", 3),
    (3, "g", 1),
]


@pytest.fixture(scope="module")
def records(spark):
    return create_df(spark, ROWS, SCHEMA)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where one key has two thirds of the rows, half of them identical; null is also a hot key."""
    choice = random.Random(5).choice
    values = [None, float("nan"), -0.0, 0.0, *map(float, range(-40, 40))]
    rows = [
        (choice([7, 7, 7, None, 8, n]), choice([None, "x", "y"]), choice(values))
        for n in range(600)
    ]
    rows += [(7, "x", 3.0)] * 300
    random.Random(6).shuffle(rows)
    return create_df(spark, rows, "key int, label string, value double")


@pytest.mark.parametrize(
    ("order_func", "window_func", "kept"),
    [
        (F.desc, F.rank, "abdffg"),
        (F.desc, F.dense_rank, "abdffg"),
        (F.asc, F.row_number, "cefg"),
        (F.asc_nulls_last, F.row_number, "cdfg"),
        (F.desc_nulls_first, F.rank, "abeffg"),
        (F.desc, F.cume_dist, "ceffg"),
        (F.desc, F.percent_rank, "ce"),
        (
            lambda name: F.abs(F.col(name) - 16).asc_nulls_last(),
            lambda: F.ntile(3),
            "cdfg",
        ),
    ],
)
def test_keeps_expected_rows_for_each_ordering_and_ranking(
    records, order_func, window_func, kept
):
    result = dedupe(records, "id", "timestamp", order_func, window_func)
    assert result.columns == records.columns
    assert "".join(sorted(row.money for row in result.collect())) == kept


def test_default_keeps_latest_row_and_applies_group_limit_before_shuffle(records):
    result = dedupe(records, "id", "timestamp")
    assert_same_rows(result.drop("money"), [(1, 17), (2, 17), (None, 3), (3, 1)])
    assert "row_number(), 1, Partial" in get_executed_plan(result).split("Exchange")[1]


@pytest.mark.parametrize("nothing", [None, ""])
def test_key_defaults_to_first_column_even_with_dotted_name(records, nothing):
    result = dedupe(records.toDF("the.id", "money", "timestamp"), nothing, nothing)
    assert_same_rows(result.select("`the.id`"), [(1,), (2,), (3,), (None,)])


def test_rejects_dataframe_without_columns(records):
    with pytest.raises(IndexError, match="without columns"):
        dedupe(records.select())


def test_preserves_alias_and_columns_with_internal_names(records):
    result = dedupe(
        records.toDF("_rn", "_place", "_first").alias("r"), "_rn", "_first", F.asc
    )
    assert_same_rows(
        result.select("r._rn", "r._place"), [(1, "c"), (2, "e"), (None, "f"), (3, "g")]
    )


def test_debug_flags_duplicates_without_removing_them(records):
    result = dedupe(records, ["id", "money"], "timestamp", debug=True)
    assert result.dtypes[3:] == [("_rn", "int"), ("keep_record", "string")]
    assert_same_rows(
        result, [*((*row, 1, "keep") for row in set(ROWS)), (None, "f", 3, 2, "drop")]
    )


@pytest.mark.parametrize(
    ("ranking", "order", "plain_order"),
    [
        (
            "row_number",
            ["value desc", "label"],
            lambda: [F.desc("value"), F.asc("label")],
        ),
        (
            "rank",
            ["label desc nulls first", "value"],
            lambda: [F.desc_nulls_first("label"), F.asc("value")],
        ),
        ("dense_rank", ["value asc nulls last"], lambda: [F.asc_nulls_last("value")]),
        ("cume_dist", ["value desc"], lambda: [F.desc("value")]),
        ("percent_rank", ["value"], lambda: [F.asc("value")]),
    ],
)
def test_sliced_rankings_match_native_window(
    skewed, as_if_huge, ranking, order, plain_order
):
    expected_rank = getattr(F, ranking)().over(
        Window.partitionBy("key").orderBy(*plain_order())
    )
    result = deduplicate_by_rank(skewed, "key", order, ranking, debug=True).drop(
        "keep_record"
    )
    assert_same_rows(result, collect_rows(skewed.withColumn("_rn", expected_rank)))
    assert "_cut_slice" in get_executed_plan(result)


@pytest.mark.parametrize(
    ("order", "plain_order", "split"),
    [
        (["value desc", "label"], lambda: [F.desc("value"), F.asc("label")], False),
        (["label desc nulls first"], lambda: [F.desc_nulls_first("label")], True),
    ],
)
def test_hot_key_is_split_only_when_many_rows_tie_for_top_rank(
    skewed, as_if_huge, order, plain_order, split
):
    ranked_df = skewed.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy(*plain_order()))
    )
    result = deduplicate_by_rank(skewed, "key", order, "rank")
    assert_same_rows(result, collect_rows(ranked_df.where("rank = 1").drop("rank")))
    assert ("_cut_carried" in get_executed_plan(result)) == split


@pytest.mark.parametrize(("keys_per_core", "split"), [(0, True), (3, False)])
def test_key_is_split_when_it_reaches_per_core_row_count(
    spark, as_if_huge, keys_per_core, split
):
    num_keys = max(1, keys_per_core * spark.sparkContext.defaultParallelism)
    df = spark.range(64 * num_keys).withColumn("key", F.col("id") % num_keys)
    with configured(spark, {settings.WINDOW_KEY_ROWS: "1000"}):
        result = deduplicate_by_rank(df, "key", "id", debug=True)
    assert ("_cut_slice" in get_executed_plan(result)) == split
    assert_same_rows(
        result.select("id", "_rn"),
        [(n, n // num_keys + 1) for n in range(64 * num_keys)],
    )


@pytest.mark.parametrize(("ranking", "debug"), [("row_number", True), ("rank", False)])
def test_identical_rows_are_spread_across_partitions(spark, as_if_huge, ranking, debug):
    duplicates_df = spark.range(0, 2000, numPartitions=16).selectExpr(
        "id DIV 2000 AS key", "id DIV 3000 AS value"
    )
    result = deduplicate_by_rank(duplicates_df, "key", "value", ranking, debug)
    assert get_largest_partition_fraction(result) < 0.4


def test_nondeterministic_input_is_numbered_without_gaps(spark, as_if_huge):
    random_udf = F.udf(
        lambda: random.SystemRandom().randrange(1000), "int"
    ).asNondeterministic()
    df = spark.range(0, 600, numPartitions=2).select(
        (F.col("id") % 2).alias("key"), random_udf().alias("value")
    )
    numbered_df = deduplicate_by_rank(
        df, "key", "value", debug=True, number_type="bigint"
    ).select("key", "_rn")
    assert numbered_df.dtypes[1] == ("_rn", "bigint")
    assert_same_rows(
        numbered_df,
        [(key, row_number) for key in (0, 1) for row_number in range(1, 301)],
    )


def test_slice_count_is_capped_for_large_input(spark, as_if_huge):
    num_rows = 4 * settings.max_slices(spark) * settings.slice_rows(spark)
    df = spark.range(num_rows).withColumn("key", F.col("id") % 2)
    keys = [F.col("key")]
    sort_keys = parse_sort_keys("id")
    boundaries = SliceBoundaries.find(df, keys, sort_keys)
    range_slices_df = (
        boundaries.assign(df, keys, sort_keys)
        .where(F.col(boundaries.slice) % 2 == 0)
        .select("key", boundaries.slice)
    )
    assert range_slices_df.distinct().count() == pytest.approx(
        settings.max_slices(spark), rel=0.1
    )
    numbered_df = deduplicate_by_rank(df, "key", "id", debug=True)
    assert_same_rows(
        numbered_df.select("id", "_rn"), [(n, n // 2 + 1) for n in range(num_rows)]
    )


def test_ranks_hot_keys_when_schema_is_too_wide_for_codegen(skewed, as_if_huge):
    wide_df = skewed.withColumns({f"filler{n}": F.col("key") + n for n in range(120)})
    expected = wide_df.withColumn(
        "_rn", F.rank().over(Window.partitionBy("key").orderBy("value"))
    )
    assert_same_rows(
        deduplicate_by_rank(wide_df, "key", "value", "rank", debug=True).drop(
            "keep_record"
        ),
        collect_rows(expected),
    )
