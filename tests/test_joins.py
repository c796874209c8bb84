import random

import pytest
from pyspark.sql import functions as F

from jobloom import evaluate, preview, settings
from jobloom.operators.intervals import SMALL_INTERVAL_COUNT, join_intervals
from jobloom.operators.joins import (
    JoinChain,
    Lookup,
    join,
    normalize_join_type,
    join_using,
)
from jobloom.plans.conditions import JoinTerms, parse_join_terms
from tests.support import (
    assert_same_rows,
    configured,
    create_df,
    get_largest_partition_fraction,
    get_executed_plan,
    collect_rows,
    write_parquet_input,
)

JOIN_TYPES = ["inner", "left", "right", "full", "semi", "anti"]


def create_join_input(spark, alias, key_counts):
    keys = [key for key, count in key_counts.items() for _ in range(count)]
    random.Random(1).shuffle(keys)
    return create_df(
        spark, [(key, n % 5) for n, key in enumerate(keys)], f"k int, {alias}_value int"
    ).alias(alias)


@pytest.fixture(scope="module")
def sides(spark):
    """Return skewed join inputs: key 1 is hot on the left, 2 on the right, 3 and null on both; 4 and 5 are hot but unmatched."""
    left = create_join_input(
        spark, "l", {1: 200, 2: 2, 3: 40, 4: 40, 6: 1, 7: 1, None: 50}
    )
    return left, create_join_input(
        spark, "r", {1: 2, 2: 200, 3: 40, 5: 40, 6: 1, 8: 1, None: 50}
    )


def test_join_type_aliases_match_spark_semantics(sides):
    def build_join(how):
        return sides[0].join(sides[1], F.expr("l.k = r.k"), how)

    aliases = """inner left leftouter left_outer LEFT right rightouter right_outer outer full fullouter full_outer
        semi leftsemi left_semi anti leftanti left_anti"""
    for alias in aliases.split():
        assert build_join(alias).sameSemantics(build_join(normalize_join_type(alias)))


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize("further", [None, "l_value < r_value"])
def test_salted_join_matches_native_join(sides, as_if_huge, how, further):
    left, right = sides
    result = join(
        left, right, how, keys=[("l.k", "r.k")], condition=further and F.expr(further)
    )
    assert_same_rows(
        result,
        collect_rows(
            left.join(
                F.broadcast(right), F.expr(f"l.k = r.k AND {further or True}"), how
            )
        ),
    )
    assert "_salt" in get_executed_plan(result)


@pytest.mark.parametrize("how", ["right", "full", "anti"])
def test_salted_using_join_matches_native_join(sides, as_if_huge, how):
    result = join_using(*sides, ["k"], how)
    expected = sides[0].join(sides[1], ["k"], how)
    assert result.columns == expected.columns
    assert_same_rows(result, collect_rows(expected))


@pytest.mark.parametrize(
    ("first", "key", "second", "shuffles"),
    [
        ("inner", "r.k", "left", 3),
        ("inner", "l.k", "inner", 3),
        ("left", "l.k", "anti", 4),
        ("left", "r.k", "left", 4),
        ("inner", "l.k", "full", 4),
        ("full", "l.k", "inner", 4),
    ],
)
def test_chained_join_reuses_salt_buckets_when_possible(
    spark, sides, as_if_huge, first, key, second, shuffles
):
    (left, right), third = sides, create_join_input(
        spark, "t", {1: 2, 2: 1, 4: 1, 6: 1, 9: 1, None: 1}
    )
    chain = (
        JoinChain(left)
        .join(right, first, keys=[("l.k", "r.k")])
        .join(third, second, keys=[(key, "t.k")])
    )
    expected = left.join(right, F.expr("l.k = r.k"), first).join(
        third, F.expr(f"{key} = t.k"), second
    )
    assert (
        get_executed_plan(chain.to_frame()).count("Exchange hashpartitioning")
        == shuffles
    )
    assert chain.to_frame().columns == expected.columns
    assert_same_rows(chain.to_frame(), collect_rows(expected))


@pytest.mark.parametrize("repeats", [1, 40])
def test_chained_using_joins_match_native_joins(spark, sides, as_if_huge, repeats):
    third = create_join_input(spark, "t", {1: 2, 2: 1, 6: repeats, 9: 1})
    chain = (
        JoinChain(sides[0])
        .join_using(sides[1], ["k"], "inner")
        .join_using(third, ["k"], "left")
    )
    assert_same_rows(
        chain.to_frame(),
        collect_rows(sides[0].join(sides[1], "k").join(third, "k", "left")),
    )


def test_qualified_key_columns_resolve_after_salted_using_join(sides, as_if_huge):
    result = join_using(*sides, ["k"], "full")
    expected = sides[0].join(sides[1], ["k"], "full")
    assert_same_rows(
        result.select("l.k", "r.k"), collect_rows(expected.select("l.k", "r.k"))
    )


def test_numeric_hot_key_matches_equivalent_string_keys(spark, sides, as_if_huge):
    strings_df = create_df(
        spark, [("1",), ("001",), (" +1",), ("6",), ("99",), (None,)], "spelled string"
    )
    result = join(sides[0], strings_df, "full", keys=[("k", "spelled")])
    assert "_salt" in get_executed_plan(result)
    assert_same_rows(
        result, collect_rows(sides[0].join(strings_df, F.expr("k = spelled"), "full"))
    )


def test_keys_with_lossy_type_coercion_are_not_salted(spark, as_if_huge):
    numbers_df = create_df(spark, [(2**53,), (2**53 + 1,)] * 50, "whole bigint")
    result = join(
        numbers_df,
        create_df(spark, [(2.0**53,)], "rounded double"),
        keys=[("whole", "rounded")],
    )
    assert "_salt" not in get_executed_plan(result) and result.count() == 100


def test_hot_keys_beyond_salting_limit_lose_no_rows(spark, as_if_huge):
    key_count = settings.max_slices(spark) + 100
    rows_per_key = 3 * settings.slice_rows(spark)
    left = spark.range(key_count * rows_per_key).select(
        (F.col("id") % key_count).alias("k")
    )
    result = (
        join(left, spark.range(1, key_count + 1), "full", keys=[("k", "id")])
        .groupBy("k", "id")
        .count()
    )
    matched = [(key, key, rows_per_key) for key in range(1, key_count)]
    assert_same_rows(result, [(0, None, rows_per_key), *matched, (None, key_count, 1)])


def test_string_key_salt_buckets_are_not_reused_for_numeric_join(spark, as_if_huge):
    strings_df = create_df(spark, [("7",), ("07",)] * 100, "spelled string")
    lookup_df = create_df(spark, [("7",), ("07",)], "known string")
    numbers_df = create_df(spark, [(7,)], "number bigint")
    chain = JoinChain(strings_df).join(lookup_df, "inner", keys=[("spelled", "known")])
    result = chain.join(numbers_df, "inner", keys=[("spelled", "number")]).to_frame()
    assert_same_rows(result, [("7", "7", 7), ("07", "07", 7)] * 100)


def test_skewed_lookup_is_reusable_across_dataframes(sides, as_if_huge):
    left, right = sides
    lookup = Lookup(right, ["k"])
    for df in (left, left.where("l_value = 0")):
        assert "_salt" in get_executed_plan(lookup.join(df))
        assert_same_rows(lookup.join(df), collect_rows(df.join(right, "k")))


@pytest.mark.parametrize("hot_key", ["id DIV 4000", "nullif(id, id)"])
def test_full_join_distributes_hot_key_across_partitions(spark, as_if_huge, hot_key):
    left = spark.range(0, 4000, numPartitions=16).selectExpr(f"{hot_key} AS k")
    assert (
        get_largest_partition_fraction(
            join(left, spark.range(5), "full", keys=[("k", "id")])
        )
        < 0.4
    )


@pytest.mark.parametrize("how", ["left", "full"])
def test_outer_join_with_residual_condition_distributes_skewed_matches(
    spark, as_if_huge, how
):
    skewed_df = spark.range(0, 4000, numPartitions=16).selectExpr(
        "id DIV 4000 AS k", "id AS size"
    )
    result = join(
        spark.range(5),
        skewed_df,
        how,
        keys=[("id", "k")],
        condition=F.expr("size > id"),
    )
    assert get_largest_partition_fraction(result) < 0.4


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_non_equi_join_respects_broadcast_limit(spark, as_if_huge, how):
    left = create_join_input(spark, "l", {1: 2, 5: 1, 9: 1, None: 1})
    right = create_join_input(spark, "r", {0: 1, 6: 2, None: 1})
    with configured(spark, {settings.BROADCAST_BYTES: "8"}):
        result = join(left, right, how, condition=F.expr("l.k < r.k"))
    assert_same_rows(result, collect_rows(left.join(right, F.expr("l.k < r.k"), how)))
    assert "Broadcast" not in get_executed_plan(result)
    assert result.select("l.k").columns == ["k"]


def test_constant_key_join_respects_broadcast_limit(spark, as_if_huge):
    with configured(spark, {settings.BROADCAST_BYTES: "8"}):
        result = join(
            spark.range(3).selectExpr("bigint(NULL) AS k"),
            spark.range(2),
            "full",
            keys=[("k", "id")],
        )
    assert_same_rows(result, [*[(None, None)] * 3, (None, 0), (None, 1)])
    assert "Broadcast" not in get_executed_plan(result)


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_large_interval_join_avoids_nested_loop(spark, how):
    choice = random.Random(8).choice
    edge_values = [None, -(2**63), -1, 0, 2**63 - 1]
    starts = [choice(range(-3000, 3000)) for _ in range(SMALL_INTERVAL_COUNT)]
    bounds = [(start, start + choice([-1, 0, 1, 2, 7, 8, 9, 64])) for start in starts]
    bounds += [
        (None, -2900),
        (2900, None),
        (-(2**63), -2950),
        (2950, 2**63 - 1),
        (-1, 1),
        (-1, 1),
    ]
    values = [
        *edge_values,
        *edge_values,
        *(bound for pair in bounds for bound in pair),
        *range(-3000, 3000, 7),
    ]
    values_df = create_df(spark, [(value,) for value in values], "x bigint").alias("r")
    intervals_df = create_df(spark, bounds, "x bigint, y bigint").alias("i")

    result = join_intervals(
        values_df, intervals_df, how, value="r.x", low="i.x", high="y"
    )
    condition = (
        "r.x IS NOT NULL AND coalesce(i.x <= r.x, true) AND coalesce(r.x < y, true)"
    )
    assert_same_rows(
        result, collect_rows(values_df.join(intervals_df, F.expr(condition), how))
    )
    assert "NestedLoop" not in get_executed_plan(result)


@pytest.mark.parametrize(
    "time",
    [
        "DATE '1969-06-01' + int({})",
        "timestamp_seconds(1730600000 + 600 * ({}))",
        "TIMESTAMP_NTZ '1969-12-31' + INTERVAL '10' MINUTE * ({})",
    ],
)
def test_large_temporal_interval_join_avoids_nested_loop(spark, time):
    times_df = spark.range(400).selectExpr(
        "id AS moment", f"{time.format('id')} AS time"
    )
    bound_exprs = [
        f"{time.format('id')} AS since",
        f"{time.format('id + id % 4')} AS until",
    ]
    result = join_intervals(
        times_df,
        spark.range(300).selectExpr("id", *bound_exprs),
        value="time",
        low="since",
        high="until",
    )
    assert_same_rows(
        result.select("id", "moment"),
        [(n, n + step) for n in range(300) for step in range(n % 4)],
    )
    assert "NestedLoop" not in get_executed_plan(result)


@pytest.mark.parametrize("closed", [False, True])
@pytest.mark.parametrize("number_type", ["double", "decimal(12,4)"])
def test_large_fractional_interval_join_avoids_nested_loop(spark, number_type, closed):
    edge_values = [None, float("nan"), float("inf"), -float("inf"), 1e300, -0.0]
    bounds = [(n / 1000, (n + n % 3) / 1000) for n in range(-150, 150)] + [
        (0.1, end) for end in edge_values
    ]
    values_df = create_df(
        spark,
        [(value,) for value in [*edge_values, *(n / 2000 for n in range(-320, 320))]],
        "x double",
    )
    values_df, intervals_df = (
        df.select(*[F.col(name).try_cast(number_type) for name in df.columns])
        for df in (values_df, create_df(spark, bounds, "low double, high double"))
    )
    result = join_intervals(
        values_df,
        intervals_df,
        "left",
        value="x",
        low="low",
        high="high",
        closed=closed,
    )
    condition = f"low <= x AND coalesce(x {'<=' if closed else '<'} high, true)"
    assert_same_rows(
        result, collect_rows(values_df.join(intervals_df, F.expr(condition), "left"))
    )
    assert "NestedLoop" not in get_executed_plan(result)


def test_join_distributes_key_skewed_only_by_fanout(spark, as_if_huge):
    left, right = (
        spark.range(0, 900, 1, 1).selectExpr(f"greatest(id, 299) AS {name}")
        for name in "ab"
    )
    with configured(spark, {settings.SLICE_ROWS: "200"}):
        result = join(left, right, keys=[("a", "b")])
    assert (
        result.count() == 300 * 300 + 600
        and get_largest_partition_fraction(result) < 0.5
    )


@pytest.mark.parametrize(
    ("how", "small_first"),
    [("right", False), ("full", False), ("left", True), ("full", True)],
)
def test_outer_join_preserving_small_side_does_not_shuffle_large_side(
    spark, how, small_first
):
    large_df = create_join_input(spark, "l", {1: 900, 2: 1, 3: 1, None: 2})
    small_df = create_join_input(spark, "r", {1: 2, 2: 1, 4: 2, None: 1})
    left, right, keys = (
        (small_df, large_df, ("r.k", "l.k"))
        if small_first
        else (large_df, small_df, ("l.k", "r.k"))
    )
    with configured(
        spark,
        {
            settings.SMALL_INPUT_BYTES: "1k",
            "spark.sql.autoBroadcastJoinThreshold": "1k",
        },
    ):
        result = join(left, right, how, keys=[keys]).select("l.*", "r.*")
        assert_same_rows(
            result,
            collect_rows(
                left.join(right, F.expr("l.k = r.k"), how).select("l.*", "r.*")
            ),
        )
        assert "hashpartitioning" not in get_executed_plan(result).split("LeftAnti")[0]


def test_preview_does_not_sample_inputs(spark, tmp_path, as_if_huge):
    inputs = [
        write_parquet_input(tmp_path / name, [(1,)] * 99, "id int") for name in "ab"
    ]
    document = {
        "input": inputs,
        "transformations": [
            {"join": "inner", "other": "b", "on": "b.id > 0 AND a.id = b.id"}
        ],
    }
    assert "_salt" in get_executed_plan(
        evaluate(spark, document)
    ) and "_salt" not in get_executed_plan(preview(spark, document))


def test_unbounded_interval_matches_all_non_null_values(spark, as_if_huge):
    values = [-(2**63), *[5] * 100, 2**63 - 1]
    values_df = create_df(spark, [(value,) for value in [*values, None]], "x bigint")
    intervals_df = create_df(
        spark, [(None, None), *[(9, 9)] * SMALL_INTERVAL_COUNT], "low int, high int"
    ).alias("i")
    result = join_intervals(values_df, intervals_df, value="x", low="low", high="high")
    assert_same_rows(result.select("x", "i.low"), [(value, None) for value in values])


@pytest.mark.parametrize(
    ("condition", "terms"),
    [
        ("a.id == b.id", JoinTerms([("a.id", "b.id")])),
        ("b.id=a.id and x = y", JoinTerms([("a.id", "b.id"), ("x", "y")])),
        (
            "a.id = b.id AND b.id > 0 AND y < 5",
            JoinTerms([("a.id", "b.id")], ["(true) AND b.id > 0 AND y < 5"]),
        ),
        (
            "x BETWEEN y AND 9 AND a.id = b.id",
            JoinTerms([("a.id", "b.id")], rest=["x BETWEEN y AND 9 AND (true)"]),
        ),
        (
            "(y = 1 OR y = '𠮷') AND a.id = b.id",
            JoinTerms([("a.id", "b.id")], ["(y = 1 OR y = '𠮷') AND (true)"]),
        ),
        (
            "(y > -1)&(a.id == b.id)",
            JoinTerms([("a.id", "b.id")], ["(y > -1) AND ((true))"]),
        ),
        *(
            (sql, JoinTerms(rest=[sql]))
            for sql in (
                "(a.id == b.id) & (x > 1) | (y > 1)",
                "(a.id == b.id) & (x > 1) == (y > 1)",
                "a.id = b.id AND x = 1 OR y = 2",
                "a.id = b.id + 1",
                "a.id = x",
                "a.id <=> b.id",
                "x = true",
                "if(x > 1 AND a.id = b.id AND y > 1, false, true)",
            )
        ),
    ],
)
def test_parse_join_terms_extracts_only_unambiguous_equi_join_keys(
    spark, condition, terms
):
    assert parse_join_terms([condition], ["id", "x"], ["id", "y"], "b") == terms


@pytest.mark.parametrize(
    ("how", "on", "expected"),
    [
        ("inner", "id", [(1, "x", 10), (2, "y", 20)]),
        ("inner", "'id'", [(1, "x", 10), (2, "y", 20)]),
        ("inner", "(a.id == b.id) & (b.size > 10)", [(2, "y", 2, 20)]),
        ("cross", "a.id < b.id", [(1, "x", 2, 20)]),
        ("left", "a.id = b.id AND size > 10", [(1, "x", None, None), (2, "y", 2, 20)]),
        ("right", "a.id = b.id AND size > 10", [(None, None, 1, 10), (2, "y", 2, 20)]),
        ("anti", ["a.id = b.id", "size > 10"], [(1, "x")]),
        (
            "semi",
            {"value": "a.id", "low": "b.id", "high": "size"},
            [(1, "x"), (2, "y")],
        ),
    ],
)
def test_join_step_supports_each_condition_format(spark, tmp_path, how, on, expected):
    inputs = [
        write_parquet_input(
            tmp_path / "a", [(1, "x"), (2, "y")], "id int, name string"
        ),
        write_parquet_input(tmp_path / "b", [(1, 10), (2, 20)], "id bigint, size int"),
    ]
    document = {
        "input": inputs,
        "transformations": [{"join": how, "other": "b", "on": on}],
    }
    assert_same_rows(evaluate(spark, document), expected)
