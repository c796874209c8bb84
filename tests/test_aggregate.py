import random

import pytest
from pyspark.sql import functions as F

from jobloom import evaluate
from jobloom.jobs.aggregates import distinct_counts
from jobloom.jobs.common import SCHEMAS
from jobloom.operators.aggregate import Quantile, aggregate
from tests.support import (
    assert_same_rows,
    create_df,
    get_executed_plan,
    collect_rows,
    write_parquet_input,
)

SCHEMA = "kind string, amount bigint"
DISTINCT_COUNT_EXPRS = {
    "amounts": "count(DISTINCT t.amount)",
    "pairs": "COUNT(distinct kind, abs(amount))",
}


@pytest.mark.parametrize("keys", [["kind"], []])
def test_quantiles_of_skewed_groups_match_spark_percentile(spark, as_if_huge, keys):
    choice = random.Random(3).choice
    rows = [
        (choice(["a", "a", "b", None]), choice([None, 5, 5, choice(range(-300, 300))]))
        for _ in range(900)
    ]
    df = create_df(
        spark, [*rows, ("no amounts", None), ("one", 4), ("two", 1), ("two", 2)], SCHEMA
    )
    quantiles = {"least": 0, "low": 0.13, "middle": 0.5, "most": 1}
    aggregations = {
        "rows": F.count("*"),
        **{name: Quantile("amount", q) for name, q in quantiles.items()},
    }
    result_df = aggregate(df, {key: F.col(key) for key in keys}, aggregations)
    expected_df = df.groupBy(*keys).agg(
        F.count("*"), *[F.percentile("amount", q) for q in quantiles.values()]
    )
    assert result_df.columns == [*keys, *aggregations]
    assert_same_rows(result_df, collect_rows(expected_df))


def test_group_step_avoids_single_task_median(spark, tmp_path):
    step = {
        "group": "t.kind",
        "agg": {"middle": "MEDIAN(amount)", "high": "percentile(t.amount, .75)"},
    }
    step["agg"]["parsed"] = "median(parse_money(concat('$', amount)) + 1)"
    result_df = evaluate(
        spark,
        {
            "input": write_parquet_input(tmp_path / "t", [("a", 0), ("a", 4)], SCHEMA),
            "transformations": [step],
        },
    )
    assert [row.asDict() for row in result_df.collect()] == [
        {"kind": "a", "middle": 2, "high": 3, "parsed": 3}
    ]
    assert "percentile" not in get_executed_plan(result_df)


def test_sum_of_medians_is_not_parsed_as_single_median(spark, tmp_path):
    step = {"agg": {"both": "median(amount) + median(-amount)"}}
    result_df = evaluate(
        spark,
        {
            "input": write_parquet_input(tmp_path / "t", [("a", 1), ("a", 4)], SCHEMA),
            "transformations": [step],
        },
    )
    assert_same_rows(result_df, [(0.0,)])


@pytest.mark.parametrize("keys", [["kind"], []])
def test_quantile_subexpression_avoids_single_task_percentile(
    spark, tmp_path, as_if_huge, keys
):
    rows = [*[("a", n * n % 97) for n in range(200)], (None, 3), (None, 8), ("b", None)]
    agg_exprs = {
        "spread": "percentile(t.amount, .75) - percentile(amount, .25)",
        "above": "max(amount) - median(amount)",
    }
    step = {"group": keys, "agg": {**agg_exprs, "rows": "count(*)"}}
    result_df = evaluate(
        spark,
        {
            "input": write_parquet_input(tmp_path / "t", rows, SCHEMA),
            "transformations": [step],
        },
    )
    expected_df = (
        create_df(spark, rows, SCHEMA)
        .alias("t")
        .groupBy(*keys)
        .agg(*map(F.expr, step["agg"].values()))
    )
    assert_same_rows(result_df, collect_rows(expected_df))
    assert "percentile" not in get_executed_plan(result_df)


def test_aggregates_on_median_column_reuse_histogram(spark, tmp_path, as_if_huge):
    source = write_parquet_input(
        tmp_path / "t",
        [("a", 1), ("a", 1), ("a", 7), ("a", None), (None, None)],
        SCHEMA,
    )
    step = {
        "group": "kind",
        "agg": {"rows": "count(*)", "mean": "avg(amount)", "middle": "median(amount)"},
    }
    result_df = evaluate(spark, {"input": source, "transformations": [step]})
    assert_same_rows(result_df, [("a", 4, 3.0, 1.0), (None, 1, None, None)])
    assert not any(source["path"] in file for file in result_df.inputFiles())


def test_global_aggregation_on_empty_input_returns_one_row(spark):
    result_df = aggregate(
        create_df(spark, [], SCHEMA),
        {},
        {"middle": Quantile("amount", 0.5), "rows": F.count("*")},
    )
    assert_same_rows(result_df, [(None, 0)])


def test_distinct_counts_on_edge_case_balances_shuffle_only_required_columns(
    spark, tmp_path
):
    records = [
        *[("loan", 1, "$1", 5)] * 3,
        ("loan", 1, "$1 ", 6),
        ("loan", 2, "", None),
        ("loan", None, None, 5),
        ("LOAN", None, None, None),
        (None, 1, "$1", 5),
    ]
    rows = [
        (key, amount, timestamp, None, ((kind,),), None)
        for kind, key, amount, timestamp in records
    ]
    write_parquet_input(
        tmp_path / "balances.parquet",
        [*rows, (3, "$1", 5, None, None, None)],
        SCHEMAS["balances"],
    )
    result_df = distinct_counts(spark, str(tmp_path))
    assert_same_rows(
        result_df, [("loan", 6, 2, 3, 2), ("LOAN", 1, 0, 0, 0), (None, 2, 2, 1, 2)]
    )
    assert "Expand" not in get_executed_plan(result_df)
    assert (
        get_executed_plan(distinct_counts(spark, str(tmp_path))).count("FileScan") == 3
    )


@pytest.mark.parametrize("keys", [["kind"], []])
@pytest.mark.parametrize(
    "more",
    [
        {},
        {"rows": "count(*)", "kind": "max(kind)"},
        {"middle": "median(amount)"},
        {
            "positive": "count(DISTINCT amount) FILTER (WHERE amount > 0)",
            "whole": "count(DISTINCT *)",
        },
        {"surplus": "pairs - amounts"},
        {"maps": "count(DISTINCT map(1, kind))"},
        {"structs": "count(DISTINCT struct(kind, amount))"},
    ],
)
def test_multiple_distinct_counts_match_native_spark(spark, tmp_path, keys, more):
    amounts = [None, 0.0, -0.0, 1.0, 1.0, -1.0, float("nan"), float("nan")]
    rows = [
        *[(kind, amount) for kind in ("a", "", None) for amount in amounts],
        ("no amounts", None),
    ]
    source = write_parquet_input(tmp_path / "t", rows, "kind string, amount double")
    agg_exprs = {**DISTINCT_COUNT_EXPRS, **more}
    result_df = evaluate(
        spark, {"input": source, "transformations": [{"group": keys, "agg": agg_exprs}]}
    )
    native_aggs = [F.expr(expr).alias(name) for name, expr in agg_exprs.items()]
    expected_df = (
        spark.read.parquet(source["path"]).alias("t").groupBy(*keys).agg(*native_aggs)
    )
    assert result_df.dtypes == expected_df.dtypes
    assert_same_rows(result_df, collect_rows(expected_df))


@pytest.mark.parametrize(("keys", "expected"), [(["kind"], []), ([], [(0, 0, 0)])])
def test_distinct_counts_on_empty_input(spark, tmp_path, keys, expected):
    step = {"group": keys, "agg": {"rows": "count(*)", **DISTINCT_COUNT_EXPRS}}
    result_df = evaluate(
        spark,
        {
            "input": write_parquet_input(tmp_path / "t", [], SCHEMA),
            "transformations": [step],
        },
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    ("file_format", "earlier", "key"),
    [
        ("json", [], "kind"),
        ("parquet", [{"filter": "amount > 0"}], "kind"),
        ("parquet", [], "rand() < .5"),
    ],
)
def test_expensive_or_nondeterministic_input_is_scanned_once(
    spark, tmp_path, file_format, earlier, key
):
    create_df(spark, [("a", 1)], SCHEMA).write.save(str(tmp_path / "t"), file_format)
    source = {
        "alias": "t",
        "format": file_format,
        "path": tmp_path / "t",
        "schema": SCHEMA,
    }
    result_df = evaluate(
        spark,
        {
            "input": source,
            "transformations": [
                *earlier,
                {"group": {"key": key}, "agg": DISTINCT_COUNT_EXPRS},
            ],
        },
    )
    assert get_executed_plan(result_df).count("FileScan") == 1
