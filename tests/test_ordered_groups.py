"""Test window function invariants that must hold regardless of input size."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from jobloom import evaluate, settings
from jobloom.operators.changes import repeat_rows
from jobloom.operators.windows import with_column
from jobloom.operators.dedupe import deduplicate_by_rank
from jobloom.skew import figures
from jobloom.skew.ordered_groups import OrderedGroups
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    configured,
    create_df,
    get_largest_partition_fraction,
    collect_rows,
    write_parquet_input,
)


def test_hot_key_slicing_preserves_decimal_metric_types_and_values(spark):
    df = create_df(
        spark,
        [(n // 190, Decimal(n) / 4) for n in range(200)],
        "k int, amount decimal(12,2)",
    )
    metric_factories = (
        figures.group_sum,
        figures.running_sum,
        figures.previous,
        figures.following,
        figures.greatest_below,
    )
    metrics = {factory.__name__: factory("amount") for factory in metric_factories}
    metrics.update(
        peak=figures.running_extreme("amount", True),
        place=figures.row_number(),
        first=figures.is_first(),
    )
    expected = OrderedGroups.of(df, ["k"], "amount").with_figures(metrics).to_frame()
    with configured(spark, LARGE_INPUT_CONF):
        sliced_df = (
            OrderedGroups.of(df, ["k"], "amount").with_figures(metrics).to_frame()
        )
    assert sliced_df.dtypes == expected.dtypes
    assert_same_rows(sliced_df, collect_rows(expected))


def test_highly_compressed_hot_key_is_distributed_across_partitions(spark, tmp_path):
    duplicates_df = spark.read.parquet(
        write_parquet_input(tmp_path / "copies", [(1, 5)] * 20_000, "k int, time int")[
            "path"
        ]
    )
    with configured(
        spark, {settings.SMALL_INPUT_BYTES: "64k", settings.SLICE_ROWS: "1000"}
    ):
        ranked_df = deduplicate_by_rank(duplicates_df, "k", "time", debug=True)
    assert get_largest_partition_fraction(ranked_df) < 0.5
    assert ranked_df.select("_rn").distinct().count() == 20_000


@pytest.mark.parametrize(
    "window",
    [
        "rank() OVER (ORDER BY n DESC NULLS FIRST)",
        "dense_rank() OVER (PARTITION BY t.k ORDER BY n % 7, n DESC)",
        "count(*) OVER (PARTITION BY k ORDER BY n)",
        "sum(parse_money(concat('$', n))) OVER (PARTITION BY k ORDER BY n NULLS LAST)",
        "avg(n) OVER (PARTITION BY k ORDER BY n)",
        "n - lag(n) OVER (PARTITION BY k ORDER BY n)",
        "lead(n, 40, -k) OVER (PARTITION BY k + 1 ORDER BY -n NULLS LAST)",
        "round(n / sum(n) OVER (PARTITION BY nullif(k, 0), k > 5), 3)",
        "n - median(n) OVER (PARTITION BY k)",
        "rank() OVER (ORDER BY n) / count(*) OVER ()",
    ],
)
def test_window_in_column_step_splits_hot_key(spark, tmp_path, as_if_huge, window):
    for file_index in range(8):
        source = write_parquet_input(
            tmp_path / "t",
            [(n // 380, n // 3 or None) for n in range(file_index, 400, 8)],
            "k int, n int",
        )
    # Some plans materialize rows during planning, and Spark would coalesce an input this small into one partition.
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.minPartitionNum": "8",
    }
    with configured(spark, no_coalesce_conf):
        salted_df, unsalted_df = (
            evaluate(
                spark,
                {
                    "input": source,
                    "transformations": [{"col": "n", "value": window, "salt": salt}],
                },
            )
            for salt in (True, False)
        )
    assert salted_df.dtypes == unsalted_df.dtypes
    assert_same_rows(salted_df.select("t.k", "n"), collect_rows(unsalted_df))
    assert (
        get_largest_partition_fraction(salted_df)
        < 0.5
        < get_largest_partition_fraction(unsalted_df)
    )


def test_lag_orders_tied_hot_key_rows_consistently(spark, as_if_huge):
    df = spark.range(0, 600, 1, 6).selectExpr("id", "greatest(id DIV 7, 40) AS time")
    predecessors = dict(
        collect_rows(
            with_column(df, "time", F.expr("lag(id) OVER (ORDER BY time + 1)"))
        )
    )
    successors = {previous_id: row_id for row_id, previous_id in predecessors.items()}
    ordered_ids = [None]
    for _ in range(600):
        ordered_ids.append(successors[ordered_ids[-1]])
    times = [max(row_id // 7, 40) for row_id in ordered_ids[1:]]
    assert sorted(ordered_ids[1:]) == list(range(600)) and times == sorted(times)


@pytest.mark.parametrize(
    "window",
    [
        "lag(n) IGNORE NULLS OVER (ORDER BY id)",
        "lag(n, 150) OVER (ORDER BY id) + lag(n, 1 + 1) OVER (ORDER BY id)",
        "sum(n) OVER (ORDER BY id ROWS 2 PRECEDING)",
        "avg(decimal(n)) OVER (ORDER BY id)",
        "hash(*) % count(*) OVER ()",
    ],
)
def test_unsplittable_window_matches_native_window(spark, as_if_huge, window):
    df = spark.range(200).selectExpr("id", "nullif(id % 3, 0) AS n")
    assert_same_rows(
        with_column(df, "x", F.expr(window)),
        collect_rows(df.withColumn("x", F.expr(window))),
    )


def test_repeat_rows_preserves_partitioning_for_small_counts(spark):
    df = spark.range(0, 40, 1, 4).withColumn("origin", F.col("id") / 10)
    repeated_df = repeat_rows(df, F.lit(3)).select(
        F.floor("origin"), F.spark_partition_id()
    )
    assert_same_rows(
        repeated_df, [(partition_id, partition_id) for partition_id in range(4)] * 30
    )
