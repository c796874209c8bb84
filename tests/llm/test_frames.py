import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobloom import settings
from jobloom.llm.components import connected_components, compute_star_edges
from jobloom.llm.frames import collect_sample, join_lookup_table, with_prefix_sums
from tests.support import (
    assert_same_rows,
    configured,
    create_df,
    get_largest_partition_fraction,
    get_executed_plan,
)


def test_lookup_join_mitigates_key_skew_above_broadcast_threshold(spark, as_if_huge):
    skewed_df = spark.range(0, 3000, 1, 12).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("key")
    )
    lookup_df = spark.range(3000).toDF("key")
    assert "SortMergeJoin" not in get_executed_plan(
        join_lookup_table(skewed_df, lookup_df, ["key"])
    )
    with configured(spark, {settings.BROADCAST_BYTES: "1k"}):
        joined_df = join_lookup_table(skewed_df, lookup_df, ["key"])
        assert "SortMergeJoin" in get_executed_plan(joined_df)
        assert (
            joined_df.count() == 3000
            and get_largest_partition_fraction(joined_df) < 0.25
        )


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    texts = [(f"text {i:04}",) for i in range(300)]
    df = create_df(spark, [*texts, *texts, ("long" * 500,)], "text string")
    assert len(collect_sample(df, 40, 10_000)) == 40
    sample = collect_sample(df, 1000, 900)["text"].to_pylist()
    assert len(set(sample)) == len(sample) == 100
    assert collect_sample(df.repartition(5), 1000, 900)["text"].to_pylist() == sample


def test_prefix_sums_span_range_partitions_with_tied_sort_keys(spark):
    df = spark.range(0, 900, 1, 9).select(F.greatest("id", F.lit(600)).alias("value"))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        prefix_sums_df, totals = with_prefix_sums(
            df, ["value"], {"rank": F.lit(1), "sum": F.col("value")}
        )
    values = [max(i, 600) for i in range(900)]
    assert_same_rows(
        prefix_sums_df,
        [(value, rank, sum(values[:rank])) for rank, value in enumerate(values)],
    )
    assert totals == {"rank": 900, "sum": sum(values)}
    assert get_largest_partition_fraction(prefix_sums_df) < 0.6


@pytest.fixture
def graph() -> tuple[list[tuple], list[tuple]]:
    """Return edges and expected (node, root) pairs for a shuffled path and a star not centred on its minimum node."""
    path = random.Random(0).sample(range(-10, 14), 24)
    edges = [
        *zip(path, path[1:]),
        *[(150, node) for node in range(100, 200)],
        (101, 150),
        (500, 500),
    ]
    return edges, [
        *[(node, -10) for node in range(-9, 14)],
        *[(node, 100) for node in range(101, 200)],
    ]


def test_connected_components_across_partitions(spark, graph):
    edges, expected_roots = graph
    assert_same_rows(
        connected_components(create_df(spark, edges, "a long, b long")), expected_roots
    )


def test_connected_components_within_partition(graph):
    edges, expected_roots = graph
    assert list(zip(*compute_star_edges(*np.array(edges).T))) == expected_roots
