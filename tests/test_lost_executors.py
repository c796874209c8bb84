"""Test that results stay correct when shuffle files are deleted mid-job, simulating executor loss."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.operators.changes import repeat_rows
from jobloom.operators.dedupe import deduplicate_by_rank
from jobloom.operators.joins import join
from jobloom.operators.running import Count, with_running_metrics
from tests.support import assert_same_rows, configured, list_shuffle_files

ROW_COUNT = 1200


@pytest.fixture
def copies(spark, as_if_huge) -> DataFrame:
    """Yield a DataFrame with one hot key, three distinct values and its own upstream shuffle."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(ROW_COUNT).repartition(8).select(
            F.expr(f"id DIV {ROW_COUNT} AS key"), F.expr("id % 3 AS value")
        )


def collect_with_shuffle_loss(df: DataFrame) -> list[tuple]:
    """Fetch the first partition, delete all of the session's shuffle files, then fetch the remaining partitions."""
    row_iterator = df.toLocalIterator()
    first_row = next(row_iterator)
    for file in list_shuffle_files(df.sparkSession):
        file.unlink(missing_ok=True)
    result = [first_row, *row_iterator]
    assert list_shuffle_files(df.sparkSession), "nothing had to be computed again"
    return result


def test_salted_join_recovers_from_shuffle_loss(spark, copies):
    joined_df = join(copies, spark.range(2), "full", keys=[("key", "id")])
    assert_same_rows(
        collect_with_shuffle_loss(joined_df),
        [*((0, n % 3, 0) for n in range(ROW_COUNT)), (None, None, 1)],
    )


def test_row_number_over_duplicates_recovers_from_shuffle_loss(copies):
    ranked_df = deduplicate_by_rank(copies, "key", "value", debug=True).select(
        "value", "_rn"
    )
    assert_same_rows(
        collect_with_shuffle_loss(ranked_df),
        [(3 * n // ROW_COUNT, n + 1) for n in range(ROW_COUNT)],
    )


def test_hot_key_running_metrics_recover_from_shuffle_loss(copies):
    running_counts_df = with_running_metrics(
        copies, ["key"], "value", {"so_far": Count()}
    )
    assert_same_rows(
        collect_with_shuffle_loss(running_counts_df),
        [(0, n % 3, (n % 3 + 1) * ROW_COUNT // 3) for n in range(ROW_COUNT)],
    )


def test_repeat_rows_recovers_from_shuffle_loss(copies):
    assert_same_rows(
        collect_with_shuffle_loss(repeat_rows(copies, "value")),
        [(0, 1), (0, 2), (0, 2)] * (ROW_COUNT // 3),
    )
