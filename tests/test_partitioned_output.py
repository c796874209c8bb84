"""Test that partitioned writes rebalance only when rows are not already clustered by the partition columns."""

from datetime import UTC, datetime
from pathlib import Path

import pytest

from jobloom import read, write_output
from jobloom.errors import DocumentError, OutputError
from jobloom.jobs import exports
from jobloom.jobs.common import SCHEMAS
from tests.support import (
    assert_same_rows,
    configured,
    collect_rows,
    write_parquet_input,
)

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
JANUARY, FEBRUARY = (
    int(datetime(2024, month, 1, tzinfo=UTC).timestamp()) for month in (1, 2)
)


def get_write_plan(spark, output_dir: Path) -> str:
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [
        executions.apply(index).physicalPlanDescription()
        for index in range(executions.size())
    ]
    return next(
        plan
        for plan in reversed(plans)
        if "WriteFiles" in plan and str(output_dir) in plan
    )


def test_balances_in_arrival_order_are_written_without_shuffle_or_sort(spark, tmp_path):
    batches = [
        [(1, JANUARY), (None, None), (1, JANUARY), (2, -1), (None, JANUARY + 5)],
        [
            (1, FEBRUARY),
            (3, FEBRUARY - 1),
            (1, FEBRUARY + 9),
            (2, 253402300800),
            (4, 0),
        ],
    ]
    rows_by_file = [
        [
            (key, "", timestamp, ("1", None, ""), (None,), ["a", None])
            for key, timestamp in rows
        ]
        for rows in batches
    ]
    for rows in rows_by_file:
        write_parquet_input(tmp_path / "balances.parquet", rows, SCHEMAS["balances"])
    output_dir = tmp_path / "by_month"
    summary_df = exports.balances_by_month(spark, str(tmp_path), str(output_dir))
    plan = get_write_plan(spark, output_dir)
    assert "Exchange" not in plan and "Sort" not in plan
    expected_months = [
        (2024, 1, 4, 2, JANUARY, FEBRUARY - 1),
        (2024, 2, 2, 1, FEBRUARY, FEBRUARY + 9),
        (1970, 1, 1, 1, 0, 0),
    ]
    assert_same_rows(
        summary_df, [*expected_months, (None, None, 3, 1, -1, 253402300800)]
    )
    assert_same_rows(
        spark.read.parquet(str(output_dir)).drop("utc_year", "utc_month"),
        rows_by_file[0] + rows_by_file[1],
    )


def test_empty_balances_produce_empty_monthly_summary(spark, tmp_path):
    write_parquet_input(tmp_path / "balances.parquet", [], SCHEMAS["balances"])
    assert_same_rows(exports.balances_by_month(spark, str(tmp_path)), [])


@pytest.mark.parametrize(
    ("folder", "is_gathered", "files"),
    [
        pytest.param("id div 100", False, 4, id="in order"),
        pytest.param("if(id % 10 = 0, null, 7)", False, 8, id="one hot folder"),
        pytest.param("id % 12", True, 12, id="evenly scattered"),
        pytest.param("if(id < 40, id, 0)", True, 40, id="one task meets many folders"),
    ],
)
def test_auto_rebalance_shuffles_only_unclustered_input(
    spark, tmp_path, folder, is_gathered, files
):
    df = spark.range(400, numPartitions=4).selectExpr(
        "id AS count", f"{folder} AS task"
    )
    written_source = write_output(
        df, {"path": tmp_path / "out", "partitionBy": "task", "rebalance": "auto"}
    )
    assert ("Exchange" in get_write_plan(spark, tmp_path / "out")) == is_gathered
    assert len(list(tmp_path.glob("out/*/*.parquet"))) == files
    assert_same_rows(read(spark, written_source), collect_rows(df))


def test_max_file_writers_setting_is_preserved_even_after_failed_write(spark, tmp_path):
    df = spark.range(4).selectExpr("nullif(id, 3) AS id", "1 AS day")
    output = {"partitionBy": "day", "rebalance": "auto"}
    with configured(spark, {MAX_FILE_WRITERS_KEY: "3"}):
        write_output(df, {**output, "path": tmp_path / "good"})
        with pytest.raises(OutputError, match="id is null"):
            write_output(
                df,
                {
                    **output,
                    "path": tmp_path / "bad",
                    "schema": "id bigint not null, day int",
                },
            )
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "3"


def test_invalid_rebalance_option_is_rejected(spark, tmp_path):
    with pytest.raises(DocumentError, match="`rebalance` must be"):
        write_output(spark.range(1), {"path": tmp_path / "out", "rebalance": "false"})
