from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from jobloom import JobError, OutputError, evaluate, run_job, settings
from jobloom.sinks import keyed_table
from jobloom.sinks.keyed_table import KeyedTable
from tests.support import (
    assert_same_rows,
    configured,
    create_df,
    get_executed_plan,
    write_parquet_input,
)

SCHEMA = "id bigint, version bigint"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path / "table"), ["id"], ["version desc"])


def test_late_and_replayed_batches_do_not_overwrite_newer_rows(spark, tmp_path):
    output = {
        "format": "keyed",
        "path": tmp_path / "table",
        "keys": "id",
        "order": "version desc",
    }
    newer_batch = write_parquet_input(tmp_path / "newer", [(1, 5), (None, 2)], SCHEMA)
    older_batch = write_parquet_input(
        tmp_path / "older", [(1, 4), (2, None), (None, 1)], SCHEMA
    )
    for batch in (newer_batch, older_batch, older_batch):
        run_job(spark, {"input": batch, "output": output})
    result = evaluate(
        spark, {"input": {"alias": "t", "format": "keyed", "path": output["path"]}}
    )
    assert_same_rows(result, [(1, 5), (2, None), (None, 2)])


def test_failed_merge_leaves_previous_snapshot_readable(spark, table):
    table.merge(create_df(spark, [(1, 1)], SCHEMA))
    with pytest.raises(PySparkException, match="lost"):
        table.merge(
            spark.range(3).withColumn("version", F.raise_error("lost").cast("long"))
        )
    with pytest.raises(OutputError, match="has the columns"):
        table.merge(create_df(spark, [(1, "2")], "id bigint, version string"))
    assert_same_rows(table.read(), [(1, 1)])


def test_small_batches_do_not_rewrite_large_table(
    spark, table, tmp_path, as_if_huge, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_FOLDERS", 2)
    table.merge(spark.range(20000).withColumn("version", F.col("id")))
    for batch in ([(1, 9), (None, 1)], [(2, 0), (-1, 3)], [(1, 8), (None, 2)]):
        table.merge(create_df(spark, batch, SCHEMA))
    assert spark.read.parquet(f"{tmp_path}/table/rows-*").count() < 20010

    expected = [(1, 9), (None, 2), (-1, 3), *((n, n) for n in range(20000) if n != 1)]
    assert_same_rows(table.read(), expected)
    plan_above_bucketed_scan = get_executed_plan(table.read()).split("Bucketed: true")[
        0
    ]
    assert (
        "Exchange" not in plan_above_bucketed_scan
        and "Scan" in plan_above_bucketed_scan
    )
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("jobloom_keyed")
    ]


def test_nested_key_table_is_unbucketed_and_respects_broadcast_limit(
    spark, tmp_path, as_if_huge
):
    table = KeyedTable(spark, str(tmp_path / "table"), ["owner.id"], ["version desc"])
    for row_count, version in ((20000, 1), (3, 2)):
        table.merge(
            spark.range(row_count).select(
                F.struct("id").alias("owner"), F.lit(version).alias("version")
            )
        )
    expected = [((key,), 2 if key < 3 else 1) for key in range(20000)]
    assert "BroadcastHashJoin" in get_executed_plan(table.read())
    assert_same_rows(table.read(), expected)
    with configured(spark, {settings.BROADCAST_BYTES: "0"}):
        assert "Broadcast" not in get_executed_plan(table.read())
        assert_same_rows(table.read(), expected)


def test_merge_rejects_changed_sort_order(spark, table, tmp_path):
    table.merge(create_df(spark, [(1, 2)], SCHEMA))
    with pytest.raises(OutputError, match="was made with"):
        KeyedTable(spark, str(tmp_path / "table"), ["id"], ["version"]).merge(
            create_df(spark, [(1, 1)], SCHEMA)
        )


def test_read_fails_without_commit(table):
    with pytest.raises(JobError, match="no keyed table"):
        table.read()


def test_writer_deletes_own_superseded_directories_and_lists_remaining(
    spark, table, tmp_path
):
    write_parquet_input(tmp_path / "table/rows-of-another-run", [(1, 0)], SCHEMA)
    for version in (1, 2, 3):
        table.merge(create_df(spark, [(1, version)], SCHEMA))
    previous_snapshot_df = table.read()
    table.merge(create_df(spark, [(1, 4)], SCHEMA))
    assert_same_rows(previous_snapshot_df, [(1, 3)])
    superseded = [Path(directory).name for directory in table.superseded_folders()]
    assert len(superseded) == 2 and "rows-of-another-run" in superseded
    assert {Path(file).parent.name for file in table.read().inputFiles()}.isdisjoint(
        superseded
    )


def test_batches_are_compacted_at_size_ratio_threshold(spark, table, as_if_huge):
    for start_id, version in ((0, 1), (500, 2)):
        table.merge(
            spark.range(start_id, start_id + 1000).withColumn(
                "version", F.lit(version).cast("long")
            )
        )
    assert "Exchange" not in get_executed_plan(table.read())
    assert_same_rows(
        table.read(), [(key, 1 if key < 500 else 2) for key in range(1500)]
    )
