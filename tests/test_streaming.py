from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from jobloom import DocumentError, read, run_stream
from jobloom.jobs.common import get_bundled_document_path
from jobloom.jobs.streams import update_daily_balance_totals
from jobloom.streaming.daily import DailyTotals
from tests.support import assert_same_rows, create_df, write_parquet_input

FRIENDS_SCHEMA = "id bigint, firstname string, lastname string"
HOUSES = "id bigint, city string"
BALANCES_SCHEMA = "id bigint, money string, timestamp bigint"
SECONDS_PER_DAY = 86400


def run_stream_and_read_output(spark, tmp_path, job_name: str):
    paths = {
        key: tmp_path / key for key in ("arrivals", "friends", "output", "quarantine")
    }
    return read(
        spark,
        run_stream(
            spark,
            get_bundled_document_path(job_name),
            state=f"{tmp_path}/state",
            parameters=paths,
        ),
    )


def delete_checkpoint_commit(checkpoint_dir, batch_id: int) -> None:
    """Delete a micro-batch's commit files to simulate a crash after the write and force a replay."""
    for filename in (f"{batch_id}", f".{batch_id}.crc"):
        (checkpoint_dir / "commits" / filename).unlink()


def test_rows_are_written_or_quarantined_exactly_once_after_replay(spark, tmp_path):
    write_parquet_input(
        tmp_path / "arrivals", [(1, "Aa"), (2, None), (None, "")], HOUSES
    )
    run_stream_and_read_output(spark, tmp_path, "arriving_houses_city_length")
    for query_name in ("output", "quarantine"):
        delete_checkpoint_commit(tmp_path / "state" / query_name, 0)
    run_stream_and_read_output(spark, tmp_path, "arriving_houses_city_length")
    write_parquet_input(tmp_path / "arrivals", [(1, "Aa"), (3, None)], HOUSES)
    output_df = run_stream_and_read_output(
        spark, tmp_path, "arriving_houses_city_length"
    )
    assert_same_rows(output_df, [(1, "Aa", 2, 3), (1, "Aa", 2, 3), (None, "", 0, 1)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("id"), [(2,), (3,)]
    )


def test_stream_static_join_matches_houses_to_friends(spark, tmp_path):
    write_parquet_input(
        tmp_path / "friends",
        [(1, "a", "b"), (1, None, "c"), (None, "x", "y")],
        FRIENDS_SCHEMA,
    )
    write_parquet_input(
        tmp_path / "arrivals", [(1, "Aa"), (2, "Bb"), (None, "Cc")], HOUSES
    )
    joined_df = run_stream_and_read_output(
        spark, tmp_path, "arriving_houses_with_friends"
    )
    assert_same_rows(joined_df, [(1, "a", "b", "Aa"), (1, None, "c", "Aa")])


def test_upsert_keeps_latest_balance_when_records_arrive_out_of_order(spark, tmp_path):
    write_parquet_input(
        tmp_path / "arrivals",
        [(1, "$5", 20), (2, "$1", None), (None, "$2", 3)],
        BALANCES_SCHEMA,
    )
    run_stream_and_read_output(spark, tmp_path, "arriving_balances_latest")
    write_parquet_input(
        tmp_path / "arrivals",
        [(1, "$9", 10), (2, None, 1), (None, "$3", 3)],
        BALANCES_SCHEMA,
    )
    latest_df = run_stream_and_read_output(spark, tmp_path, "arriving_balances_latest")
    assert_same_rows(latest_df, [(1, "$5", 20), (2, None, 1), (None, "$3", 3)])


def test_stream_captures_malformed_records_like_batch_read(spark, tmp_path):
    (tmp_path / "arrivals/day=7").mkdir(parents=True)
    (tmp_path / "arrivals/day=7/a.csv").write_text("1,Aa\nx,Bb\n")
    source = {
        "alias": "h",
        "format": "csv",
        "path": tmp_path / "arrivals",
        "schema": HOUSES,
        "badLines": "bad",
    }
    document = {
        "input": {**source, "partitionSchema": "day int"},
        "output": {"path": tmp_path / "output"},
    }
    written = run_stream(spark, document, state=f"{tmp_path}/state")
    assert_same_rows(
        read(spark, written), [(1, "Aa", 7, None), (None, None, 7, "x,Bb")]
    )


@pytest.mark.parametrize(
    "step", [{"dedupe": "id"}, {"running": {"seen": "count"}, "time": "id"}]
)
def test_stream_rejects_batch_only_steps(spark, tmp_path, step):
    source = write_parquet_input(tmp_path / "arrivals", [], HOUSES)
    document = {
        "input": source,
        "transformations": [step],
        "output": {"path": tmp_path / "output"},
    }
    with pytest.raises(DocumentError, match="step 1: this step needs all rows"):
        run_stream(spark, document, state=f"{tmp_path}/state")


def test_query_failure_propagates_and_stops_stream(spark, tmp_path):
    source = write_parquet_input(tmp_path / "arrivals", [(1, None)], HOUSES)
    document = {
        "input": source,
        "output": {
            "path": tmp_path / "output",
            "schema": "id bigint, city string not null",
        },
    }
    with pytest.raises(StreamingQueryException, match="city is null"):
        run_stream(spark, document, state=f"{tmp_path}/state", every="1 second")
    assert not spark.streams.active


def test_daily_totals_include_late_records_and_ignore_duplicates(spark, tmp_path):
    write_parquet_input(
        tmp_path / "arrivals",
        [
            (1, "$5", SECONDS_PER_DAY),
            (None, None, 400 * SECONDS_PER_DAY),
            (1, "$9", 0),
            (1, "$9", None),
        ],
        BALANCES_SCHEMA,
    )
    update_daily_balance_totals(spark, f"{tmp_path}/arrivals", f"{tmp_path}/totals")
    write_parquet_input(
        tmp_path / "arrivals",
        [(1, "$5", SECONDS_PER_DAY), (2, "$1.000", 2 * SECONDS_PER_DAY - 1)],
        BALANCES_SCHEMA,
    )
    totals_df = update_daily_balance_totals(
        spark, f"{tmp_path}/arrivals", f"{tmp_path}/totals"
    )
    assert_same_rows(
        totals_df, [(date(1970, 1, 2), 2, 1005), (date(1971, 2, 5), 1, None)]
    )


def test_empty_or_replayed_batch_leaves_daily_totals_unchanged(spark, tmp_path):
    totals = DailyTotals(str(tmp_path), F.col("on"), F.col("amount"))
    for batch_id, rows in (
        (0, []),
        *[(1, [(date(2024, 1, 1), 3)])] * 2,
        (2, [(date(2024, 1, 1), 3)]),
    ):
        totals.add(create_df(spark, rows, "on date, amount int"), batch_id)
    assert_same_rows(totals.read(spark), [(date(2024, 1, 1), 1, 3)])


def test_batch_retried_after_failed_merge_is_counted_once(spark, tmp_path, monkeypatch):
    totals = DailyTotals(str(tmp_path), F.col("on"), F.col("amount"))
    batch_df = create_df(
        spark,
        [(date(2024, 1, 1), 3), (date(9999, 12, 31), None)],
        "on date, amount int",
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("jobloom.sinks.keyed_table.KeyedTable.merge", lambda *_: 1 / 0)
        totals.add(batch_df, 0)
    totals.add(batch_df, 0)
    assert_same_rows(
        totals.read(spark), [(date(2024, 1, 1), 1, 3), (date(9999, 12, 31), 1, None)]
    )
