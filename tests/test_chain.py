"""Tests for running job sequences and resuming them after a failure."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from jobloom import DocumentError, OutputError, RestartError, evaluate, run_jobs
from jobloom.storage import Location
from tests.support import assert_same_rows, read_files, write_parquet_input

SCHEMA = "id bigint, city string"
ROWS = [(1, "a"), (2, "b"), (2, "b"), (3, "c")]


@pytest.fixture
def chain(spark, tmp_path) -> list[dict]:
    """Return three chained copy jobs; the second appends to a partitioned output with one existing row."""
    write_parquet_input(tmp_path / "second/city=a", [(0,)], "id bigint")
    append_output = {
        "path": f"{tmp_path}/second",
        "mode": "append",
        "partitionBy": "city",
    }
    return [
        {
            "input": write_parquet_input(tmp_path / "given", ROWS, SCHEMA),
            "output": {"path": f"{tmp_path}/first"},
        },
        {"name": "append", "input": [f"{tmp_path}/first"], "output": append_output},
        {"input": f"{tmp_path}/second", "output": {"path": f"{tmp_path}/third"}},
    ]


def assert_final_output_complete(spark, tmp_path):
    assert_same_rows(spark.read.parquet(f"{tmp_path}/third"), [(0, "a"), *ROWS])


def failing(rows):
    return rows.withColumn(
        "id", F.when(F.col("id") == 3, F.raise_error("lost")).otherwise(F.col("id"))
    )


def test_downstream_jobs_read_upstream_output(spark, chain, tmp_path):
    assert run_jobs(spark, chain) == ["job 1", "append", "job 3"]
    assert_final_output_complete(spark, tmp_path)


def test_all_jobs_are_validated_before_any_runs(spark, chain, tmp_path):
    with pytest.raises(DocumentError, match="job 4: `input` is missing"):
        run_jobs(spark, [*chain, {}])
    assert not (tmp_path / "first").exists()


def test_restart_resumes_from_failed_job(spark, chain, tmp_path):
    state_dir = f"{tmp_path}/state"
    files_before = read_files(tmp_path / "second")
    with pytest.raises(PySparkException, match="lost") as exc_info:
        run_jobs(spark, chain, state=state_dir, steps={"append": [failing]})
    assert exc_info.value.__notes__ == ["while running append"]
    assert (
        read_files(tmp_path / "second") == files_before
        and not (tmp_path / "third").exists()
    )

    first_job_files = read_files(tmp_path / "first")
    assert run_jobs(spark, chain, state=state_dir) == ["append", "job 3"]
    assert run_jobs(spark, chain, state=state_dir) == []
    assert read_files(tmp_path / "first") == first_job_files
    assert_final_output_complete(spark, tmp_path)

    chain[0]["transformations"] = [{"drop": "id"}]
    with pytest.raises(RestartError, match="job 1 was changed"):
        run_jobs(spark, chain, state=state_dir)


@pytest.mark.parametrize(
    "stop_at",
    ["job-2/staged-1.json", "second/city=b", "job-2/done.json", "job-1/done.json"],
)
def test_rows_are_written_exactly_once_after_interruption(
    spark, chain, tmp_path, monkeypatch, stop_at
):
    original_move = Location.move_to

    def move_or_interrupt(source, target):
        if str(target).endswith(stop_at):
            raise InterruptedError
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_or_interrupt)
        run_jobs(spark, chain, state=f"{tmp_path}/state")
    run_jobs(spark, chain, state=f"{tmp_path}/state")
    assert_final_output_complete(spark, tmp_path)


@pytest.mark.parametrize(
    "earlier", [[], ["_SUCCESS"]], ids=["empty folder", "complete folder"]
)
def test_partially_committed_append_is_not_treated_as_complete(
    spark, chain, tmp_path, monkeypatch, earlier
):
    output_dir = tmp_path / "log"
    original_move = Location.move_to
    output_dir.mkdir()
    for name in earlier:
        (output_dir / name).touch()
    job = {
        **chain[0],
        "output": {"path": str(output_dir), "mode": "append", "partitionBy": "city"},
    }

    def move_or_interrupt(source, target):
        if target.name == "city=b":
            raise InterruptedError
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_or_interrupt)
        run_jobs(spark, job, state=f"{tmp_path}/state")
    assert (output_dir / "city=a").exists() and not (output_dir / "_SUCCESS").exists()
    for path in (output_dir, output_dir / "city=a", output_dir / "*/*.parquet"):
        with pytest.raises(RestartError, match="has not finished"):
            evaluate(
                spark, {"input": {"alias": "log", "format": "parquet", "path": path}}
            )
    run_jobs(spark, job, state=f"{tmp_path}/state")
    assert (output_dir / "_SUCCESS").exists()
    assert_same_rows(evaluate(spark, {"input": str(output_dir)}), ROWS)


def test_save_modes_are_respected_with_state_directory(spark, chain, tmp_path):
    files_before = read_files(tmp_path / "second")
    with pytest.raises(OutputError, match="already exists"):
        run_jobs(
            spark,
            {**chain[0], "output": {"path": f"{tmp_path}/second"}},
            state=f"{tmp_path}/state",
        )
    run_jobs(
        spark,
        {**chain[0], "output": {"path": f"{tmp_path}/second", "mode": "ignore"}},
        state=f"{tmp_path}/state",
    )
    assert read_files(tmp_path / "second") == files_before


def test_restart_after_interrupted_table_append_raises(spark, chain, tmp_path):
    job = {
        **chain[0],
        "output": {"table": "appended", "path": f"{tmp_path}/table", "mode": "append"},
    }
    with pytest.raises(PySparkException, match="lost"):
        run_jobs(spark, job, state=f"{tmp_path}/state", steps={"job 1": [failing]})
    with pytest.raises(RestartError, match="may hold some of its rows"):
        run_jobs(spark, job, state=f"{tmp_path}/state")
