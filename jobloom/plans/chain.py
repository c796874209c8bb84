"""Run a list of jobs sequentially, with support for resuming an interrupted run.

Downstream jobs read upstream outputs by path. If a state directory is given, each completed job writes a marker file
there, and a rerun with the same directory resumes from the first job without one.

Overwrites are idempotent and can simply be retried. Writes in any other mode are first staged in a new directory under
the state directory. Once staging completes, a marker is written and the files are moved to the output. The move can be
resumed at any point without duplicating a file, so rows are written exactly once and a partial attempt never reaches
the output. During the move, the output has an ``_UNFINISHED`` marker instead of ``_SUCCESS``, and jobs refuse to read it.
"""

import json
import logging
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from jobloom.errors import DocumentError, RestartError, noting
from jobloom.functions.expressions import Functions
from jobloom.plans.document import Document, Parameters
from jobloom.plans.job import CustomStep, build_plan
from jobloom.plans.spec import JobSpec, load_jobs
from jobloom.sinks.keyed_table import KEYED_FORMAT
from jobloom.sinks.writer import Sink, mode_allows_writing, prepare_writes, save, write
from jobloom.storage import SUCCESS, UNFINISHED, Location

log = logging.getLogger(__name__)

_PARALLEL_MOVES = 16


def run_jobs(
    spark: SparkSession,
    document: Document,
    *,
    state: str | None = None,
    steps: Mapping[str, Sequence[CustomStep]] | None = None,
    parameters: Parameters | None = None,
    functions: Functions | None = None,
) -> list[str]:
    """Validate all jobs in a document, then run them in order until one fails. Return the names of the jobs that ran.

    ``state`` is the state directory identifying this run: reuse it to resume, or pass a new one to start over.
    ``steps`` maps job names to custom steps.
    """
    jobs = load_jobs(spark, document, parameters, functions)
    steps = steps or {}
    if unknown_jobs := set(steps) - {job.name for job in jobs}:
        raise DocumentError(
            f"steps were given for jobs that the document lacks: {sorted(unknown_jobs)}"
        )

    executed_jobs = []
    for index, job in enumerate(jobs, 1):
        job_state = (
            _JobState(Location(spark, state) / f"job-{index}", job) if state else None
        )
        if job_state and job_state.is_done():
            log.info("%s was finished by an earlier run", job.name)
            continue
        with _job_context(spark, job.name):
            if job_state:
                job_state.write_once(build_plan(spark, job, steps.get(job.name, ())))
            elif mode_allows_writing(spark, job.sink):
                write(build_plan(spark, job, steps.get(job.name, ())), job.sink)
        executed_jobs.append(job.name)
    return executed_jobs


@contextmanager
def _job_context(spark: SparkSession, name: str) -> Iterator[None]:
    """Log the job's start and duration, set the Spark job description, and add the job name to any error raised."""
    sc = spark.sparkContext
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(name)
    log.info("running %s", name)
    start_time = time.monotonic()
    try:
        with noting(f"while running {name}"):
            yield
    finally:
        sc.setJobDescription(previous_description)
    log.info("finished %s in %.1f s", name, time.monotonic() - start_time)


class _JobState:
    """Tracks one job's progress with marker files in the state directory."""

    def __init__(self, folder: Location, job: JobSpec):
        self._folder = folder
        self._job = job

    def is_done(self) -> bool:
        return self._recall("done") is not None

    def write_once(self, result_df: DataFrame) -> None:
        for index, (df, sink) in enumerate(
            prepare_writes(result_df, self._job.sink), 1
        ):
            if sink.mode == "overwrite" or sink.format == KEYED_FORMAT:
                save(df, sink)
            elif sink.is_folder_of_files:
                self._stage_and_move(df, sink, f"staged-{index}")
            else:
                self._save_unless_in_doubt(df, sink, f"started-{index}")
        self._record("done")

    def _stage_and_move(self, df: DataFrame, sink: Sink, event: str) -> None:
        output_dir = Location(df.sparkSession, sink.path)
        if output_dir.file_system != self._folder.file_system:
            raise RestartError(
                f"{self._job.name}: the state folder must be on the same file system as {output_dir}"
            )
        if self._recall(event) is None:
            if not mode_allows_writing(df.sparkSession, sink):
                return
            staging_dir = self._folder / f"rows-{uuid.uuid4().hex}"
            save(df, replace(sink, path=str(staging_dir)))
            self._record(event, folder=staging_dir.name)
        publish(self._folder / self._recall(event)["folder"], output_dir)

    def _save_unless_in_doubt(self, df: DataFrame, sink: Sink, event: str) -> None:
        if self._recall(event) is not None:
            raise RestartError(
                f"{self._job.name} stopped while writing to a table or connector, which may hold some of its rows; "
                f"check that, then remove {self._folder}/{event}.json to let it write again"
            )
        self._record(event)
        save(df, sink)

    def _record(self, event: str, **details: str) -> None:
        (self._folder / f"{event}.json").create_text(
            json.dumps({"fingerprint": self._job.fingerprint, **details})
        )

    def _recall(self, event: str) -> dict | None:
        marker_file = self._folder / f"{event}.json"
        if not marker_file.exists():
            return None
        record = json.loads(marker_file.read_text())
        if record["fingerprint"] != self._job.fingerprint:
            raise RestartError(
                f"{self._job.name} was changed after it wrote its output; use a new state folder"
            )
        return record


def publish(staging_dir: Location, output_dir: Location) -> None:
    """Move staged files to the output directory.

    A new output is published in a single move. An existing one is marked as unfinished until all files are moved.
    """
    if not output_dir.exists():
        staging_dir.move_to(output_dir)
    success_marker = output_dir / SUCCESS
    unfinished_marker = output_dir / UNFINISHED
    if not staging_dir.exists():
        return
    if success_marker.exists():
        success_marker.move_to(unfinished_marker)
    elif not unfinished_marker.exists():
        unfinished_marker.create_text("")
    _move_into(staging_dir, output_dir)
    unfinished_marker.move_to(success_marker)


def _move_into(staging_dir: Location, output_dir: Location) -> None:
    """Move the remaining staged files into the output, breadth-first. New directories are moved whole.

    Data file names are unique, so a path that exists on both sides is either a partition directory, which is merged
    recursively, or a marker file, which is left in staging like ``_SUCCESS``.
    """

    def move(pair: tuple[Location, Location]) -> list[tuple[Location, Location]]:
        source, target = pair
        if not target.exists():
            source.move_to(target)
        elif source.is_folder():
            return [(child, target / child.name) for child in source.children()]
        elif not source.name.startswith("_"):
            raise RestartError(f"{target} is in the way of a staged file")
        return []

    pending_moves = [
        (child, output_dir / child.name)
        for child in staging_dir.children()
        if child.name != SUCCESS
    ]
    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        while pending_moves:
            pending_moves = [
                pair
                for child_moves in pool.map(move, pending_moves)
                for pair in child_moves
            ]
