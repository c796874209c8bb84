"""Declarative read-transform-write jobs for Apache Spark."""

from jobloom.errors import DocumentError, JobError, OutputError, RestartError
from jobloom.operators.dedupe import dedupe
from jobloom.operators.reshape import flatten_structs, rename_columns
from jobloom.plans.audit import run_audit
from jobloom.plans.chain import run_jobs
from jobloom.plans.incremental import run_incremental
from jobloom.plans.job import (
    evaluate,
    open_job,
    preview,
    read_inputs,
    run_job,
    write_output,
    writing_to,
)
from jobloom.sinks.writer import Sink, write
from jobloom.sources.reader import Source, read
from jobloom.streaming.job import run_stream

__all__ = [
    "DocumentError",
    "JobError",
    "OutputError",
    "RestartError",
    "Sink",
    "Source",
    "dedupe",
    "evaluate",
    "flatten_structs",
    "open_job",
    "preview",
    "read",
    "read_inputs",
    "rename_columns",
    "run_audit",
    "run_incremental",
    "run_job",
    "run_jobs",
    "run_stream",
    "write",
    "write_output",
    "writing_to",
]
