"""Exceptions raised when a job is rejected. Runtime failures surface as Spark's own exceptions."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException


class JobError(Exception):
    """A job cannot run as requested."""


class DocumentError(JobError, ValueError):
    """A job document is malformed or inconsistent."""


class MissingKeyError(DocumentError, KeyError):
    """A job document is missing a required key."""

    def __str__(self) -> str:
        return str(self.args[0])


class OutputError(JobError):
    """A result is incompatible with its target output."""


class OutputExistsError(OutputError, AnalysisException):
    """The output already exists and the save mode disallows it. Can also be caught as ``AnalysisException``."""


class RestartError(JobError):
    """A list of jobs cannot be resumed without risking data loss or duplicate rows."""


@contextmanager
def noting(note: str) -> Iterator[None]:
    """Add a note to any exception raised in the block and re-raise it, preserving its type and cause."""
    try:
        yield
    except Exception as error:
        error.add_note(note)
        raise
