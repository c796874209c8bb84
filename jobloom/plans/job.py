"""Run a single job: read its inputs, apply the document's steps and then the caller's, and write the output.

The job is a single DataFrame plan, so Catalyst can prune columns and push filters down from the sink to the files.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from jobloom.errors import noting
from jobloom.functions.expressions import Functions
from jobloom.plans.document import Document, Parameters
from jobloom.plans.spec import JobSpec, load_job, load_sink
from jobloom.plans.steps import apply_steps
from jobloom.sinks.writer import check_writable, mode_allows_writing, write
from jobloom.sources.reader import Source, read, read_stream
from jobloom.storage import checkpoint, get_shared_folder

CustomStep = Callable[[DataFrame], DataFrame]

PREVIEW_ROWS = 20


def evaluate(
    spark: SparkSession,
    document: Document,
    *steps: CustomStep,
    parameters: Parameters | None = None,
    functions: Functions | None = None,
) -> DataFrame:
    """Return a job's result without writing it. The document does not need an output.

    ``document`` is the path of a JSON file or its parsed content. ``steps`` run after the document's own steps,
    ``parameters`` fill its ``${name}`` placeholders, and its expressions can call ``functions`` by name.
    """
    return build_plan(
        spark,
        load_job(spark, document, parameters, functions, needs_output=False),
        steps,
    )


def preview(
    spark: SparkSession,
    document: Document,
    *steps: CustomStep,
    rows: int = PREVIEW_ROWS,
    parameters: Parameters | None = None,
    functions: Functions | None = None,
) -> DataFrame:
    """Return up to ``rows`` result rows without writing. Joins skip skew detection because tasks stop early."""
    job = load_job(spark, document, parameters, functions, needs_output=False)
    return build_plan(spark, job.unsalted(), steps).limit(rows)


@contextmanager
def open_job(
    spark: SparkSession,
    document: Document,
    *steps: CustomStep,
    compute_once: bool = False,
    parameters: Parameters | None = None,
    functions: Functions | None = None,
) -> Iterator[DataFrame]:
    """Yield a job's result to a ``with`` block, and write it only if the block exits without an error.

    The result is lazy, so each action in the block and the final write recompute what they need. With ``compute_once``
    it is first checkpointed to the shared folder, so the rows written are exactly those the block saw.
    """
    job = load_job(spark, document, parameters, functions)
    result_df = build_plan(spark, job, steps)
    check_writable(result_df, job.sink)
    if compute_once:
        result_df = checkpoint(result_df)
    yield result_df
    write(result_df, job.sink)


def run_job(
    spark: SparkSession,
    document: Document,
    *steps: CustomStep,
    parameters: Parameters | None = None,
    functions: Functions | None = None,
) -> Source:
    """Run a job and write its result. Pass the returned source to ``read`` to load it with the types it was written in."""
    job = load_job(spark, document, parameters, functions)
    # Building the plan may scan the inputs, so fail fast if existing output conflicts with the save mode.
    mode_allows_writing(spark, job.sink)
    return write(build_plan(spark, job, steps), job.sink)


def read_inputs(
    spark: SparkSession,
    inputs: Mapping[str, Any] | Sequence,
    parameters: Parameters | None = None,
) -> dict[str, DataFrame]:
    """Read the DataFrames defined by a job's ``input`` section, keyed by alias in declaration order."""
    return open_inputs(
        spark, load_job(spark, {"input": inputs}, parameters, needs_output=False)
    )


def write_output(
    df: DataFrame, output: Mapping[str, Any], parameters: Parameters | None = None
) -> Source:
    """Write a DataFrame as configured by an ``output`` section. Pass the returned source to ``read`` to load it."""
    return write(df, load_sink(df.sparkSession, output, parameters))


def writing_to(
    output: Mapping[str, Any], parameters: Parameters | None = None
) -> CustomStep:
    """Create a step that writes as configured by an ``output`` section, then reads back the stored output.

    Creating the step validates the section but writes nothing. It can be reused to end any number of pipelines.
    """
    sink = load_sink(SparkSession.active(), output, parameters)
    return lambda df: read(df.sparkSession, write(df, sink))


def build_plan(
    spark: SparkSession,
    job: JobSpec,
    caller_steps: Sequence[CustomStep],
    streaming: bool = False,
) -> DataFrame:
    """Build a job's plan. Steps start from the first input, which is read as a stream if ``streaming`` is set."""
    inputs = open_inputs(spark, job, streaming)
    result_df = apply_steps(inputs[job.inputs[0].alias], job.steps, inputs)
    for step in caller_steps:
        result_df = result_df.transform(step)
    return result_df


def open_inputs(
    spark: SparkSession, job: JobSpec, streaming: bool = False
) -> dict[str, DataFrame]:
    """Read a job's inputs, apply each input's own steps, and return them keyed by alias."""
    # Only large inputs need this folder, but check it up front so a job does not start failing as its data grows.
    get_shared_folder(spark)
    inputs: dict[str, DataFrame] = {}
    for input_spec in job.inputs:
        read_source = read_stream if streaming and not inputs else read
        with noting(f"in {job.name}, input {input_spec.alias!r}"):
            df = read_source(spark, input_spec.source).alias(input_spec.alias)
        # Reapply the alias so it also covers columns added or replaced by the input's steps.
        inputs[input_spec.alias] = apply_steps(df, input_spec.steps, inputs).alias(
            input_spec.alias
        )
    return inputs
