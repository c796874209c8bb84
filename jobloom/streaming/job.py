"""Run a job document as a Structured Streaming query.

The first input is the streaming source; the others are static tables for stream-static joins. File outputs are always
appended to, regardless of the document's save mode, using Spark's file sink, whose commit log provides exactly-once
semantics. Keyed tables are upserted after each micro-batch, so replays are idempotent. A quarantine output runs as a
second query over the same input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from jobloom.errors import DocumentError
from jobloom.functions.expressions import Functions
from jobloom.plans.document import Document, Parameters
from jobloom.plans.job import CustomStep, build_plan
from jobloom.plans.spec import load_job
from jobloom.sinks.keyed_table import KEYED_FORMAT
from jobloom.sinks.writer import Sink, prepare_writes, save
from jobloom.sources.reader import Source


def run_stream(
    spark: SparkSession,
    document: Document,
    *steps: CustomStep,
    state: str,
    every: str | None = None,
    parameters: Parameters | None = None,
    functions: Functions | None = None,
) -> Source:
    """Process data that arrived since the last run with the same ``state`` checkpoint directory, then stop.

    With a trigger interval such as ``every="5 minutes"``, the query runs until it is stopped or fails. As with
    ``run_job``, pass the returned source to ``read(spark, source)`` to load the output.
    """
    job = load_job(spark, document, parameters, functions)
    if len(job.inputs[0].source.paths) > 1:
        raise DocumentError("a stream is read from one path, which may hold wildcards")
    *quarantine_writes, output_write = prepare_writes(
        build_plan(spark, job, steps, streaming=True), job.sink
    )
    writers = {f"{state}/output": _build_stream_writer(*output_write)}
    writers.update(
        {
            f"{state}/quarantine": _build_stream_writer(*write)
            for write in quarantine_writes
        }
    )
    run_streaming_queries(writers, every)
    return output_write.as_source()


def run_streaming_queries(
    writers: dict[str, DataStreamWriter], every: str | None
) -> None:
    """Run ``writers``, keyed by checkpoint location, as concurrent queries. Stop all of them if one fails."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries: list[StreamingQuery] = []
    try:
        for checkpoint, writer in writers.items():
            queries.append(
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )
        _await_all(queries)
    finally:
        for query in queries:
            query.stop()


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    active_queries = list(queries)
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]


def _build_stream_writer(df: DataFrame, sink: Sink) -> DataStreamWriter:
    if sink.format == KEYED_FORMAT:
        return df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: save(batch_df, sink)
        )
    if sink.table:
        raise DocumentError(
            "a stream writes to a path or a connector, not to a catalog table"
        )
    writer = df.writeStream.format(sink.format).options(
        **sink.options, **({"path": sink.path} if sink.path else {})
    )
    return writer.partitionBy(*sink.partition_by) if sink.partition_by else writer
