"""Incremental loads for scheduled jobs: read new partitions and append records not yet in the output.

The first input is a directory of partitions such as ``batch_no=7``, and its ``partitionSchema`` declares the partition
column. Each run writes its records and log entries to its own staging directory, moves the records to the output, and
finally commits the entries to the log. The next run completes an interrupted one, so no data is lost or duplicated.
"""

import json
import uuid
from dataclasses import replace
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from jobloom.errors import DocumentError
from jobloom.functions.expressions import Functions
from jobloom.names import exact_column
from jobloom.operators.changes import find_new_rows
from jobloom.plans.chain import publish
from jobloom.plans.document import Document, Parameters
from jobloom.plans.job import build_plan
from jobloom.plans.spec import JobSpec, load_job
from jobloom.sinks.writer import PreparedWrite, save
from jobloom.sources.reader import read
from jobloom.storage import Location, checkpoint, read_folders

_LOG_SCHEMA = "run_no int, received bigint, added bigint, folder string"


def run_incremental(
    spark: SparkSession,
    document: Document,
    *,
    state: str,
    parameters: Parameters | None = None,
    functions: Functions | None = None,
) -> DataFrame:
    """Load all partitions not yet logged in ``state``, including late-arriving ones, and return the load log.

    The log has one row per partition: the partition column, the ``run_no`` that loaded it, the number of rows
    ``received`` from the steps, the number of records ``added``, and its ``folder``. Rows are deduplicated on all
    non-partition columns using null-safe equality. A new record is attributed to the lowest partition value that
    contains it in that run. A run with no new partitions is a no-op.
    """
    job = load_job(spark, document, parameters, functions)
    partition_field = _partition_column(job)
    state_dir = Location(spark, state)

    def read_log() -> DataFrame:
        log_paths = map(str, (state_dir / "log").children())
        return read_folders(
            spark,
            log_paths,
            StructType([partition_field, *StructType.fromDDL(_LOG_SCHEMA)]),
        )

    while True:
        run_no = len((state_dir / "log").children()) + 1
        manifest = state_dir / f"run-{run_no}.json"
        is_recovery = manifest.exists()
        if not is_recovery:
            new_partitions = _find_new_partitions(job, partition_field, read_log())
            if not new_partitions:
                return read_log()
            staging_dir = state_dir / f"attempt-{uuid.uuid4().hex}"
            _stage_partitions(spark, job, new_partitions, run_no, staging_dir)
            manifest.create_text(json.dumps({"folder": staging_dir.name}))
        staging_dir = state_dir / json.loads(manifest.read_text())["folder"]
        publish(staging_dir / "records", Location(spark, job.sink.path))
        (staging_dir / "entries").move_to(state_dir / f"log/run-{run_no}")
        if not is_recovery:
            return read_log()


def _partition_column(job: JobSpec) -> StructField:
    source, sink = job.inputs[0].source, job.sink
    if len(source.paths) != 1 or len(source.partition_schema or ()) != 1:
        raise DocumentError(
            "the first input needs one `path`, and the column of its folders as its `partitionSchema`"
        )
    if not sink.is_folder_of_files or sink.mode != "append" or sink.schema:
        raise DocumentError(
            "the output must be a folder of files with the `mode` append and without a `schema`"
        )
    return source.partition_schema[0]


def _find_new_partitions(
    job: JobSpec, partition_field: StructField, log_df: DataFrame
) -> list[str]:
    available = {
        child.name
        for child in Location(
            log_df.sparkSession, *job.inputs[0].source.paths
        ).children()
    }
    loaded = set(log_df.select("folder").toArrow()["folder"].to_pylist())
    return sorted(
        name
        for name in available - loaded
        if name.startswith(f"{partition_field.name}=")
    )


def _stage_partitions(
    spark: SparkSession,
    job: JobSpec,
    partitions: list[str],
    run_no: int,
    staging_dir: Location,
) -> None:
    first_input, *other_inputs = job.inputs
    (base_path,), (partition_field,) = (
        first_input.source.paths,
        first_input.source.partition_schema,
    )
    paths = tuple(f"{base_path}/{name}" for name in partitions)
    new_source = replace(
        first_input.source,
        paths=paths,
        options={**first_input.source.options, "basePath": base_path},
    )
    incoming_df = build_plan(
        spark,
        replace(job, inputs=(replace(first_input, source=new_source), *other_inputs)),
        caller_steps=(),
    )
    records_df = incoming_df.drop(partition_field.name)
    partition_col = exact_column(partition_field.name)
    output_exists = Location(spark, job.sink.path).exists()
    existing_df = (
        read(spark, PreparedWrite(records_df, job.sink).as_source())
        if output_exists
        else records_df.limit(0)
    )
    new_df = checkpoint(
        find_new_rows(incoming_df, existing_df, least=partition_field.name)
    )
    save(
        new_df.drop(partition_field.name),
        replace(job.sink, path=f"{staging_dir}/records"),
    )

    partition_table = pa.table(
        {
            "value": [unquote(name.split("=", 1)[1]) for name in partitions],
            "folder": partitions,
        }
    )
    partition_value = (
        F.col("value").cast(partition_field.dataType).alias(partition_field.name)
    )
    log_df = spark.createDataFrame(partition_table).select(
        partition_value, "folder", F.lit(run_no).alias("run_no")
    )
    for metric, df in (("received", incoming_df), ("added", new_df)):
        log_df = log_df.join(
            df.groupBy(partition_col).agg(F.count("*").alias(metric)),
            partition_field.name,
            "left",
        )
    log_df.fillna(0, ["received", "added"]).write.parquet(f"{staging_dir}/entries")
