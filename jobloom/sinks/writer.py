"""Write a DataFrame in any format supported by the Spark session."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobloom import settings
from jobloom.errors import OutputError, OutputExistsError
from jobloom.names import (
    exact_column,
    fold_case,
    find_duplicate_names,
    unique_column_name,
)
from jobloom.sinks.keyed_table import KEYED_FORMAT, KeyedTable
from jobloom.sinks.schema import (
    enforce_schema,
    refusing_broken_rows,
    split_valid_invalid,
)
from jobloom.sizing import is_deterministic
from jobloom.sources.reader import FILE_FORMATS, Source
from jobloom.storage import Location, checkpoint, scratch_folder

DEFAULT_FORMAT = "parquet"
DEFAULT_MODE = "error"
SAVE_MODES = ("error", "ignore", "append", "overwrite")
AUTO = "auto"

_TRIAL_WRITE_ROWS = 10
# Every open file allocates buffers regardless of its row count, so a task's files share one file's dictionary budget.
_MAX_OPEN_FILES = 16
_SMALL_DICTIONARY_OPTIONS = {"parquet.dictionary.page.size": 2**20 // _MAX_OPEN_FILES}


@dataclass(frozen=True)
class Sink:
    """Write configuration for a ``path``, a catalog ``table``, or a destination set in a connector's ``options``.

    Rows that violate ``schema`` fail the write, unless ``quarantine`` names a folder for them. With ``check_first``,
    existing output is only overwritten after all new rows are materialized and a trial write succeeds. ``rebalance``
    shuffles rows by output partition or bucket before writing; ``"auto"`` skips the shuffle if they are already
    clustered by partition. ``keys`` and ``order`` apply to keyed tables.
    """

    path: str | None = None
    format: str = DEFAULT_FORMAT
    mode: str = DEFAULT_MODE
    table: str | None = None
    schema: StructType | None = None
    quarantine: str | None = None
    check_first: bool = True
    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    buckets: int | None = None
    rebalance: bool | str = True
    keys: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    options: Mapping[str, Any] = field(default_factory=dict)

    @property
    def is_folder_of_files(self) -> bool:
        """Whether the sink is a plain folder, so rows can be appended by moving files into it."""
        return self.format in FILE_FORMATS and self.table is None


class PreparedWrite(NamedTuple):
    """A DataFrame that is ready to write, and its sink."""

    rows: DataFrame
    sink: Sink

    def as_source(self) -> Source:
        """Return a source that reads the output back with its original types, even if it is empty or text-based."""
        sink = self.sink
        source = Source(
            (sink.path,) if sink.path else (),
            sink.format,
            sink.table,
            options=sink.options,
        )
        return (
            replace(source, schema=self.rows.schema, in_schema_order=True)
            if sink.is_folder_of_files
            else source
        )


def write(df: DataFrame, sink: Sink) -> Source:
    """Validate and write ``df``. Return a source for reading the output back with ``read(spark, source)``."""
    if not mode_allows_writing(df.sparkSession, sink):
        return _build_validated_writes(df, sink)[-1].as_source()
    writes = prepare_writes(df, sink)
    for prepared in writes:
        save(*prepared)
    return writes[-1].as_source()


def mode_allows_writing(spark: SparkSession, sink: Sink) -> bool:
    """If the output folder exists, return False in ``ignore`` mode and raise ``OutputExistsError`` in ``error`` mode.

    Spark runs the same check, but only after the inputs have been sampled and the quarantine has been written.
    """
    if sink.mode not in ("error", "ignore") or not (
        sink.is_folder_of_files and Location(spark, sink.path).exists()
    ):
        return True
    if sink.mode == "ignore":
        return False
    raise OutputExistsError(
        f"{sink.path} already exists; set the output's `mode` to replace it or to add to it"
    )


def check_writable(df: DataFrame, sink: Sink) -> None:
    """Raise ``OutputError`` if the columns of ``df`` are incompatible with the sink. Does not trigger a Spark job."""
    _build_validated_writes(df, sink)


def prepare_writes(df: DataFrame, sink: Sink) -> list[PreparedWrite]:
    """Apply the output schema and refuse what cannot be written, without touching the output.

    The last write is the output itself. With a quarantine, the rows that break the schema go there first. Both writes
    must see the same rows, or one could land in both or in neither, so a result that might vary is stored first.
    """
    writes = _build_validated_writes(df, sink)
    if df.isStreaming:
        return writes
    if sink.quarantine and not is_deterministic(df):
        writes = _build_validated_writes(checkpoint(df), sink)
    with refusing_broken_rows():
        return [
            _preflight_overwrite(*prepared) if sink.check_first else prepared
            for prepared in writes
        ]


def save(df: DataFrame, sink: Sink) -> None:
    """Write a prepared DataFrame to the sink."""
    with refusing_broken_rows():
        if sink.format == KEYED_FORMAT:
            KeyedTable(df.sparkSession, sink.path, sink.keys, sink.order).merge(df)
        elif sink.rebalance == AUTO and _can_write_without_shuffle(df, sink):
            with settings.keeping_files_open(df.sparkSession, _MAX_OPEN_FILES):
                save(
                    df,
                    replace(
                        sink,
                        rebalance=False,
                        options={**_SMALL_DICTIONARY_OPTIONS, **sink.options},
                    ),
                )
        elif sink.table is None:
            _build_writer(df, sink).save(sink.path)
        else:
            _build_writer(df, sink).saveAsTable(
                sink.table, **({"path": sink.path} if sink.path else {})
            )


def _overwrites_existing_output(spark: SparkSession, sink: Sink) -> bool:
    """Return whether output is overwritten. Excludes dynamic partition overwrite, which keeps old data until commit."""
    options = {key.lower(): str(value).lower() for key, value in sink.options.items()}
    if sink.mode != "overwrite":
        return False
    if not sink.is_folder_of_files:
        return sink.table is None or spark.catalog.tableExists(sink.table)
    is_dynamic = (
        sink.partition_by and options.get("partitionoverwritemode") == "dynamic"
    )
    return not is_dynamic and Location(spark, sink.path).holds_anything()


def _preflight_overwrite(df: DataFrame, sink: Sink) -> PreparedWrite:
    """Before an overwrite, run an empty trial write to a scratch folder, checkpoint ``df``, and trial-write a few rows.

    Spark deletes existing output before it validates the format or computes a row, so a failure would lose data.
    """

    def run_trial_write(sample_df: DataFrame) -> None:
        if sink.format in FILE_FORMATS:
            _build_writer(sample_df, replace(sink, bucket_by=(), rebalance=False)).save(
                scratch_folder(spark, "trial")
            )

    spark = df.sparkSession
    if not _overwrites_existing_output(spark, sink):
        return PreparedWrite(df, sink)
    run_trial_write(df.limit(0))
    checkpointed_df = checkpoint(df)
    run_trial_write(checkpointed_df.limit(_TRIAL_WRITE_ROWS))
    return PreparedWrite(checkpointed_df, sink)


def _build_writer(df: DataFrame, sink: Sink) -> DataFrameWriter:
    writer = (
        _repartition_for_write(df, sink)
        .write.format(sink.format)
        .mode(sink.mode)
        .options(**sink.options)
    )
    if sink.partition_by:
        writer = writer.partitionBy(*sink.partition_by)
    if sink.bucket_by:
        writer = writer.bucketBy(sink.buckets, *sink.bucket_by).sortBy(*sink.bucket_by)
    return writer


def _build_validated_writes(df: DataFrame, sink: Sink) -> list[PreparedWrite]:
    writes = []
    if sink.quarantine:
        df, invalid_df = split_valid_invalid(df, sink.schema)
        writes.append(
            PreparedWrite(
                invalid_df,
                Sink(sink.quarantine, mode="append" if sink.keys else sink.mode),
            )
        )
    elif sink.schema is not None:
        df = enforce_schema(df, sink.schema)
    writes.append(PreparedWrite(df, replace(sink, schema=None, quarantine=None)))
    for prepared in writes:
        _check_columns(*prepared)
    return writes


def _repartition_for_write(df: DataFrame, sink: Sink) -> DataFrame:
    """Rebalance by output partition and bucket, so that tasks do not each write a small file to every one.

    Rebalancing co-locates a partition's rows and, unlike repartitioning, splits partitions too large for one task.
    """
    partition_cols = [exact_column(name) for name in sink.partition_by]
    if sink.bucket_by and sink.rebalance:
        bucket_col = unique_column_name("bucket", df)
        bucketed_df = df.withColumn(
            bucket_col, F.pmod(F.hash(*map(exact_column, sink.bucket_by)), sink.buckets)
        )
        return bucketed_df.hint("rebalance", *partition_cols, F.col(bucket_col)).drop(
            bucket_col
        )
    return (
        df.hint("rebalance", *partition_cols)
        if partition_cols and sink.rebalance
        else df
    )


def _can_write_without_shuffle(df: DataFrame, sink: Sink) -> bool:
    """Return whether every task can write its rows with one open file per partition. Scans the partition columns.

    Each task must write to few partitions, and its open files, which buffer all its rows compressed, must not exceed
    the uncompressed size of its largest partition: after a rebalance, one task would sort at least that much.
    Bucketed output is always sorted.
    """
    if sink.format not in FILE_FORMATS or sink.bucket_by or not sink.partition_by:
        return False
    partition_key = F.struct(*map(exact_column, sink.partition_by))
    row_counts_df = (
        df.select(F.spark_partition_id().alias("task"), partition_key.alias("folder"))
        .groupBy("task", "folder")
        .count()
    )
    within_limits = (F.count("*") < _MAX_OPEN_FILES) & (
        F.sum("count") / settings.FILE_COMPRESSION_RATIO <= F.max("count")
    )
    return (
        row_counts_df.groupBy("task")
        .agg(within_limits.alias("fits"))
        .where("NOT fits")
        .isEmpty()
    )


def _check_columns(df: DataFrame, sink: Sink) -> None:
    spark = df.sparkSession
    if duplicates := find_duplicate_names(spark, df.columns):
        raise OutputError(
            f"the result has several columns named {', '.join(duplicates)}; drop or rename all but one"
        )
    available = fold_case(spark, df.columns)
    for kind, names in (("partition", sink.partition_by), ("bucket", sink.bucket_by)):
        if missing := [
            name for name in fold_case(spark, names) if name not in available
        ]:
            raise OutputError(
                f"unknown {kind} column {', '.join(missing)}; the result has {', '.join(df.columns)}"
            )
