"""Exact daily totals from a stream with late and duplicate records.

A watermark would drop late records, and without one Spark's state store would have to keep every record on the
executors. Records are stored in Parquet instead, partitioned by month and sorted by day. Each micro-batch is
deduplicated against earlier batches, and its daily increments are upserted under its batch ID. A replay after a
restart produces the same records and increments, so nothing is double-counted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.operators.changes import find_new_rows
from jobloom.sinks.keyed_table import KeyedTable
from jobloom.storage import Location, checkpoint, read_folders
from jobloom.streaming.job import run_streaming_queries

# Metadata columns added to stored records.
_DAY_COLUMN = "record_day"
_MONTH_COLUMN = "record_month"
_BATCH_COLUMN = "record_batch"


class DailyTotals:
    """A table of ``day``, ``records`` and ``total``, stored in one directory with the state needed to resume."""

    def __init__(self, folder: str, day: Column, amount: Column):
        """``day`` is a record's date, or null to exclude the record; ``amount`` is summed into ``total``."""
        self._folder = folder
        self._day = day
        self._amount = amount

    def follow(self, stream_df: DataFrame, trigger_interval: str | None = None) -> None:
        """Process records that have arrived since the last call, and keep running if ``trigger_interval`` is set."""
        run_streaming_queries(
            {f"{self._folder}/progress": stream_df.writeStream.foreachBatch(self.add)},
            trigger_interval,
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, deduplicating on all columns with null-safe equality. Batch IDs must be increasing."""
        dated_df = batch_df.withColumn(_DAY_COLUMN, self._day).where(
            F.isnotnull(_DAY_COLUMN)
        )
        new_df = find_new_rows(dated_df, known=self._stored_before(batch_id, dated_df))
        new_df = checkpoint(
            new_df.withColumn(_BATCH_COLUMN, F.lit(batch_id).cast("long"))
        )
        rebalanced_df = new_df.withColumn(
            _MONTH_COLUMN, F.trunc(_DAY_COLUMN, "month")
        ).hint("rebalance", _MONTH_COLUMN)
        rebalanced_df.sortWithinPartitions(_MONTH_COLUMN, _DAY_COLUMN).write.parquet(
            f"{self._folder}/records", "append", _MONTH_COLUMN
        )
        increments = new_df.groupBy(
            F.col(_DAY_COLUMN).alias("day"), F.col(_BATCH_COLUMN).alias("batch")
        )
        increments = increments.agg(
            F.count("*").alias("records"), F.sum(self._amount).alias("total")
        )
        self._additions(batch_df.sparkSession).merge(increments)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the daily totals as of the last fully processed batch."""
        per_day = self._additions(spark).read().groupBy("day")
        return per_day.agg(
            F.sum("records").alias("records"), F.sum("total").alias("total")
        )

    def _stored_before(self, batch_id: int, dated_df: DataFrame) -> DataFrame:
        """Read the records from earlier batches to deduplicate against.

        Only month partitions present in this batch are read, and predicate pushdown skips days outside its date range.
        """
        spark = dated_df.sparkSession
        partition_paths = {
            path.name: str(path)
            for path in Location(spark, f"{self._folder}/records").children()
        }
        partition_name = F.concat(
            F.lit(f"{_MONTH_COLUMN}="), F.trunc(_DAY_COLUMN, "month").cast("string")
        )
        overlapping_df = dated_df.where(partition_name.isin(list(partition_paths)))
        affected_partitions, min_day, max_day = overlapping_df.agg(
            F.collect_set(partition_name), F.min(_DAY_COLUMN), F.max(_DAY_COLUMN)
        ).first()
        schema = dated_df.withColumn(_BATCH_COLUMN, F.lit(batch_id).cast("long")).schema
        stored_df = read_folders(
            spark, [partition_paths[name] for name in affected_partitions], schema
        )
        return stored_df.where(
            F.col(_DAY_COLUMN).between(F.lit(min_day), F.lit(max_day))
            & (F.col(_BATCH_COLUMN) < batch_id)
        ).drop(_BATCH_COLUMN)

    def _additions(self, spark: SparkSession) -> KeyedTable:
        return KeyedTable(
            spark, f"{self._folder}/totals", ["day", "batch"], ["records desc"]
        )
