"""File streaming jobs that need custom Python code. Declarative ones are in ``documents/arriving_*.json``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.text import parse_money
from jobloom.functions.time import utc_date
from jobloom.streaming.daily import DailyTotals


def update_daily_balance_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Incrementally update the record counts and amounts per UTC day in ``output_dir`` from new balance files.

    Rows are deduplicated on id, money and timestamp. A timestamp of 0 means unset, so those records get a null day.
    """
    totals = DailyTotals(
        output_dir,
        F.when(F.col("timestamp") > 0, utc_date("timestamp")),
        parse_money("money"),
    )
    totals.follow(
        spark.readStream.schema("id bigint, money string, timestamp bigint").parquet(
            input_dir
        ),
        trigger_interval,
    )
    return totals.read(spark).withColumnRenamed("day", "utc_day")
