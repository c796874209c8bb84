"""Periodic snapshots of each key's end-of-period state, built from change records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.names import exact_column, numbered_names
from jobloom.storage import checkpoint_and_measure


def month_end_snapshots(
    df: DataFrame, keys: Sequence[str], date: Column, time_col: str, value_col: str
) -> DataFrame:
    """Build month-end snapshots per key, ignoring records with a null ``date``.

    The result has the keys, ``month`` (first day of the month), ``closing``, ``carried`` and ``change``. Starting from
    its first record's month, a key gets a row for every month in which any key has a record. ``closing`` is the latest
    ``value_col`` as of that month, with ties on ``time_col`` resolved by the greatest value. ``carried`` marks values
    forward-filled from an earlier month, and ``change`` is the difference from the key's previous row.

    Records are aggregated to one per key and month before the shuffle, so the number of calendar months bounds both
    the size of each window and the list of months collected to the driver.
    """
    key_names = numbered_names("key", keys)
    dated_df = df.select(
        *map(exact_column, [*keys, time_col, value_col]), F.trunc(date, "month")
    )
    dated_df = dated_df.toDF(*key_names, "time", "value", "since").where(
        F.isnotnull("since")
    )
    closing_df = dated_df.groupBy(*key_names, "since").agg(
        F.max(F.struct("time", "value"))["value"].alias("closing")
    )
    closing_df, metrics = checkpoint_and_measure(
        closing_df, months=F.collect_set(F.unix_date("since")).cast("string")
    )
    months = F.sort_array(F.from_json(F.lit(metrics["months"]), "array<int>"))

    window = Window.partitionBy(*key_names).orderBy("since")
    valid_until = F.lead(F.unix_date("since"), default=2**31 - 1).over(window)
    intervals_df = closing_df.withColumns(
        {"until": valid_until, "before": F.lag("closing").over(window)}
    )
    covered_months = F.filter(
        months, lambda month: (month >= F.unix_date("since")) & (month < F.col("until"))
    )
    monthly_df = intervals_df.withColumn("month", F.explode(covered_months)).withColumn(
        "month", F.date_from_unix_date("month")
    )
    is_forward_filled = F.col("month") > F.col("since")
    change = F.col("closing") - F.when(is_forward_filled, F.col("closing")).otherwise(
        F.col("before")
    )
    snapshots_df = monthly_df.select(
        *key_names, "month", "closing", is_forward_filled, change
    )
    return snapshots_df.toDF(*keys, "month", "closing", "carried", "change")
