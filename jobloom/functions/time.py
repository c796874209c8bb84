"""Date and time zone functions. All results are independent of the session time zone."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from jobloom.jvm import get_time_zone_names
from jobloom.names import ColumnOrName, as_column

SECONDS_PER_DAY = 86400
# 9999-12-31 23:59:59 UTC in Unix epoch seconds.
MAX_EPOCH_SECONDS = 253402300799


def epoch_day(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to epoch days by floor division. Exact for all 64-bit values, unlike float division."""
    seconds = as_column(seconds)
    return F.call_function("div", seconds, F.lit(SECONDS_PER_DAY)) - (
        seconds % SECONDS_PER_DAY < 0
    ).cast("int")


def utc_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date. Return null outside the years 1970 to 9999."""
    day = epoch_day(seconds).try_cast("int")
    return F.when(
        as_column(seconds).between(0, MAX_EPOCH_SECONDS), F.date_from_unix_date(day)
    )


def to_local_time(utc_time: ColumnOrName, zone: ColumnOrName) -> Column:
    """Convert UTC to local time in ``zone``. Return null for an unknown zone, where ``convert_timezone`` would fail."""
    zone = as_column(zone)
    valid_zone = F.when(zone.isin(get_time_zone_names(SparkSession.active())), zone)
    return F.convert_timezone(F.lit("UTC"), valid_zone, utc_time)
