"""As-of (point-in-time) joins that match each record to the version in effect at its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.names import exact_column, quoted, find_duplicate_names, unique_column_name
from jobloom.skew import figures
from jobloom.skew.ordered_groups import OrderedGroups


def join_as_of(
    records: DataFrame, versions: DataFrame, keys: Sequence[str], time: str, since: str
) -> DataFrame:
    """Left join each record to the single latest version with the same keys and ``since <= time``.

    Version columns are null if nothing matches or the record has a null join key or time. Ties on ``since`` go to the
    greatest version, compared column by column, so the result does not depend on row order.

    A non-equi join would compare every record of a key with every version of it. Instead, both inputs are unioned into
    one timeline and the latest version is forward-filled, which takes one shuffle and linear work even for a hot key.
    """
    added_columns = [
        since,
        *(name for name in versions.columns if name not in (*keys, since)),
    ]
    if duplicate_names := find_duplicate_names(
        records.sparkSession, [*records.columns, *added_columns]
    ):
        raise ValueError(
            f"both the records and the versions have the columns {', '.join(duplicate_names)}"
        )

    version_col = unique_column_name("version", records)
    effective_version_col = unique_column_name("in_force", records)
    version_starts = versions.dropna(
        subset=[quoted(name) for name in (*keys, since)]
    ).select(
        *map(exact_column, keys),
        exact_column(since).alias(time),
        F.struct(*[exact_column(name).alias(name) for name in added_columns]).alias(
            version_col
        ),
    )
    timeline = records.unionByName(version_starts, allowMissingColumns=True)
    return (
        OrderedGroups.of(timeline, [exact_column(key) for key in keys], quoted(time))
        .with_figures(
            {effective_version_col: figures.running_extreme(version_col, greatest=True)}
        )
        .where(F.isnull(version_col))
        .to_frame()
        .select(*map(exact_column, records.columns), f"{effective_version_col}.*")
    )
