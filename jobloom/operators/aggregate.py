"""Grouped aggregations, including exact quantiles computed without loading a whole group into one task."""

import re
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.jvm import (
    Argument,
    FunctionCall,
    get_distinct_count_arguments,
    is_columnar_scan,
    is_column_reference,
    replace_calls,
)
from jobloom.names import (
    ColumnOrName,
    all_of,
    exact_column,
    numbered_names,
    unique_column_name,
)
from jobloom.operators.changes import repeat_rows
from jobloom.operators.joins import join_using
from jobloom.sizing import is_deterministic, is_small
from jobloom.skew import figures
from jobloom.skew.ordered_groups import OrderedGroups
from jobloom.storage import checkpoint, materialize

_QUANTILE_CALL = re.compile(r"\b(median|percentile)\s*\(", re.IGNORECASE)


@dataclass(frozen=True)
class Quantile:
    """The exact quantile of a numeric column at ``fraction``, interpolated like Spark's ``percentile``."""

    column: ColumnOrName
    fraction: float

    def __post_init__(self):
        if not 0 <= self.fraction <= 1:
            raise ValueError(f"a quantile lies between 0 and 1, not at {self.fraction}")


def aggregate(
    df: DataFrame, keys: Mapping[str, Column], measures: Mapping[str, Column | Quantile]
) -> DataFrame:
    """Group by the named ``keys`` and compute the named ``measures``.

    With no keys, returns exactly one row. With no measures, returns the distinct keys.
    """
    named_keys = [key.alias(name) for name, key in keys.items()]
    if not measures:
        return df.select(*named_keys).distinct()
    if distinct_counts := _distinct_counts_to_split(df, keys, measures):
        # Measures that reference each other, and distinct counts of map columns, cannot be split into passes.
        with suppress(AnalysisException):
            return _aggregate_in_passes(df, keys, measures, distinct_counts)

    df, measures = _precompute_nested_quantiles(df, keys, measures)
    quantile_columns: dict[str, ColumnOrName] = {}
    fractions: dict[str, dict[str, float]] = {}
    agg_exprs = []
    for name, measure in measures.items():
        if isinstance(measure, Quantile):
            histogram_key = (
                f"column {measure.column}"
                if isinstance(measure.column, str)
                else f"measure {name}"
            )
            quantile_columns[histogram_key] = measure.column
            fractions.setdefault(histogram_key, {})[name] = measure.fraction
            measure = F.lit(None).cast("double")
        agg_exprs.append(measure.alias(name))
    aggregated = df.groupBy(*named_keys).agg(*agg_exprs)
    if not quantile_columns:
        return aggregated

    histograms = [_histogram(df, keys, value) for value in quantile_columns.values()]
    if isinstance(
        column := next(iter(quantile_columns.values())), str
    ) and _uses_only_column(column, df, agg_exprs):
        # These measures can be computed from the histogram, so the input is scanned and parsed only once.
        key_names = numbered_names(unique_column_name("key", df), keys)
        expanded = (
            repeat_rows(histograms[0], "rows").drop("rows").toDF(*key_names, column)
        )
        aggregated = (
            expanded.groupBy(*key_names).agg(*agg_exprs).toDF(*aggregated.columns)
        )
    # Each partial result has at most one row per group and fills its own columns. Unlike a join, a union needs no keys.
    partial_results = [
        aggregated,
        *[
            _exact_quantiles(histogram, keys, requested)
            for histogram, requested in zip(histograms, fractions.values())
        ],
    ]
    unioned = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), partial_results
    )
    return unioned.groupBy(*map(exact_column, keys)).agg(
        *[
            F.first(exact_column(name), ignorenulls=True).alias(name)
            for name in measures
        ]
    )


def with_aggregates(
    df: DataFrame, keys: Sequence[Column], measures: Mapping[str, Column | Quantile]
) -> DataFrame:
    """Add each group's ``measures`` to its rows. Unlike a window, this never moves a whole group into one task."""
    group_col = unique_column_name("group", df)
    keyed = (
        df.withColumn(
            group_col, F.struct(*map(Column.alias, keys, numbered_names("key", keys)))
        )
        if keys
        else df
    )
    keyed = keyed if is_deterministic(keyed) else checkpoint(keyed)
    if not keys:
        aggregated = checkpoint(aggregate(keyed, {}, measures))
        return keyed.withColumns(
            {name: aggregated.select(exact_column(name)).scalar() for name in measures}
        )
    # Struct equality is null-safe per field, so rows with null keys also match their group.
    aggregated = checkpoint(aggregate(keyed, {group_col: F.col(group_col)}, measures))
    return join_using(keyed, aggregated, [group_col], "left").drop(group_col)


def _distinct_counts_to_split(
    df: DataFrame, keys: Mapping[str, Column], measures: Mapping[str, Column | Quantile]
) -> dict[str, list[Column]]:
    """Return the distinct counts to run separately, with their arguments, if there are several over a columnar scan."""
    spark = df.sparkSession
    distinct_counts = {
        name: arguments
        for name, measure in measures.items()
        if isinstance(measure, Column)
        and (arguments := get_distinct_count_arguments(spark, measure))
    }
    if (
        len(distinct_counts) < 2
        or not is_columnar_scan(df)
        or not all(is_column_reference(spark, key) for key in keys.values())
    ):
        return {}
    if len(measures) == len(distinct_counts) + 1:
        # A single remaining measure is cheaper to compute with the first distinct count than in a separate pass.
        del distinct_counts[next(iter(distinct_counts))]
    return distinct_counts


def _aggregate_in_passes(
    df: DataFrame,
    keys: Mapping[str, Column],
    measures: Mapping[str, Column | Quantile],
    distinct_counts: Mapping[str, list[Column]],
) -> DataFrame:
    """Run one pass per distinct count, shuffling only the keys and its arguments, and one pass for all other measures.

    Spark's default plan duplicates each row per distinct count and shuffles every copy with all the measure columns.
    """
    key_names = numbered_names("key", keys)
    aliases = dict(zip(measures, numbered_names("measure", measures)))
    partial_results = []
    for name, values in distinct_counts.items():
        value_names = numbered_names("value", values)
        distinct = (
            df.select(*keys.values(), *values).toDF(*key_names, *value_names).distinct()
        )
        partial_results.append(
            distinct.select(
                *key_names, all_of(map(F.isnotnull, value_names)).alias(aliases[name])
            )
        )
    if other_measures := {
        name: measure
        for name, measure in measures.items()
        if name not in distinct_counts
    }:
        partial_results.append(
            aggregate(df, keys, other_measures).toDF(
                *key_names, *map(aliases.get, other_measures)
            )
        )
    unioned = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), partial_results
    )
    agg_exprs = [
        (
            F.count_if(alias)
            if name in distinct_counts
            else F.first(alias, ignorenulls=True)
        )
        for name, alias in aliases.items()
    ]
    return unioned.groupBy(*key_names).agg(*agg_exprs).toDF(*keys, *measures)


def _precompute_nested_quantiles(
    df: DataFrame, keys: Mapping[str, Column], measures: Mapping[str, Column | Quantile]
) -> tuple[DataFrame, Mapping[str, Column | Quantile]]:
    """Precompute quantiles nested in measures such as ``max(x) - median(x)`` and rewrite the measures to use them."""
    columns = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, Column)
    }
    columns = {
        name: measure
        for name, measure in columns.items()
        if _QUANTILE_CALL.search(str(measure))
    }
    if not columns or df.isStreaming or is_small(df):
        return df, measures
    prefix = unique_column_name("quantile", df)
    nested_quantiles = {}

    def rewrite_quantile_call(call: FunctionCall) -> Column | None:
        if (quantile := _as_quantile(call)) is None or df.select(call.column).dtypes[0][
            1
        ] != "double":
            return None
        nested_quantiles[name := f"{prefix}{len(nested_quantiles)}"] = quantile
        return F.max(name)

    rewritten = {
        name: replace_calls(df.sparkSession, measure, rewrite_quantile_call)
        for name, measure in columns.items()
    }
    return (
        with_aggregates(df, list(keys.values()), nested_quantiles)
        if nested_quantiles
        else df
    ), {**measures, **rewritten}


def _as_quantile(call: FunctionCall) -> Quantile | None:
    match call.function, call.arguments, call.over:
        case "median", [value], None:
            return Quantile(value.column, 0.5)
        case (
            "percentile",
            [value, Argument(constant=int(fraction) | float(fraction))],
            None,
        ):
            return Quantile(value.column, fraction)
    return None


def _histogram(
    df: DataFrame, keys: Mapping[str, Column], value: ColumnOrName
) -> DataFrame:
    """Count rows per group and value, returning the numbered key columns, ``value`` and ``rows``."""
    names = [*numbered_names("key", keys), "value"]
    histogram = (
        df.select(*keys.values(), value)
        .toDF(*names)
        .groupBy(*names)
        .agg(F.count("*").alias("rows"))
    )
    return histogram if is_small(histogram) else materialize(histogram, "histogram")


def _uses_only_column(column: str, df: DataFrame, measures: list[Column]) -> bool:
    """Check that the measures reference only ``column``, unqualified, and use no ``*`` outside ``count(*)``."""
    try:
        df.select(column).toDF(column).agg(*measures)
    except AnalysisException:
        return False
    return not any(
        "*" in str(measure).lower().replace("count(*)", "") for measure in measures
    )


def _exact_quantiles(
    value_counts: DataFrame, keys: Mapping[str, Column], fractions: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles from a distributed cumulative histogram.

    Spark's built-in ``percentile`` holds all distinct values of a group in a single task's memory.
    """
    key_names = numbered_names("key", keys)
    frequency = F.when(F.isnotnull("value"), F.col("rows")).otherwise(0).alias("times")
    histogram = value_counts.select(
        *key_names, F.col("value").cast("double"), frequency
    ).where("times > 0")
    cumulative = (
        OrderedGroups.of(histogram, key_names, "value")
        .with_figures(
            {
                "reached": figures.running_sum("times"),
                "size": figures.group_sum("times"),
            }
        )
        .to_frame()
    )

    def get_value_at(position: Column) -> Column:
        return F.min(F.when(F.col("reached") > position, F.col("value")))

    def interpolate_quantile(fraction: float) -> Column:
        position = (F.col("size") - 1) * fraction
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        weight = F.max(position - F.floor(position))
        return F.when(lower == upper, lower).otherwise(
            (1 - weight) * lower + weight * upper
        )

    return (
        cumulative.groupBy(*key_names)
        .agg(*map(interpolate_quantile, fractions.values()))
        .toDF(*keys, *fractions)
    )
