"""Skew-aware evaluation of SQL window expressions, splitting hot keys for the common window functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from jobloom.jvm import Argument, FunctionCall, replace_calls
from jobloom.names import numbered_names, unique_column_name
from jobloom.operators.aggregate import with_aggregates
from jobloom.ordering import SortKey, ordered_window
from jobloom.sizing import is_small
from jobloom.skew import figures
from jobloom.skew.figures import SlicedWindowFunction
from jobloom.skew.ordered_groups import MAX_LAG_OFFSET, OrderedGroups


def with_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Return the same rows and types as ``df.withColumn(name, expr)``, distributing hot keys across tasks.

    This applies to the following calls anywhere in ``expr``, provided their window has no explicit frame: any aggregate
    over an unordered window; and, over an ordered window, ``row_number``, ``rank``, ``dense_rank``, ``count``, ``sum``,
    ``min``, ``max``, ``avg`` with a double result, and ``lag`` or ``lead`` with an offset of up to ``MAX_LAG_OFFSET``.
    """
    native_df = df.withColumn(name, expr)
    if df.isStreaming or is_small(df):
        return native_df
    result_df, temp_cols = df, []

    def rewrite_call(call: FunctionCall) -> Column | None:
        nonlocal result_df
        temp_col = unique_column_name("window", native_df, result_df)
        if (
            call.over is None
            or (windowed_df := _try_split_window_call(result_df, temp_col, call))
            is None
        ):
            return None
        result_df = windowed_df
        temp_cols.append(temp_col)
        return F.col(temp_col)

    rewritten_expr = replace_calls(df.sparkSession, expr, rewrite_call)
    return (
        result_df.withColumn(name, rewritten_expr).drop(*temp_cols)
        if temp_cols
        else native_df
    )


def _try_split_window_call(
    df: DataFrame, name: str, call: FunctionCall
) -> DataFrame | None:
    """Add the window call's result as column ``name``, or return None if the call cannot be split."""
    keys = call.over.keys
    sort_keys = [SortKey(*key) for key in call.over.order]
    if not sort_keys:
        return with_aggregates(df, keys, {name: call.column})
    (field,) = df.select(call.column.over(ordered_window(keys, sort_keys))).schema
    if call.function in ("lag", "lead"):
        value, offset, default = _parse_lag_lead(call.function, *call.arguments)
        if offset is None or abs(offset) > MAX_LAG_OFFSET:
            return None
        shifted_df = OrderedGroups.of(df, keys, sort_keys).with_shifted(
            name, value, offset
        )
        value_or_default = F.when(
            F.isnull(name), default.cast(field.dataType)
        ).otherwise(F.col(name)["value"])
        return shifted_df.withColumn(name, value_or_default)
    if not (window_funcs := _to_window_functions(call, field.dataType)):
        return None
    temp_cols = numbered_names(name, window_funcs)
    windowed_df = (
        OrderedGroups.of(df, keys, sort_keys)
        .with_figures(dict(zip(temp_cols, window_funcs)))
        .to_frame()
    )
    result = F.try_divide(*temp_cols) if len(temp_cols) == 2 else F.col(*temp_cols)
    return windowed_df.withColumn(name, result.cast(field.dataType)).drop(*temp_cols)


def _parse_lag_lead(
    function_name: str,
    value: Argument,
    offset: Argument | None = None,
    default: Argument | None = None,
) -> tuple[Column, int | None, Column]:
    """Return the value, the lag offset (negated for ``lead``, None if not a constant) and the default."""
    lag_offset = offset.constant if offset else 1
    lag_offset = (
        (lag_offset if function_name == "lag" else -lag_offset)
        if isinstance(lag_offset, int)
        else None
    )
    return value.column, lag_offset, default.column if default else F.lit(None)


def _to_window_functions(
    call: FunctionCall, result_type: DataType
) -> list[SlicedWindowFunction]:
    """Convert the call to one window function or a numerator/denominator pair. Return an empty list if unsupported."""
    match call.function, [argument.column for argument in call.arguments]:
        case "row_number", []:
            return [figures.row_number()]
        case "rank", []:
            return [figures.rank()]
        case "dense_rank", []:
            return [figures.dense_rank([value for value, _, _ in call.over.order])]
        case "count", [value]:
            return [_running_count(value)]
        case "sum", [value]:
            return [figures.running_sum(value)]
        case "avg" | "mean", [value] if result_type == DoubleType():
            return [figures.running_sum(value.cast("double")), _running_count(value)]
        case "min" | "max", [value]:
            return [figures.running_extreme(value, greatest=call.function == "max")]
    return []


def _running_count(value: Column) -> SlicedWindowFunction:
    return figures.running_sum(value.isNotNull().cast("int"))
