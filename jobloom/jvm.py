"""Helpers for operations with no public PySpark API. All access to PySpark's private JVM handles lives here."""

import re
from collections.abc import Callable, Collection, Iterator
from functools import lru_cache
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

# Matches the operator name at the start of each line of a query plan string.
_OPERATOR_PATTERN = re.compile(r"^[ :+-]*(\w+)", re.MULTILINE)
_COLUMNAR_RELATION_PATTERN = re.compile(r"Relation .*\] (parquet|orc)\s*")


class Argument(NamedTuple):
    """A SQL function argument. ``constant`` holds its value if it is a string, numeric or boolean literal."""

    column: Column
    constant: Any


class OverClause(NamedTuple):
    """A window specification. Each ``order`` entry is a ``(column, descending, nulls_first)`` tuple."""

    keys: list[Column]
    order: list[tuple[Column, bool, bool]]


class FunctionCall(NamedTuple):
    """A parsed call: lowercase function name, arguments, the call as a column without OVER, and its OVER clause."""

    function: str
    arguments: list[Argument]
    column: Column
    over: OverClause | None


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_deterministic(df: DataFrame) -> bool:
    """Return whether the plan has no nondeterministic expressions such as ``rand()``."""
    return df._jdf.queryExecution().optimizedPlan().deterministic()


def get_logical_operators(df: DataFrame) -> list[str]:
    """Return the operator names in the optimized logical plan, root first."""
    return _OPERATOR_PATTERN.findall(
        df._jdf.queryExecution().optimizedPlan().toString()
    )


def get_physical_operators(df: DataFrame) -> list[str]:
    """Return the operator names in the physical plan before adaptive query execution, root first."""
    return _OPERATOR_PATTERN.findall(df._jdf.queryExecution().sparkPlan().toString())


def is_columnar_scan(df: DataFrame) -> bool:
    """Return whether the optimized plan consists only of a Parquet or ORC scan."""
    return not df.isStreaming and bool(
        _COLUMNAR_RELATION_PATTERN.fullmatch(
            df._jdf.queryExecution().optimizedPlan().toString()
        )
    )


def is_column_reference(spark: SparkSession, column: Column) -> bool:
    """Return whether ``column`` is a plain column or field reference rather than a computed expression."""
    return (
        spark._jsparkSession.expression(column._jc).nodeName() == "UnresolvedAttribute"
    )


def get_distinct_count_arguments(spark: SparkSession, column: Column) -> list[Column]:
    """Return the arguments of a ``count(DISTINCT ...)`` without FILTER or ``*``, or ``[]`` for any other expression."""
    call = spark._jsparkSession.expression(column._jc)
    if (
        call.nodeName() != "UnresolvedFunction"
        or call.nameParts().mkString(".").lower() != "count"
    ):
        return []
    is_simple_distinct = (
        call.isDistinct()
        and call.arguments().size() == call.children().size()
        and not _has_star(call)
    )
    return (
        [_column(spark, argument) for argument in _get_children(call)]
        if is_simple_distinct
        else []
    )


def check_sql_syntax(spark: SparkSession, expression: str) -> None:
    """Parse eagerly and raise ``ParseException`` on invalid SQL. ``functions.expr`` defers parsing until first use."""
    _parse_expression(spark, expression)


def parse_sql_with_functions(
    spark: SparkSession,
    expression: str,
    function_names: Collection[str],
    build_call: Callable[[str, list[Argument]], Column],
) -> Column:
    """Parse a SQL expression, replacing calls to ``function_names`` (lowercase) with the result of ``build_call``."""

    def rewrite(node):
        original_children = _get_children(node)
        children = [rewrite(child) for child in original_children]
        if (
            node.nodeName() == "UnresolvedFunction"
            and (name := node.nameParts().mkString(".").lower()) in function_names
        ):
            if not _has_no_modifiers(node):
                raise ValueError(f"{name} takes nothing but its arguments")
            return spark._jsparkSession.expression(
                build_call(name, _to_arguments(spark, children))._jc
            )
        return _with_children(spark, node, original_children, children)

    return _column(spark, rewrite(_parse_expression(spark, expression)))


def replace_calls(
    spark: SparkSession,
    column: Column,
    rewrite_call: Callable[[FunctionCall], Column | None],
) -> Column:
    """Replace each function call in ``column`` with the result of ``rewrite_call``, unless that result is None.

    Skips calls nested in a window expression or lambda, and calls with a window frame or a modifier such as DISTINCT.
    An expression containing ``*`` is returned unchanged, as star expansion would include the replacements' helper columns.
    """

    def rewrite(node):
        if (call := _to_simple_call(spark, node)) and (
            replacement := rewrite_call(call)
        ) is not None:
            return spark._jsparkSession.expression(replacement._jc)
        children = (
            []
            if node.nodeName() in ("WindowExpression", "LambdaFunction")
            else _get_children(node)
        )
        return _with_children(
            spark, node, children, [rewrite(child) for child in children]
        )

    root = spark._jsparkSession.expression(column._jc)
    return (
        column
        if _has_star(root) or (result := rewrite(root)) is root
        else _column(spark, result)
    )


def find_equality_conjuncts(spark: SparkSession, condition: str) -> list[slice | None]:
    """Return one entry per top-level AND conjunct: its slice of ``condition`` if it is an equality, otherwise None."""

    def iter_conjunct_spans(node) -> Iterator[slice | None]:
        if node.nodeName() == "And":
            yield from (
                span
                for child in _get_children(node)
                for span in iter_conjunct_spans(child)
            )
        elif node.nodeName() == "EqualTo":
            yield slice(
                node.origin().startIndex().get(), node.origin().stopIndex().get() + 1
            )
        else:
            yield None

    return list(iter_conjunct_spans(_parse_expression(spark, condition)))


@lru_cache(maxsize=1024)
def parquet_rows(spark: SparkSession, file: str) -> int:
    """Return the row count from a Parquet footer. The cached value may be stale, which is acceptable for planning."""
    parquet = getattr(spark._jvm, "org.apache.parquet.hadoop")
    path = get_hadoop_class(spark, "Path")(getattr(spark._jvm, "java.net.URI")(file))
    reader = parquet.ParquetFileReader.open(
        parquet.util.HadoopInputFile.fromPath(path, get_hadoop_configuration(spark))
    )
    try:
        return reader.getRecordCount()
    finally:
        reader.close()


def get_time_zone_names(spark: SparkSession) -> list[str]:
    """Return the time zone IDs the JVM supports. Its tz database may be older or newer than Python's."""
    java = spark._jvm.java
    return sorted(
        java.lang.String.join(" ", java.time.ZoneId.getAvailableZoneIds()).split()
    )


def get_hadoop_class(spark: SparkSession, name: str):
    """Return the named class from Hadoop's file system API."""
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def get_hadoop_configuration(spark: SparkSession):
    """Return the Hadoop configuration the session uses for reads and writes, including credentials."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def _parse_expression(spark: SparkSession, expression: str):
    return spark._jsparkSession.sessionState().sqlParser().parseExpression(expression)


def _column(spark: SparkSession, node) -> Column:
    return Column(
        getattr(spark._jvm, "org.apache.spark.sql.classic.ExpressionUtils").column(node)
    )


def _to_arguments(spark: SparkSession, nodes: list) -> list[Argument]:
    return [Argument(_column(spark, node), _get_literal_value(node)) for node in nodes]


def _to_simple_call(spark: SparkSession, node) -> FunctionCall | None:
    function, window = (
        _get_children(node) if node.nodeName() == "WindowExpression" else (node, None)
    )
    if (
        function.nodeName() != "UnresolvedFunction"
        or not _has_no_modifiers(function)
        or function.ignoreNulls()
    ):
        return None
    name = function.nameParts().mkString(".").lower()
    arguments = _to_arguments(spark, _get_children(function))
    if window is None:
        return FunctionCall(name, arguments, _column(spark, function), None)
    if "Unspecified" not in window.frameSpecification().nodeName():
        return None
    spec_nodes = _get_children(window)[:-1]
    num_partition_keys = window.partitionSpec().size()
    partition_keys = spec_nodes[:num_partition_keys]
    sort_keys = spec_nodes[num_partition_keys:]
    over = OverClause(
        [_column(spark, key) for key in partition_keys],
        [
            (
                _column(spark, key.child()),
                not key.isAscending(),
                "FIRST" in key.nullOrdering().sql(),
            )
            for key in sort_keys
        ],
    )
    return FunctionCall(name, arguments, _column(spark, function), over)


def _has_star(node) -> bool:
    return node.nodeName().startswith("UnresolvedStar") or any(
        map(_has_star, _get_children(node))
    )


def _with_children(spark: SparkSession, node, original_children: list, children: list):
    if all(new is old for new, old in zip(children, original_children)):
        return node
    return node.withNewChildren(
        getattr(spark._jvm, "org.apache.spark.api.python.PythonUtils").toSeq(children)
    )


def _has_no_modifiers(call) -> bool:
    """Return whether the call has no DISTINCT, FILTER or WITHIN GROUP clause."""
    return not call.isDistinct() and call.arguments().size() == call.children().size()


def _get_children(node) -> list:
    children = node.children()
    return [children.apply(index) for index in range(children.size())]


def _get_literal_value(node) -> Any:
    type_name = node.dataType().typeName() if node.nodeName() == "Literal" else ""
    if type_name == "string":
        return node.value().toString()
    if type_name.startswith("decimal"):
        return node.value().toDouble()
    return (
        node.value() if type_name in ("integer", "long", "double", "boolean") else None
    )
