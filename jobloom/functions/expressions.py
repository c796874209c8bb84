"""Parse job document expressions written in Spark SQL or PySpark Column API syntax.

SQL expressions keep their SQL semantics, so a quoted word is a string literal. Library and caller-supplied functions
can be called anywhere in them. An expression is parsed as PySpark if its ``language`` says so (required for
``length('city')``), or if it cannot be SQL: it uses ``col``, ``lit``, ``expr``, ``when``, a Column method, a lambda,
or ``&``, ``|`` or ``~`` on comparisons.

PySpark expressions are never executed as Python. The AST is traversed, and only constants, operators, column functions
and Column methods are allowed, so a document cannot import modules or open files.
"""

from __future__ import annotations

import ast
import inspect
import operator
import re
import warnings
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from jobloom.errors import DocumentError
from jobloom.functions import FUNCTION_REGISTRY
from jobloom.jvm import Argument, check_sql_syntax, parse_sql_with_functions
from jobloom.names import quoted

Functions = Mapping[str, Callable[..., Column]]

SQL, PYSPARK = LANGUAGES = ("sql", "pyspark")

_SPARK_FUNCTIONS = {
    name: getattr(F, name)
    for name in [*F.__all__, "countDistinct"]
    if name[0].islower() and (name == "call_udf" or not name.endswith(("udf", "udtf")))
}
_PYTHON_ONLY_FUNCTIONS = {"col", "column", "lit", "expr", "when"}
_PRIMITIVE_TYPE_PATTERN = re.compile(r"\b(?:str|int|bool)\b")
_COLUMN_METHODS = {name for name in dir(Column) if not name.startswith("_")}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mult: operator.mul,
    ast.Div: operator.truediv,
    ast.Mod: operator.mod,
    ast.Pow: operator.pow,
    ast.USub: operator.neg,
    ast.BitAnd: operator.and_,
    ast.BitOr: operator.or_,
    ast.Invert: operator.invert,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
}


def expression(
    text: str, functions: Functions | None = None, language: str = SQL
) -> Column:
    """Parse ``text`` into a Column. ``functions`` maps names to caller-supplied column functions."""
    custom_functions = {**FUNCTION_REGISTRY, **(functions or {})}
    try:
        if is_sql(text, language):
            return _parse_sql(text, custom_functions)
        if (tree := _try_parse_python(text)) is None:
            raise ValueError("it is not written like Python")
        value = _ColumnBuilder({**_SPARK_FUNCTIONS, **custom_functions}, {}).visit(tree)
    except (ParseException, ArithmeticError, TypeError, ValueError) as error:
        raise DocumentError(f"cannot read the expression {text!r}: {error}") from error
    return F.lit(value)


def is_sql(text: str, language: str = SQL) -> bool:
    """Return whether ``text`` is parsed as SQL, given the document's ``language``."""
    tree = _try_parse_python(text)
    return language == SQL and (
        tree is None or not any(map(_is_python_only, ast.walk(tree)))
    )


def _parse_sql(text: str, custom_functions: Functions) -> Column:
    """Parse a SQL expression, escaping ``${name}`` because Spark substitutes config variables even inside quotes."""
    spark, text = SparkSession.active(), text.replace("${", r"$\{")
    used_functions = {
        name.lower(): function
        for name, function in custom_functions.items()
        if name.lower() in text.lower()
    }
    if used_functions:
        return parse_sql_with_functions(
            spark,
            text,
            used_functions,
            lambda name, arguments: _call_function(used_functions[name], arguments),
        )
    check_sql_syntax(spark, text)
    return F.expr(text)


def _call_function(
    function: Callable[..., Column], arguments: list[Argument]
) -> Column:
    """Call ``function`` with Columns, passing plain values for parameters annotated as primitive, non-Column types."""
    parameters = inspect.signature(function, follow_wrapped=False).parameters.values()
    values = [argument.column for argument in arguments]
    for index, (parameter, argument) in enumerate(zip(parameters, arguments)):
        annotation = str(parameter.annotation)
        if (
            _PRIMITIVE_TYPE_PATTERN.search(annotation)
            and "Column" not in annotation
            and not hasattr(function, "returnType")
        ):
            if argument.constant is None:
                raise ValueError(f"the argument `{parameter.name}` must be a constant")
            values[index] = argument.constant
    return F.lit(function(*values))


def _try_parse_python(text: str) -> ast.expr | None:
    with warnings.catch_warnings(action="ignore"):
        try:
            return ast.parse(text.strip(), mode="eval").body
        except (SyntaxError, ValueError):
            return None


def _is_python_only(node: ast.AST) -> bool:
    match node:
        case ast.Call(func=ast.Name(id=name)):
            return name in _PYTHON_ONLY_FUNCTIONS
        case ast.Call(func=ast.Attribute(attr=name)):
            return name in _COLUMN_METHODS
        case ast.BinOp(op=ast.BitAnd() | ast.BitOr(), left=left, right=right):
            return isinstance(left, ast.Compare) or isinstance(right, ast.Compare)
        case ast.UnaryOp(op=ast.Invert(), operand=ast.Compare()) | ast.Lambda():
            return True
    return False


class _ColumnBuilder(ast.NodeVisitor):
    """AST visitor that translates supported nodes into PySpark calls and rejects all other node types."""

    def __init__(self, functions: Functions, lambda_arguments: Mapping[str, Column]):
        self._functions = functions
        self._lambda_arguments = lambda_arguments

    def generic_visit(self, node: ast.AST):
        raise ValueError(f"`{ast.unparse(node)}` is not part of the column API")

    def visit_Constant(self, node: ast.Constant) -> Any:
        return node.value

    def visit_List(self, node: ast.List | ast.Tuple) -> list:
        return self._values(node.elts)

    visit_Tuple = visit_List

    def visit_Dict(self, node: ast.Dict) -> dict:
        return ast.literal_eval(node)

    def visit_Name(self, node: ast.Name) -> Column:
        return (
            self._lambda_arguments[node.id]
            if node.id in self._lambda_arguments
            else F.expr(node.id)
        )

    def visit_Attribute(self, node: ast.Attribute) -> Column:
        path = [node.attr]
        root = node.value
        while isinstance(root, ast.Attribute):
            path = [root.attr, *path]
            root = root.value
        if isinstance(root, ast.Name) and root.id not in self._lambda_arguments:
            return F.col(".".join(map(quoted, [root.id, *path])))
        return self._column(node.value).getField(node.attr)

    def visit_Subscript(self, node: ast.Subscript) -> Column:
        return self._column(node.value)[self.visit(node.slice)]

    def visit_Slice(self, node: ast.Slice) -> slice:
        return slice(
            *[part and self.visit(part) for part in (node.lower, node.upper, node.step)]
        )

    def visit_UnaryOp(self, node: ast.UnaryOp) -> Any:
        return self._operator(node, node.op)(self.visit(node.operand))

    def visit_BinOp(self, node: ast.BinOp) -> Any:
        return self._operator(node, node.op)(
            self.visit(node.left), self.visit(node.right)
        )

    def visit_Compare(self, node: ast.Compare) -> Any:
        if len(node.ops) > 1:
            raise ValueError("comparisons that are joined by & or | need parentheses")
        return self._operator(node, node.ops[0])(
            self.visit(node.left), self.visit(node.comparators[0])
        )

    def visit_Call(self, node: ast.Call) -> Any:
        match node.func:
            case ast.Name(id=name) if name in self._functions:
                function = self._functions[name]
            case ast.Attribute(value=receiver, attr=name) if name in _COLUMN_METHODS:
                function = getattr(self._column(receiver), name)
            case other:
                raise ValueError(f"`{ast.unparse(other)}` is not a column function")
        return function(
            *self._values(node.args),
            **{kwarg.arg: self.visit(kwarg.value) for kwarg in node.keywords},
        )

    def visit_Lambda(self, node: ast.Lambda) -> Callable[..., Column]:
        param_names = [argument.arg for argument in node.args.args]

        def visit_body(*columns: Column) -> Column:
            bindings = {**self._lambda_arguments, **dict(zip(param_names, columns))}
            return _ColumnBuilder(self._functions, bindings).visit(node.body)

        # PySpark inspects a function's arity, so each wrapper needs a fixed number of parameters.
        wrappers_by_arity = {
            1: lambda x: visit_body(x),
            2: lambda x, y: visit_body(x, y),
            3: lambda x, y, z: visit_body(x, y, z),
        }
        return wrappers_by_arity.get(len(param_names)) or self.generic_visit(node)

    def _values(self, nodes: list[ast.expr]) -> list:
        values = []
        for node in nodes:
            values.extend(
                self.visit(node.value)
                if isinstance(node, ast.Starred)
                else [self.visit(node)]
            )
        return values

    def _operator(self, node: ast.AST, op: ast.AST) -> Callable:
        return _OPERATORS.get(type(op)) or self.generic_visit(node)

    def _column(self, node: ast.AST) -> Column:
        value = self.visit(node)
        if not isinstance(value, Column):
            raise ValueError(f"`{ast.unparse(node)}` is not a column")
        return value
