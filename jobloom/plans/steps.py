"""Transformation steps of a job document. Each is validated and compiled to a function before any input is read."""

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.errors import DocumentError, noting
from jobloom.functions.expressions import LANGUAGES, SQL, Functions, expression
from jobloom.names import exact_column, numbered_names, unique_column_name
from jobloom.operators import running
from jobloom.operators.aggregate import Quantile, aggregate
from jobloom.operators.dedupe import RANKINGS, deduplicate_by_rank
from jobloom.operators.intervals import join_intervals
from jobloom.operators.joins import JoinChain, normalize_join_type
from jobloom.operators.reshape import flatten_structs, rename_columns
from jobloom.operators.windows import with_column
from jobloom.ordering import parse_sort_keys
from jobloom.plans.conditions import NAME
from jobloom.plans.document import Section
from jobloom.plans.join_step import JoinStep

Inputs = Mapping[str, DataFrame]
Action = Callable[[DataFrame, Inputs], DataFrame] | JoinStep

_MEDIAN = re.compile(
    r"\s*median\s*\((?!\s*distinct\b)(.*)\)\s*", re.IGNORECASE | re.DOTALL
)
_PERCENTILE = re.compile(
    r"\s*percentile\s*\((?!\s*distinct\b)(.*),\s*(\d*\.?\d+)\s*\)\s*",
    re.IGNORECASE | re.DOTALL,
)


@dataclass(frozen=True)
class Step:
    """A validated step. ``place`` is its location in the document."""

    place: str
    action: Action

    def unsalted(self) -> "Step":
        """Return this step, with skew detection and salting disabled if it is a join."""
        return (
            replace(self, action=replace(self.action, salt=False))
            if isinstance(self.action, JoinStep)
            else self
        )


@dataclass(frozen=True)
class Scope:
    """The input aliases, caller-supplied functions and expression language available to a step."""

    aliases: Collection[str]
    functions: Functions | None = None
    language: str = SQL

    def within(self, section: Section) -> "Scope":
        """Return the scope for a job, input or step, each of which may override ``language``."""
        language = section.optional("language", str, default=self.language)
        if language not in LANGUAGES:
            raise section.fault(
                f"unknown language {language!r}; use one of {list(LANGUAGES)}"
            )
        return replace(self, language=language)

    def expression(self, expr: str) -> Column:
        """Parse an expression string into a Column."""
        return expression(expr, self.functions, self.language)

    def known_input(self, alias: str) -> str:
        """Validate that ``alias`` refers to an input in scope and return it."""
        if alias not in self.aliases:
            raise ValueError(
                f"the step names the unknown input {alias!r}; it can use {list(self.aliases)}"
            )
        return alias


def build_step(step: Section, scope: Scope) -> Step:
    """Validate and build a step. Its type is the first ``STEP_BUILDERS`` key that it contains."""
    step_type = next((key for key in STEP_BUILDERS if key in step), None)
    if step_type is None:
        raise step.fault(
            f"unknown kind of step with the keys {list(step.content)}; use one of {list(STEP_BUILDERS)}"
        )
    try:
        return Step(step.place, STEP_BUILDERS[step_type](step, scope.within(step)))
    except ValueError as error:
        if isinstance(error, DocumentError) and str(error).startswith(step.place):
            raise
        raise step.fault(str(error)) from error


def apply_steps(df: DataFrame, steps: Sequence[Step], inputs: Inputs) -> DataFrame:
    """Apply the steps in order. Consecutive joins are chained so they can share a shuffle."""
    chain = JoinChain(df)
    for step in steps:
        with noting(f"in {step.place}"):
            if isinstance(step.action, JoinStep):
                chain = step.action.extend(chain, inputs[step.action.other])
            else:
                chain = JoinChain(step.action(chain.to_frame(), inputs))
    return chain.to_frame()


def _column(step: Section, scope: Scope) -> Action:
    """Build a column step: ``{"col": name, "value": expression, "salt": true}``.

    A generator that produces multiple columns takes a list of names.
    """
    names = step.texts("col", required=True)
    expr = step.required("value", str)
    column = scope.expression(expr)
    if len(names) == 1:
        salt = step.optional("salt", bool, default=True) and "over" in expr.lower()
        return lambda df, _: (
            with_column(df, names[0], column)
            if salt
            else df.withColumn(names[0], column)
        )

    def apply_generator(df: DataFrame, _: Inputs) -> DataFrame:
        temp_names = numbered_names(unique_column_name("made", df), names)
        return (
            df.select("*", column.alias(*temp_names))
            .withColumns(dict(zip(names, map(exact_column, temp_names))))
            .drop(*temp_names)
        )

    return apply_generator


def _build_join(step: Section, scope: Scope) -> Action:
    """Build a join step: ``{"join": type, "other": alias, "on": conditions or shared column names, "salt": true}``.

    ``"on": {"value": name, "low": name, "high": name, "closed": false}`` defines a range join, which matches each
    value to the intervals that contain it.
    """
    how = normalize_join_type(step.required("join", str))
    right_alias = scope.known_input(step.required("other", str))
    if isinstance(step.content.get("on"), dict):
        on = step.part(step.required("on", dict), "on")
        range_columns = {key: on.required(key, str) for key in ("value", "low", "high")}
        closed = on.optional("closed", bool, default=False)
        return lambda df, inputs: join_intervals(
            df, inputs[right_alias], how, **range_columns, closed=closed
        )

    conditions = step.texts("on", required=True)
    for condition in conditions:
        scope.expression(condition)
    return JoinStep(
        how,
        right_alias,
        conditions,
        step.optional("salt", bool, default=True),
        scope.expression,
    )


def _build_drop(step: Section, _: Scope) -> Action:
    """Build a drop step: ``{"drop": names}``.

    Names may be qualified as ``alias.name``. Unknown names are ignored; ambiguous names raise an error.
    """
    names = step.texts("drop", required=True)
    return lambda df, _: df.drop(*map(F.col, names))


def _build_group(step: Section, scope: Scope) -> Action:
    """Build an aggregation step: ``{"group": names or {name: expression}, "agg": {name: aggregate}}``.

    Either key may be omitted.
    """
    if isinstance(step.content.get("group"), dict):
        keys = {
            name: scope.expression(expr)
            for name, expr in step.named_texts("group").items()
        }
    else:
        keys = {_unqualified_name(name): F.col(name) for name in step.texts("group")}
        if len(keys) < len(step.texts("group")):
            raise step.fault(
                "two group columns would have one name; name them with {name: expression}"
            )
    measures = {
        name: _parse_measure(expr, scope)
        for name, expr in step.named_texts("agg").items()
    }
    if not keys and not measures:
        raise step.missing("agg")
    return lambda df, _: aggregate(df, keys, measures)


def _unqualified_name(name: str) -> str:
    """Return the output column name Spark assigns to a reference such as ``alias.struct.field``."""
    return re.findall(r"`[^`]+`|[^.]+", name)[-1].strip("`")


def _parse_measure(expr: str, scope: Scope) -> Column | Quantile:
    """Parse an aggregate. Exact medians and percentiles use ``Quantile``, as Spark would compute them in one task."""
    agg_column = scope.expression(expr)
    if match := _MEDIAN.fullmatch(expr) or _PERCENTILE.fullmatch(expr):
        argument = match[1].strip()
        fraction = 0.5 if match.re is _MEDIAN else float(match[2])
        # For `median(a) + median(b)`, the text between the outermost parentheses is not a valid expression.
        with suppress(DocumentError):
            column_name = argument.strip("'\"") if scope.language != SQL else argument
            return Quantile(
                (
                    column_name
                    if re.fullmatch(NAME, column_name)
                    else scope.expression(argument)
                ),
                fraction,
            )
    return agg_column


def _build_pivot(step: Section, scope: Scope) -> Action:
    """Build a pivot step: ``{"pivot": name, "values": strings, "rest": label, "by": keys, "cells": {name: aggregate}}``.

    Explicit pivot values avoid a scan for distinct values and keep the output schema independent of the data.
    """
    pivot_col = F.col(step.required("pivot", str)).cast("string")
    values = step.texts("values", required=True)
    keys = step.texts("by")
    fallback_label = step.optional("rest", str)
    measures = {
        name: scope.expression(expr) for name, expr in step.named_texts("cells").items()
    }
    labels = [*values, fallback_label] if fallback_label else list(values)
    if not measures or len(set(labels)) < len(labels):
        raise step.fault(
            "a pivot needs `cells`, and `values` that differ from each other and from `rest`"
        )
    output_names = [
        *map(_unqualified_name, keys),
        *[f"{label}_{name}" for label in labels for name in measures],
    ]

    def apply_pivot(df: DataFrame, _: Inputs) -> DataFrame:
        label_col = unique_column_name("label", df)
        labelled_df = df.withColumn(
            label_col,
            F.when(pivot_col.isin(*values), pivot_col).otherwise(fallback_label),
        )
        return (
            labelled_df.groupBy(*keys)
            .pivot(label_col, labels)
            .agg(*measures.values())
            .toDF(*output_names)
        )

    return apply_pivot


def _build_filter(step: Section, scope: Scope) -> Action:
    """Build a filter step: ``{"filter": condition}``."""
    condition = scope.expression(step.required("filter", str))
    return lambda df, _: df.where(condition)


def _build_select(step: Section, scope: Scope) -> Action:
    """Build a select step: ``{"select": [name or "expression AS name", ...]}``."""
    columns = [scope.expression(expr) for expr in step.texts("select", required=True)]
    return lambda df, _: df.select(*columns)


def _build_union(step: Section, scope: Scope) -> Action:
    """Build a union step: ``{"union": aliases}``. Columns are matched by name; missing ones are filled with null."""
    aliases = [scope.known_input(alias) for alias in step.texts("union", required=True)]
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return lambda df, inputs: reduce(
        union_by_name, [inputs[alias] for alias in aliases], df
    )


def _build_rename(step: Section, _: Scope) -> Action:
    """Build a rename step: ``{"rename": {old: new}}``."""
    mapping = step.named_texts("rename")
    return lambda df, _: rename_columns(df, mapping)


def _build_flatten(step: Section, _: Scope) -> Action:
    """Build a step that flattens structs: ``{"flatten": depth}``."""
    depth = step.required("flatten", int)
    return lambda df, _: flatten_structs(df, depth)


def _build_dedupe(step: Section, scope: Scope) -> Action:
    """Build a deduplication step.

    ``{"dedupe": keys, "order": ["timestamp desc", ...], "ranking": "row_number", "debug": false}``
    """
    keys = step.texts("dedupe")
    sort_keys = [
        replace(key, column=scope.expression(key.column))
        for key in parse_sort_keys(step.texts("order"))
    ]
    ranking = step.optional("ranking", str, default="row_number")
    debug = step.optional("debug", bool, default=False)
    if ranking not in RANKINGS:
        raise step.fault(f"unknown ranking {ranking!r}; use one of {list(RANKINGS)}")
    number_type = step.optional("numberType", str, default="int")
    return lambda df, _: deduplicate_by_rank(
        _require_batch(df, step), keys, sort_keys, ranking, debug, number_type
    )


def _build_running(step: Section, _: Scope) -> Action:
    """Build a running metrics step: ``{"running": {name: metric}, "by": keys, "time": name}``."""
    keys = step.texts("by")
    time_col = step.required("time", str)
    metrics = {
        name: _parse_running_metric(config)
        for name, config in step.required("running", dict).items()
    }
    return lambda df, _: running.with_running_metrics(
        _require_batch(df, step), keys, time_col, metrics
    )


def _require_batch(df: DataFrame, step: Section) -> DataFrame:
    if df.isStreaming:
        raise step.fault(
            "this step needs all rows at once, so it cannot run on a stream"
        )
    return df


def _parse_running_metric(config: object) -> running.RunningMetric:
    match config:
        case "count":
            return running.Count()
        case "previous_time":
            return running.PreviousTime()
        case {"count_within": int(span)}:
            return running.Count(span)
        case {"sum": str(column)}:
            return running.Sum(column)
        case {"max": str(column)}:
            return running.Max(column)
        case {"min": str(column)}:
            return running.Min(column)
    raise ValueError(f"unknown running figure {config!r}")


STEP_BUILDERS: dict[str, Callable[[Section, Scope], Action]] = {
    "col": _column,
    "join": _build_join,
    "drop": _build_drop,
    "group": _build_group,
    "agg": _build_group,
    "filter": _build_filter,
    "select": _build_select,
    "union": _build_union,
    "rename": _build_rename,
    "flatten": _build_flatten,
    "dedupe": _build_dedupe,
    "running": _build_running,
    "pivot": _build_pivot,
}
