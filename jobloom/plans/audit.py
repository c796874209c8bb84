"""Audit datasets against a document's data quality ``rules``. Violations are reported and never abort the audit.

Each rule has a ``name``, the ``input`` it applies to, and one of these checks:

* ``"holds": condition``: a row is a violation if the condition is false. Null passes, as in a SQL CHECK constraint.
* ``"unique": keys``: no other row has the same keys.
* ``"known": keys, "in": alias``: the referenced input has a row with the same keys (referential integrity).
* ``"agree": column, "per": keys``: rows with the same keys have the same value (functional dependency).

The last three checks ignore rows with a null in any of the named columns.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.expressions import Functions
from jobloom.names import all_of, exact_column, find_duplicate_names
from jobloom.operators.joins import join_using
from jobloom.plans.document import Document, Parameters, Section, load_document
from jobloom.plans.job import open_inputs
from jobloom.plans.spec import parse_job
from jobloom.plans.steps import Inputs, Scope
from jobloom.sinks.writer import Sink, write
from jobloom.sources.reader import read

RULE_COLUMN = "rule"


class _Rule(NamedTuple):
    name: str
    alias: str
    offenders: Callable[[DataFrame, Inputs], DataFrame]


def run_audit(
    spark: SparkSession,
    document: Document,
    *,
    parameters: Parameters | None = None,
    functions: Functions | None = None,
) -> DataFrame:
    """Write ``offenders/<input>`` and ``report`` under the sink's path, in its format and mode, and return the report.

    ``offenders/<input>`` contains the violating rows unchanged, once per ``rule`` they violate. The report has one row
    per ``rule``, with counts of ``checked`` and ``broken`` rows and of distinct ``ids`` among the violations. IDs come
    from the column named by the document's ``identity`` setting, which defaults to ``id``.
    """
    section = Section(load_document(spark, document, parameters), "audit")
    rule_specs = section.required("rules", list)
    id_col = section.optional("identity", str, default="id")
    job = parse_job(spark, section, functions, needs_output=True)
    scope = Scope([input_spec.alias for input_spec in job.inputs], functions).within(
        section
    )
    rules = [
        _parse_rule(section.part(spec, f"rule {index}"), scope)
        for index, spec in enumerate(rule_specs, 1)
    ]
    if not rules or find_duplicate_names(spark, [rule.name for rule in rules]):
        raise section.fault("`rules` must list some rules, each with a name of its own")

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        sink = job.sink
        return read(
            spark,
            write(
                df,
                Sink(
                    f"{sink.path}/{name}", sink.format, sink.mode, options=sink.options
                ),
            ),
        )

    inputs, summaries = open_inputs(spark, job), []
    for alias in dict.fromkeys(rule.alias for rule in rules):
        df, input_rules = inputs[alias], [rule for rule in rules if rule.alias == alias]
        columns = [exact_column(name) for name in df.columns]
        rule_violations = [
            rule.offenders(df, inputs).select(
                *columns, F.lit(rule.name).alias(RULE_COLUMN)
            )
            for rule in input_rules
        ]
        violations_df, row_count = (
            write_and_reload(
                reduce(DataFrame.union, rule_violations), f"offenders/{alias}"
            ),
            df.count(),
        )
        summaries += [
            _summarize_rule(rule.name, row_count, violations_df, exact_column(id_col))
            for rule in input_rules
        ]
    return write_and_reload(reduce(DataFrame.union, summaries), "report")


def _parse_rule(section: Section, scope: Scope) -> _Rule:
    def require_input_alias(key: str) -> str:
        if (alias := section.required(key, str)) not in scope.aliases:
            raise section.fault(f"`{key}` names the unknown input {alias!r}")
        return alias

    make_rule = partial(
        _Rule, section.required("name", str), require_input_alias("input")
    )
    if "holds" in section:
        condition = scope.expression(section.required("holds", str))
        return make_rule(lambda df, _: df.where(~condition))
    if "unique" in section:
        keys = section.texts("unique", required=True)
        return make_rule(
            lambda df, _: _rows_in_violating_groups(
                _drop_null_rows(df, keys), keys, F.count("*") > 1
            )
        )
    if "known" in section:
        keys, reference_alias = section.texts(
            "known", required=True
        ), require_input_alias("in")
        return make_rule(
            lambda df, inputs: join_using(
                _drop_null_rows(df, keys), inputs[reference_alias], keys, "anti"
            )
        )
    if "agree" in section:
        name, keys = section.required("agree", str), section.texts("per", required=True)
        has_conflict = F.min(exact_column(name)) != F.max(exact_column(name))
        return make_rule(
            lambda df, _: _rows_in_violating_groups(
                _drop_null_rows(df, [*keys, name]), keys, has_conflict
            )
        )
    raise section.fault("a rule needs one of `holds`, `unique`, `known` and `agree`")


def _drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.where(all_of(exact_column(name).isNotNull() for name in columns))


def _rows_in_violating_groups(
    df: DataFrame, keys: Sequence[str], is_violation: Column
) -> DataFrame:
    """Return the rows of groups for which the aggregate ``is_violation`` is true.

    Uses an aggregation and a salted join because a window would send all rows of a hot key to one task.
    """
    groups_df = (
        df.groupBy(*map(exact_column, keys))
        .agg(is_violation.alias(RULE_COLUMN))
        .where(F.col(RULE_COLUMN))
    )
    return join_using(df, groups_df, keys, "semi")


def _summarize_rule(
    rule_name: str, row_count: int, violations_df: DataFrame, id_col: Column
) -> DataFrame:
    return violations_df.where(F.col(RULE_COLUMN) == rule_name).agg(
        F.lit(rule_name).alias(RULE_COLUMN),
        F.lit(row_count).cast("long").alias("checked"),
        F.count("*").alias("broken"),
        F.count_distinct(id_col).alias("ids"),
    )
