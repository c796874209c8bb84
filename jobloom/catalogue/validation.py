"""Validate a catalogue's job documents before they run, in a single pass with no shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.catalogue.documents import as_json_array, parse_entries
from jobloom.functions.json_values import is_json_object, json_object, json_string
from jobloom.names import all_of, with_column_once

StepKeys = Mapping[str, Sequence[str]]

# Maps the key that identifies each step type to its other required keys, in order of precedence.
CORE_STEPS: StepKeys = {"col": ["value"], "join": ["other", "on"], "drop": []}
ALL_STEPS: StepKeys = {
    **CORE_STEPS,
    **dict.fromkeys(
        ["group", "agg", "filter", "select", "union", "rename", "flatten", "dedupe"], []
    ),
    "running": ["time"],
    "pivot": ["values", "cells"],
}


def validate_documents(
    catalogue: DataFrame, step_keys: StepKeys = ALL_STEPS
) -> DataFrame:
    """Return each ``spec_file`` with a ``verdict``: the first error below found in any of its jobs, or ``ok``.

    * ``bad_document``: not strict JSON, or neither a job nor a non-empty list of jobs
    * ``bad_section``: ``input``, ``output`` or ``transformations`` is missing or malformed
    * ``missing_path``: an input or the output has no path
    * ``bad_alias``: an input alias is missing or duplicated
    * ``bad_step``: a step matches no type in ``step_keys``, or lacks a required key
    * ``unknown_input``: a join references an unknown input alias
    * ``overwrites_input``: the output path is also an input path
    """
    error_checks = {
        "bad_document": lambda job: ~job["is_object"],
        "bad_section": _has_invalid_section,
        "missing_path": _has_missing_path,
        "bad_alias": _has_invalid_alias,
        "bad_step": lambda job: F.exists(
            job["steps"], lambda step: ~_has_required_keys(step, step_keys)
        ),
        "unknown_input": _has_unknown_input,
        "overwrites_input": _overwrites_input,
    }
    verdict = F.when(F.size("jobs") == 0, "bad_document")
    for error_code, has_error in error_checks.items():
        verdict = verdict.when(F.exists("jobs", has_error), error_code)
    jobs_df = with_column_once(
        parse_entries(catalogue), "jobs", F.transform("entries", _parse_sections)
    )
    return jobs_df.select("spec_file", verdict.otherwise("ok").alias("verdict"))


def _parse_sections(job: Column) -> Column:
    """Parse a job's sections once into a struct, with JSON objects as maps. Malformed values become null."""
    inputs = as_json_array(job, "$.input")
    return F.struct(
        is_json_object(job).alias("is_object"),
        F.transform(inputs, lambda source: json_object(source)).alias("inputs"),
        F.transform(inputs, lambda source: json_string(source, "$.alias")).alias(
            "aliases"
        ),
        json_object(job, "$.output").alias("output"),
        F.try_variant_get(job, "$.transformations", "array<map<string,variant>>").alias(
            "steps"
        ),
    )


def _has_invalid_section(job: Column) -> Column:
    has_invalid_inputs = (F.size(job["inputs"]) == 0) | F.exists(
        job["inputs"], F.isnull
    )
    return has_invalid_inputs | job["output"].isNull() | job["steps"].isNull()


def _has_missing_path(job: Column) -> Column:
    def is_path_missing(section: Column) -> Column:
        return F.coalesce(
            F.to_json(section["path"]).isin("null", '""', "[]", "{}"), F.lit(True)
        )

    return F.exists(job["inputs"], is_path_missing) | is_path_missing(job["output"])


def _has_invalid_alias(job: Column) -> Column:
    return F.size(F.array_distinct(F.array_compact(job["aliases"]))) < F.size(
        job["aliases"]
    )


def _has_required_keys(step: Column, step_keys: StepKeys) -> Column:
    is_valid = F.when(step.isNull(), False)
    for step_type, required_keys in step_keys.items():
        has_all_keys = all_of(F.map_contains_key(step, key) for key in required_keys)
        is_valid = is_valid.when(F.map_contains_key(step, step_type), has_all_keys)
    return is_valid.otherwise(False)


def _has_unknown_input(job: Column) -> Column:
    def joins_unknown_alias(step: Column) -> Column:
        is_join = F.map_contains_key(step, "join") & ~F.map_contains_key(step, "col")
        return is_join & ~F.coalesce(
            F.array_contains(job["aliases"], json_string(step["other"])), F.lit(False)
        )

    return F.exists(job["steps"], joins_unknown_alias)


def _overwrites_input(job: Column) -> Column:
    def normalize_path(path: Column) -> Column:
        return F.rtrim(json_string(path), F.lit("/"))

    def reads_output(source: Column) -> Column:
        return F.exists(
            as_json_array(source["path"], "$"),
            lambda path: normalize_path(path) == normalize_path(job["output"]["path"]),
        )

    return F.exists(job["inputs"], reads_output)
