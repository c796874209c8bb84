"""Parse job documents into validated specs. All errors detectable from the document alone are raised here."""

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import SparkSession

from jobloom.errors import DocumentError
from jobloom.functions.expressions import Functions
from jobloom.names import as_list, find_duplicate_names
from jobloom.plans.document import Document, Parameters, Section, load_document
from jobloom.plans.overlap import overlaps, same_place
from jobloom.plans.steps import Scope, Step, build_step
from jobloom.sinks import writer
from jobloom.sinks.keyed_table import KEYED_FORMAT
from jobloom.sinks.writer import SAVE_MODES, Sink
from jobloom.sources import reader
from jobloom.sources.lines import LINE_FORMATS
from jobloom.sources.reader import FILE_FORMATS, Source

_MODE_ALIASES = {"errorifexists": "error", "default": "error"}


@dataclass(frozen=True)
class InputSpec:
    """An input and the steps applied to it before the job's own steps."""

    alias: str
    source: Source
    steps: tuple[Step, ...]


@dataclass(frozen=True)
class JobSpec:
    """A validated job. ``fingerprint`` changes whenever the job's definition or a parameter it uses changes."""

    name: str
    inputs: tuple[InputSpec, ...]
    steps: tuple[Step, ...]
    sink: Sink | None
    fingerprint: str

    def unsalted(self) -> "JobSpec":
        """Return a copy of the job with skew detection and salting disabled for its join steps."""
        return replace(self, steps=tuple(step.unsalted() for step in self.steps))


def load_jobs(
    spark: SparkSession,
    document: Document,
    parameters: Parameters | None = None,
    functions: Functions | None = None,
    needs_output: bool = True,
) -> list[JobSpec]:
    """Load all jobs from a document containing a single job or a list of jobs."""
    configs = as_list(load_document(spark, document, parameters))
    if not configs:
        raise DocumentError("the document holds no job")
    sections = [
        Section(config, f"job {number}") for number, config in enumerate(configs, 1)
    ]
    jobs = [parse_job(spark, section, functions, needs_output) for section in sections]
    if duplicates := find_duplicate_names(spark, [job.name for job in jobs]):
        raise DocumentError(f"several jobs are named {', '.join(duplicates)}")
    return jobs


def load_job(
    spark: SparkSession,
    document: Document,
    parameters: Parameters | None = None,
    functions: Functions | None = None,
    needs_output: bool = True,
) -> JobSpec:
    """Load the job from a document that must contain exactly one."""
    job, *extra_jobs = load_jobs(spark, document, parameters, functions, needs_output)
    if extra_jobs:
        raise DocumentError("the document lists several jobs; use run_jobs")
    return job


def load_sink(
    spark: SparkSession, output: Mapping[str, Any], parameters: Parameters | None = None
) -> Sink:
    """Parse and validate a standalone ``output`` section."""
    section = Section(load_document(spark, output, parameters), "output")
    sink = _parse_sink(section)
    _check_path_overlap(spark, section, sink, inputs=[])
    section.warn_of_unused_keys()
    return sink


def parse_job(
    spark: SparkSession, job: Section, functions: Functions | None, needs_output: bool
) -> JobSpec:
    """Parse and validate a single job section."""
    scope = Scope([], functions).within(job)
    inputs = _parse_inputs(job, scope)
    aliases = [input_spec.alias for input_spec in inputs]
    if duplicates := find_duplicate_names(spark, aliases):
        raise job.fault(f"several inputs have the alias {', '.join(duplicates)}")

    sink = None
    if needs_output or "output" in job:
        output = job.part(job.required("output", dict), "output")
        sink = _parse_sink(output)
        _check_path_overlap(spark, output, sink, inputs)
        if sink.mode == "overwrite":
            inputs = [
                replace(input_spec, source=replace(input_spec.source, must_match=True))
                for input_spec in inputs
            ]
    name = job.optional("name", str, default=job.place)
    steps = _steps(job, replace(scope, aliases=aliases))
    job.warn_of_unused_keys()
    fingerprint = hashlib.sha256(
        json.dumps(job.content, default=str).encode()
    ).hexdigest()
    return JobSpec(name, tuple(inputs), steps, sink, fingerprint)


def _parse_inputs(job: Section, scope: Scope) -> list[InputSpec]:
    """Parse a job's inputs. Each input's steps can reference the inputs declared before it."""
    inputs: list[InputSpec] = []
    for number, config in enumerate(as_list(job.required("input", dict, list, str)), 1):
        section = job.part(_expand_input_shorthand(config), f"input {number}")
        source = _parse_source(section)
        steps = _steps(
            section,
            replace(scope, aliases=[input_spec.alias for input_spec in inputs]).within(
                section
            ),
        )
        inputs.append(InputSpec(section.required("alias", str), source, steps))
    if not inputs:
        raise job.missing("input")
    return inputs


def _expand_input_shorthand(config: Any) -> Any:
    """Expand a bare path into an input in the default output format, aliased by its last path segment."""
    if isinstance(config, str):
        return {
            "alias": config.rstrip("/").rsplit("/", 1)[-1],
            "format": writer.DEFAULT_FORMAT,
            "path": config,
        }
    return config


def _steps(parent: Section, scope: Scope) -> tuple[Step, ...]:
    configs = parent.optional("transformations", list, default=[])
    return tuple(
        build_step(parent.part(config, f"step {number}"), scope)
        for number, config in enumerate(configs, 1)
    )


def _parse_source(section: Section) -> Source:
    source = Source(
        paths=section.texts("path"),
        format=_parse_format(section, reader.DEFAULT_FORMAT),
        table=section.optional("table", str),
        schema=section.schema("schema"),
        partition_schema=section.schema("partitionSchema"),
        empty_schema=section.schema("emptySchema"),
        bad_lines=section.optional("badLines", str),
        options=section.optional("options", dict, default={}),
    )
    if not (source.paths or source.table or _is_path_optional(source)):
        raise section.missing("path")
    if source.format == KEYED_FORMAT and len(source.paths) != 1:
        raise section.fault("a keyed table is read from a single path")
    if source.bad_lines:
        enabled_options = {
            key.lower()
            for key, value in source.options.items()
            if str(value).lower() == "true"
        }
        if (
            source.format not in LINE_FORMATS
            or source.schema is None
            or enabled_options & {"header", "multiline"}
        ):
            raise section.fault(
                "`badLines` needs a schema, and JSON or headerless CSV with one record per line"
            )
    return source


def _parse_sink(section: Section) -> Sink:
    mode = section.optional("mode", str, default=writer.DEFAULT_MODE).lower()
    sink = Sink(
        path=section.optional("path", str),
        format=_parse_format(section, writer.DEFAULT_FORMAT),
        mode=_MODE_ALIASES.get(mode, mode),
        table=section.optional("table", str),
        schema=section.schema("schema"),
        quarantine=section.optional("quarantine", str),
        check_first=section.optional("checkFirst", bool, default=True),
        partition_by=section.texts("partitionBy"),
        bucket_by=section.texts("bucketBy"),
        buckets=section.optional("buckets", int),
        rebalance=section.optional("rebalance", bool, str, default=True),
        keys=section.texts("keys"),
        order=section.texts("order"),
        options=section.optional("options", dict, default={}),
    )
    if not (sink.path or sink.table or _is_path_optional(sink)):
        raise section.missing("path")
    if sink.mode not in SAVE_MODES:
        raise section.fault(f"unknown mode {mode!r}; use one of {list(SAVE_MODES)}")
    if sink.rebalance not in (True, False, writer.AUTO):
        raise section.fault(
            f"`rebalance` must be true, false or {writer.AUTO!r}, not {sink.rebalance!r}"
        )
    if sink.quarantine and sink.schema is None:
        raise section.fault(
            "`quarantine` takes the rows that break `schema`, which is missing"
        )
    if sink.bucket_by and not (sink.buckets and sink.table):
        raise section.fault("`bucketBy` needs `buckets` and `table`")
    if sink.format == KEYED_FORMAT:
        if (
            not (sink.path and sink.keys and sink.order)
            or sink.partition_by
            or "mode" in section
        ):
            raise section.fault(
                "a keyed table needs `path`, `keys` and `order`, and takes no `mode` or `partitionBy`"
            )
    elif sink.keys or sink.order:
        raise section.fault(f"`keys` and `order` are for the format {KEYED_FORMAT!r}")
    return sink


def _parse_format(section: Section, default: str) -> str:
    """Read and normalize the format. Spark's short names are case-insensitive, but class names are not."""
    name = section.optional("format", str, default=default)
    return name if "." in name else name.lower()


def _is_path_optional(endpoint: Source | Sink) -> bool:
    """Return whether options alone may locate the data, as with databases and other connectors."""
    return bool(endpoint.options) and endpoint.format not in (
        *FILE_FORMATS,
        KEYED_FORMAT,
    )


def _check_path_overlap(
    spark: SparkSession, output: Section, sink: Sink, inputs: list[InputSpec]
) -> None:
    """Reject an output that would overwrite an input or its own quarantine directory."""
    if sink.path and sink.quarantine and overlaps(spark, sink.path, sink.quarantine):
        raise output.fault("`path` and `quarantine` must be separate folders")
    paths_conflict = overlaps if sink.mode == "overwrite" else same_place
    in_place_write_paths = [
        None if sink.format == KEYED_FORMAT else sink.path,
        sink.quarantine,
    ]
    for write_path in filter(None, in_place_write_paths):
        for input_spec in inputs:
            if any(
                paths_conflict(spark, path, write_path)
                for path in input_spec.source.paths
            ):
                raise output.fault(
                    f"writing to {write_path} would overwrite the input {input_spec.alias!r}"
                )
