"""Pure Python reference implementations of jobs whose expected results cannot be expressed in SQL."""

import csv
import json
import re
from collections import defaultdict
from collections.abc import Iterable

INVALID = object()


def strict_json(text: str | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return INVALID


def is_long(value) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


def friend_of_line(line: str) -> tuple | None:
    record = strict_json(line)
    if isinstance(record, dict) and (record.get("id") is None or is_long(record["id"])):
        return record.get("id"), record.get("firstname"), record.get("lastname")
    return None


def house_of_line(line: str) -> tuple | None:
    fields = next(csv.reader([line]))
    if len(fields) != 2 or not re.fullmatch("([+-]?[0-9]+)?", fields[0]):
        return None
    key = int(fields[0]) if fields[0] else None
    return (key, fields[1] or None) if key is None or is_long(key) else None


def parse_dated_lines(
    dated_lines: Iterable[tuple], parse_line, num_fields: int
) -> list[tuple]:
    parsed = [
        (day, line, parse_line(line)) for day, line in dated_lines if line.strip()
    ]
    return [
        (*values, day, None) if values else (*[None] * num_fields, day, line)
        for day, line, values in parsed
    ]


def split_valid_and_rejected(
    lines: Iterable[str], parse_line
) -> tuple[set[tuple], list[str]]:
    """Return the distinct records with a non-null ID and the rejected lines, skipping blank lines."""
    parsed = [(line, parse_line(line) or (None,)) for line in lines if line.strip()]
    return {row for _, row in parsed if row[0] is not None}, [
        line for line, row in parsed if row[0] is None
    ]


def join_deliveries(
    friend_lines: Iterable[str], house_lines: Iterable[str]
) -> list[tuple]:
    cities_by_id = defaultdict(list)
    for key, city in split_valid_and_rejected(house_lines, house_of_line)[0]:
        cities_by_id[key].append(city)
    return [
        (*friend, city)
        for friend in split_valid_and_rejected(friend_lines, friend_of_line)[0]
        for city in cities_by_id[friend[0]]
    ]


def profile_json_fields(lines: Iterable[str]) -> list[tuple]:
    field_values = defaultdict(list)
    for record in map(strict_json, lines):
        for name, value in record.items() if isinstance(record, dict) else ():
            field_values[name] += [] if value is None else [value]
    type_checks = {
        "bigint": is_long,
        "decimal": lambda value: type(value) is int and abs(value) < 10**38,
        "double": lambda value: type(value) in (int, float),
        "boolean": lambda value: type(value) is bool,
        "struct": lambda value: type(value) is dict,
        "array": lambda value: type(value) is list,
    }

    def infer_type(values: list) -> str:
        return next(
            (
                type_name
                for type_name, check in type_checks.items()
                if values and all(map(check, values))
            ),
            "string",
        )

    return [
        (name, position, infer_type(field_values[name]), len(field_values[name]))
        for position, name in enumerate(sorted(field_values), 1)
    ]


def _as_list(value) -> list:
    return value if isinstance(value, list) else [value]


def _all_dicts(values: list) -> bool:
    return bool(values) and all(isinstance(value, dict) for value in values)


_VALIDATION_STATUSES = [
    "bad_section",
    "missing_path",
    "bad_alias",
    "bad_step",
    "unknown_input",
    "overwrites_input",
    "ok",
]


def verdict(body: str) -> str:
    jobs = _as_list(strict_json(body))
    return (
        min(map(_validate_job, jobs), key=_VALIDATION_STATUSES.index)
        if _all_dicts(jobs)
        else "bad_document"
    )


def _validate_job(job: dict) -> str:
    inputs = _as_list(job.get("input"))
    output = job.get("output")
    steps = job.get("transformations")
    if not (
        _all_dicts(inputs) and isinstance(output, dict) and isinstance(steps, list)
    ):
        return "bad_section"
    if any(section.get("path") in (None, "", [], {}) for section in [*inputs, output]):
        return "missing_path"
    aliases = [source.get("alias") for source in inputs]
    if not all(isinstance(alias, str) for alias in aliases) or len(set(aliases)) < len(
        aliases
    ):
        return "bad_alias"
    for step in steps:
        keys = set(step) if isinstance(step, dict) else set()
        if not keys >= (
            {"value"}
            if "col" in keys
            else {"other", "on"} if "join" in keys else {"drop"}
        ):
            return "bad_step"
    if any(
        "join" in step and "col" not in step and step["other"] not in aliases
        for step in steps
    ):
        return "unknown_input"
    input_paths = [
        path.rstrip("/")
        for source in inputs
        for path in _as_list(source["path"])
        if isinstance(path, str)
    ]
    return (
        "overwrites_input"
        if isinstance(output["path"], str) and output["path"].rstrip("/") in input_paths
        else "ok"
    )


class Catalogue:
    def __init__(self, documents: Iterable[tuple[str, str]]):
        self.reads, self.writes = {}, {}
        self.readers = defaultdict(set)
        self.writers = defaultdict(set)
        for file, body in documents:
            for index, job in enumerate(_as_list(strict_json(body))):
                if isinstance(job, dict):
                    self._add(
                        (file, index), _as_list(job.get("input")), job.get("output")
                    )

    def _add(self, job: tuple, inputs: list, output) -> None:
        def normalize_paths(paths: Iterable) -> set[str]:
            return {
                path.split("*")[0].rstrip("/")
                for path in paths
                if isinstance(path, str)
            } - {""}

        sources = [source for source in inputs if isinstance(source, dict)]
        self.reads[job] = normalize_paths(
            path for source in sources for path in _as_list(source.get("path"))
        )
        self.writes[job] = normalize_paths(
            [output.get("path")] if isinstance(output, dict) else []
        )
        for dataset in self.reads[job]:
            self.readers[dataset].add(job)
        for dataset in self.writes[job]:
            self.writers[dataset].add(job)

    def lineage(self) -> list[tuple]:
        roles = {"reads": self.reads, "writes": self.writes}
        return [
            (*job, role, d, len(self.writers[d]))
            for role in roles
            for job in self.reads
            for d in roles[role][job]
        ]

    def usage(self) -> list[tuple]:
        rows = []
        for dataset in {*self.readers, *self.writers}:
            num_readers = len(self.readers[dataset])
            num_writers = len(self.writers[dataset])
            single_writer_status = "in_use" if num_readers else "unread"
            rows.append(
                (
                    dataset,
                    num_readers,
                    num_writers,
                    {0: "source", 1: single_writer_status}.get(
                        num_writers, "contested"
                    ),
                )
            )
        return rows

    def waves(self) -> list[tuple]:
        dependencies = {
            job: {writer for dataset in inputs for writer in self.writers[dataset]}
            for job, inputs in self.reads.items()
        }
        level_by_job = {}
        for level in range(len(dependencies)):
            ready = [
                job
                for job in dependencies
                if job not in level_by_job and dependencies[job] <= level_by_job.keys()
            ]
            if not ready:
                break
            level_by_job.update(dict.fromkeys(ready, level))
        return [(*job, level_by_job.get(job)) for job in dependencies]

    def impact(self) -> list[tuple]:
        rows = []
        for source in [
            dataset for dataset in self.readers if not self.writers[dataset]
        ]:
            hops_by_job, frontier, hops = {}, self.readers[source], 1
            while frontier:
                hops_by_job.update(dict.fromkeys(frontier, hops))
                downstream = {
                    reader
                    for job in frontier
                    for d in self.writes[job]
                    for reader in self.readers.get(d, ())
                }
                frontier, hops = downstream - hops_by_job.keys(), hops + 1
            rows += [(source, *job, hops) for job, hops in hops_by_job.items()]
        return rows
