"""Tests for raw file ingestion and the bundled job documents that process those files."""

import json
import re
from collections.abc import Iterable
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from jobloom import OutputError, evaluate, read, run_job, run_jobs
from jobloom.jobs import deliveries
from jobloom.jobs.common import get_bundled_document_path
from jobloom.sources.arrow_dataset import ArrowDataset
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    write_parquet_input,
    read_table_rows,
)


def append_lines(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("a", encoding="utf-8") as stream:
        stream.writelines(f"{line}\n" for line in lines)


@pytest.fixture(scope="module")
def raw(tables, tmp_path_factory) -> Path:
    raw_dir = tmp_path_factory.mktemp("raw")
    for table_name in ("friend_lines", "house_lines"):
        for day, line in read_table_rows(tables, table_name):
            append_lines(
                raw_dir / table_name / f"delivered={day}" / "lines.txt", [line]
            )
    return raw_dir


def read_table_lines(tables: str, table_name: str) -> list[str]:
    return [line for _, line in read_table_rows(tables, table_name)]


def test_input_format_defaults_to_text(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(" 𠮷\r\n\n{\rb".encode())
    assert_same_rows(
        deliveries.read_lines_with_length(spark, str(tmp_path)),
        [(" 𠮷", 2), ("", 0), ("{", 1), ("b", 1)],
    )


def test_validates_json_lines(spark, tables, raw):
    expected = brute_force.parse_dated_lines(
        read_table_rows(tables, "friend_lines"), brute_force.friend_of_line, 3
    )
    assert_same_rows(
        deliveries.validate_friend_lines(spark, f"{raw}/friend_lines"), expected
    )


def test_validates_csv_lines_regardless_of_column_pruning(spark, tables, raw):
    expected = brute_force.parse_dated_lines(
        read_table_rows(tables, "house_lines"), brute_force.house_of_line, 2
    )
    result = deliveries.validate_house_lines(spark, f"{raw}/house_lines")
    assert_same_rows(result, expected)
    assert_same_rows(result.select("bad_line"), [row[-1:] for row in expected])


def test_csv_line_with_too_many_fields_is_flagged_without_failing(spark, tmp_path):
    # These oversized lines are synthetic test data.
    oversized_lines = ["1" + "," * count for count in (30000, 2**20)]
    oversized_lines += [prefix + "," * 30000 + '",' for prefix in ('1,a"', '"1,"a')]
    append_lines(
        tmp_path / "delivered=2025-01-01/a.csv",
        [*oversized_lines, '2,"""' + "," * 2**21 + '"'],
    )
    result = deliveries.validate_house_lines(spark, str(tmp_path)).selectExpr(
        "id", "length(city)", "length(bad_line)"
    )
    assert_same_rows(
        result,
        [*((None, None, len(line)) for line in oversized_lines), (2, 2**21 + 1, None)],
    )


def test_accepts_json_line_with_very_long_keys_and_values(spark, tmp_path):
    record = {"id": 1, "firstname": "a" * 20_000_001, "n" * 50_001: 0, "lastname": "b"}
    append_lines(tmp_path / "delivered=2025-01-01/a.json", [json.dumps(record)])
    result = deliveries.validate_friend_lines(spark, str(tmp_path))
    assert_same_rows(
        result.selectExpr("id", "length(firstname)", "lastname"), [(1, 20_000_001, "b")]
    )


def test_validation_parses_lines_once_and_prunes_partitions(spark, raw):
    validated_df = deliveries.validate_friend_lines(spark, f"{raw}/friend_lines")
    plan = get_executed_plan(
        validated_df.where(
            "id > 5 AND bad_line IS NULL AND delivered = DATE '2025-01-01'"
        )
    )
    assert (
        len(re.findall(r"from_json\([^#]*value#", plan)) == 1
        and "2025-01-01" in plan.split("PartitionFilters")[1]
    )


def test_profiles_inferred_fields(spark, tables, raw):
    expected = brute_force.profile_json_fields(read_table_lines(tables, "friend_lines"))
    assert_same_rows(
        deliveries.profile_inferred_fields(spark, f"{raw}/friend_lines"), expected
    )


def test_fields_of_wide_schema_are_numbered_in_order(spark, tmp_path, as_if_huge):
    append_lines(
        tmp_path / "a.json",
        [json.dumps({f"field{index:03}": index}) for index in range(200)],
    )
    expected = [(f"field{index:03}", index + 1, "bigint", 1) for index in range(200)]
    assert_same_rows(deliveries.profile_inferred_fields(spark, str(tmp_path)), expected)


def test_raw_lines_are_joined_or_quarantined_and_rerun_overwrites_both_outputs(
    spark, tables, raw, tmp_path
):
    write_parquet_input(tmp_path / "joined", [(1,)], "id bigint")
    write_parquet_input(
        tmp_path / "quarantine/source=houses", [("from an earlier run",)], "line string"
    )
    paths = {
        "friends": raw / "friend_lines",
        "houses": raw / "house_lines",
        "quarantine": tmp_path / "quarantine",
    }
    paths.update(parsed=tmp_path / "parsed", output=tmp_path / "joined")
    run_jobs(spark, get_bundled_document_path("raw_deliveries"), parameters=paths)

    friend_lines = read_table_lines(tables, "friend_lines")
    house_lines = read_table_lines(tables, "house_lines")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/joined"),
        brute_force.join_deliveries(friend_lines, house_lines),
    )
    rejected = [
        ("friends", line)
        for line in brute_force.split_valid_and_rejected(
            friend_lines, brute_force.friend_of_line
        )[1]
    ]
    rejected += [
        ("houses", line)
        for line in brute_force.split_valid_and_rejected(
            house_lines, brute_force.house_of_line
        )[1]
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("source", "line"), rejected
    )


def test_glob_reads_only_matching_partitions(spark, tmp_path):
    for city, house_id in (("A%2Fb", "01"), ("Zz", "2"), ("aa", "3")):
        append_lines(tmp_path / f"city={city}/houses.csv", ["id", house_id, ""])
    result = deliveries.read_houses_for_cities(spark, str(tmp_path), "[A-M]*")
    assert_same_rows(result, [("01", "A/b")])
    assert len(result.inputFiles()) == 1


def test_friends_and_houses_preserves_id_precision_and_numeric_city_strings(
    spark, tmp_path
):
    large_id = 2**62
    friends = [
        {"id": friend_id, "lastname": "b", "firstname": ""}
        for friend_id in (large_id, 6)
    ]
    append_lines(tmp_path / "friends/a.json", map(json.dumps, friends))
    append_lines(
        tmp_path / "houses/city=007/a.csv", ["id", str(large_id), str(large_id + 1)]
    )
    paths = {name: tmp_path / name for name in ("friends", "houses", "output")}
    output = run_job(
        spark, get_bundled_document_path("friends_and_houses"), parameters=paths
    )
    assert_same_rows(read(spark, output), [("", large_id, "b", "007")])


def test_city_length_job_fails_on_null_city(spark, tmp_path):
    append_lines(tmp_path / "houses/city=__HIVE_DEFAULT_PARTITION__/a.csv", ["id", "1"])
    paths = {name: tmp_path / name for name in ("houses", "output")}
    with pytest.raises(OutputError, match="city_str_len is null"):
        run_job(
            spark, get_bundled_document_path("houses_city_length"), parameters=paths
        )


def test_arrow_connector_appends_overwrites_and_does_not_commit_failed_writes(
    spark, tmp_path
):
    spark.dataSource.register(ArrowDataset)
    connector = {
        "format": "arrow_dataset",
        "options": {"dataset": tmp_path / "dataset"},
    }
    source = write_parquet_input(
        tmp_path / "given", [(1, ["a", None]), (2, None)], "id int, tags array<string>"
    )

    def write(mode: str, condition: str):
        steps = [{"filter": condition}]
        run_job(
            spark,
            {
                "input": source,
                "transformations": steps,
                "output": {**connector, "mode": mode},
            },
        )

    write("append", "true")
    write("overwrite", "id = 1")
    with pytest.raises(PySparkException, match="lost"):
        write("overwrite", "id = 1 OR raise_error('lost')")
    write("append", "id = 2")
    assert_same_rows(
        evaluate(spark, {"input": {**connector, "alias": "a"}}),
        [(1, ["a", None]), (2, None)],
    )


@pytest.mark.parametrize(
    ("file_format", "pattern"),
    [("json", ""), ("csv", ""), ("csv", "/city=[A-M]*/*.csv")],
)
def test_input_without_rows_falls_back_to_empty_schema_option(
    spark, tmp_path, file_format, pattern
):
    (tmp_path / "blank").write_text("")
    source = {
        "alias": "h",
        "format": file_format,
        "path": f"{tmp_path}{pattern}",
        "options": {"basePath": tmp_path},
    }
    result = evaluate(spark, {"input": {**source, "emptySchema": "id bigint"}})
    assert result.dtypes == [("id", "bigint")] and result.isEmpty()


def test_empty_directory_is_read_as_empty_dataframe(spark, tmp_path):
    source = {
        "alias": "h",
        "format": "parquet",
        "path": tmp_path,
        "emptySchema": "id bigint",
    }
    assert evaluate(spark, {"input": source}).isEmpty()


def test_missing_path_raises_despite_empty_schema_option(spark, tmp_path):
    source = {
        "alias": "h",
        "path": f"{tmp_path}/absent/*",
        "emptySchema": "value string",
    }
    for options in ({}, {"basePath": f"{tmp_path}/absent"}):
        with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
            evaluate(spark, {"input": {**source, "options": options}})
