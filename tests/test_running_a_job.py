"""End-to-end job tests, from the job document to the written output."""

import json
import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from jobloom import DocumentError, JobError, OutputError, read
from jobloom.plans.job import (
    evaluate,
    open_job,
    read_inputs,
    run_job,
    write_output,
    writing_to,
)
from jobloom.plans.overlap import overlaps
from jobloom.plans.spec import load_job
from jobloom.sinks.writer import prepare_writes
from tests.support import (
    assert_same_rows,
    read_files,
    create_df,
    get_executed_plan,
    collect_rows,
    write_parquet_input,
)

SCHEMA = "id bigint, city string"
NEW = [(1, "Aa"), (2, "Bbb"), (None, None)]
OLD = [(8, "Aa"), (9, "Old")]


@pytest.fixture
def copy(spark, tmp_path) -> dict:
    """Return a job document that overwrites an output containing the OLD rows with the NEW rows."""
    output_path = write_parquet_input(tmp_path / "output", OLD, SCHEMA)["path"]
    return {
        "input": [
            write_parquet_input(tmp_path / "houses", NEW, SCHEMA),
            write_parquet_input(tmp_path / "other", OLD, SCHEMA),
        ],
        "transformations": [],
        "output": {"path": output_path, "mode": "overwrite"},
    }


def read_job_output(spark, document):
    return spark.read.schema(SCHEMA).parquet(document["output"]["path"])


def test_runs_job_with_json_schemas_and_pyspark_style_expressions(spark, tmp_path):
    def build_json_schema(*fields):
        json_fields = [
            {"name": name, "type": data_type, "nullable": nullable, "metadata": {}}
            for name, data_type, nullable in fields
        ]
        return {"type": "struct", "fields": json_fields}

    for city, house_id in (("Aa", 0), ("Aa", 2), ("Bbb", 1)):
        (tmp_path / f"houses/city={city}").mkdir(parents=True, exist_ok=True)
        (tmp_path / f"houses/city={city}/{house_id}.csv").write_text(
            f"id\n{house_id}\n"
        )
    input_fields = [("id", "long", True), ("city", "string", True)]
    document = {
        "input": {
            "alias": "houses",
            "format": "csv",
            "path": "${root}/houses/**/*.csv",
            "options": {"basePath": "${root}/houses/", "header": True},
            "schema": build_json_schema(*input_fields),
        },
        "transformations": [
            {"col": "size", "value": "length(col('city'))"},
            {"col": "more", "value": "col('size') + 1"},
        ],
        "output": {
            "format": "json",
            "path": "${root}/out/",
            "partitionBy": "size",
            "schema": build_json_schema(
                *input_fields, ("size", "integer", False), ("more", "integer", False)
            ),
        },
    }
    (tmp_path / "job.json").write_text(json.dumps(document))
    written = run_job(spark, tmp_path / "job.json", parameters={"root": tmp_path})
    assert_same_rows(
        read(spark, written), [(0, "Aa", 2, 3), (2, "Aa", 2, 3), (1, "Bbb", 3, 4)]
    )
    assert sorted(file.parent.name for file in tmp_path.glob("out/*/*.json")) == [
        "size=2",
        "size=3",
    ]


def test_steps_run_in_order_before_caller_transforms(spark, copy):
    copy["transformations"] = [
        {"col": "ID", "value": "id * 10"},
        {"col": "next", "value": "id + 1"},
    ]
    result = evaluate(
        spark, copy, lambda df: df.where("next > 11"), lambda df: df.drop("next")
    )
    assert result.columns == ["ID", "city"]
    assert_same_rows(result, [(20, "Bbb")])


def test_output_schema_preserves_predicate_pushdown_and_column_pruning(spark, copy):
    copy["output"]["path"] += "-new"
    copy["transformations"] = [{"filter": "id > 1"}, {"drop": "city"}]
    copy["output"]["schema"] = "key int not null"
    (prepared_write,) = prepare_writes(
        evaluate(spark, copy), load_job(spark, copy).sink
    )
    plan = get_executed_plan(prepared_write.rows)
    assert "GreaterThan(id,1)" in plan and "ReadSchema: struct<id:bigint>" in plan
    assert "Python" not in plan and "ExistingRDD" not in plan


def test_open_job_writes_only_on_successful_exit(spark, copy):
    assert_same_rows(open_job(spark, copy).__enter__(), NEW)
    with pytest.raises(LookupError), open_job(spark, copy):
        raise LookupError
    with open_job(spark, copy):
        assert_same_rows(read_job_output(spark, copy), OLD)
    assert_same_rows(read_job_output(spark, copy), NEW)


JOIN_STEP = {"join": "inner", "other": "other", "on": "houses.city = other.city"}
INVALID_JOB_CASES = {
    "input 1: `path` is missing": lambda job: job["input"][0].update(path=""),
    "input 2: `alias` is missing": lambda job: job["input"][1].pop("alias"),
    "job 1: `input` is missing": lambda job: job.update(input=[]),
    "`input` must be": lambda job: job.update(input=5),
    "`output` is missing": lambda job: job.pop("output"),
    "output: `path` is missing": lambda job: job["output"].update(
        path=None, options={"compression": "zstd"}
    ),
    "several inputs have the alias houses": lambda job: job["input"][1].update(
        alias="HOUSES"
    ),
    "step 2: unknown kind of step": lambda job: job.update(
        transformations=[JOIN_STEP, {"colum": "x", "value": "1"}]
    ),
    "step 1: `value` is missing": lambda job: job.update(
        transformations=[{"col": "x", "drop": "id"}]
    ),
    "step 1: expected an object": lambda job: job.update(transformations=["drop"]),
    "step 1: unknown join type": lambda job: job.update(
        transformations=[{**JOIN_STEP, "join": "sideways"}]
    ),
    "step 1: `on` is missing": lambda job: job.update(
        transformations=[{**JOIN_STEP, "on": None}]
    ),
    "unknown input 'towns'": lambda job: job.update(
        transformations=[{**JOIN_STEP, "other": "towns"}]
    ),
    "unknown input 'villages'": lambda job: job.update(
        transformations=[{"union": ["other", "villages"]}]
    ),
    "step 1: cannot read the expression": lambda job: job.update(
        transformations=[{"filter": "id > > 1"}]
    ),
    "unknown ranking": lambda job: job.update(
        transformations=[{"dedupe": "id", "ranking": "best"}]
    ),
    "unknown running figure": lambda job: job.update(
        transformations=[{"running": {"x": "sum"}, "time": "id"}]
    ),
    "several columns named id, city": lambda job: job.update(
        transformations=[JOIN_STEP]
    ),
    "unknown partition column town": lambda job: job["output"].update(
        partitionBy=["city", "town"]
    ),
    "unknown mode": lambda job: job["output"].update(mode="replace"),
    "`schema` is not a schema": lambda job: job["output"].update(schema="id what"),
    "it declares 1 columns": lambda job: job["output"].update(schema="id bigint"),
    "city is null but declared": lambda job: job["output"].update(
        schema="id bigint, city string not null"
    ),
    "two group columns would have one name": lambda job: job.update(
        transformations=[{"group": ["a.id", "b.id"]}]
    ),
    "step 1: `agg` is missing": lambda job: job.update(transformations=[{"group": []}]),
    "`badLines` needs a schema, and JSON": lambda job: job["input"][0].update(
        badLines="bad"
    ),
    "read from a single path": lambda job: job["input"][0].update(
        format="keyed", path=["a", "b"]
    ),
    "`schema`, which is missing": lambda job: job["output"].update(
        quarantine="rejected"
    ),
    "separate folders": lambda job: job["output"].update(
        schema=SCHEMA, quarantine=job["output"]["path"] + "/bad"
    ),
    "`bucketBy` needs": lambda job: job["output"].update(bucketBy="id"),
    "a keyed table needs": lambda job: job["output"].update(format="keyed", keys="id"),
    "are for the format 'keyed'": lambda job: job["output"].update(keys="id"),
    "needs the parameter day": lambda job: job["input"][0].update(path="houses/${day}"),
    "would overwrite the input 'other'": lambda job: job["input"][1].update(
        path=job["output"]["path"] + "/*.parquet"
    ),
}


@pytest.mark.parametrize("message", INVALID_JOB_CASES)
def test_invalid_job_raises_descriptive_error_without_modifying_files(
    spark, copy, tmp_path, message
):
    files_before = read_files(tmp_path)
    INVALID_JOB_CASES[message](copy)
    with pytest.raises(JobError, match=message):
        run_job(spark, copy)
    assert read_files(tmp_path) == files_before


def test_missing_config_key_raises_key_error(spark):
    with pytest.raises(KeyError):
        evaluate(spark, {"input": {"alias": "a"}})


def test_rejects_missing_or_malformed_job_file(spark, tmp_path):
    with pytest.raises(DocumentError, match="no job document"):
        run_job(spark, tmp_path / "job.json")
    (tmp_path / "job.json").write_text("[{} // unfinished\n]")
    with pytest.raises(DocumentError, match="not valid JSON"):
        run_job(spark, tmp_path / "job.json")


def test_drop_step_rejects_ambiguous_column(spark, copy):
    with pytest.raises(AnalysisException, match="AMBIGUOUS") as exc_info:
        evaluate(spark, {**copy, "transformations": [JOIN_STEP, {"drop": "id"}]})
    assert exc_info.value.__notes__ == ["in job 1, step 2"]


@pytest.mark.parametrize(
    ("pattern", "folder", "expected"),
    [
        ("/lake/a/", "file:/lake/x/../a", True),
        ("/lake/a/day=1", "/lake/a", True),
        ("/lake/a", "/lake/a/day=1", True),
        ("/lake/*/part-*", "/lake/a", True),
        ("/lake/{b,a/x}", "/lake/a", True),
        ("/lake/a", "/lake/ab", False),
        ("/lake/*.csv", "/lake/a", False),
        ("/lake/[b-d]/*", "/lake/a", False),
    ],
)
def test_detects_overlap_between_input_glob_and_output_path(
    spark, pattern, folder, expected
):
    assert overlaps(spark, pattern, folder) == expected


@pytest.mark.parametrize(
    ("mode", "expected"), [("ignore", OLD), ("append", OLD + NEW), ("Overwrite", NEW)]
)
def test_save_modes_with_existing_and_missing_output_paths(
    spark, copy, tmp_path, mode, expected
):
    for path, rows in ((copy["output"]["path"], expected), (tmp_path / "missing", NEW)):
        assert_same_rows(
            read(
                spark, run_job(spark, {**copy, "output": {"path": path, "mode": mode}})
            ),
            rows,
        )


def test_default_save_mode_fails_if_output_exists(spark, copy):
    del copy["output"]["mode"]
    with pytest.raises(AnalysisException, match="already exists"):
        run_job(spark, copy)
    assert_same_rows(read_job_output(spark, copy), OLD)


def test_skips_quarantine_when_save_mode_prevents_write(spark, copy, tmp_path):
    copy["output"].update(
        schema="id bigint, city string not null",
        quarantine=tmp_path / "rejected",
        mode="ignore",
    )
    run_job(spark, copy)
    with pytest.raises(OutputError, match="already exists"):
        run_job(spark, {**copy, "output": {**copy["output"], "mode": "error"}})
    assert not (tmp_path / "rejected").exists()


def test_schema_violation_writes_no_rows(spark, copy, tmp_path):
    copy["output"] = {
        "path": str(tmp_path / "fresh"),
        "schema": "id bigint, city string not null",
    }
    with pytest.raises(OutputError, match="city is null"):
        run_job(spark, copy)
    assert read_job_output(spark, copy).isEmpty()


def test_quarantines_rows_that_violate_schema(spark, copy, tmp_path):
    copy["output"].update(
        schema="id bigint, city string not null", quarantine=tmp_path / "rejected"
    )
    assert_same_rows(read(spark, run_job(spark, copy)), NEW[:2])
    quarantined_df = spark.read.parquet(str(tmp_path / "rejected"))
    assert_same_rows(
        quarantined_df, [(None, None, "city is null but declared not null")]
    )


def test_bucketed_tables_are_joined_without_a_shuffle(
    spark, copy, tmp_path, as_if_huge
):
    for source in copy["input"]:
        name = source["alias"]
        output = {
            "table": name,
            "path": tmp_path / f"{name}_table",
            "bucketBy": "city",
            "buckets": 2,
        }
        run_job(spark, {"input": source, "output": output})
    inputs = [{"alias": name, "table": name} for name in ("houses", "other")]
    joined_df = evaluate(spark, {"input": inputs, "transformations": [JOIN_STEP]})
    assert_same_rows(joined_df, [(1, "Aa", 8, "Aa")])
    assert "Exchange" not in get_executed_plan(joined_df)


def test_dynamic_overwrite_replaces_only_incoming_partitions(spark, copy, tmp_path):
    options = {"partitionOverwriteMode": "dynamic"}
    output = {
        "path": str(tmp_path / "by_city"),
        "mode": "overwrite",
        "partitionBy": "city",
        "options": options,
    }
    run_job(spark, {"input": copy["input"][1], "output": output})
    files_before = read_files(Path(output["path"]) / "city=Old")
    assert_same_rows(
        read(spark, run_job(spark, {**copy, "output": output})), [*NEW, (9, "Old")]
    )
    assert read_files(Path(output["path"]) / "city=Old") == files_before


def with_fickle_ids(df):
    """Replace the input with 200 rows whose ids are nondeterministic; about half are null on each evaluation."""
    random_id_udf = F.udf(
        lambda: random.SystemRandom().choice([None, 1]), "bigint"
    ).asNondeterministic()
    range_df = df.sparkSession.range(0, 200, numPartitions=2)
    return range_df.select(random_id_udf(), F.col("id").cast("string")).toDF(
        "id", "city"
    )


def test_nondeterministic_rows_are_written_or_quarantined_exactly_once(
    spark, copy, tmp_path
):
    copy["output"].update(
        schema="id bigint not null, city string", quarantine=tmp_path / "rejected"
    )
    output_df = read(spark, run_job(spark, copy, with_fickle_ids))
    combined_df = output_df.select("city").union(
        spark.read.parquet(f"{tmp_path}/rejected").select("city")
    )
    assert_same_rows(combined_df, [(str(number),) for number in range(200)])


def test_compute_once_output_matches_collected_rows(spark, copy):
    with open_job(spark, copy, with_fickle_ids, compute_once=True) as result:
        collected_rows = collect_rows(result)
    assert_same_rows(read_job_output(spark, copy), collected_rows)


def test_union_step_matches_columns_by_name(spark, copy, tmp_path):
    copy["input"].append(
        write_parquet_input(tmp_path / "towns", [("Cc", 70)], "city string, size int")
    )
    result = evaluate(
        spark, {**copy, "transformations": [{"union": ["other", "towns"]}]}
    )
    assert_same_rows(result, [*((*row, None) for row in NEW + OLD), (None, "Cc", 70)])


def test_dedupe_step_orders_by_expression(spark, copy):
    steps = [
        {"union": "other"},
        {"dedupe": "city", "order": "abs(id - 7) asc nulls last"},
    ]
    assert_same_rows(
        evaluate(spark, {**copy, "transformations": steps}), [*NEW[1:], *OLD]
    )


def test_read_inputs_and_write_output_work_standalone(spark, copy):
    inputs = read_inputs(spark, copy["input"])
    assert list(inputs) == ["houses", "other"]
    assert_same_rows(inputs["other"].select("other.*"), OLD)
    written = write_output(
        create_df(spark, [(5, "Ee")], "a int, b string"),
        {**copy["output"], "schema": SCHEMA},
    )
    assert read(spark, written).dtypes == [("id", "bigint"), ("city", "string")]
    assert_same_rows(read_job_output(spark, copy), [(5, "Ee")])


def test_parameter_substitution_supports_defaults_and_escapes(spark, copy):
    copy["transformations"] = [
        {"select": "'${given} ${given:-unused} ${absent:-a:b} [${absent:-}] $${given}'"}
    ]
    assert (
        evaluate(spark, copy, parameters={"given": 0}).first()[0]
        == "0 0 a:b [] ${given}"
    )


def test_logs_unused_config_keys(spark, copy, caplog):
    copy["output"].update(partitionby="city", description="remarks are welcome")
    load_job(spark, {**copy, "transformations": [{"drop": "id", "when": "later"}]})
    assert caplog.messages == [
        "job 1, output: ignoring the keys ['partitionby']",
        "job 1, step 1: ignoring the keys ['when']",
    ]


@pytest.mark.parametrize(
    ("step", "output", "fault"),
    [
        ({"col": "pair", "value": "struct(id, city)"}, {"format": "csv"}, "pair"),
        ({"drop": "city"}, {"format": "text"}, "id"),
        (
            {"drop": "none"},
            {"options": {"compression": "zippy"}, "partitionBy": "city"},
            "zippy",
        ),
        (
            {"drop": "none"},
            {"format": "csv", "options": {"encoding": "runes"}, "partitionBy": "city"},
            "runes",
        ),
        ({"col": "id", "value": "cast(city AS int)"}, {}, "CAST_INVALID_INPUT"),
    ],
)
def test_failed_overwrite_preserves_existing_files(
    spark, copy, tmp_path, step, output, fault
):
    files_before = read_files(tmp_path / "output")
    with pytest.raises(PySparkException, match=fault):
        run_job(
            spark,
            {**copy, "transformations": [step], "output": {**copy["output"], **output}},
        )
    assert read_files(tmp_path / "output") == files_before


def test_unmatched_glob_on_nonempty_input_fails_and_preserves_output(
    spark, copy, tmp_path
):
    source = copy["input"][0]
    files_before = read_files(tmp_path / "output")
    source.update(
        path=f"{source['path']}/*.PARQUET",
        emptySchema=SCHEMA,
        options={"basePath": source["path"]},
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_job(spark, copy)
    assert read_files(tmp_path / "output") == files_before


def test_writer_can_be_used_as_transform(spark, copy, tmp_path):
    append_to_log = writing_to({"path": tmp_path / "log", "mode": "append"})
    assert not (tmp_path / "log").exists()
    create_df(spark, OLD, SCHEMA).transform(append_to_log)
    assert_same_rows(evaluate(spark, copy, append_to_log), OLD + NEW)
