import json

import pytest

from jobloom.cli import main
from tests.support import assert_same_rows, write_parquet_input


@pytest.fixture
def document(spark, tmp_path) -> str:
    job = {
        "input": write_parquet_input(
            tmp_path / "houses", [(1, "Aa"), (2, "Bbb")], "id bigint, city string"
        ),
        "transformations": [{"col": "city", "value": "length(city)"}],
        "output": {"path": "${output}"},
    }
    (tmp_path / "jobs").mkdir()
    (tmp_path / "jobs/job.json").write_text(json.dumps(job))
    return f"{tmp_path}/jobs/job.json"


@pytest.mark.parametrize("command", ["run", "stream"])
def test_run_and_stream_execute_job_document(spark, document, tmp_path, command):
    assert (
        main(
            [
                command,
                document,
                "--set",
                f"output={tmp_path}/a=b",
                "--state",
                f"{tmp_path}/state",
            ]
        )
        == 0
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/a=b"), [(1, 2), (2, 3)])


def test_run_with_show_prints_rows_and_writes_output(spark, document, tmp_path, capsys):
    assert main(["run", document, "--set", f"output={tmp_path}/out", "--show"]) == 0
    assert "|  2|   3|" in capsys.readouterr().out
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), [(1, 2), (2, 3)])


def test_preview_prints_rows_without_writing_output(document, tmp_path, capsys):
    assert main(["preview", document, "--set", f"output={tmp_path}/out"]) == 0
    assert "|  2|   3|" in capsys.readouterr().out and not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("command", "printed"), [("check", "job 1: ok"), ("explain", "Scan parquet")]
)
def test_check_and_explain_do_not_write_output(
    document, tmp_path, capsys, command, printed
):
    assert main([command, document, "--set", f"output={tmp_path}/out"]) == 0
    assert printed in capsys.readouterr().out and not (tmp_path / "out").exists()


def test_missing_parameter_prints_error_and_exits_nonzero(document, capsys):
    assert main(["run", document]) == 2
    assert "needs the parameter output" in capsys.readouterr().err


def test_job_option_selects_job_by_name(spark, tmp_path, capsys):
    source = write_parquet_input(tmp_path / "numbers", [(1,)], "id int")
    jobs = [
        {"name": name, "input": source, "transformations": [{"rename": {"id": name}}]}
        for name in ("one", "two")
    ]
    (tmp_path / "jobs.json").write_text(json.dumps(jobs))
    assert [
        main(["preview", f"{tmp_path}/jobs.json", "--job", name])
        for name in ("two", "three")
    ] == [0, 2]
    captured = capsys.readouterr()
    assert "|two|" in captured.out and "no job 'three'" in captured.err


def test_catalogue_validates_directory_of_documents(document, tmp_path, capsys):
    assert main(["catalogue", "validate", f"{tmp_path}/jobs"]) == 0
    assert "job.json|ok" in capsys.readouterr().out


def test_load_and_audit_print_summaries(spark, tmp_path, capsys):
    write_parquet_input(tmp_path / "arrivals/day=7", [(1,), (1,), (None,)], "id bigint")
    source = {
        "alias": "new",
        "format": "parquet",
        "path": f"{tmp_path}/arrivals",
        "partitionSchema": "day int",
    }
    load = {"input": source, "output": {"path": f"{tmp_path}/ids", "mode": "append"}}
    rules = [{"name": "filled", "input": "ids", "holds": "id IS NOT NULL"}]
    audit = {
        "input": f"{tmp_path}/ids",
        "rules": rules,
        "output": {"path": f"{tmp_path}/audit"},
    }
    for command, content, extra_args in (
        ("load", load, ["--state", f"{tmp_path}/state"]),
        ("audit", audit, []),
    ):
        (tmp_path / f"{command}.json").write_text(json.dumps(content))
        assert main([command, f"{tmp_path}/{command}.json", *extra_args]) == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|7|1|3|2|day=7|" in stdout and "|filled|2|1|0|" in stdout
