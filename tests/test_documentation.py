"""Tests that the documentation examples work as written."""

import json
import re
from pathlib import Path

from jobloom import settings
from jobloom.functions import FUNCTION_REGISTRY
from jobloom.plans.document import Section
from jobloom.plans.steps import STEP_BUILDERS, Scope, build_step
from tests.support import assert_same_rows

ROOT = Path(__file__).parent.parent


def get_readme_example(language: str) -> str:
    return re.search(
        rf"```{language}\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )[1]


def test_readme_python_example_runs_json_example(spark, tmp_path):
    (tmp_path / "friends").write_text(
        '{"id": 1, "lastname": "Aa"}\n{"id": 2, "lastname": "Bb"}\n'
    )
    (tmp_path / "houses").write_text("1,North\n1,West\n")
    exec(
        get_readme_example("python"),
        {
            "spark": spark,
            "document": json.loads(get_readme_example("json")),
            "lake": tmp_path,
        },
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/owners"), [(1, "Aa", "West", 4)])


def test_every_step_type_has_valid_example(spark):
    steps_table = (
        (ROOT / "docs/documents.md").read_text().split("## Steps")[1].split("###")[0]
    )
    steps = [
        json.loads(text)
        for text in re.findall(r"^\| `(\{.*?\})` \|", steps_table, re.MULTILINE)
    ]
    for step in steps:
        build_step(Section(step, "example"), Scope(["houses", "prior_houses"]))
    assert set(STEP_BUILDERS) <= {key for step in steps for key in step}


def test_every_function_and_setting_is_documented():
    docs_text = "".join(page.read_text() for page in (ROOT / "docs").glob("*.md"))
    setting_names = [
        value
        for value in vars(settings).values()
        if str(value).startswith("spark.jobloom.")
    ]
    assert [
        name
        for name in [*FUNCTION_REGISTRY, *setting_names]
        if f"`{name}" not in docs_text
    ] == []
