import json
from pathlib import Path

from jobloom.catalogue.documents import read_catalogue
from jobloom.catalogue.graph import HOPS_PER_PASS, JobGraph
from jobloom.catalogue.validation import ALL_STEPS, validate_documents
from jobloom.jobs.common import get_bundled_document_path
from jobloom.plans.steps import STEP_BUILDERS
from tests import brute_force
from tests.support import assert_same_rows, create_df, get_executed_plan

SCHEMA = "spec_file string, body string"


def make_linked_job_specs(edges: list[tuple[str, str]]) -> list[tuple[str, str]]:
    jobs = [
        {"input": {"path": input_path}, "output": {"path": output_path}}
        for input_path, output_path in edges
    ]
    return [(f"{index}.json", json.dumps(job)) for index, job in enumerate(jobs)]


def test_validator_steps_match_step_builders():
    assert list(ALL_STEPS) == list(STEP_BUILDERS)


def test_bundled_job_specs_pass_validation_without_shuffle(spark):
    validation_df = validate_documents(
        read_catalogue(spark, str(Path(get_bundled_document_path("any")).parent))
    )
    assert {row.verdict for row in validation_df.collect()} == {"ok"}
    assert "Exchange" not in get_executed_plan(validation_df)


def test_dataset_with_many_writers_and_readers(spark, as_if_huge):
    edges = [*[("source", "hub")] * 60, *(("hub", f"leaf{n}") for n in range(60))]
    job_specs = make_linked_job_specs([*edges, ("leaf0", "leaf0"), ("other", "leaf1")])
    graph = JobGraph(create_df(spark, job_specs, SCHEMA))
    expected = brute_force.Catalogue(job_specs)
    assert_same_rows(graph.lineage(), expected.lineage())
    assert_same_rows(graph.run_order(), expected.waves())
    assert_same_rows(graph.source_impact(), expected.impact())


def test_catalogue_without_dependencies(spark):
    graph = JobGraph(create_df(spark, [("a.json", "{}"), ("b.json", "[")], SCHEMA))
    assert_same_rows(graph.run_order(), [("a.json", 0, 0)])
    assert_same_rows(graph.source_impact(), [])


def test_dependency_chain_deeper_than_traversal_folder_limit(spark, monkeypatch):
    monkeypatch.setattr("jobloom.catalogue.walk.MAX_FOLDERS", 3)
    chain = [(f"d{n}", f"d{n + 1}") for n in range(4 * HOPS_PER_PASS)]
    job_specs = make_linked_job_specs(
        [*chain, ("d0", "d3"), ("d9", "loop"), ("loop", "back"), ("back", "loop")]
    )
    graph = JobGraph(create_df(spark, job_specs, SCHEMA))
    expected = brute_force.Catalogue(job_specs)
    assert_same_rows(graph.run_order(), expected.waves())
    assert_same_rows(graph.source_impact(), expected.impact())
