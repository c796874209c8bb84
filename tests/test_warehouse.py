"""Tests for idempotent loads, data quality audits and bucketed tables."""

import json
from pathlib import Path

import pytest

from jobloom import DocumentError, run_audit
from jobloom.jobs import joins, warehouse
from jobloom.operators.dimensions import Dimension
from jobloom.storage import Location
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_files,
    create_df,
    get_executed_plan,
    write_parquet_input,
)


def write_input_batch(base_dir: Path, batch_no: int, ids: list) -> None:
    (base_dir / f"arrivals/batch_no={batch_no}").mkdir(parents=True, exist_ok=True)
    lines = "".join(json.dumps({"id": record_id}) + "\n" for record_id in ids)
    (base_dir / f"arrivals/batch_no={batch_no}/part.json").write_text(lines)


def load(spark, base_dir: Path):
    return warehouse.load_friend_updates(spark, f"{base_dir}/arrivals", str(base_dir))


def test_incremental_load_reads_only_new_batches_and_appends_only_new_records(
    spark, tmp_path
):
    assert_same_rows(load(spark, tmp_path), [])
    write_input_batch(tmp_path, 10, [1, 2, None])
    write_input_batch(tmp_path, 9, [2, 2])
    assert_same_rows(load(spark, tmp_path), [(9, 1, 2, 1), (10, 1, 3, 2)])
    initial_files = read_files(tmp_path / "updates")

    for batch_no, ids in ((9, [99]), (3, [None, 1, 4]), (4, [])):
        write_input_batch(tmp_path, batch_no, ids)
    assert_same_rows(
        load(spark, tmp_path), [(9, 1, 2, 1), (10, 1, 3, 2), (3, 2, 3, 1), (4, 2, 0, 0)]
    )
    assert initial_files.items() <= read_files(tmp_path / "updates").items()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/updates").select("id"),
        [(1,), (2,), (4,), (None,)],
    )

    files_before_rerun = read_files(tmp_path)
    load(spark, tmp_path)
    assert read_files(tmp_path) == files_before_rerun


@pytest.mark.parametrize(
    "stop_at", ["run-2.json", ".parquet", "updates/_SUCCESS", "log/run-2"]
)
def test_interrupted_load_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, stop_at
):
    write_input_batch(tmp_path, 1, [1])
    load(spark, tmp_path)
    write_input_batch(tmp_path, 2, [1, 2])
    original_move_to = Location.move_to

    def move_or_fail(source, target):
        if str(target).endswith(stop_at):
            raise InterruptedError
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_or_fail)
        load(spark, tmp_path)
    assert_same_rows(load(spark, tmp_path), [(1, 1, 1, 1), (2, 2, 2, 1)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/updates").select("id"), [(1,), (2,)]
    )


def test_dimension_surrogate_keys_are_stable_and_contiguous(spark, tmp_path):
    city_dim = Dimension(spark, str(tmp_path), natural="city", surrogate="city_key")
    write_parquet_input(
        tmp_path / "load-2",
        [(7, "half written", 2)],
        "city_key long, city string, load_no int",
    )
    for load_no, city_names in (
        (1, ["m", None, "c", "m"]),
        (2, ["z", "a", "c"]),
        (1, ["late"]),
        (3, []),
    ):
        city_dim.load(create_df(spark, zip(city_names), "city string"), load_no)
    assert_same_rows(
        city_dim.read(),
        [(0, None, None), (1, "c", 1), (2, "m", 1), (3, "a", 2), (4, "z", 2)],
    )
    facts_df = create_df(
        spark, [(5, "a"), (6, None), (7, "nowhere")], "n int, city string"
    )
    assert_same_rows(city_dim.keyed(facts_df), [(3, 5), (0, 6), (0, 7)])


@pytest.fixture
def audit(tmp_path) -> dict:
    orders = [
        (1, "a", 5),
        (1, "a", 6),
        (2, "x", None),
        (2, "x", 1),
        (None, None, -1),
        (None, "a", 2),
    ]
    inputs = [
        write_parquet_input(tmp_path / "orders", orders, "id int, shop string, n int"),
        write_parquet_input(tmp_path / "shops", [("a",)], "shop string"),
    ]
    rules = [
        {"name": "positive", "holds": "n > 0"},
        {"name": "once", "unique": "id"},
        {"name": "listed", "known": "shop", "in": "shops"},
        {"name": "same", "agree": "n", "per": "id"},
        {"name": "sane", "holds": "n < 100"},
    ]
    output = {"path": tmp_path / "audit", "mode": "overwrite"}
    return {
        "input": inputs,
        "rules": [{**rule, "input": "orders"} for rule in rules],
        "output": output,
    }


def test_audit_reports_every_rule_and_rerun_overwrites_results(spark, audit, tmp_path):
    run_audit(spark, audit)
    expected_report = [
        ("positive", 6, 1, 0),
        ("once", 6, 4, 2),
        ("listed", 6, 2, 1),
        ("same", 6, 2, 1),
        ("sane", 6, 0, 0),
    ]
    assert_same_rows(run_audit(spark, audit), expected_report)
    violations_df = spark.read.parquet(f"{tmp_path}/audit/offenders/orders").where(
        "rule IN ('positive', 'listed')"
    )
    assert_same_rows(
        violations_df,
        [(None, None, -1, "positive"), (2, "x", None, "listed"), (2, "x", 1, "listed")],
    )


@pytest.mark.parametrize(
    "rule", [{}, {"known": "id", "in": "nothing"}, {"unique": "id", "name": "once"}]
)
def test_audit_rejects_invalid_rule_before_writing(spark, audit, tmp_path, rule):
    audit["rules"].append({"name": "more", "input": "orders", **rule})
    with pytest.raises(DocumentError, match="audit"):
        run_audit(spark, audit)
    assert not (tmp_path / "audit").exists()


def test_bucketed_tables_are_overwritten_and_joined_without_a_shuffle(
    spark, tables, tmp_path, as_if_huge
):
    joins.bucketed_balances_and_houses(spark, tables, str(tmp_path), buckets=2)
    result = joins.bucketed_balances_and_houses(spark, tables, str(tmp_path), buckets=5)
    assert_matches_sql(result, joins.BUCKETED_BALANCES_AND_HOUSES_SQL, tables)
    assert (
        "Exchange" not in get_executed_plan(result)
        and len(list(tmp_path.glob("balances/*.parquet"))) == 5
    )
