"""Tests for small example jobs with hand-calculated expected results. All personal data is synthetic."""

import json
from functools import partial

import pytest
from pyspark.sql import functions as F

from jobloom import dedupe, evaluate, flatten_structs, read, rename_columns, run_job
from jobloom.cli import main
from jobloom.jobs.common import SCHEMAS, get_bundled_document_path
from tests.support import assert_same_rows, write_parquet_input

# City of each house, keyed by owner id.
CITIES = {
    0: "Enkhuizen",
    1: "Venhuizen",
    2: "Enkhuizen",
    3: "Enkhuizen",
    4: "Zwaag",
    5: "Lutjebroek",
}
# Balance records as (id, money, timestamp). Two records for id 1 tie on the latest timestamp.
BALANCES = [
    (1, "$100.000", 17),
    (1, "$200.000", 17),
    (1, "$10.000", 16),
    (2, "-$100", 17),
    (2, "$100", 14),
]


@pytest.fixture
def houses(tmp_path) -> str:
    for owner_id, city in CITIES.items():
        partition_dir = tmp_path / f"houses/city={city}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / f"{owner_id}.csv").write_text(f"id\n{owner_id}\n")
    return f"{tmp_path}/houses"


@pytest.fixture
def balances(spark, tmp_path) -> dict:
    rows = [
        (*balance, ("7", "8", "9"), (("savings",),), ["rent"]) for balance in BALANCES
    ]
    return {
        "input": write_parquet_input(tmp_path / "balances", rows, SCHEMAS["balances"])
    }


def test_cli_computes_city_name_lengths_and_rerun_overwrites_output(
    spark, houses, tmp_path
):
    output_path = tmp_path / "output"
    command = [
        "run",
        get_bundled_document_path("houses_city_length"),
        "--set",
        f"houses={houses}",
        "--set",
        f"output={output_path}",
    ]
    assert [main(command), main(command)] == [0, 0]
    assert {partition_dir.name for partition_dir in output_path.glob("*=*")} == {
        f"city_str_len={length}" for length in (5, 9, 10)
    }
    output_df = spark.read.json(str(output_path)).select(
        "id", "city_str_len", "city_str_len_plus_one"
    )
    assert_same_rows(
        output_df,
        [(0, 9, 10), (1, 9, 10), (2, 9, 10), (3, 9, 10), (4, 5, 6), (5, 10, 11)],
    )


def test_counts_houses_per_city(spark, houses):
    source = {
        "alias": "houses",
        "format": "csv",
        "path": houses,
        "options": {"header": True},
    }
    counts_df = evaluate(
        spark,
        {
            "input": source,
            "transformations": [{"group": "city", "agg": {"houses": "count(*)"}}],
        },
    )
    assert_same_rows(
        counts_df, [("Enkhuizen", 3), ("Lutjebroek", 1), ("Venhuizen", 1), ("Zwaag", 1)]
    )


def test_joins_numeric_friend_ids_to_string_house_ids(spark, houses, tmp_path):
    (tmp_path / "friends").write_text(
        "\n".join(json.dumps({"name": f"Friend {n}", "id": n}) for n in range(7))
    )
    document = {
        "input": [
            {"alias": "f", "format": "json", "path": tmp_path / "friends"},
            {
                "alias": "h",
                "format": "csv",
                "path": houses,
                "options": {"header": True},
            },
        ],
        "transformations": [
            {"join": "inner", "other": "h", "on": "f.id == h.id"},
            {"drop": "h.id"},
        ],
        "output": {"format": "json", "path": tmp_path / "output"},
    }
    owners_df = read(spark, run_job(spark, document))
    assert_same_rows(
        owners_df,
        [(owner_id, f"Friend {owner_id}", city) for owner_id, city in CITIES.items()],
    )


def test_dedupe_keeps_latest_balances_with_and_without_ties(spark, balances):
    get_latest_records = partial(dedupe, partition_col="id", order_col="timestamp")
    assert_same_rows(
        evaluate(spark, balances, get_latest_records).select("id", "timestamp"),
        [(1, 17), (2, 17)],
    )
    with_ties_df = evaluate(
        spark, balances, partial(get_latest_records, window_func=F.rank)
    )
    assert_same_rows(
        with_ties_df.select("id", "money"),
        [(1, "$100.000"), (1, "$200.000"), (2, "-$100")],
    )


def test_flattens_balance_structs_and_swaps_column_names(spark, balances):
    result = evaluate(
        spark,
        balances,
        flatten_structs,
        partial(rename_columns, mapping={"id": "money", "money": "id"}),
    )
    assert result.columns == [
        "money",
        "id",
        "timestamp",
        *(f"structtype.number{n}" for n in (1, 2, 3)),
    ]
    assert_same_rows(result, [(*balance, "7", "8", "9") for balance in BALANCES])
