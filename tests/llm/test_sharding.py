import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from jobloom.llm.sharding import (
    hilbert_index,
    hilbert_shards,
    shard_bounds,
    write_shards,
)
from tests.support import configured, create_df

SCHEMA = "doc_id long, source string, bytes long, shard string, _rank string"


def group_by_shard(rows: list) -> dict[int, list]:
    shards = defaultdict(list)
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    for row in sorted_rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in rows
    )
    return shards


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = random.Random(0)
    rows = [
        (
            n,
            rng.choice(["hot", "hot", "", None, "é", str(n)]),
            rng.randrange(200),
            "x",
            "y",
        )
        for n in range(400)
    ]
    return [
        *rows,
        *[rows[0]] * 200,
        (None, None, None, None, None),
        (7, "hot", -5, "x", "y"),
    ]


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1)) == {1}


def test_shard_row_counts_differ_by_at_most_one_despite_duplicates(spark, odd_rows):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = hilbert_shards(
            create_df(spark, odd_rows, SCHEMA), ["source", "bytes"], 24, bits=4
        ).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        (*row[:3], row[4]) for row in odd_rows
    )
    assert sorted(map(len, group_by_shard(rows).values())) == [25] * 22 + [26] * 2


def test_shard_weights_are_within_max_row_weight_of_mean(spark, odd_rows):
    rows = hilbert_shards(
        create_df(spark, odd_rows, SCHEMA),
        ["source", "bytes"],
        7,
        weight="bytes",
        bits=4,
    ).collect()
    shard_weights = [
        sum(max(row.bytes or 0, 0) for row in shard)
        for shard in group_by_shard(rows).values()
    ]
    assert len(shard_weights) == 7 and all(
        abs(weight - np.mean(shard_weights)) <= 200 for weight in shard_weights
    )


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    grid_df = create_df(
        spark,
        [(0, f"s{x:02}", y**3) for x in range(16) for y in range(16)],
        "doc_id int, x string, y int",
    )
    sharded_df = hilbert_shards(grid_df, ["x", "y"], 16)
    bounds = shard_bounds(sharded_df, ["x", "y"]).collect()
    assert sum(row.x.min <= "s05" <= row.x.max for row in bounds) == 4
    assert sum(row.y.min <= 27 <= row.y.max for row in bounds) == 4
    write_shards(sharded_df, str(tmp_path / "shards"), file_rows=10)
    files = list(tmp_path.glob("shards/shard=*/*.parquet"))
    slots = sorted(pq.ParquetFile(file).read()["slot"].to_pylist() for file in files)
    assert slots == [list(range(10))] * 16 + [list(range(10, 16))] * 16


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(spark, count):
    rows = hilbert_shards(
        create_df(spark, [(None,) * 5] * count, SCHEMA), ["source"], 24
    ).collect()
    assert [len(shard) for shard in group_by_shard(rows).values()] == [1] * count
