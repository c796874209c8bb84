from collections import Counter

import numpy as np
import pytest
import xxhash

from jobloom import settings
from jobloom.llm.components import compute_star_edges
from jobloom.llm.near_duplicates import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from jobloom.llm.vantage_tree import (
    find_neighbour_pairs,
    find_candidate_leaves,
    build_tree,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import assert_same_rows, configured, create_df

ROWS = [
    *EDGE_CASE_ROWS,
    *[(i, generate_text(i)) for i in range(40)],
    *[(100 + i, f"{generate_text(100, 900)} {i}") for i in range(10)],
    *[
        (
            200 + i,
            generate_text(200).replace(" ", " \t" if i else " ").replace("a", "A"),
        )
        for i in range(30)
    ],
    (None, generate_text(3)),
    (3, generate_text(300)),
]


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_close_pairs(points: np.ndarray, max_distance: int) -> set[tuple]:
    left_indices, right_indices = np.triu(
        np.bitwise_count(points[:, None] ^ points) <= max_distance, 1
    ).nonzero()
    return set(zip(points[left_indices], points[right_indices]))


@pytest.fixture(scope="module")
def components() -> list[list[tuple]]:
    """Return the rows and fingerprints of each connected component, computed by all-pairs comparison."""
    groups: list[list[tuple]] = []
    for row in [(doc_id, text, reference_simhash(text)) for doc_id, text in ROWS]:
        matching_groups = [
            group
            for group in groups
            if any((row[2] ^ member[2]).bit_count() <= 4 for member in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            sum(matching_groups, [row])
        ]
    return [sorted(group, key=lambda row: (row[0] is None, row[0])) for group in groups]


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Return random fingerprints, neighbours within Hamming distance 6 of them, and a dense cluster."""
    rng = np.random.default_rng(0)
    base_points = rng.integers(0, 2**64, 1500, np.uint64)
    perturbed = np.concatenate([base_points, np.repeat(base_points[0], 600)])
    for _ in range(6):
        perturbed ^= (rng.random(len(perturbed)) < 0.6).astype(
            np.uint64
        ) << rng.integers(0, 64, len(perturbed), np.uint64)
    return np.unique(
        np.concatenate(
            [base_points, perturbed, np.array([0, 2**63, 2**64 - 1], np.uint64)]
        )
    )


@pytest.mark.parametrize(
    ("slice_bits", "max_distance"), [(5, 1), (5, 4), (5, 7), (64, 4)]
)
def test_vp_tree_neighbour_pairs_match_brute_force(points, slice_bits, max_distance):
    batches = find_neighbour_pairs(
        build_tree(points, 4, slice_bits=slice_bits),
        points,
        np.zeros_like(points),
        max_distance,
    )
    actual = {tuple(sorted(pair)) for batch in batches for pair in zip(*batch)}
    assert actual == brute_force_close_pairs(points, max_distance)


def test_additive_bounds_prune_better_than_classic_bound_as_tree_grows():
    def get_compared_fraction(num_points: int, slice_bits: int) -> float:
        points = np.random.default_rng(1).integers(0, 2**64, num_points, np.uint64)
        candidates = find_candidate_leaves(
            build_tree(points, 2, slice_bits=slice_bits),
            points[:1000],
            np.zeros(1000, np.uint64),
            4,
        )
        return sum(
            len(leaf.points) * len(queries) for leaf, queries, _ in candidates
        ) / (1000 * num_points / 2)

    small_tree, large_tree = (
        [get_compared_fraction(num_points, bits) for bits in (5, 64)]
        for num_points in (1000, 30_000)
    )
    assert (
        large_tree[0] < min(0.08, large_tree[1] / 1.5)
        and large_tree[0] / large_tree[1] < small_tree[0] / small_tree[1]
    )


def test_fingerprint_edges_are_sparse_and_preserve_connectivity_across_shards(
    spark, points
):
    fingerprints_df = create_df(
        spark, zip(points.view(np.int64).tolist()), "fingerprint long"
    ).coalesce(3)
    edges = np.array(build_fingerprint_edges(fingerprints_df).collect())
    pairs = np.array(list(brute_force_close_pairs(points, 4))).view(np.int64)
    assert np.array_equal(compute_star_edges(*edges.T), compute_star_edges(*pairs.T))
    assert len(edges) < len(pairs) / 2


def test_near_duplicate_groups_match_brute_force(spark, components):
    actual = find_near_duplicate_groups(create_documents_df(spark, ROWS)).collect()
    expected = [
        (row[0], row[2], group[0][0], len(group))
        for group in components
        for row in group
    ]
    assert Counter(
        (doc_id, fingerprint % 2**64, *rest) for doc_id, fingerprint, *rest in actual
    ) == Counter(expected)
    assert any(len({row[2] for row in group}) > 1 for group in components)


def test_deduplication_keeps_one_row_per_group_with_broadcast_disabled(
    spark, components, as_if_huge
):
    docs_df = create_documents_df(spark, ROWS)
    with configured(spark, {settings.BROADCAST_BYTES: "-1"}):
        deduplicated_df = drop_near_duplicates(docs_df)
        assert deduplicated_df.dtypes == docs_df.dtypes
        assert_same_rows(
            deduplicated_df.select("doc_id", "text"),
            [group[0][:2] for group in components],
        )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
