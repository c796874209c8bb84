import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobloom.llm import packing
from jobloom.llm.jobs import get_tokenizer_path
from jobloom.llm.packing import (
    TOKEN_ID_DTYPE,
    assign_balanced_windows,
    compact_windows,
    largest_differencing,
    pack_documents,
    build_training_sequences,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import (
    assert_same_rows,
    create_df,
    get_largest_partition_fraction,
    get_executed_plan,
    collect_rows,
)


def reference_partition_sums(sizes: list[int], num_bins: int) -> list[int]:
    partitions = [[0] * (num_bins - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda sums: sums[-1] - sums[0])
        partitions.append(
            sorted(a + b for a, b in zip(partitions.pop(), reversed(partitions.pop())))
        )
    return partitions[0]


def group_by_sequence(chunks: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        assert chunk.offset + chunk.length <= capacity
        sequences[chunk.sequence_id].append(chunk)
    return sequences


def pack_documents_by_length(
    spark, rows: list[tuple[int | None, int]], partitions: int
):
    """Pack documents generated from (doc_id, token count) pairs, with a conflicting ``offset`` input column."""
    doc_rows = [(doc_id, "a " * (length - 1), "old") for doc_id, length in rows]
    docs_df = create_df(
        spark, doc_rows, "doc_id long, text string, offset string"
    ).repartition(partitions)
    return pack_documents(
        docs_df, get_tokenizer_path("word_bpe_49k.json"), end_id=2, word_by_word=True
    ).drop("ids")


def count_token_positions(chunks: list[tuple]) -> Counter:
    """Count token IDs by document and position, given (doc_id, start, doc_tokens, ids) chunks."""
    return Counter(
        (doc_id, doc_tokens, position, token)
        for doc_id, start, doc_tokens, ids in chunks
        for position, token in enumerate(
            np.frombuffer(ids, TOKEN_ID_DTYPE).tolist(), start
        )
    )


def test_largest_differencing_beats_greedy_on_classic_example():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(largest_differencing(sizes, 2), sizes)) == [14, 16]


@pytest.mark.parametrize("count", [1, 2, 3, 7, 20])
def test_largest_differencing_matches_reference_sums(count):
    sizes = random.Random(count).sample(range(1, 10**9), 90)
    assert sorted(
        np.bincount(largest_differencing(sizes, count), sizes)
    ) == reference_partition_sums(sizes, count)


@given(st.lists(st.integers(1, 50), min_size=1, max_size=60))
def test_no_window_exceeds_its_capacity(sizes):
    assert np.bincount(assign_balanced_windows(np.array(sizes), 50), sizes).max() <= 50


def test_adds_windows_until_all_items_fit():
    assert len(set(assign_balanced_windows(np.array([4] * 5), 10))) == 3
    with pytest.raises(ValueError, match="does not fit"):
        assign_balanced_windows(np.array([11]), 10)


@given(
    st.lists(st.integers(0, 50), min_size=1, max_size=60),
    st.sampled_from([0, 0.01, 0.2, 1]),
)
def test_compaction_bounds_padding_and_preserves_items(sizes, max_padding):
    windows = assign_balanced_windows(np.array(sizes), 50)
    parts = compact_windows(np.array(sizes), windows, 50, max_padding)
    end_offsets = {}
    for item, start, size in zip(parts.items, parts.starts, parts.sizes):
        assert start == end_offsets.get(item, 0) and (size > 0 or sizes[item] == 0)
        end_offsets[item] = start + size
    assert (
        end_offsets == dict(enumerate(sizes))
        and np.bincount(parts.windows, parts.sizes).max() <= 50
    )
    total_capacity = 50 * len(set(parts.windows))
    assert (
        total_capacity - sum(sizes) <= max_padding * total_capacity + 1e-9
        or total_capacity - max(sum(sizes), 1) < 50
    )
    retained_mask = np.isin(windows[parts.items], parts.windows)
    assert (
        np.array_equal(
            parts.windows[retained_mask], windows[parts.items][retained_mask]
        )
        and not parts.starts[retained_mask].any()
    )


def test_padding_is_low_for_documents_just_over_half_capacity(spark):
    lengths = [2100] * 600 + np.random.default_rng(0).integers(1, 600, 1200).tolist()
    chunks = pack_documents_by_length(
        spark, list(enumerate(lengths)), partitions=200
    ).collect()
    assert (
        sum(chunk.length for chunk in chunks)
        == sum(lengths)
        >= 0.99 * 4096 * len(group_by_sequence(chunks, 4096))
    )


@pytest.mark.parametrize("max_padding", [0, 1])
@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_sequences_preserve_all_token_ids(spark, name, word_by_word, max_padding):
    rows = [
        *EDGE_CASE_ROWS,
        (0, "it's <|endoftext|>x Σ  ́y 12"),
        *[(n, generate_text(n, 3 * n)) for n in range(1, 60)],
    ]
    rows += [(None, "a " * 140)] * 200
    docs_df = create_documents_df(spark, rows)
    tokenizer_path = get_tokenizer_path(name)
    packed_df = pack_documents(
        docs_df,
        tokenizer_path,
        end_id=2,
        capacity=256,
        max_padding=max_padding,
        word_by_word=word_by_word,
    )
    chunks = packed_df.collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            TOKEN_ID_DTYPE,
        )
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 256].tobytes())
            for start in range(0, len(ids), 256)
        )
    actual = [
        (chunk.doc_id, chunk.start, chunk.doc_tokens, chunk.ids) for chunk in chunks
    ]
    assert count_token_positions(actual) == count_token_positions(
        list(expected.elements())
    )
    assert (Counter(actual) == expected) == (max_padding == 1)

    sequences = group_by_sequence(chunks, 256)
    for row in build_training_sequences(packed_df, pad_id=9, capacity=256).collect():
        sequence_chunks = sequences.pop(row.sequence_id)
        assert (
            row.ids
            == b"".join(chunk.ids for chunk in sequence_chunks)
            + np.full(256 - row.tokens, 9, TOKEN_ID_DTYPE).tobytes()
        )
        assert row.offsets == [chunk.offset for chunk in sequence_chunks]
    assert not sequences


def test_pools_limit_padding_and_avoid_skew_from_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(packing, "_LEAST_TASK_BYTES", 1)
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 8000).astype(int) % 4096 + 1
    rows = [*enumerate(lengths.tolist()), *[(None, 700)] * 4000]
    packed_df = pack_documents_by_length(spark, rows, partitions=3)
    assert (
        sum(length for _, length in rows)
        / (4096 * len(group_by_sequence(packed_df.collect(), 4096)))
        >= 0.99
    )
    assert get_largest_partition_fraction(packed_df) < 0.6


def test_packing_avoids_shuffle_and_is_independent_of_row_order(spark):
    rows = [(seed % 7 or None, generate_text(seed, 40)) for seed in range(90)]
    forward_df, reversed_df = (
        pack_documents(
            create_documents_df(spark, input_rows),
            get_tokenizer_path("word_bpe_49k.json"),
            end_id=2,
            capacity=256,
        )
        for input_rows in (rows, rows[::-1])
    )
    assert_same_rows(forward_df, collect_rows(reversed_df))
    assert "Exchange" not in get_executed_plan(forward_df)


def test_empty_input_produces_no_chunks(spark):
    packed_df = pack_documents(
        create_documents_df(spark, []),
        get_tokenizer_path("word_bpe_49k.json"),
        end_id=2,
    )
    assert packed_df.collect() == [] and packed_df.columns[-2:] == [
        "sequence_id",
        "offset",
    ]
