"""Pack documents into training sequences of nearly equal length using Karmarkar-Karp multiway partitioning.

Documents longer than a sequence are split into chunks. Each task tokenizes and packs its own chunks, in pools of a few
thousand, so no shuffle is needed. A pool loses about half a sequence to rounding, so larger pools would gain little.

Some length distributions cannot be packed tightly in any order: given a million duplicates just over half a sequence
long, no two fit together. When partitioning leaves too much padding, the least-filled sequences are split up to fill
the free space in the others.
"""

import heapq
import math
import os
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobloom.llm.batches import readable, chunk_by_bytes, sum_per_list
from jobloom.sizing import estimated_bytes

SEQUENCE_LENGTH = 4096
MAX_PADDING = 0.01
MIN_POOL_ROWS = 2048
TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 2 << 20
_WORDS_AT_ONCE = 512
_WORD_END = "\0"
# The low bits of a sequence ID hold its index within the partition; the remaining high bits hold the partition ID.
_WINDOW_BITS = 32
# Coalesce partitions smaller than this, since each one would end with a half-empty sequence.
_LEAST_TASK_BYTES = 1 << 20
_MAX_PARTITIONS = 2**31 - 1

# (total size, index of the subset's representative item)
_Subset = tuple[int, int]


class PackedParts(NamedTuple):
    """Each part's item index, start offset in the item, size and window, in item order. Items may span several parts."""

    items: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    windows: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    max_padding: float = MAX_PADDING,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the chunks into sequences of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``; ``start`` (token offset in the document); ``length``; ``doc_tokens``; ``ids``
    (little-endian 32-bit integers); ``sequence_id`` (unique but not consecutive); and ``offset`` (token offset in the
    sequence, contiguous from 0). Null or empty text yields one chunk containing only ``end_id``. Rows are not
    deduplicated. Chunks of equal length are ordered deterministically by ID and text, so task retries pack identically.

    Padding per pool is at most the fraction ``max_padding`` of its sequences, or else less than one sequence. With
    ``max_padding=1``, only documents longer than a sequence are split. ``word_by_word`` tokenizes each distinct word
    once per batch, which is several times faster but gives the same IDs only if the tokenizer discards whitespace.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encode = _encode_words if word_by_word else _encode_texts

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = _load_tokenizer(tokenizer_json)
        for batch in batches:
            offset = 0
            for ids, counts in encode(tokenizer, batch["text"]):
                ids_with_eos = np.insert(ids, np.cumsum(counts), end_id)
                yield _build_chunk_batch(
                    batch["doc_id"].slice(offset, len(counts)),
                    ids_with_eos,
                    counts + 1,
                    capacity,
                )
                offset += len(counts)
            pa.default_memory_pool().release_unused()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for pool in _pool_batches(tokenize_and_chunk(batches)):
            lengths = pool["length"].to_numpy()
            parts = compact_windows(
                lengths,
                assign_balanced_windows(lengths, capacity),
                capacity,
                max_padding,
            )
            yield _build_packed_batch(pool, parts, next_sequence_id)
            next_sequence_id += int(parts.windows.max()) + 1

    num_partitions = min(
        estimated_bytes(docs) // _LEAST_TASK_BYTES + 1, _MAX_PARTITIONS
    )
    text_df = docs.select("doc_id", readable("text").alias("text")).coalesce(
        num_partitions
    )
    columns_ddl = "start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
    sorted_df = text_df.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
    packed_df = sorted_df.mapInArrow(
        pack_partition, f"doc_id {dict(docs.dtypes)['doc_id']}, {columns_ddl}"
    )
    partition_offset = F.shiftleft(F.spark_partition_id().cast("long"), _WINDOW_BITS)
    return packed_df.withColumn("sequence_id", partition_offset + F.col("sequence_id"))


def build_training_sequences(
    packed_df: DataFrame, *, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence: ``ids`` padded to ``capacity``, unpadded ``tokens`` count, and chunk ``offsets``."""
    sequences = packed_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("tokens"),
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        token_ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "tokens",
        F.col("pieces.offset").alias("offsets"),
    )


def assign_balanced_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item to a window, raising the window count from its lower bound until none exceeds ``capacity``."""
    if sizes.max() > capacity:
        raise ValueError(
            f"a piece of {sizes.max()} tokens does not fit into a sequence of {capacity}"
        )
    num_windows = max(
        1, math.ceil(sizes.sum() / capacity), int((2 * sizes > capacity).sum())
    )
    while True:
        windows = largest_differencing(sizes.tolist(), num_windows)
        overflow = np.maximum(np.bincount(windows, sizes) - capacity, 0).sum()
        if not overflow:
            return windows
        num_windows += math.ceil(overflow / capacity)


def compact_windows(
    sizes: np.ndarray, windows: np.ndarray, capacity: int, max_padding: float
) -> PackedParts:
    """Drop just enough of the emptiest windows to meet ``max_padding``, splitting their items over the largest gaps."""
    gaps = capacity - np.bincount(windows, sizes).astype(np.int64)
    num_windows = len(gaps)
    min_windows = sizes.sum() / capacity
    if min_windows < num_windows * (1 - max_padding):
        num_windows = max(
            1, math.ceil(min_windows), math.floor(min_windows / (1 - max_padding))
        )
    retained_windows = np.argsort(-gaps, kind="stable")[-num_windows:]
    is_moved = ~np.isin(windows, retained_windows)

    # Treat the moved items as one contiguous range and split it at each gap boundary.
    item_ends = np.cumsum(sizes * is_moved)
    gap_ends = np.cumsum(gaps[retained_windows])
    splits = np.setdiff1d(gap_ends[gap_ends < item_ends[-1]], item_ends)
    split_items = np.searchsorted(item_ends, splits)
    items = np.insert(np.arange(len(sizes)), split_items, split_items)
    ends = np.insert(item_ends, split_items, splits)
    part_sizes = np.where(is_moved[items], np.diff(ends, prepend=0), sizes[items])
    starts = sizes[items] - (item_ends[items] - ends) - part_sizes
    part_windows = np.where(
        is_moved[items],
        retained_windows[np.searchsorted(gap_ends, ends)],
        windows[items],
    )
    return PackedParts(items, starts, part_sizes, part_windows)


def largest_differencing(sizes: Sequence[int], count: int) -> np.ndarray:
    """Partition the items into at most ``count`` subsets with nearly equal sums (Karmarkar-Karp).

    Each item starts as its own partial partition. The two partitions with the widest spread between their largest and
    smallest subset sums are repeatedly merged so that their imbalances cancel, until only one remains.
    """
    parents = list(range(len(sizes)))
    partitions = [
        (-size, item, size, [(size, item)]) for item, size in enumerate(sizes)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreaker, left_max, left), (_, _, right_max, right) = heapq.heappop(
            partitions
        ), heapq.heappop(partitions)
        smaller, merged = sorted((left, right), key=len)
        max_sum = max(
            left_max, right_max, _merge_opposing(smaller, merged, count, parents)
        )
        min_sum = merged[0][0] if len(merged) == count else 0
        heapq.heappush(partitions, (min_sum - max_sum, tiebreaker, max_sum, merged))
    roots = np.array(parents)
    while not np.array_equal(roots, ancestors := roots[roots]):
        roots = ancestors
    return np.unique(roots, return_inverse=True)[1]


def _merge_opposing(
    subsets: list[_Subset], heap: list[_Subset], count: int, parents: list[int]
) -> int:
    """Merge ``subsets`` into ``heap`` in place, pairing largest with smallest, and return the largest new sum.

    Empty subsets are not stored, so the cost of a merge scales with its smaller side.
    """
    subsets = sorted(subsets, reverse=True)
    num_empty = count - len(heap)
    merged = subsets[:num_empty]
    for size, item in subsets[num_empty:]:
        other_size, root = heapq.heappop(heap)
        parents[item] = root
        merged.append((size + other_size, root))
    for subset in merged:
        heapq.heappush(heap, subset)
    return max(merged)[0]


def _pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches into pools of at least ``MIN_POOL_ROWS`` rows. The last pool may be smaller."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= MIN_POOL_ROWS:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)


def _build_packed_batch(
    pool: pa.RecordBatch, parts: PackedParts, first_sequence_id: int
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(parts.items),
            "start": pool["start"].to_numpy()[parts.items] + parts.starts,
            "length": parts.sizes,
            "doc_tokens": pool["doc_tokens"].take(parts.items),
            # Parts preserve chunk order, so the data buffer can be reused with new offsets.
            "ids": _to_binary_array(pool["ids"].buffers()[-1], parts.sizes),
            "sequence_id": first_sequence_id + parts.windows,
            "offset": _window_offsets(parts.windows, parts.sizes),
        }
    )


def _to_binary_array(ids: pa.Buffer | np.ndarray, lengths: np.ndarray) -> pa.Array:
    byte_offsets = np.cumulative_sum(
        lengths * TOKEN_ID_DTYPE.itemsize, include_initial=True
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def _window_offsets(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(windows, kind="stable")
    prefix_sums = np.cumsum(lengths[order]) - lengths[order]
    offsets = np.empty(len(order), np.int64)
    offsets[order] = (
        prefix_sums - prefix_sums[np.searchsorted(windows[order], windows[order])]
    )
    return offsets


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Disable parallelism: a task has only one core, and each tokenizer thread would retain its own memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_batch(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))


def _encode_word_batch(tokenizer: Tokenizer, word_batch: pa.Array) -> pa.ListArray:
    """Encode words as one delimited string (twice as fast), or individually if the delimiter has no unique token ID."""
    words = word_batch.to_numpy(zero_copy_only=False).tolist()
    delimited_text = f" {_WORD_END} ".join([*words, ""])
    delimiter_ids, ids = (
        row.values.to_numpy()
        for row in _encode_batch(tokenizer, [_WORD_END, delimited_text])
    )
    if len(delimiter_ids) != 1 or len(
        ends := np.flatnonzero(ids == delimiter_ids)
    ) != len(words):
        return _encode_batch(tokenizer, words)
    return pa.ListArray.from_arrays(
        np.append(0, ends - np.arange(len(ends))), ids[ids != delimiter_ids]
    )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened token IDs and per-text token counts for each slice of ``texts``."""
    for text_slice in chunk_by_bytes(texts, _SLICE_BYTES):
        token_ids = _encode_batch(tokenizer, text_slice.to_pylist())
        yield token_ids.flatten().to_numpy(), token_ids.value_lengths().to_numpy().astype(
            np.int64
        )


def _encode_words(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like ``_encode_texts``, but tokenize each distinct word once. Dictionary-encode per slice to limit memory use."""
    indexed_slices, vocabularies = [], []
    for text_slice in chunk_by_bytes(texts, _SLICE_BYTES):
        words = pc.ascii_split_whitespace(text_slice)
        encoded = words.flatten().dictionary_encode()
        indexed_slices.append(pa.ListArray.from_arrays(words.offsets, encoded.indices))
        vocabularies.append(encoded.dictionary)
    vocab_mappings = pa.chunked_array(vocabularies).dictionary_encode().chunks
    vocabulary = vocab_mappings[-1].dictionary
    word_batches = (
        vocabulary[start : start + _WORDS_AT_ONCE]
        for start in range(0, len(vocabulary), _WORDS_AT_ONCE)
    )
    ids_by_word = pa.concat_arrays(
        [_encode_word_batch(tokenizer, word_batch) for word_batch in word_batches]
    )
    for words, mapping in zip(indexed_slices, vocab_mappings, strict=True):
        token_ids = ids_by_word.take(mapping.indices).take(words.flatten())
        yield token_ids.flatten().to_numpy(), sum_per_list(
            words, token_ids.value_lengths().to_numpy()
        )


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunks_per_doc = -(-counts // capacity)
    doc_indices = np.repeat(np.arange(len(counts)), chunks_per_doc)
    starts = (
        np.arange(len(doc_indices))
        - (np.cumsum(chunks_per_doc) - chunks_per_doc)[doc_indices]
    ) * capacity
    lengths = np.minimum(counts[doc_indices] - starts, capacity)
    binary_ids = _to_binary_array(ids.astype(TOKEN_ID_DTYPE, copy=False), lengths)
    columns = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        counts[doc_indices],
        binary_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])
