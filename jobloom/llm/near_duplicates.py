"""Detect near-duplicate documents using SimHash fingerprints and exact range search over vantage-point trees.

Fingerprints are deduplicated first, so exact copies add no search cost. The top of the tree is built from a sample,
and its leaves define the shards. Each fingerprint is routed to its home shard, and as a query to every other shard
within its search radius. Each task builds its shard's subtree, streams the queries through it, and emits one edge per
matched fingerprint.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.batches import map_texts
from jobloom.llm.components import connected_components, compute_star_edges
from jobloom.llm.frames import document_key, filter_by_key, join_lookup_table
from jobloom.llm.vantage_tree import (
    Leaf,
    Node,
    find_neighbour_pairs,
    find_candidate_leaves,
    build_tree,
)
from jobloom.names import ColumnOrName
from jobloom.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_HASH_BATCH_SIZE = 1 << 15
_SHARD_POINTS = 1 << 18
_FEWEST_SHARDS, _MOST_SHARDS = 16, 1 << 14
# Fingerprints sampled per shard to build the routing tree, for a total of at most about half a million.
_SAMPLE_PER_SHARD = 32
_LEAF_SIZE = 64
# Number of queries, or edges, that a task buffers at a time.
_BLOCK_ROWS = 1 << 18
_SHARD_QUERY_SCHEMA = "shard long, is_guest boolean, shift long, queries binary"


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a long. A bit is set if over half of the shingles' XXH64 hashes have it set.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    return map_texts(
        lambda value: _compute_fingerprint(value, shingle_words), "long", text
    )


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each input row.

    Documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``. Each
    connected component is identified by its minimum ``doc_id``, which is null only if all of its ids are null. Texts
    with no words all belong to the same component.
    """
    fingerprints_df = _materialize_fingerprints(docs_df, shingle_words)
    return join_lookup_table(
        fingerprints_df,
        _group_fingerprints(fingerprints_df, max_distance),
        ["fingerprint"],
        "left",
    ).select(
        "key.doc_id",
        "fingerprint",
        F.coalesce("first", "key")["doc_id"].alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping the row with the minimum id in each ``find_near_duplicate_groups`` component.

    Exactly one row is kept per component, even if that id appears more than once.
    """
    fingerprints_df = _materialize_fingerprints(docs_df, shingle_words)
    members_df = join_lookup_table(
        fingerprints_df,
        _group_fingerprints(fingerprints_df, max_distance),
        ["fingerprint"],
    )
    key_counts_df = members_df.groupBy(
        "key", (F.col("key") == F.col("first")).alias("stays")
    ).count()
    duplicate_keys_df = materialize(
        key_counts_df.where("NOT stays OR count > 1"), "surplus"
    )
    unique_docs_df = filter_by_key(docs_df, duplicate_keys_df, "anti")
    repeated_canonical_keys_df = duplicate_keys_df.where("stays")
    if repeated_canonical_keys_df.isEmpty():
        return unique_docs_df
    return unique_docs_df.union(
        filter_by_key(docs_df, repeated_canonical_keys_df, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def build_fingerprint_edges(
    distinct_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Build an edge list with the same connected components as the graph of all pairs within ``max_distance``.

    ``distinct_df`` must be materialized and contain distinct ``fingerprint`` values.
    """
    points_df = distinct_df.select("fingerprint")
    num_points = points_df.count()
    num_shards = min(
        max(math.ceil(num_points / _SHARD_POINTS), _FEWEST_SHARDS), _MOST_SHARDS
    )
    sample_size = num_shards * _SAMPLE_PER_SHARD
    sample = (
        points_df.where(
            F.pmod(F.xxhash64("fingerprint"), max(num_points, 1)) < sample_size
        )
        .limit(2 * sample_size)
        .toArrow()
    )
    routing_tree = build_tree(
        np.sort(sample["fingerprint"].to_numpy().view(np.uint64)),
        _SAMPLE_PER_SHARD * 3 // 2,
    )
    queries_df = points_df.mapInArrow(
        lambda batches: _route_to_shards(batches, routing_tree, max_distance),
        _SHARD_QUERY_SCHEMA,
    )
    partitioned_df = queries_df.repartition(num_shards, "shard").sortWithinPartitions(
        "shard", "is_guest"
    )
    return partitioned_df.mapInArrow(
        lambda batches: _search_shards(batches, max_distance), "node long, root long"
    )


def _materialize_fingerprints(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints_df = docs_df.select(
        document_key().alias("key"), simhash("text", shingle_words).alias("fingerprint")
    )
    return materialize(fingerprints_df, "fingerprints")


def _group_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each fingerprint to its component's minimum key (``first``) and ``size``, omitting single-row components."""
    aggregated_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("key").alias("first"), F.count("*").alias("size")
    )
    distinct_df = materialize(aggregated_df, "distinct")
    roots_df = connected_components(
        build_fingerprint_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "root")
    with_roots_df = join_lookup_table(
        distinct_df, roots_df, ["fingerprint"], "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    totals_df = with_roots_df.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    components_df = materialize(totals_df.where("size > 1"), "components")
    non_roots_df = join_lookup_table(roots_df, components_df, ["root"]).drop("root")
    return materialize(
        non_roots_df.unionByName(
            components_df.withColumnRenamed("root", "fingerprint")
        ),
        "groups",
    )


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), ">u8")):
        bit_votes += 2 * np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, 64).sum(
            axis=0, dtype=np.int32
        ) - len(hash_batch)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)


def _route_to_shards(
    batches: Iterator[pa.RecordBatch], routing_tree: Node | Leaf, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Route each block of fingerprints to its candidate shards. A shard's id is its first sampled point."""
    for block in _blocks(
        batch["fingerprint"].to_numpy().view(np.uint64) for batch in batches
    ):
        for leaf, fingerprints, bounds in find_candidate_leaves(
            routing_tree, block, np.zeros_like(block), max_distance
        ):
            queries = np.column_stack([fingerprints, bounds])
            shard_id = int(leaf.points[:1].view(np.int64).sum())
            payloads = [queries[bounds == 0].tobytes(), queries[bounds != 0].tobytes()]
            yield pa.record_batch(
                {
                    "shard": [shard_id] * 2,
                    "is_guest": [False, True],
                    "shift": [leaf.shift] * 2,
                    "queries": payloads,
                }
            )


def _search_shards(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    query_rows = (row for batch in batches for row in batch.to_pylist())
    for pairs in _blocks(
        map(np.column_stack, _find_shard_pairs(query_rows, max_distance))
    ):
        nodes, roots = compute_star_edges(*pairs.view(np.int64).T)
        yield pa.record_batch({"node": nodes, "root": roots})


def _find_shard_pairs(
    query_rows: Iterator[dict], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the fingerprint pairs within ``max_distance`` for each shard.

    A shard's own fingerprints must come first, as its tree is built from them. Cross-shard queries (``is_guest``) are
    streamed in blocks rather than loaded into memory all at once.
    """
    for (_, is_cross_shard, shift), group in groupby(
        query_rows, itemgetter("shard", "is_guest", "shift")
    ):
        query_arrays = (
            np.frombuffer(row["queries"], np.uint64).reshape(-1, 2) for row in group
        )
        if not is_cross_shard:
            query_arrays = list(query_arrays)
            tree = build_tree(
                np.sort(np.concatenate(query_arrays)[:, 0]), _LEAF_SIZE, shift
            )
        for block in _blocks(query_arrays):
            yield from find_neighbour_pairs(
                tree, block[:, 0], block[:, 1], max_distance
            )


def _blocks(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays into blocks of at least ``_BLOCK_ROWS`` rows. The last block may be smaller."""
    buffer, num_rows = [], 0
    for array in arrays:
        buffer.append(array)
        num_rows += len(array)
        if num_rows >= _BLOCK_ROWS:
            yield np.concatenate(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield np.concatenate(buffer)
