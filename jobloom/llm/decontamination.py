"""Detect exact and fuzzy copies of benchmark items in training documents using rare seeds and Smith-Waterman alignment.

One seed starts at each word of an item: the shortest n-gram that is rare according to corpus-wide word frequencies.
Common words therefore lengthen a seed rather than disqualify it, and an item remains detectable no matter how often it
has leaked, which would not be true with n-gram frequencies.

A Bloom filter of the seeds selects candidate passages during the corpus scan, so only those passages are shuffled. They
are joined to items on seed, and each candidate pair is aligned. A seed shared by many items fans a passage out to all
of them. If the seed table is too large to broadcast, the join salts the hot keys.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm.alignment import MATCH_SCORE, MAX_SPAN_RATIO, smith_waterman
from jobloom.llm.batches import map_texts, readable
from jobloom.llm.bloom import BloomFilter
from jobloom.llm.frames import document_key, filter_by_key, join_lookup_table
from jobloom.llm.words import ngram_hashes, split_words
from jobloom.storage import materialize

# An n-gram is rare if its probability under a unigram model of the corpus is at most this value.
MAX_SEED_PROBABILITY = 1e-9
MIN_SIMILARITY = 0.5
LONG_COPY_WORDS = 13
MIN_ITEM_WORDS = 5

_SHORTEST_SEED, _LONGEST_SEED = 2, 8
_WORD_BUCKETS = 1 << 20


def find_benchmark_matches(
    docs_df: DataFrame,
    items_df: DataFrame,
    *,
    min_similarity: float = MIN_SIMILARITY,
    long_copy_words: int = LONG_COPY_WORDS,
    rarity: float = MAX_SEED_PROBABILITY,
) -> DataFrame:
    """Return the best alignment for each matching document-item pair. ``items_df`` has ``item_id`` and ``text``.

    Output columns: ``key``, the ``document_key``; ``item_id``; ``score``, +2 per matching word and -1 per substitution,
    insertion or deletion; ``similarity``, the score as a fraction of an exact copy's; and the match's ``start`` and
    ``end`` offsets in code points. Case and punctuation are ignored. A match must reach either ``min_similarity`` or
    the score of ``long_copy_words`` matching words. It must also reach the score of ``MIN_ITEM_WORDS`` matching words,
    so shorter, empty and null items never match. Items are deduplicated by text, keeping the smallest ID.
    """
    deduplicated_df = items_df.groupBy(readable("text").alias("item")).agg(
        F.min("item_id").alias("item_id")
    )
    items_df = materialize(
        deduplicated_df.withColumn("item_key", F.xxhash64("item")), "items"
    )
    seeds_df = _select_rare_seeds(
        items_df, _compute_word_surprisals(docs_df, items_df), rarity
    )
    passages_df = _find_candidate_passages(docs_df, seeds_df)

    hits_df = passages_df.select("key", "first_seed", F.explode("seeds").alias("seed"))
    seed_matches_df = join_lookup_table(hits_df, seeds_df, ["seed"]).select(
        "key", "first_seed", "item_key"
    )
    candidates_df = materialize(seed_matches_df.distinct(), "candidates")
    pairs_df = join_lookup_table(
        join_lookup_table(
            passages_df.drop("seeds"), candidates_df, ["key", "first_seed"]
        ),
        items_df,
        ["item_key"],
    )
    alignment = map_texts(
        _align, "score int, similarity double, start long, end long", "item", "passage"
    )
    aligned_df = materialize(
        pairs_df.select(
            "key", "item_key", "item_id", "offset", alignment.alias("best")
        ),
        "alignments",
    )

    score = F.col("best.score")
    meets_threshold = (F.col("best.similarity") >= min_similarity) | (
        score >= MATCH_SCORE * long_copy_words
    )
    span = [
        (F.col("offset") + F.col(f"best.{name}")).alias(name)
        for name in ("start", "end")
    ]
    matches_by_pair = aligned_df.where(
        meets_threshold & (score >= MATCH_SCORE * MIN_ITEM_WORDS)
    ).groupBy("key", "item_key", "item_id")
    return matches_by_pair.agg(
        F.max(F.struct(score, "best.similarity", *span)).alias("best")
    ).select("key", "item_id", "best.*")


def build_contamination_report(
    docs_df: DataFrame, items_df: DataFrame, **thresholds: float
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, count of matched ``items``, and most similar match.

    Ties are broken by highest score, then largest item ID, then latest position. Uncontaminated documents have a
    ``similarity`` of 0 and nulls in the other match columns. See ``find_benchmark_matches``.
    """
    match = F.struct("similarity", "score", "item_id", "start", "end")
    matches_by_doc = find_benchmark_matches(docs_df, items_df, **thresholds).groupBy(
        "key"
    )
    contaminated_df = materialize(
        matches_by_doc.agg(F.count("*").alias("items"), F.max(match).alias("best")),
        "contaminated",
    )
    return join_lookup_table(
        docs_df.select(document_key().alias("key")), contaminated_df, ["key"], "left"
    ).select(
        "key.doc_id",
        F.isnotnull("items").alias("contaminated"),
        F.zeroifnull("items").alias("items"),
        F.zeroifnull("best.similarity").alias("similarity"),
        *[f"best.{name}" for name in ("score", "item_id", "start", "end")],
    )


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, **thresholds: float
) -> DataFrame:
    """Drop documents that match any benchmark item. See ``find_benchmark_matches``."""
    keys_df = (
        find_benchmark_matches(docs_df, items_df, **thresholds).select("key").distinct()
    )
    return filter_by_key(docs_df, materialize(keys_df, "contaminated"), "anti")


def _compute_word_surprisals(docs_df: DataFrame, items_df: DataFrame) -> np.ndarray:
    """Return the negative log of the smoothed relative corpus frequency for each hash bucket of the items' words."""
    item_counts, _ = _count_words_by_bucket(
        items_df, "item", np.ones(_WORD_BUCKETS, bool)
    )
    counts, total = _count_words_by_bucket(docs_df, "text", item_counts > 0)
    return np.log((total + _WORD_BUCKETS) / (counts + 1)).astype(np.float32)


def _count_words_by_bucket(
    df: DataFrame, column: str, bucket_mask: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return word counts per bucket in ``bucket_mask``, and the overall total. Other words share one extra bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_WORD_BUCKETS, np.int64)
        for batch in batches:
            for text in batch[0]:
                np.add.at(counts, _to_buckets(split_words(text.as_py()).hashes), 1)
        counts = np.append(counts * bucket_mask, counts[~bucket_mask].sum())
        (nonempty_buckets,) = counts.nonzero()
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "words": counts[nonempty_buckets]}
        )

    partial_counts_df = df.select(readable(column)).mapInArrow(
        count_partition, "bucket long, words long"
    )
    bucket_counts = (
        partial_counts_df.groupBy("bucket").agg(F.sum("words").alias("words")).toArrow()
    )
    totals = np.zeros(_WORD_BUCKETS + 1, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["words"].to_numpy()
    return totals[:-1], int(totals.sum())


def _select_rare_seeds(
    items_df: DataFrame, surprisals: np.ndarray, max_probability: float
) -> DataFrame:
    """Return one row per item and seed, with columns ``item_key``, ``seed``, ``length`` and ``item_words``."""
    extract_seeds = partial(
        _extract_item_seeds, surprisals=surprisals, needed=-np.log(max_probability)
    )
    seeds_col = map_texts(
        extract_seeds, "array<struct<seed:long,length:int,item_words:int>>", "item"
    )
    return materialize(
        items_df.select("item_key", F.inline_outer(seeds_col)).dropna(), "seeds"
    )


def _find_candidate_passages(docs_df: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each ``passage`` that may contain ``seeds``, with its ``offset``, keyed by ``key`` and ``first_seed``."""
    lengths, max_item_words = seeds.agg(
        F.collect_set("length"), F.max("item_words")
    ).first()
    context_words = MAX_SPAN_RATIO * (max_item_words or 1)
    extract_passages = partial(
        _extract_passages,
        seeds=BloomFilter.of(seeds, "seed"),
        lengths=lengths,
        reach=context_words,
    )
    passages_col = map_texts(
        extract_passages,
        "array<struct<first_seed:long,offset:long,passage:string,seeds:array<long>>>",
        "text",
    )
    # With a non-outer generator, Spark would add a filter on the UDF result and evaluate the UDF twice.
    passages_df = docs_df.select(
        document_key().alias("key"), F.inline_outer(passages_col)
    )
    return materialize(passages_df.dropna(subset="passage"), "passages")


def _to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (_WORD_BUCKETS - 1)).view(np.int64)


def _extract_item_seeds(
    text: str, surprisals: np.ndarray, needed: float
) -> list[tuple[int, int, int]]:
    words = split_words(text).hashes
    if len(words) < MIN_ITEM_WORDS:
        return []
    cumulative_surprisal = np.cumulative_sum(
        surprisals[_to_buckets(words)], dtype=np.float64, include_initial=True
    )
    lengths = np.searchsorted(
        cumulative_surprisal, cumulative_surprisal[:-1] + needed
    ) - np.arange(len(words))
    lengths = lengths.clip(_SHORTEST_SEED, min(_LONGEST_SEED, len(words))).tolist()
    ngrams = [
        hashes.view(np.int64).tolist() for hashes in ngram_hashes(words, _LONGEST_SEED)
    ]
    valid_spans = [
        (start, length)
        for start, length in enumerate(lengths)
        if start + length <= len(words)
    ]
    return sorted(
        {
            (ngrams[length - 1][start], length, len(words))
            for start, length in valid_spans
        }
    )


def _extract_passages(
    text: str, seeds: BloomFilter, lengths: list[int], reach: int
) -> list[tuple]:
    """Return one passage per ``reach``-word block with seed hits, padded by ``reach`` words on each side of the hits."""
    words = split_words(text)
    ngrams = ngram_hashes(words.hashes, max(lengths, default=1))
    hits_by_block: dict[int, list[tuple[int, int]]] = {}
    for length in lengths:
        positions = seeds.find(ngrams[length - 1])
        for hit in zip(
            positions.tolist(), ngrams[length - 1][positions].view(np.int64).tolist()
        ):
            hits_by_block.setdefault(hit[0] // reach, []).append(hit)
    passages = []
    for hits in hits_by_block.values():
        (first, _), (last, _) = min(hits), max(hits)
        start = words.starts[max(first - reach, 0)]
        end = words.ends[min(last + reach, len(words.ends) - 1)]
        passages.append(
            (first, int(start), text[start:end], sorted({seed for _, seed in hits}))
        )
    return passages


def _align(item: str, passage: str) -> tuple[int, float, int, int]:
    item_words = split_words(item).hashes
    passage_words = split_words(passage)
    score, start, end = smith_waterman(item_words, passage_words.hashes)
    return (
        score,
        score / (MATCH_SCORE * len(item_words)),
        int(passage_words.starts[start]),
        int(passage_words.ends[end - 1]),
    )
