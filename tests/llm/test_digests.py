import math
import random
import zlib
from itertools import combinations

from pyspark.sql import functions as F

from jobloom.llm.digests import (
    MAX_DIGEST_DISTANCE,
    digest_distance,
    compute_digest,
    digest_similarity,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
)
from tests.support import create_df


def reference_digest(text: str | None) -> str:
    data, counts = (text or "").encode(), [0] * 256
    padded = bytes(4) + data
    for i in range(len(data)):
        for pair in combinations(range(4), 2):
            triplet = sum(padded[i + offset] << 8 * offset for offset in (*pair, 4))
            counts[triplet * 0x9E3779B97F4A7C15 % 2**64 >> 56] += 1
    quartiles = [sorted(counts)[i] for i in (63, 127, 191)]
    ratios = "".join(
        f"{15 * quartile // max(quartiles[2], 1):x}" for quartile in quartiles[:2]
    )
    body = int(
        "".join(
            str(sum(count > quartile for quartile in quartiles)) for count in counts
        ),
        4,
    )
    return f"{zlib.crc32(data) % 256:02x}{int(math.log(len(data) + 1, 1.3)):02x}{ratios}{body:0128x}"


def reference_difference(left: str, right: str) -> int:
    header_diffs = [
        abs(int(left[a:b], 16) - int(right[a:b], 16))
        for a, b in ((2, 4), (4, 5), (5, 6))
    ]
    bucket_diffs = [
        abs((int(left, 16) >> 2 * i & 3) - (int(right, 16) >> 2 * i & 3))
        for i in range(256)
    ]
    header_distance = (left[:2] != right[:2]) + sum(
        diff if diff <= 1 else 12 * min(diff - 1, 6) for diff in header_diffs
    )
    return min(
        header_distance + sum(6 if diff == 3 else diff for diff in bucket_diffs),
        MAX_DIGEST_DISTANCE,
    )


def test_digest_matches_reference(spark):
    rows = [(doc_id, text and text[:9000]) for doc_id, text in EDGE_CASE_ROWS]
    actual = create_documents_df(spark, rows).select(compute_digest("text")).collect()
    assert [row[0] for row in actual] == [reference_digest(text) for _, text in rows]
    assert create_documents_df(spark, []).select(compute_digest("text")).collect() == []


def test_digest_distance_matches_reference(spark):
    digests = [reference_digest(generate_text(seed, 4**seed)) for seed in range(5)]
    digests += ["0" * 134, "f" * 134, random.Random(0).randbytes(67).hex()]
    pairs = [(left, right) for left in digests for right in digests]
    actual = (
        create_df(spark, [*pairs, (None, digests[0])], "a string, b string")
        .select(digest_distance("a", "b"))
        .collect()
    )
    assert [row[0] for row in actual] == [
        *[reference_difference(*pair) for pair in pairs],
        None,
    ]


def test_similarity_decreases_with_edits_including_at_end_of_long_text(spark):
    text = generate_text(1, 300)
    replacement = generate_text(2, 300)
    pairs = [
        (text, replacement[:edit_length] + text[edit_length:])
        for edit_length in (0, 20, 300, 1000, len(text))
    ]
    pairs_df = create_df(
        spark,
        [*pairs, (LONG_TEXT, LONG_TEXT[:-50_000] + "x" * 50_000)],
        "a string, b string",
    ).coalesce(1)
    digests_df = pairs_df.select(
        compute_digest("a").alias("a"), compute_digest("b").alias("b")
    )
    *scores, long_text_score = [
        row[0]
        for row in digests_df.select(digest_similarity("a", F.col("b"))).collect()
    ]
    assert scores == sorted(set(scores), reverse=True)
    assert (
        scores[0] == 1
        and scores[1] > 0.9
        and 1 - scores[-1] > 10 * (1 - scores[1])
        and long_text_score < 0.99
    )
