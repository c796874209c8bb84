"""Locality-sensitive digests that stay similar under text edits, based on TLSH (Oliver, Cheng and Chen, 2013).

Each byte forms six triplets with pairs of the four preceding bytes, and the triplets are counted in 256 hash buckets. A
digest has 134 hex digits: a checksum (2), the log-scaled length (2), the Q1/Q3 and Q2/Q3 quartile ratios of the bucket
counts (1 each), and a two-bit quartile code for each bucket (128).
"""

import math
from collections.abc import Callable
from itertools import combinations
from zlib import crc32

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.llm.batches import map_texts
from jobloom.names import ColumnOrName, as_column

NUM_BUCKETS = 256
# Distances are capped at this value. For two unrelated texts, the buckets alone contribute about 400.
MAX_DIGEST_DISTANCE = 640

_LOOK_BACK = 4
# Each sliding window is eight bytes read as a uint64, with the current byte fifth. A bitmask selects one triplet.
_PAIRS = combinations(range(_LOOK_BACK), 2)
_TRIPLETS = np.array(
    [
        [sum(0xFF << 8 * byte_index for byte_index in (*pair, _LOOK_BACK))]
        for pair in _PAIRS
    ],
    np.uint64,
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 1 << 12
_LENGTH_BASE = 1.3
_HEADER_DIGITS = 6
_BODY_DIGITS = NUM_BUCKETS // 2
# The body is compared in chunks of as many hex digits as fit in a positive long.
_PART_DIGITS = 15
_LOW_BITS = int("5" * _PART_DIGITS, 16)
_STEP_PENALTY, _MOST_STEPS = 12, 6


def compute_digest(text: ColumnOrName) -> Column:
    """Compute the digest of a text's UTF-8 bytes. There is no minimum length, and null is treated as an empty string."""
    return map_texts(_digest_text, "string", text)


def digest_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the distance between two digests, from 0 (identical) to ``MAX_DIGEST_DISTANCE``, or null if either is null.

    Each bucket adds the difference between its quartile codes, or 6 for opposite extremes. The length and each ratio
    add 1 if they differ by one step, otherwise 12 per step beyond the first, for up to six steps. A checksum mismatch adds 1.
    """
    left, right = as_column(left), as_column(right)

    def sum_distances(
        distance_fn: Callable[[Column, Column], Column], *fields: tuple[int, int]
    ) -> Column:
        """Sum ``distance_fn`` over ``(start, num_digits)`` digest fields, parsing each once even if it is reused."""
        pairs = F.array(
            *[
                F.array(_parse_hex(left, *field), _parse_hex(right, *field))
                for field in fields
            ]
        )
        return F.aggregate(
            pairs,
            F.lit(0),
            lambda acc, pair: acc + distance_fn(pair[0], pair[1]).cast("int"),
        )

    checksum_distance = (F.substring(left, 1, 2) != F.substring(right, 1, 2)).cast(
        "int"
    )
    header_distance = sum_distances(_step_distance, (2, 2), (4, 1), (5, 1))
    chunk_starts = range(_HEADER_DIGITS, _HEADER_DIGITS + _BODY_DIGITS, _PART_DIGITS)
    body_distance = sum_distances(
        _quartile_distance, *[(start, _PART_DIGITS) for start in chunk_starts]
    )
    return F.when(
        checksum_distance.isNotNull(),
        F.least(
            checksum_distance + header_distance + body_distance,
            F.lit(MAX_DIGEST_DISTANCE),
        ),
    )


def digest_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Rescale ``digest_distance`` to a similarity between 0 and 1, where 1 means identical digests."""
    return 1 - digest_distance(left, right) / MAX_DIGEST_DISTANCE


def _parse_hex(hex_string: Column, start: int, num_digits: int) -> Column:
    return F.conv(F.substring(hex_string, start + 1, num_digits), 16, 10).cast("long")


def _step_distance(one: Column, other: Column) -> Column:
    abs_diff = F.abs(one - other)
    return F.when(abs_diff <= 1, abs_diff).otherwise(
        F.least(abs_diff - 1, F.lit(_MOST_STEPS)) * _STEP_PENALTY
    )


def _quartile_distance(one: Column, other: Column) -> Column:
    """Count the quartile boundaries between corresponding two-bit codes, adding 3 for each pair of opposite extremes."""

    def to_boundary_masks(codes: Column) -> list[Column]:
        low = codes.bitwiseAND(_LOW_BITS)
        high = F.shiftright(codes, 1).bitwiseAND(_LOW_BITS)
        return [high.bitwiseOR(low), high, high.bitwiseAND(low)]

    lower, middle, upper = (
        a.bitwiseXOR(b)
        for a, b in zip(to_boundary_masks(one), to_boundary_masks(other))
    )
    return (
        F.bit_count(lower)
        + F.bit_count(middle)
        + F.bit_count(upper)
        + 3 * F.bit_count(lower.bitwiseAND(upper))
    )


def _digest_text(text: str) -> str:
    data = text.encode()
    windows = np.ndarray(
        len(data), "<u8", bytes(_LOOK_BACK) + data + bytes(7 - _LOOK_BACK), strides=1
    )
    counts = np.zeros(NUM_BUCKETS, np.int64)
    for start in range(0, len(data), _CHUNK_BYTES):
        hashes = windows[start : start + _CHUNK_BYTES].copy() & _TRIPLETS
        hashes *= _MULTIPLIER
        hashes >>= 56
        counts += np.bincount(hashes.ravel().view(np.int64), minlength=NUM_BUCKETS)
    quartiles = np.sort(counts)[NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    q1_ratio, q2_ratio = (15 * quartiles[:2] // max(quartiles[2], 1)).tolist()
    header = bytes(
        [
            crc32(data) & 0xFF,
            int(math.log(len(data) + 1, _LENGTH_BASE)),
            q1_ratio << 4 | q2_ratio,
        ]
    )
    body = np.searchsorted(quartiles, counts).reshape(-1, 4) @ (64, 16, 4, 1)
    return (header + body.astype(np.uint8).tobytes()).hex()
