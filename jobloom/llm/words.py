"""Tokenize text into 64-bit word hashes without allocating a Python object per word.

A word is a case-insensitive run of letters, marks and digits. East Asian scripts are written without spaces, so each
of their characters is treated as a separate word.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_FIRST_EAST_ASIAN = 0x2E80
# Text is processed in blocks of this many characters to bound memory use. Only words longer than a block are split.
_BLOCK_SIZE = 1 << 13
_HASH_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(_BLOCK_SIZE, _HASH_BASE, np.uint64))
_INVERSE_POWERS = np.cumprod(
    np.full(_BLOCK_SIZE, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
)
# Maps each Basic Multilingual Plane code point to its lowercase form, or to 0 for non-word characters.
_CASE_FOLD_TABLE = np.array(
    [
        ord(chr(point).lower()[0]) * (unicodedata.category(chr(point))[0] in "LMN")
        for point in range(1 << 16)
    ],
    np.uint16,
)


class Words(NamedTuple):
    """Word start and end offsets in code points, word hashes, and one row of hashes per requested prefix length."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    prefixes: np.ndarray


def split_words(text: str, prefix_lengths: Sequence[int] = ()) -> Words:
    """Tokenize ``text`` into words, in order of appearance."""
    lengths = np.array([_BLOCK_SIZE, *prefix_lengths])[:, None]
    blocks = list(_blocks(text, lengths))
    starts, ends, hashes = (
        blocks[0]
        if len(blocks) == 1
        else [np.concatenate(part, axis=-1) for part in zip(*blocks)]
    )
    return Words(starts, ends, hashes[0], hashes[1:])


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text`` as an array."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def ngram_hashes(hashes: np.ndarray, max_n: int) -> list[np.ndarray]:
    """Return an array of all n-gram hashes for each n from 1 to ``max_n``."""
    ngrams = [hashes]
    for n in range(1, max_n):
        ngrams.append(ngrams[-1][:-1] * np.uint64(_HASH_BASE) + hashes[n:])
    return ngrams


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _blocks(
    text: str, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield word offsets and hashes per block, using prefix sums to vectorize the polynomial hash across words."""
    offset = 0
    while True:
        points = code_points(text[offset : offset + _BLOCK_SIZE])
        case_folded = np.where(
            points < len(_CASE_FOLD_TABLE),
            _CASE_FOLD_TABLE.take(points, mode="clip"),
            points,
        )
        starts, ends = _word_boundaries(case_folded)
        is_last = offset + _BLOCK_SIZE >= len(text)
        chars_consumed = _BLOCK_SIZE
        if not is_last and len(starts) and ends[-1] == _BLOCK_SIZE and starts[-1] > 0:
            chars_consumed = int(starts[-1])
            starts = starts[:-1]
            ends = ends[:-1]
        prefix_sums = np.zeros(len(case_folded) + 1, np.uint64)
        np.cumsum(case_folded * _POWERS[: len(case_folded)], out=prefix_sums[1:])
        hashes = (
            prefix_sums[np.minimum(ends, starts + lengths)] - prefix_sums[starts]
        ) * _INVERSE_POWERS[starts]
        yield starts + offset, ends + offset, mix64(hashes)
        if is_last:
            return
        offset += chars_consumed


def _word_boundaries(case_folded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_word_char = case_folded != 0
    is_joinable = is_word_char & (case_folded < _FIRST_EAST_ASIAN)
    is_boundary = np.ones(len(case_folded) + 1, bool)
    is_boundary[1:-1] = ~(is_joinable[1:] & is_joinable[:-1])
    return (is_word_char & is_boundary[:-1]).nonzero()[0], (
        is_word_char & is_boundary[1:]
    ).nonzero()[0] + 1
