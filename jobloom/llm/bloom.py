"""A Bloom filter built with Spark and queried with NumPy. Its size is capped, so it can always be shipped to tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_PROBES = 4
_BITS_PER_MEMBER = 256
# Capped at 32 MB. Above a million members the false positive rate rises, but there are never false negatives.
_MAX_BITS = 1 << 28


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A probabilistic set of uniformly distributed 64-bit hashes."""

    words: np.ndarray

    @classmethod
    def of(cls, members_df: DataFrame, column: str) -> BloomFilter:
        """Build a filter from a long column of a materialized DataFrame."""
        num_bits = min(
            1 << (max(members_df.count(), 1) * _BITS_PER_MEMBER).bit_length(), _MAX_BITS
        )
        start = F.col(column).bitwiseAND(num_bits - 1)
        stride = F.shiftrightunsigned(column, 32).bitwiseOR(1)
        probes = F.array(
            *[
                (start + probe * stride).bitwiseAND(num_bits - 1)
                for probe in range(_NUM_PROBES)
            ]
        )
        bits_by_word = members_df.select(F.explode(probes).alias("bit")).groupBy(
            F.shiftright("bit", 6).alias("word")
        )
        word_masks = bits_by_word.agg(
            F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits")
        ).toArrow()
        words = np.zeros(num_bits // 64, np.uint64)
        words[word_masks["word"].to_numpy()] = (
            word_masks["bits"].to_numpy().view(np.uint64)
        )
        return cls(words)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        (indices,) = self._is_set(hashes).nonzero()
        for probe in range(1, _NUM_PROBES):
            if len(indices):
                indices = indices[
                    self._is_set(
                        hashes[indices]
                        + np.uint64(probe) * ((hashes[indices] >> 32) | 1)
                    )
                ]
        return indices

    def _is_set(self, probes: np.ndarray) -> np.ndarray:
        words = self.words[((probes >> 6) & (len(self.words) - 1)).view(np.int64)]
        return ((words >> (probes & 63)) & 1) != 0
