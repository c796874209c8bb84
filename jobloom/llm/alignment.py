"""Smith-Waterman local alignment of two word sequences."""

from typing import NamedTuple

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1
# Upper bound on the ratio of aligned passage length to item length for an alignment with a positive score.
MAX_SPAN_RATIO = 1 - MATCH_SCORE // GAP_SCORE


class Alignment(NamedTuple):
    """The best alignment score and its word span ``[start, end)`` in the passage."""

    score: int
    start: int
    end: int


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, or all zeros if no words match. Keeps only one scoring matrix row in memory."""
    score, item_end, end = _find_best_cell(item, passage)
    # No earlier cell has this score, so aligning the reversed prefixes recovers the same alignment in reverse.
    _, _, length = _find_best_cell(item[:item_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _find_best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    gap_scores = GAP_SCORE * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_index, word in enumerate(item, 1):
        row[1:] = np.maximum(
            np.maximum(
                row[:-1] + np.where(passage == word, MATCH_SCORE, MISMATCH_SCORE),
                row[1:] + GAP_SCORE,
            ),
            0,
        )
        # With a linear gap penalty, horizontal moves reduce to a cumulative maximum.
        row = np.maximum.accumulate(row - gap_scores) + gap_scores
        column_index = int(row.argmax())
        if row[column_index] > best[0]:
            best = (int(row[column_index]), row_index, column_index)
    return best
