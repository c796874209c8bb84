"""Count WordPiece tokens in linear time using the automaton from Song et al. (2021).

Naive greedy longest-match tokenization backtracks after each piece. Here the vocabulary is stored as a trie in which
each node has a precomputed failure transition: the number of pieces completed and the node to resume from when the next
character does not match. Each character is read once, and the pieces are never materialized.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from jobloom.llm.batches import readable, chunk_by_bytes, sum_per_list
from jobloom.names import ColumnOrName

# Trie roots for word-initial and continuation pieces, and the sentinel for a node with no failure link.
_START, _CONTINUE, _STUCK = 0, 1, -1
_SLICE_BYTES = 16 << 20


class Vocabulary(NamedTuple):
    """A subword vocabulary, split into word-initial pieces (``first``) and continuation pieces (``later``)."""

    first: frozenset[str]
    later: frozenset[str]

    @classmethod
    def from_word_pieces(cls, pieces: Iterable[str], prefix: str = "##") -> Vocabulary:
        """Build a vocabulary from the lines of a ``vocab.txt``, where continuation pieces start with ``prefix``."""
        pieces = set(pieces)
        continuations = {
            piece for piece in pieces if piece.startswith(prefix) and piece != prefix
        }
        return cls(
            frozenset(pieces - continuations),
            frozenset(piece.removeprefix(prefix) for piece in continuations),
        )

    @classmethod
    def from_sentencepiece(cls, model_path: str) -> Vocabulary:
        """Build a vocabulary from a SentencePiece model's text pieces. Single characters may also start a word."""
        model = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        pieces = {
            model.id_to_piece(i)
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        }
        continuations = frozenset(
            piece for piece in pieces if not piece.startswith("▁")
        )
        characters = {piece for piece in continuations if len(piece) == 1}
        return cls(
            frozenset(piece[1:] for piece in pieces - continuations) | characters,
            continuations,
        )


class WordPieceCounter:
    """A vocabulary trie that stores each node's failure link and the number of pieces emitted when following it."""

    def __init__(self, vocabulary: Vocabulary):
        self._edges: list[dict[str, int]] = [{}, {}]
        roots = {_START: vocabulary.first, _CONTINUE: vocabulary.later}
        terminal_nodes = {
            self._insert(root, piece)
            for root, pieces in roots.items()
            for piece in sorted(pieces)
        }
        self._links = [_STUCK] * len(self._edges)
        self._pops = [0] * len(self._edges)
        queue = deque(roots)
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                failure = (
                    (_CONTINUE, 1)
                    if node in terminal_nodes
                    else self._failure(parent, character)
                )
                self._links[node], self._pops[node] = failure
                queue.append(node)

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenize it."""
        edges = self._edges
        links = self._links
        pops = self._pops
        node, num_pieces = _START, 0
        for character in word:
            while character not in edges[node]:
                num_pieces = num_pieces + pops[node]
                node = links[node]
                if node == _STUCK:
                    return 0
            node = edges[node][character]
        while node not in (_CONTINUE, _STUCK):
            num_pieces = num_pieces + pops[node]
            node = links[node]
        return 0 if node == _STUCK else num_pieces

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _failure(self, parent: int, character: str) -> tuple[int, int]:
        node = self._links[parent]
        num_pieces = self._pops[parent]
        while node != _STUCK and character not in self._edges[node]:
            node, num_pieces = self._links[node], num_pieces + self._pops[node]
        return (
            (_STUCK, 0)
            if node == _STUCK
            else (self._edges[node][character], num_pieces)
        )


def token_counts(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Return a struct of ``words``, ``tokens`` and ``unknown_words`` counts. All are 0 for null or blank text.

    Words are split on whitespace, are case-sensitive, and have no length limit. A word that cannot be tokenized with
    the vocabulary counts as one token. The automaton runs once per distinct word in a batch.
    """
    counter = WordPieceCounter(vocabulary)

    def count_slice(texts: pa.Array) -> np.ndarray:
        words = pc.utf8_split_whitespace(texts)
        encoded = words.flatten().dictionary_encode()
        num_pieces = np.fromiter(
            map(counter.count, encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.int32,
        )
        # Leading or trailing whitespace produces an empty string, which must not count as a word.
        is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
        is_unknown = is_word & (num_pieces == 0)
        indices = encoded.indices.to_numpy()
        return np.stack(
            [
                sum_per_list(words, stat[indices])
                for stat in (is_word, num_pieces + is_unknown, is_unknown)
            ]
        )

    def count_batch(texts: pa.Array) -> pa.Array:
        counts = np.hstack(
            [
                count_slice(text_slice)
                for text_slice in chunk_by_bytes(texts, _SLICE_BYTES)
            ]
        )
        return pa.StructArray.from_arrays(
            list(counts), ["words", "tokens", "unknown_words"]
        )

    return F.arrow_udf(count_batch, "words long, tokens long, unknown_words long")(
        readable(text)
    )
