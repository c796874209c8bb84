"""A weakly supervised text quality classifier that needs no labelled data.

Overlapping heuristic labelling functions vote on every document. Spark counts the vote patterns, from which a label
model estimates the accuracy of each function. Its posteriors are used as soft labels to train a logistic regression on
hashed features, which also scores the documents on which every labelling function abstains.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.batches import map_texts, readable
from jobloom.llm.frames import collect_sample
from jobloom.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, sigmoid
from jobloom.llm.words import code_points, mix64, ngram_hashes, split_words
from jobloom.names import ColumnOrName

KEEP_THRESHOLD = 0.5
MAX_TRAINING_ROWS = 6_000
MAX_TRAINING_BYTES = 16 << 20

_SMALL, _CAPITAL, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = _KINDS = range(6)
# Punctuation found in ordinary prose. Any other punctuation is classified as a symbol.
_PROSE_PUNCTUATION = ".,;:!?'\"()-¡¿«»–—‘’“”„…、。，！？"
_FEATURE_BUCKETS = 1 << 18
_EPOCHS = 5
_MIN_STEPS = 10_000
_LEARNING_RATE = 1.0


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _SMALL
    if character.isspace():
        return _SPACE
    return (
        _DIGIT
        if category[0] == "N"
        else _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL
    )


_CHAR_CLASS_TABLE = np.array(
    [_classify_char(chr(code_point)) for code_point in range(1 << 16)], np.uint8
)


class TextMetrics(NamedTuple):
    """Labeller inputs. The first three are ratios per non-whitespace character, and the next four per word."""

    letters: float
    capitals: float
    symbols: float
    stray_marks: float
    short_words: float
    stutters: float
    repeated_phrases: float
    variety: float
    words: int


Labeller = Callable[[TextMetrics], int]


def _vote(bad: bool, good: bool = False) -> int:
    return BAD if bad else GOOD if good else ABSTAIN


# Each type of low-quality text still passes most checks, so a GOOD vote requires more than one metric to pass.
LABELLERS: Mapping[str, Labeller] = {
    "symbols": lambda m: _vote(m.symbols > 0.08),
    "letters": lambda m: _vote(m.letters < 0.75, m.letters > 0.92 and m.variety > 0.85),
    "capitals": lambda m: _vote(m.capitals > 0.4),
    "stray_marks": lambda m: _vote(
        m.stray_marks > 0.4, m.stray_marks < 0.15 and m.stutters < 0.15
    ),
    "short_words": lambda m: _vote(m.short_words < 0.05 and m.words >= 30),
    "stutters": lambda m: _vote(m.stutters > 0.3),
    "repeats": lambda m: _vote(
        m.repeated_phrases > 0.6, m.repeated_phrases < 0.3 and m.letters > 0.9
    ),
    "variety": lambda m: _vote(
        m.variety < 0.7, m.variety > 0.85 and m.capitals + m.symbols < 0.08
    ),
}


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A fitted quality classifier: each labeller's estimated accuracy and the logistic regression weights."""

    accuracies: dict[str, float]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Mapping[str, Labeller] = LABELLERS,
        *,
        max_rows: int = MAX_TRAINING_ROWS,
        max_bytes: int = MAX_TRAINING_BYTES,
    ) -> QualityModel:
        """Fit the label model on all documents, and the scorer on a sample capped at ``max_rows`` and ``max_bytes``.

        Only the distinct vote patterns are collected for the label model, at most ``3 ** len(labellers)`` rows.
        """

        def apply_labellers(text: str) -> list[int]:
            metrics = compute_text_metrics(text)
            return [labeller(metrics) for labeller in labellers.values()]

        def to_vote_matrix(rows: list[list[int]]) -> np.ndarray:
            return np.array(rows, np.intp).reshape(-1, len(labellers))

        votes_df = docs.select(
            map_texts(apply_labellers, "array<byte>", "text").alias("votes")
        )
        counts = dict(
            sorted(
                (tuple(pattern), count)
                for pattern, count in votes_df.groupBy("votes").count().collect()
            )
        )
        label_model = LabelModel.fit(
            to_vote_matrix(list(counts)), np.array(list(counts.values()))
        )
        sample = docs.where(
            F.pmod(F.xxhash64("text"), max(sum(counts.values()), 1)) < max_rows
        )
        texts = collect_sample(
            sample.select(readable("text").alias("text")), max_rows, max_bytes
        )["text"].to_pylist()
        labels = label_model.posterior(
            to_vote_matrix([apply_labellers(text) for text in texts])
        )
        return cls(
            dict(zip(labellers, label_model.accuracies.tolist())),
            _fit_logistic_regression(texts, labels),
        )

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is high quality. Null, empty or blank text scores 0."""
        weights = self.weights

        def predict_probability(value: str) -> float:
            buckets, values = _extract_features(value)
            return float(sigmoid(weights[buckets] @ values)) if value.strip() else 0.0

        return map_texts(predict_probability, "double", text)

    def judge(self, docs: DataFrame, threshold: float = KEEP_THRESHOLD) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` and ``keep`` flag, which is true when ``score >= threshold``."""
        return docs.select("doc_id", self.score("text").alias("score")).withColumn(
            "keep", F.col("score") >= threshold
        )


def compute_text_metrics(text: str) -> TextMetrics:
    """Compute the quality metrics for a text.

    ``stray_marks`` measures punctuation and symbols that do not follow a letter or digit. ``variety`` is Herdan's C, a
    lexical diversity measure that is largely independent of text length.
    """
    char_classes = _char_classes(text)
    words = split_words(text)
    class_counts = np.bincount(char_classes, minlength=len(_KINDS)).tolist()
    num_visible = max(len(char_classes) - class_counts[_SPACE], 1)
    num_words = max(len(words.hashes), 1)
    trigrams = ngram_hashes(words.hashes, 3)[-1]
    return TextMetrics(
        letters=(class_counts[_SMALL] + class_counts[_CAPITAL]) / num_visible,
        capitals=class_counts[_CAPITAL] / num_visible,
        symbols=class_counts[_SYMBOL] / num_visible,
        stray_marks=np.count_nonzero(
            (char_classes[1:] > _SPACE) & (char_classes[:-1] >= _SPACE)
        )
        / num_words,
        short_words=np.count_nonzero(words.ends - words.starts <= 3) / num_words,
        stutters=np.count_nonzero(words.hashes[1:] == words.hashes[:-1]) / num_words,
        repeated_phrases=(len(trigrams) - len(_value_counts(trigrams)[0])) / num_words,
        variety=np.log1p(len(_value_counts(words.hashes)[0])) / np.log1p(num_words),
        words=len(words.hashes),
    )


def _char_classes(text: str) -> np.ndarray:
    return _CHAR_CLASS_TABLE.take(code_points(text), mode="clip")


def _value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(values, return_counts=True)


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets and values for four feature groups: words, character-class trigrams, word frequency and bias.

    Each value is the square root of a proportion within its group, so every group has unit L2 norm at any text length.
    """
    char_classes = _char_classes(text)
    word_hashes, word_counts = _value_counts(split_words(text).hashes)
    trigram_counts = np.bincount(
        (char_classes[:-2] * len(_KINDS) + char_classes[1:-1]) * len(_KINDS)
        + char_classes[2:]
    )
    frequency_histogram = np.bincount(np.log2(word_counts).astype(np.intp), word_counts)
    hashes = [word_hashes]
    proportions = [word_counts / max(word_counts.sum(), 1)]
    for group_id, counts in enumerate(
        (trigram_counts, frequency_histogram, np.ones(1)), 1
    ):
        (nonzero_indices,) = counts.nonzero()
        hashes.append((nonzero_indices + (group_id << 32)).view(np.uint64))
        proportions.append(counts[nonzero_indices] / max(counts.sum(), 1))
    buckets = mix64(np.concatenate(hashes)) & (_FEATURE_BUCKETS - 1)
    return buckets.astype(np.int32), np.sqrt(
        np.concatenate(proportions), dtype=np.float32
    )


def _fit_logistic_regression(texts: list[str], labels: np.ndarray) -> np.ndarray:
    """Fit weights to soft labels using SGD on the log loss, with a learning rate that decays linearly to 0."""
    examples = [_extract_features(text) for text in texts]
    weights = np.zeros(_FEATURE_BUCKETS)
    num_steps = max(_EPOCHS * len(examples), _MIN_STEPS) if examples else 0
    for step in range(num_steps):
        buckets, values = examples[step % len(examples)]
        error = sigmoid(weights[buckets] @ values) - labels[step % len(examples)]
        np.subtract.at(
            weights, buckets, _LEARNING_RATE * (1 - step / num_steps) * error * values
        )
    return weights
