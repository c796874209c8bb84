"""Toxicity filtering with a CNN classifier trained on labelled documents and per-language thresholds.

The network is trained on a bounded sample. Thresholds are calibrated on out-of-fold scores for all labelled documents,
which Spark aggregates into a histogram per language. Once fitted, scoring and filtering require no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobloom.llm.batches import map_texts, readable
from jobloom.llm.frames import collect_sample, join_lookup_table
from jobloom.llm.text_cnn import TextCnn, embedding_indices
from jobloom.llm.words import mix64, ngram_hashes
from jobloom.names import ColumnOrName, unique_column_name
from jobloom.storage import materialize

DEFAULT_THRESHOLD = 0.5
MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_BYTES = 24 << 20

# Thresholds are multiples of 1 / _STEPS. A language is calibrated only if it has enough documents of each label.
_STEPS = 20
_MIN_ROWS_PER_LABEL = 10
# Number of cross-validation folds. During calibration, each fold is scored by a network trained on the others.
_FOLDS = 3


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A trained network (``None`` if a class was missing) and a materialized table of ``lang`` and ``threshold``."""

    network: TextCnn | None
    thresholds: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_rows: int = MAX_TRAINING_ROWS,
        max_bytes: int = MAX_TRAINING_BYTES,
        false_alarm_cost: float = 4.0,
    ) -> ToxicityModel:
        """Fit the model on documents that have a ``toxic`` label (0 or 1) in ``labels``, joined on ``doc_id``.

        The training sample is capped at ``max_rows`` documents (half per label) and ``max_bytes`` of text in total.
        Null labels and IDs are ignored, and conflicting labels resolve to toxic. If either class is missing, every
        score is 0. See ``calibrate`` for ``false_alarm_cost``.
        """
        doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
        doc_labels = materialize(
            doc_labels.agg(F.max(F.col("toxic").cast("int")).alias("toxic")), "labels"
        )
        train_labels = materialize(
            _sample_by_label(doc_labels, 0, max_rows // 2).union(
                _sample_by_label(doc_labels, 1, max_rows // 2)
            ),
            "fitted",
        )
        docs = docs.select("doc_id", "lang", "text")
        examples = join_lookup_table(docs, train_labels, ["doc_id"]).select(
            readable("text").alias("text"), "toxic"
        )
        network, holdout_networks = _train(
            docs.sparkSession, collect_sample(examples, max_rows, max_bytes)
        )
        score = _out_of_fold_score(network, holdout_networks, "text")
        scored = join_lookup_table(docs, doc_labels, ["doc_id"]).select(
            "lang", "toxic", score.alias("score")
        )
        return cls(
            network, materialize(calibrate(scored, false_alarm_cost), "thresholds")
        )

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is toxic. The score depends only on the text."""
        return _score(self.network, text)

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang``, ``score``, ``threshold`` and ``rejected`` (score >= threshold) for each row.

        Null languages and those with fewer than ten documents of either label use ``DEFAULT_THRESHOLD``.
        """
        docs_with_threshold = self._with_threshold(
            docs.select("doc_id", "lang", "text"), "threshold"
        )
        scored = docs_with_threshold.select(
            "doc_id", "lang", self.score("text").alias("score"), "threshold"
        )
        return scored.withColumn("rejected", F.col("score") >= F.col("threshold"))

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that ``judge`` would reject."""
        threshold_col = unique_column_name("threshold", docs)
        return (
            self._with_threshold(docs, threshold_col)
            .where(self.score("text") < F.col(threshold_col))
            .drop(threshold_col)
        )

    def _with_threshold(self, docs: DataFrame, name: str) -> DataFrame:
        lang_col = unique_column_name("lang", docs)
        joined = join_lookup_table(
            docs.withColumn(lang_col, F.col("lang")),
            self.thresholds.toDF(lang_col, name),
            [lang_col],
            "left",
        )
        return joined.withColumn(name, F.coalesce(name, F.lit(DEFAULT_THRESHOLD))).drop(
            lang_col
        )


def calibrate(scored: DataFrame, false_alarm_cost: float) -> DataFrame:
    """Compute a ``threshold`` per ``lang`` from rows with ``lang``, ``score`` and a ``toxic`` label.

    Each threshold minimises the language's false negative rate plus ``false_alarm_cost`` times its false positive
    rate. Ties go to the threshold closest to ``DEFAULT_THRESHOLD``, then to the lower one.
    """
    histogram = scored.groupBy(
        "lang", "toxic", F.floor(F.col("score") * _STEPS).alias("bin")
    ).count()
    candidates = histogram.dropna(subset="lang").withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(_STEPS - 1)))
    )
    is_misclassified = (F.col("bin") >= F.col("step")) != (F.col("toxic") == 1)
    error_rates = candidates.groupBy("lang", "step", "toxic").agg(
        (F.sum(is_misclassified.cast("int") * F.col("count")) / F.sum("count")).alias(
            "share"
        ),
        F.sum("count").alias("rows"),
    )
    costs = error_rates.where(F.col("rows") >= _MIN_ROWS_PER_LABEL).groupBy(
        "lang", "step"
    )
    cost = F.sum(
        F.col("share") * F.when(F.col("toxic") == 1, 1.0).otherwise(false_alarm_cost)
    )
    costs = costs.agg(cost.alias("cost"), F.count("*").alias("labels")).where(
        "labels = 2"
    )
    cost_window = Window.partitionBy("lang").orderBy(
        "cost", F.abs(F.col("step") - DEFAULT_THRESHOLD * _STEPS), "step"
    )
    best = costs.withColumn("place", F.row_number().over(cost_window)).where(
        "place = 1"
    )
    return best.select("lang", (F.col("step") / _STEPS).alias("threshold"))


def _score(network: TextCnn | None, text: ColumnOrName) -> Column:
    if network is None:
        return F.lit(0.0)
    return map_texts(
        lambda value: network.probability(embedding_indices(value)), "double", text
    )


def _out_of_fold_score(
    network: TextCnn | None, holdout_networks: dict[bytes, TextCnn], text: ColumnOrName
) -> Column:
    def predict_probability(value: str) -> float:
        indices = embedding_indices(value)
        return holdout_networks.get(_minhash_signature(indices), network).probability(
            indices
        )

    return (
        F.lit(0.0)
        if network is None
        else map_texts(predict_probability, "double", text)
    )


def _sample_by_label(labels: DataFrame, label: int, rows: int) -> DataFrame:
    return (
        labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id")).limit(rows)
    )


def _minhash_signature(rows: np.ndarray) -> bytes:
    """Return a text's two smallest word-bigram hashes, a signature that its near-duplicates are likely to share."""
    return (
        np.unique(mix64(ngram_hashes(rows[0].astype(np.uint64), 2)[-1]))[:2].tobytes()
        or rows.tobytes()
    )


def _train(
    spark: SparkSession, sample: pa.Table
) -> tuple[TextCnn | None, dict[bytes, TextCnn]]:
    """Return the final network and a mapping from each ``_minhash_signature`` in the sample to its out-of-fold network.

    Each network trains in one task. Near-duplicates are removed so that their benign words are not learned as toxic.
    A fold containing all examples of a label cannot be held out, so it is scored like any other text.
    """
    example_indices = {}
    for index, (text, label) in enumerate(
        zip(sample["text"], sample["toxic"].to_pylist())
    ):
        example_indices.setdefault(
            (label, _minhash_signature(embedding_indices(text.as_py()))), index
        )
    labels = np.array([label for label, _ in example_indices])
    if len(set(labels)) < 2:
        return None, {}
    texts = sample["text"].take(list(example_indices.values()))
    fold_by_signature = {
        signature: index % _FOLDS
        for index, (_, signature) in enumerate(sorted(example_indices))
    }
    folds = np.array([fold_by_signature[signature] for _, signature in example_indices])

    def train_excluding_fold(fold: int) -> dict[str, np.ndarray]:
        train_mask = (folds != fold) | (len(set(labels[folds != fold])) < 2)
        features = [
            embedding_indices(text.as_py()) for text in compress(texts, train_mask)
        ]
        return vars(TextCnn.fit(features, labels[train_mask]))

    # The last index matches no fold, so that network is trained on all examples.
    trained_weights = (
        spark.sparkContext.parallelize(range(_FOLDS + 1), _FOLDS + 1)
        .map(train_excluding_fold)
        .collect()
    )
    *holdout_networks, network = [TextCnn(**weights) for weights in trained_weights]
    return network, {
        signature: holdout_networks[fold]
        for signature, fold in fold_by_signature.items()
    }
