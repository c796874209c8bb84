import numpy as np
import pytest

from jobloom.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from jobloom.llm.quality import LABELLERS, QualityModel, compute_text_metrics
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    words,
)

# Generate deliberately low-quality text for testing.
LOW_QUALITY_GENERATORS = [
    lambda seed: " ".join(f"{word}###" for word in words(seed, 60)),
    lambda seed: " | ".join(words(seed, 60)),
    lambda seed: " ".join(f"{word.upper()}!!" for word in words(seed, 10) * 6),
    lambda seed: " ".join(word for word in words(seed, 6) for _ in range(12)),
]


def make_corpus(doc_ids: range) -> list[tuple]:
    return [
        (
            doc_id,
            (
                LOW_QUALITY_GENERATORS[doc_id % 4](doc_id)
                if doc_id % 5 == 0
                else generate_text(doc_id)
            ),
        )
        for doc_id in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    labellers = {
        **LABELLERS,
        "coin": lambda metrics: GOOD if round(metrics.letters * 10_000) % 2 else BAD,
    }
    return QualityModel.fit(
        create_documents_df(spark, [*make_corpus(range(500)), *EDGE_CASE_ROWS]),
        labellers,
    )


def test_label_model_recovers_accuracies_without_labels_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.6, 0.6, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, GOOD, BAD)
    votes = np.where(
        rng.random((len(true_labels), 5)) < accuracies, true_labels, -true_labels
    )
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert [*label_model.accuracies, label_model.good_share] == pytest.approx(
        [*accuracies, 0.7], abs=0.02
    )
    is_good = true_labels.ravel() == GOOD
    assert (
        np.mean((label_model.posterior(votes) > 0.5) == is_good)
        > np.mean((votes.sum(axis=1) >= 0) == is_good) + 0.03
    )


def test_text_metrics_match_hand_computed_values():
    assert compute_text_metrics("Go go go go | there!!")._asdict() == pytest.approx(
        {
            "letters": 13 / 16,
            "capitals": 1 / 16,
            "symbols": 1 / 16,
            "stray_marks": 2 / 5,
            "short_words": 4 / 5,
            "stutters": 3 / 5,
            "repeated_phrases": 1 / 5,
            "variety": np.log(3) / np.log(6),
            "words": 5,
        }
    )


def test_random_labeller_has_low_estimated_accuracy(model):
    assert model.accuracies["coin"] < 0.6 < 0.9 < model.accuracies["symbols"]


def test_classifies_unseen_documents_correctly(spark, model):
    predictions = model.judge(
        create_documents_df(spark, make_corpus(range(1000, 1200)))
    ).collect()
    assert sum(row.keep == (row.doc_id % 5 != 0) for row in predictions) >= 198


def test_scores_edge_case_rows(spark, model):
    predictions = model.judge(
        create_documents_df(
            spark,
            [
                *EDGE_CASE_ROWS,
                (1, LONG_TEXT[:500] + LOW_QUALITY_GENERATORS[0](1) * 300),
            ],
        )
    ).collect()
    assert [row.score for row in predictions[:3]] == [0.0] * 3
    assert [row.keep for row in predictions[5:]] == [True] * 5 + [False]
    assert (
        all(0 <= row.score <= 1 for row in predictions)
        and predictions[6] == predictions[7]
    )


def test_handles_empty_input(spark):
    docs_df = create_documents_df(spark, [])
    assert QualityModel.fit(docs_df).judge(docs_df).collect() == []
