import random
from dataclasses import astuple
from unittest.mock import Mock

import numpy as np
import pytest

from jobloom.llm import text_cnn, toxicity
from jobloom.llm.text_cnn import TextCnn, embedding_indices
from jobloom.llm.toxicity import ToxicityModel, calibrate
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    words,
)
from tests.support import assert_same_rows, create_df, get_executed_plan

# Made-up insults used only for testing.
INSULTS = ["grobnak", "zwurf", "quiblet", "fnarg"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_text_with_phrases(seed: int, phrases: list[str]) -> str:
    tokens, rng = words(seed, 40), random.Random(seed)
    for phrase in phrases:
        tokens.insert(rng.randrange(len(tokens)), phrase)
    return " ".join(tokens)


def generate_document_text(doc_id: int) -> str:
    return generate_text_with_phrases(
        doc_id, random.Random(doc_id).choices(INSULTS, k=3) if doc_id % 5 == 0 else []
    )


def fit(spark, num_partitions: int) -> ToxicityModel:
    docs_df = create_documents_df(
        spark,
        [
            *[(doc_id, generate_document_text(doc_id), "en") for doc_id in range(300)],
            *EDGE_CASE_ROWS,
        ],
    )
    labels = [
        *[(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)],
        (5, 0),
        (6, None),
        (None, 1),
        (-1, 0),
    ]
    return ToxicityModel.fit(
        docs_df.repartition(num_partitions), create_df(spark, labels, LABELS_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    return fit(spark, 2)


def test_classifies_unseen_documents_correctly(spark, model):
    predictions_df = model.judge(
        create_documents_df(
            spark,
            [
                (doc_id, generate_document_text(doc_id), "en")
                for doc_id in range(1000, 1200)
            ],
        )
    )
    assert (
        sum(row.rejected == (row.doc_id % 5 == 0) for row in predictions_df.collect())
        >= 198
    )


def test_retains_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    docs_df = create_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (None, f"{LONG_TEXT} {generate_document_text(0)}", "unknown"),
        ],
    )
    filtered_df = model.drop_rejected(docs_df)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and "hashpartitioning" not in get_executed_plan(filtered_df)
    )
    assert_same_rows(filtered_df.select("doc_id", "text"), EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.threshold == 0.5
        for row in model.judge(docs_df).collect()
    )


def test_network_weights_are_independent_of_partitioning(spark, model):
    assert all(
        map(np.array_equal, astuple(fit(spark, 5).network), astuple(model.network))
    )


def test_chunked_scoring_matches_full_text_scoring(model, monkeypatch):
    encoded_texts = [
        embedding_indices(generate_text_with_phrases(seed, INSULTS[:1]))
        for seed in range(30)
    ]
    full_text_scores = [model.network.probability(indices) for indices in encoded_texts]
    monkeypatch.setattr(text_cnn, "_WORDS_AT_ONCE", 5)
    assert [
        model.network.probability(indices) for indices in encoded_texts
    ] == pytest.approx(full_text_scores, rel=1e-4)


def test_gradients_agree_with_finite_differences(model):
    network = TextCnn(
        *[weights.astype(np.float64) / 2 for weights in astuple(model.network)]
    )
    indices = embedding_indices(
        " ".join(dict.fromkeys(generate_document_text(0).split()))
    )
    layer_grads, grad_indices, row_grads = network.gradients(indices, 1)
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, grad_indices, row_grads)
    for weights, gradient in zip(
        vars(network).values(), [embedding_grads, *layer_grads]
    ):
        max_index = np.abs(gradient).argmax()
        base_loss = -np.log(network.probability(indices))
        weights.flat[max_index] += 1e-6
        assert (
            -np.log(network.probability(indices)) - base_loss
        ) / 1e-6 == pytest.approx(gradient.flat[max_index], rel=1e-3)


def test_wide_filters_learn_toxic_phrase_of_benign_words():
    def make_example(seed: int) -> np.ndarray:
        return embedding_indices(
            generate_text_with_phrases(
                seed, ["go away"] * 2 if seed % 2 else ["away go"] * 2
            )
        )

    network = TextCnn.fit(
        [make_example(seed) for seed in range(600)], np.arange(600) % 2
    )
    assert (
        sum(
            round(network.probability(make_example(seed))) == seed % 2
            for seed in range(1000, 1100)
        )
        >= 95
    )


def test_calibrates_and_applies_per_language_thresholds(spark, model):
    scores_by_lang = {
        "loud": (0.72, 0.9),
        "shy": (0.05, 0.31),
        "plain": (0.0, 1.0),
        None: (0.8, 0.9),
    }
    rows = [
        (lang, toxic, scores[toxic])
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1)
    ] * 10
    scored_df = create_df(
        spark,
        [*rows, ("rare", 0, 0.8), ("rare", 1, 0.9)],
        "lang string, toxic int, score double",
    )
    assert_same_rows(
        calibrate(scored_df, 4), [("loud", 0.75), ("shy", 0.3), ("plain", 0.5)]
    )

    strict_model = ToxicityModel(
        model.network,
        create_df(spark, [("strict", 0.0)], "lang string, threshold double"),
    )
    filtered_df = strict_model.drop_rejected(
        create_documents_df(
            spark, [(1, generate_text(1), "strict"), (2, generate_text(1), "en")]
        )
    )
    assert [row.doc_id for row in filtered_df.collect()] == [2]


def test_calibration_uses_all_labels_and_scores_training_texts_out_of_fold(
    spark, monkeypatch
):
    monkeypatch.setattr(toxicity, "calibrate", calibrate_spy := Mock(wraps=calibrate))
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, generate_document_text(doc_id), "fr" if doc_id < 50 else "en")
            for doc_id in range(300)
        ],
    )
    labels_df = create_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)], LABELS_SCHEMA
    )
    fitted_model = ToxicityModel.fit(docs_df, labels_df, max_bytes=50_000)
    calibration_rows = calibrate_spy.call_args.args[0].collect()
    assert (
        len(calibration_rows),
        {row.lang for row in fitted_model.thresholds.collect()},
    ) == (300, {"en", "fr"})
    final_scores = {row.score for row in fitted_model.judge(docs_df).collect()}
    assert 0 < sum(row.score in final_scores for row in calibration_rows) < 150


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1))]], ids=["no documents", "no toxic label"]
)
def test_rejects_nothing_without_examples_of_both_classes(spark, rows):
    docs_df = create_documents_df(spark, rows)
    predictions_df = ToxicityModel.fit(
        docs_df, create_df(spark, [(1, 0)], LABELS_SCHEMA)
    ).judge(docs_df)
    assert_same_rows(predictions_df, [(1, None, 0.0, 0.5, False)] * len(rows))
