"""Tests for the factorisation machine against an explicit pairwise sum, and for its held-out accuracy."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from spendlens.llm import quality
from spendlens.llm.quality_features import FEATURE_COUNT, SparseFeatures, featurise
from tests.llm.corpus import documents, edge_case_documents, generate_text
from tests.support import collect_as_dict, create_dataframe, rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def random_model() -> quality.FactorisationMachine:
    return quality.FactorisationMachine(
        0.3, np.random.default_rng(0).normal(0, 0.2, (FEATURE_COUNT, 4)), ()
    )


def extract_features(texts) -> SparseFeatures:
    return featurise(pa.array(texts, pa.string()), np.ones((len(texts), 1), np.int64))


def labelled_texts(count):
    """Yield synthetic (doc_id, text, label) rows, corrupting every fourth text in one of three ways."""
    rng = random.Random(8)
    corruptions = (
        lambda word: word.upper() + "!!",
        lambda word: f"{word} |",
        lambda word: f"{word} " * 9,
    )
    for doc_id in range(count):
        text = generate_text(rng, rng.randrange(20, 200))
        corrupted = " ".join(map(rng.choice(corruptions), text.split()))
        yield (doc_id, text, 1) if doc_id % 4 else (doc_id, corrupted, 0)


def test_forward_pass_matches_explicit_pairwise_sum():
    model = random_model()
    features = extract_features(["Some words, some WORDS and more.", None])
    for row, score in enumerate(model.forward(features)[0]):
        indices, values, _ = features.take(np.array([row]))
        terms = model.parameters[indices] * values[:, None]
        log_odds = (
            model.bias
            + terms[:, 0].sum()
            + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )
        assert score == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_gradient_matches_finite_differences():
    model = random_model()
    features = extract_features(["a b a", "B!! C!!"])
    labels = np.array([1, 0])

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.forward(features)[0])).sum()

    active_indices, gradient = model.gradient(features, labels)
    initial_loss = compute_loss()
    perturbation = np.random.default_rng(1).normal(0, 1e-7, gradient.shape)
    model.parameters[active_indices] += perturbation
    assert compute_loss() - initial_loss == pytest.approx(
        (gradient * perturbation).sum(), rel=1e-4
    )


def test_features_are_independent_of_other_rows_in_batch():
    texts = ["same same", "", "same. Again\nand again", None, "é"]
    for row, text in enumerate(texts):
        assert all(
            map(
                np.array_equal,
                extract_features(texts).take(np.array([row])),
                extract_features([text]),
            )
        )


def test_classifies_held_out_documents_and_scores_edge_cases(spark):
    examples = list(labelled_texts(600))
    values = [*((doc_id, text) for doc_id, text, _ in examples), *edge_case_documents()]
    labels = [
        *((doc_id, label) for doc_id, _, label in examples[:400]),
        (1, 1),
        (2, None),
        (None, 0),
        (3, 7),
        (7777, 0),
    ]
    docs = documents(spark, values)
    labels_df = create_dataframe(spark, LABEL_SCHEMA, labels)
    model = quality.train_quality_model(docs, labels_df, max_examples=300)
    scores = rows(quality.score_quality(docs, model), "doc_id", "score")
    assert len(scores) == len(values)
    assert all(0 <= score <= 1 for _, score in scores)
    filtered_df = quality.drop_low_quality(
        docs.filter("doc_id BETWEEN 400 AND 599"), model, 0.7
    )
    assert rows(filtered_df) == rows(
        docs.filter("doc_id BETWEEN 400 AND 599 AND doc_id % 4 != 0")
    )
    retrained = quality.train_quality_model(
        documents(spark, values[::-1] + values[:9]), labels_df, max_examples=300
    )
    assert np.array_equal(retrained.parameters, model.parameters)


def test_learns_word_metadata_interaction(spark):
    """Neither the word nor the shelf column is predictive alone, so a linear model cannot fit these labels."""
    values = [
        (n, ("red", "tan")[n % 2], ("top", None)[n // 2 % 2]) for n in range(5000)
    ]
    docs = documents(spark, values, "doc_id bigint, text string, shelf string")
    labels_df = create_dataframe(
        spark, LABEL_SCHEMA, [(n, int(n % 4 in (0, 3))) for n in range(4, 5000)]
    )
    model = quality.train_quality_model(docs, labels_df, metadata=["shelf"])
    scores = collect_as_dict(
        quality.score_quality(docs.filter("doc_id < 4"), model), "doc_id", "score"
    )
    assert scores == pytest.approx({0: 1, 1: 0, 2: 0, 3: 1}, abs=0.1)


def test_defaults_to_high_quality_without_training_examples(spark):
    model = quality.train_quality_model(
        documents(spark, []), create_dataframe(spark, LABEL_SCHEMA, [(1, 0)])
    )
    assert quality.score_quality(documents(spark, []), model).collect() == []
    assert (
        quality.drop_low_quality(
            documents(spark, [(1, None), (2, "A!! B!!")]), model, 0.85
        ).count()
        == 2
    )
