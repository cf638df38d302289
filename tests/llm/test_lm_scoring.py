"""Test the attention model's numerics and training, and the unigram baseline against reference counts."""

import random
from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from matinee.llm import unigrams
from matinee.llm.arrays import Ragged, lengths_to_offsets
from matinee.llm.attention import AttentionModel, ModelSettings
from matinee.llm.lm_scoring import score_documents
from tests.compare import assert_same_rows, rows
from tests.llm.texts import make_edge_case_rows, generate_text

SMALL_MODEL_SETTINGS = ModelSettings(
    width=4, context=6, stride=4, classes=4, embedded_ids=5
)


def is_every_fourth_doc():
    return F.col("doc_id") % 4 == 0


def make_ragged(sequences: list) -> Ragged:
    return Ragged(
        np.concatenate(sequences),
        lengths_to_offsets([len(sequence) for sequence in sequences]),
    )


def make_random_model() -> AttentionModel:
    model = AttentionModel(np.arange(1.0, 9.0), np.arange(8), SMALL_MODEL_SETTINGS)
    model.parameters = np.random.default_rng(16).normal(0, 0.5, len(model.parameters))
    return model


def test_gradient_matches_finite_differences():
    model = make_random_model()
    sequences = make_ragged([[1, 5, 7, 2, 0], [3, 3, 6, 4, 7, 0]])
    (windows,) = model.windows(sequences, SMALL_MODEL_SETTINGS.stride)
    gradient = model.gradient(model.view(model.parameters), windows)
    base_params = model.parameters
    base_log_prob = model.log_probabilities(sequences).sum()
    for index, perturbation in enumerate(1e-7 * np.eye(len(base_params))):
        model.parameters = base_params + perturbation
        assert (
            base_log_prob - model.log_probabilities(sequences).sum()
        ) / 1e-7 == pytest.approx(gradient[index], abs=1e-4)


def test_overlapping_windows_count_each_token_once():
    model = make_random_model()
    rng = np.random.default_rng(17)
    sequences = make_ragged([rng.integers(8, size=length) for length in range(1, 30)])
    scored_classes = np.concatenate(
        [
            windows.classes[windows.counts]
            for windows in model.windows(sequences, SMALL_MODEL_SETTINGS.stride)
        ]
    )
    assert (scored_classes == model.class_of[sequences.values]).all()


def test_causal_model_probabilities_sum_to_one():
    sequences = make_ragged(list(product(range(8), repeat=3)))
    assert np.exp(
        make_random_model().log_probabilities(sequences)
    ).sum() == pytest.approx(1)


def test_attention_learns_dependencies_beyond_previous_token():
    rng = np.random.default_rng(18)
    periodic_batches = [
        make_ragged([np.tile(rng.integers(8, size=2), 8) for _ in range(200)])
        for _ in range(301)
    ]
    model = AttentionModel(np.ones(8), np.arange(8), ModelSettings())
    model.parameters, _ = model.trained(iter(periodic_batches[1:]))
    assert model.log_probabilities(periodic_batches[0]).mean() > 0.4 * 16 * np.log(
        1 / 8
    )


def test_baseline_scores_match_reference_unigram_model(
    documents, byte_vocabulary, monkeypatch
):
    monkeypatch.setattr(unigrams, "BLOCK_BYTES", 100_000)
    rng = random.Random(19)
    corpus = [
        *enumerate(
            generate_text(rng, n_words).title() for n_words in [250_000, *range(50)]
        ),
        *make_edge_case_rows(),
    ]
    tokens = [[*(text or "").encode().lower().split(), None] for _, text in corpus]
    is_held_out = [doc_id is not None and doc_id % 4 == 0 for doc_id, _ in corpus]
    counts = Counter(
        token
        for doc_tokens, held_out in zip(tokens, is_held_out)
        if not held_out
        for token in doc_tokens
    )
    n_tokens = counts.total()
    expected = [
        (
            doc_id,
            held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            n_tokens,
            sum(
                log10((counts[token] + 1) / (n_tokens + len(counts) + 1))
                for token in doc_tokens
            ),
        )
        for (doc_id, _), doc_tokens, held_out in zip(corpus, tokens, is_held_out)
    ]
    scored_df = score_documents(
        documents(corpus), is_every_fourth_doc(), byte_vocabulary
    )
    assert_same_rows(
        rows(
            scored_df,
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
        ),
        expected,
    )
    assert all(-1e8 < score < 0 for (score,) in rows(scored_df, "score"))


def test_held_out_texts_score_higher_than_shuffled_versions(documents, byte_vocabulary):
    rng = random.Random(20)
    phrases = [" the red fox", " a cold night", " ran far away", " of great value"]
    texts = ["".join(rng.choices(phrases, k=400)) for _ in range(400)]
    shuffled = [" " + " ".join(rng.sample(text.split(), 1200)) for text in texts[:40:4]]
    corpus = [
        *enumerate(texts),
        *((1000 + 4 * i, text) for i, text in enumerate(shuffled)),
    ]
    scores = dict(
        rows(
            score_documents(documents(corpus), is_every_fourth_doc(), byte_vocabulary),
            "doc_id",
            "score",
        )
    )
    assert all(
        scores[doc_id] > scores[1000 + doc_id] + 100 for doc_id in range(0, 40, 4)
    )


def test_subword_distribution_is_uniform_without_training_data(
    documents, byte_vocabulary
):
    (row,) = score_documents(
        documents([(4, "one two")]), is_every_fourth_doc(), byte_vocabulary
    ).collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
    assert row.score == pytest.approx(-3 * log10(50_258))
    assert score_documents(
        documents([]), is_every_fourth_doc(), byte_vocabulary
    ).isEmpty()
