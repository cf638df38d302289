"""Test quality metrics against a reference implementation, and filter decisions against held-out labels."""

import random
from collections import Counter

import numpy as np
import pytest

from matinee.llm.corpus import read_table
from matinee.llm.quality import (
    jensen_shannon_divergence,
    evaluate_quality,
    filter_by_quality,
)
from tests.compare import assert_same_rows, rows
from tests.llm.texts import generate_words, make_edge_case_rows, generate_text

SCHEMA = "doc_id long, text string, lang string"
BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(map(data.count, b"#*$%&|<>")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_base_metrics_match_reference(documents):
    rng = random.Random(12)
    parts = ["a ", "b ", "b\n", "<é>\n", "\n", " \n", "a\r\n"]
    texts = ["".join(rng.choices(parts, k=length)) for length in range(60)]
    texts += [
        generate_text(rng, 250_000),
        *(f"1 2 3 4 5 {generate_text(rng, n_words)} 1 2 3 4 5" for n_words in (39, 40)),
    ]
    corpus = [
        (*row, rng.choice(["en", "xx", None]))
        for row in [*enumerate(texts), *make_edge_case_rows()]
    ]
    quality_df = evaluate_quality(documents(corpus, SCHEMA))
    assert_same_rows(
        rows(quality_df, *BASE_COLUMNS),
        [(doc_id, *reference_metrics(text)) for doc_id, text, _ in corpus],
    )
    assert quality_df.where("base_failed AND kept").isEmpty()


def test_drops_per_language_outliers_and_keeps_inconclusive_texts(documents):
    rng = random.Random(13)
    german_stopwords = ("der", "die", "und", "zu", "mit")
    valid_rows = [(generate_text(rng, rng.randrange(12, 400)), "en") for _ in range(40)]
    valid_rows += [
        (generate_text(rng, rng.randrange(12, 400), german_stopwords), "de")
        for _ in range(20)
    ]
    valid_rows += [
        (generate_text(rng, 200).upper(), "rare"),
        (generate_text(rng, 200), None),
        (generate_text(rng, 12).upper(), "en"),
    ]
    # Deliberately low-quality texts: all caps, symbol-heavy, a plain word list, and the wrong language.
    low_quality_texts = [
        generate_text(rng, 200).upper(),
        generate_text(rng, 200).replace(" ", "$$$ "),
        " ".join(rng.sample(generate_words(), 900)),
        generate_text(rng, 900, german_stopwords),
    ]
    corpus = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            valid_rows + [(text, "en") for text in low_quality_texts]
        )
    ]
    docs_df = documents(corpus, SCHEMA)
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id", "text", "lang") == corpus[: len(valid_rows)]


def test_filter_decisions_agree_with_quality_labels(spark, sample_dirs):
    labels_df = spark.read.parquet(f"{sample_dirs['small']}/labels.parquet")
    quality_df = evaluate_quality(
        read_table(spark, sample_dirs["small"], "documents")
    ).where("n_words >= 50")
    confusion_matrix = Counter(
        rows(quality_df.join(labels_df, "doc_id"), "quality", "kept")
    )
    assert confusion_matrix[1, True] >= 9 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]


def test_divergence_ranges_from_zero_to_one_bit():
    divergences = jensen_shannon_divergence(
        np.array([[2, 0], [0, 7], [1, 1]]), np.array([5, 0])
    )
    assert divergences == pytest.approx([0, 1, 0.311278])


def test_empty_input_returns_no_rows(documents):
    assert evaluate_quality(documents([], SCHEMA)).isEmpty()
