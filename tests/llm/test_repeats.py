"""Test word- and byte-level substring deduplication against brute-force window counts."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import repeats
from matinee.llm.difference_cover import suffix_ranks
from matinee.llm.phrases import SegmentedTexts, PhraseConfig
from matinee.llm.substring_dedup import remove_repeated_words
from matinee.llm.suffix_dedup import remove_repeated_passages, remove_repeated_bytes
from tests.compare import assert_same_rows, rows
from tests.llm.texts import make_edge_case_rows, generate_text


def make_overlapping_corpus(passage_words: int) -> list[tuple]:
    """Build a corpus with random substrings of shared passages, exact and near duplicates, and periodic texts."""
    rng = random.Random(passage_words)
    passages = [generate_text(rng, 3 * passage_words) for _ in range(6)]

    def sample_fragment() -> str:
        passage = rng.choice(passages)
        start, end = sorted(rng.sample(range(len(passage)), 2))
        return (
            passage[start:end]
            + rng.choice(["", " ", "\n"])
            + generate_text(rng, rng.choice([0, 1, 20]))
        )

    texts = [
        "".join(sample_fragment() for _ in range(rng.randrange(1, 4)))
        for _ in range(25)
    ]
    for n_words in range(passage_words - 6, passage_words + 6):
        borderline = generate_text(rng, n_words)
        texts += [
            f"{generate_text(rng, rng.randrange(30))} {borderline} {generate_text(rng, rng.randrange(30))}"
            for _ in range(2)
        ]
    original = generate_text(rng, 600)
    repeated = generate_text(rng, 2 * passage_words)
    long_text = generate_text(rng, 220_000)
    texts += [
        original,
        original,
        original[:900] + "?" + original[901:],
        f"{repeated} {generate_text(rng, 9)} {repeated}",
    ]
    texts += [
        long_text,
        long_text[500_000:503_000],
        "a" * 400,
        "b" * 401,
        "ab " * 500,
        (generate_text(rng, 11) + " ") * 12,
        "é" * 300,
    ]
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, original[:2000]),
        (3, original[1000:]),
    ]


def reference_repeat_coverage(
    corpus: list[tuple], tokenize, window: int
) -> list[tuple]:
    """Return each row's id, its symbols, and a mask of the symbols covered by a repeated window."""

    def hash_windows(text: str | None) -> list:
        symbols = tokenize((text or "").encode())
        return [
            hash(symbols[start : start + window])
            for start in range(len(symbols) - window + 1)
        ]

    counts = Counter(
        window_hash for _, text in set(corpus) for window_hash in hash_windows(text)
    )
    result = []
    for doc_id, text in corpus:
        symbols = tokenize((text or "").encode())
        removal_mask = np.zeros(len(symbols), bool)
        for start, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                removal_mask[start : start + window] = True
        result.append((doc_id, symbols, removal_mask.tolist()))
    return result


def kept(symbols, removal_mask: list[bool]) -> list:
    return [
        symbol for symbol, is_removed in zip(symbols, removal_mask) if not is_removed
    ]


@pytest.fixture
def many_buckets(monkeypatch):
    monkeypatch.setattr(repeats, "TEXT_BYTES_PER_BUCKET", 200_000)


@pytest.mark.parametrize("window", [35, 8])
def test_word_removal_matches_brute_force(documents, many_buckets, window):
    corpus = make_overlapping_corpus(window)
    expected = [
        (
            doc_id,
            len(words),
            sum(removal_mask),
            b" ".join(kept(words, removal_mask)).decode(),
        )
        for doc_id, words, removal_mask in reference_repeat_coverage(
            corpus, lambda text: tuple(text.split()), window
        )
    ]
    deduplicated_df = remove_repeated_words(documents(corpus), window)
    assert_same_rows(
        rows(deduplicated_df, "doc_id", "n_words", "n_removed", "text"), expected
    )


@pytest.mark.parametrize("window", [400, 50])
def test_byte_removal_matches_brute_force(documents, many_buckets, window):
    corpus = make_overlapping_corpus(window // 5)
    expected = [
        (
            doc_id,
            len(text),
            sum(removal_mask),
            sum(is_removed for is_removed, _ in groupby(removal_mask)),
            bytes(kept(text, removal_mask)),
        )
        for doc_id, text, removal_mask in reference_repeat_coverage(
            corpus, bytes, window
        )
    ]
    actual = remove_repeated_bytes(documents(corpus), window).collect()
    assert_same_rows(
        [(*row[:3], len(row.spans), bytes(row.kept)) for row in actual], expected
    )


@pytest.mark.parametrize("depth", [3, 27])
def test_difference_cover_ranks_sort_suffixes(frame, as_if_large, depth):
    rng = random.Random(depth)
    strings = [
        rng.choices([-7, 0, 5], [1, 9, 2], k=length)
        for length in (1, 2, 3, 4, 60, 61, 62)
    ] + [[0] * 40] * 2
    symbols = [
        (string_id, pos, symbol)
        for string_id, string in enumerate(strings)
        for pos, symbol in enumerate(string)
    ]
    ranks_df = suffix_ranks(
        frame(symbols, "string long, position int, symbol long"), depth
    )
    ranked_suffixes = [
        strings[string_id][pos : pos + depth]
        for _, string_id, pos in rows(ranks_df, "rank", "string", "position")
    ]
    assert ranked_suffixes == sorted(
        strings[string_id][pos : pos + depth] for string_id, pos, _ in symbols
    )


def test_phrase_segmentation_is_shift_invariant():
    rng = random.Random(5)
    passage = generate_text(rng, 300).encode()
    batch = pa.record_batch(
        {"doc": [1, 2], "text": [passage, b"Before: " + passage + b" and after"]}
    )
    phrases = SegmentedTexts(
        batch, PhraseConfig(400, 1, lambda symbols: symbols)
    ).phrases()
    standalone, embedded = (phrases[phrases["doc"] == doc] for doc in (1, 2))
    assert len(standalone) > 10
    assert set(zip(standalone["hash"], standalone["start"] + 8)) <= set(
        zip(embedded["hash"], embedded["start"])
    )


def test_passage_removal_respects_utf8_boundaries_and_drops_emptied_rows(documents):
    passage = generate_text(random.Random(6), 100)
    docs_df = documents(
        list(
            enumerate(
                [
                    f"one é{passage}é two",
                    f"uno ɩ{passage}è dos",
                    f" {passage}",
                    None,
                    "x",
                ],
                1,
            )
        )
    )
    deduplicated_df = remove_repeated_passages(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (1, "one  two"),
        (2, "uno  dos"),
        (4, ""),
        (5, "x"),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_empty_input_returns_no_rows(documents, remove):
    assert remove(documents([])).isEmpty()
