"""Test benchmark overlap detection against a brute-force sliding-window reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import regex

from matinee.llm import corpus as corpus_tables
from matinee.llm.decontamination import (
    WORD,
    OverlapConfig,
    find_benchmark_overlaps,
    drop_contaminated,
)
from tests.compare import assert_same_rows, rows
from tests.llm.texts import make_edge_case_rows, generate_text

RNG = random.Random(7)
ITEMS = [
    (item_id, generate_text(RNG, n_words))
    for item_id, n_words in enumerate([13, 40, 300, 9, 5])
]
BENCHMARK_ROWS = [*ITEMS, (20, ITEMS[1][1]), (21, None), (22, ""), ITEMS[0]]


def overlaps(text: str | None, item: str | None) -> bool:
    doc_words, item_words = (
        regex.findall(WORD, (passage or "").lower()) for passage in (text, item)
    )
    if len(item_words) < 8:
        return False
    matches = np.pad(
        np.equal.outer(np.array(doc_words, str), np.array(item_words, str)), 12
    ).astype(int)
    matches_per_window = sum(
        np.roll(matches, (-offset, -offset), (0, 1)) for offset in range(13)
    )
    return matches_per_window.max() >= min(11, len(item_words))


def replace_words(text: str, positions: tuple[int, ...]) -> str:
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


def make_contaminated_corpus() -> list[tuple]:
    rng = random.Random(8)
    passages = [
        replace_words(ITEMS[0][1], positions)
        for positions in combinations(range(13), 2)
    ]
    passages += [
        replace_words(ITEMS[0][1], tuple(rng.sample(range(13), 3))) for _ in range(10)
    ]
    passages += [
        " ".join(ITEMS[2][1].split()[120 : 120 + n_words])
        for n_words in (8, 10, 11, 150)
    ]
    passages += [
        ITEMS[1][1].upper().replace(" ", ",\n"),
        ITEMS[3][1],
        replace_words(ITEMS[3][1], (8,)),
        ITEMS[4][1],
    ]
    texts = [
        f"{generate_text(rng, rng.choice([0, 3, 124]))} {text} {generate_text(rng, rng.choice([0, 9]))}"
        for text in passages
    ]
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, ITEMS[1][1]),
        (10_101, ITEMS[1][1]),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, corpus_tables.MAX_BROADCAST_BYTES])
def test_overlaps_match_brute_force(documents, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(corpus_tables, "MAX_BROADCAST_BYTES", broadcast_bytes)
    expected = []
    for doc_id, text in make_contaminated_corpus():
        item_id = min(
            (item_id for item_id, item in BENCHMARK_ROWS if overlaps(text, item)),
            default=None,
        )
        expected.append((doc_id, item_id is not None, item_id))
    overlaps_df = find_benchmark_overlaps(
        documents(make_contaminated_corpus()),
        documents(BENCHMARK_ROWS, "item_id long, text string"),
    )
    assert_same_rows(rows(overlaps_df, "doc_id", "contaminated", "item_id"), expected)


def test_drops_only_contaminated_rows_regardless_of_length(documents):
    long_text = generate_text(random.Random(9), 100_000)
    docs_df = documents(
        [(1, f"{long_text} {ITEMS[0][1]}"), (1, long_text), (2, None), (None, "clean")]
    )
    clean_df = drop_contaminated(
        docs_df, documents(BENCHMARK_ROWS, "item_id long, text string")
    )
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (1, long_text),
        (2, None),
    ]


def test_handles_empty_corpus_or_benchmark(documents):
    assert find_benchmark_overlaps(
        documents([]), documents(BENCHMARK_ROWS, "item_id long, text string")
    ).isEmpty()
    overlaps_df = find_benchmark_overlaps(
        documents([(1, ITEMS[0][1])]), documents([], "item_id long, text string")
    )
    assert rows(overlaps_df) == [(1, False, None, 0)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask"):
        OverlapConfig(masks=("######",))
