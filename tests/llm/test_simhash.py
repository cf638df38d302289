"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from matinee.llm import bit_slices, simhash
from matinee.llm.bit_slices import find_close_pairs
from matinee.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import assert_same_rows, rows
from tests.llm.texts import make_edge_case_rows, generate_text


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(corpus: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in corpus]
    groups = [{row} for row in range(len(corpus))]
    for left, right in combinations(range(len(corpus)), 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 3:
            for row in (merged := groups[left] | groups[right]):
                groups[row] = merged
    group_ids = [
        min({corpus[row][0] for row in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (doc_id, fingerprint, group_id)
        for (doc_id, _), fingerprint, group_id in zip(corpus, fingerprints, group_ids)
    ]


def make_near_duplicate_chains() -> list[tuple]:
    """Build texts by changing one word at a time, so that distant fingerprints are connected transitively."""
    rng, texts = random.Random(4), []
    for n_words in (400, 150, 30):
        words = generate_text(rng, n_words).split()
        for _ in range(40):
            words[rng.randrange(n_words)] = generate_text(rng, 1).upper()
            texts.append(" ".join(words))
    texts += [texts[0], texts[0].replace(" ", "\n "), generate_text(rng, 30_000)]
    return list(zip(rng.sample(range(1000), len(texts)), texts)) + make_edge_case_rows()


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9])
def test_bit_sliced_hamming_search_matches_brute_force(monkeypatch, radius):
    monkeypatch.setattr(bit_slices, "BLOCKS_PER_PASS", 100)
    rng = random.Random(radius)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = [
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(300)
    ]
    ends = [200] * 200 + [201] + [300] * 99
    actual = [
        pair
        for batch in find_close_pairs(
            np.array(fingerprints, np.uint64), np.array(ends), radius
        )
        for pair in zip(*batch)
    ]
    assert sorted(actual) == [
        (left, right)
        for left, right in combinations(range(300), 2)
        if right < ends[left]
        and (fingerprints[left] ^ fingerprints[right]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    "n_fingerprints, n_masks", [(10**6, 4), (10**9, 10), (10**11, 20)]
)
def test_close_fingerprints_share_a_bucket_at_any_corpus_size(n_fingerprints, n_masks):
    masks = build_bucket_masks(n_fingerprints, 3)
    assert len(masks) == n_masks
    for bits in combinations(range(64), 3):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


def test_groups_match_brute_force_when_buckets_are_tiled(
    documents, as_if_large, monkeypatch
):
    monkeypatch.setattr(simhash, "TILE_SIZE", 3)
    corpus = make_near_duplicate_chains()
    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in rows(
            find_near_duplicate_groups(documents(corpus))
        )
    ]
    assert_same_rows(actual, reference_groups(corpus))


def test_deduplication_keeps_one_row_per_group(documents):
    corpus = [
        row for row in make_near_duplicate_chains() if row[0] not in (None, 10_101)
    ]
    docs_df = documents(corpus)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id") == sorted(
        {(group_id,) for _, _, group_id in reference_groups(corpus)}
    )


def test_empty_input_returns_no_groups(documents):
    assert find_near_duplicate_groups(documents([])).isEmpty()
