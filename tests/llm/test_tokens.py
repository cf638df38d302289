"""Test encoding, the length histogram and the token store against full-text tokenization."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from matinee.llm import encoding, token_counts, token_store
from matinee.llm.arrays import Ragged, factorize
from matinee.llm.direct_codes import codes_at, decode_codes, encode_codes
from matinee.llm.encoding import Encoder
from matinee.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from matinee.llm.token_store import read_token_store, tokens_at, write_token_store
from tests.compare import rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_edge_case_rows, generate_text


def corpus() -> list[tuple]:
    rng = random.Random(1)
    return [
        (rng.randrange(9000), generate_text(rng, n_words))
        for n_words in [*range(0, 300, 7), 250_000]
    ] + make_edge_case_rows()


def reference_token_ids(
    vocabulary_path: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    return [
        ids.tolist()
        for ids in encoder.encode(Ragged.from_binary(pa.array(texts, pa.string())))
    ]


@pytest.mark.parametrize("kind", ["byte_vocabulary", "word_vocabulary"])
def test_segmented_encoding_matches_full_text_encoding(request, monkeypatch, kind):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_IDS", 5000)
    vocabulary_path = request.getfixturevalue(kind)
    rng = random.Random(2)
    unicode_spaces = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    parts = [
        *"      \n\n'.1éΣ́",
        "a",
        "Word",
        "'s",
        "à",
        "<|endoftext|>",
        "extraordinarily",
        *unicode_spaces[::2],
    ]
    encoder = Encoder(vocabulary_path)
    for _ in range(4):
        texts = [
            "".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(500)
        ] + EDGE_CASE_TEXTS[1:]
        texts += [f"a\n{space} \nb" for space in unicode_spaces]
        assert encode_texts(encoder, texts) == reference_token_ids(
            vocabulary_path, texts
        )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(
    byte_vocabulary, tmp_path
):
    tokenizer = Tokenizer.from_file(byte_vocabulary)
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(path := str(tmp_path / "prefixed.json"))
    assert encode_texts(Encoder(path), ["one two three"]) == reference_token_ids(
        path, ["one two three"]
    )


def test_histogram_totals_truncation_and_quantiles_match_reference(
    documents, byte_vocabulary, monkeypatch
):
    monkeypatch.setattr(token_counts, "LENGTHS_PER_BAND", 50)
    lengths = sorted(
        map(len, reference_token_ids(byte_vocabulary, [text for _, text in corpus()]))
    )
    histogram_df = length_histogram(documents(corpus()), byte_vocabulary)

    def sum_truncated_lengths(limit: int) -> int:
        return sum(min(length, limit) for length in lengths)

    assert rows(
        histogram_df,
        "n_tokens",
        "n_documents",
        "total_tokens",
        "truncated_tokens",
        "quantile",
    ) == [
        (
            length,
            count,
            sum(lengths),
            sum_truncated_lengths(length),
            sum(other <= length for other in lengths) / len(lengths),
        )
        for length, count in Counter(lengths).items()
    ]
    limits = [0, 1, 128, 10**7]
    assert rows(truncated_totals(histogram_df, limits)) == [
        (limit, sum(length > limit for length in lengths), sum_truncated_lengths(limit))
        for limit in limits
    ]
    median = lengths[(len(lengths) - 1) // 2]
    assert rows(length_quantiles(histogram_df, [0, 0.5, 1])) == [
        (0, 0),
        (0.5, median),
        (1, lengths[-1]),
    ]


@pytest.mark.parametrize("n_kinds, n_levels", [(1, 1), (256, 1), (257, 2), (70_000, 3)])
def test_codes_round_trip_and_support_random_access(n_kinds, n_levels):
    rng = np.random.default_rng(3)
    ids = (
        rng.permutation(
            np.concatenate([np.arange(n_kinds), rng.zipf(1.5, 5000) % n_kinds])
        )
        * 3
    )
    codes = encode_codes(ids)
    positions = rng.permutation(len(ids))
    assert len(codes["levels"]) == n_levels
    assert (decode_codes(codes) == ids).all()
    assert (codes_at(codes, positions) == ids[positions]).all()


def test_token_store_round_trips_documents_in_id_order(
    spark, frame, documents, word_vocabulary, tmp_path, as_if_large
):
    path = str(tmp_path / "tokens")
    write_token_store(documents(corpus()), path, word_vocabulary, end_id=2)
    stored_rows = sorted(
        read_token_store(spark, path).collect(), key=lambda row: row.start
    )
    stored_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]

    doc_ids, texts = zip(*corpus())
    expected = Counter(
        (doc_id, (*ids, 2))
        for doc_id, ids in zip(doc_ids, reference_token_ids(word_vocabulary, texts))
    )
    assert (
        Counter((row.doc_id, tuple(ids)) for row, ids in zip(stored_rows, stored_ids))
        == expected
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, stored_ids))
    )

    stream = [token for ids in stored_ids for token in ids]
    valid_positions = sorted(
        {0, len(stream) - 1, token_store.PAGE_TOKENS, *range(5, len(stream), 997)}
    )
    positions_df = frame(
        [(position,) for position in [*valid_positions, 0, -1, None, len(stream)]],
        "position long",
    )
    assert rows(tokens_at(positions_df, path)) == [
        (position, stream[position]) for position in valid_positions
    ]


def test_empty_input_produces_empty_histogram_and_store(
    spark, documents, word_vocabulary, tmp_path
):
    assert length_histogram(documents([]), word_vocabulary).isEmpty()
    write_token_store(
        documents([]), str(tmp_path / "tokens"), word_vocabulary, end_id=2
    )
    assert read_token_store(spark, str(tmp_path / "tokens")).isEmpty()


@pytest.mark.parametrize(
    "keys", [[], [3, 1, 2, 1], [2**63, 7 << 40, 2**64 - 1, 7 << 40]]
)
def test_factorize_orders_keys_even_if_only_low_bits_differ(keys):
    unique_indices, codes = factorize(np.array(keys, np.uint64))
    assert [keys[index] for index in unique_indices] == sorted(set(keys))
    assert [keys[index] for index in unique_indices[codes]] == keys
