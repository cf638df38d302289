"""Test that sequence packing includes every token exactly once and uses a near-minimal number of sequences."""

import random
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from matinee.llm.cutting_stock import pack_histogram
from matinee.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tests.llm.texts import make_edge_case_rows, generate_text


def validate_and_count_bins(demand: np.ndarray) -> int:
    bins_by_pattern = pack_histogram(demand)
    packed_counts = np.zeros_like(demand)
    for pattern, n_bins in bins_by_pattern.items():
        assert 0 < sum(pattern) < len(demand)
        np.add.at(packed_counts, list(pattern), n_bins)
    assert (packed_counts == demand).all()
    return bins_by_pattern.total()


def test_cutting_stock_solver_outperforms_best_fit():
    # Best-fit decreasing needs 11,000 bins for this input; the optimum is 9,000.
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = [6000, 6000, 6000, 12000]
    assert validate_and_count_bins(demand) <= 9005


@pytest.mark.parametrize(
    "n_items, copies", [(1, 1), (300, 1), (100_000, 1), (100_000, 10**6)]
)
def test_bin_count_is_close_to_lower_bound(n_items, copies):
    lengths = np.random.default_rng(14).lognormal(4, 0.7, n_items).astype(int) % 256 + 1
    demand = np.bincount(lengths, minlength=257) * copies
    assert validate_and_count_bins(demand) <= 1.005 * copies * lengths.sum() / 256 + 2


def test_sequences_contain_every_chunk_without_gaps(
    documents, byte_vocabulary, as_if_large
):
    rng = random.Random(15)
    tokenizer = Tokenizer.from_file(byte_vocabulary)
    texts = [generate_text(rng, n_words) for n_words in [*range(120), 20_000]] + [
        " a" * 63,
        " a" * 64,
        " a" * 127,
    ]
    corpus = [*enumerate(texts), *make_edge_case_rows()]
    expected = Counter()
    for doc_id, text in corpus:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids), 0, -64)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id,
                chunk_index,
                start,
                end - start,
                np.array(ids[start:end], "<u4").tobytes(),
            ] += 1

    packed_df = pack_chunks(
        chunk_documents(documents(corpus), byte_vocabulary, 2, capacity=64), capacity=64
    )
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    assert Counter((*chunk[:4], bytes(chunk.ids)) for chunk in chunks) == expected

    sequences = sorted(assemble_sequences(packed_df).collect())
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    for sequence, (_, group) in zip(
        sequences, groupby(chunks, lambda chunk: chunk.sequence_id), strict=True
    ):
        sequence_chunks = list(group)
        assert [*sequence.offsets, len(sequence.ids) // 4] == [
            0,
            *accumulate(chunk.length for chunk in sequence_chunks),
        ]
        assert sequence.ids == b"".join(chunk.ids for chunk in sequence_chunks)
        assert len(sequence.ids) <= 4 * 64


def test_empty_input_returns_no_sequences(documents, byte_vocabulary):
    assert pack_chunks(chunk_documents(documents([]), byte_vocabulary, 2)).isEmpty()


def test_rejects_oversized_and_null_length_chunks(frame):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            frame(
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
                "doc_id long, piece int, length long",
            ),
            capacity=8,
        )
