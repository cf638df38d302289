"""Directly addressable codes (Brisaboa, Ladra and Navarro, Information Processing & Management, 2013).

Ids are indexed by descending frequency, and each index is split into one-byte chunks. Level 0 holds
the lowest chunk of every index, level 1 the next chunk of those that have one, and so on. Each level
has a continuation bitmap; the number of set bits before an entry (its rank) is its offset in the
next level. A rank directory makes rank queries, and therefore random access to any id, constant time.
"""

import numpy as np

# Storage schema for one encoded sequence. Values are little-endian: 32-bit ids and ranks, 64-bit bitmap words.
CODES_TYPE = "struct<alphabet: binary, levels: array<struct<chunks: binary, continues: binary, ranks: binary>>>"

WORDS_PER_RANK = 8


def encode_codes(ids: np.ndarray) -> dict:
    """Encode a sequence of ids as a ``CODES_TYPE`` value."""
    counts = np.bincount(ids)
    distinct_ids = np.flatnonzero(counts)
    alphabet = distinct_ids[np.argsort(-counts[distinct_ids], kind="stable")]
    index_by_id = np.zeros(len(counts), np.uint32)
    index_by_id[alphabet] = np.arange(len(alphabet))

    levels, remaining = [], index_by_id[ids]
    while len(remaining):
        continues = remaining > 0xFF
        bitmap = np.packbits(continues, bitorder="little")
        words = np.pad(bitmap, (0, -len(bitmap) % (8 * WORDS_PER_RANK))).view("<u8")
        popcounts = np.bitwise_count(words).reshape(-1, WORDS_PER_RANK).sum(axis=1)
        ranks = (np.cumsum(popcounts) - popcounts).astype("<u4")
        chunks = remaining.astype(np.uint8)
        levels.append(
            {
                "chunks": chunks.tobytes(),
                "continues": words.tobytes(),
                "ranks": ranks.tobytes(),
            }
        )
        remaining = remaining[np.flatnonzero(continues)] >> 8
    return {"alphabet": alphabet.astype("<u4").tobytes(), "levels": levels}


def decode_codes(codes: dict) -> np.ndarray:
    """Decode all ids in their original order."""
    indices = np.empty(0, np.uint32)
    for level in reversed(codes["levels"]):
        high_bits = indices
        indices = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        continues = np.unpackbits(
            np.frombuffer(level["continues"], np.uint8), bitorder="little"
        ).view(bool)
        indices[np.flatnonzero(continues)] |= high_bits << 8
    return np.frombuffer(codes["alphabet"], "<u4")[indices]


def codes_at(codes: dict, positions: np.ndarray) -> np.ndarray:
    """Return the ids at ``positions`` without decoding the rest of the sequence."""
    indices = np.zeros(len(positions), np.uint32)
    pending = np.arange(len(positions))
    offsets = positions.astype(np.int64)
    for depth, level in enumerate(codes["levels"]):
        indices[pending] |= (
            np.frombuffer(level["chunks"], np.uint8)[offsets].astype(np.uint32)
            << 8 * depth
        )
        words = np.frombuffer(level["continues"], "<u8")
        continues = (words[offsets // 64] >> (offsets % 64).astype(np.uint64)) & 1 == 1
        pending = pending[continues]
        offsets = _bit_rank(
            words, np.frombuffer(level["ranks"], "<u4"), offsets[continues]
        )
    return np.frombuffer(codes["alphabet"], "<u4")[indices]


def _bit_rank(
    words: np.ndarray, rank_directory: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Count the set bits before each position."""
    block_indices, bit_offsets = np.divmod(positions, 64 * WORDS_PER_RANK)
    mask_widths = np.clip(bit_offsets[:, None] - 64 * np.arange(WORDS_PER_RANK), 0, 64)
    masks = np.array([2**width - 1 for width in range(65)], np.uint64)[mask_widths]
    rank_in_block = np.bitwise_count(
        words.reshape(-1, WORDS_PER_RANK)[block_indices] & masks
    ).sum(axis=1, dtype=np.int64)
    return rank_directory[block_indices] + rank_in_block
