"""Vectorized word tokenization and hashing. Words are separated by ASCII whitespace."""

from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

from matinee.llm.arrays import Ragged

LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def lower_ascii(texts: Ragged) -> Ragged:
    return Ragged(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )


def word_bounds(texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of all words, and each text's offset into those arrays."""
    in_word = ~is_space(texts.values)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return (
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, texts.offsets),
    )


def hashed_words(texts: Ragged) -> Ragged:
    """Return the 64-bit hashes of each text's words."""
    starts, ends, offsets = word_bounds(texts)
    return Ragged(short_span_hashes(texts.values, starts, ends), offsets)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of the data."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def span_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the XXH64 hash of each ``values[start:end]``."""
    byte_slices = map(
        slice, (starts * values.itemsize).tolist(), (ends * values.itemsize).tolist()
    )
    spans = map(values.tobytes().__getitem__, byte_slices)
    return np.fromiter(
        map(xxh64_intdigest, spans, repeat(seed)), np.uint64, len(starts)
    )


def short_span_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte span, with a vectorized fast path for spans of up to 16 bytes."""
    lengths = ends - starts
    chunks = sliding_uint64(data)
    hashes = mix64(
        mix64(chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64)
    )
    medium_indices = np.flatnonzero(lengths > 8)
    hashes[medium_indices] = mix64(
        hashes[medium_indices]
        + (
            chunks[starts[medium_indices] + 8]
            & LOW_BYTE_MASKS[np.minimum(lengths[medium_indices] - 8, 8)]
        )
    )
    long_indices = np.flatnonzero(lengths > 16)
    hashes[long_indices] = span_hashes(data, starts[long_indices], ends[long_indices])
    return hashes


def window_hashes(
    hashes: np.ndarray, width: int, current_width: int = 1, seed: int = 0
) -> np.ndarray:
    """Hash every sliding window of ``width`` symbols, by doubling from ``hashes`` of ``current_width`` symbols each."""
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = (
            mix64(hashes[:-step] + np.uint64(seed * width + current_width))
            + hashes[step:]
        )
        current_width += step
    return hashes
