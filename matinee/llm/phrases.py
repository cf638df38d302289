"""Split texts into phrases with content-defined chunking, so identical passages split the same way at any offset.

An anchor (or landmark) is a short span of symbols, bytes or words, whose center has its strictly lowest
hash. A phrase runs from the start of one anchor to the end of the next. Identical windows therefore contain
the same complete phrases at the same offsets, and a window containing a unique phrase is itself unique.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from matinee.llm.arrays import Ragged, changes, lengths_to_offsets, concat_ranges
from matinee.llm.words import (
    LOW_BYTE_MASKS,
    mix64,
    sliding_uint64,
    span_hashes,
    window_hashes,
)

# A phrase is a window's first complete phrase if the window starts between ``before`` and ``start``.
# It is the last complete phrase if the window ends between ``end`` and ``after``.
PHRASE_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("doc", "<i8"),
        ("before", "<i4"),
        ("start", "<i4"),
        ("end", "<i4"),
        ("after", "<i4"),
    ]
)

# The odd integer closest to 2**64 divided by the golden ratio.
FIBONACCI_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PhraseConfig:
    """Settings for finding duplicate spans of ``window`` symbols. ``symbols_of`` converts bytes to symbols of ``symbol_bytes`` each."""

    window: int
    symbol_bytes: int
    symbols_of: Callable[[Ragged], Ragged]

    def __post_init__(self):
        if self.window < 2:
            raise ValueError("A window needs at least two symbols.")

    @property
    def radius(self) -> int:
        """Local-minimum radius. Anchors are more than this far apart, and about twice as far on average."""
        return max(self.window // 11, 1)

    @property
    def gram(self) -> int:
        """Number of symbols read as one 64-bit integer."""
        return min(8 // self.symbol_bytes, self.radius)

    @property
    def landmark_length(self) -> int:
        return 2 * self.radius + self.gram

    @property
    def most_phrases(self) -> int:
        """Maximum number of complete phrases in a window."""
        return (self.window - self.landmark_length) // (self.radius + 1)


class SegmentedTexts:
    """A batch of ``doc`` and ``text`` rows with their anchors. Positions index into the concatenated texts."""

    def __init__(self, batch: pa.RecordBatch, config: PhraseConfig):
        self.phrasing = config
        self.docs = batch["doc"].to_numpy()
        self.symbols = config.symbols_of(Ragged.from_binary(batch["text"]))
        values = self.symbols.values
        self._grams = (
            sliding_uint64(values) & LOW_BYTE_MASKS[config.gram]
            if config.symbol_bytes == 1
            else values
        )

        starts = _find_local_minimum_windows(
            (self._grams * FIBONACCI_MULTIPLIER).view(np.uint32)[1::2].copy(),
            config.radius,
        )
        in_bounds = (
            starts + config.landmark_length
            <= self.symbols.offsets[self.owners_of(starts) + 1]
        )
        self._landmarks = Ragged(
            starts[in_bounds], np.searchsorted(starts[in_bounds], self.symbols.offsets)
        )

    def owners_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.symbols.offsets, positions, side="right") - 1

    def phrases(self) -> np.ndarray:
        """Return a ``PHRASE_DTYPE`` record for each pair of adjacent anchors, with document-relative positions."""
        starts = self._landmarks.values
        doc_indices = self._landmarks.owners()
        context_starts, context_ends = self._surroundings()
        left_indices = np.flatnonzero(doc_indices[1:] == doc_indices[:-1])
        ends = starts[left_indices + 1] + self.phrasing.landmark_length
        positions = [
            context_starts[left_indices],
            starts[left_indices],
            ends,
            context_ends[left_indices + 1],
        ] - self.symbols.offsets[doc_indices[left_indices]]
        hashes = span_hashes(self.symbols.values, starts[left_indices], ends)
        return np.asarray(
            np.rec.fromarrays(
                [hashes, self.docs[doc_indices[left_indices]], *positions], PHRASE_DTYPE
            )
        )

    def bare_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last start of each run of windows with no complete phrase, e.g. in periodic text."""
        context_starts, context_ends = self._surroundings()
        unanchored_docs = np.flatnonzero(self._landmarks.lengths() == 0)
        first_starts = np.concatenate(
            [context_starts, self.symbols.offsets[unanchored_docs]]
        )
        last_starts = (
            np.concatenate([context_ends, self.symbols.offsets[unanchored_docs + 1]])
            - self.phrasing.window
        )
        return (
            first_starts[first_starts <= last_starts],
            last_starts[first_starts <= last_starts],
        )

    def hash_windows(
        self, run_starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute two 64-bit hashes per window, for runs of ``counts`` windows beginning at ``run_starts``."""
        lengths = counts + self.phrasing.window - self.phrasing.gram
        subwindow_hashes = window_hashes(
            self._grams[concat_ranges(run_starts, lengths)],
            self.phrasing.window - 1,
            self.phrasing.gram,
        )
        starts = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
        prefix_hashes = subwindow_hashes[starts]
        suffix_hashes = subwindow_hashes[starts + 1]
        return mix64(prefix_hashes) + suffix_hashes, mix64(
            prefix_hashes + mix64(suffix_hashes)
        )

    def _surroundings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of the longest span around each anchor that contains no other anchor."""
        starts = self._landmarks.values
        doc_indices = self._landmarks.owners()
        is_first = changes(doc_indices)
        context_starts = np.where(
            is_first, self.symbols.offsets[doc_indices], np.roll(starts, 1) + 1
        )
        next_end = np.roll(starts, -1) + self.phrasing.landmark_length
        return context_starts, np.where(
            np.roll(is_first, -1), self.symbols.offsets[doc_indices + 1], next_end - 1
        )


def _find_local_minimum_windows(keys: np.ndarray, radius: int) -> np.ndarray:
    """Return the start of each window whose center key is less than the ``radius`` keys on either side."""
    rolling_min, width = keys, 1
    while width < radius:
        step = min(width, radius - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    center_keys = keys[radius:-radius]
    return np.flatnonzero(
        center_keys
        < np.minimum(rolling_min[: len(center_keys)], rolling_min[radius + 1 :])
    )


def group_phrase_runs(records: np.ndarray, window: int) -> Ragged:
    """Group distinct ``PHRASE_DTYPE`` records into runs of adjacent phrases, keeping runs that can hold a window."""
    sorted_records = records.take(np.lexsort([records["start"], records["doc"]]))
    phrases = sorted_records.compress(
        changes(sorted_records["doc"], sorted_records["start"])
    )
    is_run_start = changes(phrases["doc"]) | (
        phrases["before"] != np.roll(phrases["start"], 1) + 1
    )
    runs = Ragged(phrases, np.append(np.flatnonzero(is_run_start), len(phrases)))
    is_long_enough = (
        phrases["after"][runs.offsets[1:] - 1] - phrases["before"][runs.offsets[:-1]]
        >= window
    )
    return Ragged(
        phrases.compress(is_long_enough[runs.owners()]),
        lengths_to_offsets(runs.lengths()[is_long_enough]),
    )
