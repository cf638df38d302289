"""Text metrics used by the quality rules: word counts, repetition, character classes and short words."""

import string

import numpy as np

from matinee.llm.arrays import Ragged, factorize
from matinee.llm.words import (
    LOW_BYTE_MASKS,
    lower_ascii,
    mix64,
    sliding_uint64,
    short_span_hashes,
    window_hashes,
    word_bounds,
)

REPEAT_WINDOW = 5

# Each character is classified by its leading UTF-8 byte.
CHARACTER_CLASSES = {
    "space": string.whitespace.encode(),
    "lower case": string.ascii_lowercase.encode(),
    "upper case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "stop or comma": b".,",
    "symbol": b"#*$%&|<>",
    "other punctuation": b"!\"'()+-/:;=?@[\\]^_`{}~",
    "control": bytes([*range(0x00, 0x09), *range(0x0E, 0x20), 0x7F]),
    "extended Latin": bytes(range(0xC0, 0xCE)),
    "other alphabet": bytes(range(0xCE, 0xE2)),
    "typographic sign": bytes([0xE2]),
    "East Asian": bytes(range(0xE3, 0xF0)),
    "pictograph": bytes(range(0xF0, 0x100)),
}
CLASS_OF_BYTE = np.array(
    [
        [byte in class_bytes for class_bytes in CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)
SPACE, SYMBOL = map(list(CHARACTER_CLASSES).index, ("space", "symbol"))


class TextProfiles:
    """Metrics for a batch of texts, with one array entry or row per text."""

    def __init__(self, texts: Ragged):
        self._texts = texts
        self._starts, self._ends, offsets = word_bounds(texts)
        words = Ragged(
            short_span_hashes(texts.values, self._starts, self._ends), offsets
        )
        self._owners = words.owners()

        byte_counts = np.array([np.bincount(text, minlength=256) for text in texts])
        self.class_counts = (byte_counts @ CLASS_OF_BYTE).astype(np.int64)
        self.n_chars = self.class_counts.sum(axis=1)
        self.word_chars = self.n_chars - self.class_counts[:, SPACE]
        self.n_symbols = self.class_counts[:, SYMBOL]
        self.n_words = words.lengths()
        self.n_repeat_words = self._count_repeat_words(words)

    def _count_repeat_words(self, words: Ragged) -> np.ndarray:
        """Count the words covered by windows that occur more than once in the same text."""
        hashes = window_hashes(words.values, REPEAT_WINDOW)
        window_starts = np.flatnonzero(
            self._owners[: len(hashes)] == self._owners[REPEAT_WINDOW - 1 :]
        )
        _, codes = factorize(
            mix64(hashes[window_starts]) + self._owners[window_starts].astype(np.uint64)
        )
        is_covered = np.zeros(len(words.values), bool)
        is_covered[
            window_starts[np.bincount(codes)[codes] > 1, None]
            + np.arange(REPEAT_WINDOW)
        ] = True
        return np.bincount(self._owners[is_covered], minlength=len(words))

    def count_duplicate_lines(self) -> np.ndarray:
        """Count the non-blank lines that duplicate an earlier line in the same text."""
        non_blank_lines = (
            [line for line in text.tobytes().split(b"\n") if line.strip()]
            for text in self._texts
        )
        return np.array(
            [len(lines) - len(set(lines)) for lines in non_blank_lines], np.int64
        )

    def short_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the bytes, packed into an int64, of each candidate function word.

        Candidates start with a letter and are at most eight bytes long. ASCII letters are lowercased.
        """
        data = lower_ascii(self._texts).values
        lengths = self._ends - self._starts
        first_bytes = data[self._starts]
        candidates = np.flatnonzero(
            (lengths <= 8)
            & (
                (first_bytes >= 0x80)
                | (first_bytes >= ord("a")) & (first_bytes <= ord("z"))
            )
        )
        return self._owners[candidates], (
            sliding_uint64(data)[self._starts[candidates]]
            & LOW_BYTE_MASKS[lengths[candidates]]
        ).view(np.int64)
