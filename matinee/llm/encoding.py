"""Encode text as subword token ids using a ``tokenizers`` vocabulary file.

The library spends most of its time re-encoding repeated words. Texts are therefore split where it would
split them anyway, before the whitespace that follows a word, and each distinct segment's ids are cached.
"""

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from matinee.llm.arrays import (
    Ragged,
    factorize,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from matinee.llm.corpus import broadcast_object
from matinee.llm.words import short_span_hashes

# The dtype of token ids stored in binary columns.
TOKEN_ID = np.dtype("<u4")

EncodedBatch = tuple[pa.RecordBatch, Ragged]

MAX_REMEMBERED_IDS = 2**23
PIECES_PER_CALL = 64

# Matches the second-to-last UTF-8 byte of every non-ASCII whitespace character.
MAY_BE_MULTIBYTE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])

# If splitting this text changes its token ids, the encoder falls back to encoding whole texts.
PROBE_TEXT = "It's 12 o'clock.\nNew  York, été   (a)\n\n\tend \n".encode()


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` in bounded memory."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self._by_words = True
        self._separator = _find_separator_token(self.tokenizer)
        self._forget()
        probe_ids = self.encode(
            Ragged.from_binary(pa.array([PROBE_TEXT]))
        ).values.tolist()
        self._by_words = (
            probe_ids
            == self.tokenizer.encode(PROBE_TEXT.decode(), add_special_tokens=False).ids
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each row of UTF-8 bytes as token ids."""
        bounds = self._piece_bounds(texts)
        starts, ends = bounds[:-1], bounds[1:]
        hashes = short_span_hashes(texts.values, starts, ends)
        unique_indices, inverse = factorize(hashes)
        cache_spans = self._places_of(
            hashes[unique_indices],
            texts.values,
            starts[unique_indices],
            ends[unique_indices],
        )[inverse]
        lengths = cache_spans & 0xFFFFFFFF
        ids = self._ids[concat_ranges(cache_spans >> 32, lengths)]
        return Ragged(
            ids, lengths_to_offsets(lengths)[np.searchsorted(bounds, texts.offsets)]
        )

    def _piece_bounds(self, texts: Ragged) -> np.ndarray:
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            space_positions = (
                np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
            )
            prev_bytes = data[space_positions - 1]
            is_boundary[space_positions] = (prev_bytes > 0x20) & (
                (prev_bytes < 0x80) | ~MAY_BE_MULTIBYTE_SPACE[data[space_positions - 2]]
            )
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _places_of(
        self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each distinct segment's span in the id cache as ``start << 32 | length``, encoding any cache misses."""
        if self._used > MAX_REMEMBERED_IDS:
            self._forget()
        slots = np.searchsorted(self._hashes, hashes)
        cache_spans = self._places[slots]
        misses = np.flatnonzero(self._hashes[slots] != hashes)
        text = data.tobytes()
        for batch_start in range(0, len(misses), PIECES_PER_CALL):
            batch_indices = misses[batch_start : batch_start + PIECES_PER_CALL]
            bounds = zip(starts[batch_indices].tolist(), ends[batch_indices].tolist())
            cache_spans[batch_indices] = self._remember(
                [text[start:end].decode(errors="replace") for start, end in bounds]
            )
        self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
        self._places = np.insert(self._places, slots[misses], cache_spans[misses])
        return cache_spans

    def _remember(self, segments: list[str]) -> np.ndarray:
        ids, lengths = self._encode_each(segments)
        offsets = self._used + lengths_to_offsets(lengths)
        if offsets[-1] > len(self._ids):
            self._ids = np.concatenate(
                [
                    self._ids[: self._used],
                    np.empty(lengths.sum() + self._used // 4, TOKEN_ID),
                ]
            )
        self._ids[self._used : offsets[-1]] = ids
        self._used = offsets[-1]
        return offsets[:-1] << 32 | lengths

    def _encode_each(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all segments and the token count of each."""
        if self._separator:
            separator, separator_id = self._separator
            ids = np.array(*self._encode_texts([separator.join(segments)]), TOKEN_ID)
            separator_positions = np.flatnonzero(ids == separator_id)
            if len(separator_positions) == len(segments) - 1:
                return (
                    ids[ids != separator_id],
                    np.diff([-1, *separator_positions.tolist(), len(ids)]) - 1,
                )
        encoded = self._encode_texts(segments)
        return np.fromiter(chain.from_iterable(encoded), TOKEN_ID), np.array(
            list(map(len, encoded))
        )

    def _encode_texts(self, texts: list[str]) -> list[list[int]]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _forget(self) -> None:
        # Use the maximum hash as a sentinel so that searchsorted always returns a valid index.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int64)
        self._ids = np.empty(0, TOKEN_ID)
        self._used = 0


def _find_separator_token(tokenizer: Tokenizer) -> tuple[str, int] | None:
    """Find a special token that splits text cleanly, so segments can be joined with it and encoded in one call."""
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        if not (token.normalized or token.lstrip or token.rstrip or token.single_word):
            return token.content, token_id
    return None


def map_encoded(
    texts: DataFrame,
    vocabulary: str,
    func: Callable[[Iterator[EncodedBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Tokenize the binary ``text`` column and apply ``func`` to each partition's (batch, token ids) pairs."""
    # Workers reuse a broadcast across tasks, so the encoder's cache carries over between them.
    encoder = broadcast_object(texts.sparkSession, Encoder(vocabulary))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            (batch, encoder.value.encode(Ragged.from_binary(batch["text"])))
            for batch in slice_batches(batches)
        )

    return texts.mapInArrow(encode_partition, schema)
