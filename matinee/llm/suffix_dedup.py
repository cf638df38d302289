"""Remove repeated byte strings by comparing adjacent entries of a suffix array.

The array is built over phrases rather than bytes, and only over runs of recurring phrases, since a
repeat cannot contain a unique phrase. Suffixes that share a window's phrases are adjacent in the
array, so comparing each with the next finds every repeat. This confirms the windows inside the
common prefix; those at either end still need a byte-level comparison.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.arrays import Ragged, changes, lengths_to_offsets, concat_ranges
from matinee.llm.corpus import doc_id
from matinee.llm.difference_cover import POSITION_COLUMNS, suffix_ranks
from matinee.llm.phrases import PhraseConfig
from matinee.llm.repeats import (
    RepeatSearch,
    group_findings_by_document,
    covered_length,
    windows,
)
from matinee.operators.sequences import with_sequence_number
from matinee.storage.scratch import materialize, materialized

WINDOW_BYTES = 400

# A suffix covers window starts ``before`` to ``start``. ``prefix`` lists the phrases those windows extend into,
# and ``ends`` holds the end offset of each of those phrases plus the following one.
SUFFIX_SCHEMA = """string struct<doc: long, start: int>, position int, symbol long,
    before int, start int, previous long, prefix array<long>, ends array<int>"""


class ShortRepeatLimits(NamedTuple):
    """Size limits for a short repeat. The byte limit handles scripts that do not separate words with spaces."""

    max_words: int
    max_bytes: int

    def fits(self, span: Column) -> Column:
        """Return whether a span of the binary ``text`` is within both limits."""
        n_bytes = span["end"] - span["start"]
        span_text = F.substring("text", span["start"] + 1, n_bytes).cast("string")
        return (n_bytes <= self.max_bytes) & (
            F.regexp_count(span_text, F.lit(r"\S+")) <= self.max_words
        )


def remove_repeated_bytes(
    docs: DataFrame, window_bytes: int = WINDOW_BYTES
) -> DataFrame:
    """Remove every substring of ``window_bytes`` bytes that also occurs at another position in any document.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes
    for every row. Nothing is removed from null, empty or short texts. Rows with the same id and text
    count as one document, not as repeats of each other. All other rows are distinct documents, even
    if their ids are equal or null.
    """
    return _with_spans(docs, doc_id(), window_bytes).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        covered_length("spans").alias("n_removed"),
        "spans",
        _bytes_outside_spans(lambda position, direction: position)
        .cast("binary")
        .alias("kept"),
    )


def remove_repeated_passages(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    spared: ShortRepeatLimits | None = None,
) -> DataFrame:
    """Remove repeats from ``text`` as in :func:`remove_repeated_bytes`, preserving all other columns.

    A partially covered character is removed entirely, and rows reduced to whitespace are dropped.
    Maximal repeated spans within the ``spared`` limits are retained.
    """
    other_columns = [name for name in docs.columns if name != "text"]
    with_spans = _with_spans(
        docs,
        F.struct(*[f"`{name}`" for name in other_columns]).alias("row"),
        window_bytes,
    )
    if spared is not None:
        with_spans = with_spans.withColumn(
            "spans", F.filter("spans", lambda span: ~spared.fits(span))
        )
    deduplicated = with_spans.select(
        "row",
        (F.size("spans") == 0).alias("is_whole"),
        _bytes_outside_spans(_align_to_char_boundary).alias("text"),
    )
    filtered = deduplicated.where(
        F.col("is_whole") | F.col("text").rlike(r"\S")
    ).select("row.*", "text")
    return filtered.select(*[f"`{name}`" for name in docs.columns])


def _with_spans(
    docs: DataFrame, passthrough_col: Column, window_bytes: int
) -> DataFrame:
    search = RepeatSearch(docs, PhraseConfig(window_bytes, 1, lambda texts: texts))
    return search.beside_texts(_find_repeated_spans(docs, search), passthrough_col)


def _bytes_outside_spans(adjust: Callable[[Column, int], Column]) -> Column:
    """Concatenate the bytes of ``text`` outside its ``spans``. ``adjust`` may move a span boundary outward."""
    starts = F.array_prepend(F.transform("spans.end", lambda end: adjust(end, 1)), 0)
    ends = F.array_append(
        F.transform("spans.start", lambda start: adjust(start, -1)), F.length("text")
    )
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring("text", start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "")


def _align_to_char_boundary(position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary of ``text`` in the given direction."""
    candidates = [position + direction * offset for offset in range(4)]
    boundaries = [
        F.when(~F.substring("text", pos + 1, F.lit(1)).between(b"\x80", b"\xbf"), pos)
        for pos in candidates
    ]
    return F.coalesce(*boundaries, position)


@materialized
def _find_repeated_spans(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    return search.verified_spans(_findings(docs, search))


@materialized
def _findings(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    suffixes = materialize(search.map_recurring_runs(_build_suffixes, SUFFIX_SCHEMA))
    ranks = suffix_ranks(
        suffixes.select(*POSITION_COLUMNS, "symbol"), search.phrasing.most_phrases
    )
    suffix = F.struct(
        "string.doc", "before", "start", "previous", "prefix", "ends"
    ).alias("suffix")
    suffix_array = materialize(
        suffixes.where(F.size("prefix") > 0)
        .join(ranks, POSITION_COLUMNS)
        .select("rank", suffix)
    )
    neighbours = with_sequence_number(
        suffix_array,
        [],
        ["rank", F.col("suffix.doc"), F.col("suffix.start")],
        following="suffix",
    )

    phrase_matches = F.zip_with(
        "suffix.prefix",
        "next_suffix.prefix",
        lambda phrase, other: phrase.eqNullSafe(other),
    )
    suffix_pairs = neighbours.select(
        (F.array_position(F.array_append(phrase_matches, False), False) - 1)
        .cast("int")
        .alias("common"),
        (F.col("suffix.previous") == F.col("next_suffix.previous")).alias(
            "same_previous"
        ),
        F.array("suffix", "next_suffix").alias("pair"),
    )
    matched_suffixes = suffix_pairs.select(
        "common", "same_previous", F.inline(F.when(F.col("common") > 0, F.col("pair")))
    )

    before = F.col("before")
    lcp_length = F.col("common")
    window = search.phrasing.window
    last_contained_start = F.when(
        F.col("same_previous"), F.least("start", F.get("ends", lcp_length - 1) - window)
    )
    last_confirmed = F.greatest(last_contained_start, before - 1)
    last_candidate = F.least("start", F.get("ends", lcp_length) - 1 - window)
    return group_findings_by_document(
        matched_suffixes,
        windows(before, last_confirmed, settled=True),
        windows(last_confirmed + 1, last_candidate, settled=False),
    )


def _build_suffixes(runs: Ragged, window: int) -> pa.RecordBatch:
    """Build a ``SUFFIX_SCHEMA`` row for each phrase. Its prefix is empty if none of its windows fits in the run."""
    phrases, run_indices = runs.values, runs.owners()
    indices = np.arange(len(phrases))
    first_in_run = runs.offsets[run_indices]
    last_in_run = runs.offsets[run_indices + 1] - 1
    symbols = (phrases["hash"] >> np.uint64(1)).astype(np.int64)

    last_in_window = np.searchsorted(
        (run_indices << 32) + phrases["end"],
        (run_indices << 32) + phrases["start"] + window,
    )
    has_windows = phrases["after"][last_in_run] - phrases["before"] >= window
    lengths = np.where(
        has_windows, np.minimum(last_in_window, last_in_run) - indices + 1, 0
    )
    prefix_indices = concat_ranges(indices, lengths)
    offsets = lengths_to_offsets(lengths)
    ends = np.insert(phrases["after"][prefix_indices] + 1, offsets[:-1], phrases["end"])
    return pa.record_batch(
        {
            "string": pa.record_batch(
                {"doc": phrases["doc"], "start": phrases["start"][first_in_run]}
            ).to_struct_array(),
            "position": (indices - first_in_run).astype(np.int32),
            "symbol": symbols,
            "before": phrases["before"],
            "start": phrases["start"],
            "previous": pa.array(np.roll(symbols, 1), mask=changes(run_indices)),
            "prefix": pa.ListArray.from_arrays(offsets, symbols[prefix_indices]),
            "ends": pa.ListArray.from_arrays(lengths_to_offsets(lengths + 1), ends),
        }
    )
