"""The first and last stages shared by both repeated-window searches.

The first stage finds runs of recurring phrases, since a window can only repeat within such a run. Each
search then matches whole phrases with its own algorithm, which confirms the windows inside a match.
Windows that extend past a match remain candidates. The last stage verifies them individually so that
span boundaries are exact.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.arrays import Ragged, changes, concat_ranges, slice_batches
from matinee.llm.corpus import doc_id, join_to_texts, utf8_bytes
from matinee.llm.parcels import unpack_records, map_buckets
from matinee.llm.phrases import (
    PHRASE_DTYPE,
    SegmentedTexts,
    PhraseConfig,
    group_phrase_runs,
)
from matinee.llm.recurrence import ScanResult, find_recurring

# One bucket is allocated per this many bytes of text, so bucket size does not grow with the corpus.
TEXT_BYTES_PER_BUCKET = 2**22

SPAN_DTYPE = np.dtype(
    [("hash", "<u8"), ("start", "<i4"), ("length", "<i4"), ("doc", "<i8")]
)
SPANS_TYPE = "array<struct<start: int, end: int>>"


def windows(first: Column, last: Column, *, settled: bool) -> Column:
    """Build a finding for window starts ``first`` to ``last``: confirmed repeats if ``settled``, else candidates."""
    return F.struct(
        first.alias("first"), last.alias("last"), F.lit(settled).alias("settled")
    )


def group_findings_by_document(occurrences: DataFrame, *findings: Column) -> DataFrame:
    """Collect the non-empty ``findings``, built with :func:`windows`, for each ``doc`` in ``occurrences``."""
    exploded = occurrences.select(
        "doc", F.explode(F.array(*findings)).alias("finding")
    ).where("finding.first <= finding.last")
    return (
        exploded.repartition("doc")
        .groupBy("doc")
        .agg(F.collect_list("finding").alias("findings"))
    )


class RepeatSearch:
    """A search for repeated windows in ``docs``. Rows with the same id and text count as one document."""

    def __init__(self, docs: DataFrame, phrase_config: PhraseConfig):
        sizes = docs.select(doc_id(), F.length(utf8_bytes()).alias("n_bytes"))
        n_rows, n_ids, n_bytes = sizes.agg(
            F.count("*"), F.count_distinct("doc_id"), F.sum("n_bytes")
        ).first()
        self.phrasing = phrase_config
        self.docs = docs
        self._doc = (
            doc_id() if n_ids == n_rows else F.xxhash64(doc_id(), utf8_bytes())
        ).alias("doc")
        self._n_buckets = (n_bytes or 0) // TEXT_BYTES_PER_BUCKET + 1

    def map_recurring_runs(
        self, func: Callable[[Ragged, int], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Call ``func`` with the runs of recurring ``PHRASE_DTYPE`` records of whole documents and the window length."""
        phrase_config = self.phrasing

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[ScanResult]:
            for batch in slice_batches(batches):
                phrases = SegmentedTexts(batch, phrase_config).phrases()
                yield ScanResult(phrases, phrases["hash"], phrases[:0])

        def process_bucket(bucket: pa.Table) -> pa.RecordBatch:
            return func(
                group_phrase_runs(
                    unpack_records(bucket, PHRASE_DTYPE), phrase_config.window
                ),
                phrase_config.window,
            )

        texts = self.docs.select(self._doc, utf8_bytes())
        return map_buckets(
            find_recurring(texts, scan, PHRASE_DTYPE, self._n_buckets),
            process_bucket,
            schema,
        )

    def verified_spans(self, findings: DataFrame) -> DataFrame:
        """Verify the output of :func:`group_findings_by_document` and return the maximal repeated ``spans`` per ``doc``."""
        phrase_config = self.phrasing

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[ScanResult]:
            return (
                _scan_windows(batch, phrase_config) for batch in slice_batches(batches)
            )

        texts = join_to_texts(
            self.docs.select(self._doc, utf8_bytes()), findings, "doc", "left"
        )
        repeated_spans = find_recurring(
            texts, scan, SPAN_DTYPE, self._n_buckets, _merge_spans
        )
        return map_buckets(
            repeated_spans, _group_spans_by_document, f"doc long, spans {SPANS_TYPE}"
        )

    def beside_texts(self, spans: DataFrame, passthrough_col: Column) -> DataFrame:
        """Return ``passthrough_col``, the binary ``text`` and the (possibly empty) ``spans`` for every input row."""
        joined = join_to_texts(
            self.docs.select(self._doc, passthrough_col, utf8_bytes()),
            spans,
            "doc",
            "left",
        )
        return joined.withColumn(
            "spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))
        ).drop("doc")


def _scan_windows(batch: pa.RecordBatch, phrase_config: PhraseConfig) -> ScanResult:
    """Build a ``SPAN_DTYPE`` record for each candidate window and each run of confirmed windows."""
    texts = SegmentedTexts(batch, phrase_config)
    findings = batch["findings"].flatten()
    text_starts = texts.symbols.offsets[
        pc.list_parent_indices(batch["findings"]).to_numpy()
    ]
    firsts, lasts = (
        text_starts + findings.field(name).to_numpy() for name in ("first", "last")
    )
    settled = findings.field("settled").to_numpy(zero_copy_only=False)

    def build_spans(
        starts: np.ndarray, lengths: np.ndarray | int, hashes: np.ndarray | int
    ) -> np.ndarray:
        records = np.empty(len(starts), SPAN_DTYPE)
        text_indices = texts.owners_of(starts)
        records["hash"], records["length"] = hashes, lengths
        records["doc"], records["start"] = (
            texts.docs[text_indices],
            starts - texts.symbols.offsets[text_indices],
        )
        return records

    bare_firsts, bare_lasts = texts.bare_windows()
    starts, ends = _merge_intervals(
        np.append(firsts[~settled], bare_firsts),
        np.append(lasts[~settled], bare_lasts) + 1,
    )
    hashes, routing_hashes = texts.hash_windows(starts, ends - starts)
    confirmed_spans = build_spans(
        firsts[settled], (lasts - firsts)[settled] + phrase_config.window, 0
    )
    return ScanResult(
        build_spans(concat_ranges(starts, ends - starts), phrase_config.window, hashes),
        routing_hashes,
        confirmed_spans,
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent ``SPAN_DTYPE`` records and return them sorted by document and start."""
    docs, doc_indices = np.unique(spans["doc"], return_inverse=True)
    starts = doc_indices << 32 | spans["start"]
    starts, ends = _merge_intervals(starts, starts + spans["length"])
    merged = np.zeros(len(starts), SPAN_DTYPE)
    merged["doc"], merged["start"], merged["length"] = (
        docs[starts >> 32],
        starts & 0xFFFFFFFF,
        ends - starts,
    )
    return merged


def _group_spans_by_document(bucket: pa.Table) -> pa.RecordBatch:
    spans = _merge_spans(unpack_records(bucket, SPAN_DTYPE))
    doc_offsets = np.flatnonzero(changes(spans["doc"]))
    bounds = pa.record_batch(
        {"start": spans["start"], "end": spans["start"] + spans["length"]}
    ).to_struct_array()
    span_lists = pa.ListArray.from_arrays(np.append(doc_offsets, len(spans)), bounds)
    return pa.record_batch({"doc": spans["doc"][doc_offsets], "spans": span_lists})


def covered_length(spans: str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
