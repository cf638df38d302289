"""Pack documents into as few training sequences as possible, splitting only those longer than a sequence.

The solver receives only the histogram of chunk lengths. Its solution becomes a small table of slots,
and each chunk is matched to a slot by its row number among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.arrays import Ragged, concat_ranges
from matinee.llm.corpus import doc_id, utf8_bytes, row_struct
from matinee.llm.cutting_stock import Pattern, pack_histogram
from matinee.llm.encoding import EncodedBatch, map_encoded
from matinee.operators.sequences import with_sequence_number
from matinee.storage.scratch import materialize

SEQUENCE_TOKENS = 1024

SLOT_COLUMNS = (
    "length",
    "first_number",
    "last_number",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame, vocabulary: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents into chunks with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    ``eos_id`` is appended to every document, so a null or empty text yields one chunk of length 1. A
    document longer than ``capacity`` is split into full chunks, with any remainder as the first chunk.
    """

    def split_into_chunks(
        encoded_batches: Iterator[EncodedBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, text_ids in encoded_batches:
            ids = text_ids.appended(eos_id)
            chunk_counts = -(-ids.lengths() // capacity)
            slack = -ids.lengths() % capacity
            doc_indices = np.repeat(np.arange(len(ids)), chunk_counts)
            chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            starts = np.maximum(chunk_indices * capacity - slack[doc_indices], 0)
            chunks = Ragged(
                ids.values,
                np.append(ids.offsets[doc_indices] + starts, len(ids.values)),
            )
            columns = {
                "piece": chunk_indices.astype(np.int32),
                "start": starts,
                "length": chunks.lengths(),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    **columns,
                    "ids": chunks.to_binary(),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_encoded(
        docs.select(doc_id(), utf8_bytes()), vocabulary, split_into_chunks, schema
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add a zero-based, gapless ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Every row gets a distinct position, including duplicates and rows with null ids. Other columns are
    preserved. Raises ``ValueError`` if any length is null or outside the range 1 to ``capacity``.
    """
    materialized_chunks = materialize(
        chunks.select("length", "doc_id", "piece", row_struct())
    )
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in materialized_chunks.groupBy(length_or_zero).count().collect():
        length_counts[length] = count
    if length_counts[0]:
        raise ValueError(
            f"{length_counts[0]} pieces are not from 1 to {capacity} tokens long."
        )

    # Safe to broadcast: the capacity bounds the number of solver patterns, and therefore slots.
    slots = F.broadcast(
        _build_slots(chunks.sparkSession, pack_histogram(length_counts))
    )
    row_number = F.col("sequence_number")
    numbered_chunks = with_sequence_number(
        materialized_chunks, ["length"], ["doc_id", "piece", F.xxhash64("row")]
    )
    assigned_chunks = numbered_chunks.join(slots, "length").where(
        row_number.between(F.col("first_number"), F.col("last_number"))
    )
    index_in_slot = row_number - F.col("first_number")
    per_sequence = F.col("per_sequence")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", index_in_slot, per_sequence
    )
    offset = F.col("first_offset") + index_in_slot % per_sequence * F.col("length")
    output_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return assigned_chunks.select(output_row.alias("row")).select("row.*")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, keeping the chunks' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    ).alias("ids")
    metadata_cols = [
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    ]
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", ids, *metadata_cols)
    )


def _build_slots(spark: SparkSession, pattern_counts: Counter[Pattern]) -> DataFrame:
    """Build one row per pattern and length, with its range of chunk numbers and its first sequence and offset."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, n_sequences in sorted(pattern_counts.items()):
        offset = 0
        for length, count in Counter(pattern).items():
            slots.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    assigned_counts[length] + count * n_sequences,
                    count,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += count * n_sequences
            offset += count * length
        sequence_id += n_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(SLOT_COLUMNS, columns))))
