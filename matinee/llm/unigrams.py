"""Text scoring with an add-one smoothed word unigram model trained on the corpus itself.

The vocabulary grows with the corpus, so it is never broadcast. Word counts are pre-aggregated per block
of documents, shuffled to hash buckets to be summed, and sent back to the blocks as corpus-wide counts.
Each word produces one record per block, regardless of its frequency.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.arrays import Ragged, factorize, lengths_to_offsets, slice_batches
from matinee.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    unpack_records,
    map_buckets,
    pack_records,
)
from matinee.llm.words import hashed_words, lower_ascii
from matinee.storage.scratch import materialize, materialized

BLOCK_BYTES = 2**22

WORD_COUNT_DTYPE = np.dtype([("hash", "<u8"), ("count", "<i8"), ("block", "<i4")])
END_OF_TEXT = 0


@materialized
def unigram_scores(texts: DataFrame) -> DataFrame:
    """Replace the binary ``text`` column with token counts and the text's log10 probability, ``base_score``.

    The model is trained on rows where ``held_out`` is false. Tokens are ASCII-lowercased words plus one
    end-of-text token. A token has probability ``(c + 1) / (N + V + 1)``, where ``c`` is its training count,
    ``N`` (``train_tokens``) is the number of training tokens and ``V`` is the training vocabulary size.
    ``n_known`` is how many of a row's ``n_tokens`` are in the training vocabulary.
    """
    n_blocks = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    blocks = texts.withColumn(
        "bucket", F.pmod(F.xxhash64(*texts.columns), F.lit(n_blocks))
    )

    def count_block_words(block: pa.Table) -> pa.RecordBatch:
        tokens, vocabulary = _encode_tokens(block)
        is_training = np.repeat(~block["held_out"].to_numpy(), tokens.lengths())
        records = np.empty(len(vocabulary), WORD_COUNT_DTYPE)
        records["hash"], records["block"] = vocabulary, block["bucket"][0].as_py()
        records["count"] = np.bincount(
            tokens.values[is_training], minlength=len(vocabulary)
        )
        return pack_records(records, vocabulary % n_blocks)

    global_counts = map_buckets(
        map_buckets(blocks, count_block_words, PACKED_RECORDS_SCHEMA),
        _aggregate_word_counts,
        PACKED_RECORDS_SCHEMA,
    )
    schema = (
        texts.drop("text").schema.toDDL()
        + ", n_tokens long, n_known long, log_counts double, kinds double"
    )
    text_stats = materialize(
        blocks.groupBy("bucket")
        .cogroup(global_counts.groupBy("bucket"))
        .applyInArrow(_score_block, schema)
    )

    train_totals = (
        text_stats.where(~F.col("held_out"))
        .agg(F.sum("n_tokens"), F.sum("kinds"))
        .first()
    )
    n_train_tokens, vocab_size = (round(total or 0) for total in train_totals)
    base_score = F.col("log_counts") - F.col("n_tokens") * F.log10(
        F.lit(n_train_tokens + vocab_size + 1)
    )
    scored = text_stats.withColumns(
        {"train_tokens": F.lit(n_train_tokens).cast("long"), "base_score": base_score}
    )
    return scored.drop("log_counts", "kinds")


def _encode_tokens(block: pa.Table) -> tuple[Ragged, np.ndarray]:
    """Return each text's tokens as vocabulary indices, and the block's vocabulary as sorted hashes."""
    chunks = [
        hashed_words(lower_ascii(Ragged.from_binary(batch["text"]))).appended(
            END_OF_TEXT
        )
        for batch in slice_batches(block.to_batches())
    ]
    hashes = np.concatenate([chunk.values for chunk in chunks])
    unique_indices, codes = factorize(hashes)
    return (
        Ragged(
            codes,
            lengths_to_offsets(np.concatenate([chunk.lengths() for chunk in chunks])),
        ),
        hashes[unique_indices],
    )


def _aggregate_word_counts(bucket: pa.Table) -> pa.RecordBatch:
    records = unpack_records(bucket, WORD_COUNT_DTYPE).copy()
    _, codes = factorize(records["hash"])
    records["count"] = np.bincount(codes, records["count"])[codes]
    return pack_records(records, records["block"])


def _score_block(block: pa.Table, answers: pa.Table) -> pa.Table:
    tokens, _ = _encode_tokens(block)
    records = unpack_records(answers, WORD_COUNT_DTYPE)
    counts = records["count"][factorize(records["hash"])[0]]
    # Each of a word's c occurrences contributes 1/c, so the sum over the training texts is the vocabulary size V.
    inverse_counts = 1 / np.maximum(counts, 1)
    token_stats = {
        "n_known": np.minimum(counts, 1),
        "log_counts": np.log10(counts + 1),
        "kinds": inverse_counts,
    }
    text_stats = block.drop_columns(["text", "bucket"]).append_column(
        "n_tokens", [tokens.lengths()]
    )
    for name, values in token_stats.items():
        text_stats = text_stats.append_column(
            name, [np.add.reduceat(values[tokens.values], tokens.offsets[:-1])]
        )
    return text_stats
