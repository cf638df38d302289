"""Score every document with a self-attention language model trained on the corpus itself.

Texts are tokenized once. Training runs one epoch over the non-held-out tokens, split into a few stages:
each task trains the current model on its partition of the stage's documents, and Spark averages the
resulting parameters, weighted by token count. Only the fixed-size model is collected to the driver.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matinee.llm.arrays import Ragged, slice_batches
from matinee.llm.attention import AttentionModel, ModelSettings
from matinee.llm.corpus import row_key, utf8_bytes
from matinee.llm.encoding import EncodedBatch, map_encoded
from matinee.llm.unigrams import unigram_scores
from matinee.storage.scratch import materialize, materialized

# Documents are hashed into buckets, and each training stage uses the buckets between two adjacent bounds.
# Early stages are short because parameter averaging only works once the models are moving in the same direction.
STAGE_BOUNDS = (0, 1, 4, 16, 32)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    vocabulary: str,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Compute the log10 probability of each text and its end token, training on rows that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, the word counts and ``base_score`` from :func:`unigram_scores` as a
    baseline, and the attention model's ``score`` over ``n_subwords``. A null or empty text is scored as
    just the end token. Rows where ``held_out`` is null are used for training, and duplicate rows count
    once per occurrence. Without training data, all subwords are equally likely.
    """
    texts = docs.select(
        row_key(), F.coalesce(held_out, F.lit(False)).alias("held_out"), utf8_bytes()
    )
    scored_df = unigram_scores(texts).join(
        _compute_attention_scores(texts, vocabulary, settings), "key"
    )
    return scored_df.select("key.doc_id", *scored_df.columns[1:])


@materialized
def _compute_attention_scores(
    texts: DataFrame, vocabulary: str, settings: ModelSettings
) -> DataFrame:
    token_to_id = Tokenizer.from_file(vocabulary).get_vocab()
    eos_id = len(token_to_id)
    id_dtype = np.min_scalar_type(eos_id)

    def serialize_ids(
        encoded_batches: Iterator[EncodedBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids in encoded_batches:
            packed_ids = (
                Ragged(ids.values.astype(id_dtype), ids.offsets)
                .appended(eos_id)
                .to_binary()
            )
            yield batch.drop_columns("text").append_column("ids", packed_ids)

    passthrough_schema = texts.drop("text").schema.toDDL()
    encoded_df = materialize(
        map_encoded(
            texts, vocabulary, serialize_ids, f"{passthrough_schema}, ids binary"
        )
    )
    train_df = encoded_df.where(~F.col("held_out"))
    ids_sorted_by_token = np.array(
        [eos_id, *(token_to_id[token] for token in sorted(token_to_id))]
    )
    model = AttentionModel(
        _count_ids(train_df, id_dtype, eos_id + 1), ids_sorted_by_token, settings
    )
    bucket = F.pmod(F.xxhash64("key"), F.lit(STAGE_BOUNDS[-1]))
    for lower, upper in pairwise(STAGE_BOUNDS):
        _train(model, train_df.where((bucket >= lower) & (bucket < upper)), id_dtype)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            ids = Ragged.from_binary(batch["ids"], id_dtype)
            with_lengths = batch.drop_columns("ids").append_column(
                "n_subwords", pa.array(ids.lengths())
            )
            yield with_lengths.append_column(
                "score", pa.array(model.log_probabilities(ids) / np.log(10))
            )

    scores = encoded_df.mapInArrow(
        score_partition, f"{passthrough_schema}, n_subwords long, score double"
    )
    return scores.groupBy("key").agg(
        *[F.max(column).alias(column) for column in ("score", "n_subwords")]
    )


def _iter_id_batches(
    batches: Iterator[pa.RecordBatch], id_dtype: np.dtype
) -> Iterator[Ragged]:
    return (
        Ragged.from_binary(batch["ids"], id_dtype)
        for batch in slice_batches(batches, "ids")
    )


def _count_ids(
    encoded_df: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for ids in _iter_id_batches(batches, id_dtype):
            counts += np.bincount(ids.values, minlength=vocab_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = encoded_df.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(totals["id"].to_numpy(), totals["count"].to_numpy(), vocab_size)


def _train(model: AttentionModel, encoded_df: DataFrame, id_dtype: np.dtype) -> None:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters, n_tokens = model.trained(_iter_id_batches(batches, id_dtype))
        if n_tokens:
            yield pa.record_batch({"parameters": [parameters], "n_tokens": [n_tokens]})

    local_models = encoded_df.select("ids").mapInArrow(
        train_partition, "parameters array<float>, n_tokens long"
    )
    weighted_mean = F.sum(F.col("col").cast("double") * F.col("n_tokens")) / F.sum(
        "n_tokens"
    )
    means = (
        local_models.select("n_tokens", F.posexplode("parameters"))
        .groupBy("pos")
        .agg(weighted_mean.alias("mean"))
        .toArrow()
    )
    model.parameters[means["pos"].to_numpy()] = means["mean"].to_numpy()
