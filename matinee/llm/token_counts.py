"""Count a corpus's tokens, in total and after truncation to a context limit, from an exact length histogram.

A corpus of ``n`` tokens has fewer than ``sqrt(2 * n) + 1`` distinct document lengths, so the histogram
is small, and all downstream statistics are computed from it without rescanning the texts.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.llm.corpus import utf8_bytes
from matinee.llm.encoding import EncodedBatch, map_encoded
from matinee.storage.scratch import materialize

# Suffix sums are computed per length band first, so the single-partition window sees only one row per band.
LENGTHS_PER_BAND = 256


def length_histogram(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Return one row per distinct encoded length ``n_tokens``, with its ``n_documents`` and these aggregates:

    - ``documents_at_least`` and ``tokens_at_least``: totals over documents of this length or longer;
    - ``total_documents`` and ``total_tokens``: totals over all documents;
    - ``quantile``: the fraction of documents of this length or shorter;
    - ``truncated_tokens``: the tokens remaining if every document is truncated to this length.

    Every row is counted, including duplicates. Null and empty texts have length 0; no special tokens are added.
    """

    def count_tokens(
        encoded_batches: Iterator[EncodedBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"n_tokens": ids.lengths()}) for _, ids in encoded_batches
        )

    doc_lengths = map_encoded(
        docs.select(utf8_bytes()), vocabulary_path, count_tokens, "n_tokens long"
    )
    return _with_suffix_sums(
        materialize(
            doc_lengths.groupBy("n_tokens").agg(F.count("*").alias("n_documents"))
        )
    )


def _with_suffix_sums(counts: DataFrame) -> DataFrame:
    banded = counts.withColumns(
        {
            "band": F.floor(F.col("n_tokens") / LENGTHS_PER_BAND),
            "tokens": F.col("n_tokens") * F.col("n_documents"),
        }
    )
    descending_window = Window.orderBy(F.desc("band"))
    global_window = Window.partitionBy()
    band_totals = banded.groupBy("band").agg(
        F.sum("n_documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    band_offsets = band_totals.select(
        "band",
        *[
            (F.sum(metric).over(descending_window) - F.col(metric)).alias(
                f"{metric}_above"
            )
            for metric in ("documents", "tokens")
        ],
        *[
            F.sum(metric).over(global_window).alias(f"total_{metric}")
            for metric in ("documents", "tokens")
        ],
    )
    band_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    suffix_sums = banded.join(band_offsets, "band").select(
        "n_tokens",
        "n_documents",
        (F.col("documents_above") + F.sum("n_documents").over(band_window)).alias(
            "documents_at_least"
        ),
        (F.col("tokens_above") + F.sum("tokens").over(band_window)).alias(
            "tokens_at_least"
        ),
        "total_documents",
        "total_tokens",
    )
    cumulative_docs = (
        F.col("total_documents") - F.col("documents_at_least") + F.col("n_documents")
    )
    excess_tokens = F.col("tokens_at_least") - F.col("n_tokens") * F.col(
        "documents_at_least"
    )
    return suffix_sums.withColumns(
        {
            "quantile": cumulative_docs / F.col("total_documents"),
            "truncated_tokens": F.col("total_tokens") - excess_tokens,
        }
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count truncated documents (``documents_cut``) and remaining tokens (``truncated_tokens``) per ``context_limit``."""
    with_limits = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    exceeds_limit = F.col("n_tokens") > F.col("context_limit")
    n_long_docs, long_doc_tokens = (
        F.max(F.when(exceeds_limit, F.col(column)).otherwise(0))
        for column in ("documents_at_least", "tokens_at_least")
    )
    remaining_tokens = (
        F.max("total_tokens") - long_doc_tokens + n_long_docs * F.col("context_limit")
    )
    return with_limits.groupBy("context_limit").agg(
        n_long_docs.alias("documents_cut"), remaining_tokens.alias("truncated_tokens")
    )


def length_quantiles(histogram: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """For each ``fraction``, return the smallest ``n_tokens`` that at least that fraction of documents do not exceed."""
    decimal_fractions = F.array(
        *[F.lit(Decimal(str(fraction))) for fraction in fractions]
    )
    cumulative_docs = (
        F.col("total_documents") - F.col("documents_at_least") + F.col("n_documents")
    )
    with_fractions = histogram.withColumn("fraction", F.explode(decimal_fractions))
    candidates = with_fractions.where(
        cumulative_docs >= F.col("fraction") * F.col("total_documents")
    )
    return candidates.groupBy(F.col("fraction").cast("double").alias("fraction")).agg(
        F.min("n_tokens").alias("n_tokens")
    )
