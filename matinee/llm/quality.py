"""Quality filters that reject documents that are too short, repetitive or atypical for their language.

Each language's reference is built from all its documents that pass the base rules. It holds the median
proportion of each character class, which is robust to outliers, and the frequencies of the most common
words. A document's two histograms are compared with the reference by Jensen-Shannon distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.arrays import Ragged, slice_batches
from matinee.llm.corpus import doc_id, lookup_join, utf8_bytes, row_struct
from matinee.llm.text_profiles import CHARACTER_CLASSES, TextProfiles
from matinee.operators.ranking import top_k_per_group
from matinee.storage.scratch import materialize, materialized

QUALITY_RESULT_TYPE = """struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,
    base_failed: boolean, kept: boolean, class_distance: double, word_distance: double>"""

UNKNOWN_LANGUAGE = ""

# Feature ids for per-language counts. Ids >= 0 count documents by character class proportion, quantized to SHARE_STEPS.
WORD, ALL_WORDS, DOCUMENTS = -1, -2, -3
SHARE_STEPS = 2000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to be kept.

    Short texts deviate from their language through sampling noise, so histograms are only compared from a
    minimum length, and divergence may exceed the threshold by ``chance_allowance`` times the expected noise.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    common_words: int = 24
    min_common_share: float = 0.001
    min_reference_documents: int = 10
    min_chars_to_compare: int = 100
    min_words_to_compare: int = 50
    max_class_distance: float = 0.2
    max_word_distance: float = 0.22
    chance_allowance: float = 1.5

    def fail_base(self, profiles: TextProfiles) -> np.ndarray:
        is_repetitive = (
            100 * profiles.n_repeat_words > self.max_repeat_percent * profiles.n_words
        )
        return (profiles.n_words < self.min_words) | is_repetitive


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id`` and the ``QUALITY_RESULT_TYPE`` fields (counts, distances, ``base_failed``, ``kept``) for every row.

    Null and empty texts have no words and fail the base rules. A distance is null, and is ignored,
    if the text is too short to compare or its ``lang`` has too few documents to build a reference.
    Rows without a language share one reference and are compared by character classes only.
    """
    return _with_quality_results(docs, doc_id(), rules).select("doc_id", "judgement.*")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, with all their original columns."""
    return (
        _with_quality_results(docs, row_struct(), rules)
        .where("judgement.kept")
        .select("row.*")
    )


def jensen_shannon_divergence(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Compute the divergence in bits between each row of counts and a reference histogram. The distance is its square root."""
    observed = counts / counts.sum(axis=1, keepdims=True)
    expected = reference / reference.sum()

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    return np.maximum(
        entropy((observed + expected) / 2)
        - (entropy(observed) + entropy(expected)) / 2,
        0,
    )


@materialized
def language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a ``reference`` for each ``lang`` with its character ``classes``, common ``words`` and ``word_counts``.

    The last entry of ``word_counts`` is the total for all other words.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if count_batches := [
                counts
                for sub_batch in slice_batches([batch])
                for counts in _count_features(sub_batch, rules)
            ]:
                grouped = pa.Table.from_batches(count_batches).group_by(
                    ["lang", "feature", "value"], use_threads=False
                )
                yield from grouped.aggregate([("count", "sum")]).rename_columns(
                    {"count_sum": "count"}
                ).to_batches()

    partial_counts = docs.select(_language_column(), utf8_bytes()).mapInArrow(
        count_partition, "lang string, feature long, value long, count long"
    )
    feature_counts = materialize(
        partial_counts.groupBy("lang", "feature", "value").agg(
            F.sum("count").alias("count")
        )
    )
    feature, count = F.col("feature"), F.col("count")

    median = F.percentile("value", 0.5, count).cast("long").alias("count")
    medians = (
        feature_counts.where(feature >= 0)
        .groupBy("lang", "feature", feature.alias("value"))
        .agg(median)
    )
    totals = materialize(
        feature_counts.where(feature == ALL_WORDS).select("lang", count.alias("total"))
    )
    word_counts = lookup_join(
        feature_counts.where(feature == WORD),
        totals,
        "lang",
        "inner",
        row_bytes=256,
        spread_by="value",
    )
    common_words = word_counts.where(
        count >= F.col("total") * rules.min_common_share
    ).drop("total")
    top_words = top_k_per_group(
        common_words, ["lang"], [count.desc(), "value"], rules.common_words
    )
    entries = (
        feature_counts.where(feature < WORD)
        .unionByName(medians)
        .unionByName(top_words.drop("ranked"))
    )

    def collect_sorted(condition: Column) -> Column:
        return F.array_sort(
            F.collect_list(F.when(condition, F.struct("value", "count")))
        )

    n_other_words = F.sum(
        F.when(feature == ALL_WORDS, count).when(feature == WORD, -count)
    )
    reference = F.struct(
        collect_sorted(feature >= 0)["count"].alias("classes"),
        collect_sorted(feature == WORD)["value"].alias("words"),
        F.array_append(collect_sorted(feature == WORD)["count"], n_other_words).alias(
            "word_counts"
        ),
    )
    n_documents = F.sum(F.when(feature == DOCUMENTS, count)).alias("n_documents")
    references = entries.groupBy("lang").agg(reference.alias("reference"), n_documents)
    return references.where(F.col("n_documents") >= rules.min_reference_documents)


def _language_column() -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
        "lang"
    )


def _iter_language_masks(languages: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    encoded = languages.dictionary_encode()
    indices = encoded.indices.to_numpy()
    return (
        (language, indices == index)
        for index, language in enumerate(encoded.dictionary.to_pylist())
    )


def _count_features(
    batch: pa.RecordBatch, rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    """Yield the ``count`` per ``lang``, ``feature`` and ``value`` for rows that pass the base rules."""
    profiles = TextProfiles(Ragged.from_binary(batch["text"]))
    doc_indices, word_keys = profiles.short_words()
    passes_base = ~rules.fail_base(profiles) & (profiles.n_words > 0)
    for language, language_mask in _iter_language_masks(batch["lang"]):
        doc_mask = language_mask & passes_base
        class_bins = (
            SHARE_STEPS
            * profiles.class_counts[doc_mask]
            // profiles.n_chars[doc_mask, None]
        )
        features = {
            WORD: np.unique(word_keys[doc_mask[doc_indices]], return_counts=True),
            ALL_WORDS: ([0], [profiles.n_words[doc_mask].sum()]),
            DOCUMENTS: ([0], [doc_mask.sum()]),
            **{
                class_id: np.unique(bins, return_counts=True)
                for class_id, bins in enumerate(class_bins.T)
            },
        }
        values, counts = zip(*features.values())
        feature_ids = np.repeat(list(features), list(map(len, values)))
        columns = {
            "feature": feature_ids,
            "value": np.concatenate(values),
            "count": np.concatenate(counts),
        }
        yield pa.record_batch(
            {"lang": pa.repeat(language, len(feature_ids)), **columns}
        )


def _with_quality_results(
    docs: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    @F.arrow_udf(QUALITY_RESULT_TYPE)
    def evaluate_udf(text: pa.Array, lang: pa.Array, reference: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": text, "lang": lang, "reference": reference})
        return pa.concat_arrays(
            [_evaluate_batch(sub_batch, rules) for sub_batch in slice_batches([batch])]
        )

    texts = docs.select(passthrough_col, _language_column(), utf8_bytes())
    references = language_references(docs, rules)
    row_bytes = 8 * (len(CHARACTER_CLASSES) + 2 * rules.common_words) + 256
    joined_df = lookup_join(
        texts, references, "lang", "left", row_bytes=row_bytes, spread_by="text"
    )
    return joined_df.withColumn("judgement", evaluate_udf("text", "lang", "reference"))


def _evaluate_batch(batch: pa.RecordBatch, rules: QualityRules) -> pa.StructArray:
    profiles = TextProfiles(Ragged.from_binary(batch["text"]))
    base_failed = rules.fail_base(profiles)
    keep_mask = ~base_failed
    class_distance, word_distance = np.full((2, batch.num_rows), np.nan)

    def apply_distance_check(
        mask: np.ndarray, counts: np.ndarray, expected: list[int], max_distance: float
    ) -> np.ndarray:
        divergence = jensen_shannon_divergence(counts[mask], np.array(expected))
        sampling_noise = (len(expected) - 1) / (
            8 * np.log(2) * counts[mask].sum(axis=1)
        )
        keep_mask[mask] &= (
            divergence <= max_distance**2 + rules.chance_allowance * sampling_noise
        )
        return np.sqrt(divergence)

    doc_indices, word_keys = profiles.short_words()
    for language, language_mask in _iter_language_masks(batch["lang"]):
        reference = batch["reference"][int(language_mask.argmax())].as_py()
        if reference is None:
            continue
        doc_mask = language_mask & (profiles.n_chars >= rules.min_chars_to_compare)
        class_distance[doc_mask] = apply_distance_check(
            doc_mask,
            profiles.class_counts,
            reference["classes"],
            rules.max_class_distance,
        )
        if language != UNKNOWN_LANGUAGE and reference["words"]:
            doc_mask = language_mask & (profiles.n_words >= rules.min_words_to_compare)
            word_mask = doc_mask[doc_indices]
            counts = _build_word_histograms(
                doc_indices[word_mask],
                word_keys[word_mask],
                np.array(reference["words"]),
                profiles.n_words,
            )
            word_distance[doc_mask] = apply_distance_check(
                doc_mask, counts, reference["word_counts"], rules.max_word_distance
            )

    columns = {
        "n_words": profiles.n_words,
        "word_chars": profiles.word_chars,
        "n_symbols": profiles.n_symbols,
        "n_dup_lines": profiles.count_duplicate_lines(),
        "n_repeat_words": profiles.n_repeat_words,
        "base_failed": base_failed,
        "kept": keep_mask,
        "class_distance": pa.array(class_distance, from_pandas=True),
        "word_distance": pa.array(word_distance, from_pandas=True),
    }
    return pa.record_batch(columns).to_struct_array()


def _build_word_histograms(
    doc_indices: np.ndarray,
    word_keys: np.ndarray,
    common_words: np.ndarray,
    n_words: np.ndarray,
) -> np.ndarray:
    """Count each of the sorted ``common_words`` per document, with a final column for all other words."""
    bin_indices = np.searchsorted(common_words[:-1], word_keys)
    flat_indices = (doc_indices * len(common_words) + bin_indices)[
        common_words[bin_indices] == word_keys
    ]
    counts = np.bincount(
        flat_indices, minlength=len(n_words) * len(common_words)
    ).reshape(-1, len(common_words))
    return np.column_stack([counts, n_words - counts.sum(axis=1)])
