"""Queries that run each operator on a source directory's tables with production settings.

Results are row-level. Texts and token ids are replaced by checksums so that runs are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.corpus import read_table
from matinee.llm.decontamination import find_benchmark_overlaps
from matinee.llm.encoding import get_vocabulary_path
from matinee.llm.lm_scoring import score_documents
from matinee.llm.packing import chunk_documents, pack_chunks
from matinee.llm.quality import evaluate_quality
from matinee.llm.simhash import find_near_duplicate_groups
from matinee.llm.substring_dedup import remove_repeated_words
from matinee.llm.suffix_dedup import remove_repeated_bytes
from matinee.llm.token_counts import length_histogram
from matinee.llm.token_store import read_token_store, write_token_store
from matinee.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from matinee.storage.scratch import scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 2

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def token_length_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the histogram of document token counts, with totals, quantiles and truncated totals per length."""
    return length_histogram(
        read_table(spark, source_dir, "documents"), get_vocabulary_path(BYTE_VOCABULARY)
    )


def addressable_token_ids(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each document's offset, length and checksum."""
    path = store_dir or scratch_path(spark, "tokens")
    write_token_store(
        read_table(spark, source_dir, "documents"),
        path,
        get_vocabulary_path(WORD_VOCABULARY),
        END_ID,
    )
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    return classify_urls(read_table(spark, source_dir, "pages"), URL_RULES)


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage."""
    return find_benchmark_overlaps(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )


def repeated_word_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeated 35-word sequences and return per-document counts and a checksum of the remaining text."""
    deduplicated = remove_repeated_words(read_table(spark, source_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def repeated_byte_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document counts and a checksum of the remaining bytes."""
    deduplicated = remove_repeated_bytes(read_table(spark, source_dir, "documents"))
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_report(read_table(spark, source_dir, "documents"))


def packing_report(docs: DataFrame) -> DataFrame:
    """Chunk and pack the documents, replacing each chunk's token ids with a checksum."""
    chunks = chunk_documents(docs, get_vocabulary_path(BYTE_VOCABULARY), END_ID)
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, source_dir, "documents"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's probability under language models trained on six sevenths of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(
        read_table(spark, source_dir, "documents"),
        held_out,
        get_vocabulary_path(BYTE_VOCABULARY),
    )
