"""Pipeline that turns raw documents into packed training sequences.

Cheap filters run first to reduce the input to the expensive stages. Near-duplicate removal must run
before repeated-passage removal, which would otherwise delete every copy of a duplicated document.

    spark-submit corpus_pipeline.py SOURCE_DIR OUTPUT_DIR
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.corpus import read_table
from matinee.llm.decontamination import drop_contaminated
from matinee.llm.encoding import get_vocabulary_path
from matinee.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from matinee.llm.quality import filter_by_quality
from matinee.llm.queries import BYTE_VOCABULARY, END_ID, packing_report
from matinee.llm.simhash import drop_near_duplicates
from matinee.llm.suffix_dedup import (
    WINDOW_BYTES,
    ShortRepeatLimits,
    remove_repeated_passages,
)
from matinee.session import build_session
from matinee.storage.scratch import materialized

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Treat repeats of more than 50 words as copied passages, and shorter ones as boilerplate or quotations.
# A passage must fill the window to be detected; 51 three-letter words are enough.
BOILERPLATE_PHRASE = ShortRepeatLimits(max_words=50, max_bytes=WINDOW_BYTES - 1)
PASSAGE_WINDOW_BYTES = 200


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or atypical for their language."""
    return filter_by_quality(docs)


def simhash_near_dedup(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def suffix_array_dedup(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Remove repeated passages of over 50 words or at least 400 bytes, and drop documents left empty."""
    deduplicated = remove_repeated_passages(
        docs, PASSAGE_WINDOW_BYTES, spared=BOILERPLATE_PHRASE
    )
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def best_fit_packing(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return packing_report(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(
    spark: SparkSession, source_dir: str, stages: Sequence[tuple[str, Stage]] = STAGES
) -> DataFrame:
    """Apply the stages to ``documents`` in order, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in stages:
        docs = materialized(partial(stage, spark))(docs, source_dir)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the tokenized training sequences instead of the packing report."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "source_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    docs = run(build_session(), args.source_dir, STAGES[:-1])
    packed_chunks = pack_chunks(
        chunk_documents(docs, get_vocabulary_path(BYTE_VOCABULARY), END_ID)
    )
    assemble_sequences(packed_chunks).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
