"""Remove repeated word sequences using a compacted de Bruijn graph.

The graph's edges are the corpus's word k-mers. It is stored in sparse form (Ye et al., BMC
Bioinformatics 2012): the k-mers between consecutive anchor nodes form a single edge, called a phrase.
Edges that occur once are dropped. Joins then merge the rest into nonbranching paths and locate each
path's occurrences in the documents. A window inside one occurrence repeats in all the others.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.llm.arrays import Ragged, changes
from matinee.llm.corpus import doc_id
from matinee.llm.phrases import PhraseConfig
from matinee.llm.repeats import (
    RepeatSearch,
    group_findings_by_document,
    covered_length,
    windows,
)
from matinee.llm.words import hashed_words
from matinee.operators.skew import salted_join
from matinee.storage.scratch import materialize, materialized

WINDOW_WORDS = 35

# A step is one occurrence of a repeated edge in a document. It covers window starts ``lowest`` to ``highest``.
STEP_SCHEMA = "edge long, previous long, next long, doc long, start int, end int, lowest int, highest int"


def remove_repeated_words(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs at another position in any document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (word offsets) and ``text`` (the
    remaining words joined by single spaces) for every row. No words are removed from null, empty or
    short texts. Rows with the same id and text count as one document, not as repeats of each other.
    All other rows are distinct documents, even if their ids are equal or null.
    """

    @F.arrow_udf("struct<n_words: long, text: binary>")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        n_words, cleaned_texts = zip(
            *(
                _remove_spans(text.as_py(), text_spans.as_py())
                for text, text_spans in zip(texts, spans)
            )
        )
        return pa.record_batch(
            {"n_words": n_words, "text": pa.array(cleaned_texts, pa.binary())}
        ).to_struct_array()

    search = RepeatSearch(docs, PhraseConfig(window_words, 8, hashed_words))
    texts = search.beside_texts(
        _find_repeated_spans(docs, search), doc_id()
    ).withColumn("cut", remove_spans_udf("text", "spans"))
    cleaned_text = F.col("cut.text").cast("string").alias("text")
    return texts.select(
        "doc_id",
        "cut.n_words",
        covered_length("spans").alias("n_removed"),
        "spans",
        cleaned_text,
    )


def _remove_spans(text: bytes, spans: list[dict]) -> tuple[int, bytes]:
    words = text.split()
    gaps = zip(
        [0, *(span["end"] for span in spans)],
        [*(span["start"] for span in spans), len(words)],
    )
    return len(words), b" ".join(
        b" ".join(words[start:end]) for start, end in gaps if start < end
    )


@materialized
def _find_repeated_spans(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    return search.verified_spans(_findings(docs, search))


@materialized
def _findings(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    occurrences = _find_path_occurrences(
        materialize(search.map_recurring_runs(_build_steps, STEP_SCHEMA))
    )
    start = F.col("start")
    highest = F.col("highest")
    last_contained_start = F.col("end") - search.phrasing.window
    return group_findings_by_document(
        occurrences,
        windows(F.col("lowest"), F.least(start - 1, highest), settled=False),
        windows(start, last_contained_start, settled=True),
        windows(F.greatest(start, last_contained_start + 1), highest, settled=False),
    )


def _build_steps(runs: Ragged, window: int) -> pa.RecordBatch:
    phrases, run_indices = runs.values, runs.owners()
    edges = phrases["hash"].astype(np.int64)
    is_first = changes(run_indices)
    is_last = np.roll(is_first, -1)
    last_start_in_run = phrases["after"][runs.offsets[1:] - 1][run_indices] - window
    return pa.record_batch(
        {
            "edge": edges,
            "previous": pa.array(np.roll(edges, 1), mask=is_first),
            "next": pa.array(np.roll(edges, -1), mask=is_last),
            **{field: phrases[field] for field in ("doc", "start", "end")},
            "lowest": np.where(is_first, phrases["before"], phrases["start"]),
            "highest": np.where(
                is_last,
                last_start_in_run,
                np.minimum(last_start_in_run, np.roll(phrases["start"], -1) - 1),
            ),
        }
    )


def _find_path_endpoints(steps: DataFrame) -> DataFrame:
    """Return each ``edge`` that starts (``opens``) or ends (``closes``) a maximal nonbranching path.

    Two edges are merged if the first is always followed by the second and the second is always
    preceded by the first. A document that enters a path therefore traverses all of it.
    """

    def get_unique_neighbour(column: str) -> Column:
        is_constant = (F.count(column) == F.count("*")) & (
            F.min(column) == F.max(column)
        )
        return F.when(is_constant, F.min(column)).alias(column)

    edges = materialize(
        steps.groupBy("edge").agg(
            get_unique_neighbour("previous"), get_unique_neighbour("next")
        )
    )
    outgoing, incoming = (
        edges.select(*pair).toDF("tail", "head")
        for pair in (("edge", "next"), ("previous", "edge"))
    )
    merged_pairs = materialize(outgoing.join(incoming, ["tail", "head"]))
    with_neighbours = edges.join(
        merged_pairs.toDF("glued_before", "edge"), "edge", "left"
    ).join(merged_pairs.toDF("edge", "glued_after"), "edge", "left")
    flagged = with_neighbours.select(
        "edge",
        F.isnull("glued_before").alias("opens"),
        F.isnull("glued_after").alias("closes"),
    )
    return flagged.where("opens OR closes")


def _find_path_occurrences(steps: DataFrame) -> DataFrame:
    """Return the document and offsets of each occurrence of a full path, identified by its first ``edge``."""
    endpoint_steps = salted_join(
        steps.drop("previous", "next"),
        materialize(_find_path_endpoints(steps)),
        "edge",
        spread_by="doc",
    )
    doc_window = Window.partitionBy("doc").orderBy("start")

    def get_path_end_value(column: str) -> Column:
        return F.when(F.col("closes"), F.col(column)).otherwise(
            F.lead(column).over(doc_window)
        )

    return endpoint_steps.withColumns(
        {column: get_path_end_value(column) for column in ("end", "highest")}
    ).where("opens")
