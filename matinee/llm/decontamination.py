"""Detect benchmark contamination in documents, allowing for word substitutions.

A spaced seed is the hash of the words selected by a fixed mask at a given position. Documents and
benchmark items are joined on their seeds, and each candidate match is verified by comparing the
surrounding words. A fixed-size Bloom filter drops nearly all non-matching seeds before the join, so texts
are scanned once and never shuffled. Only built-in DataFrame functions are used; no Python runs on executors.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.corpus import join_to_texts, row_key, row_struct
from matinee.operators.skew import salted_join
from matinee.storage.scratch import materialize, materialized

WORD = r"[\p{L}\p{M}\p{N}]+"

# Texts are split into chunks of this size before exploding positions, so the full text is not copied to each row.
WORDS_PER_CHUNK = 128

# Maximum number of 64-bit cells in the Bloom filter of benchmark seeds. Each seed sets three bits in one cell.
FILTER_CELLS = 2**21


def _hashed_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: texts overlap if ``window`` consecutive words match with at most ``substitutions`` mismatches.

    In ``masks``, ``#`` marks a hashed word and ``-`` an ignored word. To rule out false negatives, for
    any set of substituted positions, some mask must fit in the window without hashing any of them.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("####--##", "##-#-###")

    def __post_init__(self):
        placements = [
            {shift + offset for offset in _hashed_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted_positions in combinations(
            range(self.window), self.substitutions
        ):
            if not any(
                hashed_positions.isdisjoint(substituted_positions)
                for hashed_positions in placements
            ):
                raise ValueError(
                    f"No mask finds a window with substitutions at {substituted_positions}."
                )

    @property
    def shortest_mask(self) -> int:
        return min(map(len, self.masks))

    @property
    def margin(self) -> int:
        """Maximum offset of a seed from the start of a window that contains it."""
        return self.window - self.shortest_mask


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the smallest matching ``item_id`` and ``n_hits`` for every row.

    Words are case-insensitive runs of letters and digits. ``n_hits`` counts distinct positions of verified
    seeds. If a window extends past either text, the missing words count as substitutions. Items too short
    to match that way must occur in full, and items shorter than every mask are ignored as insufficient evidence.
    Null and empty texts never match. Duplicate benchmark items do not affect the result.
    """
    joined = docs.select(row_key()).join(
        _find_contaminated(docs, benchmark, overlap), "key", "left"
    )
    n_hits = F.coalesce("n_hits", F.lit(0))
    return joined.select(
        "key.doc_id",
        (n_hits > 0).alias("contaminated"),
        "item_id",
        n_hits.alias("n_hits"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_benchmark_overlaps` flags as contaminated, preserving all columns."""
    keyed_docs = docs.select(row_key(), row_struct())
    return join_to_texts(
        keyed_docs, _find_contaminated(docs, benchmark, overlap), "key", "left_anti"
    ).select("row.*")


@materialized
def _find_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return ``key``, ``item_id`` and ``n_hits`` for rows with a verified overlap."""
    probes = materialize(_build_probes(benchmark, overlap))
    seeds = _explode_seeds(docs.select(row_key(), _tokenize_text()), overlap)
    candidates = salted_join(
        materialize(_prefilter_seeds(seeds, probes)), probes, "seed", spread_by="key"
    )
    compared = candidates.withColumn(
        "same", F.zip_with("context", "item_context", lambda left, right: left == right)
    )
    max_window_matches = F.array_max(
        F.transform(
            F.sequence(F.lit(1), F.lit(overlap.margin + 1)),
            lambda start: F.size(
                F.filter(
                    F.slice("same", start, overlap.window), lambda is_match: is_match
                )
            ),
        )
    )
    verified = compared.where(max_window_matches >= F.col("needed"))
    return verified.groupBy("key").agg(
        F.min("item_id").alias("item_id"), F.count_distinct("position").alias("n_hits")
    )


def _prefilter_seeds(seeds: DataFrame, probes: DataFrame) -> DataFrame:
    """Keep rows whose ``seed`` passes a Bloom filter built from ``probes``. A few false positives may remain."""
    cell = F.pmod("seed", F.lit(FILTER_CELLS)).alias("cell")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in (40, 48, 56)
        )
    )
    bloom_filter = F.broadcast(
        probes.groupBy(cell).agg(F.bit_or(bitmask).alias("bits"))
    )
    joined = seeds.select("*", cell).join(bloom_filter, "cell")
    return joined.where(bitmask.bitwiseAND(F.col("bits")) == bitmask).select(
        *seeds.columns
    )


def _build_probes(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return each distinct ``seed``, ``item_context`` and match threshold ``needed``, with its smallest ``item_id``."""
    items = benchmark.select("item_id", _tokenize_text())
    min_matches = F.least(
        F.size("words"), F.lit(overlap.window - overlap.substitutions)
    )
    seeds = _explode_seeds(
        items.withColumn("needed", min_matches), overlap
    ).withColumnRenamed("context", "item_context")
    return seeds.groupBy("seed", "item_context", "needed").agg(
        F.min("item_id").alias("item_id")
    )


def _tokenize_text() -> Column:
    return F.regexp_extract_all(
        F.lower(F.col("text").cast("string")), F.lit(WORD), 0
    ).alias("words")


def _pad_words(words: Column, overlap: OverlapConfig) -> Column:
    """Left-pad ``words`` with ``overlap.margin`` nulls so that a window can start before the text."""
    return F.concat(F.array_repeat(F.lit(None).cast("string"), overlap.margin), words)


def _seed_context(
    padded_words: Column, position: Column, overlap: OverlapConfig
) -> Column:
    """Return the words spanning all windows that can contain a seed at ``position``."""
    return F.slice(padded_words, position + 1, overlap.margin + overlap.window)


def _explode_seeds(texts: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Explode ``words`` into one row per ``position`` and mask, with its ``seed`` and ``context``."""
    other_columns = [column for column in texts.columns if column != "words"]
    padded = texts.select(
        *other_columns, _pad_words(F.col("words"), overlap).alias("padded")
    )
    min_size = overlap.margin + overlap.shortest_mask

    def build_chunk(start: Column) -> Column:
        words = F.slice(
            "padded", start + 1, WORDS_PER_CHUNK + overlap.margin + overlap.window
        )
        return F.struct(start.alias("first"), words.alias("stretch"))

    last_position = F.size("padded") - min_size
    chunk_starts = F.when(
        last_position >= 0, F.sequence(F.lit(0), last_position, F.lit(WORDS_PER_CHUNK))
    )
    chunks = padded.select(
        *other_columns, F.inline(F.transform(chunk_starts, build_chunk))
    )
    seed_offsets = F.explode(
        F.sequence(
            F.lit(0), F.least(F.size("stretch") - min_size, F.lit(WORDS_PER_CHUNK - 1))
        )
    )
    offset = F.col("offset")
    seeds = [
        F.xxhash64(
            F.lit(mask_idx),
            *[
                F.get("stretch", offset + (overlap.margin + i))
                for i in _hashed_offsets(mask)
            ],
        )
        for mask_idx, mask in enumerate(overlap.masks)
    ]
    return chunks.withColumn("offset", seed_offsets).select(
        *other_columns,
        (F.col("first") + offset).alias("position"),
        _seed_context(F.col("stretch"), offset, overlap).alias("context"),
        F.explode(F.array(*seeds)).alias("seed"),
    )
