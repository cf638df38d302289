"""Near-duplicate detection with SimHash (Charikar, STOC 2002; Manku, Jain and Das Sarma, WWW 2007).

Fingerprints are deduplicated, bucketed so that every close pair shares at least one bucket, and
compared within each bucket using bit slicing. Each task emits one edge per connected fingerprint
rather than all pairs, and Spark computes the connected components of those edges.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.llm.arrays import Ragged, changes, concat_ranges, slice_batches
from matinee.llm.bit_slices import find_close_pairs
from matinee.llm.corpus import join_to_texts, row_key, utf8_bytes, row_struct
from matinee.llm.words import span_hashes, word_bounds
from matinee.operators.graphs import connected_components
from matinee.operators.skew import salted_join
from matinee.session import shuffle_partitions
from matinee.storage.scratch import materialize, materialized

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Target number of unrelated fingerprints per bucket. Oversized buckets are split into tiles.
BUCKET_SIZE = 512
TILE_SIZE = 1024

BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits in a long) and ``component_id`` for every row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id``
    is the smallest id in the connected component. Shingles are ASCII case-insensitive; a text shorter
    than ``shingle_words`` is a single shingle. Null texts and texts without words have fingerprint 0 and
    are matched normally. Rows with null ids are matched too, but ``component_id`` is null only if every
    id in the component is null.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row, the one with the smallest id, per group from :func:`find_near_duplicate_groups`."""
    leaders = (
        _assign_components(docs, shingle_words, max_distance)
        .where(F.col("key") == F.col("leader"))
        .select("key")
    )
    leader_rows = join_to_texts(
        docs.select(row_key(), row_struct()), leaders, "key", "left_semi"
    )
    numbered = leader_rows.withColumn(
        "copy", F.row_number().over(Window.partitionBy("key").orderBy("key"))
    )
    return numbered.where(F.col("copy") == 1).select("row.*")


@materialized
def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``, the key of its component's representative."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "A shingle needs a word, and the distance must be from 0 to 63."
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "fingerprint": compute_fingerprints(batch["text"], shingle_words),
                }
            )

    keyed = docs.select(row_key(), utf8_bytes())
    fingerprints = materialize(
        keyed.mapInArrow(
            fingerprint_batches, keyed.select("key").schema.add("fingerprint", "long")
        )
    )
    nulls_last = F.struct(F.col("key.doc_id").isNull(), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min_by("key", nulls_last).alias("key")
        )
    )

    edges = materialize(
        _find_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    component_members = materialize(
        distinct_fingerprints.join(components, "fingerprint")
    )
    leaders = component_members.groupBy("component").agg(
        F.min_by("key", nulls_last).alias("leader")
    )
    with_leaders = salted_join(
        component_members.drop("key"), leaders, "component", spread_by="fingerprint"
    )
    leader = F.coalesce("leader", "key").alias("leader")
    lookup = materialize(
        distinct_fingerprints.join(with_leaders, "fingerprint", "left").select(
            "fingerprint", leader
        )
    )
    return salted_join(fingerprints, lookup, "fingerprint", spread_by="key")


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the SimHash of each binary text. A bit is set if it is set in more than half of the shingle hashes."""
    normalized = Ragged.from_binary(
        pa.array(
            [b" ".join(text.lower().split()) for text in texts.to_pylist()], pa.binary()
        )
    )
    starts, ends, offsets = word_bounds(normalized)
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_words = concat_ranges(offsets[:-1], n_shingles)
    last_words = first_words + np.repeat(
        np.minimum(n_words, shingle_words) - 1, n_shingles
    )
    hashes = span_hashes(
        normalized.values, starts[first_words], ends[last_words], HASH_SEED
    )

    bin_offsets = np.repeat(256 * np.arange(len(texts)), n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > n_shingles[:, None], bitorder="little"
    ).view(np.int64)


def build_bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    Bits are assigned to groups round-robin, and a close pair differs in at most ``max_distance`` groups.
    More groups produce more masks, but each covers more bits, which keeps buckets small in a large corpus.
    """
    n_groups = max_distance + 1
    while n_groups < max_distance + 3 and n_fingerprints > BUCKET_SIZE * 2 ** (
        64 * (n_groups - max_distance) // n_groups
    ):
        n_groups += 1
    masks = [
        sum(1 << bit for bit in range(64) if bit % n_groups not in excluded_groups)
        for excluded_groups in combinations(range(n_groups), max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_edges(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (``source``, ``target``) fingerprint edges that yield the same connected components as all close pairs."""
    masks = build_bucket_masks(distinct_fingerprints.count(), max_distance)
    buckets = F.array(
        *[
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(F.lit(mask)))
            for mask in masks
        ]
    )
    bucketed = distinct_fingerprints.select(
        "fingerprint", F.explode(buckets).alias("bucket")
    )
    tile_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / TILE_SIZE).alias("tiles")
    )
    oversized_buckets = materialize(tile_counts.where(F.col("tiles") > 1))
    with_tile_counts = salted_join(
        bucketed, oversized_buckets, "bucket", "left", spread_by="fingerprint"
    ).fillna(1, ["tiles"])

    # Replicate rows so that every pair of tiles in a bucket is compared in one cell.
    own_tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    tiled = with_tile_counts.withColumn(
        "other_tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    )
    cell = F.xxhash64(
        "bucket", F.least(own_tile, "other_tile"), F.greatest(own_tile, "other_tile")
    ).alias("cell")
    cells = tiled.select(cell, "fingerprint").repartition(
        shuffle_partitions(distinct_fingerprints.sparkSession), "cell"
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(*batch, max_distance)
            for batch in _rebatch_by_cell(batches)
            if batch.size
        )

    return cells.sortWithinPartitions("cell").mapInArrow(
        find_partition_edges, "source long, target long"
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted cells and their fingerprints so that no cell is split across batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        pending = np.hstack(
            [pending, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(
            pending, [np.searchsorted(pending[0], pending[0, -1])]
        )
        yield complete
    yield pending


def _find_spanning_edges(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Run union-find on close pairs and return an edge from each non-root fingerprint to its root (the lowest index)."""
    bounds = np.append(np.flatnonzero(changes(cells)), len(cells))
    roots = np.arange(len(fingerprints))
    for left, right in find_close_pairs(
        fingerprints.view(np.uint64),
        np.repeat(bounds[1:], np.diff(bounds)),
        max_distance,
    ):
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    has_parent = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"source": fingerprints[has_parent], "target": fingerprints[roots[has_parent]]}
    )
