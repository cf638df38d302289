"""Find text spans whose hash also occurs elsewhere in the corpus.

Each task first detects duplicates among its own records, then sends only one record per hash to that
hash's bucket as a probe. This avoids bucket skew, even if a passage appears in a third of all
documents. The local and global duplicates are then grouped by document.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matinee.llm.arrays import factorize
from matinee.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    unpack_records,
    map_buckets,
    pack_records,
)
from matinee.llm.words import mix64

RECORDS_PER_BATCH = 2**18


class ScanResult(NamedTuple):
    """The result of scanning a batch of texts. Records have at least the fields ``hash``, ``doc`` and ``start``."""

    candidates: np.ndarray
    # A second hash of each candidate's content. It selects the bucket, so duplicates must match on more than 64 bits.
    routes: np.ndarray
    # Records that are already known to be duplicates.
    known: np.ndarray


def find_recurring(
    df: DataFrame,
    scan: Callable[[Iterator[pa.RecordBatch]], Iterator[ScanResult]],
    dtype: np.dtype,
    n_buckets: int,
    combine: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Return the recurring records, packed and bucketed by document. A record may be emitted twice.

    ``combine`` can merge the matched records to reduce their number before the shuffle.
    """

    def pack_by_document(duplicates: np.ndarray) -> pa.RecordBatch:
        duplicates = combine(duplicates)
        return pack_records(
            duplicates, mix64(duplicates["doc"].astype(np.uint64)) % n_buckets
        )

    def find_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for candidates, routing_hashes, known_duplicates in _batch_scan_results(
            scan(batches)
        ):
            is_duplicate, unique_indices = _flag_duplicate_hashes(candidates)
            probes = pack_records(
                candidates.take(unique_indices),
                routing_hashes[unique_indices] % n_buckets,
            )
            duplicates = pack_by_document(
                np.concatenate([candidates.compress(is_duplicate), known_duplicates])
            )
            yield probes.append_column("is_probe", pa.repeat(True, probes.num_rows))
            yield duplicates.append_column(
                "is_probe", pa.repeat(False, duplicates.num_rows)
            )

    def find_global_duplicates(bucket: pa.Table) -> pa.RecordBatch:
        probes = unpack_records(bucket.filter(bucket["is_probe"]), dtype)
        duplicates = unpack_records(bucket.filter(pc.invert(bucket["is_probe"])), dtype)
        return pack_by_document(
            np.concatenate(
                [probes.compress(_flag_duplicate_hashes(probes)[0]), duplicates]
            )
        )

    # Sort to make batching deterministic. A task retried after executor loss must batch the same rows,
    # or its output would be inconsistent with what some buckets already received from the first attempt.
    packed = df.sortWithinPartitions("doc").mapInArrow(
        find_local_duplicates, f"{PACKED_RECORDS_SCHEMA}, is_probe boolean"
    )
    return map_buckets(packed, find_global_duplicates, PACKED_RECORDS_SCHEMA)


def _batch_scan_results(results: Iterator[ScanResult]) -> Iterator[ScanResult]:
    buffer, n_records = [], 0
    for result in results:
        buffer.append(result)
        n_records += len(result.candidates) + len(result.known)
        if n_records >= RECORDS_PER_BATCH:
            yield ScanResult(*map(np.concatenate, zip(*buffer)))
            buffer, n_records = [], 0
    if buffer:
        yield ScanResult(*map(np.concatenate, zip(*buffer)))


def _flag_duplicate_hashes(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of records whose hash occurs at another location, and the sorted indices of one record per hash."""
    unique_indices, codes = factorize(records["hash"].copy())
    location_differs = np.logical_or(
        *[
            records[field] != records[field][unique_indices][codes]
            for field in ("doc", "start")
        ]
    )
    has_multiple_locations = np.zeros(len(unique_indices), bool)
    has_multiple_locations[codes[location_differs]] = True
    return has_multiple_locations[codes], np.sort(unique_indices)
