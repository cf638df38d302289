"""Shuffle many small NumPy records by packing each task's records into one binary value per bucket."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matinee.llm.arrays import Ragged, changes

PACKED_RECORDS_SCHEMA = "bucket long, records binary"


def pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one ``PACKED_RECORDS_SCHEMA`` row per bucket, preserving their order for better compression."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(changes(buckets[order]))
    packed = Ragged(records.take(order), np.append(starts, len(records))).to_binary()
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int64), "records": packed}
    )


def unpack_records(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    return Ragged.from_binary(table["records"].combine_chunks(), dtype).values


def map_buckets(
    packed_df: DataFrame, func: Callable[[pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """Group packed records by bucket and apply ``func`` to each group."""
    return packed_df.groupBy("bucket").applyInArrow(
        lambda group: pa.table(func(group)), schema
    )
