"""Distributed suffix sorting for many strings, using the difference cover {1, 2} modulo 3 (DC3).

Implements the algorithm of Kärkkäinen, Sanders and Burkhardt (JACM 2006) with Spark sorts and one row
per position. Suffixes at two of every three positions are sampled. Their leading triples are sorted and
given order-preserving ids, and the resulting id strings are sorted recursively. Any two suffixes can then
be compared by at most two symbols and the rank of a sampled suffix, so the rest can be merged in.

Positions are never renumbered: each recursion level triples the stride between symbols instead.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.operators.skew import salted_join
from matinee.storage.scratch import materialize, materialized

POSITION_COLUMNS = ["string", "position"]
TRIPLE_COLUMNS = ["first", "second", "third"]

# Pads the end of a string and sorts before every symbol and rank.
END_SENTINEL = -(2**63)


@materialized
def suffix_ranks(symbols: DataFrame, depth: int, stride: int = 1) -> DataFrame:
    """Compute the suffix ``rank`` for each ``string`` and ``position`` from the long column ``symbol``.

    Positions must be consecutive within a string. Ranks order suffixes by at least their first ``depth``
    symbols; suffixes that tie on that prefix are ordered arbitrarily and may share a rank.
    """
    triple_cols = [
        _lead_or_sentinel("symbol", offset, stride).alias(name)
        for offset, name in enumerate(TRIPLE_COLUMNS)
    ]
    residue = (F.floor(F.col("position") / stride) % 3).cast("int").alias("residue")
    triples = materialize(symbols.select(*POSITION_COLUMNS, residue, *triple_cols))

    sample = triples.where(F.col("residue") > 0)
    sorted_triples = sample.select(*TRIPLE_COLUMNS).distinct().orderBy(*TRIPLE_COLUMNS)
    triple_ids = materialize(
        sorted_triples.withColumn("symbol", F.monotonically_increasing_id())
    )
    reduced_symbols = salted_join(
        sample, triple_ids, TRIPLE_COLUMNS, spread_by=F.struct(*POSITION_COLUMNS)
    ).select(*POSITION_COLUMNS, "symbol")
    if depth <= 3 or triple_ids.count() == sample.count():
        sample_ranks = reduced_symbols.withColumnRenamed("symbol", "rank")
    else:
        sample_ranks = suffix_ranks(reduced_symbols, ceil(depth / 3), 3 * stride)
    return _merge_suffix_ranks(
        triples.join(sample_ranks, POSITION_COLUMNS, "left"), stride
    )


def _lead_or_sentinel(column: str, offset: int, stride: int) -> Column:
    stride_window = Window.partitionBy("string", F.col("position") % stride).orderBy(
        "position"
    )
    return (
        F.coalesce(F.lead(column, offset).over(stride_window), F.lit(END_SENTINEL))
        if offset
        else F.col(column)
    )


def _merge_suffix_ranks(suffixes: DataFrame, stride: int) -> DataFrame:
    """Rank all suffixes, given each sampled suffix's ``rank`` within the sample.

    No single sort key covers all three residues, but every pair has one. Merge ``r`` sorts residue ``r``
    (flagged ``is_host``) together with the next residue. A suffix's rank is the number of preceding entries
    in its own residue's merge, plus the number of preceding ``is_host`` entries in its other merge.
    """
    padding = F.lit(END_SENTINEL)
    sort_keys = [
        (F.col("first"), F.col("second_rank"), padding),
        (F.col("rank"), padding, padding),
        (F.col("first"), F.col("second"), F.col("third_rank")),
    ]
    with_lead_ranks = suffixes.withColumns(
        {
            "second_rank": _lead_or_sentinel("rank", 1, stride),
            "third_rank": _lead_or_sentinel("rank", 2, stride),
        }
    )
    merge_id = F.col("merge")
    entries = with_lead_ranks.withColumn(
        "merge", F.explode(F.array("residue", (F.col("residue") + 2) % 3))
    ).select(
        "merge",
        *[
            F.array(*key_by_merge)[merge_id].alias(f"key_{index}")
            for index, key_by_merge in enumerate(zip(*sort_keys))
        ],
        *POSITION_COLUMNS,
        (merge_id == F.col("residue")).alias("is_host"),
    )
    # Include the position columns in the sort order to spread equal keys across partitions.
    sort_cols = entries.columns[:-1]
    sorted_entries = (
        entries.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("merge", *POSITION_COLUMNS, "is_host")
    )
    local_counts = materialize(
        sorted_entries.mapInArrow(
            _count_in_slice, sorted_entries.schema.toDDL() + ", slice long, before long"
        )
    )

    # Small enough to broadcast: at most three rows per sort partition.
    partition_sizes = local_counts.groupBy("merge", "slice").agg(
        F.count("*").alias("entries"), F.count_if("is_host").alias("hosts")
    )
    cumulative_window = Window.partitionBy("merge").orderBy("slice")
    partition_offsets = partition_sizes.withColumns(
        {
            name: F.sum(name).over(cumulative_window) - F.col(name)
            for name in ("entries", "hosts")
        }
    )
    n_preceding = F.col("before") + F.when(
        F.col("is_host"), F.col("entries")
    ).otherwise(F.col("hosts"))
    return (
        local_counts.join(F.broadcast(partition_offsets), ["merge", "slice"])
        .groupBy(*POSITION_COLUMNS)
        .agg(F.sum(n_preceding).alias("rank"))
    )


def _count_in_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the partition id (``slice``) and each entry's partition-local rank contribution within its merge (``before``)."""
    entry_counts, host_counts = [0] * 3, [0] * 3
    for batch in batches:
        merge_ids = batch["merge"].to_numpy()
        is_host = batch["is_host"].to_numpy(zero_copy_only=False)
        preceding_counts = []
        for merge_id, host_mask in enumerate(
            np.split(is_host, np.searchsorted(merge_ids, [1, 2]))
        ):
            preceding_counts.append(
                np.where(
                    host_mask,
                    entry_counts[merge_id] + np.arange(len(host_mask)),
                    host_counts[merge_id] + np.cumsum(host_mask),
                )
            )
            entry_counts[merge_id] += len(host_mask)
            host_counts[merge_id] += host_mask.sum()
        with_partition_id = batch.append_column(
            "slice", pa.repeat(TaskContext.get().partitionId(), batch.num_rows)
        )
        yield with_partition_id.append_column(
            "before", pa.array(np.concatenate(preceding_counts))
        )
