"""On-disk storage for a tokenized corpus as a single token stream with random access by position.

A store is a directory with two Parquet tables. ``shards`` has one row per batch of whole documents, with
their token ids stored as directly addressable codes. Each write task produces one partition of the stream
with partition-local offsets; ``parts`` holds the global start offset of each partition and is written last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matinee.llm.arrays import Ragged, lengths_to_offsets
from matinee.llm.corpus import doc_id, utf8_bytes
from matinee.llm.direct_codes import CODES_TYPE, codes_at, decode_codes, encode_codes
from matinee.llm.encoding import EncodedBatch, map_encoded
from matinee.operators.lookups import look_up
from matinee.storage.scratch import materialize

SHARD_SCHEMA = f"""part int, shard long, start long, n_tokens long,
    doc_ids array<long>, lengths array<long>, codes {CODES_TYPE}"""

# Store the codes as raw, uncompressed bytes, with a few shards per row group.
FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}

# Tokens per page. The page number is the join key that matches positions to shards.
PAGE_TOKENS = 2**18


def write_token_store(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Tokenize each text, append ``end_id`` and write the ids to the new directory ``path`` in ``doc_id`` order.

    A null or empty text is stored as ``end_id`` alone. Null document ids sort first. Rows with a
    duplicate ``doc_id`` are all stored, ordered by text hash.
    """

    def build_shards(
        encoded_batches: Iterator[EncodedBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for shard_index, (batch, text_token_ids) in enumerate(encoded_batches):
            token_ids = text_token_ids.appended(end_id)
            yield pa.record_batch(
                {
                    "part": pa.array([partition_id], pa.int32()),
                    "shard": [partition_id << 32 | shard_index],
                    "start": [start],
                    "n_tokens": [len(token_ids.values)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(token_ids)], batch["doc_id"]
                    ),
                    "lengths": [token_ids.lengths()],
                    "codes": [encode_codes(token_ids.values)],
                }
            )
            start += len(token_ids.values)

    sort_keys = ["doc_id", "digest"]
    texts = docs.select(doc_id(), utf8_bytes()).withColumn("digest", F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    map_encoded(sorted_texts, vocabulary, build_shards, SHARD_SCHEMA).write.options(
        **FILE_OPTIONS
    ).parquet(f"{path}/shards")

    shards = docs.sparkSession.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    part_sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and 32-bit little-endian ``ids``."""

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            token_ids = Ragged(
                decode_codes(shard["codes"]), lengths_to_offsets(shard["lengths"])
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + token_ids.offsets[:-1],
                    "n_tokens": token_ids.lengths(),
                    "ids": token_ids.to_binary(),
                }
            )

    return _read_shards(spark, path).mapInArrow(
        decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def tokens_at(positions: DataFrame, path: str) -> DataFrame:
    """Look up the ``token_id`` at each distinct ``position``. Null and out-of-range positions are dropped."""

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            requested_positions = np.array(shard["positions"], np.int64)
            token_ids = codes_at(shard["codes"], requested_positions - shard["start"])
            yield pa.record_batch(
                {
                    "position": requested_positions,
                    "token_id": token_ids.astype(np.int64),
                }
            )

    shards = _read_shards(positions.sparkSession, path)
    last_position = F.col("start") + F.col("n_tokens") - 1
    exploded_pages = F.explode(
        F.sequence(
            F.floor(F.col("start") / PAGE_TOKENS), F.floor(last_position / PAGE_TOKENS)
        )
    )
    shard_pages = shards.select(
        "shard", "start", "n_tokens", exploded_pages.alias("page")
    )
    position_pages = (
        positions.select("position")
        .distinct()
        .withColumn("page", F.floor(F.col("position") / PAGE_TOKENS))
    )
    matches = position_pages.join(shard_pages, "page").where(
        F.col("position").between(F.col("start"), last_position)
    )
    positions_by_shard = materialize(
        matches.groupBy("shard").agg(F.collect_list("position").alias("positions"))
    )
    matched_shards = look_up(
        shards.select("shard", "start", "codes"), positions_by_shard, ["shard"]
    )
    return matched_shards.join(positions_by_shard, "shard").mapInArrow(
        read_tokens, "position long, token_id long"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards and convert ``start`` from a partition-local offset to a global one."""
    # Small enough to broadcast: one row per write task.
    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))
    shards = (
        spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards").join(parts, "part")
    )
    return shards.withColumn("start", F.col("part_start") + F.col("start")).drop(
        "part", "part_start"
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )
