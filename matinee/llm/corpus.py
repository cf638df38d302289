"""Input table schemas and the column, join and broadcast helpers shared by operators."""

import pickle
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators.skew import salted_join
from matinee.session import SPLIT_SKEWED_JOINS, set_if_unset

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}

MAX_BROADCAST_BYTES = 32 * 2**20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` with its declared schema.

    Text data is skewed, so this also enables skew join splitting for the session unless already configured.
    """
    set_if_unset(spark, SPLIT_SKEWED_JOINS, "true")
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source_dir}/{name}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def utf8_bytes(text: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with an operator's columns."""
    return F.struct("*").alias("row")


def row_key() -> Column:
    """Build a non-null join key from the id and a text hash, which distinguishes rows with duplicate or null ids."""
    # Match the type after a Parquet round trip, so that a join leaves rows partitioned by the key itself.
    return (
        F.struct(doc_id(), F.xxhash64(utf8_bytes()))
        .cast("struct<doc_id: long, digest: long>")
        .alias("key")
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str,
    *,
    row_bytes: int,
    spread_by: Column | str,
) -> DataFrame:
    """Join to a materialized ``lookup``, using a broadcast join if it is small enough and a salted join otherwise.

    ``row_bytes`` is an upper bound on the size of a lookup row.
    """
    if lookup.count() * row_bytes <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), on, how)
    return salted_join(df, lookup, on, how, spread_by=spread_by)


def join_to_texts(texts: DataFrame, results: DataFrame, on: str, how: str) -> DataFrame:
    """Join narrow ``results`` (about one row per text) with a shuffle hash join, regardless of their size."""
    return texts.join(results.hint("shuffle_hash"), on, how)


def broadcast_object(spark: SparkSession, instance: object) -> Broadcast:
    """Broadcast a fixed-size object along with its class definition."""
    return spark.sparkContext.broadcast(_PickledByValue(instance))


class _PickledByValue:
    def __init__(self, instance: object):
        self._pickled = cloudpickle.dumps(instance)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
