"""Joins and aggregations for data skewed by a few hot keys, such as a shared walk-in account.

Hot keys are detected by sampling the key columns. Detection only affects partitioning: the result
is the same whichever keys are classified as hot. If the input is expensive to compute, pass a
cheaper DataFrame with the same key distribution as ``keys_as_in``. Detection results are cached,
so the same columns of the same files are sampled only once across jobs and joins.
"""

from collections.abc import Callable, Sequence
from functools import lru_cache
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.session import shuffle_partitions

# A key with more rows than this is hot, and is split into salt buckets of about this size.
ROWS_PER_SALT = 50_000
MAX_SALT_BUCKETS = 4096

# Maximum hot keys per task. Any further keys account for too small a share of a task's rows to matter.
HOT_KEYS_PER_TASK = 4

# Sampling fraction for hot key detection, and the input size below which detection is skipped.
PROBE_FRACTION = 0.002
SMALL_INPUT_BYTES = 2 * 2**20

# Rows of ids take many times their shuffle size in a hash table, so tasks that build one are sized by row count.
ROWS_PER_TASK = 200_000

Transform = Callable[[DataFrame], DataFrame]


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column | str,
    keys_as_in: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join of a skewed ``df`` to a ``lookup`` with few rows per key.

    A hot key's rows are salted with a hash of ``spread_by``, and its lookup rows are replicated for
    each salt. Adaptive query execution handles other skewed joins, but not when ``lookup`` was aggregated
    by the key, in a stateful stream, or when the hot rows compress too well to be detected as skewed.
    If Spark will broadcast ``lookup``, there is no shuffle and no skew handling is needed.
    """
    keys = (on,) if isinstance(on, str) else tuple(on)
    hot_keys = (
        {}
        if _will_be_broadcast(lookup)
        else _find_hot_keys(df if keys_as_in is None else keys_as_in, keys)
    )
    if not hot_keys:
        return df.join(lookup, list(keys), how)
    num_salts = min(
        max(
            ceil(max(hot_keys.values()) / ROWS_PER_SALT),
            shuffle_partitions(df.sparkSession),
        ),
        MAX_SALT_BUCKETS,
    )
    is_hot = F.xxhash64(*keys).isin(list(hot_keys))
    row_salt = F.when(
        is_hot, F.pmod(F.xxhash64(spread_by), F.lit(num_salts)).cast("int")
    ).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    joined = df.withColumn("_salt", row_salt).join(
        lookup.withColumn("_salt", lookup_salts), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def aggregate_within_key(
    df: DataFrame,
    key: str,
    subkeys: Sequence[str],
    aggregates: Sequence[Column],
    *,
    keys_as_in: DataFrame,
    add_key: Transform | None = None,
    unpack: Transform = lambda df: df,
    lookup: DataFrame | None = None,
    pick: Transform = lambda groups: groups,
) -> DataFrame:
    """Aggregate by ``key`` and ``subkeys``, partitioned for a subsequent top-k selection per key.

    A plain ``groupBy`` distributes a key's groups across all tasks, so selecting the top groups reshuffles
    nearly all of them. Here a non-hot key's groups are colocated in one task, which emits only the selected
    groups. Hot keys use the plain ``groupBy``, which partially aggregates them and spreads them across tasks.

    If ``keys_as_in`` needs a join to get the key, ``add_key`` applies that join to the sampled rows only.
    ``unpack`` expands each row into the rows to aggregate. For non-hot keys it runs after the shuffle.
    The groups are then inner-joined to ``lookup`` on the key and passed to ``pick``, which operates
    per key. Neither step reshuffles the groups of non-hot keys.
    """

    def aggregate(subset: DataFrame, key_lookup: DataFrame | None) -> DataFrame:
        groups = unpack(subset).groupBy(key, *subkeys).agg(*aggregates)
        return pick(groups if key_lookup is None else groups.join(key_lookup, key))

    is_hot = build_hot_key_condition(keys_as_in, key, add_key)
    if is_hot is None:
        return aggregate(_repartition_by_key(df, key, keys_as_in), lookup)
    non_hot = aggregate(_repartition_by_key(df.where(~is_hot), key, keys_as_in), lookup)
    # Safe to broadcast: there are at most ``HOT_KEYS_PER_TASK`` hot keys per task.
    return non_hot.union(
        aggregate(
            df.where(is_hot),
            None if lookup is None else F.broadcast(lookup.where(is_hot)),
        )
    )


def build_hot_key_condition(
    df: DataFrame, key: str, add_key: Transform | None = None
) -> Column | None:
    """Return a predicate matching the hot values of ``key`` in ``df``, or None if there are none."""
    hot_keys = _find_hot_keys(df, (key,), add_key)
    return F.xxhash64(key).isin(list(hot_keys)) if hot_keys else None


def _repartition_by_key(
    df: DataFrame, key: str, size_reference: DataFrame
) -> DataFrame:
    if estimate_size_in_bytes(size_reference) < SMALL_INPUT_BYTES:
        return df.repartition(key)
    return df.repartition(
        max(
            ceil(size_reference.count() / ROWS_PER_TASK),
            shuffle_partitions(df.sparkSession),
        ),
        key,
    )


def estimate_size_in_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _will_be_broadcast(lookup: DataFrame) -> bool:
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and estimate_size_in_bytes(lookup) <= threshold


def _find_hot_keys(
    df: DataFrame, keys: tuple[str, ...], add_key: Transform | None = None
) -> dict[int, float]:
    """Map the hash of each hot key, including null keys, to its estimated row count."""
    if estimate_size_in_bytes(df) < SMALL_INPUT_BYTES:
        return {}
    sample = (df if add_key else df.select(*keys)).sample(PROBE_FRACTION, seed=0)
    return _sample_hot_keys(
        _SamePlan(add_key(sample).select(*keys) if add_key else sample)
    )


class _SamePlan:
    """Cache key that treats DataFrames with semantically equivalent query plans as equal."""

    def __init__(self, df: DataFrame):
        self.rows = df

    def __hash__(self) -> int:
        return self.rows.semanticHash()

    def __eq__(self, other: "_SamePlan") -> bool:
        return (
            self.rows.sparkSession is other.rows.sparkSession
            and self.rows.sameSemantics(other.rows)
        )


@lru_cache(maxsize=64)
def _sample_hot_keys(keys: _SamePlan) -> dict[int, float]:
    counts = keys.rows.groupBy(F.xxhash64(*keys.rows.columns)).count()
    hot_keys = counts.where(F.col("count") > ROWS_PER_SALT * PROBE_FRACTION).orderBy(
        F.desc("count")
    )
    top_keys = hot_keys.take(
        HOT_KEYS_PER_TASK * shuffle_partitions(hot_keys.sparkSession)
    )
    return {
        key_hash: sample_count / PROBE_FRACTION for key_hash, sample_count in top_keys
    }
