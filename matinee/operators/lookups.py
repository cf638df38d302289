"""Selective key lookups in large Parquet tables that avoid a full scan."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.numbers import magnitude_bin
from matinee.operators.joins import null_safe_join
from matinee.operators.skew import estimate_size_in_bytes

# Maximum number of range predicates covering the lookup ids. Fewer would scan more data but return the same rows.
ID_RANGES = 16

# Tables of at least this size are prefiltered with a Bloom filter of the keys before the exact join's shuffle.
# The filter is capped at this many 64-bit words. Too many keys only raise the false positive rate.
FILTER_FROM_BYTES = 16 * 2**20
FILTER_WORDS = 2**20


def look_up(table: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``table`` whose ``keys`` occur in ``wanted``, which is read twice. Matching is null-safe.

    If the first key is a bigint id, range predicates are pushed down to the scan to skip files, row groups
    and pages. This is effective when the table was written sorted by that id.
    """
    return null_safe_join(
        prefilter_by_keys(table, wanted, keys),
        wanted.select(*keys).distinct(),
        keys,
        "left_semi",
    )


def prefilter_by_keys(
    table: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the :func:`look_up` result without shuffling ``table``."""
    if dict(table.dtypes)[keys[0]] == "bigint":
        table = table.where(_in_ranges(wanted, keys[0]))
    if estimate_size_in_bytes(table) >= FILTER_FROM_BYTES:
        table = _bloom_filter_join(table, wanted, keys, "left_semi")
    return table


def leave_out(table: DataFrame, unwanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``table`` whose ``keys`` do not occur in ``unwanted``. Both inputs may be read twice."""
    if estimate_size_in_bytes(table) < FILTER_FROM_BYTES:
        return null_safe_join(table, unwanted.select(*keys), keys, "left_anti")
    possible_matches, non_matches = (
        _bloom_filter_join(table, unwanted, keys, how)
        for how in ("left_semi", "left_anti")
    )
    return non_matches.union(
        null_safe_join(possible_matches, unwanted.select(*keys), keys, "left_anti")
    )


def _bloom_filter_join(
    table: DataFrame, build_side: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Semi or anti join against a broadcast Bloom filter of the keys in ``build_side``, without shuffling ``table``."""
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(table.schema[key].dataType) for key in keys]
    )
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    ]
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = build_side.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return table.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask),
        how,
    )


def _in_ranges(wanted: DataFrame, column: str) -> Column:
    """Build a range predicate that covers all ids in ``wanted`` and excludes the widest gaps between them."""
    # Safe to collect: the id data type bounds the number of bins.
    bins = (
        wanted.groupBy(magnitude_bin(column))
        .agg(F.min(column), F.max(column))
        .collect()
    )
    bin_bounds = sorted(
        (min_id, max_id) for _, min_id, max_id in bins if min_id is not None
    )
    indices_by_gap = sorted(
        range(1, len(bin_bounds)), key=lambda i: bin_bounds[i - 1][1] - bin_bounds[i][0]
    )
    split_points = (
        [0, *sorted(indices_by_gap[: ID_RANGES - 1]), len(bin_bounds)]
        if bin_bounds
        else []
    )
    predicates = [
        F.col(column).between(bin_bounds[start][0], bin_bounds[end - 1][1])
        for start, end in zip(split_points, split_points[1:])
    ]
    return reduce(
        or_,
        predicates,
        F.col(column).isNull() if len(bin_bounds) < len(bins) else F.lit(False),
    )
