"""Exact percentiles of a column that is too large for one task.

Spark's ``percentile`` collects every distinct value in a single aggregation buffer. This module
uses a histogram to find the narrow bins containing the target positions, and sorts only those bins.
"""

from bisect import bisect_right
from collections.abc import Sequence
from decimal import Decimal, localcontext
from itertools import accumulate
from math import ceil, floor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.numbers import magnitude_bin


def exact_percentiles(
    df: DataFrame, column: str, fractions: Sequence[float]
) -> list[Decimal | None]:
    """Compute percentiles of the ``n`` non-null values, interpolated at sorted position ``fraction * (n - 1)``.

    Uses decimal arithmetic, so a value that lies exactly on a percentile compares equal to it.
    Returns None for every percentile if there are no values. ``df`` is scanned twice.
    """
    values = df.select(
        F.col(column).alias("value"), magnitude_bin(column).alias("bin")
    ).dropna()
    histogram = sorted(values.groupBy("bin").count().collect())
    if not histogram:
        return [None] * len(fractions)

    bin_starts = [0, *accumulate(count for _, count in histogram)]
    positions = [
        Decimal(str(fraction)) * (bin_starts[-1] - 1) for fraction in fractions
    ]
    bin_offsets = {}
    for neighbour in {
        round_fn(position) for position in positions for round_fn in (floor, ceil)
    }:
        index = bisect_right(bin_starts, neighbour) - 1
        bin_offsets[neighbour] = (
            histogram[index]["bin"],
            neighbour - bin_starts[index],
        )
    bounds = _values_at(values, bin_offsets)

    with localcontext(prec=38):
        return [
            bounds[floor(p)] + (bounds[ceil(p)] - bounds[floor(p)]) * (p - floor(p))
            for p in positions
        ]


def _values_at(
    values: DataFrame, bin_offsets: dict[int, tuple[int, int]]
) -> dict[int, Decimal]:
    """Return the value at each sorted position, given its bin and its offset within that bin."""
    in_target_bins = F.col("bin").isin(
        [bin_number for bin_number, _ in bin_offsets.values()]
    )
    counts = values.where(in_target_bins).groupBy("bin", "value").count()
    cumulative_counts = counts.withColumn(
        "reached", F.sum("count").over(Window.partitionBy("bin").orderBy("value"))
    )
    result = cumulative_counts.agg(
        *[
            F.min(
                F.when(
                    (F.col("bin") == bin_number) & (F.col("reached") > offset),
                    F.col("value"),
                )
            )
            for bin_number, offset in bin_offsets.values()
        ]
    ).first()
    return {position: Decimal(value) for position, value in zip(bin_offsets, result)}
