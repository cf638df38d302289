"""Per-group and global ranking without a single-task sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.numbers import PRECISE_DECIMAL, magnitude_bin
from matinee.operators.joins import null_safe_join


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str = "ranked",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_column``.

    Spark also applies the limit before the shuffle (up to ``spark.sql.optimizer.windowGroupLimitThreshold``),
    so even the largest group shuffles only ``k`` rows per input partition.
    """
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    return ranked.where(F.col(rank_column) <= k).withColumn(
        rank_column, F.col(rank_column).cast("long")
    )


def with_dense_ranks(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Add a global dense rank for each numeric measure: ascending from 1, nulls first.

    Negate a measure to rank it descending. ``df`` must have distinct rows and is scanned more than once.

    Each measure's distinct values are bucketed into narrow ordered bins. A value's rank is its row
    number within its bin plus the count of distinct values in all lower bins.
    """
    unpivoted = df.select(
        "*",
        F.posexplode(
            F.array(*[value.cast(PRECISE_DECIMAL) for value in measures.values()])
        ).alias("_measure", "_value"),
    )
    values = (
        unpivoted.select("_measure", "_value")
        .distinct()
        .withColumn("_bin", magnitude_bin("_value"))
    )

    measure_window = Window.partitionBy("_measure").orderBy("_bin")
    bins = values.groupBy("_measure", "_bin").count()
    offsets = bins.select(
        "_measure",
        "_bin",
        (F.sum("count").over(measure_window) - F.col("count")).alias("_lower"),
    )

    # The offsets are safe to broadcast: the data type bounds the number of bins, regardless of table size.
    bin_window = Window.partitionBy("_measure", "_bin").orderBy("_value")
    ranks = values.join(F.broadcast(offsets), ["_measure", "_bin"]).select(
        "_measure",
        "_value",
        (F.col("_lower") + F.row_number().over(bin_window)).alias("_rank"),
    )
    rank_columns = [
        F.max(F.when(F.col("_measure") == position, F.col("_rank"))).alias(name)
        for position, name in enumerate(measures)
    ]
    return (
        null_safe_join(unpivoted, ranks, ["_measure", "_value"])
        .groupBy(*df.columns)
        .agg(*rank_columns)
    )
