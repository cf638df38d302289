"""Candidate pair generation for rows that share a blocking key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.session import shuffle_partitions

# Approximate number of rows per join key on each side.
TILE_SIZE = 512


def join_in_tiles(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two tables of ``id``, ``block`` and ``block_size`` on ``block``; the sides are aliased ``a`` and ``b``.

    A large block produces many output rows from few input rows, a skew that adaptive query execution cannot
    detect. Each block is therefore split into square tiles, distributed over a fixed number of partitions.
    """
    n_tiles = F.ceil(F.col("block_size") / TILE_SIZE)
    assigned_tile = F.pmod(F.xxhash64("id"), n_tiles)
    exploded_tiles = F.explode(F.sequence(F.lit(0).cast("long"), n_tiles - 1))
    join_keys = ["block", "_row", "_column"]
    n_partitions = shuffle_partitions(left.sparkSession)
    tiled_left = left.select(
        "*", assigned_tile.alias("_row"), exploded_tiles.alias("_column")
    ).repartition(n_partitions, *join_keys)
    tiled_right = right.select(
        "*", exploded_tiles.alias("_row"), assigned_tile.alias("_column")
    )
    return tiled_left.alias("a").join(tiled_right.alias("b"), join_keys)


def pairs_in_blocks(members: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each pair of rows in the same block exactly once, given ``id``, ``block`` and ``block_size``.

    A pair is two structs ``a`` and ``b``, in no particular order, each with the id and ``extra_columns``.
    Only upper-triangular tiles are generated; in a diagonal tile, each member is paired only with later ones.
    """
    n_tiles = F.ceil(F.col("block_size") / TILE_SIZE)
    assigned_tile = F.pmod(F.xxhash64("id"), n_tiles).alias("tile")
    sorted_members = F.sort_array(F.collect_list(F.struct("id", *extra_columns))).alias(
        "members"
    )
    members_by_tile = members.groupBy(
        "block", n_tiles.alias("tiles"), assigned_tile
    ).agg(sorted_members)

    tile = F.col("tile")
    n_partitions = shuffle_partitions(members.sparkSession)
    cell_keys = [
        "block",
        F.least("other_tile", tile).alias("row"),
        F.greatest("other_tile", tile).alias("column"),
    ]
    replicated = members_by_tile.withColumn(
        "other_tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    )
    partitioned = replicated.select(*cell_keys, "members").repartition(
        n_partitions, "block", "row", "column"
    )
    cells = partitioned.groupBy("block", "row", "column").agg(
        F.collect_list("members").alias("sides")
    )

    sides = F.col("sides")
    right_members = F.coalesce(
        F.get(sides, 1), F.slice(sides[0], F.col("place") + 2, F.size(sides[0]))
    )
    return cells.select(sides, F.posexplode(sides[0]).alias("place", "a")).select(
        "a", F.explode(right_members).alias("b")
    )
