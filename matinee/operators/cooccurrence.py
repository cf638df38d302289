"""Exact top-k item co-occurrence that scales even when some baskets contain every item.

Regular baskets are expanded into item pairs. The largest baskets are instead encoded in a per-item
bitmask, so the ones two items share are given by the bitwise AND of their masks. Counts for items that
share no regular basket depend only on their masks, so those top partners are computed once per distinct mask.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.blocks import join_in_tiles, pairs_in_blocks
from matinee.operators.ranking import top_k_per_group
from matinee.operators.skew import salted_join
from matinee.storage.scratch import materialize

# At most this many of the largest baskets get a bit in a non-negative 64-bit mask.
MAX_MASKED_BASKETS = 63


def find_top_cooccurring_items(
    basket_items: DataFrame, basket_col: str, item_col: str, min_support: int, top: int
) -> DataFrame:
    """Return each item's ``top`` co-occurring items among those sharing at least ``min_support`` baskets with it.

    The output columns are ``item``, ``other_item``, ``shared`` and ``ranked``. ``basket_items`` must hold
    distinct, non-null (basket, item) pairs and is read several times. Ties go to the lower item id.
    """
    entries = basket_items.select(
        F.col(basket_col).alias("block"), F.col(item_col).alias("id")
    )
    largest_baskets = (
        entries.groupBy("block")
        .count()
        .orderBy(F.desc("count"), "block")
        .take(MAX_MASKED_BASKETS)
    )
    entries = entries.withColumn(
        "bit", _basket_bit([block for block, _ in largest_baskets])
    )
    items = entries.groupBy("id").agg(
        F.bit_or("bit").alias("mask"), F.count("*").alias("baskets")
    )
    items = materialize(items.where(F.col("baskets") >= min_support))

    n_masked_baskets, n_masks = _choose_mask_size(
        items, [size for _, size in largest_baskets]
    )
    active_bits = F.lit(2**n_masked_baskets - 1)
    items = items.select("id", F.col("mask").bitwiseAND(active_bits).alias("mask"))
    unmasked_entries = entries.where(F.col("bit").bitwiseAND(active_bits) == 0)
    unmasked_pairs = _find_unmasked_pairs(
        materialize(salted_join(unmasked_entries, items, "id", spread_by="block"))
    )

    def select_top_pairs(pairs: DataFrame) -> DataFrame:
        frequent_pairs = pairs.where(F.col("shared") >= min_support)
        return top_k_per_group(
            frequent_pairs, ["item"], [F.desc("shared"), "other_item"], top
        )

    candidates = (
        select_top_pairs(unmasked_pairs)
        .drop("ranked")
        .unionByName(_find_top_partners_by_mask(items, n_masks, min_support, top))
    )
    return select_top_pairs(
        candidates.groupBy("item", "other_item").agg(F.max("shared").alias("shared"))
    )


def _choose_mask_size(items: DataFrame, basket_sizes: list[int]) -> tuple[int, int]:
    """Return how many of the largest baskets to mask to minimise the pair count, and the number of distinct masks."""
    mask_options = F.posexplode(
        F.lit([2**n_baskets - 1 for n_baskets in range(len(basket_sizes) + 1)])
    ).alias("baskets", "bits")
    grouped_masks = (
        items.select("mask").distinct().select("mask", mask_options).groupBy("baskets")
    )
    mask_counts = dict(
        grouped_masks.agg(
            F.count_distinct(F.col("mask").bitwiseAND(F.col("bits")))
        ).collect()
    ) or {0: 1}

    def estimate_pair_count(n_baskets: int) -> int:
        return mask_counts[n_baskets] ** 2 + sum(
            size * (size - 1) // 2 for size in basket_sizes[n_baskets:]
        )

    best_mask_size = min(sorted(mask_counts), key=estimate_pair_count)
    return best_mask_size, mask_counts[best_mask_size]


def _find_unmasked_pairs(entries: DataFrame) -> DataFrame:
    """Return the item pairs that share an unmasked basket, in both directions, with their total shared basket count."""
    basket_sizes = (
        entries.groupBy("block")
        .agg(F.count("*").alias("block_size"))
        .where(F.col("block_size") > 1)
    )
    pairs = pairs_in_blocks(
        salted_join(entries, basket_sizes, "block", spread_by="id"), "mask"
    )
    pair_counts = pairs.groupBy(
        F.least("a.id", "b.id").alias("low"), F.greatest("a.id", "b.id").alias("high")
    ).agg((F.count("*") + F.max(_count_shared_bits())).alias("shared"))
    directions = [
        F.struct(F.col(item_col).alias("item"), F.col(other_col).alias("other_item"))
        for item_col, other_col in (("low", "high"), ("high", "low"))
    ]
    return pair_counts.select(F.inline(F.array(*directions)), "shared")


def _find_top_partners_by_mask(
    items: DataFrame, n_masks: int, min_support: int, top: int
) -> DataFrame:
    """Find each item's top partners using only the masked baskets, keeping one extra as self-pairs are dropped."""
    lowest_id_items = materialize(top_k_per_group(items, ["mask"], ["id"], top + 1))
    masks = lowest_id_items.where(F.col("ranked") == 1).withColumns(
        {"block": F.lit(0), "block_size": F.lit(n_masks)}
    )
    overlaps = join_in_tiles(masks, masks).select(
        "a.mask",
        F.col("b.mask").alias("other_mask"),
        F.col("b.id").alias("other_item"),
        _count_shared_bits().alias("shared"),
    )

    def select_top_partners(candidates: DataFrame) -> DataFrame:
        return top_k_per_group(
            candidates, ["mask"], [F.desc("shared"), "other_item"], top + 1
        ).drop("ranked")

    closest_masks = select_top_partners(
        overlaps.where(F.col("shared") >= min_support)
    ).drop("other_item")
    partners = select_top_partners(
        closest_masks.join(
            lowest_id_items.select("id", "mask").toDF("other_item", "other_mask"),
            "other_mask",
        )
    )
    pairs = salted_join(items, materialize(partners), "mask", spread_by="id").where(
        F.col("id") != F.col("other_item")
    )
    return pairs.select(F.col("id").alias("item"), "other_item", "shared")


def _count_shared_bits() -> Column:
    return F.bit_count(F.col("a.mask").bitwiseAND(F.col("b.mask")))


def _basket_bit(largest_baskets: list) -> Column:
    """Return the mask bit of a row's basket, or 0 if it has none. Larger baskets come first and get lower bits."""
    if not largest_baskets:
        return F.lit(0).cast("long")
    bit_by_basket = F.map_from_arrays(
        F.lit(largest_baskets), F.lit([2**i for i in range(len(largest_baskets))])
    )
    return (
        F.when(F.col("block").isin(largest_baskets), bit_by_basket[F.col("block")])
        .otherwise(0)
        .cast("long")
    )
