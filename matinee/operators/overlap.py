"""Exact set-similarity self-join with a minimum token overlap threshold.

A naive join on shared tokens is quadratic in the frequency of the most common token. Five steps
avoid that cost without introducing false negatives:

1. Drop tokens that occur in only one set, then deduplicate identical sets into groups.
2. Sort tokens by ascending frequency. If two sets share ``t`` tokens, the first shared token comes
   before their last ``t - 1`` tokens, so only that prefix is used for blocking keys (prefix
   filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006).
3. Split oversized blocks by the second shared token, then by the third, and so on.
4. Prune candidates with a bitmap filter: each bit set in only one group's signature implies a token
   that the other group lacks. False positives within a block grow faster than the number of sets,
   and this removes nearly all of them before they are shuffled.
5. Verify the remaining candidate pairs against their full token sets.

When matches do not need to be expanded into pairs, comparisons within a clique are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.blocks import join_in_tiles
from matinee.operators.cliques import find_cliques, in_same_clique
from matinee.operators.joins import union_all
from matinee.operators.skew import salted_join
from matinee.session import run_concurrently
from matinee.storage.scratch import materialize

# Blocks that need more comparisons than this are split, provided splitting reduces the total.
CROWDED_COMPARISONS = 256**2

# The 64-bit columns that make up a group's bitmap signature. Each token sets one bit.
SIGNATURE_COLUMNS = ("low_bits", "high_bits")


@dataclass(frozen=True)
class Matches:
    """Matches between groups of equivalent sets, which stay compact regardless of the number of duplicates.

    ``members`` maps ``id`` to ``group_id``. ``links`` has ``group_id``, ``matched_group_id`` and
    ``shared``, in both directions; a group whose members match each other has a self-link.

    Matches within a clique are stored separately in ``in_cliques``, where sets are grouped by
    identical clique membership.
    """

    members: DataFrame
    links: DataFrame
    in_cliques: Matches | None = None

    @classmethod
    def from_cliques(cls, cliques: DataFrame | None) -> Matches | None:
        if cliques is None:
            return None
        members = cliques.withColumn("group_id", F.xxhash64("cliques"))
        groups = members.select(
            "group_id", F.explode("cliques").alias("clique")
        ).distinct()
        links = (
            groups.join(groups.toDF("matched_group_id", "clique"), "clique")
            .drop("clique")
            .distinct()
        )
        return cls(members.drop("cliques"), materialize(links))

    @classmethod
    def from_pairs(cls, pairs: DataFrame, cliques: DataFrame | None = None) -> Matches:
        """Rebuild groups from stored pairs in the column order of :meth:`pairs`, dropping the ``shared`` counts.

        Sets that match each other and have the same other neighbours form one group. Neighbours are
        compared by a 128-bit fingerprint, which avoids collecting adjacency lists.
        ``cliques`` is used only if every intra-clique pair is present in ``pairs``.
        """
        links = pairs.toDF("group_id", "matched_group_id", "shared").drop("shared")
        if cliques is not None:
            links, cliques = _drop_clique_links(links, cliques)
        digest_parts = [
            F.bit_xor(F.xxhash64(F.lit(seed), "matched_group_id")).bitwiseXOR(
                F.xxhash64(F.lit(seed), "id")
            )
            for seed in range(2)
        ]
        neighbours = links.withColumnRenamed("group_id", "id").groupBy("id")
        sets = materialize(neighbours.agg(F.array(*digest_parts).alias("digest")))
        members = materialize(
            _assign_group_ids(sets, sets.groupBy("digest").agg(F.min("id").alias("id")))
        )

        is_canonical = F.col("id") == F.col("group_id")
        for side in links.columns:
            links = links.join(
                members.where(is_canonical).select(F.col("id").alias(side)),
                side,
                "left_semi",
            )
        self_links = members.where(~is_canonical).select(
            "group_id", F.col("group_id").alias("matched_group_id")
        )
        return cls(
            members,
            union_all([links, self_links.distinct()]),
            cls.from_cliques(cliques),
        )

    def flattened(self) -> Matches:
        """Merge clique matches into ``members`` and ``links``. A set in a clique then belongs to two groups."""
        layers = [layer for layer in (self, self.in_cliques) if layer]
        return Matches(
            union_all(layer.members for layer in layers),
            union_all(layer.links for layer in layers),
        )

    def matched_members(self) -> DataFrame:
        """Return ``group_id``, ``shared`` and the ``id`` of each set that the group is linked to."""
        matched = self.members.withColumnRenamed("group_id", "matched_group_id")
        return salted_join(
            matched, self.links, "matched_group_id", spread_by="id"
        ).drop("matched_group_id")

    def pairs(self, *extra_columns: str) -> DataFrame:
        """Expand the links into ``id``, ``matched_id`` and ``shared`` for every match, in both directions.

        Any ``extra_columns`` from ``members`` are appended for both sides of the pair.
        """
        sizes = self.members.groupBy("group_id").agg(F.count("*").alias("block_size"))
        sides = (
            salted_join(
                side, sizes, "group_id", spread_by="id", keys_as_in=self.members
            )
            for side in (self.members, self.matched_members())
        )
        blocks = (side.withColumnRenamed("group_id", "block") for side in sides)
        pairs = join_in_tiles(*blocks).where(F.col("a.id") != F.col("b.id"))
        return pairs.select(
            "a.id",
            F.col("b.id").alias("matched_id"),
            "shared",
            *[F.col(f"a.{name}") for name in extra_columns],
            *[F.col(f"b.{name}").alias(f"matched_{name}") for name in extra_columns],
        )


def find_overlapping_sets(
    sets: DataFrame, required: Column, fresh: Column | None = None
) -> Matches:
    """Find matches among ``sets``, which has an ``id`` and an array of distinct ``tokens``.

    Two sets match if their overlap meets the ``required`` threshold of both, which must be positive.
    If ``fresh`` is given, only matches where it is true for at least one set are computed.
    """
    return _match(
        _order_tokens(sets, required, F.lit(True) if fresh is None else fresh),
        cliques=None,
    )


def find_overlapping_sets_with_cliques(sets: DataFrame, required: int) -> Matches:
    """Like :func:`find_overlapping_sets`, but cost and output are linear in the number of sets sharing a passage."""
    sorted_sets, cliques = run_concurrently(
        sets.sparkSession,
        lambda: _order_tokens(sets, F.lit(required), F.lit(True)),
        lambda: find_cliques(sets, required),
    )
    return replace(
        _match(sorted_sets, cliques), in_cliques=Matches.from_cliques(cliques)
    )


def _match(sets: DataFrame, cliques: DataFrame | None) -> Matches:
    by_digest = sets.groupBy("digest", "tokens", "required", "fresh")
    groups = _with_signature(
        by_digest.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    groups = materialize(
        groups if cliques is None else groups.join(cliques, "id", "left")
    )
    non_clique_groups = (
        groups if cliques is None else groups.where(F.col("cliques").isNull())
    )
    self_links = non_clique_groups.where((F.col("copies") > 1) & F.col("fresh")).select(
        F.col("id").alias("group_id"),
        F.col("id").alias("matched_group_id"),
        F.size("tokens").alias("shared"),
    )

    def build_links() -> DataFrame:
        links = _verify(_generate_candidate_pairs(groups), groups).unionByName(
            self_links
        )
        return materialize(links.withColumn("shared", F.col("shared").cast("long")))

    return Matches(
        *run_concurrently(
            sets.sparkSession,
            lambda: materialize(_assign_group_ids(sets, groups)),
            build_links,
        )
    )


def _drop_clique_links(
    links: DataFrame, cliques: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the links not covered by ``cliques`` and the cliques, or ``(links, None)`` if a clique is incomplete."""
    joined = links
    for side, other_side in (links.columns, links.columns[::-1]):
        side_cliques = cliques.toDF(side, f"{side}_cliques")
        joined = salted_join(
            joined, side_cliques, side, "left", spread_by=other_side, keys_as_in=links
        )
    clique_columns = [f"{side}_cliques" for side in links.columns]
    sizes = cliques.select(F.explode("cliques")).groupBy("col").count()
    expected_count = sizes.agg(F.sum(F.col("count") * (F.col("count") - 1))).first()
    if (
        joined.agg(F.sum(F.array_size(F.array_intersect(*clique_columns)))).first()[0]
        != expected_count[0]
    ):
        return links, None
    return (
        materialize(
            joined.where(~in_same_clique(*clique_columns)).select(*links.columns)
        ),
        cliques,
    )


def _assign_group_ids(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Map each set to the ``id`` of the group with the same ``digest``."""
    group_ids = groups.select("digest", F.col("id").alias("group_id"))
    return salted_join(
        sets.select("id", "digest"), group_ids, "digest", spread_by="id"
    ).select("id", "group_id")


def _order_tokens(sets: DataFrame, required: Column, fresh: Column) -> DataFrame:
    """Sort tokens by ascending frequency, dropping unmatchable tokens and sets left with fewer than ``required``."""
    annotated = sets.select(
        "id", "tokens", required.cast("int").alias("required"), fresh.alias("fresh")
    )
    postings = annotated.select(
        "id", "required", "fresh", F.explode("tokens").alias("token")
    )
    frequencies = postings.groupBy("token").agg(
        F.count("*").alias("frequency"), F.max("fresh").alias("wanted")
    )
    shared_tokens = frequencies.where((F.col("frequency") > 1) & F.col("wanted"))
    ordered = (
        salted_join(postings, shared_tokens, "token", spread_by="id")
        .groupBy("id", "required", "fresh")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "token")))["token"].alias(
                "tokens"
            )
        )
        .where(F.size("tokens") >= F.col("required"))
    )
    return materialize(
        ordered.withColumn(
            "digest", F.sha2(F.to_json(F.struct("tokens", "required", "fresh")), 256)
        )
    )


def _generate_candidate_pairs(groups: DataFrame) -> DataFrame:
    blocks = _assign_blocks(groups)
    pairs = join_in_tiles(blocks.where("fresh"), blocks).where(
        (F.col("a.id") < F.col("b.id")) | ~F.col("b.fresh")
    )
    pairs = pairs.where(
        F.least(_overlap_upper_bound("a", "b"), _overlap_upper_bound("b", "a"))
        >= F.greatest("a.required", "b.required")
    )
    if "cliques" in blocks.columns:
        pairs = pairs.where(~in_same_clique("a.cliques", "b.cliques"))
    return pairs.select(
        F.least("a.id", "b.id").alias("id"),
        F.greatest("a.id", "b.id").alias("other_id"),
    ).distinct()


def _with_signature(groups: DataFrame) -> DataFrame:
    bit_positions = F.transform(
        "tokens",
        lambda token: F.pmod(F.hash(token), F.lit(64 * len(SIGNATURE_COLUMNS))),
    )

    def set_bit(bitmap: Column, position: Column) -> Column:
        return bitmap.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), position % 64)
        )

    def build_bitmap(offset: int) -> Column:
        positions_in_range = F.filter(
            bit_positions, lambda position: position.between(offset, offset + 63)
        )
        return F.aggregate(positions_in_range, F.lit(0).cast("long"), set_bit)

    bitmaps = {
        name: build_bitmap(64 * index) for index, name in enumerate(SIGNATURE_COLUMNS)
    }
    return groups.withColumns({"token_count": F.size("tokens"), **bitmaps})


def _overlap_upper_bound(side: str, other: str) -> Column:
    """Return an upper bound on the number of tokens that ``side`` shares with ``other``."""
    unshared = (
        F.col(f"{side}.{name}").bitwiseAND(F.bitwise_not(f"{other}.{name}"))
        for name in SIGNATURE_COLUMNS
    )
    return F.col(f"{side}.token_count") - sum(map(F.bit_count, unshared))


def _assign_blocks(groups: DataFrame) -> DataFrame:
    """Assign groups to blocks so that every matching pair shares at least one block."""
    root_block = groups.select(
        "*", F.lit(0).cast("long").alias("block"), F.lit(0).alias("position")
    )
    entries = _split_blocks(root_block, depth=1)
    final_blocks = []
    for depth in count(2):
        is_oversized = (F.col("comparisons") > CROWDED_COMPARISONS) & (
            F.col("least_required") >= depth
        )
        oversized = entries.where(is_oversized)
        if oversized.isEmpty():
            return union_all([*final_blocks, entries])
        sub_blocks = _split_blocks(
            oversized.join(groups.select("id", "tokens"), "id"), depth
        )
        blocks_to_split = _select_blocks_to_split(oversized, sub_blocks)
        final_blocks.append(entries.join(blocks_to_split, "block", "left_anti"))
        entries = sub_blocks.join(
            blocks_to_split.withColumnRenamed("block", "parent"), "parent", "left_semi"
        )


def _split_blocks(entries: DataFrame, depth: int) -> DataFrame:
    """Split blocks by each token that could be the ``depth``-th shared token of a match."""
    last_position = F.size("tokens") - F.col("required") + depth
    next_tokens = F.slice(
        "tokens", F.col("position") + 1, last_position - F.col("position")
    )
    passthrough_columns = (
        "id",
        "required",
        "fresh",
        "cliques",
        "token_count",
        *SIGNATURE_COLUMNS,
    )
    sub_blocks = entries.select(
        "*", F.posexplode(next_tokens).alias("skipped", "token")
    ).select(
        *[name for name in passthrough_columns if name in entries.columns],
        F.col("block").alias("parent"),
        (F.col("position") + F.col("skipped") + 1).alias("position"),
        F.xxhash64("block", "token").alias("block"),
    )
    if "cliques" in sub_blocks.columns:
        sub_blocks = _skip_largest_clique_pairs(materialize(sub_blocks))
    stats = sub_blocks.groupBy("block").agg(
        F.count("*").alias("block_size"),
        (F.count_if("fresh") * (F.count("*") - 1.0)).alias("comparisons"),
        F.min("required").alias("least_required"),
    )
    return materialize(
        salted_join(
            sub_blocks, stats.where(F.col("comparisons") > 0), "block", spread_by="id"
        )
    )


def _skip_largest_clique_pairs(entries: DataFrame) -> DataFrame:
    """Mark members of each block's largest clique as not ``fresh``, so they are only compared with non-members."""
    sizes = (
        entries.select("block", F.explode("cliques").alias("clique"))
        .groupBy("block", "clique")
        .count()
    )
    largest_cliques = sizes.groupBy("block").agg(
        F.array(F.max(F.struct("count", "clique"))["clique"]).alias("main")
    )
    joined = salted_join(entries, largest_cliques, "block", "left", spread_by="id")
    return joined.withColumn("fresh", ~in_same_clique("cliques", "main")).drop("main")


def _select_blocks_to_split(oversized: DataFrame, sub_blocks: DataFrame) -> DataFrame:
    """Return blocks where splitting saves comparisons. Near-duplicates gain nothing: they share every sub-block."""
    cost = F.sum(F.col("comparisons") / F.col("block_size"))
    unsplit_costs = oversized.groupBy("block").agg(cost.alias("whole"))
    split_costs = sub_blocks.groupBy(F.col("parent").alias("block")).agg(
        cost.alias("split")
    )
    costs = unsplit_costs.join(split_costs, "block", "left")
    return materialize(
        costs.where(F.zeroifnull("split") < F.col("whole")).select("block")
    )


def _verify(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    sets = groups.select("id", "tokens", "required")
    pairs = candidates.join(sets, "id").join(
        sets.toDF("other_id", "other_tokens", "other_required"), "other_id"
    )
    overlap = F.size(F.array_intersect("tokens", "other_tokens"))
    both_directions = F.array(
        F.struct(
            F.col("id").alias("group_id"), F.col("other_id").alias("matched_group_id")
        ),
        F.struct(
            F.col("other_id").alias("group_id"), F.col("id").alias("matched_group_id")
        ),
    )
    matches = pairs.where(overlap >= F.greatest("required", "other_required"))
    return matches.select(F.inline(both_directions), overlap.alias("shared"))
