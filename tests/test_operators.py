"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matinee.films.audiences import film_flow_rank
from matinee.operators import cooccurrence, overlap
from matinee.operators.cliques import find_cliques
from matinee.operators.cooccurrence import find_top_cooccurring_items
from matinee.operators.graphs import (
    connected_components,
    compute_hop_distances,
    page_rank,
)
from matinee.operators.overlap import (
    Matches,
    find_overlapping_sets,
    find_overlapping_sets_with_cliques,
)
from matinee.operators.percentiles import exact_percentiles
from matinee.operators.ranking import with_dense_ranks
from matinee.operators.sequences import with_sequence_number, join_list_heads
from matinee.operators.skew import aggregate_within_key, salted_join
from tests.compare import run_sql_definition, rows


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 3,000 rows, where a third have key 0 and some have a null key."""
    row_id = F.col("id")
    return spark.range(3000).withColumn(
        "key", F.when(row_id % 3 == 0, 0).when(row_id % 50 > 0, row_id % 700)
    )


def max_partition_size(df) -> int:
    return max(Counter(df.select(F.spark_partition_id()).collect()).values())


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(lopsided, how):
    lookup_df = lopsided.where(F.col("key") % 5 < 4).groupBy("key").count()
    salted_df = salted_join(lopsided, lookup_df, "key", how, spread_by="id")
    assert rows(salted_df) == rows(lopsided.join(lookup_df, "key", how))
    assert max_partition_size(salted_df) < 600


@pytest.mark.usefixtures("as_if_large")
def test_aggregate_within_key_splits_only_hot_keys_across_partitions(lopsided):
    df = lopsided.withColumn("part", F.col("id") % 400)
    counts_df = aggregate_within_key(
        df, "key", ["part"], [F.count("*").alias("count")], keys_as_in=lopsided
    )
    assert rows(counts_df) == rows(df.groupBy("key", "part").count())
    task_counts = Counter(
        key
        for key, _ in set(
            rows(counts_df.select("key", F.spark_partition_id().alias("task")))
        )
    )
    assert {key for key, count in task_counts.items() if count > 1} == {0, None}


def test_dense_ranks_sort_nulls_first_without_gaps(frame):
    rng = random.Random(1)
    amounts = [
        None,
        None,
        Decimal("1e19"),
        Decimal("-1e19"),
        *(Decimal(rng.randrange(-300, 90000)) / 100 for _ in range(3000)),
    ]
    df = frame(list(enumerate(amounts)), "id long, amount decimal(22,2)")
    ranked_df = with_dense_ranks(
        df, {"rising": F.col("amount"), "falling": -F.col("amount")}
    )

    sorted_amounts = sorted(set(amounts) - {None})
    asc_ranks, desc_ranks = (
        {value: rank for rank, value in enumerate([None, *order], 1)}
        for order in (sorted_amounts, sorted_amounts[::-1])
    )
    assert rows(ranked_df) == [
        (i, amount, asc_ranks[amount], desc_ranks[amount])
        for i, amount in enumerate(amounts)
    ]


@pytest.mark.parametrize("size", [1, 2, 11, 4000])
def test_exact_percentiles_match_numpy_interpolation(frame, size):
    rng = random.Random(size)
    cents = [
        rng.choice([0, 499, rng.randrange(-500, 500), rng.randrange(100000, 100400)])
        for _ in range(size)
    ]
    df = frame(
        [(None,), *((Decimal(value) / 100,) for value in cents)], "amount decimal(22,2)"
    )
    fractions = [0, 0.1, 0.3, 0.5, 0.9, 1]
    assert exact_percentiles(df, "amount", fractions) == [
        Decimal(f"{quantile / 100:.4f}") for quantile in np.quantile(cents, fractions)
    ]


def test_exact_percentiles_return_none_for_all_null_column(frame):
    assert exact_percentiles(
        frame([(None,)], "amount decimal(22,2)"), "amount", [0.1, 0.9]
    ) == [None, None]


@pytest.mark.usefixtures("as_if_large")
def test_sequence_numbers_are_contiguous_across_hot_key_partitions(lopsided):
    df = lopsided.dropna().withColumn(
        "value", F.when(F.col("id") % 2 == 0, -F.col("id"))
    )
    numbered_df = with_sequence_number(
        df,
        ["key"],
        ["id"],
        following="value",
        totals={"values": (F.count("value"), F.sum)},
    )

    groups = defaultdict(list)
    for row_id, key, value in rows(df):
        groups[key].append((row_id, value))
    expected = [
        (
            row_id,
            position,
            [*group, (None, None)][position][1],
            sum(value is not None for _, value in group),
        )
        for group in groups.values()
        for position, (row_id, _) in enumerate(group, 1)
    ]
    assert rows(numbered_df, "id", "sequence_number", "next_value", "values") == sorted(
        expected
    )
    assert (
        max_partition_size(numbered_df.where("key = 0 AND sequence_number > 0")) < 1000
    )


def test_join_list_heads_limits_entries_to_requested_depth(frame, lopsided):
    lists_df = with_sequence_number(lopsided.dropna(), ["key"], ["id"])
    requests_df = frame(
        [("one", 0, 1), ("pages", 0, 65), ("too deep", 1, 99), ("no list", -1, 5)],
        "name string, key long, depth long",
    )
    heads_df = (
        join_list_heads(requests_df, lists_df, ["key"])
        .groupBy("name")
        .agg(F.count("*").alias("entries"), F.max("id").alias("last"))
    )
    assert rows(heads_df) == [("one", 1, 0), ("pages", 65, 192), ("too deep", 4, 2801)]


def make_random_sets(seed: int) -> dict[int, list[str]]:
    """Generate sets with skewed token frequencies, including duplicates, near-duplicates, a huge and an empty set."""
    rng = random.Random(seed)
    tokens = [f"t{i}" for i in range(120)]
    sets = [
        {
            *rng.choices(
                tokens, [1 / (rank + 2) for rank in range(120)], k=rng.randrange(3, 20)
            )
        }
        for _ in range(150)
    ]
    sets += [sets[0] | sets[1] | {f"own{i}"} for i in range(12)]
    sets += [set(tokens[40:60]) - {tokens[40 + i]} for i in range(12)]
    return dict(enumerate(map(sorted, [*sets, tokens, []]), start=-5))


def brute_force_overlaps(sets, min_overlap, is_new=lambda _: True) -> list[tuple]:
    overlaps = (
        (a, b, len({*sets[a]} & {*sets[b]}))
        for a, b in permutations(sets, 2)
        if is_new(a) or is_new(b)
    )
    return sorted(
        (a, b, count)
        for a, b, count in overlaps
        if count >= max(min_overlap(sets[a]), min_overlap(sets[b]))
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("required", [1, 6])
def test_overlap_join_is_exact_when_splitting_oversized_blocks(frame, required):
    sets = make_random_sets(required)
    matches = find_overlapping_sets(
        frame(list(sets.items()), "id long, tokens array<string>"), F.lit(required)
    )
    assert rows(matches.pairs()) == brute_force_overlaps(sets, lambda _: required)


@pytest.mark.usefixtures("as_if_large")
def test_incremental_overlap_join_with_per_set_threshold(frame):
    sets = make_random_sets(2)
    df = frame(list(sets.items()), "id long, tokens array<string>")
    matches = find_overlapping_sets(
        df, F.floor(F.size("tokens") / 4) + 2, fresh=F.col("id") % 4 == 0
    )
    assert rows(matches.pairs()) == brute_force_overlaps(
        sets, lambda tokens: len(tokens) // 4 + 2, lambda id_: id_ % 4 == 0
    )


def test_duplicate_sets_collapse_to_one_group_and_link(frame):
    duplicates = [(i, [*"abcdefg", f"own{i}"]) for i in range(2000)]
    matches = find_overlapping_sets(
        frame(duplicates, "id long, tokens array<string>"), F.lit(6)
    )
    assert rows(matches.links) == [(0, 0, 7)]
    assert rows(matches.members) == [(i, 0) for i in range(2000)]


def expand_match_pairs(matches: Matches) -> list[tuple]:
    members = defaultdict(list)
    flattened = matches.flattened()
    for member, group in rows(flattened.members):
        members[group].append(member)
    links = rows(flattened.links, "group_id", "matched_group_id")
    return sorted(
        (a, b)
        for left, right in links
        for a in members[left]
        for b in members[right]
        if a != b
    )


def test_from_pairs_groups_sets_and_preserves_all_matches(frame):
    pairs = brute_force_overlaps(make_random_sets(6), lambda _: 6)
    matches = Matches.from_pairs(frame(pairs, "id long, matched_id long, shared long"))
    assert expand_match_pairs(matches) == [pair[:2] for pair in pairs]
    assert max(Counter(rows(matches.members, "group_id")).values()) >= 12


@pytest.mark.usefixtures("as_if_large")
def test_cliques_and_links_cover_each_match_exactly_once(frame):
    phrases = {2: ["t0", "t9", *"abcde"], 3: ["t0", *"efghijklmn"]}
    sets = {
        id_: list(
            dict.fromkeys(
                tokens
                + [
                    token
                    for step in phrases
                    if id_ % step == 0
                    for token in phrases[step]
                ]
            )
        )
        for id_, tokens in make_random_sets(7).items()
    }
    df = frame(list(sets.items()), "id long, tokens array<string>")
    pairs = brute_force_overlaps(sets, lambda _: 6)
    pairs_df = frame(pairs, "id long, matched_id long, shared long")
    cliques = find_cliques(df, 6)
    for matches in (
        find_overlapping_sets_with_cliques(df, 6),
        Matches.from_pairs(pairs_df, cliques),
    ):
        assert expand_match_pairs(matches) == [pair[:2] for pair in pairs]
        assert matches.links.count() < len(pairs) / 5
    assert (
        Matches.from_pairs(pairs_df.where("id + matched_id != 6"), cliques).in_cliques
        is None
    )


def test_overlap_join_prunes_candidates_when_all_tokens_are_frequent(
    frame, monkeypatch
):
    rng = random.Random(3)
    sets = [
        (i, [f"t{token}" for token in rng.sample(range(40), 7)]) for i in range(3000)
    ]
    candidate_counts = []
    original_verify = overlap._verify
    monkeypatch.setattr(overlap, "CROWDED_COMPARISONS", 400)
    monkeypatch.setattr(
        overlap,
        "_verify",
        lambda pairs, groups: candidate_counts.append(pairs.count())
        or original_verify(pairs, groups),
    )
    find_overlapping_sets(frame(sets, "id long, tokens array<string>"), F.lit(6))
    assert candidate_counts[0] < 0.02 * len(sets) ** 2 / 2


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("at_least", [1, 6])
def test_top_cooccurring_items_are_exact_with_skewed_basket_sizes(frame, at_least):
    rng = random.Random(4)
    baskets = [
        rng.sample(range(-3, 77), size)
        for size in [*[80] * 4, *[60] * 3, *[20] * 4, *[4] * 90, 1]
    ]
    baskets_df = frame(
        [(basket, item) for basket, items in enumerate(baskets) for item in items],
        "basket long, film long",
    )
    pair_counts = Counter(pair for items in baskets for pair in permutations(items, 2))
    expected = []
    for item in range(-3, 77):
        candidates = sorted(
            (-count, b)
            for (a, b), count in pair_counts.items()
            if a == item and count >= at_least
        )
        expected += [
            (item, other, -count, rank)
            for rank, (count, other) in enumerate(candidates[:10], 1)
        ]
    assert rows(
        find_top_cooccurring_items(baskets_df, "basket", "film", at_least, top=10)
    ) == sorted(expected)


def test_cooccurrence_skips_self_join_for_baskets_containing_all_items(
    spark, monkeypatch
):
    join_row_counts = []

    def track_row_count(join):
        return (
            lambda *args: join_row_counts.append((pairs_df := join(*args)).count())
            or pairs_df
        )

    for name in ("pairs_in_blocks", "join_in_tiles"):
        monkeypatch.setattr(
            cooccurrence, name, track_row_count(getattr(cooccurrence, name))
        )
    basket_expr = "explode(array_append(sequence(-10, -1), int(id / 4))) AS basket"
    assert (
        find_top_cooccurring_items(
            spark.range(2000).selectExpr(basket_expr, "id"), "basket", "id", 6, top=10
        ).count()
        == 20_000
    )
    assert sum(join_row_counts) < 2 * 2000


def test_connected_components_with_long_chain_star_and_self_loop(frame):
    edges = [
        *((node, node + 1) for node in range(300)),
        *((1000, leaf) for leaf in range(1001, 1040)),
        (-1, -1),
    ]
    components = defaultdict(list)
    for node, component in rows(
        connected_components(frame(edges, "source long, target long"))
    ):
        components[component].append(node)
    assert sorted(components.values()) == [
        [-1],
        list(range(301)),
        list(range(1000, 1040)),
    ]
    assert all(component_id in nodes for component_id, nodes in components.items())


def test_hop_distances_use_shortest_paths_within_hop_limit(frame):
    edges_df = frame(
        [(1, 2), (2, 3), (3, 4), (4, 5), (1, 3)], "source long, target long"
    )
    assert rows(
        compute_hop_distances(edges_df, 2).where("source = 1"), "target", "hops"
    ) == [(2, 1), (3, 1), (4, 2)]


def solve_page_rank(
    nodes: list[int], weights: dict[tuple[int, int], int]
) -> dict[int, float]:
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[node_index[target], node_index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0),
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores))


@pytest.mark.usefixtures("as_if_large")
def test_page_rank_with_hub_rank_sink_and_dangling_nodes(frame):
    weights = {
        **{(0, leaf): leaf for leaf in range(1, 25)},
        (1, 0): 3,
        (2, 26): 1,
        (26, 27): 9,
        (27, 26): 1,
    }
    edges_df = frame(
        [(*edge, weight) for edge, weight in weights.items()],
        "source long, target long, weight long",
    )
    scores = dict(
        rows(
            page_rank(frame([(node,) for node in range(30)], "node long"), edges_df),
            "node",
            "score",
        )
    )
    assert scores == pytest.approx(solve_page_rank(list(range(30)), weights), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)


def test_film_flow_rank_matches_page_rank_of_consecutive_rentals(spark, awkward_dir):
    transitions = [
        (row["film_id"], row["next_film_id"])
        for row in run_sql_definition("film_successions", awkward_dir)
    ]
    weights = Counter(
        (film, next_film)
        for film, next_film in transitions
        if next_film not in (None, film)
    )
    expected = solve_page_rank(sorted({film for film, _ in transitions}), weights)
    outgoing, incoming = (
        Counter(edge[endpoint] for edge in weights.elements()) for endpoint in (0, 1)
    )
    assert rows(film_flow_rank(spark, awkward_dir)) == [
        (film, pytest.approx(score, rel=0.001), incoming[film], outgoing[film])
        for film, score in expected.items()
    ]
