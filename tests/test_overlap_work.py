"""Test that the overlap join prunes false-positive candidates before the shuffle, using synthetic sets."""

import random
from itertools import permutations

from pyspark.sql import functions as F

from matinee.operators.overlap import find_overlapping_sets
from tests.compare import rows
from tests.work import measured


def test_low_overlap_pairs_are_pruned_before_shuffle(spark, frame):
    rng = random.Random(0)
    sets = [[f"w{word}" for word in rng.sample(range(100), 10)] for _ in range(800)]
    sets += [[*tokens[:6], f"own{i}"] for i, tokens in enumerate(sets[:20])]
    with measured(spark) as metrics:
        matches = find_overlapping_sets(
            frame(list(enumerate(sets)), "id long, tokens array<string>"), F.lit(6)
        )
    overlaps = (
        (a, b, len(left & right))
        for (a, left), (b, right) in permutations(enumerate(map(set, sets)), 2)
    )
    assert set(rows(matches.pairs())) == {pair for pair in overlaps if pair[2] >= 6}
    assert sum(map(sum, metrics.shuffles)) < 40 * len(sets)
