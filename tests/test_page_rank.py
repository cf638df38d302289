"""Test that slowly converging nodes do not force PageRank to reprocess every edge, using a synthetic graph."""

import random

import pytest

from matinee.operators.graphs import page_rank
from tests.compare import rows
from tests.test_operators import solve_page_rank
from tests.work import measured


def test_two_node_rank_sink_keeps_shuffle_volume_bounded(spark, frame):
    rng, nodes = random.Random(0), list(range(1002))
    weights = {
        (node, target): 1
        for node in range(1000)
        for target in rng.sample(range(1000), 30)
    }
    weights |= {(0, 1000): 1, (1000, 1001): 1, (1001, 1000): 1}
    edges_df = frame(
        [(*edge, weight) for edge, weight in weights.items()],
        "source long, target long, weight long",
    )
    with measured(spark) as metrics:
        scores = dict(
            rows(
                page_rank(frame([(node,) for node in nodes], "node long"), edges_df),
                "node",
                "score",
            )
        )
    assert scores == pytest.approx(solve_page_rank(nodes, weights), rel=0.001)
    assert sum(map(sum, metrics.shuffles)) < 10 * len(weights)
