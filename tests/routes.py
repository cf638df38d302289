"""Helpers that force small test tables through the code paths used for large tables."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from matinee.operators import blocks, cliques, graphs, overlap, sequences, skew
from matinee.recommendations import recommender
from matinee.session import default_setting

SMALL_LIMITS = {
    skew: {"SMALL_INPUT_BYTES": 0, "PROBE_FRACTION": 1.0, "ROWS_PER_SALT": 8},
    blocks: {"TILE_SIZE": 4},
    cliques: {"MIN_CLIQUE_SIZE": 5},
    overlap: {"CROWDED_COMPARISONS": 30},
    sequences: {"PAGE_SIZE": 4},
    graphs: {"EDGES_PER_SALT": 8},
    recommender: {"MAX_NEIGHBOURS": 5},
}


@contextmanager
def shuffled_joins(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcasts and AQE partition coalescing so joins shuffle both sides across all tasks."""
    with (
        default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        default_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield


@contextmanager
def routes_for_large_tables(spark: SparkSession) -> Iterator[None]:
    """Force shuffle joins and lower the thresholds that trigger salting, tiling and other splitting strategies."""
    with shuffled_joins(spark), pytest.MonkeyPatch.context() as patch:
        for module, limits in SMALL_LIMITS.items():
            for name, limit in limits.items():
                patch.setattr(module, name, limit)
        yield
