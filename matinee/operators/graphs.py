"""Graph algorithms implemented as iterative joins, with intermediate results materialized to shared storage."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import union_all
from matinee.session import shuffle_partitions
from matinee.storage.scratch import materialize

# Number of PageRank iterations combined into one query plan between convergence checks.
ITERATIONS_PER_CHECK = 6
EDGES_PER_SALT = 50_000

# Small deltas are deferred once at most this fraction of the nodes has yet to converge.
UNCONVERGED_FRACTION = 0.005

# Salt reserved for the self-loop that carries a node's state to the next iteration.
OWN_STATE = -1


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for both endpoints of every edge (``source``, ``target``).

    A component is identified by one of its nodes. Each iteration merges every node into the node with
    the lowest hash among itself and its neighbours. The hash is reseeded each time, so any graph, even a
    long chain, is expected to contract fully in a logarithmic number of iterations (randomised contraction:
    Bögeholz, Brand and Todor, ICDE 2020).
    """
    remaining_edges = materialize(
        edges.select("source", "target")
        .union(edges.select("target", "source"))
        .distinct()
    )
    labels = None
    for seed in count():
        candidates = remaining_edges.select(
            "source", F.explode(F.array("source", "target")).alias("choice")
        )
        representative = F.min_by("choice", F.xxhash64("choice", F.lit(seed)))
        node_mapping = materialize(
            candidates.groupBy(F.col("source").alias("node")).agg(
                representative.alias("component")
            )
        )
        labels = (
            node_mapping
            if labels is None
            else _relabel(labels, "component", node_mapping)
        )
        contracted_edges = _relabel(
            _relabel(remaining_edges, "source", node_mapping), "target", node_mapping
        )
        remaining_edges = materialize(
            contracted_edges.where(F.col("source") != F.col("target")).distinct()
        )
        if remaining_edges.isEmpty():
            return labels.select("node", "component")


def _relabel(df: DataFrame, column: str, node_mapping: DataFrame) -> DataFrame:
    joined = df.join(node_mapping.toDF(column, "_merged"), column, "left")
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")


def compute_hop_distances(edges: DataFrame, max_hops: int) -> DataFrame:
    """Return ``source``, ``target`` and the shortest distance in ``hops`` (1 to ``max_hops``) over distinct ``edges``."""
    if max_hops < 1:
        raise ValueError("At least one hop is needed to reach anything.")
    frontier = edges.select("source", "target")
    outgoing_edges = frontier.toDF("via", "target")
    distances = frontier.withColumn("hops", F.lit(1))
    for hops in range(2, max_hops + 1):
        expanded = (
            frontier.toDF("source", "via")
            .join(outgoing_edges, "via")
            .select("source", "target")
            .distinct()
        )
        frontier = materialize(
            expanded.join(distances, ["source", "target"], "left_anti")
        )
        if frontier.isEmpty():
            break
        distances = distances.unionByName(frontier.withColumn("hops", F.lit(hops)))
    return distances


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``score``, ``weight_in`` and ``weight_out``.

    ``edges`` has ``source``, ``target`` and ``weight`` and is read several times. Dangling nodes (those
    with no outgoing edges) distribute their score uniformly. Scores sum to 1, and each is within the
    relative ``tolerance`` of the exact solution.

    Nodes propagate score deltas. Once nearly all nodes have converged, negligible deltas are deferred, so
    the slowly converging rest, such as two nodes that link only to each other, keep only their own edges active.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping must be at least 0 and below 1.")
    degrees = materialize(_compute_degrees(nodes, edges))
    scores = degrees.withColumns(
        {"score": F.col("weight_in") + 1.0, "sent": F.lit(0.0)}
    )
    is_dangling = F.col("weight_out") == 0
    teleport_expr = F.avg(
        F.col("score") * F.when(is_dangling, 1.0).otherwise(1 - damping)
    )
    teleport = scores.agg(teleport_expr).first()[0]
    if teleport is None:
        return scores.select("node", "score", "weight_in", "weight_out")

    # Partition the edges once so that iterations only shuffle scores.
    n_partitions = shuffle_partitions(edges.sparkSession)
    transitions = (
        _compute_transition_weights(edges, degrees, damping)
        .repartition(n_partitions, "node", "salt")
        .persist()
    )
    delta = residual = F.col("score") - F.col("sent")
    adjusted_score = F.lit(teleport)
    defer_small_deltas = False
    try:
        while True:
            scores = _propagate_deltas(
                scores.withColumn("change", delta).withColumn("score", adjusted_score),
                transitions,
            )
            for _ in range(ITERATIONS_PER_CHECK - 1):
                scores = _propagate_deltas(
                    scores.withColumn("change", delta), transitions
                )
            scores = materialize(scores.join(degrees.drop("salts"), "node"))
            # For any teleport term, the fixed point is a multiple of the PageRank vector. Once every residual
            # is within a fraction of that term, the same fraction bounds each score's relative error.
            max_residual = teleport * tolerance / (2 + tolerance)
            is_unconverged = (F.abs(residual) > max_residual).cast("int")
            new_teleport, total_score, unconverged_fraction = scores.agg(
                teleport_expr, F.sum("score"), F.avg(is_unconverged)
            ).first()
            if not unconverged_fraction:
                return scores.select(
                    "node",
                    (F.col("score") / total_score).alias("score"),
                    "weight_in",
                    "weight_out",
                )
            if (
                defer_small_deltas := defer_small_deltas
                or unconverged_fraction <= UNCONVERGED_FRACTION
            ):
                delta, new_teleport = (
                    F.when(F.abs(residual) > max_residual / 2, residual),
                    teleport,
                )
            adjusted_score, teleport = (
                F.col("score") + (new_teleport - teleport),
                new_teleport,
            )
    finally:
        transitions.unpersist()


def _compute_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    endpoints = (
        nodes.select("node", zero.alias("entering"), zero.alias("leaving"))
        .union(edges.select("target", "weight", zero))
        .union(edges.select("source", zero, "weight"))
    )
    return endpoints.groupBy("node").agg(
        F.sum("entering").alias("weight_in"),
        F.sum("leaving").alias("weight_out"),
        (F.floor(F.count_if(F.col("leaving") > 0) / EDGES_PER_SALT) + 1).alias("salts"),
    )


def _compute_transition_weights(
    edges: DataFrame, degrees: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's damped transition probability, salting the edges of high-degree nodes."""
    salt = F.pmod(F.xxhash64("target"), F.col("salts")).alias("salt")
    transition_weight = (damping * F.col("weight") / F.col("weight_out")).alias("share")
    transitions = (
        edges.withColumnRenamed("source", "node")
        .join(degrees, "node")
        .select("node", salt, "target", transition_weight)
    )
    self_loops = degrees.select(
        "node",
        F.lit(OWN_STATE).cast("long").alias("salt"),
        F.col("node").alias("target"),
    )
    return union_all([transitions, self_loops])


def _propagate_deltas(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Propagate each non-null ``change`` along the node's outgoing edges and add it to the node's ``sent`` total."""
    max_salt = F.when(F.col("change").isNull(), OWN_STATE).otherwise(F.col("salts") - 1)
    salted_scores = scores.withColumn(
        "salt", F.explode(F.sequence(F.lit(OWN_STATE).cast("long"), max_salt))
    )
    is_self_loop = F.col("salt") == OWN_STATE
    return (
        transitions.join(salted_scores.hint("shuffle_hash"), ["node", "salt"])
        .groupBy(F.col("target").alias("node"))
        .agg(
            F.max(F.when(is_self_loop, F.col("salts"))).alias("salts"),
            F.sum(
                F.when(is_self_loop, F.col("score")).otherwise(
                    F.col("change") * F.col("share")
                )
            ).alias("score"),
            F.max(F.when(is_self_loop, F.col("sent") + F.zeroifnull("change"))).alias(
                "sent"
            ),
        )
    )
