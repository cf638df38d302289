"""Detection of boilerplate: passages shared by many otherwise different token sets.

All sets that contain such a passage's tokens match each other and form a clique. One membership record
per set carries the same information as listing every pair. The choice of cliques only affects how
matches are represented, never which sets match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.skew import salted_join
from matinee.storage.scratch import materialize

# Smaller groups are represented as explicit pairs.
MIN_CLIQUE_SIZE = 64


def find_cliques(token_sets: DataFrame, required: int) -> DataFrame | None:
    """Return ``id`` and sorted ``cliques`` for each set that belongs to a clique, or None if there are no cliques.

    A clique is identified by the hash of its core: an n-gram of length ``required`` found in many sets' ``tokens``.
    """
    starts = F.sequence(F.lit(1), F.size("tokens") - required + 1)
    ngram = F.explode(
        F.transform(starts, lambda start: F.slice("tokens", start, required))
    )
    ngrams = token_sets.where(F.size("tokens") >= required).select(
        "id", ngram.alias("core")
    )
    if _filter_frequent_cores(ngrams.withColumn("core", F.xxhash64("core"))).isEmpty():
        return None

    postings = token_sets.select("id", F.explode("tokens").alias("token"))
    core_tokens = _select_dominant_cores(ngrams).select(
        "core", F.explode("core").alias("token")
    )
    rarest_token = F.min(F.struct("count", "token"))["token"].alias("token")
    anchor_tokens = materialize(
        core_tokens.join(postings.groupBy("token").count(), "token")
        .groupBy("core")
        .agg(rarest_token)
    )
    candidates = salted_join(postings, anchor_tokens, "token", spread_by="id").join(
        token_sets, "id"
    )
    core_matches = candidates.where(F.size(F.array_except("core", "tokens")) == 0)
    core_matches = materialize(
        core_matches.select("id", F.xxhash64("core").alias("core"))
    )

    members = salted_join(
        core_matches,
        _select_dominant_cores(core_matches),
        "core",
        "left_semi",
        spread_by="id",
    )
    return materialize(
        members.groupBy("id").agg(F.sort_array(F.collect_list("core")).alias("cliques"))
    )


def _filter_frequent_cores(core_matches: DataFrame) -> DataFrame:
    return core_matches.groupBy("core").count().where(F.col("count") >= MIN_CLIQUE_SIZE)


def _select_dominant_cores(core_matches: DataFrame) -> DataFrame:
    """Pick each set's most frequent core and keep the cores picked by at least ``MIN_CLIQUE_SIZE`` sets.

    A long passage yields many cores, but only one is needed to represent it.
    """
    with_counts = salted_join(
        core_matches, _filter_frequent_cores(core_matches), "core", spread_by="id"
    )
    return _filter_frequent_cores(
        with_counts.groupBy("id").agg(
            F.max(F.struct("count", "core"))["core"].alias("core")
        )
    )


def in_same_clique(cliques: str, other_cliques: str) -> Column:
    return F.coalesce(F.arrays_overlap(cliques, other_cliques), F.lit(False))
