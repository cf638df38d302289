"""Description matching with a similarity threshold, for catalogues too large to list every match.

In a large catalogue most matches are spurious: a long description shares six words with a constant
fraction of all others, so the match count grows quadratically with catalogue size. A minimum
similarity prunes these matches. It also raises the overlap required for long descriptions, so only
their rarer words are needed to generate candidate pairs.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.films.keywords import (
    FILM_KEYWORDS,
    MIN_SHARED_WORDS,
    to_token_sets,
    extract_rented_film_words,
)
from matinee.functions.numbers import ratio
from matinee.operators.overlap import Matches, find_overlapping_sets
from matinee.sources.tables import Sources


def find_similar_descriptions(words: DataFrame, min_similarity: float) -> DataFrame:
    """Return all matches with a Jaccard ``similarity`` of at least ``min_similarity``, plus some near misses.

    Filters on a necessary condition: the overlap must be at least that fraction of each set's words.
    """
    min_overlap = F.greatest(
        F.lit(MIN_SHARED_WORDS),
        F.ceil(F.size("tokens") * F.lit(Decimal(str(min_similarity)))),
    )
    matches = find_overlapping_sets(to_token_sets(words), min_overlap)
    members_with_size = matches.members.join(
        to_token_sets(words).select("id", F.size("tokens").alias("size")), "id"
    )
    similarity = ratio(
        "shared", F.col("size") + F.col("matched_size") - F.col("shared")
    )
    pairs = (
        Matches(members_with_size, matches.links)
        .pairs("size")
        .select("id", "matched_id", "shared", similarity)
    )
    return pairs.toDF(*FILM_KEYWORDS.columns, "similarity")


def approx_film_keywords(
    spark: SparkSession, source_dir: str, min_similarity: float = 0.3
) -> DataFrame:
    """Find highly similar film descriptions, skipping the weak matches that make exact matching expensive."""
    return find_similar_descriptions(
        extract_rented_film_words(Sources.read(spark, source_dir)), min_similarity
    )
