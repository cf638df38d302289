"""Film similarity based on keyword overlap between descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.customers.history import get_known_customer_rentals
from matinee.functions.text import extract_keywords
from matinee.operators.cliques import find_cliques
from matinee.operators.graphs import connected_components
from matinee.operators.overlap import (
    Matches,
    find_overlapping_sets,
    find_overlapping_sets_with_cliques,
)
from matinee.operators.skew import salted_join
from matinee.sources.tables import Sources
from matinee.storage.scratch import in_scratch_scope, materialize
from matinee.storage.table import TableSpec
from matinee.storage.warehouse import Warehouse

# Two descriptions match if they share more than five words.
MIN_SHARED_WORDS = 6

FILM_KEYWORDS = TableSpec(
    name="film_keywords",
    description="Pairs of rented films whose descriptions share more than five words, in both directions.",
    key=("film_id", "matched_film_id"),
    columns={
        "film_id": "A rented film.",
        "matched_film_id": "Another rented film with a similar description.",
        "word_matches": "The number of different words that both descriptions use, stop words aside.",
    },
).with_key_checks()


def extract_film_words(film: DataFrame, rentals: DataFrame) -> DataFrame:
    """Return ``film_id`` and ``words`` for the films in ``rentals``, tokenizing each description only once."""
    rented_films = film.join(
        rentals.select("film_id").distinct(), "film_id", "left_semi"
    )
    return rented_films.select(
        "film_id", extract_keywords(F.col("description")).alias("words")
    )


def get_rented_films(sources: Sources) -> DataFrame:
    """Return the ``film_id`` of every inventory item rented by a known customer."""
    rented_inventory = (
        get_known_customer_rentals(sources).select("inventory_id").distinct()
    )
    return sources.inventory.join(rented_inventory, "inventory_id", "left_semi").select(
        "film_id"
    )


def extract_rented_film_words(sources: Sources) -> DataFrame:
    return materialize(extract_film_words(sources.film, get_rented_films(sources)))


def to_token_sets(words: DataFrame) -> DataFrame:
    """Rename the output columns of :func:`extract_film_words` to match the overlap join's input schema."""
    return words.withColumnsRenamed({"film_id": "id", "words": "tokens"})


def match_descriptions(
    words: DataFrame, min_shared_words: int = MIN_SHARED_WORDS
) -> Matches:
    return find_overlapping_sets(to_token_sets(words), required=F.lit(min_shared_words))


def find_compact_matches(words: DataFrame) -> Matches:
    """Find matches for jobs that do not enumerate pairs, representing films with shared boilerplate as a clique."""
    return find_overlapping_sets_with_cliques(to_token_sets(words), MIN_SHARED_WORDS)


def matches_from_stored_pairs(pairs: DataFrame, film: DataFrame) -> Matches:
    """Build the equivalent of :func:`find_compact_matches` from the stored table's ``pairs``."""
    return Matches.from_pairs(
        pairs,
        find_cliques(
            to_token_sets(materialize(extract_film_words(film, pairs))),
            MIN_SHARED_WORDS,
        ),
    )


def expand_to_film_pairs(matches: Matches) -> DataFrame:
    """Expand matches into film pairs with the ``FILM_KEYWORDS`` schema."""
    return matches.pairs().toDF(*FILM_KEYWORDS.columns)


def get_film_groups(matches: Matches) -> DataFrame:
    """Return ``film_id`` and ``group_id``. Films in the same group match exactly the same other films."""
    return matches.members.withColumnRenamed("id", "film_id")


def build_inverted_index(words: DataFrame) -> DataFrame:
    """Return one row per word and film, with the word's document frequency."""
    postings = words.select(F.explode("words").alias("desc_word"), "film_id")
    frequencies = postings.groupBy("desc_word").agg(F.count("*").alias("film_count"))
    return salted_join(postings, frequencies, "desc_word", spread_by="film_id")


def find_film_components(words: DataFrame) -> DataFrame:
    """Find connected components of matching films. Duplicates and cliques are single nodes to avoid pair expansion."""
    matches = find_compact_matches(words).flattened()
    groups = get_film_groups(matches)
    membership_edges = groups.groupBy("film_id").agg(
        F.min("group_id").alias("source"), F.max("group_id").alias("target")
    )
    edges = (
        membership_edges.drop("film_id")
        .where("source != target")
        .union(matches.links.drop("shared"))
    )
    components = connected_components(edges).toDF("group_id", "component")

    group_sizes = groups.groupBy(F.col("group_id").alias("matched_group_id")).count()
    neighbor_count = F.col("count") - (
        F.col("group_id") == F.col("matched_group_id")
    ).cast("int")
    links_with_sizes = salted_join(
        matches.links, group_sizes, "matched_group_id", spread_by="group_id"
    )
    degrees = links_with_sizes.groupBy("group_id").agg(
        F.sum(neighbor_count).alias("degree")
    )

    matched_films = (
        salted_join(
            groups,
            components.join(degrees, "group_id"),
            "group_id",
            spread_by="film_id",
        )
        .groupBy("film_id")
        .agg(F.min("component").alias("component"), F.sum("degree").alias("degree"))
    )
    films = materialize(
        words.join(matched_films, "film_id", "left").select(
            "film_id",
            F.coalesce("component", "film_id").alias("component"),
            F.zeroifnull("degree").alias("direct_matches"),
        )
    )
    component_stats = films.groupBy("component").agg(
        F.min("film_id").alias("family_id"), F.count("*").alias("family_size")
    )
    film_families = salted_join(
        films, component_stats, "component", spread_by="film_id"
    )
    return film_families.select("film_id", "family_id", "family_size", "direct_matches")


@in_scratch_scope
def film_keywords(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    min_shared_words: int = MIN_SHARED_WORDS,
) -> DataFrame:
    """Publish the pairs of rented films whose descriptions share at least ``min_shared_words`` words."""
    matches = match_descriptions(
        extract_rented_film_words(Sources.read(spark, source_dir)), min_shared_words
    )
    return Warehouse(spark, warehouse_dir).publish(
        FILM_KEYWORDS, expand_to_film_pairs(matches)
    )


def film_keyword_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build an inverted index of rented films' descriptions for search and stop word selection."""
    return build_inverted_index(
        extract_rented_film_words(Sources.read(spark, source_dir))
    )


def film_keyword_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group rented films into families, such as series and reissues, by transitive description matches."""
    return find_film_components(
        extract_rented_film_words(Sources.read(spark, source_dir))
    )
