"""Naive Bayes prediction of a film's category from its description.

The model is a table of counts per word and category. Subtracting a film's own contribution is
equivalent to training without its labels, so one pass gives exact leave-one-out predictions for all films.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.text import extract_normalized_words
from matinee.learning.fitting import count_by_label
from matinee.operators.skew import salted_join
from matinee.sources.tables import Sources
from matinee.storage.scratch import materialize

# Smoothing pseudo-count of films added to each word, distributed according to the category priors.
SMOOTHING_FILMS = 4


def suggest_categories(film: DataFrame, film_category: DataFrame) -> DataFrame:
    """Return each film's ``known_categories``, its ``predicted_category``, and whether they match (``agrees``)."""
    labels = film_category.groupBy("film_id").agg(
        F.sort_array(F.collect_list("category_id")).alias("known_categories")
    )
    films = materialize(
        film.join(labels, "film_id", "left").select(
            "film_id",
            F.coalesce("known_categories", F.array()).alias("known_categories"),
            extract_normalized_words(F.col("description")).alias("words"),
        )
    )
    predictions = films.join(
        _predict_top_category(films, count_by_label(film_category, "category_id")),
        "film_id",
        "left",
    )
    is_match = F.when(
        F.size("known_categories") > 0,
        F.array_contains("known_categories", F.col("predicted_category")),
    )
    return predictions.select(
        "film_id", "known_categories", "predicted_category", is_match.alias("agrees")
    )


def _predict_top_category(
    films: DataFrame, category_sizes: dict[int, int]
) -> DataFrame:
    film_words = films.select(
        "film_id", "known_categories", F.explode("words").alias("word")
    )
    labeled_words = film_words.select(
        "word", F.explode("known_categories").alias("category_id")
    )
    word_counts = labeled_words.groupBy("word", "category_id").count()

    categories = F.lit(list(category_sizes)).cast("array<long>")
    size_map = F.map_from_arrays(
        categories, F.lit(list(category_sizes.values())).cast("array<long>")
    )
    held_out_count = F.array_contains("known_categories", F.col("category_id")).cast(
        "int"
    )
    prior = F.try_divide(
        size_map[F.col("category_id")] - held_out_count,
        sum(category_sizes.values()) - F.size("known_categories"),
    )

    prior_scores = (
        films.drop("words")
        .withColumn("category_id", F.explode(categories))
        .withColumn("points", F.log(prior))
    )
    word_scores = salted_join(
        film_words, word_counts, "word", spread_by="film_id"
    ).withColumn(
        "points",
        F.log1p(F.try_divide(F.col("count") - held_out_count, prior * SMOOTHING_FILMS)),
    )
    # Sum as decimals so scores are independent of row order and ties break deterministically.
    return (
        prior_scores.unionByName(word_scores.select(*prior_scores.columns))
        .where(prior > 0)
        .groupBy("film_id", "category_id")
        .agg(F.sum(F.col("points").cast("decimal(8,6)")).alias("points"))
        .groupBy("film_id")
        .agg(
            F.min_by("category_id", F.struct(-F.col("points"), "category_id")).alias(
                "predicted_category"
            )
        )
    )


def predicted_film_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict a category for every film, to fill in missing labels and flag possibly incorrect ones."""
    sources = Sources.read(spark, source_dir)
    return suggest_categories(sources.film, sources.film_category)
