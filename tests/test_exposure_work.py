"""Tests that exposure is computed without shuffling one row per recommendation. All data is synthetic."""

import json

from pyspark.sql import functions as F

from matinee.recommendations.evaluation import compute_exposure
from matinee.storage.scratch import materialize
from tests.compare import rows
from tests.work import measured


def test_duplicate_film_counts_customer_once_without_shuffling_entries(spark):
    entries = [
        {"film_id": film_id, "recommendation_position": position}
        for position, film_id in enumerate((1, 0, 1), 1)
    ]
    recommendations_df = (
        spark.range(1000)
        .toDF("customer_id")
        .withColumn("recommendations", F.lit(json.dumps(entries)))
    )
    recommendations_df = materialize(recommendations_df)
    films_df = spark.range(3).toDF("film_id")
    with measured(spark) as metrics:
        actual = rows(
            compute_exposure(recommendations_df, films_df, films_df),
            "film_id",
            "slots",
            "customers",
            "first_places",
            "avg_position",
        )
    assert actual == [
        (0, 1000, 1000, 0, 2.0),
        (1, 2000, 1000, 1000, 2.0),
        (2, 0, 0, 0, None),
    ]
    assert sum(map(sum, metrics.shuffles)) < 1000
