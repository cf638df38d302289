"""Test business rule edge cases against manually calculated results."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from matinee.customers.lifecycle import summarise_lifecycles
from matinee.customers.tiers import with_tiers
from matinee.films.keywords import (
    expand_to_film_pairs,
    extract_film_words,
    match_descriptions,
)
from matinee.films.rankings import (
    BLENDED_RANK,
    OVERALL_RANK,
    rank_totals,
    with_metric_ranks,
)
from matinee.functions.text import extract_keywords
from matinee.operators.overlap import Matches
from matinee.recommendations.recommender import POSITION, Recommender
from matinee.recommendations.rules import RuleWeights
from matinee.reports.categories import category_top_films
from matinee.reports.stores import assign_spend_bands, store_value_outliers
from tests.compare import rows

LOADED_AT = "2006-10-01"


def test_reporting_period_ends_at_start_of_last_day(spark, tables):
    timestamps = [
        "2004-12-31 23:59:59",
        "2005-01-01",
        "2006-06-30",
        "2006-06-30 00:00:01",
        None,
    ]
    source_dir = tables(
        rental=[
            (rental_id, None, 1, timestamp, LOADED_AT)
            for rental_id, timestamp in enumerate(timestamps)
        ],
        inventory=[(1, 7)],
        film_category=[(7, 1), (7, 2)],
    )
    assert rows(category_top_films(spark, source_dir)) == [(1, 7, 2, 1), (2, 7, 2, 1)]


def test_store_report_is_sorted_with_null_store_last(spark, awkward_dir):
    sort_keys = [
        (row.store_id is None, row.store_id, row.rental_month)
        for row in store_value_outliers(spark, awkward_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys) and sort_keys[-1][0]


def test_percentile_thresholds_are_inclusive_for_outliers_and_tiers(frame):
    amounts = [(-1, None), *((i, Decimal(i) / 10) for i in range(11))]
    bands_df = assign_spend_bands(
        frame(amounts, "customer_id long, amount decimal(22,2)")
    )
    assert [row[-1] for row in rows(bands_df)] == [
        "unknown",
        *["low"] * 2,
        *["core"] * 7,
        *["high"] * 2,
    ]
    tiers_df = with_tiers(
        frame(amounts, "customer_id long, first_30_day_revenue decimal(22,2)")
    )
    assert [row[-1] for row in rows(tiers_df)] == [
        "did_not_purchase",
        *["bronze"] * 3,
        *["silver"] * 3,
        *["gold"] * 3,
        *["platinum"] * 2,
    ]


def test_lifecycle_summary(sources):
    source_tables = sources(
        store_customer=[(1, 1), (2, 1), (3, 1)],
        rental=[
            (11, 1, 1, "2006-01-01 23:00", LOADED_AT),
            (12, 1, 2, "2006-01-31 23:00", LOADED_AT),
            (13, 1, 2, "2006-01-31 23:00:01", LOADED_AT),
            (21, 2, 2, None, LOADED_AT),
            (22, 2, 1, "2006-01-01", LOADED_AT),
        ],
        payment=[
            (12, 3, "1.00", LOADED_AT),
            (12, 3, "1.00", LOADED_AT),
            (13, 1, "5.00", LOADED_AT),
        ],
        inventory=[(1, 1), (2, 2)],
        film=[(1, "Cast", None), (2, "No cast", None)],
        film_actor=[(1, 8)],
    )
    null_actor_first = '[{"rank":1,"actor_id":null},{"rank":2,"actor_id":8}]'
    assert rows(summarise_lifecycles(source_tables)) == [
        (
            1,
            Decimal(2),
            Decimal(7),
            "Cast",
            "No cast",
            10.0,
            datetime(2006, 1, 31, 23, 0, 1),
            null_actor_first,
        ),
        (
            2,
            None,
            None,
            "Cast",
            "No cast",
            None,
            None,
            '[{"rank":1,"actor_id":8},{"rank":2,"actor_id":null}]',
        ),
        (3, None, None, None, None, None, None, '[{"rank":1,"actor_id":null}]'),
    ]
    assert rows(
        summarise_lifecycles(source_tables, gap_per_payment=False),
        "avg_days_between_rentals",
    )[-1] == (15.0,)


def test_extract_keywords_splits_only_on_spaces_and_uses_unicode_lowercasing(frame):
    expected = {
        "The  Cat, WHO\tcame the cat,": ["", "cat,", "who\tcame"],
        "ΟΔΟΣ \u0130 \u00c9 E\u0301 a\u00a0b": [
            "οδος",
            "i\u0307",
            "\u00e9",
            "e\u0301",
            "a\u00a0b",
        ],
        " ": [""],
        "": None,
        None: None,
    }
    df = frame([(text,) for text in expected], "text string")
    assert (
        dict(rows(df.withColumn("words", extract_keywords(F.col("text"))))) == expected
    )


def test_description_match_requires_six_shared_words(frame):
    descriptions = ["1 2 3 4 5 6 ", "1 2 3 4 5 the of", " 5 4 3 2 1", "1 2 3 4 5 6 "]
    films_df = frame(list(enumerate(descriptions)), "film_id long, description string")
    words_df = extract_film_words(films_df, rentals=films_df.where("film_id < 3"))
    assert rows(expand_to_film_pairs(match_descriptions(words_df))) == [
        (0, 2, 6),
        (2, 0, 6),
    ]


def test_film_ranks(frame, sources):
    totals_df = frame(
        [
            (None, Decimal(50), 9, 1),
            (1, Decimal("0.30"), 3, 3),
            (2, Decimal("0.10"), 3, 1),
            (3, None, 1, 1),
            (4, Decimal(7), 2, 0),
        ],
        "film_id long, amount decimal(22,2), rentals long, customers long",
    )
    assert [row[-3:] for row in rows(with_metric_ranks(totals_df))] == [
        (2, 1, 2),
        (4, 2, 3),
        (5, 2, 3),
        (1, 4, 1),
        (3, 3, 1),
    ]
    source_tables = sources(
        film_category=[(1, 1), (2, 1), (3, 1), (4, 1)],
        film_actor=[(1, 1), (2, 1), (4, 1)],
    )
    assert rows(rank_totals(totals_df, source_tables)) == [
        (1, 3, 2),
        (2, 3, 2),
        (4, 2, 1),
    ]


def test_recommendations_backfill_when_top_films_are_already_watched(frame, sources):
    films = range(1, 301)
    catalogue = sources(
        film_category=[*((film, 1) for film in films), (299, 2)],
        film_actor=[(film, 7 if film == 300 else 8) for film in films],
    )
    ranks_df = frame(
        [(film, film, film) for film in films],
        f"film_id long, {BLENDED_RANK} long, {OVERALL_RANK} long",
    )
    matches = Matches.from_pairs(
        frame(
            [(1, 299, 6), (299, 1, 6)],
            "film_id long, matched_film_id long, word_matches long",
        )
    )
    preferences_df = frame(
        [(5, 1, 7, 200)],
        "customer_id long, top_category long, top_actor long, film_count long",
    )
    watched_df = frame(
        [(5, film) for film in range(1, 201)], "customer_id long, film_id long"
    )

    recommendations_df = Recommender.prepare(catalogue, ranks_df, matches).best_offers(
        preferences_df, watched_df
    )
    assert rows(recommendations_df, POSITION, "film_id") == list(
        enumerate([299, 300, *range(201, 209)], 1)
    )


def test_negative_rule_weights_are_rejected():
    with pytest.raises(ValueError, match="negative"):
        RuleWeights(actor=-1)
