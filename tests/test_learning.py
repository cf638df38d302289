"""Tests that trained models beat simple baselines on held-out data without data leakage."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from matinee.customers.history import get_watched_films
from matinee.learning.categories import predicted_film_category, suggest_categories
from matinee.learning.lapse import estimate_lapses, predicted_customer_lapse
from matinee.learning.recommendations import learned_film_recommendations
from matinee.learning.segments import customer_taste_segments
from matinee.learning.value import predicted_customer_value
from matinee.learning.weights import learned_match_weights
from matinee.sources.tables import Sources
from tests.compare import rows, sql

CUTOFF = datetime(2006, 7, 1)


@pytest.fixture
def source_dir(sample_dirs) -> str:
    return sample_dirs["small"]


def test_learned_recommendations_beat_popularity_baseline(spark, source_dir):
    train_pairs, test_pairs = (
        set(rows(get_watched_films(split), "customer_id", "film_id"))
        for split in Sources.read(spark, source_dir).split_at(CUTOFF)
    )
    renter_counts = Counter(film_id for _, film_id in train_pairs)
    films_by_popularity = sorted(
        renter_counts, key=lambda film_id: (-renter_counts[film_id], film_id)
    )

    recommendations = defaultdict(list)
    for customer_id, *entry in rows(learned_film_recommendations(spark, source_dir)):
        recommendations[customer_id].append(entry)
    assert set(recommendations) == {customer_id for customer_id, _ in train_pairs}

    hits = baseline_hits = 0
    for customer_id, entries in recommendations.items():
        positions, film_ids, scores, hit_flags = zip(*entries)
        candidates = [
            film_id
            for film_id in films_by_popularity
            if (customer_id, film_id) not in train_pairs
        ]
        assert (
            positions == tuple(range(1, 11))
            and len(set(film_ids) & set(candidates)) == 10
        )
        assert list(scores) == sorted(scores, reverse=True)
        assert hit_flags == tuple(
            (customer_id, film_id) in test_pairs for film_id in film_ids
        )
        hits += sum(hit_flags)
        baseline_hits += sum(
            (customer_id, film_id) in test_pairs for film_id in candidates[:10]
        )
    assert hits > 1.5 * baseline_hits


def test_predicted_value_beats_mean_baseline(spark, source_dir):
    revenue_query = """
        SELECT
            customer_id,
            coalesce(sum(amount) FILTER (rental_date <= started + INTERVAL 720 HOUR), 0),
            coalesce(sum(amount) FILTER (rental_date <= started + INTERVAL 4320 HOUR), 0),
            started
        FROM (SELECT *, min(rental_date) OVER (PARTITION BY customer_id) AS started FROM rental)
        JOIN store_customer USING (customer_id) LEFT JOIN (SELECT rental_id, amount FROM payment) USING (rental_id)
        WHERE started IS NOT NULL
        GROUP BY ALL ORDER BY ALL
    """
    customers = sql(revenue_query, source_dir).fetchall()
    predictions = rows(predicted_customer_value(spark, source_dir))
    assert [row[:3] for row in predictions] == [
        (
            customer_id,
            early_revenue,
            target if first_rental_date < datetime(2006, 4, 1) else None,
        )
        for customer_id, early_revenue, target, first_rental_date in customers
        if first_rental_date >= datetime(2005, 10, 1)
    ]
    training_mean = np.mean(
        [
            float(target)
            for _, _, target, first_rental_date in customers
            if first_rental_date < datetime(2005, 10, 1)
        ]
    )
    targets, estimates = np.array(
        [row[2:] for row in predictions if row[2] is not None], dtype=float
    ).T
    assert (
        np.abs(estimates - targets).mean()
        < 0.85 * np.abs(training_mean - targets).mean()
    )


def test_churn_predictions_meet_auc_and_brier_thresholds_without_leakage(
    spark, source_dir
):
    history_query = """
        SELECT
            customer_id,
            count(*) FILTER (rental_date < '2006-07-01') AS rentals,
            DATE '2006-07-01' - max(rental_date::DATE) FILTER (rental_date < '2006-07-01'),
            count(*) FILTER (rental_date >= '2006-07-01' AND rental_date < '2006-09-29') = 0
        FROM rental JOIN store_customer USING (customer_id)
        GROUP BY ALL HAVING rentals > 0 ORDER BY ALL
    """
    predictions = rows(predicted_customer_lapse(spark, source_dir))
    assert [row[:4] for row in predictions] == sql(history_query, source_dir).fetchall()

    churned = np.array([row[3] for row in predictions])
    probabilities = np.array([row[4] for row in predictions])
    assert (probabilities[churned][:, None] > probabilities[~churned]).mean() >= 0.85
    assert np.mean((probabilities - churned) ** 2) <= 0.7 * churned.var()

    pre_cutoff_sources, _ = Sources.read(spark, source_dir).split_at(CUTOFF)
    assert [
        row[4] for row in rows(estimate_lapses(pre_cutoff_sources, CUTOFF))
    ] == pytest.approx(probabilities, abs=1e-9)


def test_predicted_categories_beat_majority_class_baseline(spark, source_dir):
    predictions = rows(predicted_film_category(spark, source_dir))
    assert all(predicted is not None for _, _, predicted, _ in predictions)
    assert all(
        is_correct == (predicted in labels if labels else None)
        for _, labels, predicted, is_correct in predictions
    )
    majority_count = max(
        Counter(
            category_id for _, labels, _, _ in predictions for category_id in labels
        ).values()
    )
    assert sum(bool(is_correct) for *_, is_correct in predictions) >= 2 * majority_count


def test_film_labels_do_not_leak_into_its_prediction(frame):
    films_df = frame(
        [
            (1, "Rocket, ORBIT; unheard-of"),
            (2, "rocket orbit"),
            (3, "horse"),
            (4, "horse"),
            (5, None),
        ],
        "film_id long, description string",
    )
    for own_labels in ([], [(1, 20)], [(1, 30), (1, 10)]):
        labels_df = frame(
            [*own_labels, (2, 10), (3, 20), (4, 20)], "film_id long, category_id long"
        )
        assert rows(
            suggest_categories(films_df, labels_df), "film_id", "predicted_category"
        )[0] == (1, 10)
    single_label_df = frame([(1, 10)], "film_id long, category_id long")
    assert rows(suggest_categories(films_df, single_label_df))[:2] == [
        (1, [10], None, None),
        (2, [], 10, None),
    ]


@pytest.mark.parametrize(
    "job", [customer_taste_segments, predicted_customer_lapse, predicted_customer_value]
)
def test_predictions_are_finite_with_minimal_training_data(spark, tables, job):
    rental_days = [
        (1, "2005-01-01"),
        (1, "2005-03-01"),
        (2, "2005-01-01"),
        (2, "2006-05-01"),
        (3, "2006-06-01"),
    ]
    source_dir = tables(
        store_customer=[(1, 1), (2, 1), (3, 1)],
        rental=[
            (rental_id, customer_id, 1, day, day)
            for rental_id, (customer_id, day) in enumerate(rental_days)
        ],
        payment=[(1, 1, "2.00", "2005-03-01")],
        inventory=[(1, 1)],
        film=[(1, None, None)],
        film_category=[(1, 1)],
    )
    predictions = [row[-1] for row in rows(job(spark, source_dir))]
    assert predictions and np.isfinite(predictions).all()
