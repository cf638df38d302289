"""Tests that approximate aggregations stay within their stated error bounds."""

from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from matinee.approximate.distinct import approx_category_reach, approx_film_totals
from matinee.approximate.frequent import approx_category_top_films, estimate_top_films
from matinee.approximate.percentiles import (
    approx_store_spend_percentiles,
    approx_value_tiers,
)
from matinee.reports.stores import aggregate_monthly_payments
from matinee.sources.tables import Sources
from tests.compare import run_sql_definition, rows, sql


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2) if exact_count else 0


def assert_near_percentile(
    estimate, values: list, quantile: float, error: float
) -> None:
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - error) * len(values) - 1
    )


@pytest.fixture(params=["awkward", "small"])
def source_dir(request, awkward_dir, sample_dirs) -> str:
    return {"awkward": awkward_dir, **sample_dirs}[request.param]


def test_value_tiers_without_any_revenue(spark, tables):
    tiers_df = approx_value_tiers(spark, tables(store_customer=[(1, 1)]))
    assert rows(tiers_df, "lower_cut", "customers") == [*[(None, 0)] * 4, (None, 1)]


def test_store_spend_percentiles(spark, source_dir):
    sources = Sources.read(spark, source_dir)
    amounts_by_group = defaultdict(list)
    spend_df = (
        aggregate_monthly_payments(sources)
        .dropna(subset="amount")
        .join(sources.store_customer, "customer_id")
    )
    for store_id, month, amount in rows(spend_df, "store_id", "rental_month", "amount"):
        amounts_by_group[store_id, month].append(amount)
    estimates = rows(approx_store_spend_percentiles(spark, source_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        group: len(amounts) for group, amounts in amounts_by_group.items()
    }
    for store_id, month, _, *percentiles in estimates:
        for estimate, quantile in zip(percentiles, (0.1, 0.5, 0.9)):
            assert_near_percentile(
                estimate, amounts_by_group[store_id, month], quantile, error=0.01
            )


def test_film_totals(spark, source_dir):
    estimates = rows(approx_film_totals(spark, source_dir))
    assert {row[0]: row[1:4] for row in estimates} == {
        row["film_id"]: (
            row["amount"],
            approx_count(row["rentals"]),
            approx_count(row["customers"]),
        )
        for row in run_sql_definition("film_totals", source_dir)
    }
    for _, amount, _, customers, per_customer in estimates:
        assert per_customer == (
            pytest.approx(float(amount) / customers)
            if amount is not None and customers
            else None
        )


def test_category_reach(spark, source_dir):
    renters_query = """
        SELECT category_id, date_trunc('month', rental_date)::TIMESTAMP, list(customer_id)
        FROM rental JOIN inventory USING (inventory_id) JOIN film_category USING (film_id)
        WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
        GROUP BY ALL ORDER BY ALL
    """
    expected, customers_to_date = [], defaultdict(set)
    for category_id, month, customers in sql(renters_query, source_dir).fetchall():
        customers_to_date[category_id].update(customers)
        expected.append(
            (
                category_id,
                month,
                len(customers),
                approx_count(len(set(customers))),
                approx_count(len(customers_to_date[category_id])),
            )
        )
    assert rows(approx_category_reach(spark, source_dir)) == expected


def test_category_reach_updates_incrementally_without_earlier_rentals(
    spark, tables, warehouse
):
    def write_rentals(day, *customer_ids):
        rentals = [
            (customer_id, customer_id, 1, day, day) for customer_id in customer_ids
        ]
        return tables(rental=rentals, inventory=[(1, 7)], film_category=[(7, 1)])

    approx_category_reach(spark, write_rentals("2006-01-31", 0, 1), warehouse.path)
    reach_df = approx_category_reach(
        spark,
        write_rentals("2006-02-01", 1, 2),
        warehouse.path,
        from_month=datetime(2006, 2, 9),
    )
    assert rows(reach_df, "customers", "customers_to_date") == [(2, 2), (2, 3)]


def test_category_top_films_are_exact_within_sketch_capacity(spark, source_dir):
    counts = {
        (row["category_id"], row["film_id"]): row["rentals"]
        for row in run_sql_definition("category_film_rentals", source_dir)
    }
    estimates_df = approx_category_top_films(spark, source_dir)
    expected = [
        (row["category_id"], row["ranked"], row["rentals"])
        for row in run_sql_definition("category_top_films", source_dir)
    ]
    assert rows(estimates_df, "category_id", "ranked", "rentals") == sorted(expected)
    for category_id, _, film_id, rentals, total in rows(estimates_df):
        assert rentals == counts[category_id, film_id]
        assert total == sum(
            count for (other_id, _), count in counts.items() if other_id == category_id
        )


def make_single_category_sources(
    spark, sources, num_films: int, num_rentals: int, film_id_expr
) -> Sources:
    return sources().replacing(
        rental=spark.range(num_rentals, numPartitions=1).select(
            film_id_expr.alias("inventory_id")
        ),
        inventory=spark.range(num_films).select(
            F.col("id").alias("inventory_id"), F.col("id").alias("film_id")
        ),
        film_category=spark.range(num_films).select(
            F.col("id").alias("film_id"), F.lit(1).alias("category_id")
        ),
    )


def test_finds_heavy_hitters_when_films_exceed_sketch_capacity(spark, sources):
    id_col = F.col("id")
    source_tables = make_single_category_sources(
        spark,
        sources,
        200_000,
        300_000,
        F.when(id_col < 100_000, id_col % 10).otherwise(id_col - 100_000),
    )
    estimates = rows(estimate_top_films(source_tables), "film_id", "rentals")
    assert estimates == [
        (film_id, pytest.approx(10_001, abs=0.0001 * 300_000)) for film_id in range(10)
    ]


def test_returns_full_ranking_when_sketch_evicts_all_items(spark, sources):
    estimates_df = estimate_top_films(
        make_single_category_sources(spark, sources, 25, 25, F.col("id")),
        tracked_films=24,
    )
    assert rows(estimates_df, "ranked", "rentals") == [
        (rank, 1) for rank in range(1, 11)
    ]
