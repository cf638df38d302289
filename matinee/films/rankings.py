"""Weighted film performance ranking by revenue, rentals and revenue per paying customer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matinee.customers.history import with_films, with_rentals
from matinee.functions.numbers import money_sum, precise_ratio, ratio
from matinee.operators.joins import union_all
from matinee.operators.ranking import with_dense_ranks
from matinee.operators.skew import aggregate_within_key, build_hot_key_condition
from matinee.sources.tables import Sources
from matinee.storage.scratch import in_scratch_scope, materialize
from matinee.storage.table import TableSpec
from matinee.storage.warehouse import Warehouse

# Weight of each metric's rank in the weighted average.
RANK_WEIGHTS = {"amount_position": 2, "rentals_position": 1, "apc_position": 2}

BLENDED_RANK = "film_performance_weighted_avg_rank"
OVERALL_RANK = "film_overall_performance"

FILM_RANKINGS = TableSpec(
    name="film_rankings",
    description="One row per paid-for film with a category and a cast, ranked by commercial performance.",
    key=("film_id",),
    columns={
        "film_id": "The film.",
        BLENDED_RANK: "Whole part of the weighted mean of its ranks by revenue, rentals and revenue per payer.",
        OVERALL_RANK: "Dense rank by that mean; 1 is best, and films can share a rank.",
    },
).with_key_checks()


def film_payments(sources: Sources) -> DataFrame:
    """Return payments that join to an inventory item, with its ``film_id``. ``customer_id`` remains the payer."""
    return with_rentals(
        sources.payment,
        with_films(sources.rental, sources).select("rental_id", "film_id"),
        sources,
    )


def sum_film_totals(sources: Sources) -> DataFrame:
    """Sum ``amount`` and count distinct paid ``rentals`` and paying ``customers`` per film. Null IDs form one group."""
    payer_totals = aggregate_within_key(
        _flag_one_payment_per_rental(sources),
        "film_id",
        ["customer_id"],
        [money_sum("amount").alias("amount"), F.count_if("is_marked").alias("rentals")],
        keys_as_in=sources.rental,
        add_key=lambda rentals: with_films(rentals, sources),
    )
    return payer_totals.groupBy("film_id").agg(
        money_sum("amount").alias("amount"),
        F.sum("rentals").alias("rentals"),
        F.count("customer_id").alias("customers"),
    )


def _flag_one_payment_per_rental(sources: Sources) -> DataFrame:
    """Return :func:`film_payments` with ``is_marked`` set on one row per rental, to avoid a distinct count.

    The join already co-locates each rental's payments, so the window needs no extra shuffle. A hot
    rental with too many payments for one task gets an extra marker row with null payer and amount instead.
    """
    payments = sources.payment.dropna(subset="rental_id")
    joined_payments = payments.join(
        with_films(sources.rental, sources).select("rental_id", "film_id"), "rental_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("rental_id", "film_id").orderBy("customer_id")
    )
    is_hot = build_hot_key_condition(payments, "rental_id")
    if is_hot is None:
        return joined_payments.withColumn("is_marked", row_number == 1)
    hot_payments = film_payments(sources).where(is_hot)
    markers = (
        hot_payments.select("rental_id", "film_id")
        .distinct()
        .withColumn("is_marked", F.lit(True))
    )
    return union_all(
        [
            joined_payments.where(~is_hot).withColumn("is_marked", row_number == 1),
            hot_payments,
            markers,
        ]
    )


def with_metric_ranks(totals: DataFrame) -> DataFrame:
    """Add revenue per payer and the three descending dense ranks to film totals. Nulls rank first."""
    return with_dense_ranks(
        totals.withColumn("amount_per_customer", ratio("amount", "customers")),
        {
            "amount_position": -F.col("amount"),
            "rentals_position": -F.col("rentals"),
            "apc_position": precise_ratio(-F.col("amount"), "customers"),
        },
    )


def rank_totals(totals: DataFrame, sources: Sources) -> DataFrame:
    """Compute the overall ranking. Films without a category or cast are dropped only after ranking each metric."""
    weighted_sum = sum(
        F.col(rank_col) * weight for rank_col, weight in RANK_WEIGHTS.items()
    )
    weighted_avg = F.call_function(
        "div", weighted_sum, F.lit(sum(RANK_WEIGHTS.values()))
    )
    films = materialize(
        with_metric_ranks(totals)
        .select("film_id", weighted_avg.alias(BLENDED_RANK))
        .join(sources.film_category, "film_id", "left_semi")
        .join(sources.film_actor.select("film_id").distinct(), "film_id", "left_semi")
    )
    return with_dense_ranks(films, {OVERALL_RANK: F.col(BLENDED_RANK)})


def rank_films(sources: Sources) -> DataFrame:
    return rank_totals(materialize(sum_film_totals(sources)), sources)


def film_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each film's total revenue and exact counts of paid rentals and paying customers."""
    return sum_film_totals(Sources.read(spark, source_dir))


def film_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank every film by revenue, by paid rentals and by revenue per paying customer."""
    return with_metric_ranks(materialize(film_totals(spark, source_dir)))


@in_scratch_scope
def film_rankings(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the overall film ranking."""
    return Warehouse(spark, warehouse_dir).publish(
        FILM_RANKINGS, rank_films(Sources.read(spark, source_dir))
    )


def ranked_film_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join ranked films to their categories and actors, for looking up the top films by category or actor."""
    sources = Sources.read(spark, source_dir)
    credits = (
        rank_films(sources)
        .join(sources.film_category, "film_id")
        .join(sources.film_actor, "film_id")
    )
    return credits.select(
        "film_id", "actor_id", "category_id", BLENDED_RANK, OVERALL_RANK
    )
