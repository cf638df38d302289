"""Monthly cohort retention and revenue by customer value tier."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matinee.customers.lifecycle import (
    EARLY_PERIOD,
    build_rental_payment_history,
    sum_revenue_within,
)
from matinee.customers.tiers import with_tiers
from matinee.functions.calendar import calendar_months_between, month_start
from matinee.functions.numbers import MONEY, money_sum, ratio
from matinee.sources.tables import Sources
from matinee.storage.scratch import materialize


def compute_cohort_retention(sources: Sources) -> DataFrame:
    """Aggregate active customers and revenue by cohort month, value tier and months since the first rental."""
    active_months = materialize(
        build_rental_payment_history(sources.dated())
        .groupBy(
            "customer_id",
            month_start("first_rental_date").alias("cohort_month"),
            calendar_months_between("first_rental_date", "rental_date").alias(
                "month_number"
            ),
        )
        .agg(
            money_sum("amount").alias("amount"),
            sum_revenue_within(EARLY_PERIOD).alias("early_amount"),
        )
        .join(sources.store_customer.select("customer_id"), "customer_id")
    )
    tiers = with_tiers(
        active_months.groupBy("customer_id").agg(
            money_sum("early_amount").alias("first_30_day_revenue")
        )
    )
    cohort_months = (
        active_months.join(tiers, "customer_id")
        .groupBy("cohort_month", "tier_rank", "month_number")
        .agg(
            F.count("*").alias("active_customers"),
            money_sum(F.zeroifnull("amount")).alias("revenue"),
        )
    )
    # Every customer is active in their cohort month, so the first month's count is the cohort size.
    cumulative_window = Window.partitionBy("cohort_month", "tier_rank").orderBy(
        "month_number"
    )
    cohort_size = F.first("active_customers").over(cumulative_window)
    return cohort_months.select(
        "cohort_month",
        "tier_rank",
        "month_number",
        cohort_size.alias("cohort_size"),
        "active_customers",
        ratio("active_customers", cohort_size).alias("retention"),
        "revenue",
        F.sum("revenue")
        .over(cumulative_window)
        .cast(MONEY)
        .alias("cumulative_revenue"),
    )


def tier_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report retention and revenue for each monthly customer cohort by value tier."""
    return compute_cohort_retention(Sources.read(spark, source_dir))
