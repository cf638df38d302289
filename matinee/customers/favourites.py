"""Customer preferences: each customer's most rented categories and actors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matinee.customers.history import join_by_film, get_watched_films
from matinee.functions.lists import repeated_values
from matinee.functions.numbers import ratio
from matinee.operators.joins import union_all
from matinee.operators.skew import aggregate_within_key
from matinee.sources.tables import Sources
from matinee.storage.scratch import in_scratch_scope, materialize
from matinee.storage.table import TableSpec
from matinee.storage.warehouse import Warehouse

LABEL_KINDS = ("top_category", "top_actor")

CUSTOMER_FAVOURITES = TableSpec(
    name="customer_favourites",
    description="One row per customer with a rental: their favourite category and actor, and their films.",
    key=("customer_id",),
    columns={
        "customer_id": "The customer.",
        "top_category": "The category with most of their rentals; null if none of their films has one.",
        "top_actor": "The actor in most of their rentals; null if none of their films has a cast.",
        "films": "The film of each of their rentals, ascending, repeats kept.",
        "film_count": "The number of different films that they rented.",
    },
).with_key_checks()


def get_film_labels(sources: Sources) -> DataFrame:
    """Return ``film_id``, ``label`` and ``kind`` for categories and actors; ``kind`` indexes ``LABEL_KINDS``."""
    label_tables = enumerate([sources.film_category, sources.film_actor])
    return union_all(
        table.toDF("film_id", "label").withColumn("kind", F.lit(kind))
        for kind, table in label_tables
    )


def count_rentals_per_label(
    watched: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Count each customer's rentals by ``label_col``, such as category or actor, including repeat rentals."""
    return (
        join_by_film(watched, labels)
        .groupBy("customer_id", label_col)
        .agg(F.sum("rentals").alias("rentals"))
    )


def collect_labels_per_film(sources: Sources) -> DataFrame:
    """Return ``film_id``, a ``labels`` array with categories first, and the number of ``categories``."""
    film_labels = (
        get_film_labels(sources)
        .groupBy("film_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("kind", "label")))["label"].alias(
                "labels"
            ),
            F.count_if(F.col("kind") == 0).alias("categories"),
        )
    )
    return materialize(film_labels)


def tastes(
    watched: DataFrame, sources: Sources, labels: DataFrame | None = None
) -> DataFrame:
    """Return ``top_category``, ``top_actor``, ``rentals`` and ``film_count`` per ``customer_id``.

    Ties are broken by lowest id. Categories, actors and totals are aggregated together from one label array
    per film, so rentals are shuffled by customer only once. To reuse the arrays across calls, pass the result
    of :func:`collect_labels_per_film` as ``labels``.
    """
    return aggregate_within_key(
        join_by_film(
            watched,
            collect_labels_per_film(sources) if labels is None else labels,
            "left",
        ),
        "customer_id",
        ["kind", "label"],
        [F.sum("rentals").alias("rentals"), F.count("*").alias("film_count")],
        keys_as_in=watched,
        unpack=_explode_labels,
        pick=_aggregate_favourites_and_totals,
    )


def _aggregate_favourites_and_totals(counts: DataFrame) -> DataFrame:
    # min() over structs requires a sort, so first reduce its input to the lowest label per rental count.
    candidates = counts.groupBy("customer_id", "kind", "rentals").agg(
        F.when(F.every(F.col("label").isNotNull()), F.min("label")).alias("label"),
        F.max("film_count").alias("film_count"),
    )
    sort_key = F.struct(-F.col("rentals"), "label")
    favourite_aggs = [
        F.min(F.when(F.col("kind") == kind, sort_key))["label"].alias(name)
        for kind, name in enumerate(LABEL_KINDS)
    ]
    total_aggs = [
        F.max(F.when(F.col("kind").isNull(), F.col(name))).alias(name)
        for name in ("rentals", "film_count")
    ]
    return candidates.groupBy("customer_id").agg(*favourite_aggs, *total_aggs)


def _explode_labels(labelled: DataFrame) -> DataFrame:
    """Explode ``labels`` (categories first) into rows, adding one row with a null ``kind`` for the totals."""
    padded_labels = F.array_prepend(
        F.coalesce("labels", F.array()), F.lit(None).cast("long")
    )
    exploded = labelled.select(
        "customer_id",
        "rentals",
        "categories",
        F.posexplode(padded_labels).alias("place", "label"),
    )
    return exploded.withColumn(
        "kind",
        F.when(F.col("place") > 0, (F.col("place") > F.col("categories")).cast("int")),
    )


def build_customer_favourites(watched: DataFrame, sources: Sources) -> DataFrame:
    """Build the rows of the ``customer_favourites`` table.

    The ``films`` array grows with a customer's rental history. Jobs that do not publish it use
    :func:`tastes` and the rows of ``watched`` instead.
    """
    films = watched.groupBy("customer_id").agg(
        repeated_values("film_id", "rentals").alias("films")
    )
    return (
        tastes(watched, sources)
        .join(films, "customer_id")
        .select(*CUSTOMER_FAVOURITES.columns)
    )


def build_category_profiles(watched: DataFrame, film_category: DataFrame) -> DataFrame:
    """Count rentals per customer and category, with share and rank.

    Uncategorised films produce a null category with a count of 0.
    """
    categorised_rentals = F.when(
        F.col("category_id").isNotNull(), F.col("rentals")
    ).otherwise(0)
    counts = (
        join_by_film(watched, film_category, "left")
        .groupBy("customer_id", "category_id")
        .agg(F.sum(categorised_rentals).alias("film_count"))
    )
    # Window partitions stay small: each customer has one row per category, regardless of rental volume.
    customer_window = Window.partitionBy("customer_id")
    return counts.select(
        "*",
        ratio("film_count", F.sum("film_count").over(customer_window)).alias("share"),
        F.row_number()
        .over(customer_window.orderBy(F.desc("film_count"), "category_id"))
        .cast("long")
        .alias("category_rank"),
    )


@in_scratch_scope
def customer_favourites(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each customer's favourite category, favourite actor and rented films."""
    sources = Sources.read(spark, source_dir)
    favourites = build_customer_favourites(
        materialize(get_watched_films(sources)), sources
    )
    return Warehouse(spark, warehouse_dir).publish(CUSTOMER_FAVOURITES, favourites)


def customer_category_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each customer's rentals per category, with share and rank."""
    sources = Sources.read(spark, source_dir)
    return build_category_profiles(get_watched_films(sources), sources.film_category)


def customer_actor_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each customer's rentals per actor, the metric that determines their favourite actor."""
    sources = Sources.read(spark, source_dir)
    return count_rentals_per_label(
        get_watched_films(sources), sources.film_actor, "actor_id"
    )
