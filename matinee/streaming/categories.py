"""Each category's all-time most rented films, updated from the rental stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.customers.history import with_films
from matinee.reports.categories import attribute_counts_to_categories, rank_top_films
from matinee.sources.schemas import RENTAL
from matinee.storage.table import Properties, TableSpec
from matinee.streaming.job import StreamJob


class CategoryTopFilmsStream(StreamJob):
    """Counts rentals per film with a stateful aggregation.

    Counts only increase, so the new top films must come from the previous top films or the current
    batch. The rest of the catalogue is never re-ranked.
    """

    spec = TableSpec(
        "live_category_top_films",
        "The ten most rented films of each category so far.",
        key=("category_id", "film_id"),
    )
    inputs = (RENTAL,)
    output_mode = "update"

    def transform(self, rentals_df: DataFrame) -> DataFrame:
        return (
            with_films(rentals_df, self.sources)
            .groupBy("film_id")
            .agg(F.count("*").alias("rentals"))
        )

    def apply(self, batch_df: DataFrame, commit_properties: Properties) -> None:
        candidates_df = attribute_counts_to_categories(
            batch_df, self.sources.film_category
        )
        if self.table.exists():
            candidates_df = candidates_df.unionByName(self.table.read().drop("ranked"))
        counts_df = candidates_df.groupBy("category_id", "film_id").agg(
            F.max("rentals").alias("rentals")
        )
        self.table.replace(rank_top_films(counts_df), commit_properties)
