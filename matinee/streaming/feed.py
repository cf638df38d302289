"""The latest state of each rental, updated from the raw hourly exports."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.sources.feed import (
    RENTAL_QUARANTINE,
    select_accepted,
    get_latest_changes,
    select_rejected,
    validate_changes,
)
from matinee.sources.schemas import RENTAL_FEED
from matinee.storage.table import Properties, TableSpec
from matinee.streaming.job import StreamJob

LIVE_QUARANTINE = replace(RENTAL_QUARANTINE, name="live_rental_quarantine")


class FeedStream(StreamJob):
    """Deduplicates changes without a watermark, quarantines invalid ones, and upserts the latest for each rental."""

    spec = TableSpec(
        "live_rentals",
        "Each exported rental's newest accepted state and number of changes.",
        key=("rental_id",),
    )
    inputs = (RENTAL_FEED,)

    def transform(self, feed_df: DataFrame) -> DataFrame:
        return validate_changes(feed_df.dropDuplicates(["change_id"]))

    def apply(self, batch_df: DataFrame, commit_properties: Properties) -> None:
        self.append_once(LIVE_QUARANTINE, select_rejected(batch_df), commit_properties)
        changes_df = select_accepted(batch_df).withColumn("versions", F.lit(1))
        if self.table.exists():
            changes_df = changes_df.unionByName(self.table.rows_for(changes_df))
        self.table.upsert(
            get_latest_changes(changes_df, F.sum("versions").alias("versions")),
            commit_properties,
        )
