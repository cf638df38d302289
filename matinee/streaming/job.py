"""Shared streaming infrastructure: file ingestion and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee.operators.joins import union_all
from matinee.session import default_setting
from matinee.sources.schemas import SourceTable
from matinee.sources.tables import Sources
from matinee.storage.scratch import materialize, scratch_scope
from matinee.storage.table import Properties, TableSpec
from matinee.storage.warehouse import Warehouse

# These jobs accept arbitrarily late data, so their state never expires and must be stored off-heap.
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# By default, Spark ignores files that are more than a week older than the newest one.
UNLIMITED_AGE = "36500d"


def read_inbox_stream(
    spark: SparkSession,
    inbox_dir: str,
    table: SourceTable,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in the table's subfolder of ``inbox_dir``, oldest first."""
    reader = spark.readStream.schema(table.schema).options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{inbox_dir}/{table.name}")


class StreamJob(ABC):
    """Maintains one target table from streams of the raw tables in ``inputs``.

    After a restart, Spark replays the last batch. Every table commit includes the batch ID, and the
    target table is committed last, so a batch is never applied twice.
    """

    spec: TableSpec
    inputs: tuple[SourceTable, ...]
    output_mode = "append"

    def __init__(self, sources: Sources, warehouse: Warehouse):
        self.sources = sources
        self.warehouse = warehouse
        self.table = warehouse.table(self.spec)

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Define the streaming transformation. By default, union the streams and tag each row with its ``origin``."""
        table_streams = zip(self.inputs, streams, strict=True)
        return union_all(
            stream.withColumn("origin", F.lit(table.name))
            for table, stream in table_streams
        )

    @abstractmethod
    def apply(self, batch_df: DataFrame, commit_properties: Properties) -> None:
        """Apply one micro-batch from :meth:`transform` to ``table``, with ``commit_properties`` in the same commit."""

    def result(self) -> DataFrame:
        return self.table.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start from the checkpoint with trigger interval ``every`` (e.g. "1 hour"), or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with default_setting(
            self.sources.spark, STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER
        ):
            return writer.foreachBatch(self.handle_batch).start(
                checkpointLocation=self.warehouse.checkpoint(self.spec)
            )

    def run(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Call :meth:`start`, await termination and return the table, which is empty if no data has ever arrived."""
        self.start(*streams, every=every).awaitTermination()
        if not self.table.exists():
            columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.transform(*streams).schema
            ]
            self.handle_batch(self.sources.spark.range(0).select(*columns), batch_id=-1)
        return self.result()

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_properties = {"batch_id": batch_id}
        with scratch_scope(self.sources.spark):
            # Evaluate replayed batches too, because Spark rebuilds its state from them. Reading the batch
            # back in the job's session restores adaptive query execution, which stateful streams disable.
            batch_df = materialize(batch_df, reader=self.sources.spark)
            if not self.table.has_stamp(commit_properties):
                self.apply(batch_df, commit_properties)

    def append_once(
        self, spec: TableSpec, df: DataFrame, commit_properties: Properties
    ) -> DataFrame:
        """Append to an auxiliary table unless this batch is already committed to it, and return the table."""
        table = self.warehouse.table(spec)
        return (
            table.read()
            if table.has_stamp(commit_properties)
            else table.append(df, commit_properties)
        )


def select_table_rows(batch_df: DataFrame, table: SourceTable) -> DataFrame:
    """Select one raw table's rows from a batch produced by the default :meth:`StreamJob.transform`."""
    return batch_df.where(F.col("origin") == table.name).select(*table.columns)
