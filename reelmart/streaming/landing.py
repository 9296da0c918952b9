"""The landing zone for raw data, with helpers for streaming from it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from reelmart.sources.inputs import LINES_TABLE
from reelmart.sources.layouts import LAYOUTS
from reelmart.sources.tsv import LINES_SCHEMA
from reelmart.storage.warehouse import Warehouse
from reelmart.streaming.upkeep import batch_label

BatchHandler = Callable[[DataFrame, Warehouse, str], None]


@dataclass(frozen=True)
class LandingZone:
    """Files to ingest into a warehouse: TSV files in ``folder``, or raw Parquet data in its ``raw_<table>/``.

    Attributes:
        interval: Processing-time trigger interval, such as '1 minute'. If unset, a stream processes all
            available files and stops, to be restarted by a scheduler.
        files_per_batch: Maximum number of files per micro-batch.
        subfolders: Glob pattern to use if files arrive in subdirectories.
    """

    folder: str
    warehouse: Warehouse
    interval: str | None = None
    files_per_batch: int | None = None
    subfolders: str = ""

    def path(self, table: str) -> str:
        return f"{self.folder}/{table if table == LINES_TABLE else LAYOUTS[table].raw_table}"

    def reader(self, schema: str) -> DataStreamReader:
        reader = self.warehouse.spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # With the default maxFileAge, Spark would skip files copied in with a modification time over a week old.
        return reader.option("maxFileAge", "36500d")

    def stream(self, table: str) -> DataFrame:
        """Stream a staging table's raw rows, or the lines of archived TSV files, using the declared schema."""
        schema = LINES_SCHEMA if table == LINES_TABLE else LAYOUTS[table].raw_schema
        return self.reader(schema).parquet(f"{self.path(table)}/{self.subfolders}")

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query that checkpoints to the warehouse under ``name``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.warehouse.path("streams", name))
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a streaming query that calls ``handler(batch_df, warehouse, label)`` for each micro-batch.

        A replayed micro-batch gets the same label, which tables use as an idempotency key to skip the write.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            # The query ID is stable for the checkpoint's lifetime, and batch IDs only reset with a new checkpoint.
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            handler(
                batch_df,
                Warehouse(spark, self.warehouse.root),
                batch_label(name, query_id, batch_id),
            )

        return self.start(
            name,
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        )
