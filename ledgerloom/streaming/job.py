"""Streaming job wrapper and helpers for building jobs that maintain an output table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ledgerloom.plans.stored import StoredSheets
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources import files
from ledgerloom.sources.batches import KeyedTable
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.snapshots import SnapshotStore
from ledgerloom.sources.tables import InputTable, empty_table


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query, not yet started; `table` reads its current output."""

    writer: DataStreamWriter
    table: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all data available since the last checkpoint, then stop and return the table."""
        query = self.writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.table()

    def follow(self, interval: str) -> StreamingQuery:
        """Start the query with a processing-time trigger of `interval`, such as `5 minutes`."""
        return self.writer.trigger(processingTime=interval).start()


@dataclass(frozen=True)
class StreamContext:
    """Shared context for streaming jobs, which read from `source` and store state in `output`.

    `files_per_batch` limits the micro-batch size when processing a backlog. `stored` optionally
    points to the batch jobs' output directory, whose latest snapshots override the source sheets.
    """

    spark: SparkSession
    source: str
    output: str
    settings: Settings = DEFAULTS
    files_per_batch: int | None = None
    stored: str | None = None
    compact_every: int = 24

    def stream(self, table: InputTable) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return table.read_stream(self.spark, self.source, self.files_per_batch)

    def static(self, table: InputTable) -> DataFrame:
        """Read a stored sheet as a static DataFrame, as of job startup."""
        if self.stored is None:
            return table.read(self.spark, self.source)
        return StoredSheets(self.source, SnapshotStore(self.spark, self.stored)).sheet(
            table
        )

    def path(self, job_name: str, part: str) -> str:
        """Return the path of the `part` subdirectory in a job's output directory."""
        return files.join_path(self.output, job_name, part)

    def keyed_table(
        self,
        job_name: str,
        schema: StructType | str,
        *keys: str,
        name: str = "table",
        part: Column | None = None,
    ) -> KeyedTable:
        """Return a table that stores the latest row per key; defaults to the job's output table."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return KeyedTable(
            self.spark,
            self.path(job_name, name),
            schema,
            keys,
            part,
            self.compact_every,
        )

    def _writer(self, job_name: str, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.option(
            "checkpointLocation", self.path(job_name, "checkpoint")
        )

    def appending(self, job_name: str, stream_df: DataFrame) -> StreamJob:
        """Build a job that appends the stream's rows to a Parquet table."""
        path = self.path(job_name, "table")
        writer = (
            self._writer(job_name, stream_df).format("parquet").option("path", path)
        )
        return StreamJob(
            writer, lambda: self.spark.read.schema(stream_df.schema).parquet(path)
        )

    def batchwise(
        self,
        job_name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        read_table: Callable[[], DataFrame],
    ) -> StreamJob:
        """Build an update-mode `foreachBatch` job; `process_batch` must be idempotent on replay."""
        writer = (
            self._writer(job_name, stream_df)
            .outputMode("update")
            .foreachBatch(process_batch)
        )
        return StreamJob(writer, read_table)

    def kept(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a stateful stream's micro-batch so that its state is updated only once.

        The result is bound to this context's session because the stream's session has AQE disabled.
        """
        return empty_table(self.spark, batch_df.schema).union(materialize(batch_df))

    def upserting(self, job_name: str, agg_df: DataFrame, *keys: str) -> StreamJob:
        """Build a job that upserts a streaming aggregate into a keyed table."""
        table = self.keyed_table(job_name, agg_df.schema, *keys)
        return self.batchwise(job_name, agg_df, table.upsert, table.read)
