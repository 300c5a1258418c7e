"""Parquet tables with exactly-once writes of numbered batches.

Each batch is written to its own directory, so replaying a batch after a restart overwrites the
previous attempt, and partially written batches are never read.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from ledgerloom.operators.skew import broadcast_if_small
from ledgerloom.sources import files
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.snapshots import write_table
from ledgerloom.sources.tables import empty_table

BATCH = "batch_no"
PART = "part"
DELETED = "is_deleted"

# Changing the bucket count would make lookups miss rows that existing tables have already stored.
LEDGER_BUCKETS = 16


def ledger_bucket() -> Column:
    """Return a hash bucket expression to use as `part` for tables looked up by ledger."""
    return F.pmod(F.hash("ledger_id"), F.lit(LEDGER_BUCKETS))


@dataclass(frozen=True)
class BatchLog:
    """An append-only log of batches, stored in `<path>/batch_no=<number>/`.

    `part` is an optional low-cardinality integer expression used to partition each batch.
    """

    spark: SparkSession
    path: str
    schema: StructType
    part: Column | None = None

    def _folder(self, batch_no: int) -> str:
        return files.join_path(self.path, f"{BATCH}={batch_no}")

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return sorted(
            map(int, files.list_committed_partitions(self.spark, self.path, BATCH))
        )

    def write(self, df: DataFrame, batch_no: int) -> None:
        df = df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        if self.part is None:
            files.overwrite_writer(df).parquet(self._folder(batch_no))
        else:
            write_table(df.withColumn(PART, self.part), self._folder(batch_no), PART)

    def read(
        self, batches: Sequence[int], partitions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given batches with a `batch_no` column, optionally pruned to `partitions`."""
        schema = StructType([*self.schema, StructField(BATCH, LongType())])
        if not batches:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(
            StructType([*schema, StructField(PART, IntegerType())])
        )
        df = reader.option("basePath", self.path).parquet(*map(self._folder, batches))
        return (
            df if partitions is None else df.filter(F.col(PART).isin(partitions))
        ).select(schema.names)


class KeyedTable:
    """A merge-on-read table of the latest row per key. Batches write only upserts and deletes.

    Reads merge the change log into the latest full snapshot. Every `compact_every` batches, a batch
    first compacts the table by snapshotting its state before that batch. This bounds read cost, and
    lower-numbered directories are no longer needed, even to replay that batch. If `part`, a
    partition expression over the key columns, is set, key lookups scan only matching partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        part: Column | None = None,
        compact_every: int = 24,
    ) -> None:
        self.keys, self.columns = list(keys), schema.names
        storage_schema = StructType([*schema, StructField(DELETED, BooleanType())])
        self.changes = BatchLog(
            spark, files.join_path(path, "changes"), storage_schema, part
        )
        self._copies = BatchLog(
            spark, files.join_path(path, "full"), storage_schema, part
        )
        self._part = part
        self._compact_every = compact_every

    def _layers(self, before: float) -> tuple[list[int], list[int]]:
        snapshot_batches = [
            batch_no for batch_no in self._copies.batches() if batch_no <= before
        ][-1:]
        start_batch = snapshot_batches[0] if snapshot_batches else float("-inf")
        return snapshot_batches, [
            batch_no
            for batch_no in self.changes.batches()
            if start_batch <= batch_no < before
        ]

    def size_bound(self, before: float = float("inf")) -> int:
        """Return an upper bound on the row count of `read`, computed without a shuffle."""
        snapshot_batches, change_batches = self._layers(before)
        return (
            self._copies.read(snapshot_batches)
            .unionByName(self.changes.read(change_batches))
            .count()
        )

    def read(
        self, before: float = float("inf"), matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table state, or its state before the given batch.

        `matching` may hold a subset of the key columns, which must include those used by `part`.
        The table is then semi-joined to it. Unless `matching` is too large to broadcast, unmatched
        rows are not shuffled.
        """
        snapshot_batches, change_batches = self._layers(before)
        lookup_df = partitions = None
        if matching is not None and (snapshot_batches or change_batches):
            lookup_df = materialize(matching.distinct())
            if self._part is not None:
                partitions = lookup_df.agg(F.collect_set(self._part)).first()[0]
        snapshot_df = self._copies.read(snapshot_batches, partitions).withColumn(
            BATCH, F.col(BATCH) - 1
        )
        df = snapshot_df.unionByName(self.changes.read(change_batches, partitions))
        if lookup_df is not None:
            join_conditions = [
                df[name].eqNullSafe(lookup_df[name]) for name in lookup_df.columns
            ]
            row_bytes = 32 + F.octet_length(F.concat_ws("", *lookup_df.columns))
            df = df.join(
                broadcast_if_small(lookup_df, row_bytes), join_conditions, "left_semi"
            )
        if len(snapshot_batches) + len(change_batches) > 1:
            dedup_window = Window.partitionBy(*self.keys).orderBy(F.col(BATCH).desc())
            df = df.withColumn("age", F.row_number().over(dedup_window)).filter(
                "age = 1"
            )
        return df.filter(~F.col(DELETED).eqNullSafe(True)).select(*self.columns)

    def upsert(self, df: DataFrame, batch_no: int) -> None:
        """Upsert rows by key, treating rows with `is_deleted` set as tombstones.

        Batches must arrive in order, but may be replayed.
        """
        _, uncompacted_batches = self._layers(batch_no)
        if len(uncompacted_batches) >= self._compact_every:
            self._copies.write(
                self.read(batch_no).withColumn(DELETED, F.lit(False)), batch_no
            )
        changes_df = (
            df if DELETED in df.columns else df.withColumn(DELETED, F.lit(False))
        )
        self.changes.write(changes_df, batch_no)

    def accumulate(
        self,
        updates_df: DataFrame,
        batch_no: int,
        **aggregations: Callable[[str], Column],
    ) -> None:
        """Merge one row per key into the state before this batch, so replays are idempotent.

        Value columns are summed unless `aggregations` specifies another aggregate function.
        """
        if any(self._layers(batch_no)):
            updates_df = materialize(updates_df.select(*self.columns))
            existing_df = self.read(batch_no, matching=updates_df.select(*self.keys))
            value_columns = [name for name in self.columns if name not in self.keys]
            agg_exprs = [
                aggregations.get(name, F.sum)(name).alias(name)
                for name in value_columns
            ]
            updates_df = (
                updates_df.unionByName(existing_df).groupBy(*self.keys).agg(*agg_exprs)
            )
        self.upsert(updates_df, batch_no)
