"""Result tables with one snapshot per run date: `<folder>/<table>/run_date=<date>/`.

A run overwrites only its own snapshot and reads prior state only from earlier snapshots. It
therefore never overwrites its own input, and rerunning a date is idempotent.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources import files

_PARTITION_KEY = "run_date"


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at the path and return a DataFrame that reads it back."""
    if partition_by:
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        writer = files.overwrite_writer(df.hint("rebalance", partition_by)).partitionBy(
            partition_by
        )
        writer.option("partitionOverwriteMode", "static").parquet(path)
    else:
        files.overwrite_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


@dataclass(frozen=True)
class SnapshotStore:
    """Reads and writes snapshot tables under a root directory."""

    spark: SparkSession
    folder: str

    def path(self, table: str, run_date: date) -> str:
        return files.join_path(
            self.folder, table, f"{_PARTITION_KEY}={run_date:%Y-%m-%d}"
        )

    def run_dates(self, table: str) -> list[date]:
        """Return the run dates of the committed snapshots, oldest first."""
        partition_values = files.list_committed_partitions(
            self.spark, files.join_path(self.folder, table), _PARTITION_KEY
        )
        return sorted(map(date.fromisoformat, partition_values))

    def write(self, table: str, run_date: date, df: DataFrame) -> DataFrame:
        """Overwrite the snapshot for the run date and return a DataFrame that reads it back."""
        return write_table(df, self.path(table, run_date))

    def newest(self, table: str, through: date = date.max) -> DataFrame | None:
        """Return the latest committed snapshot on or before `through`, or None if there is none."""
        run_dates = [
            run_date for run_date in self.run_dates(table) if run_date <= through
        ]
        return (
            self.spark.read.parquet(self.path(table, run_dates[-1]))
            if run_dates
            else None
        )
