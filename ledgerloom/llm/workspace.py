"""Temporary storage for a job's intermediate tables in the shared checkpoint directory."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import session_option
from ledgerloom.sources.files import join_path
from ledgerloom.sources.scratch import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_LEGACY_PARQUET_CONF = "spark.sql.parquet.writeLegacyFormat"
_PLAIN_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


class Workspace:
    """Materializes intermediate results as Parquet to truncate lineage and survive executor loss."""

    def __init__(self, base_dir: str) -> None:
        self._paths = (join_path(base_dir, f"step-{step}") for step in count())

    def table(self, df: DataFrame, compressible: bool = True) -> DataFrame:
        """Write `df` to a temporary table and read it back. Valid until the workspace is closed."""
        path = next(self._paths)
        writer = df.write.option("parquet.enable.dictionary", compressible)
        writer.parquet(path, compression="zstd" if compressible else "none")
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def hash_lists(self, df: DataFrame) -> DataFrame:
        """Like `table`, but optimized for rows that consist mostly of hash arrays.

        Uses the legacy Parquet format because the standard list encoding opens a group per element,
        which costs more than writing the value. Dictionary encoding, statistics and compression
        are disabled because they do not help with hashes.
        """
        path = next(self._paths)
        with session_option(df.sparkSession, _LEGACY_PARQUET_CONF, "true"):
            df.write.options(**_PLAIN_PARQUET_OPTIONS).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Yield a workspace in a new directory that is deleted on exit.

    Checkpoint any result that must outlive the context. Inside it, Spark deletes each step's
    shuffle files as soon as its table is written, so peak shuffle disk usage is that of the largest
    shuffle rather than the sum of all. Skew join optimization is also forced: by default, Spark
    leaves a hot key in one task when the join feeds an aggregation on the same key.
    """
    scratch_dir = new_scratch_path(spark, purpose)
    try:
        with (
            session_option(spark, _SHUFFLE_CLEANUP_CONF, "true"),
            session_option(spark, _FORCE_SKEW_JOIN_CONF, "true"),
        ):
            yield Workspace(scratch_dir)
    finally:
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
