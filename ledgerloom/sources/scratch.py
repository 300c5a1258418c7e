"""Working storage in the shared folder that the session names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import is_local_mode, session_option
from ledgerloom.sources.files import join_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Checkpoint directories created by the current job.
_CHECKPOINTS: ContextVar[list[str] | None] = ContextVar("checkpoints", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, initializing it if needed.

    In local mode the setting is optional and falls back to a temporary directory. On a cluster it
    is required, because a local directory would be lost along with its executor.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return join_path(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a reused DataFrame so it is computed once and survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (checkpoint_paths := _CHECKPOINTS.get()) is not None:
        checkpoint_paths.append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed_df


def _delete_scratch_dir(spark: SparkSession, path: str) -> None:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame as a temporary Parquet table that is deleted on exit.

    For many narrow rows this is far smaller than a checkpoint, and readers benefit from column
    pruning. Any result that needs to outlive the table must be materialized.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        _delete_scratch_dir(spark, path)


@contextmanager
def job_storage(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each step, and delete the job's checkpoints on exit.

    By default Spark keeps both until garbage collection, so disk usage would accumulate across all
    steps and jobs. Only written tables outlive the job. Nested calls share the outer job's scope.
    """
    if _CHECKPOINTS.get() is not None:
        yield
        return
    checkpoint_paths: list[str] = []
    token = _CHECKPOINTS.set(checkpoint_paths)
    try:
        with session_option(spark, _SHUFFLE_CLEANUP_KEY, "true"):
            yield
    finally:
        _CHECKPOINTS.reset(token)
        for path in checkpoint_paths:
            _delete_scratch_dir(spark, path)
