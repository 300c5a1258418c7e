"""Hadoop file system helpers for inspecting paths and overwriting table directories."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def join_path(folder: str, *segments: str) -> str:
    """Join path segments onto a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that adds a `_SUCCESS` marker once all tasks commit."""
    return df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def list_committed_partitions(spark: SparkSession, folder: str, key: str) -> list[str]:
    """Return the values of the `key=value` partitions that have a `_SUCCESS` marker."""
    file_system, marker_glob = _resolve_hadoop_path(
        spark, join_path(folder, f"{key}=*", _SUCCESS_MARKER)
    )
    markers = file_system.globStatus(marker_glob) or []
    return [
        marker.getPath().getParent().getName().removeprefix(f"{key}=")
        for marker in markers
    ]
