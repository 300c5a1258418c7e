"""Tests for a job's scratch directory and Spark session configuration."""

from contextlib import ExitStack

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerloom.llm.workspace import workspace


@pytest.fixture
def with_small_partitions(spark):
    """Lower Spark's size thresholds so that a hot key with thousands of rows counts as skewed."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def test_skewed_join_key_is_split_even_when_followed_by_aggregation(
    spark, with_small_partitions
):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    keys_df = spark.range(90_000).toDF("key")
    with workspace(spark, "skew") as ws:
        joined_df = skewed_df.join(keys_df, "key").withColumn(
            "task", F.spark_partition_id()
        )
        totals_df = ws.table(
            joined_df.groupBy("key").agg(F.sum("id"), F.collect_set("task"))
        )
        _, total, partition_ids = totals_df.filter("key = 0").first()
    assert total == sum(range(0, 90_000, 3)) and len(partition_ids) >= 4


def test_failed_job_deletes_tables_and_restores_config(spark):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with pytest.raises(ZeroDivisionError), workspace(spark, "failing") as ws:
        files = ws.table(spark.range(3)).inputFiles()
        raise ZeroDivisionError
    assert spark.conf.get(conf_key) == "false"
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        spark.read.parquet(files[0])


def test_config_is_restored_only_after_last_overlapping_job_exits(spark):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    first_job = ExitStack()
    first_job.enter_context(workspace(spark, "first"))
    with workspace(spark, "second"):
        first_job.close()
        assert spark.conf.get(conf_key) == "true"
    assert spark.conf.get(conf_key) == "false"
