"""Scalability tests for query plans: pushdown, parallelism and handling of skewed ledgers."""

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import categories, goals, quantiles, skew, stored_model
from ledgerloom.plans import ingest
from ledgerloom.plans.analysis import SharedAnalysis
from ledgerloom.plans.run import Run
from ledgerloom.queries.catalog import catalog
from ledgerloom.queries.inputs import AS_OF
from ledgerloom.settings import DEFAULTS
from tests.builders import expenses


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast joins and AQE partition coalescing to simulate a large input."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize(
    "name",
    [
        "ridge_forecast",
        "trend_drift",
        "tail_fit",
        "top_lagged_correlations",
        "cluster_profiles",
        "stored_model_silhouette",
        "monthly_advice",
        "goal_progress",
        "goal_display_sample",
        "outlook_sections",
    ],
)
def test_plan_avoids_single_partition_and_forced_broadcast(
    spark, sample, as_if_large, capsys, name
):
    plan = get_query_plan(catalog()[name](spark, sample), capsys)
    assert not re.findall(
        "SinglePartition|Broadcast|CartesianProduct|BatchEvalPython", plan
    )


def test_threshold_scan_uses_column_pruning_and_predicate_pushdown(
    spark, sample, capsys
):
    plan = get_query_plan(catalog()["event_threshold"](spark, sample), capsys)
    expected_schema = (
        "struct<ledger_id:bigint,txn_type:string,category:string,amount:string>"
    )
    assert set(re.findall("ReadSchema: (.*)", plan)) == {expected_schema}
    assert "EqualTo(txn_type," in plan


def test_backtest_adds_no_shuffle_to_daily_series(spark, sample, as_if_large, capsys):
    daily_plan, backtest_plan = (
        get_query_plan(catalog()[name](spark, sample), capsys)
        for name in ("daily_spend", "ridge_forecast")
    )
    assert backtest_plan.count(") Exchange") == daily_plan.count(") Exchange")


def test_threshold_steps_share_one_scan(spark, sample, capsys):
    thresholds_df = catalog()["event_threshold"](spark, sample)
    thresholds_df.collect()
    final_plan = get_query_plan(thresholds_df, capsys).partition("== Initial Plan ==")[
        0
    ]
    assert final_plan.count("Scan parquet") == 1


@pytest.mark.parametrize("name", ["daily_spend", "spend_split", "tail_fit"])
def test_threshold_and_split_share_one_scan(spark, sample, as_if_large, capsys, name):
    df = catalog()[name](spark, sample)
    df.collect()
    final_plan = get_query_plan(df, capsys).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1
    assert final_plan.count("- Exchange") <= 11


def test_digest_size_does_not_grow_with_expense_count(spark):
    base_rows = [
        (1, offset, "meals", amount)
        for offset in range(20)
        for amount in (10, 20 + offset)
    ]
    sizes = [
        SharedAnalysis(expenses(spark, base_rows * repeats)).digest.count()
        for repeats in (1, 50)
    ]
    assert sizes == [20 + 2 + 1] * 2


def test_month_filter_is_pushed_down_to_scan(spark, sample, tmp_path, capsys):
    run = Run(spark, sample, str(tmp_path), AS_OF)
    june = date(2025, 6, 1)
    assert "StringContains(txn_date,2025/6)" in get_query_plan(
        run.month_transactions(june), capsys
    )
    ingest.ingest_rows(spark, sample, str(tmp_path))
    plan = get_query_plan(
        replace(run, typed=str(tmp_path)).month_transactions(june), capsys
    )
    assert re.search(r"PartitionFilters: .*txn_month#\d+ = 2025-06", plan)


def test_skewed_ledger_join_is_distributed_across_partitions(spark, as_if_large):
    num_rows = 48 * skew.ROWS_PER_BLOCK
    skewed_df = spark.range(num_rows).selectExpr("1L AS ledger_id", "id AS row_no")
    facts_df = spark.range(3).selectExpr("id AS ledger_id", "id AS fact")
    joined_df = skew.join_ledger_facts(skewed_df, facts_df)
    partition_sizes = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == num_rows
    assert max(partition_sizes) < num_rows / 5


def test_salting_scales_with_ledger_share_of_batch(spark, as_if_large):
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS ledger_id", "id"
    )
    facts_df = spark.range(-1, 400).selectExpr("id AS ledger_id", "id AS fact")
    joined_df = skew.join_ledger_facts_salted(skewed_df, facts_df, rows_per_salt=100)
    joined_pdf = (
        joined_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    )
    assert len(joined_pdf) == 30_000 and joined_pdf.fact.isna().equals(
        joined_pdf.ledger_id >= 400
    )
    partitions_per_ledger = joined_pdf.groupby("ledger_id").task.nunique()
    assert partitions_per_ledger[-1] > 32 and set(partitions_per_ledger.drop(-1)) == {1}


def test_threshold_sorts_only_small_fraction_of_large_ledger(spark):
    amount = F.exp(5 + F.randn(1)).cast("decimal(18,2)").alias("amount")
    expenses_df = spark.range(1_000_000).select(F.lit(1).alias("ledger_id"), amount)
    counts_df = quantiles.count_amounts(expenses_df, ["ledger_id"])
    bands_df = quantiles.find_quantile_bands(
        counts_df, ["ledger_id"], DEFAULTS.event_quantile
    )
    assert counts_df.join(bands_df, ["ledger_id", "band"]).count() < 20_000


def count_rows_per_partition(df) -> list[int]:
    return [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]


def test_wide_ledger_category_numbering_is_distributed_across_partitions(
    spark, as_if_large
):
    category_days_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, id % 7, 3) AS ledger_id",
        "concat('the same beginning ', md5(string(id))) AS category",
        "date_add('2025-01-01', int(id % 50)) AS day",
        "1 AS amount",
        "if(id % 5 = 0, 1, 20) AS txn_count",
    )
    histories_df = categories.build_category_histories(category_days_df)
    partition_sizes = count_rows_per_partition(histories_df.where("ledger_id = 3"))
    assert max(partition_sizes) < sum(partition_sizes) / 5
    matrix_pdf = (
        categories.build_category_matrix(histories_df)
        .toArrow()
        .to_pandas()
        .sort_values("category")
    )
    for _, ledger_pdf in matrix_pdf.groupby("ledger_id"):
        assert list(ledger_pdf.category_no) == list(range(1, len(ledger_pdf) + 1))
        assert set(ledger_pdf.category_count) == {len(ledger_pdf)}


def test_wide_model_scoring_is_distributed_and_matches_single_block(
    spark, as_if_large, monkeypatch
):
    def build_vector_sql(seed: int) -> str:
        return f"transform(sequence(1, 3000), n -> double(hash(id, n, {seed}) % 99))"

    baskets_df = spark.range(200).selectExpr(
        "1L AS ledger_id",
        "date_add('2025-01-01', int(id)) AS day",
        f"{build_vector_sql(0)} AS basket",
    )
    clusters_df = spark.range(6).selectExpr(
        "1L AS ledger_id",
        *(f"id AS {name}" for name in ("row_no", "cluster_id", "cluster_name")),
        f"{build_vector_sql(1)} AS centres",
        "array_repeat(2D, 3000) AS scales",
    )
    scored_df = stored_model.assign_nearest_cluster(baskets_df, clusters_df)
    assert max(count_rows_per_partition(scored_df)) < 200 / 3
    multi_block_rows = sorted(scored_df.collect())
    monkeypatch.setattr(stored_model, "CENTRES_PER_BLOCK", 10**9)
    assert (
        sorted(stored_model.assign_nearest_cluster(baskets_df, clusters_df).collect())
        == multi_block_rows
    )


def test_skewed_ledger_threshold_join_is_distributed_across_partitions(
    spark, as_if_large, monkeypatch
):
    def spy_join(*args, **kwargs):
        joined_df = skew.join_ledger_facts(*args, **kwargs)
        partition_sizes.extend(count_rows_per_partition(joined_df))
        return joined_df

    partition_sizes = []
    monkeypatch.setattr(goals, "join_ledger_facts", spy_join)
    expenses_df = spark.range(60_000).selectExpr(
        "1L AS ledger_id", "decimal(id) AS amount"
    )
    thresholds_df = spark.range(1, 2).selectExpr(
        "id AS ledger_id", "49999.5D AS threshold"
    )
    assert (
        goals.event_measures(expenses_df, thresholds_df).first().progress_value
        == 10_000
    )
    assert max(partition_sizes) < 60_000 / 5
