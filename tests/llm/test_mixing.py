"""Tests for temperature-based source mixing."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.llm import mixing, queries
from ledgerloom.llm.mixing import mix_sources, plan_mixture
from tests.llm import brute_force
from tests.llm.builders import assert_columns_preserved, with_colliding_columns

DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"


@pytest.fixture(scope="module")
def skewed(spark):
    sources = ["web"] * 800 + ["books"] * 150 + ["code"] * 40 + [None] * 10
    rows = [(n, source, "w " * (1 + n % 9)) for n, source in enumerate(sources)]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def test_exponent_meets_target_entropy(skewed):
    plan = plan_mixture(skewed, target_entropy=0.9).collect()
    entropy = -sum(row.weight * math.log(row.weight) for row in plan)
    assert entropy / math.log(4) == pytest.approx(0.9, abs=1e-5)
    raw_weights = [row.tokens**row.exponent for row in plan]
    assert [row.weight for row in plan] == pytest.approx(
        [weight / sum(raw_weights) for weight in raw_weights]
    )


def test_max_epochs_caps_upsampling(skewed):
    plan = plan_mixture(skewed, max_epochs=3, budget_share=0.5).collect()
    assert max(row.budget / row.tokens for row in plan) == pytest.approx(3, abs=0.01)


def test_block_sampling_meets_budgets_regardless_of_row_order(
    skewed, without_broadcasts
):
    rows = mix_sources(skewed, 0.9).collect()
    for plan in plan_mixture(skewed, 0.9).collect():
        source_rows = [row for row in rows if row.source == plan.source]
        assert (
            abs(sum(len(row.text.split()) for row in source_rows) - plan.budget)
            <= 9 / 2
        )
        docs_per_epoch = Counter(row.epoch for row in source_rows)
        assert all(
            docs_per_epoch[epoch] == plan.documents
            for epoch in range(plan.whole_epochs)
        )
        partial_epoch_orders = [
            row.block_order for row in source_rows if row.epoch >= plan.whole_epochs
        ]
        assert all(order <= plan.last.block for order in partial_epoch_orders)
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert set(mix_sources(skewed.repartition(5), 0.9).collect()) == set(rows)


def test_corpus_above_target_entropy_is_unchanged(skewed):
    sampled = (
        mix_sources(skewed, target_entropy=0.2).select("doc_id", "epoch").collect()
    )
    assert sorted(sampled) == [(doc_id, 0) for doc_id in range(1000)]


def test_handles_edge_case_rows(spark):
    long_text = "w " * 100_000
    rows = [
        (None, "a", long_text),
        (None, "a", long_text),
        (1, "a", None),
        (2, "a", ""),
    ]
    rows += [(3, "b", long_text * 2), (4, "wordless", " ")]
    docs_df = with_colliding_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "epoch"
    )
    mixed = mix_sources(docs_df, budget_share=2).collect()
    assert Counter(row.doc_id for row in mixed) == {None: 4, 1: 2, 2: 2, 3: 2}
    assert {row.source_weight for row in mixed} == {0.5}
    assert_columns_preserved(mixed)
    assert mix_sources(docs_df.limit(0)).collect() == []


def test_token_count_column_overrides_word_counts(skewed):
    counted_df = skewed.withColumn("n", F.when(F.col("source") == "web", 2))
    assert plan_mixture(counted_df, tokens="n").select(
        "source", "budget"
    ).collect() == [("web", 1600)]
    with pytest.raises(ValueError):
        plan_mixture(skewed, max_epochs=1, budget_share=2)


def test_query_matches_sequential_sampling(spark, corpus):
    docs_df = queries.read_table(spark, corpus, "documents")
    n_blocks = F.ceil(F.sqrt(F.count("*").over(Window.partitionBy("source"))))
    source_key = mixing._source_key()
    sampling_hash = mixing._sampling_hash(0)
    block_orders = F.array(
        *(
            mixing._block_order(0, source_key, F.lit(n), sampling_hash, n_blocks)
            for n in range(3)
        )
    )
    rows_by_source = defaultdict(list)
    for row in docs_df.withColumns(
        {"orders": block_orders, "ticket": sampling_hash}
    ).collect():
        rows_by_source[row.source].append((row, len(row.text.encode().split())))
    token_counts = {
        source: sum(size for _, size in rows) for source, rows in rows_by_source.items()
    }
    weights = brute_force.compute_mixing_weights(
        token_counts, queries.TARGET_ENTROPY, queries.MAX_EPOCHS
    )

    expected = []
    for source, rows in rows_by_source.items():
        remaining_budget = round(weights[source] * sum(token_counts.values()))
        for epoch in range(3):
            for row, size in sorted(
                rows, key=lambda entry: (entry[0].orders[epoch], entry[0].ticket)
            ):
                expected += [(row.doc_id, epoch)] * (0 < remaining_budget >= size / 2)
                remaining_budget -= size
    sampled = queries.source_mixture(spark, corpus).select("doc_id", "epoch").collect()
    assert sorted(sampled) == sorted(expected)
