"""Tests for detecting benchmark contamination in documents."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, queries
from ledgerloom.llm.decontamination import mark_contamination
from ledgerloom.llm.membership import may_be_among
from tests.llm import brute_force
from tests.llm.builders import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    prose,
    with_colliding_columns,
)

TEN_WORDS = "one two three four five six seven eight nine ten"


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def assert_matches_brute_force(spark, *parameters):
    items = [prose(seed, size, 40) for seed, size in enumerate([25, 25, 10, 7, 3, 1])]
    items.append(items[0][:40])
    texts = [
        f"{prose(seed + 9, seed % 5, 40)} {replace_random_words(items[seed % 7], seed, seed % 3)}"[
            seed % 4 * 3 :
        ]
        for seed in range(60)
    ]
    marked_df = mark_contamination(
        documents(spark, texts), benchmark(spark, items), *parameters
    )
    for row in marked_df.collect():
        hit_positions, item_ids = brute_force.find_contaminated_words(
            row.text, dict(enumerate(items)), *parameters
        )
        assert {pos for span in row.hit_spans for pos in range(*span)} == hit_positions
        assert (row.n_hit, row.item_ids, row.contaminated) == (
            len(hit_positions),
            sorted(item_ids),
            bool(hit_positions),
        )


@pytest.mark.parametrize("parameters", [(10, 5, 1.0), (12, 2, 0.8)])
def test_matches_brute_force(spark, parameters):
    assert_matches_brute_force(spark, *parameters)


def test_matches_brute_force_without_broadcast_joins(spark, without_broadcasts):
    assert_matches_brute_force(spark, 10, 5, 1.0)


def test_handles_edge_case_texts_items_and_ids(spark):
    items = [
        (1, TEN_WORDS),
        (1, TEN_WORDS),
        (2, TEN_WORDS),
        (3, None),
        (4, "?!"),
        (5, "école"),
        (None, "no id"),
    ]
    cases = [
        (0, None, 0, 0, []),
        (1, "", 0, 0, []),
        (2, TEN_WORDS.upper().replace(" ", "_-\n"), 10, 10, [1, 2]),
        (3, TEN_WORDS.removesuffix(" ten"), 9, 0, []),
        (3, "École, éCOLE", 2, 1, [5]),
        (4, "an item with no id", 5, 2, []),
        (4, "an item with no id", 5, 2, []),
        (None, f"{TEN_WORDS} {TEN_WORDS}", 20, 20, [1, 2]),
        (5, f"{'filler ' * 100_000}{TEN_WORDS}", 100_010, 10, [1, 2]),
    ]
    docs_df = with_colliding_columns(
        documents(spark, [case[:2] for case in cases]), "n_hit"
    )
    rows = mark_contamination(docs_df, benchmark(spark, items)).collect()
    assert [
        (row.doc_id, row.text, row.n_words, row.n_hit, row.item_ids) for row in rows
    ] == cases
    assert_columns_preserved(rows)


def test_handles_empty_tables(spark):
    assert (
        mark_contamination(
            documents(spark, []), benchmark(spark, [TEN_WORDS])
        ).collect()
        == []
    )
    marked_df = mark_contamination(documents(spark, [TEN_WORDS]), benchmark(spark, []))
    assert not marked_df.first().contaminated


def test_membership_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(1_000_000).select("id", F.xxhash64("id").alias("token"))
    filtered_df = hashes_df.filter(
        may_be_among("token", hashes_df.filter("id < 30000"))
    )
    n_true_positives, n_passed = filtered_df.agg(
        F.count_if(F.col("id") < 30_000), F.count("*")
    ).first()
    assert n_true_positives == 30_000 and n_passed < 30_400


def test_prefilter_prunes_most_shingles_before_shuffle_join(
    spark, without_broadcasts, monkeypatch
):
    def spy_may_be_among(column, stored_df):
        condition = may_be_among(column, stored_df)
        passed_counts.append(
            decontamination._corpus_shingles(docs_df, [5]).filter(condition).count()
        )
        return condition

    monkeypatch.setattr(decontamination, "may_be_among", spy_may_be_among)
    items = [prose(seed, 60) for seed in range(1000, 1200)]
    passed_counts = []
    docs_df = documents(spark, [*(prose(seed, 1000) for seed in range(100)), items[0]])
    assert (
        mark_contamination(docs_df, benchmark(spark, items))
        .filter("contaminated")
        .count()
        == 1
    )
    assert len(passed_counts) == 2 and max(passed_counts) < 100_000 / 500


def test_query_matches_brute_force_on_sample_corpus(spark, corpus, column_of):
    items = column_of("benchmark", "text")
    expected = brute_force.build_contamination_report(
        column_of("documents", "text"), items, 10
    )
    assert (
        sorted(map(tuple, queries.benchmark_contamination(spark, corpus).collect()))
        == expected
    )
