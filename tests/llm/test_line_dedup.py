"""Tests for near-duplicate line removal."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import line_dedup, line_keys, queries
from ledgerloom.llm.documents import select_texts_with_id
from ledgerloom.llm.line_dedup import remove_duplicate_lines
from ledgerloom.llm.workspace import workspace
from tests.llm import brute_force
from tests.llm.builders import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    prose,
    with_colliding_columns,
)


def make_near_duplicate_texts():
    """Build texts from variants of a few short and long lines, many near the similarity threshold."""
    rng, lines = random.Random(1), []
    for size in [1, 2, 4, 5, 9, 10, 30, 60, 127, 140, 400, 900]:
        words = [f"w{number}" for number in rng.sample(range(3 * size + 8), size)]
        for seed in range(45):
            truncated = " ".join(words[rng.randint(0, size // 4) * (seed % 2) :])
            lines.append(
                replace_random_words(
                    truncated, seed, rng.randint(0, size // 8) * (seed % 3 > 0)
                )
            )
    lines += [prose(seed, 6, 30) for seed in range(300)]
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]


def assert_matches_brute_force(result_df, texts, threshold):
    rows = result_df.collect()
    expected = brute_force.find_duplicate_lines(texts, threshold)
    assert {row.doc_id: row.removed_lines for row in rows} == expected
    for row in rows:
        lines = enumerate(texts[row.doc_id].split("\n"))
        assert row.text == "\n".join(
            line for n, line in lines if n not in row.removed_lines
        )


def make_numeric_texts(n_lines, line_lengths, vocab_size):
    """Build texts from a small vocabulary of numbers, so that every word is frequent."""
    rng = random.Random(2)
    rows = (
        rng.sample(range(vocab_size), rng.choice(line_lengths)) for _ in range(n_lines)
    )
    lines = ["\t".join(map(str, row)) for row in rows]
    return ["\n".join(lines[start : start + 20]) for start in range(0, n_lines, 20)]


@pytest.fixture
def with_tiny_limits(monkeypatch):
    """Lower the limits so small inputs hit the hot-key paths: key extension, blocking and tiling."""
    monkeypatch.setattr(line_keys, "CROWDED", 12)
    monkeypatch.setattr(line_keys, "COMPARISONS_PER_ENTRY", 0.5)
    monkeypatch.setattr(line_dedup, "BLOCK_ENTRIES", 8)


@pytest.mark.parametrize("threshold", [0.8, 0.55])
def test_matches_brute_force(spark, threshold):
    texts = make_near_duplicate_texts()
    result_df = remove_duplicate_lines(documents(spark, texts), threshold)
    assert_matches_brute_force(result_df, dict(enumerate(texts)), threshold)


@pytest.mark.parametrize(
    ("threshold", "sizes", "n_numbers"),
    [(0.8, [8, 9, 10, 11], 22), (0.3, [1, 2, 3, 4], 50)],
)
def test_matches_brute_force_with_hot_keys_and_shuffle_joins(
    spark, without_broadcasts, with_tiny_limits, threshold, sizes, n_numbers
):
    texts = make_numeric_texts(1500, sizes, n_numbers) + make_near_duplicate_texts() * (
        threshold == 0.8
    )
    result_df = remove_duplicate_lines(documents(spark, texts), threshold)
    assert_matches_brute_force(result_df, dict(enumerate(texts)), threshold)


def test_comparisons_are_bounded_for_frequent_words_and_templated_lines(
    spark, monkeypatch
):
    """Every comparison involves an index-prefix entry, so bounding those per key keeps the work linear."""
    monkeypatch.setattr(line_keys, "CROWDED", 200)
    monkeypatch.setattr(line_keys, "COMPARISONS_PER_ENTRY", 20)
    monkeypatch.setattr(
        line_keys, "_with_any_partner", lambda entries_df, _: entries_df
    )
    template = " ".join(f"fixed{n}" for n in range(17))
    texts = make_numeric_texts(8000, [10], 60) + [
        f"a{n} b{n} c{n} {template}" for n in range(900)
    ]
    with workspace(spark, "keys") as scratch:
        texts, threshold = select_texts_with_id(documents(spark, texts)), Fraction(4, 5)
        _, profiles_df = line_dedup._split_duplicates_and_profiles(
            scratch, texts, threshold
        )
        entries_df = line_keys.find_candidate_entries(scratch, profiles_df, threshold)
        index_prefix_df = entries_df.filter(
            line_keys.is_in_index_prefix(F.struct("size", "rank"), threshold)
        )
        assert (
            max(size for _, size in index_prefix_df.groupBy("key").count().collect())
            <= 200
        )


def test_keeps_only_first_occurrence_of_line_shared_by_all_documents(
    spark, without_broadcasts
):
    texts = [f"only{number}\nshare this page\nshare this page" for number in range(300)]
    docs_df = documents(spark, list(enumerate(texts))[::-1]).repartition(5)
    result_df = remove_duplicate_lines(docs_df).orderBy("doc_id")
    assert [row.removed_lines for row in result_df.collect()] == [[2]] + [[1, 2]] * 299


def test_handles_ties_chains_and_edge_case_rows(spark):
    long_line = " ".join(map(str, range(30_000)))
    cases = [
        (None, "a b c d", "a b c d"),
        (0, None, None),
        (1, "", ""),
        (2, "a b c d\n\n \n\nd c\tb a a", "a b c d\n\n \n"),
        (3, "a b c d e", ""),
        (4, "b c d e\nA B C D", "A B C D"),
        (5, "once", "once"),
        (5, "once", "once"),
        (6, long_line, long_line),
        (7, replace_random_words(long_line, 1, 2000), ""),
    ]
    docs_df = with_colliding_columns(
        documents(spark, [case[:2] for case in cases]), "removed_lines"
    )
    rows = remove_duplicate_lines(docs_df).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [case[2] for case in cases]
    assert_columns_preserved(rows)
    assert remove_duplicate_lines(docs_df.limit(0)).collect() == []


def test_query_matches_brute_force_on_smallest_corpus(spark, data_folder):
    corpus_dir = str(data_folder / "sf0.001")
    texts = dict(
        queries.read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_matches_brute_force(
        queries.deduplicated_lines(spark, corpus_dir), texts, 0.8
    )
