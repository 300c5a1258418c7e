"""Tests for repeated substring removal: the suffix array, minimizer sharding and the full operator."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm import queries
from ledgerloom.llm.kernels.minimizers import minimizer_runs
from ledgerloom.llm.kernels.suffix_array import build_suffix_array
from ledgerloom.llm.suffix_dedup import remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.builders import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    prose,
    with_colliding_columns,
)


@given(st.lists(st.sampled_from([1, 2, 256]), max_size=200))
def test_suffix_array_sorts_every_suffix(text):
    expected = sorted(range(len(text)), key=lambda pos: text[pos:])
    assert build_suffix_array(np.array(text, np.int64)).tolist() == expected


def test_suffix_array_handles_ranks_too_wide_to_pack():
    text = random.Random(1).randbytes(150_000)
    text += text[:300]
    expected = sorted(range(len(text)), key=lambda pos: text[pos : pos + 400])
    assert (
        build_suffix_array(np.frombuffer(text, np.uint8).astype(np.int64) + 1).tolist()
        == expected
    )


@given(
    st.lists(
        st.text("ab", min_size=10, max_size=60).map(str.encode), min_size=1, max_size=4
    ),
    st.integers(1, 10),
)
def test_runs_cover_each_window_once_and_repeats_share_a_non_unique_minimizer(
    texts, minimizer_length
):
    text_indices, starts, sizes, hashes = minimizer_runs(
        texts, 10, minimizer_length, longest=7, seed=0
    )
    runs = zip(text_indices, starts, starts + sizes, hashes)
    covered = [
        (text_idx, pos, key)
        for text_idx, start, stop, key in runs
        for pos in range(start, stop)
    ]
    windows = [
        (text_idx, pos)
        for text_idx, text in enumerate(texts)
        for pos in range(len(text) - 9)
    ]
    assert [entry[:2] for entry in covered] == windows
    hashes_by_window = {}
    for text_idx, pos, minimizer_hash in covered:
        hashes_by_window.setdefault(texts[text_idx][pos : pos + 10], []).append(
            minimizer_hash
        )
    for window_hashes in hashes_by_window.values():
        assert len(set(window_hashes)) == 1
        assert len(window_hashes) == 1 or (hashes == window_hashes[0]).sum() > 1


def assert_matches_brute_force(spark, texts, length, **options):
    rows = remove_repeated_substrings(
        documents(spark, texts), length, **options
    ).collect()
    actual = {
        row.doc_id: (list(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in rows
    }
    assert actual == brute_force.repeated_substrings(dict(enumerate(texts)), length)


def test_salting_large_groups_finds_all_repeats(spark, without_broadcasts):
    original = prose(1, 80)
    boilerplate = prose(2, 30)[:70]
    texts = [original] * 30 + [
        replace_random_words(original, seed, 2) for seed in range(30)
    ]
    texts += [
        f"{prose(seed % 9, 20)}{boilerplate}{prose(seed % 7, 20)}" for seed in range(40)
    ]
    random.Random(3).shuffle(texts)
    assert_matches_brute_force(spark, texts, 100, fan_in=8)


@pytest.mark.parametrize("length", [1, 12])
def test_handles_overlaps_and_document_boundaries_with_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(90))) for _ in range(40)]
    assert_matches_brute_force(spark, texts, length)


def test_handles_null_empty_periodic_and_very_long_texts(spark):
    passage = prose(4, 200)
    texts = [
        None,
        "",
        "z" * 99,
        "z" * 100,
        "y" * 101,
        "ab" * 20_000,
        passage[:60],
        passage[60:120],
    ]
    texts += [passage[:99], passage[:100], f"é{passage}é", f"©{passage}è"]
    assert_matches_brute_force(
        spark, [*texts, f"{prose(5, 60_000)} {passage} {prose(5, 900)}"], 100
    )


def test_handles_edge_case_ids_and_column_name_collisions(spark):
    text = prose(6, 80)
    rows = [(None, text), (-5, text), (-5, text), (2**62, text), (2**62, "short")]
    docs_df = with_colliding_columns(documents(spark, rows), "kept_bytes")
    result = (
        remove_repeated_substrings(docs_df).orderBy("doc_id", "kept_text").collect()
    )
    assert [row.kept_text for row in result] == [text, text, text, "", "short"]
    assert_columns_preserved(result)
    assert remove_repeated_substrings(docs_df.limit(0)).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, corpus, column_of):
    texts = column_of("documents", "text")
    expected = {}
    for doc_id, (spans, kept_bytes) in brute_force.repeated_substrings(
        texts, 100
    ).items():
        n_bytes = len(texts[doc_id].encode())
        expected[doc_id] = (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
    assert {
        r[0]: r[1:] for r in queries.repeated_substrings(spark, corpus).collect()
    } == expected
