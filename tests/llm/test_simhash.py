"""Tests for SimHash fingerprints, the pigeonring filter and connected components."""

import itertools
import random

import numpy as np
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.kernels.fingerprints import Pigeonring, find_component_roots
from ledgerloom.llm.simhash import drop_near_duplicates, fingerprint_components
from tests.llm import brute_force
from tests.llm.builders import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    prose,
    with_colliding_columns,
)


def is_linked_in_any_bucket(ring, keyed_segments, diff_mask):
    """Return whether two fingerprints whose XOR is `diff_mask` are linked in any bucket."""
    starts = [
        start for start, mask in ring.key_masks(keyed_segments) if not mask & diff_mask
    ]
    pairs = np.array([0, diff_mask] * len(starts), np.uint64)
    roots = (
        find_component_roots(pairs, np.full(len(starts), 2), np.array(starts), ring)
        if starts
        else []
    )
    return len(set(roots)) < len(pairs)


@pytest.mark.parametrize(
    ("distance", "segments", "keyed"),
    [(3, 8, 5), (3, 8, 7), (3, 4, 1), (0, 1, 1), (5, 8, 4)],
)
def test_links_pairs_within_hamming_distance_for_any_bit_placement(
    distance, segments, keyed
):
    ring = Pigeonring(distance, segments)
    for n_diff_bits in range(distance + 2):
        for segment_indices in itertools.combinations_with_replacement(
            range(segments), n_diff_bits
        ):
            diff_mask = sum(
                1 << segment * 64 // segments + n
                for n, segment in enumerate(segment_indices)
            )
            assert is_linked_in_any_bucket(ring, keyed, diff_mask) == (
                n_diff_bits <= distance
            )


def test_key_length_grows_with_fingerprint_count():
    ring = Pigeonring(3, 8)
    finer_ring = Pigeonring(3, 16)
    lengths = [ring.key_length(count) for count in (0, 10**9, 2 * 10**9, 10**13)]
    assert lengths == [5, 5, 7, 7]
    for length in lengths:
        assert {mask.bit_count() for _, mask in ring.key_masks(length)} == {
            ring.key_bits(length)
        }
    assert (
        ring.key_bits(7) == 40
        and finer_ring.key_bits(finer_ring.key_length(10**13)) == 48
    )


def test_connected_components_on_path_and_star_graphs(spark, without_broadcasts):
    path = random.Random(1).sample(range(-100, 100), 200)
    edges = [*zip(path, path[1:]), *((2**63 - 1, leaf) for leaf in range(500, 600))]
    edges_df = spark.createDataFrame(
        [(max(e), min(e)) for e in edges], "high bigint, low bigint"
    )
    expected = dict.fromkeys(range(-99, 100), -100)
    expected |= dict.fromkeys([*range(501, 600), 2**63 - 1], 500)
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())


def expected_components(texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    component_ids = brute_force.components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    return {doc_id: (fingerprints[doc_id], component_ids[doc_id]) for doc_id in texts}


@pytest.mark.parametrize("keyed", [None, 7])
def test_tiling_large_buckets_preserves_all_links(spark, keyed):
    texts = [
        replace_random_words(prose(seed % 3, 300), seed, seed % 4)
        for seed in range(400)
    ]
    texts += [None, "", " ", "One", "one  TWO", "É b c d", "é b c d", prose(5, 20_000)]
    docs_df = documents(spark, texts)
    rows = fingerprint_components(docs_df, keyed_segments=keyed, block_size=4).collect()
    actual = {row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in rows}
    assert actual == expected_components(dict(enumerate(texts)))


def test_keeps_one_row_per_duplicate_group(spark):
    text = prose(1, 50)
    rows = [
        (None, text),
        (3, text),
        (3, text),
        (4, text.upper()),
        (5, None),
        (6, ""),
        (7, "own"),
    ]
    docs_df = with_colliding_columns(documents(spark, rows), "fingerprint", "n_rows")
    deduplicated_rows = drop_near_duplicates(docs_df).orderBy("doc_id").collect()
    assert [(row.doc_id, row.n_rows) for row in deduplicated_rows] == [
        (n, "mine") for n in (None, 3, 5, 7)
    ]
    assert_columns_preserved(deduplicated_rows)
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, corpus, column_of):
    expected = expected_components(column_of("documents", "text"))
    actual = {
        row[0]: row[1:] for row in queries.simhash_components(spark, corpus).collect()
    }
    assert actual == {
        n: (f"{fingerprint:016x}", component_id)
        for n, (fingerprint, component_id) in expected.items()
    }
