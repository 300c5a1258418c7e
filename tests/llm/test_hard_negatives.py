"""Tests for bit-code quantization and hard negative mining."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from ledgerloom.llm.hard_negatives import mine_hard_negatives
from ledgerloom.llm.kernels import banded_search, bit_codes
from ledgerloom.llm.queries import read_table
from ledgerloom.llm.queries.embeddings import training_triples
from tests.llm import brute_force
from tests.llm.builders import embeddings, with_colliding_columns


def collect_triples(result_df):
    return sorted(map(tuple, result_df.collect()))


@settings(deadline=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.just(5), st.integers(1, 140)),
        elements=st.integers(-999, 999),
    ),
    st.integers(1, 5),
)
def test_score_estimates_are_within_error_bounds(vectors, layers):
    estimates, errors = bit_codes.estimate_scores(
        vectors, bit_codes.encode(vectors, layers)
    )
    assert (np.abs(vectors @ vectors.T - estimates) <= errors).all()


def test_error_bounds_prune_most_rows_before_exact_scoring(monkeypatch):
    vectors = np.random.default_rng(1).integers(-60, 60, (8000, 64))
    scored_counts = []

    def spy_exact_scores(queries, rows, query_indices, row_indices):
        scored_counts.append(len(row_indices))
        return (queries[query_indices] * rows[row_indices]).sum(axis=1)

    monkeypatch.setattr(banded_search, "exact_scores", spy_exact_scores)
    queries = vectors[:20]
    bands = np.tile([0, 40_000], (20, 1, 1))
    codes = bit_codes.encode(vectors, 4)
    is_allowed = np.ones((20, 8000), bool)
    hits = banded_search.top_k_in_bands(queries, bands, vectors, codes, is_allowed, 3)
    scores = queries @ vectors.T
    assert (
        hits.score.reshape(20, 3) == -np.sort(-scores * (scores <= 40_000))[:, :3]
    ).all()
    assert sum(scored_counts) < 0.1 * scores.size


@pytest.mark.parametrize(("dimension", "reach", "layers"), [(3, 3, 1), (70, 50, 4)])
def test_matches_brute_force_with_many_tiles_ties_and_label_skew(
    spark, without_broadcasts, dimension, reach, layers
):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-reach, reach + 1, (900, dimension))
    vectors[::3] = vectors[0]
    labels = np.where(rng.random(900) < 0.4, 0, rng.integers(0, 120, 900)).tolist()
    rows = list(zip(range(-100, 800), vectors, labels))
    embeddings_df = embeddings(spark, rows, "int")
    is_anchor = F.col("vec_id") % 4 == 0
    triples_df = mine_hard_negatives(
        embeddings_df, is_anchor, code_layers=layers, block_rows=80
    )
    assert (
        collect_triples(triples_df)
        == brute_force.hard_negatives(rows, lambda vec_id: vec_id % 4 == 0)
        != []
    )


def test_handles_band_boundaries_and_edge_case_rows(spark):
    rows = [(0, [1, 0], 0), (1, [100, 0], 0), (2, [0, 7], 0), (3, [-100, 0], 0)]
    rows += [(n, [x, 1], 1) for n, x in enumerate([96, 95, 50, 49, 0, -60], 4)]
    rows += [
        rows[1],
        (5, [99, 0], 2),
        (None, [90, 0], 1),
        (11, [90, 0], None),
        (12, None, 1),
    ]
    rows += [(13, [90, None], 1), (14, [90], 1), (15, [], 1), (16, [90, 2**62], 1)]
    embeddings_df = with_colliding_columns(
        embeddings(spark, rows, "bigint"), "rank", "bands", "score"
    )
    assert collect_triples(
        mine_hard_negatives(embeddings_df, F.col("vec_id") == 0)
    ) == [
        (0, 1, 1, 5, 100, 95),
        (0, 1, 2, 6, 100, 50),
        (0, 2, 1, 8, 0, 0),
    ]
    assert mine_hard_negatives(embeddings_df.limit(0), F.lit(True)).collect() == []
    with pytest.raises(TypeError):
        mine_hard_negatives(embeddings(spark, []), F.lit(True))


def test_query_matches_brute_force_on_sample_embeddings(spark, corpus, column_of):
    vectors, labels = (column_of("embeddings", name) for name in ("embedding", "label"))
    rows = [
        (n, np.floor(256 * np.array(vectors[n])).astype(int), labels[n])
        for n in vectors
    ]
    triples_df = training_triples(read_table(spark, corpus, "embeddings"))
    assert (
        collect_triples(triples_df)
        == brute_force.hard_negatives(rows, lambda vec_id: vec_id % 50 == 0)
        != []
    )
