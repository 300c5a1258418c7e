"""Tests for near-duplicate detection on embeddings."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import crowds
from ledgerloom.llm.embedding_dedup import (
    RecallAuditConfig,
    mark_similar_embeddings,
    find_similar_groups,
)
from ledgerloom.llm.kernels.cosines import rebatch_by_group
from ledgerloom.llm.neighbour_graph import NNDescentConfig, GraphBuilder
from ledgerloom.llm.queries.embeddings import embedding_components
from ledgerloom.llm.workspace import workspace
from ledgerloom.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.builders import (
    assert_columns_preserved,
    embeddings,
    with_colliding_columns,
)


def sample_around_centre(rng, centre, count, noise):
    return list(centre + noise * rng.normal(size=(count, len(centre))))


def make_single_pool(spark, vectors):
    pool_columns = {
        "pool": 0,
        "pool_size": len(vectors),
        "pool_mean": vectors.mean(axis=0).tolist(),
    }
    nodes_df = embeddings(spark, [(n, vector, 0) for n, vector in enumerate(vectors)])
    return materialize(
        nodes_df.withColumns(
            {name: F.lit(value) for name, value in pool_columns.items()}
        )
    )


def collect_dedup_results(result_df):
    return {row.vec_id: (row.n_links, row.component_id) for row in result_df.collect()}


def test_rebatch_merges_groups_across_batches_and_splits_at_size_limit():
    keys = [1, 1, 2, 2, 2, 2, 2, 2, 2, 3]
    batches = (
        pa.record_batch({"key": keys[start : start + 3]}) for start in range(0, 10, 3)
    )
    sizes = [
        size
        for _, group_sizes in rebatch_by_group(batches, ["key"], 4)
        for size in group_sizes
    ]
    assert sizes == [2, 4, 3, 1]


def test_query_handles_pairs_chains_duplicates_and_dense_clusters(
    spark, tmp_path, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(crowds, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(900, 32))
    angles = np.arange(12)[:, None] * 0.3
    vectors = [
        *base_vectors,
        *(base_vectors[:80] + 0.2 * rng.normal(size=(80, 32))),
        *[base_vectors[0]] * 200,
    ]
    vectors += list(np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1])
    vectors += sample_around_centre(
        rng, base_vectors[100], 20, 0.1
    ) + sample_around_centre(rng, base_vectors[101], 700, 0.19)
    # Two dense clusters, each much tighter than the gap between them, and just close enough to link.
    for centre in sample_around_centre(rng, base_vectors[102], 2, 0.15):
        vectors += sample_around_centre(rng, centre, 90, 0.001)
    vectors += vectors[-300::7]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(n, vector, int(n % 9 == 0)) for n, vector in zip(ids, vectors)]
    embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    result_df = embedding_components(spark, str(tmp_path))
    assert collect_dedup_results(result_df) == brute_force.cluster_similar_vectors(rows)
    assert result_df.filter(
        "kept != (vec_id = component_id) OR audited_recall < 1"
    ).isEmpty()


def test_nn_descent_recovers_missed_links_and_grows_neighbour_lists(spark):
    vectors = np.random.default_rng(2).normal(size=(1200, 4))
    rows = [(n, vector, 0) for n, vector in enumerate(vectors)]
    builder = GraphBuilder(
        make_single_pool(spark, vectors),
        0.93,
        NNDescentConfig(projections=2, cell_size=2),
    )
    n_true_links = sum(
        n_links for n_links, _ in brute_force.cluster_similar_vectors(rows).values()
    )
    graph_df = materialize(builder.merged(builder.cell_mates(0, 2)))
    assert graph_df.filter(builder.is_link).count() < 0.6 * n_true_links
    with workspace(spark, "descent") as scratch:
        graph_df = materialize(builder.descend(scratch, graph_df))
    assert graph_df.filter(builder.is_link).count() > 0.99 * n_true_links
    assert graph_df.filter(builder.is_link).agg(F.max("rank")).first()[0] > 16


def test_random_projections_partition_vectors_in_narrow_cone(spark):
    rng = np.random.default_rng(4)
    base_vectors = 20 + rng.normal(size=(1000, 32))
    vectors = np.vstack(
        [base_vectors, base_vectors + 0.05 * rng.normal(size=base_vectors.shape)]
    )
    builder = GraphBuilder(
        make_single_pool(spark, vectors), 0.9999, NNDescentConfig(cell_size=16)
    )
    linked_df = (
        builder.cell_mates(0, 3).filter(builder.is_link).select("vec_id").distinct()
    )
    assert linked_df.count() > 0.99 * len(vectors)


def test_audit_measures_recall_and_retries_until_target_is_met(spark):
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(size=(300, 48))
    vectors = [
        *base_vectors,
        *(base_vectors + 0.25 * rng.normal(size=base_vectors.shape)),
    ]
    embeddings_df = materialize(
        embeddings(spark, [(n, vector, 0) for n, vector in enumerate(vectors)])
    )
    low_recall_config = NNDescentConfig(
        neighbours=2, projections=1, cell_size=8, settled=1
    )
    with pytest.warns(UserWarning, match="recall"):
        members_df, recall = find_similar_groups(
            embeddings_df, 0.9, low_recall_config, RecallAuditConfig(attempts=1)
        )
    assert recall == pytest.approx(members_df.count() / 600) and recall < 0.85
    members_df, recall = find_similar_groups(
        embeddings_df, 0.9, low_recall_config, RecallAuditConfig(min_recall=0.85)
    )
    assert recall == pytest.approx(members_df.count() / 600) and recall >= 0.85


def test_handles_edge_case_rows(spark):
    unit_x = [1.0, 0.0]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0],
        [float("nan"), 0.0],
    ]
    cases = [((n, vector, 0), (0, n, True)) for n, vector in enumerate(invalid_vectors)]
    cases += [
        ((10, unit_x, None), (0, 10, True)),
        ((11, unit_x, None), (0, 11, True)),
        ((12, unit_x, 1), (0, 12, True)),
        ((13, unit_x, 0), (3, 13, True)),
        ((13, unit_x, 0), (3, 13, True)),
        ((14, [1.0, -0.0], 0), (3, 13, False)),
        ((15, [1e300, 1e299], 0), (3, 13, False)),
        ((16, [1e-310, 0.0], 0), (3, 13, False)),
        ((17, [float("inf"), 0.0], 0), (0, 17, True)),
        ((None, unit_x, 0), (0, None, True)),
    ]
    embeddings_df = with_colliding_columns(
        embeddings(spark, [row for row, _ in cases]), "kept", "copies"
    )
    rows = (
        mark_similar_embeddings(embeddings_df)
        .orderBy(F.asc_nulls_last("vec_id"))
        .collect()
    )
    assert [(row.n_links, row.component_id, row.kept) for row in rows] == [
        expected for _, expected in cases
    ]
    assert_columns_preserved(rows)
    assert mark_similar_embeddings(embeddings_df.limit(0)).collect() == []
