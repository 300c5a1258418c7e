"""Group near-duplicate embeddings using the links in their nearest-neighbour graph.

1. Identical vectors within a label are deduplicated into one node with a copy count.
2. NN-descent builds the graph. Edges that meet the similarity threshold are the links.
3. A component in which a neighbour list overflows is treated as a dense cluster, and all of its
   links are counted exactly.
4. A recall audit compares the links of sampled nodes with brute-force results. While recall is too
   low, NN-descent resumes with twice as many new projections.

There are no false positive links, and only the sampled nodes are collected to the driver.
"""

import warnings
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.crowds import count_dense_cluster_links
from ledgerloom.llm.documents import unique_column_name
from ledgerloom.llm.kernels.cosines import iter_link_masks
from ledgerloom.llm.neighbour_graph import NNDescentConfig, GraphBuilder
from ledgerloom.llm.vectors import clean_labelled_vectors, mean_embedding
from ledgerloom.llm.workspace import Workspace, workspace
from ledgerloom.operators.skew import broadcast_if_small
from ledgerloom.sources.scratch import materialize


class RecallAuditConfig(NamedTuple):
    """Audit settings: sample `size` nodes and run up to `attempts` descents to reach `min_recall`."""

    size: int = 2048
    min_recall: float = 0.98
    attempts: int = 6


class SimilarityGroups(NamedTuple):
    """The `vec_id`, `n_links` and `component_id` of every linked vector, and the estimated recall."""

    members: DataFrame
    recall: float


def _build_distinct_nodes(ws: Workspace, vectors: DataFrame) -> DataFrame:
    """Deduplicate vectors per label, keeping the minimum id. `pool` is the label's minimum id."""
    min_id, row_count = F.min("vec_id"), F.count("*")
    distinct_vectors = ws.table(
        vectors.groupBy("label", "embedding").agg(
            min_id.alias("vec_id"), row_count.alias("copies")
        )
    )
    pools = distinct_vectors.groupBy("label").agg(
        min_id.alias("pool"),
        row_count.alias("pool_size"),
        mean_embedding().alias("pool_mean"),
    )
    row_bytes = (
        64 + 8 * F.size("pool_mean") + F.octet_length(F.col("label").cast("string"))
    )
    return distinct_vectors.join(
        broadcast_if_small(ws.table(pools), row_bytes), "label"
    )


def _sample_ground_truth(
    nodes: DataFrame, threshold: float, sample_size: int
) -> DataFrame:
    """Count links (`n_true`) by brute force for `sample_size` random nodes, omitting unlinked ones."""
    nodes = nodes.select("vec_id", "pool", "embedding", "copies")
    sample = nodes.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).toArrow()
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(sample)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampled_nodes = broadcast_sample.value
        ids, pools = (sampled_nodes[name].to_numpy() for name in ("vec_id", "pool"))
        counts = np.zeros(len(sampled_nodes), np.int64)
        for batch in batches:
            for chunk, is_link in iter_link_masks(sampled_nodes, batch, threshold):
                is_link &= pools[chunk, None] == batch["pool"].to_numpy()
                counts[chunk] += is_link @ batch["copies"].to_numpy()
        yield pa.record_batch({"vec_id": ids[counts > 0], "n": counts[counts > 0]})

    partial_counts = nodes.mapInArrow(count_links, "vec_id bigint, n bigint")
    return partial_counts.groupBy("vec_id").agg(F.sum("n").alias("n_true"))


def _estimate_recall(linked_nodes: DataFrame, ground_truth: DataFrame) -> float:
    """Return the lower of the overall link recall and the mean per-node recall on the sample.

    The per-node mean stops the many links in a dense cluster from masking missed isolated pairs.
    """
    n_nodes, n_true = ground_truth.agg(F.count("*"), F.sum("n_true")).first()
    if not n_nodes:
        return 1.0
    aggregates = F.sum("n_links"), F.sum(F.col("n_links") / F.col("n_true"))
    n_found, recall_sum = (
        linked_nodes.join(F.broadcast(ground_truth), "vec_id").agg(*aggregates).first()
    )
    return min((n_found or 0) / n_true, (recall_sum or 0) / n_nodes)


def _summarize_linked_nodes(
    ws: Workspace, builder: GraphBuilder, graph: DataFrame
) -> DataFrame:
    """Return each linked node's `component` and `n_links`, the total copies of its linked nodes."""
    endpoint_cols = ("vec_id", "neighbour")
    links = ws.table(
        graph.filter(builder.is_link)
        .groupBy(
            F.greatest(*endpoint_cols).alias("high"),
            F.least(*endpoint_cols).alias("low"),
        )
        .agg(F.max("is_crowded").alias("is_crowded"))
    )
    components = connected_components(links.select("high", "low"))
    node_and_root = F.explode(F.array("node", "component")).alias("vec_id")
    component_nodes = ws.table(
        components.select(node_and_root, "component")
        .distinct()
        .join(builder.nodes.select("vec_id", "embedding", "copies"), "vec_id")
    )
    dense_nodes = links.filter("is_crowded").select(F.col("high").alias("node"))
    dense_clusters = ws.table(
        components.join(dense_nodes, "node", "left_semi").select("component").distinct()
    )
    dense_clusters = broadcast_if_small(dense_clusters, 16)

    directed_edges = (
        links.select("high", "low")
        .union(links.select("low", "high"))
        .toDF(*endpoint_cols)
    )
    sparse_nodes = component_nodes.join(
        dense_clusters, "component", "left_anti"
    ).select("vec_id", "copies")
    partial_counts = directed_edges.join(
        sparse_nodes.toDF("neighbour", "n_links"), "neighbour"
    ).drop("neighbour")
    if not dense_clusters.isEmpty():
        members = component_nodes.join(dense_clusters, "component", "left_semi")
        partial_counts = partial_counts.unionByName(
            count_dense_cluster_links(ws, members, builder.threshold)
        )
    link_counts = partial_counts.groupBy("vec_id").agg(
        F.sum("n_links").alias("n_links")
    )
    return ws.table(
        link_counts.join(component_nodes.select("vec_id", "component"), "vec_id")
    )


def _expand_to_duplicates(
    ws: Workspace, vectors: DataFrame, nodes: DataFrame, linked_nodes: DataFrame
) -> DataFrame:
    """Propagate each node's links to its exact duplicates, adding one link per other duplicate."""
    duplicated_nodes = nodes.filter("copies > 1").select(
        "label", "embedding", "vec_id", "copies"
    )
    duplicated_nodes = ws.table(duplicated_nodes.withColumnRenamed("vec_id", "node"))
    row_bytes = (
        64 + 16 * F.size("embedding") + F.octet_length(F.col("label").cast("string"))
    )
    duplicates = vectors.join(
        broadcast_if_small(duplicated_nodes, row_bytes), ["label", "embedding"]
    )
    n_links = (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    return (
        duplicates.join(
            linked_nodes.withColumnRenamed("vec_id", "node"), "node", "left"
        )
        .select("vec_id", n_links, F.coalesce("component", "node").alias("component"))
        .unionByName(
            linked_nodes.join(
                duplicated_nodes.select(F.col("node").alias("vec_id")), "vec_id", "anti"
            )
        )
        .withColumnRenamed("component", "component_id")
    )


def find_similar_groups(
    df: DataFrame,
    threshold: float = 0.93,
    config: NNDescentConfig = NNDescentConfig(),
    audit: RecallAuditConfig = RecallAuditConfig(),
) -> SimilarityGroups:
    """Find the vectors that have links. Warns if no attempt reaches `audit.min_recall`."""
    if not 0 < threshold < 1 or min(audit.size, audit.attempts) < 1:
        raise ValueError(
            "threshold must be in (0, 1), and the audit's size and attempts positive"
        )
    with workspace(df.sparkSession, "embedding-dedup") as ws:
        vectors = ws.table(
            clean_labelled_vectors(df.filter(F.exists("embedding", lambda x: x != 0)))
        )
        builder = GraphBuilder(_build_distinct_nodes(ws, vectors), threshold, config)
        ground_truth, graph = (
            ws.table(_sample_ground_truth(builder.nodes, threshold, audit.size)),
            None,
        )
        for attempt in range(audit.attempts):
            candidates = builder.cell_mates(attempt, config.projections << attempt)
            graph = builder.descend(ws, ws.table(builder.merged(candidates, graph)))
            linked_nodes = _summarize_linked_nodes(ws, builder, graph)
            if (
                recall := _estimate_recall(linked_nodes, ground_truth)
            ) >= audit.min_recall:
                break
        else:
            warnings.warn(
                f"the audit found a recall of only {recall:.3f}", stacklevel=2
            )
        return SimilarityGroups(
            materialize(
                _expand_to_duplicates(ws, vectors, builder.nodes, linked_nodes)
            ),
            recall,
        )


def mark_similar_embeddings(
    df: DataFrame,
    threshold: float = 0.93,
    config: NNDescentConfig = NNDescentConfig(),
    audit: RecallAuditConfig = RecallAuditConfig(),
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` cosine similarity is at least `threshold`.

    Adds `n_links`, the number of other vectors linked directly; `component_id`, the minimum
    `vec_id` in the connected component; `kept`, true for the vector with that id; and the run's
    `audited_recall`.

    A row has no links if its id or label is null, or if its vector is null, zero, non-finite or not
    of the most common dimension. Such a row is kept as a singleton component. Rows that share an id
    are treated as one vector, the first valid one ordered by label and value, and all receive its
    result. Input columns pass through unless an added column has the same name. Empty input gives
    empty output.
    """
    members, recall = find_similar_groups(df, threshold, config, audit)
    result_col = unique_column_name(df, "finding")
    vec_id = F.col("vec_id").cast("bigint")
    result = F.col(result_col)
    component = F.coalesce(result["component_id"], vec_id)
    output_columns = {
        "n_links": F.coalesce(result["n_links"], F.lit(0)),
        "component_id": component,
        "kept": component.eqNullSafe(vec_id),
        "audited_recall": F.lit(recall),
    }
    members = broadcast_if_small(members, 48).select(F.struct("*").alias(result_col))
    return (
        df.join(members, vec_id == result["vec_id"], "left")
        .withColumns(output_columns)
        .drop(result_col)
    )
