"""Exact link counts within dense clusters of similar vectors, without materializing the pairs.

Any two vectors within half the threshold angle of their cluster's centroid are guaranteed to be
linked, so links between these core vectors are counted by aggregation. Only the remaining border
vectors are compared against the whole cluster, in tiles.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.kernels.cosines import to_scaled_vectors, iter_link_masks
from ledgerloom.llm.vectors import compare_in_tiles, mean_embedding
from ledgerloom.llm.workspace import Workspace
from ledgerloom.operators.skew import broadcast_if_small

BLOCK_ROWS = 4096
_ROUNDING_TOLERANCE = 1e-9


def _with_core_flag(
    workspace: Workspace, members: DataFrame, threshold: float
) -> DataFrame:
    min_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE

    @F.arrow_udf("boolean")
    def is_near_centroid(embeddings: pa.Array, centroids: pa.Array) -> pa.Array:
        scaled_vectors = to_scaled_vectors(embeddings)
        scaled_centroids = to_scaled_vectors(centroids)
        norm_products = np.linalg.norm(scaled_vectors, axis=1) * np.linalg.norm(
            scaled_centroids, axis=1
        )
        return pa.array(
            (scaled_vectors * scaled_centroids).sum(axis=1) > min_cosine * norm_products
        )

    centroids_df = workspace.table(
        members.groupBy("component").agg(mean_embedding().alias("centre"))
    )
    joined_df = members.join(
        broadcast_if_small(centroids_df, 48 + 8 * F.size("centre")), "component"
    )
    return workspace.table(
        joined_df.withColumn("is_core", is_near_centroid("embedding", "centre")).drop(
            "centre"
        )
    )


def count_dense_cluster_links(
    workspace: Workspace, members: DataFrame, threshold: float
) -> DataFrame:
    """Return partial `n_links` counts that sum to the total `copies` of each member's neighbours.

    `members` has the columns `vec_id`, `embedding`, `copies` (the number of identical vectors) and
    `component` (the cluster id).
    """

    def count_tile_links(border: pa.Table, cluster: pa.Table) -> pa.Table:
        border_copies, cluster_copies = (
            table["copies"].to_numpy() for table in (border, cluster)
        )
        border_counts = np.zeros_like(border_copies)
        cluster_counts = np.zeros_like(cluster_copies)
        for rows, link_mask in iter_link_masks(border, cluster, threshold):
            border_counts[rows] = link_mask @ cluster_copies
            cluster_counts += border_copies[rows] @ link_mask
        # Border vectors are fully counted on the left side, so count only core vectors on the right.
        counts = np.append(
            border_counts, cluster_counts * cluster["is_core"].to_numpy()
        )
        ids = np.append(border["vec_id"].to_numpy(), cluster["vec_id"].to_numpy())
        return pa.table({"vec_id": ids[counts > 0], "n_links": counts[counts > 0]})

    members = _with_core_flag(workspace, members, threshold)
    is_core = F.col("is_core")
    cluster_sizes_df = workspace.table(
        members.groupBy("component").agg(
            F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
            F.ceil(F.count_if(~is_core) / BLOCK_ROWS).alias("left_blocks"),
            F.ceil(F.count("*") / BLOCK_ROWS).alias("right_blocks"),
        )
    )
    members = members.join(broadcast_if_small(cluster_sizes_df, 48), "component")
    core_link_count = (F.col("core_copies") - F.col("copies")).alias("n_links")
    border_df = workspace.table(members.filter(~is_core))
    candidates_df = members.filter("left_blocks > 0")
    schema = "vec_id bigint, n_links bigint"
    border_counts_df = compare_in_tiles(
        border_df, candidates_df, ["component"], count_tile_links, schema
    )
    return (
        members.filter(is_core)
        .select("vec_id", core_link_count)
        .unionByName(border_counts_df)
    )
