"""Approximate nearest neighbour graph built with NN-descent (Dong, Charikar and Li, 2011).

Neighbour lists are initialized from the cells of a few random projections. Each iteration then
compares every node's neighbours with each other, and each node keeps its best candidates so far.

Nodes have `vec_id`, `embedding`, `pool`, `pool_size` and `pool_mean`, and are only compared within
their pool. The graph has one row per `vec_id` and `neighbour`, with the pair's `cosine` and
`is_new` flag, plus the `worst` cosine and `is_crowded` flag of the whole neighbour list.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.kernels.batches import matrix_to_lists
from ledgerloom.llm.kernels.cosines import (
    to_scaled_vectors,
    orthogonal_components,
    find_group_candidates,
    rebatch_by_group,
)
from ledgerloom.llm.workspace import Workspace
from ledgerloom.operators.skew import spread

# Sentinel `worst` cosine for a neighbour list that is not yet full.
_NO_COSINE_THRESHOLD = -2.0
_NUM_HYPERPLANES = 48
_EDGE_SCHEMA = "vec_id bigint, neighbour bigint, cosine double"


@dataclass(frozen=True)
class NNDescentConfig:
    """Tuning parameters that trade computation for graph recall.

    A neighbour list holds `neighbours` entries. While all of them are links, it is saturated and
    its capacity doubles, up to `longest_list`; a list still saturated at that size is flagged
    `is_crowded`. Initialization uses `projections` random partitions into cells of about
    `cell_size` nodes. NN-descent converges once the fraction of new links in the unflagged lists is
    at most `settled`.
    """

    neighbours: int = 8
    longest_list: int = 32
    projections: int = 6
    cell_size: int = 128
    settled: float = 0.001

    def __post_init__(self) -> None:
        if not 2 <= self.neighbours <= self.longest_list:
            raise ValueError("neighbours must be from 2 to longest_list")
        if min(self.projections, self.cell_size) < 1 or self.settled < 0:
            raise ValueError(
                "projections and cell_size must be positive, and settled not negative"
            )


@dataclass(frozen=True)
class GraphBuilder:
    """Builds the neighbour graph of `nodes`. A link is an edge with cosine >= `threshold`."""

    nodes: DataFrame
    threshold: float
    effort: NNDescentConfig

    @property
    def is_link(self) -> Column:
        return F.col("cosine") >= self.threshold

    def _offers(self, members: DataFrame, max_group_size: int) -> DataFrame:
        """Compare the members of each `group` and return each member's top candidate edges."""
        threshold = self.threshold
        config = self.effort
        keys = ("pool", "group")
        candidate_limits = math.ceil(config.neighbours / 2), config.longest_list

        def compare_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, group_sizes in rebatch_by_group(batches, keys, max_group_size):
                ids = batch["vec_id"].to_numpy()
                for src, dst, cosine in find_group_candidates(
                    batch, group_sizes, threshold, *candidate_limits
                ):
                    columns = {
                        "vec_id": ids[src],
                        "neighbour": ids[dst],
                        "cosine": cosine,
                    }
                    yield pa.record_batch(columns)

        members = spread(
            members.select(*keys, "vec_id", "embedding", "is_new", "worst"), *keys
        )
        sorted_members = members.sortWithinPartitions(
            "group", "pool", F.xxhash64("group", "vec_id")
        )
        return sorted_members.mapInArrow(compare_groups, _EDGE_SCHEMA)

    def cell_mates(self, seed: int, projections: int) -> DataFrame:
        """Return candidate edges between nodes that share a random-hyperplane LSH cell.

        Each projection has its own cells. Embeddings often lie in a narrow cone that most random
        hyperplanes would miss, so the hyperplanes are chosen to contain the cone's axis.
        """
        cell_size = self.effort.cell_size

        @F.arrow_udf("array<bigint>")
        def assign_cells(
            vectors: pa.Array, pool_sizes: pa.Array, means: pa.Array
        ) -> pa.Array:
            points = orthogonal_components(
                to_scaled_vectors(vectors), to_scaled_vectors(means)
            )
            rng, cell_ids = np.random.RandomState(seed), []
            num_bits = (
                np.ceil(np.log2(pool_sizes.to_numpy() / cell_size))
                .clip(0)
                .astype(np.int64)
            )
            for projection in range(projections):
                sign_bits = (
                    points @ rng.standard_normal((points.shape[1], _NUM_HYPERPLANES))
                    > 0
                )
                cell = (sign_bits @ 2 ** np.arange(_NUM_HYPERPLANES)) % 2**num_bits
                cell_ids.append(cell + (projection << _NUM_HYPERPLANES))
            return matrix_to_lists(np.column_stack(cell_ids))

        # A pool that fits in one cell is compared exhaustively by the first projection.
        num_projections = F.when(F.col("pool_size") > cell_size, projections).otherwise(
            1
        )
        groups = F.explode(
            F.slice(
                assign_cells("embedding", "pool_size", "pool_mean"), 1, num_projections
            )
        )
        initial_state = {"is_new": F.lit(True), "worst": F.lit(_NO_COSINE_THRESHOLD)}
        members = self.nodes.withColumn("group", groups).withColumns(initial_state)
        return self._offers(members, 4 * cell_size)

    def neighbours_of_neighbours(self, graph: DataFrame, seed: int) -> DataFrame:
        """Return candidate edges among each node's neighbours and sampled reverse neighbours.

        Reverse neighbours are resampled in every iteration, so hub nodes do not skew group sizes.
        """
        config = self.effort
        sampling_hash = F.xxhash64("vec_id", "group", F.lit(seed))
        both_directions = F.expr(
            "stack(2, vec_id, neighbour, true, neighbour, vec_id, false)"
        )
        sample_window = Window.partitionBy("group", "is_listed").orderBy(sampling_hash)
        sample_size = F.when(F.col("is_listed"), config.longest_list).otherwise(
            config.neighbours
        )
        sampled_neighbours = (
            graph.select(
                both_directions.alias("group", "vec_id", "is_listed"), "is_new"
            )
            .groupBy("group", "vec_id")
            .agg(F.max("is_listed").alias("is_listed"), F.max("is_new").alias("is_new"))
            .withColumn("seat", F.row_number().over(sample_window))
            # The constant bound lets Spark prune a hub's rows before the shuffle.
            .filter(
                (F.col("seat") <= config.longest_list) & (F.col("seat") <= sample_size)
            )
        )
        worst_cosines = graph.filter(F.col("rank") == 1).select("vec_id", "worst")
        members = sampled_neighbours.join(
            self.nodes.join(worst_cosines, "vec_id"), "vec_id"
        )
        return self._offers(members, config.longest_list + config.neighbours)

    def merged(
        self, candidates: DataFrame, graph: DataFrame | None = None
    ) -> DataFrame:
        """Merge the best candidate edges into each neighbour list, growing saturated lists.

        Links are ranked in random order. If the closest were kept, two similar clusters of
        near-duplicates would each keep only their internal edges and become disconnected.
        """
        edges = candidates.withColumn("is_new", F.lit(True))
        config = self.effort
        if graph is not None:
            edges = edges.union(graph.select(*candidates.columns, F.lit(False)))
        score = F.least("cosine", F.lit(self.threshold))
        rank_window = Window.partitionBy("vec_id").orderBy(
            -score, F.xxhash64("vec_id", "neighbour")
        )
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        doublings = F.ceil(F.log2((F.col("n_links") + 1) / config.neighbours))
        uncapped_capacity = config.neighbours * F.pow(
            2, F.greatest(doublings, F.lit(0))
        )
        capacity = F.least(uncapped_capacity, F.lit(config.longest_list))
        last_cosine = F.max(F.when(F.col("rank") == capacity, F.col("cosine"))).over(
            full_window
        )
        return (
            edges.repartition("vec_id")
            .groupBy("vec_id", "neighbour")
            .agg(F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new"))
            .withColumn("rank", F.row_number().over(rank_window))
            .filter(F.col("rank") <= config.longest_list)
            .withColumn("n_links", F.count_if(self.is_link).over(full_window))
            .filter(F.col("rank") <= capacity)
            .withColumn("worst", F.coalesce(last_cosine, F.lit(_NO_COSINE_THRESHOLD)))
            .withColumn("is_crowded", F.col("n_links") == config.longest_list)
            .drop("n_links")
        )

    def descend(self, work: Workspace, graph: DataFrame) -> DataFrame:
        """Refine the graph until the fraction of new links falls to the convergence tolerance."""
        for iteration in itertools.count():
            graph = work.table(
                self.merged(self.neighbours_of_neighbours(graph, iteration), graph)
            )
            links = graph.filter(self.is_link & ~F.col("is_crowded"))
            n_new, n_links = links.agg(F.count_if("is_new"), F.count("*")).first()
            if n_new <= self.effort.settled * n_links:
                return graph
