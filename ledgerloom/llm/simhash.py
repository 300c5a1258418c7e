"""Near-duplicate document clustering using SimHash fingerprints and pigeonring filtering.

For any pair of fingerprints within the distance threshold, the ring of segments has a start
position from which every chain stays within its budget of differing bits. The first segments of the
chain form the bucket key: with eight segments and a distance of three, two segments are equal and
at most one of the next three differs, giving three 32-bit keys per start position. From about a
billion fingerprints up, a chain of length seven gives seven 40-bit keys instead. Within a bucket,
the rest of the chain prunes the candidate pairs, and the remaining ones are verified by their full
Hamming distance. There are no false negatives.

Identical fingerprints are deduplicated first. Large buckets are split into blocks, and each pair of
blocks is compared in one tile. A tile emits only a spanning forest of its edges, not every pair.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.kernels.arrays import flatten
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    select_keyed_texts,
)
from ledgerloom.llm.expressions import positions
from ledgerloom.llm.kernels.batches import byte_lengths, chunk_slices
from ledgerloom.llm.kernels.fingerprints import (
    FINGERPRINT_BITS,
    Pigeonring,
    find_component_roots,
    compute_simhashes,
)
from ledgerloom.llm.workspace import Workspace, workspace
from ledgerloom.operators.skew import broadcast_if_small, spread
from ledgerloom.sources.scratch import materialize

_HASH_BATCH_SIZE = 2**18
_MEMBER_BATCH_SIZE = 2**15


def simhash(text: Column, shingle: int) -> Column:
    """Compute the 64-bit SimHash of a non-null text from XXH64 hashes of its word shingles."""

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        fingerprints = np.empty(len(texts), np.int64)
        for chunk in chunk_slices(byte_lengths(texts), _HASH_BATCH_SIZE):
            fingerprints[chunk] = compute_simhashes(texts[chunk].to_pylist(), shingle)
        return pa.array(fingerprints)

    return fingerprint(text.cast("binary"))


def _build_candidate_tiles(
    ws: Workspace, nodes: DataFrame, masks: list[int], block_size: int
) -> DataFrame:
    """Build tiles of up to about two blocks, so that any fingerprints sharing a key share a tile."""
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    keys = F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in signed_masks)
    )
    keyed = nodes.select("*", F.posexplode(keys).alias("mask_no", "key"))
    buckets = ws.table(
        keyed.groupBy("mask_no", "key").count().filter(F.col("count") > 1)
    )

    n_blocks = F.ceil(F.col("count") / block_size)
    block = F.pmod(F.xxhash64("fingerprint"), n_blocks)
    other_block = F.col("other")
    other_blocks = F.when(
        n_blocks > 1, F.array_remove(positions(n_blocks), block)
    ).otherwise(F.array(block))
    tiled = (
        keyed.join(broadcast_if_small(buckets, 32), ["mask_no", "key"])
        .withColumn("other", F.explode(other_blocks))
        .withColumn(
            "tile",
            F.least(block, other_block) * n_blocks + F.greatest(block, other_block),
        )
    )
    return (
        spread(tiled, "mask_no", "key", "tile")
        .groupBy("mask_no", "key", "tile")
        .agg(
            F.sort_array(F.collect_list(F.struct("node", "fingerprint"))).alias(
                "members"
            )
        )
        .select("mask_no", "members.node", "members.fingerprint")
    )


def _spanning_forest_edges(
    batches: Iterator[pa.RecordBatch], ring: Pigeonring, ring_starts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(flatten(batch["node"])[1], _MEMBER_BATCH_SIZE):
            tiles = batch[chunk]
            nodes, sizes = flatten(tiles["node"])
            starts = ring_starts[tiles["mask_no"].to_numpy()]
            roots = nodes[
                find_component_roots(
                    flatten(tiles["fingerprint"])[0], sizes, starts, ring
                )
            ]
            yield pa.record_batch(
                {"high": nodes[roots != nodes], "low": roots[roots != nodes]}
            )


def fingerprint_components(
    docs: DataFrame,
    shingle: int = 3,
    max_distance: int = 3,
    segments: int = 8,
    keyed_segments: int | None = None,
    block_size: int = 512,
) -> DataFrame:
    """Return each document's `fingerprint` and `component_id`, the minimum id in its component.

    A shingle is `shingle` words, ASCII-lowercased; a shorter text forms a single shingle. Two
    documents are connected if the Hamming distance between their fingerprints is at most
    `max_distance`. The other parameters only affect performance: a higher `keyed_segments` produces
    more but longer keys. By default it is derived from the number of distinct fingerprints.

    Null and empty texts have fingerprint 0 and are matched like any other text. Long texts are not
    truncated, and a tied bit resolves to 0. Duplicate rows are treated as one document and counted
    in `n_rows`. Documents with the same id belong to the same component, and a null id has a null
    component. Other input columns are ignored, and empty input produces an empty result.
    """
    if FINGERPRINT_BITS % segments or not 0 <= max_distance < segments:
        raise ValueError("segments must divide 64 and exceed max_distance")
    if keyed_segments is not None and not 0 < keyed_segments <= segments:
        raise ValueError("keyed_segments must be from 1 to segments")
    ring = Pigeonring(max_distance, segments)
    doc_id, node = F.col("doc_id"), F.col("node")
    with workspace(docs.sparkSession, "simhash") as ws:
        fingerprints = ws.table(
            select_keyed_texts(docs)
            .groupBy(
                *DOCUMENT_KEY, simhash(F.col("text"), shingle).alias("fingerprint")
            )
            .agg(F.count("*").alias("n_rows"))
        )
        with_id = fingerprints.filter(doc_id.isNotNull())
        nodes = ws.table(
            with_id.groupBy("fingerprint").agg(F.min(doc_id).alias("node"))
        )
        key_length = keyed_segments or ring.key_length(nodes.count())
        ring_starts, masks = zip(*ring.key_masks(key_length))
        find_edges = partial(
            _spanning_forest_edges, ring=ring, ring_starts=np.array(ring_starts)
        )
        tiles = _build_candidate_tiles(ws, nodes, list(masks), block_size)
        exact_match_edges = (
            with_id.join(nodes, "fingerprint")
            .filter(doc_id != node)
            .select(doc_id, node)
        )
        edges = tiles.mapInArrow(find_edges, "high bigint, low bigint").union(
            exact_match_edges
        )
        with_components = fingerprints.join(
            connected_components(edges), doc_id == node, "left"
        )
        component_id = F.coalesce("component", doc_id).alias("component_id")
        return materialize(with_components.select(*fingerprints.columns, component_id))


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one unmodified row, with the minimum id, per `fingerprint_components` component.

    All rows with a null id are kept. The schema is unchanged, and empty input produces an empty
    result.
    """
    representatives = materialize(
        fingerprint_components(docs, shingle, max_distance)
        .filter(F.col("doc_id") == F.col("component_id"))
        .groupBy("doc_id")
        .agg(
            F.min("variant").alias("variant"),
            F.min_by("n_rows", "variant").alias("n_rows"),
        )
    )
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    joined = join_document_results(
        packed,
        broadcast_if_small(representatives, 32),
        lambda result: {"n_rows": result["n_rows"]},
    )
    has_duplicates = F.col("n_rows") > 1
    deduplicated = joined.filter(F.col("doc_id").isNull() | ~has_duplicates).select(
        "row"
    )
    if not representatives.filter(has_duplicates).isEmpty():
        min_row = F.min_by("row", F.col("row").cast("string")).alias("row")
        deduplicated = deduplicated.union(
            joined.filter(has_duplicates).groupBy("doc_id").agg(min_row).select("row")
        )
    return deduplicated.select("row.*")
