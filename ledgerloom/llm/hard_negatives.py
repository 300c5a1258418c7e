"""Mine hard negatives for contrastive training: rows with a different label that score nearly as
high as an anchor's positives, but not so high that they are likely to be mislabelled.

Each vector is stored with its rotated one-bit codes. Blocks of anchors are compared with blocks of
candidate rows in tiles. Popcounts give lower and upper bounds on each score, and only candidates
that the bounds cannot prune are scored exactly. The bounds are guaranteed, so the result matches a
brute-force search. Positives are searched within each label, which is also split into blocks, and
negatives are searched across all rows.

Vectors are never broadcast or collected. As with any exact scan, the cost is O(anchors * rows).
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from ledgerloom.functions.statistics import array_sum
from ledgerloom.kernels.arrays import flatten, start_offsets
from ledgerloom.llm.kernels.banded_search import top_k_in_bands
from ledgerloom.llm.kernels.batches import matrix_to_lists, lists_to_matrix
from ledgerloom.llm.kernels.bit_codes import Codes, encode
from ledgerloom.llm.vectors import compare_in_tiles, clean_labelled_vectors
from ledgerloom.llm.workspace import workspace
from ledgerloom.operators.skew import broadcast_if_small
from ledgerloom.sources.scratch import materialize

CODE_LAYERS = 4
BLOCK_ROWS = 8192

# The inner product of two vectors cannot overflow if both squared norms are below this limit.
_SCORE_LIMIT = 2**62
_PAIRS_PER_BATCH = 2**18
_CODES_SCHEMA = "signs array<bigint>, alignments array<double>, residual double"
_HIT_COLUMNS = ("anchor_id", "band", "found_id", "score")


def _with_codes(vectors: DataFrame, layers: int) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs, alignments, residuals = encode(
                lists_to_matrix(batch["embedding"]), layers
            )
            yield (
                batch.append_column(
                    "signs",
                    matrix_to_lists(signs.view(np.int64).reshape(len(batch), -1)),
                )
                .append_column("alignments", matrix_to_lists(alignments))
                .append_column("residual", pa.array(residuals))
            )

    return vectors.mapInArrow(
        encode_batches,
        StructType([*vectors.schema, *StructType.fromDDL(_CODES_SCHEMA)]),
    )


def _read_codes(table: pa.Table) -> Codes:
    alignments = lists_to_matrix(table["alignments"])
    signs = lists_to_matrix(table["signs"], np.int64)
    signs = signs.view(np.uint64).reshape(*alignments.shape, -1)
    return Codes(signs, alignments, table["residual"].to_numpy())


def _band_matrix(anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's `bands`, padded by repeating the last one, and the unpadded counts."""
    counts = pc.list_value_length(anchors["bands"]).to_numpy()
    bounds = flatten(pc.list_flatten(anchors["bands"]))[0].reshape(-1, 2)
    band_indices = np.minimum(np.arange(counts.max()), counts[:, None] - 1)
    return bounds[start_offsets(counts)[:, None] + band_indices], counts


def _search_tile(
    anchors: pa.Table, candidates: pa.Table, exclusion_col: str, k: int
) -> Iterator[np.ndarray]:
    """Yield `_HIT_COLUMNS` for the top `k` candidates per anchor and band that differ in `exclusion_col`."""
    candidates = candidates.sort_by("vec_id")
    queries, vectors = (
        lists_to_matrix(side["embedding"], np.int64) for side in (anchors, candidates)
    )
    anchor_ids, candidate_ids = (
        side["vec_id"].to_numpy() for side in (anchors, candidates)
    )
    anchor_values = anchors[exclusion_col].unique()
    anchor_keys, candidate_keys = (
        pc.index_in(side[exclusion_col], anchor_values).fill_null(-1).to_numpy()
        for side in (anchors, candidates)
    )
    codes, (bands, n_bands) = _read_codes(candidates), _band_matrix(anchors)
    chunk_size = max(1, _PAIRS_PER_BATCH // len(candidates))
    for start in range(0, len(anchors), chunk_size):
        chunk = slice(start, start + chunk_size)
        is_allowed = anchor_keys[chunk, None] != candidate_keys
        hits = top_k_in_bands(
            queries[chunk], bands[chunk], vectors, codes, is_allowed, k
        )
        hit_matrix = np.array(
            [
                anchor_ids[chunk][hits.query],
                hits.band,
                candidate_ids[hits.row],
                hits.score,
            ]
        )
        yield hit_matrix[:, hits.band < n_bands[chunk][hits.query]]


def _search_top_k(
    anchors: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    exclusion_col: str,
    k: int,
) -> DataFrame:
    """Return the top `k` candidates with matching `keys` per anchor and band, with their `rank`."""

    def search_tile(anchor_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        hit_chunks = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
        if len(anchor_block) and len(candidate_block):
            hit_chunks += _search_tile(anchor_block, candidate_block, exclusion_col, k)
        return pa.table(list(np.hstack(hit_chunks)), names=list(_HIT_COLUMNS))

    schema = ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
    rank_window = Window.partitionBy("anchor_id", "band").orderBy(
        F.desc("score"), "found_id"
    )
    return (
        compare_in_tiles(anchors, candidates, keys, search_tile, schema)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
    )


def _score_band(score: Column, score_ratios: Sequence[float]) -> Column:
    """Return the inclusive integer bounds between two fractions of a score, using exact arithmetic."""

    def scale_and_floor(ratio: float) -> Column:
        numerator, denominator = (
            Fraction(ratio).limit_denominator(10**6).as_integer_ratio()
        )
        product = score.cast("decimal(20)") * numerator
        return F.call_function(
            "div", product - F.pmod(product, F.lit(denominator)), F.lit(denominator)
        )

    return F.array(-scale_and_floor(-score_ratios[0]), scale_and_floor(score_ratios[1]))


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    score_ratios: tuple[float, float] = (0.5, 0.95),
    code_layers: int = CODE_LAYERS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return (anchor, positive, negative) triplets whose negative scores just below the positive.

    `df` has `vec_id`, `label` and an integer `embedding` (see `vectors.quantize`), and `is_anchor`
    is a predicate on those columns. Rows are scored by inner product with the anchor and ranked by
    descending score, with ties broken by the smaller id. An anchor's positives are the top
    `n_positives` other rows with the same label. Each positive is paired with the top `n_negatives`
    rows from other labels that score between `score_ratios[0]` and `score_ratios[1]` times its
    score, inclusive; a positive that scores below zero gets no negatives. The output has
    `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.
    Neither `code_layers` nor `block_rows` (the expected block size) affects the result.

    A row is excluded if its id, label, vector or any vector element is null, or if its vector is
    not of the most common dimension or has a norm above 2**31. Rows that share an id are
    deduplicated to the first by label and vector. Other columns are ignored, and empty input gives
    empty output.
    """
    if not isinstance(df.schema["embedding"].dataType.elementType, IntegralType):
        raise TypeError("embedding must hold integers; quantize it first")
    if min(n_positives, n_negatives, code_layers, block_rows) < 1:
        raise ValueError("counts and sizes must be positive")
    if not 0 <= score_ratios[0] < score_ratios[1] <= 1:
        raise ValueError("shares must rise within [0, 1]")
    squares = F.transform("embedding", lambda x: x.cast("double") * x)
    vectors = clean_labelled_vectors(
        df.filter(array_sum(squares) < float(_SCORE_LIMIT))
    )
    block_counts = [
        F.greatest(F.ceil(size / block_rows), F.lit(1)).alias(name)
        for name, size in (
            ("left_blocks", F.count_if(is_anchor)),
            ("right_blocks", F.count("*")),
        )
    ]
    with workspace(df.sparkSession, "hard-negatives") as ws:
        index = ws.table(_with_codes(vectors, code_layers))
        anchors = ws.table(index.filter(is_anchor).select(vectors.columns))

        labels = index.groupBy("label").agg(
            *block_counts, F.bool_or(is_anchor).alias("has_anchor")
        )
        labels = ws.table(labels.filter("has_anchor").drop("has_anchor"))
        labels = broadcast_if_small(
            labels, 48 + F.octet_length(F.col("label").cast("string"))
        )
        unbounded_band = F.array(
            F.lit([np.iinfo(np.int64).min, np.iinfo(np.int64).max])
        )
        queries = anchors.withColumn("bands", unbounded_band).join(labels, "label")
        positives = ws.table(
            _search_top_k(
                queries, index.join(labels, "label"), ["label"], "vec_id", n_positives
            )
            .groupBy(F.col("anchor_id").alias("vec_id"))
            .agg(
                F.sort_array(F.collect_list(F.struct("found_id", "score"))).alias(
                    "positives"
                )
            )
        )

        global_block_counts = {
            name: F.lit(n)
            for name, n in index.agg(*block_counts).first().asDict().items()
        }
        bands = F.transform(
            "positives.score", lambda score: _score_band(score, score_ratios)
        )
        queries = anchors.join(
            positives.select("vec_id", bands.alias("bands")), "vec_id"
        )
        sides = (side.withColumns(global_block_counts) for side in (queries, index))
        positive = F.col("positives")[F.col("band").cast("int")]
        return materialize(
            _search_top_k(*sides, [], "label", n_negatives)
            .join(positives.withColumnRenamed("vec_id", "anchor_id"), "anchor_id")
            .select(
                "anchor_id",
                positive["found_id"].alias("positive_id"),
                "rank",
                F.col("found_id").alias("negative_id"),
                positive["score"].alias("positive_score"),
                F.col("score").alias("negative_score"),
            )
        )
