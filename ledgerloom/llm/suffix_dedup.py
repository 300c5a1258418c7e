"""Exact substring deduplication with a sharded suffix array, keeping the first occurrence.

Only suffixes that share their first `min_length` bytes (the *window*) need to be adjacent. Suffixes
are therefore partitioned into shards by the window's minimizer (the *anchor*). Each shard is sorted
with the difference-cover algorithm, and adjacent prefixes are compared. Hashes are only used for
partitioning; every removal is verified by a byte comparison.

- A suffix whose anchor is unique in the corpus cannot have a duplicate, so its text is not shuffled
  to a shard.
- Each anchor is assigned to the shard of one text block that contains it. Neighbouring suffixes
  thus share a shard and are shuffled as a single passage rather than as one window each.
- An anchor with more than `fan_in` occurrences is salted across several shards. Each shard removes
  its local duplicates and forwards the rest to the next pass, whose longer anchors are more
  selective. Once the anchor spans the whole window, each pass shrinks a group of duplicates by a
  factor of about `fan_in`.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.kernels.arrays import start_offsets
from ledgerloom.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    select_texts_with_id,
    merge_spans,
)
from ledgerloom.llm.expressions import let, array_or_empty, text_or_empty
from ledgerloom.llm.kernels.batches import (
    byte_lengths,
    positions_in_lists,
    chunk_slices,
)
from ledgerloom.llm.kernels.minimizers import minimizer_runs
from ledgerloom.llm.kernels.suffix_array import has_earlier_occurrence
from ledgerloom.llm.workspace import Workspace, workspace
from ledgerloom.operators.skew import broadcast_if_small, spread
from ledgerloom.sources.scratch import materialize

# Windows per passage (the unit for reading long documents) and per block (the unit for sharding).
PASSAGE_BYTES, BLOCK_BYTES = 2**18, 2048
DEFAULT_FAN_IN = 128

# Small passages and shards are batched into chunks that fit in the CPU cache.
_HASH_BATCH_SIZE = 2**16
_SORT_BATCH_BYTES = 48_000

# A passage is a slice of a document's `content` starting at byte offset `origin`.
_PASSAGE_KEYS = (*DOCUMENT_KEY, "origin")
_RUNS_SCHEMA = "doc_id bigint, variant int, origin bigint, start bigint, size bigint, anchor bigint"
_MATCHES_SCHEMA = (
    "doc_id bigint, variant int, start bigint, stop bigint, content binary"
)


def _split_into_passages(docs: DataFrame, window: int) -> DataFrame:
    """Split documents into overlapping passages so that each window is in exactly one passage."""
    content = F.col("content")
    origin = F.col("origin")
    origins = F.sequence(F.lit(0), F.length(content) - window, F.lit(PASSAGE_BYTES))
    return (
        select_texts_with_id(docs)
        .select(*DOCUMENT_KEY, F.col("text").cast("binary").alias("content"))
        .filter(F.length(content) >= window)
        .withColumn("origin", F.explode(origins))
        .withColumn(
            "content", F.substring(content, origin + 1, PASSAGE_BYTES + window - 1)
        )
        .withColumn("origin", origin.cast("bigint"))
    )


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int, anchor: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of consecutive windows that share an anchor."""
    for batch in batches:
        for chunk in chunk_slices(byte_lengths(batch["content"]), _HASH_BATCH_SIZE):
            passages = batch[chunk]
            passage_idx, starts, sizes, anchors = minimizer_runs(
                passages["content"].to_pylist(), window, anchor, BLOCK_BYTES, seed
            )
            key_columns = {
                name: passages[name].take(passage_idx) for name in _PASSAGE_KEYS
            }
            yield pa.record_batch(
                key_columns | {"start": starts, "size": sizes, "anchor": anchors}
            )


def _compare_suffixes(passages: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return duplicate byte ranges (null `content`) and unresolved ranges (with their `content`)."""
    contents = passages["content"].to_pylist()
    lengths = byte_lengths(passages["content"])
    passage_idx = np.repeat(np.arange(len(lengths)), lengths - window + 1)
    offsets = positions_in_lists(lengths - window + 1)
    doc_offsets = passages["origin"].to_numpy()[passage_idx] + offsets
    doc_keys = np.rec.fromarrays([passages[name].to_numpy() for name in DOCUMENT_KEY])
    order_keys = (
        np.unique(doc_keys, return_inverse=True)[1][passage_idx] << 32 | doc_offsets
    )
    is_duplicate = has_earlier_occurrence(
        b"".join(contents),
        start_offsets(lengths)[passage_idx] + offsets,
        order_keys,
        window,
    )

    run_starts = np.flatnonzero((offsets == 0) | np.diff(is_duplicate, prepend=False))
    sizes = np.diff(run_starts, append=len(is_duplicate)) + window - 1
    should_emit = (
        is_duplicate[run_starts]
        | passages["is_salted"].to_numpy(False)[passage_idx[run_starts]]
    )
    run_starts, sizes = run_starts[should_emit], sizes[should_emit]
    unresolved_contents = [
        (
            None
            if is_duplicate[start]
            else contents[passage_idx[start]][offsets[start] : offsets[start] + size]
        )
        for start, size in zip(run_starts, sizes)
    ]
    return pa.record_batch(
        {name: passages[name].take(passage_idx[run_starts]) for name in DOCUMENT_KEY}
        | {"start": doc_offsets[run_starts], "stop": doc_offsets[run_starts] + sizes}
        | {"content": pa.array(unresolved_contents, passages["content"].type)}
    )


def _sort_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for shards in batches:
        for chunk in chunk_slices(shards["n_bytes"].to_numpy(), _SORT_BATCH_BYTES):
            passages = pa.RecordBatch.from_struct_array(
                shards["passages"][chunk].flatten()
            )
            yield _compare_suffixes(passages, window)


def _assign_ranges_to_shards(ws: Workspace, runs: DataFrame, fan_in: int) -> DataFrame:
    """Return each passage's ranges of candidate duplicate windows, with their target shards."""
    block_hash = F.xxhash64(*_PASSAGE_KEYS, F.floor(F.col("start") / BLOCK_BYTES))
    # Round salt counts up to powers of two, so a passage's anchors get the same salt count even if
    # their frequencies differ slightly.
    salt_bits = F.greatest(F.ceil(F.log2(F.col("count") / fan_in)), F.lit(0))
    anchor_assignments = ws.table(
        runs.groupBy("anchor")
        .agg(F.count("*").alias("count"), F.min(block_hash).alias("home"))
        .filter(F.col("count") > 1)
        .select("anchor", "home", F.pow(2, salt_bits).cast("bigint").alias("salts"))
    )
    sharded_runs = runs.join(anchor_assignments, "anchor").select(
        *_PASSAGE_KEYS,
        F.xxhash64("home", "salts", F.pmod(block_hash, "salts")).alias("shard"),
        (F.col("salts") > 1).alias("is_salted"),
        "start",
        (F.col("start") + F.col("size")).alias("stop"),
    )
    ranges = merge_spans(sharded_runs, [*_PASSAGE_KEYS, "shard", "is_salted"])
    routes = F.collect_list(F.struct("shard", "is_salted", "start", "stop")).alias(
        "routes"
    )
    return ws.table(ranges.groupBy(*_PASSAGE_KEYS).agg(routes))


def _build_shards(passages: DataFrame, routes: DataFrame, window: int) -> DataFrame:
    """Return one row per shard, with the passages that contain its suffixes."""
    start = F.col("start").cast("int")
    size = (F.col("stop") - F.col("start")).cast("int")
    passage_slices = (
        passages.join(routes, list(_PASSAGE_KEYS))
        .select(*_PASSAGE_KEYS, "content", F.inline("routes"))
        .select(
            "shard",
            F.struct(
                *DOCUMENT_KEY,
                (F.col("origin") + start).alias("origin"),
                "is_salted",
                F.substring("content", start + 1, size + window - 1).alias("content"),
            ).alias("passage"),
        )
    )
    return (
        spread(passage_slices, "shard")
        .groupBy("shard")
        .agg(
            F.collect_set("passage").alias("passages"),
            F.sum(F.length("passage.content")).alias("n_bytes"),
        )
    )


def find_repeated_spans(
    docs: DataFrame, min_length: int = 100, fan_in: int = DEFAULT_FAN_IN
) -> DataFrame:
    """Return one row per document with repeated text, with its maximal byte ranges in `spans`."""
    if min_length < 1 or fan_in < 4:
        raise ValueError("min_length must be at least 1 and fan_in at least 4")
    passages = _split_into_passages(docs, min_length)
    anchor_lengths = chain(
        [min_length * 8 // 25, min_length * 3 // 4], repeat(min_length)
    )
    duplicate_spans = []
    with workspace(docs.sparkSession, "suffix-dedup") as ws:
        for seed, anchor_length in enumerate(anchor_lengths):
            find_runs = partial(
                _find_anchor_runs,
                window=min_length,
                anchor=max(anchor_length, 1),
                seed=seed,
            )
            routes = _assign_ranges_to_shards(
                ws, ws.table(passages.mapInArrow(find_runs, _RUNS_SCHEMA)), fan_in
            )
            shards = _build_shards(passages, routes, min_length)
            sort_shards = partial(_sort_shards, window=min_length)
            matches = ws.table(shards.mapInArrow(sort_shards, _MATCHES_SCHEMA))
            duplicate_spans.append(
                matches.filter(F.col("content").isNull()).drop("content")
            )
            passages = matches.filter(F.col("content").isNotNull()).select(
                *DOCUMENT_KEY, F.col("start").alias("origin"), "content"
            )
            if passages.isEmpty():
                break
        merged = merge_spans(
            reduce(DataFrame.unionByName, duplicate_spans), DOCUMENT_KEY
        )
        spans = F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
        return materialize(merged.groupBy(*DOCUMENT_KEY).agg(spans))


def _remove_spans(content: Column, spans: Column) -> Column:
    """Concatenate the bytes of `content` that lie outside `spans`."""
    starts = F.array_prepend(spans["stop"].cast("array<int>"), 0)
    stops = F.array_append(spans["start"].cast("array<int>"), F.length(content))
    segments = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring(content, start + 1, stop - start).cast(
            "string"
        ),
    )
    return F.array_join(segments, "").cast("binary")


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 100, fan_in: int = DEFAULT_FAN_IN
) -> DataFrame:
    """Remove every substring of at least `min_length` UTF-8 bytes that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or starts at a smaller offset
    in the same document. Occurrences may overlap but never cross document boundaries. Adds
    `removed_spans` (the maximal half-open byte ranges), `kept_bytes` and `kept_text`, in which
    partially removed characters become U+FFFD. `fan_in` bounds the shard size and does not affect
    the result.

    Nothing is removed from null, empty or short texts, or from rows with a null id. Duplicate rows
    are not matched against each other. Long texts are sorted block by block, like any other text.
    See the package docstring for how empty tables and column name conflicts are handled.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = array_or_empty(result["spans"])
        kept_bytes = let(
            text_or_empty().cast("binary"),
            lambda content: _remove_spans(content, spans),
        )
        return {"removed_spans": spans, "kept_bytes": kept_bytes}

    repeated_spans = broadcast_if_small(
        find_repeated_spans(docs, min_length, fan_in), 48 + 32 * F.size("spans")
    )
    return join_document_results(docs, repeated_spans, build_output_columns).withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )
