"""Remove near-duplicate lines with an exact set-similarity join.

The join follows PPJoin (Xiao et al., 2008). Each line is a set of words, ordered rarest first.
Similar lines must share a word in their prefixes and pass the length and positional filters. A
bitmap filter (Sandes et al., 2020) bounds the overlap further. The filters have no false negatives,
and the remaining candidates are verified against the actual words.

A line needs only one earlier match, so a near-duplicate cluster is never expanded into all pairs:

1. Exact duplicates are found by aggregation, and only the first occurrence enters the join.
2. Lines with any candidate match are found using blocking keys of one or more words (`line_keys`).
3. Each of these is verified against its best candidate, chosen from two per key.
4. Only the lines still unmatched are compared with all their earlier candidates, in a tiled join.

Only built-in Spark functions are used.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    select_texts_with_id,
)
from ledgerloom.llm.expressions import let, array_or_empty, split_words
from ledgerloom.llm.line_keys import (
    ENTRY_COLUMNS,
    hamming_lower_bound,
    is_in_index_prefix,
    passes_candidate_filters,
    find_candidate_entries,
)
from ledgerloom.llm.line_profiles import (
    extra_prefix_length,
    build_line_profiles,
    normalize_whitespace,
    word_hashes,
)
from ledgerloom.llm.tiles import TILE_KEYS, assign_tiles
from ledgerloom.llm.workspace import Workspace, workspace
from ledgerloom.operators.skew import broadcast_if_small, fits_broadcast
from ledgerloom.sources.scratch import materialize

# Target size of the blocks in which the entries of one key are sorted and compared.
BLOCK_ENTRIES = 1024

# Identifies a line's position in the corpus and defines the line order.
_LINE_KEY = (*DOCUMENT_KEY, "line_no")
_DIGEST_COLUMNS = ("digest_0", "digest_1")


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return each line's position, digest, word hashes and `line` ID (stable only once materialized)."""
    lines = F.posexplode(F.split(normalize_whitespace(F.col("text")), "\n")).alias(
        "line_no", "text"
    )
    digest = (
        F.xxhash64(F.lit(seed), "text").alias(name)
        for seed, name in enumerate(_DIGEST_COLUMNS)
    )
    return (
        texts.select(*DOCUMENT_KEY, lines)
        .filter(F.col("text") != "")
        .withColumns(
            {"place": F.struct(*_LINE_KEY), "words": word_hashes(F.col("text"))}
        )
        .select("place", *digest, "words")
        .withColumns({"size": F.size("words"), "line": F.monotonically_increasing_id()})
    )


def _find_exact_duplicates(work: Workspace, lines: DataFrame) -> DataFrame:
    """Return the lines that have the same 128-bit digest as an earlier line.

    The first occurrence is searched for only in the first document that contains the line. This
    limits skew: duplicates of a common line only go through a partial aggregate and a join that
    Spark can split.
    """
    place = F.col("place")
    digest = list(_DIGEST_COLUMNS)
    is_later = F.col("is_later")

    def min_per_repeated_digest(df: DataFrame, value: Column) -> DataFrame:
        groups = df.groupBy(digest).agg(
            F.min(value).alias("least"), F.count("*").alias("count")
        )
        return work.table(
            groups.filter(F.col("count") > 1).drop("count"), compressible=False
        )

    first_documents = broadcast_if_small(
        min_per_repeated_digest(lines, place["doc_id"]), 32
    )
    repeated = work.table(
        lines.join(first_documents, digest)
        .withColumn("is_later", place["doc_id"] > F.col("least"))
        .select("line", place, *digest, is_later),
        compressible=False,
    )
    first_doc_lines = repeated.filter(~is_later)
    first_occurrences = broadcast_if_small(
        min_per_repeated_digest(first_doc_lines, place), 64
    )
    first_doc_duplicates = first_doc_lines.join(first_occurrences, digest).filter(
        place > F.col("least")
    )
    later_doc_duplicates = repeated.filter(is_later).select("line", place)
    return work.table(
        later_doc_duplicates.union(first_doc_duplicates.select("line", place))
    )


def _split_duplicates_and_profiles(
    work: Workspace, texts: DataFrame, similarity: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the exact duplicates and the profiles of all other lines that contain words."""
    # The word hashes are the job's largest table, so drop them before the similarity join starts.
    with workspace(texts.sparkSession, "line-words") as temp_work:
        lines = temp_work.hash_lists(_hash_lines(texts)).filter(F.col("size") > 0)
        duplicates = _find_exact_duplicates(work, lines)
        # Filter out exact duplicates as early as possible without shuffling the word hashes.
        if fits_broadcast(duplicates, 16):
            profiles = build_line_profiles(
                lines.join(F.broadcast(duplicates), "line", "left_anti"), similarity
            )
        else:
            profiles = temp_work.hash_lists(build_line_profiles(lines, similarity))
            profiles = profiles.join(duplicates, "line", "left_anti")
        return duplicates, work.hash_lists(profiles)


def _fetch_line_words(
    work: Workspace, positions: DataFrame, texts: DataFrame
) -> DataFrame:
    """Look up the distinct `words` of each `line` in the source texts by its `place`."""
    line_refs = F.collect_list(F.struct("line", "place")).alias("wanted")
    refs_by_doc = work.table(
        positions.groupBy(*(f"place.{name}" for name in DOCUMENT_KEY)).agg(line_refs)
    )
    line = normalize_whitespace(F.col("lines")[F.col("place.line_no")])
    words = F.array_distinct(split_words(line, " "))
    return work.table(
        texts.join(
            broadcast_if_small(refs_by_doc, 48 + 64 * F.size("wanted")),
            list(DOCUMENT_KEY),
        )
        .withColumn("lines", F.split("text", "\n"))
        .select("lines", F.inline("wanted"))
        .select("line", "place", F.array_join(words, " ").alias("words"))
        .distinct()
    )


def _find_skewed_keys(work: Workspace, entries: DataFrame) -> DataFrame:
    """Return the keys whose entries need more than one block, with the count in `blocks`."""
    blocks = F.ceil(F.count("*") / BLOCK_ENTRIES).alias("blocks")
    return work.table(entries.groupBy("key").agg(blocks).filter(F.col("blocks") > 1))


def _best_candidate_pairs(
    entries: DataFrame, skewed_keys: DataFrame, similarity: Fraction
) -> DataFrame:
    """Pair each line with its closest `earlier` candidate, considering two candidates per key.

    One is the key's first line, which may be the original of a cluster. The other is the preceding
    line in a salted block, so most lines of a large cluster are matched even if the key's first
    line is unrelated.
    """
    salt = F.pmod(F.xxhash64("line"), F.coalesce("blocks", F.lit(1)))
    window = Window.partitionBy("key", salt).orderBy("place")
    entry = F.struct("place", *ENTRY_COLUMNS)
    entries = entries.filter(is_in_index_prefix(entry, similarity))
    first_entries = (
        entries.join(skewed_keys, "key")
        .groupBy(skewed_keys.columns)
        .agg(F.min(entry).alias("first"))
    )
    candidates = F.array(
        F.coalesce("first", F.first(entry).over(window)), F.lag(entry).over(window)
    )
    return (
        entries.join(
            (
                F.broadcast(first_entries)
                if fits_broadcast(skewed_keys, 128)
                else first_entries
            ),
            "key",
            "left",
        )
        .select(entry.alias("own"), candidates.alias("others"))
        .select("own", F.explode("others").alias("other"))
        .filter(
            passes_candidate_filters(similarity)
            & (F.col("other.place") < F.col("own.place"))
        )
        .groupBy("own.line")
        .agg(F.min_by("other.line", hamming_lower_bound()).alias("earlier"))
    )


def _all_candidate_pairs(
    unmatched: DataFrame, entries: DataFrame, sizes: DataFrame, similarity: Fraction
) -> DataFrame:
    """Pair each unmatched `line` with every `earlier` candidate that shares enough keys with it.

    `sizes` holds `left_blocks` and `right_blocks` for the keys that need more than one block.
    """
    sides_with_blocks = (
        side.join(sizes, "key", "left").fillna(1, ["left_blocks", "right_blocks"])
        for side in (unmatched, entries)
    )
    left, right = assign_tiles(*sides_with_blocks, ["line"])
    # At least one entry of a pair must be in the index prefix, which rules out lines that only
    # share a template.
    in_index_prefix = is_in_index_prefix(F.struct("size", "rank"), similarity)
    left = left.withColumn(
        "early", F.explode(F.array_distinct(F.array(F.lit(True), ~in_index_prefix)))
    )
    extra_length = extra_prefix_length(F.least("own.size", "other.size")).alias("extra")
    return (
        left.alias("own")
        .join(
            right.withColumn("early", in_index_prefix).alias("other"),
            ["key", "early", *TILE_KEYS],
        )
        .filter(
            passes_candidate_filters(similarity)
            & (F.col("other.place") < F.col("own.place"))
        )
        .groupBy("own.line", F.col("other.line").alias("earlier"), extra_length)
        .count()
        .filter(F.col("count") > F.col("extra"))
    )


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the lines whose exact Jaccard similarity to an `earlier` candidate meets the threshold."""

    def is_similar(word_sets: Column) -> Column:
        overlap = F.size(F.array_intersect(word_sets[0], word_sets[1])).cast("bigint")
        total_size = F.size(word_sets[0]).cast("bigint") + F.size(word_sets[1])
        return (
            overlap * sum(similarity.as_integer_ratio())
            >= total_size * similarity.numerator
        )

    earlier_lines = lines.select(
        F.col("line").alias("earlier"), F.col("words").alias("earlier_words")
    )
    words = F.array(F.split("words", " "), F.split("earlier_words", " "))
    similar_pairs = (
        pairs.join(earlier_lines, "earlier")
        .join(lines, "line")
        .filter(let(words, is_similar))
    )
    return similar_pairs.select("line", "place").distinct()


def _find_near_duplicates(
    work: Workspace, profiles: DataFrame, texts: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the profiled lines that are similar to an earlier line."""
    candidates = find_candidate_entries(work, profiles, similarity)
    line_ids = candidates.select("line").distinct()
    line_ids = F.broadcast(line_ids) if fits_broadcast(candidates, 16) else line_ids
    lines = _fetch_line_words(work, profiles.join(line_ids, "line", "left_semi"), texts)
    entries = candidates.join(
        broadcast_if_small(lines.select("line", "place"), 64), "line"
    )

    def count_blocks(keys: DataFrame) -> int:
        return keys.agg(F.sum("blocks")).first()[0] or 0

    all_skewed_keys = skewed_keys = _find_skewed_keys(work, candidates)
    unmatched = entries
    matched = []
    is_shrinking = True
    while is_shrinking:
        pairs = _best_candidate_pairs(unmatched, skewed_keys, similarity)
        matched.append(work.table(_verify_pairs(pairs, lines, similarity)))
        unmatched = work.table(
            unmatched.join(broadcast_if_small(matched[-1], 16), "line", "anti")
        )
        prev_skewed_keys = skewed_keys
        skewed_keys = _find_skewed_keys(work, unmatched)
        is_shrinking = (
            0 < count_blocks(skewed_keys) <= count_blocks(prev_skewed_keys) / 2
        )

    left = skewed_keys.toDF("key", "left_blocks")
    right = all_skewed_keys.toDF("key", "right_blocks")
    sizes = broadcast_if_small(work.table(right.join(left, "key", "left")), 32)
    pairs = _all_candidate_pairs(unmatched, entries, sizes, similarity)
    return reduce(DataFrame.union, [*matched, _verify_pairs(pairs, lines, similarity)])


def find_duplicate_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return one row per document that has duplicate lines, with their sorted, 0-based `line_nos`."""
    if not 0.01 <= threshold <= 1:
        raise ValueError("threshold must be from 0.01 to 1")
    similarity = Fraction(threshold).limit_denominator(10_000)
    texts = select_texts_with_id(docs)
    with workspace(docs.sparkSession, "line-dedup") as work:
        exact_duplicates, profiles = _split_duplicates_and_profiles(
            work, texts, similarity
        )
        duplicates = exact_duplicates.union(
            _find_near_duplicates(work, profiles, texts, similarity)
        ).select("place.*")
        line_nos = F.sort_array(F.collect_set("line_no")).alias("line_nos")
        return materialize(duplicates.groupBy(*DOCUMENT_KEY).agg(line_nos))


def remove_duplicate_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove from `text` each line whose word set is similar to that of any earlier line.

    Lines are split on line feeds and words on ASCII whitespace. Two lines are similar if their
    Jaccard similarity is at least `threshold`. A line is earlier if it is in a document with a
    smaller ID or comes first in the same document, even if it is removed itself. Adds a
    `removed_lines` column of 0-based line numbers.

    Lines without words are kept, so null and empty texts are unchanged, as are rows without an ID.
    A text that loses every line becomes empty. Identical input rows do not count as duplicates of
    each other. Long lines are never truncated. See the package docstring for how empty tables and
    column name conflicts are handled.
    """

    def build_outputs(result: Column) -> dict[str, Column]:
        def drop_duplicate_lines(lines: Column) -> Column:
            kept_line_nos = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), result["line_nos"]
            )
            return F.array_join(
                F.transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
            )

        deduplicated = F.when(
            result.isNotNull(), let(F.split("text", "\n"), drop_duplicate_lines)
        )
        return {
            "text": F.coalesce(deduplicated, F.col("text")),
            "removed_lines": array_or_empty(result["line_nos"]),
        }

    duplicates = find_duplicate_lines(docs, threshold)
    return join_document_results(
        docs, broadcast_if_small(duplicates, 64 + 4 * F.size("line_nos")), build_outputs
    )
