"""Blocking keys and candidate filters for the line similarity join.

A line has one entry per word in its prefix. The entry's `key` combines that word with a length
class, and its `rank` is the number of rarer words a line would lack if it first matched there. When
lines consist of common words, a hot key can collect thousands of otherwise unrelated lines. Such a
key is extended: similar lines also share a subsequent word, so each entry is replaced by one entry
per possible next word. The decision to extend depends only on the key, so similar lines always
keep a key in common.
"""

from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.line_profiles import (
    MAX_KEY_WORDS,
    PROFILE_COLUMNS,
    extra_prefix_length,
    last_rank,
    may_exceed_frequency,
)
from ledgerloom.llm.workspace import Workspace
from ledgerloom.operators.skew import broadcast_if_small

ENTRY_COLUMNS = (*PROFILE_COLUMNS, "rank")
# Hot key threshold: a key with more entries than this is never compared within a single task.
CROWDED = 1024
# Approximate cost of shuffling one entry, measured in comparisons.
COMPARISONS_PER_ENTRY = 200


def hamming_lower_bound() -> Column:
    """Return a lower bound on the Hamming distance between the word sets of `own` and `other`.

    Long lines have a second bitmap that splits the words into two halves, doubling the usable bits.
    """
    full_diff, half_diff = (
        F.expr(f"own.{name} ^ other.{name}") for name in ("bits", "half_bits")
    )
    return F.coalesce(
        F.bit_count(half_diff) + F.bit_count(full_diff.bitwiseXOR(half_diff)),
        F.bit_count(full_diff),
    )


def passes_candidate_filters(similarity: Fraction) -> Column:
    """Check whether the entries `own` and `other` pass the bitmap, length and positional filters."""
    numerator, denominator = similarity.as_integer_ratio()
    size = F.col("own.size").cast("bigint")
    other_size = F.col("other.size").cast("bigint")
    min_size = F.least(size, other_size)
    total_size = size + other_size
    remaining = F.least(size - F.col("own.rank"), other_size - F.col("other.rank"))
    bounds = (
        F.shiftright(total_size - hamming_lower_bound(), 1),
        min_size,
        remaining + extra_prefix_length(min_size),
    )
    filters = (
        max_overlap * (numerator + denominator) >= total_size * numerator
        for max_overlap in bounds
    )
    # This check is implied by the filters, but rejects nearly all pairs with a single popcount.
    prefilter = (
        F.bit_count(F.expr("own.bits ^ other.bits"))
        <= size * (denominator / numerator - 1) + 0.5
    )
    return reduce(and_, filters, prefilter)


def is_in_index_prefix(entry: Column, similarity: Fraction) -> Column:
    """Check whether an entry is in the index prefix, the shorter prefix used for a pair's smaller line."""
    return entry["rank"] <= last_rank(entry["size"], 2 * similarity / (1 + similarity))


def _word_entries(profiles: DataFrame, similarity: Fraction) -> DataFrame:
    """Build the single-word entries, with their `code` and the `last_rank` for their length class.

    Two lines are joined in the length class of the longer one. Leading prefix words whose position
    allows a match in the next class are therefore emitted for that class too.
    """
    size = F.col("size")
    position = F.col("at")
    ratio = 1.25 / float(similarity)
    length_class = F.floor(F.log(ratio, size))
    next_size = F.pow(ratio, length_class + 1) - 0.01
    min_overlap = (size + next_size) * float(similarity / (1 + similarity))
    n_next = F.greatest(
        F.floor(size + extra_prefix_length(size) - min_overlap + 1).cast("int"),
        F.lit(0),
    )
    class_columns = {
        "class": length_class,
        "n_own": last_rank(size, similarity) + 1,
        "n_next": n_next,
    }
    n_own = F.col("n_own")
    is_next_class = position >= F.col("n_own")
    return (
        profiles.withColumns(class_columns)
        .withColumn("at", F.explode(F.sequence(F.lit(0), n_own + F.col("n_next") - 1)))
        .withColumn("rank", F.when(is_next_class, position - n_own).otherwise(position))
        .withColumn(
            "last_rank", F.when(is_next_class, F.col("n_next")).otherwise(n_own) - 1
        )
        .withColumn("code", F.coalesce(F.get("prefix", "rank"), F.lit(0)))
        .withColumn(
            "key", F.shiftright("code", 16) + F.col("class") + is_next_class.cast("int")
        )
        .select("key", *ENTRY_COLUMNS, "last_rank", "code")
    )


def _extend_keys(entries: DataFrame, profiles: DataFrame, n_words: int) -> DataFrame:
    """Extend keys of `n_words` words by one more word. The end of a line counts as a word."""
    rank = F.col("rank")
    max_rank = F.greatest(rank, F.least("last_rank", F.col("size") - n_words))
    line_entries = F.collect_list(F.struct("key", "rank", "last_rank")).alias("entries")
    return (
        profiles.join(entries.groupBy("line").agg(line_entries), "line")
        .select(*PROFILE_COLUMNS, "prefix", F.inline("entries"))
        .withColumn("rank", F.explode(F.sequence(rank, max_rank)))
        .withColumn("key", F.xxhash64("key", F.get("prefix", rank + n_words)))
        .select("key", *ENTRY_COLUMNS, "last_rank")
    )


def _classify_hot_keys(
    work: Workspace, hot_entries: DataFrame, similarity: Fraction
) -> DataFrame:
    """For each hot key that can hold a similar pair, set `is_mixed` if it is worth extending.

    A near-duplicate cluster would make the extended keys hot too, and needs few comparisons anyway.
    The cost estimate therefore counts only outliers: lines that resemble neither of two lines
    sampled at random from their key.
    """
    entry, seeds = F.struct(*ENTRY_COLUMNS), (0, 1)
    sampled_entries = F.array(
        *(F.min_by(entry, F.xxhash64("key", "line", F.lit(seed))) for seed in seeds)
    )
    samples = work.table(hot_entries.groupBy("key").agg(sampled_entries.alias("drawn")))
    compared = hot_entries.select("key", "last_rank", entry.alias("own")).join(
        broadcast_if_small(samples, 160), "key"
    )
    is_outlier = F.col("is_stranger")
    in_index_prefix = is_in_index_prefix(F.col("own"), similarity)
    compared = compared.withColumn("is_stranger", F.lit(True))
    for seed in seeds:
        compared = compared.withColumn("other", F.col("drawn")[seed])
        compared = compared.withColumn(
            "is_stranger", is_outlier & ~passes_candidate_filters(similarity)
        )

    n_indexed = F.count_if(in_index_prefix).cast("double")
    indexed_comparisons = F.count_if(is_outlier & in_index_prefix) * F.count("*").cast(
        "double"
    )
    comparisons = (
        indexed_comparisons + F.count_if(is_outlier & ~in_index_prefix) * n_indexed
    )
    n_new_entries = F.sum(F.col("last_rank") - F.col("own.rank") + 1)
    is_mixed = F.when(
        n_indexed > 0, comparisons > COMPARISONS_PER_ENTRY * n_new_entries
    )
    return work.table(compared.groupBy("key").agg(is_mixed.alias("is_mixed")).dropna())


def _with_any_partner(entries: DataFrame, similarity: Fraction) -> DataFrame:
    # The generator blocks pushdown, so both join sides stay identical and reuse one shuffle.
    entries = entries.select(F.inline_outer(F.array(F.struct("*"))))
    is_other_line = (F.col("own.key") == F.col("other.key")) & F.expr(
        "own.line != other.line"
    )
    is_candidate = passes_candidate_filters(similarity) & is_other_line
    # Force a sort-merge join: a broadcast would run all comparisons in the few tasks that scan
    # this small table.
    return entries.alias("own").join(
        entries.hint("merge").alias("other"), is_candidate, "left_semi"
    )


def find_candidate_entries(
    work: Workspace, profiles: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the entries that may match another line with the same `key`.

    Hot keys are detected by counting their entries. Other keys go through a semi-join, which stops
    at the first candidate match. All entries of a hot key that is not extended are kept.
    """
    entries = _word_entries(profiles, similarity)
    cold_parts = []
    cluster_parts = []
    maybe_hot = entries.filter(may_exceed_frequency(F.col("code"), CROWDED)).drop(
        "code"
    )
    for n_words in range(1, MAX_KEY_WORDS + 1):
        hot_keys = work.table(
            maybe_hot.groupBy("key").count().filter(F.col("count") > CROWDED)
        )
        if hot_keys.isEmpty():
            cold_parts.append(entries)
            break
        hot_keys = broadcast_if_small(hot_keys.select("key"), 16)
        cold_parts.append(entries.join(hot_keys, "key", "left_anti"))
        hot_entries = work.table(maybe_hot.join(hot_keys, "key", "left_semi"))
        key_flags = _classify_hot_keys(work, hot_entries, similarity)
        classified = hot_entries.join(broadcast_if_small(key_flags, 24), "key")
        is_mixed = F.col("is_mixed")
        if n_words == MAX_KEY_WORDS or key_flags.filter(is_mixed).isEmpty():
            cluster_parts.append(classified)
            break
        cluster_parts.append(classified.filter(~is_mixed))
        entries = maybe_hot = work.table(
            _extend_keys(classified.filter(is_mixed), profiles, n_words)
        )

    def union_entries(parts: list[DataFrame]) -> DataFrame:
        return reduce(
            DataFrame.union, (part.select("key", *ENTRY_COLUMNS) for part in parts)
        )

    return work.table(
        union_entries(
            [_with_any_partner(union_entries(cold_parts), similarity), *cluster_parts]
        )
    )
