"""Build compact per-line profiles for the similarity join.

A profile holds the `size` of the line's word set, the codes of its rarest words as `prefix`, and
two XOR bitmaps in which each word flips one bit: `bits` covers all words and `half_bits` a fixed
half of them. A word's code is its hash with the top byte replaced by a frequency level, about
2 * log2 of the number of lines that contain it.

These passes process every word, and Spark interprets lambdas one operation at a time. The text is
therefore tokenized and hashed only once, and each lambda uses as few operations as possible.
"""

import math
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.lookup import dense_array, choose_slot_count
from ledgerloom.session import session_option

PROFILE_COLUMNS = ("line", "size", "bits", "half_bits")
# Maximum number of words in a join key.
MAX_KEY_WORDS = 4

_HASH_BITS = 56
# Word frequencies are counted in hash buckets, whose number scales with the corpus word count.
_WORDS_PER_BUCKET, _LEAST_BUCKETS = 512, 2**14
# Long lines saturate the bitmaps. For every 2 ** 7 words, a line's prefix grows by one word and a
# match must share one more prefix word (Wang, Li and Feng, 2012).
_EXTRA_WORD_SHIFT = 7
# Only lines with more words than this get `half_bits`.
_LONG_LINE_WORDS = 64
# The first-level (fast) hash map of an aggregation holds only 2 ** 16 keys unless this is raised.
_FAST_MAP_BITS_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"


def normalize_whitespace(text: Column) -> Column:
    """Replace ASCII whitespace except line feeds with spaces; Spark splits fastest on one character."""
    has_other_whitespace = reduce(or_, map(text.contains, "\t\v\f\r"))
    return F.when(
        has_other_whitespace, F.regexp_replace(text, r"[\t\x0B\f\r]", " ")
    ).otherwise(text)


def word_hashes(line: Column) -> Column:
    """Return the distinct 64-bit word hashes of a line processed by `normalize_whitespace`."""
    hashes = F.transform(F.split(line, " "), lambda word: F.xxhash64(word))
    return F.array_except(hashes, F.array(F.xxhash64(F.lit(""))))


def extra_prefix_length(size: Column) -> Column:
    """Return the number of words added to the minimal prefix for a set of this size."""
    return F.shiftright(size, _EXTRA_WORD_SHIFT)


def last_rank(size: Column, overlap_ratio: Fraction) -> Column:
    """Return the last prefix position for a set that must share `overlap_ratio` of its words."""
    slack = size.cast("bigint") * (overlap_ratio.denominator - overlap_ratio.numerator)
    return (
        F.call_function("div", slack, F.lit(overlap_ratio.denominator))
        + extra_prefix_length(size)
    ).cast("int")


def may_exceed_frequency(code: Column, n_lines: int) -> Column:
    """Check whether the word with this code may occur in more than `n_lines` lines."""
    return code >= math.floor(2 * math.log2(n_lines + 1)) << _HASH_BITS


def _code_masks(lines: DataFrame, bucket_bits: int) -> Column:
    """Build per-bucket XOR masks that replace the top byte of a word hash with its frequency level."""
    spark = lines.sparkSession
    bucket = F.shiftrightunsigned("word", 64 - bucket_bits)
    # Each task shuffles one count per bucket regardless of input size, so use few, large partitions.
    counts = (
        lines.coalesce(2 * spark.sparkContext.defaultParallelism)
        .select(F.explode("words").alias("word"))
        .groupBy(bucket.alias("id"))
        .agg(F.count("*").alias("value"))
    )
    level = F.floor(2 * F.log2(F.sum("value") + 1))
    top_byte = F.shiftright("id", bucket_bits - 8)
    mask = F.shiftleft(level.bitwiseXOR(top_byte), _HASH_BITS)
    with session_option(spark, _FAST_MAP_BITS_CONF, "18"):
        return dense_array(counts, 2**bucket_bits, mask)


def _bitmap(halved: bool) -> Column:
    """Build the XOR bitmap of a line. The top seven bits of each word hash select its bit and half."""
    bits = [*(1 << position for position in range(63)), -(2**63)]
    bit_masks = F.lit(bits + [0] * 64 if halved else bits * 2).cast("array<bigint>")

    def flip_bit(bitmap: Column, word: Column) -> Column:
        return bitmap.bitwiseXOR(bit_masks[F.shiftrightunsigned(word, 57)])

    return F.aggregate("words", F.lit(0).cast("bigint"), flip_bit)


def build_line_profiles(lines: DataFrame, similarity: Fraction) -> DataFrame:
    """Build profiles from rows of `line` (ID), `place`, `words` (hashes) and `size` (word count)."""
    n_words = lines.agg(F.sum("size")).first()[0] or 0
    size = F.col("size")
    bucket_bits = (
        choose_slot_count(n_words / _WORDS_PER_BUCKET, _LEAST_BUCKETS).bit_length() - 1
    )

    def encode_word(word: Column) -> Column:
        mask = F.col("masks")[F.shiftrightunsigned(word, 64 - bucket_bits)]
        # Spark sorts an array several times faster when its elements are non-nullable.
        return F.coalesce(word.bitwiseXOR(mask), F.lit(0))

    rarest_first = F.sort_array(F.transform("words", encode_word))
    return lines.withColumn("masks", _code_masks(lines, bucket_bits)).select(
        "line",
        "place",
        size,
        _bitmap(halved=False).alias("bits"),
        F.when(size > _LONG_LINE_WORDS, _bitmap(halved=True)).alias("half_bits"),
        F.slice(rarest_first, 1, last_rank(size, similarity) + MAX_KEY_WORDS).alias(
            "prefix"
        ),
    )
