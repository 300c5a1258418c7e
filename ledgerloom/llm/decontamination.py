"""Detect benchmark passages in documents with a prefix-filtered set-containment join.

Each benchmark item is split into sliding windows of words, and each window is represented as a set
of shingles tagged with their offsets. A document span that contains enough of those shingles must
contain at least one of the rarest few, the window's prefix (Chaudhuri, Ganti and Kaushik, 2006).
Only the prefixes are therefore joined with the corpus. Each match gives a candidate position for
the window, which is then verified.

Only built-in Spark functions are used. A bounded-size membership filter drops positions whose
shingle is not in any prefix. Only the remaining positions carry their surrounding words, and they
are shuffled if the benchmark is too large to broadcast.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    select_keyed_texts,
    merge_spans,
)
from ledgerloom.llm.expressions import (
    ascii_lower,
    array_or_empty,
    positions,
    text_or_empty,
    split_words,
)
from ledgerloom.llm.membership import may_be_among
from ledgerloom.llm.workspace import Workspace, workspace
from ledgerloom.operators.skew import broadcast_if_small
from ledgerloom.sources.scratch import materialize

# Every non-alphanumeric ASCII character is a word delimiter.
WORD_DELIMITER_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _with_words(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(
        *keys,
        split_words(ascii_lower(text_or_empty()), WORD_DELIMITER_PATTERN).alias("words")
    )


def _shingle_hash(words: str, start: Column, width: int) -> Column:
    return F.xxhash64(*(F.get(words, start + i) for i in range(width)))


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct windows as a `phrase` word array and its digest, `phrase_id`."""
    words = F.col("words")
    n_windows = F.greatest(F.size(words) - window + 1, F.least(F.size(words), F.lit(1)))
    return (
        _with_words(benchmark, "item_id")
        .select("item_id", "words", F.explode(positions(n_windows)).alias("at"))
        .select("item_id", F.slice(words, F.col("at") + 1, window).alias("phrase"))
        .distinct()
        .withColumn("phrase_id", F.unhex(F.sha2(F.array_join("phrase", " "), 256)))
    )


def _tokenize_phrases(windows: DataFrame, shingle: int) -> DataFrame:
    """Hash each distinct phrase into shingle `tokens`, or word tokens if it is shorter than a shingle."""
    width = F.col("width")

    def token_at(offset: Column) -> Column:
        word_token = F.when(width == 1, _shingle_hash("phrase", offset, 1))
        return word_token.otherwise(_shingle_hash("phrase", offset, shingle))

    return (
        windows.select("phrase_id", "phrase")
        .distinct()
        .withColumn("width", F.when(F.size("phrase") >= shingle, shingle).otherwise(1))
        .withColumn("set_size", F.size("phrase") - width + 1)
        .withColumn("tokens", F.transform(positions(F.col("set_size")), token_at))
    )


def _corpus_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return one `token` row per shingle width and position `at`, with the document's `words`."""
    position = F.col("at")
    word_positions = _with_words(select_keyed_texts(docs), *DOCUMENT_KEY).withColumn(
        "at", F.explode(positions(F.size("words")))
    )
    # A generator hashes each token once. Otherwise a filter would rehash it for every reference.
    tokens = F.array(*(_shingle_hash("words", position, width) for width in widths))
    return word_positions.withColumn("token", F.explode(tokens))


def _shingle_frequencies(
    ws: Workspace, corpus: DataFrame, phrases: DataFrame
) -> DataFrame:
    """Return each phrase's shingle `counts` by offset, omitting shingles absent from the corpus."""
    shingles = phrases.select(
        "phrase_id", F.posexplode("tokens").alias("offset", "token")
    )
    token_counts = ws.table(
        corpus.filter(may_be_among("token", shingles)).groupBy("token").count()
    )
    counts = F.map_from_entries(F.collect_list(F.struct("offset", "count"))).alias(
        "counts"
    )
    return (
        shingles.join(broadcast_if_small(token_counts, 24), "token")
        .groupBy("phrase_id")
        .agg(counts)
    )


def _select_prefix_shingles(
    phrases: DataFrame, frequencies: DataFrame, containment: Fraction
) -> DataFrame:
    """Select each phrase's rarest shingles, one more than a matching span is allowed to miss."""

    def with_frequency(token: Column, offset: Column) -> Column:
        return F.struct(
            F.col("counts")[offset], offset.alias("offset"), token.alias("token")
        )

    min_overlap = F.ceil(
        F.col("set_size") * containment.numerator / containment.denominator
    )
    rarest_first = F.sort_array(F.transform("tokens", with_frequency))
    prefix = F.slice(rarest_first, 1, (F.col("set_size") - min_overlap + 1).cast("int"))
    return (
        phrases.join(frequencies, "phrase_id", "left")
        .withColumns({"needed": min_overlap, "rare": F.explode(prefix)})
        .select(
            "phrase_id",
            "phrase",
            "width",
            "set_size",
            "needed",
            "rare.offset",
            "rare.token",
        )
    )


def _meets_containment(candidate: Column, containment: Fraction) -> Column:
    """Check whether a candidate span has enough of the phrase's shingles at the same offsets."""
    if containment == 1:
        return candidate == F.col("phrase")

    def shingle_matches(offset: Column) -> Column:
        return F.slice(candidate, offset + 1, "width") == F.slice(
            "phrase", offset + 1, "width"
        )

    return F.size(F.filter(positions(F.col("set_size")), shingle_matches)) >= F.col(
        "needed"
    )


def _find_phrase_matches(
    corpus: DataFrame, prefixes: DataFrame, window: int, containment: Fraction
) -> DataFrame:
    """Return the document word ranges that match a phrase."""
    row_bytes = 128 + 16 * window + F.octet_length(F.array_join("phrase", ""))
    context_start = F.greatest(F.col("at") - window, F.lit(0))
    context = F.slice("words", context_start + 1, 2 * window)
    start = F.col("at") - F.col("offset")
    length = F.size("phrase")
    is_long_enough = length <= F.col("n_words")
    is_in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    candidate = F.slice("words", start - F.col("skipped") + 1, length)
    return (
        corpus.filter(may_be_among("token", prefixes))
        .withColumns(
            {"n_words": F.size("words"), "skipped": context_start, "words": context}
        )
        .join(broadcast_if_small(prefixes, row_bytes), "token")
        .filter(
            F.when(
                is_long_enough & is_in_bounds,
                _meets_containment(candidate, containment),
            )
        )
        .select(
            *DOCUMENT_KEY,
            "phrase_id",
            start.alias("start"),
            (start + length).alias("stop")
        )
    )


def find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Return one row per contaminated document, with its matched word `spans` and `item_ids`."""
    if min(window, shingle) < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window and shingle must be positive and containment in (0, 1]"
        )
    threshold = Fraction(containment).limit_denominator(1000)
    with workspace(docs.sparkSession, "decontamination") as ws:
        windows = ws.table(_benchmark_windows(benchmark, window))
        phrases = ws.table(_tokenize_phrases(windows, shingle))
        widths = phrases.agg(F.collect_set("width")).first()[0] or [shingle]
        corpus = _corpus_shingles(docs, widths)
        prefixes = ws.table(
            _select_prefix_shingles(
                phrases, _shingle_frequencies(ws, corpus, phrases), threshold
            )
        )
        matches = ws.table(_find_phrase_matches(corpus, prefixes, window, threshold))

        span = F.struct("start", "stop").alias("span")
        spans = merge_spans(matches, DOCUMENT_KEY).select(*DOCUMENT_KEY, span)
        items = (
            matches.select(*DOCUMENT_KEY, "phrase_id")
            .distinct()
            .join(windows, "phrase_id")
        )
        return materialize(
            spans.unionByName(
                items.select(*DOCUMENT_KEY, "item_id"), allowMissingColumns=True
            )
            .groupBy(*DOCUMENT_KEY)
            .agg(
                F.sort_array(F.collect_list("span")).alias("spans"),
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            )
        )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Flag the words in each document that fall within a match of a benchmark window.

    `benchmark` has `item_id` and `text` columns. A window is `window` consecutive words of an item,
    or the whole item if it is shorter. Matching is case-insensitive for ASCII letters. A window
    matches a span of the same length that has at least the fraction `containment` of its shingles
    at the same offsets, so the default requires a word-for-word match.

    Adds `n_words`, the merged half-open word ranges `hit_spans`, their total length `n_hit`, the
    sorted `item_ids` and `contaminated`. Null or empty texts and items have no words and never
    match. Duplicate items and items that share an id are listed once; an item with a null id flags
    words but is not listed. Each row is evaluated independently on its full text, even if its id is
    null or duplicated. See the package docstring for how empty tables and column name collisions
    are handled.
    """

    def build_columns(hits: Column) -> dict[str, Column]:
        spans = array_or_empty(hits["spans"])
        zero = F.lit(0).cast("bigint")
        return {
            "hit_spans": spans,
            "n_hit": F.aggregate(
                spans, zero, lambda acc, span: acc + span["stop"] - span["start"]
            ),
            "item_ids": array_or_empty(hits["item_ids"]),
            "contaminated": hits.isNotNull(),
        }

    hits = find_benchmark_hits(docs, benchmark, window, shingle, containment)
    row_bytes = 64 + 32 * (F.size("spans") + F.size("item_ids"))
    with_counts = docs.withColumn(
        "n_words",
        F.size(split_words(text_or_empty(), WORD_DELIMITER_PATTERN)).cast("bigint"),
    )
    return join_document_results(
        with_counts, broadcast_if_small(hits, row_bytes), build_columns
    )
