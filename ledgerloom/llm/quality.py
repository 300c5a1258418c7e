"""Quality filters with cutoffs calibrated to bound the false rejection rate on good documents.

Each rule limits a ratio of counts, with candidate cutoffs on a geometric grid around its nominal
limit. Labelled documents are used to select a grid step per stratum and rule (see `cutoffs`). At
the given confidence, the false rejection bound holds in all strata at once, for all rules combined.

Only built-in Spark functions are used. Signals are computed per row, and calibration uses only a
histogram of grid steps for each stratum.
"""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.cutoffs import ALL_RULES, select_cutoff_steps
from ledgerloom.llm.documents import unique_column_name, with_struct_fields
from ledgerloom.llm.expressions import let, positions, text_or_empty, split_words
from ledgerloom.llm.workspace import workspace
from ledgerloom.operators.skew import broadcast_if_small
from ledgerloom.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The nominal limit of each rule. Calibration can either tighten or loosen it.
DEFAULT_LIMITS = MappingProxyType(
    {
        "symbols_per_word": 0.2,
        "capital_share": 0.5,
        "mean_word_length": 12.0,
        "duplicate_line_share": 0.5,
        "repeated_word_share": 0.4,
    }
)
# A cutoff is the nominal limit times 2 ** (step / STEPS_PER_DOUBLING), at least 1/64 of the limit.
STEPS_PER_DOUBLING = 16
STRICTEST_STEP = -6 * STEPS_PER_DOUBLING

_NGRAM_SIZE = 3


def _filter_duplicates_by_key(sorted_structs: Column, key: str) -> Column:
    """Return the elements of a sorted struct array whose `key` field occurs more than once."""

    def is_duplicate(element: Column, index: Column) -> Column:
        return element[key].isin(
            F.get(sorted_structs, index - 1)[key], F.get(sorted_structs, index + 1)[key]
        )

    return F.filter(sorted_structs, is_duplicate)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text."""

    def ngram_at(start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_NGRAM_SIZE))
        )
        return F.struct(ngram.alias("window"), start.alias("at"))

    ngrams = F.sort_array(
        F.transform(positions(F.size(words) - _NGRAM_SIZE + 1), ngram_at)
    )
    starts = let(
        ngrams, lambda sorted_ngrams: _filter_duplicates_by_key(sorted_ngrams, "window")
    )["at"]
    covered_positions = F.flatten(
        F.transform(starts, lambda start: F.sequence(start, start + _NGRAM_SIZE - 1))
    )
    return F.size(F.array_distinct(covered_positions))


def _compute_signals(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def with_quality_signals(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the quality rules, and the `base_failed` flag.

    The counts are `n_words`, `word_chars` (characters in words), `n_symbols` (any of `#*$%&|<>`),
    `n_capitals`, `n_lines` (non-blank lines), `n_dup_lines` (duplicates of an earlier line) and
    `n_repeat_words` (words in repeated trigrams). A text fails the base rules if it has fewer than
    50 words or more than half of its words are repeated.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    signals = let(
        split_words(text),
        lambda words: let(
            lines, lambda bound_lines: _compute_signals(text, words, bound_lines)
        ),
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return with_struct_fields(docs, signals).withColumn("base_failed", base_failed)


def _first_passing_steps(limits: Mapping[str, float]) -> dict[str, Column]:
    """Return the lowest grid step at which a document passes each rule."""
    ratios = {
        "symbols_per_word": ("n_symbols", "n_words"),
        "capital_share": ("n_capitals", "word_chars"),
        "mean_word_length": ("word_chars", "n_words"),
        "duplicate_line_share": ("n_dup_lines", "n_lines"),
        "repeated_word_share": ("n_repeat_words", "n_words"),
    }
    normalized_ratios = {
        rule: F.try_divide(*ratios[rule]) / limit for rule, limit in limits.items()
    }
    return {
        rule: F.greatest(
            F.ceil(F.log2(value) * STEPS_PER_DOUBLING), F.lit(STRICTEST_STEP)
        )
        for rule, value in normalized_ratios.items()
    }


def _stratum_key(stratum: str) -> Column:
    """Return the stratum as a null-safe join key."""
    return F.array(F.col(stratum).cast("string"))


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    limits: Mapping[str, float] = DEFAULT_LIMITS,
) -> DataFrame:
    """Return one row per certified `stratum` and `rule`, with its `cutoff` and test statistics.

    `labels` has `doc_id` and `quality`. A document is good if all its labels are 1, bad if none
    are, and is counted once even if duplicated. The guarantee applies to good documents that pass
    the base rules, and assumes that the labelled documents are an independent sample.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "max_false_rejection must be in (0, 1) and confidence in (0.5, 1)"
        )
    is_good = F.col("is_good")
    is_good_label = F.col("quality") == 1
    steps = _first_passing_steps(limits)
    steps[ALL_RULES] = F.array_max(F.array(*steps.values()))
    max_steps = (F.struct(F.lit(rule), F.max(step)) for rule, step in steps.items())
    with workspace(docs.sparkSession, "quality") as work:
        unanimous_label = F.when(
            F.min(is_good_label) == F.max(is_good_label), F.min(is_good_label)
        ).alias("is_good")
        doc_labels = broadcast_if_small(
            work.table(labels.groupBy("doc_id").agg(unanimous_label).dropna()), 24
        )
        holdout = docs.select("doc_id", "text", _stratum_key(stratum).alias("key"))
        histogram = work.table(
            with_quality_signals(holdout.join(doc_labels, "doc_id"))
            .filter(~F.col("base_failed"))
            .groupBy("key", "doc_id", is_good)
            .agg(F.array(*max_steps).alias("steps"))
            .select("key", is_good, F.inline("steps").alias("rule", "step"))
            .groupBy("key", "rule", "step")
            .agg(F.count_if(is_good).alias("good"), F.count_if(~is_good).alias("bad"))
        )
        n_strata = histogram.filter("good > 0").agg(F.count_distinct("key")).first()[0]
        alpha = (1 - confidence) / max(n_strata, 1)
        nominal_limit = F.coalesce(
            *(F.when(F.col("rule") == rule, limit) for rule, limit in limits.items())
        )
        cutoff = nominal_limit * F.pow(2, F.col("step") / STEPS_PER_DOUBLING)
        selected_steps = select_cutoff_steps(
            histogram, len(limits), max_false_rejection, alpha
        )
        return materialize(
            selected_steps.withColumns({"stratum": F.col("key")[0], "cutoff": cutoff})
        )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    limits: Mapping[str, float] = DEFAULT_LIMITS,
) -> DataFrame:
    """Add the quality signals, the stratum's per-rule `cutoffs`, `failed_rules` and `kept`.

    A document is kept unless it fails a base or calibrated rule; a value equal to a cutoff passes.
    A stratum with too few labels for any guarantee has no cutoffs, and only the base rules apply.
    Null is treated as a distinct stratum. Null and empty texts have no words and fail the base
    rules, long texts are not truncated, and each row is evaluated independently even if its ID is
    null or duplicated. See the package docstring for how empty tables and column name collisions
    are handled.
    """
    calibrated_cutoffs = calibrate_cutoffs(
        docs, labels, stratum, max_false_rejection, confidence, limits
    )
    steps, cutoffs = (
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("rule", value)))).alias(
            f"{value}s"
        )
        for value in ("step", "cutoff")
    )
    row_bytes = 96 * len(limits) + F.octet_length(F.array_join("key", ""))
    strata = broadcast_if_small(
        calibrated_cutoffs.groupBy("key").agg(steps, cutoffs), row_bytes
    )
    calibration_col = unique_column_name(docs, "calibration")
    calibration = F.col(calibration_col)
    strata = strata.select(F.struct("*").alias(calibration_col))
    violations = (
        F.when(step > calibration["steps"][rule], rule)
        for rule, step in _first_passing_steps(limits).items()
    )
    cutoffs_by_rule = F.struct(
        *(calibration["cutoffs"][rule].alias(rule) for rule in limits)
    )
    return (
        with_quality_signals(
            docs.join(strata, _stratum_key(stratum) == calibration["key"], "left")
        )
        .withColumn("cutoffs", F.when(calibration.isNotNull(), cutoffs_by_rule))
        .withColumn("failed_rules", F.array_compact(F.array(*violations)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop(calibration_col)
    )
