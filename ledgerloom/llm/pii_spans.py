"""PII span detection, implemented as an array expression.

Numbers are often adjacent to other numbers, so the first regex match may not be the actual value.
Candidates are therefore generated at every start offset and allowed length, then validated.
Weighted interval scheduling selects the non-overlapping set that covers the most characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.llm.expressions import let, array_or_empty, prefix_sums
from ledgerloom.llm.pii_formats import PII_FORMATS, PiiFormat

# A value must not be adjacent to an ASCII letter or digit, except the T between a date and time.
_START = "(?<![0-9A-Za-z])"
_END = r"(?:(?![0-9A-Za-z])|(?=T\d\d:))"
# A text must match this pattern for any format to match.
_PREFILTER_PATTERN = "[0-9@=:]|AKIA"
_SPAN_TYPE = "struct<start: int, format: int, value: string>"


def _matching_prefixes(match: Column, pii_format: PiiFormat) -> Column:
    """Return the match and, if the format sets `may_overrun`, its prefixes that also match."""
    if not pii_format.may_overrun:
        return F.array(match)

    def prefix_if_matching(length: Column) -> Column:
        prefix = F.left(match, length)
        at_boundary = F.substr(match, length + 1).rlike("^(?:[ -]|$)")
        return F.when(at_boundary & prefix.rlike(f"^(?:{pii_format.pattern})$"), prefix)

    return F.array_compact(
        F.transform(F.sequence(F.lit(1), F.length(match)), prefix_if_matching)
    )


def _find_candidates(text: Column, format_index: int, pii_format: PiiFormat) -> Column:
    """Return a format's valid candidates, each as a `span` and its score (`worth`)."""
    lookahead = f"{_START}(?=({pii_format.pattern}){_END})"
    # Prepend a newline so that a match at offset 0 has a preceding segment, like all other matches.
    segments = F.split(F.concat(F.lit("\n"), text), lookahead)
    starts = prefix_sums(F.transform(segments, lambda segment: F.octet_length(segment)))

    def expand_match(match: Column, start: Column) -> Column:
        def build_candidate(value: Column) -> Column:
            span = F.struct(start - 1, F.lit(format_index), value).cast(_SPAN_TYPE)
            score = F.length(value) - 1 - pii_format.doubt(value)
            return F.struct(span.alias("span"), score.alias("worth"))

        valid_values = F.filter(
            _matching_prefixes(match, pii_format),
            lambda value: pii_format.is_valid(value),
        )
        return array_or_empty(
            F.when(match.isNotNull(), F.transform(valid_values, build_candidate))
        )

    def collect_candidates(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0, F.flatten(F.zip_with(matches, starts, expand_match))
        )

    matches = F.regexp_extract_all(text, F.lit(lookahead), 1)
    return array_or_empty(
        F.when(text.rlike(pii_format.telltale), let(matches, collect_candidates))
    )


def _select_non_overlapping_spans(candidates: Column) -> Column:
    """Return the highest-scoring set of non-overlapping spans from candidates sorted by start."""

    def build_solution(score: Column, end: Column, spans: Column) -> Column:
        return F.struct(score.alias("worth"), end.alias("stop"), spans.alias("spans"))

    empty_solution = build_solution(
        F.lit(0), F.lit(0), F.array().cast(f"array<{_SPAN_TYPE}>")
    )

    def select_best(solutions: Column) -> Column:
        return F.aggregate(
            solutions,
            empty_solution,
            lambda acc, x: F.when(x.worth > acc.worth, x).otherwise(acc),
        )

    def add_candidate(solutions: Column, candidate: Column) -> Column:
        """Extend the best partial solution that ends at or before the candidate's start.

        Such solutions are compatible with all later candidates too, so only the best is retained.
        """
        span = candidate.span

        def extend_solution(best: Column) -> Column:
            end = span.start + F.octet_length(span.value)
            extended = build_solution(
                best.worth + candidate.worth, end, F.array_append(best.spans, span)
            )
            overlapping = F.filter(
                solutions, lambda solution: solution.stop > span.start
            )
            return F.concat(F.array(best), overlapping, F.array(extended))

        compatible = F.filter(solutions, lambda solution: solution.stop <= span.start)
        return let(select_best(compatible), extend_solution)

    return F.aggregate(
        candidates, F.array(empty_solution), add_candidate, select_best
    ).spans


def personal_spans(text: Column) -> Column:
    """Return the PII spans in order, each with byte offset `start`, `format` index and `value`."""
    candidates = F.concat(
        *(
            _find_candidates(text, *indexed_format)
            for indexed_format in enumerate(PII_FORMATS)
        )
    )
    return array_or_empty(
        F.when(
            text.rlike(_PREFILTER_PATTERN),
            _select_non_overlapping_spans(F.sort_array(candidates)),
        )
    )
