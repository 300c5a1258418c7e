"""Replace PII with keyed, format-preserving pseudonyms.

A value that matches a pattern and passes its format's validation is permuted among the valid values
of the same shape: a card number stays Luhn-valid and a date stays valid. Equal values get equal
pseudonyms in every document and distinct values never collide, with no lookup table. The
transformation is a single projection of built-in expressions and requires no shuffle.

This is pseudonymization, not anonymization: the secret reverses it, and names are not detected.
Keys derived from the secret appear in query plans, so protect event logs like the secret itself.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import with_struct_fields
from ledgerloom.llm.expressions import let, array_or_empty
from ledgerloom.llm.feistel import FeistelCipher
from ledgerloom.llm.pii_formats import PII_FORMATS, PiiFormat
from ledgerloom.llm.pii_spans import personal_spans

_REPLACEMENTS_TYPE = "array<struct<kind:string,value:string,start:int>>"


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string"))


def _detect_pii() -> Column:
    format_names = F.lit([pii_format.name for pii_format in PII_FORMATS])
    spans = let(_valid_utf8_text(), personal_spans)
    named_spans = F.transform(
        spans, lambda span: F.struct(format_names[span.format], span.value, span.start)
    )
    return named_spans.cast(_REPLACEMENTS_TYPE)


def _apply_replacements(text_bytes: Column, replacements: Column) -> Column:
    """Overwrite the text with each replacement at its byte offset. Slicing bytes needs no scan."""

    def end_offset(span: Column) -> Column:
        return F.coalesce(span.start + F.octet_length(span.value), F.lit(0))

    def with_preceding_text(span: Column, index: Column) -> Column:
        prev_end = end_offset(F.get(replacements, index - 1))
        return F.concat(
            F.substr(text_bytes, prev_end + 1, span.start - prev_end).cast("string"),
            span.value,
        )

    trailing_text = F.substr(
        text_bytes, end_offset(F.element_at(replacements, -1)) + 1
    ).cast("string")
    return F.concat_ws(
        "", F.transform(replacements, with_preceding_text), trailing_text
    )


def _permute_pii(
    docs: DataFrame, spans: Column, secret: str, inverse: bool
) -> DataFrame:
    if not secret:
        raise ValueError("the secret must not be empty")

    def permute_span(span: Column) -> Column:
        def add_format_case(cases: Column, pii_format: PiiFormat) -> Column:
            permuted = pii_format.rewrite(
                span.value, FeistelCipher(secret, pii_format.name, inverse)
            )
            return cases.when(span.kind == pii_format.name, permuted)

        return span.withField(
            "value", reduce(add_format_case, PII_FORMATS, F.when(F.lit(False), None))
        )

    def build_result(replacements: Column) -> Column:
        rewritten = let(
            _valid_utf8_text().cast("binary"),
            lambda text_bytes: _apply_replacements(text_bytes, replacements),
        )
        text = F.when(F.size(replacements) > 0, rewritten).otherwise(
            F.col("text").cast("string")
        )
        return F.struct(text.alias("text"), replacements.alias("replacements"))

    return with_struct_fields(docs, let(F.transform(spans, permute_span), build_result))


def pseudonymize(docs: DataFrame, secret: str) -> DataFrame:
    """Replace each valid `PII_FORMATS` value in `text` with its pseudonym, keyed by `secret`.

    Adds `replacements`, an ordered array of the `kind`, new `value` and UTF-8 byte offset `start`.
    Lengths and separators are preserved, as are values that fail validation, such as a card number
    with a wrong check digit. If overlapping values have the same score, the first is replaced. Null
    and empty texts are unchanged, and long texts are not truncated. Rows are processed
    independently, so IDs and duplicate rows have no effect. An existing `replacements` column is
    overwritten, and an empty input yields an empty output.
    """
    return _permute_pii(docs, _detect_pii(), secret, inverse=False)


def reidentify(docs: DataFrame, secret: str) -> DataFrame:
    """Reverse `pseudonymize` using the same secret.

    The result is always exact if the `replacements` column is present and the text is unmodified.
    Without that column, the values are detected again. This is also exact, unless a pseudonym and
    its adjacent digits happen to form another valid value that scores at least as high.
    """
    has_replacements = dict(docs.dtypes).get("replacements") == _REPLACEMENTS_TYPE
    spans = array_or_empty(F.col("replacements")) if has_replacements else _detect_pii()
    return _permute_pii(docs, spans, secret, inverse=True)
