"""Parse amounts, numbers and dates from manually entered cells. Invalid input yields null.

Each cell is validated against a regex before casting. Spark's casts alone are too permissive
(`30d`, `inf`, `2025-03`, full-width digits) and reject other input by throwing, which is slow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import EXACT_NUMBER_TYPE, MONEY_TYPE
from ledgerloom.functions.text import WHITE_SPACE

# Currency symbol and thousands separator characters, removed from any position in the string.
CURRENCY_CHARS = "NT$,"

_DIGITS = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_NUMBER = _DIGITS + r"(?:[eE][+-]?[0-9]+)?"
_SHORT_EXPONENT_NUMBER = _DIGITS + r"(?:[eE][+-]?0*[0-9]{1,4})?"

_YEAR_1678_TO_2261 = (
    r"(?:2[01][0-9]{2}|1[7-9][0-9]{2}|16[89][0-9]|167[89]|22[0-5][0-9]|226[01])"
)
_DATE = _YEAR_1678_TO_2261 + r"[-/][0-9]{1,2}[-/][0-9]{1,2}"
_TIMESTAMP = _DATE + r"(?:[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)?"

# Fast path: most cells match these simple formats and can skip cleaning and the full patterns.
_PLAIN_AMOUNT = r"^[0-9]{1,14}+\.?+[0-9]{0,2}+\z"
_PLAIN_DATE = r"^20[0-9]{2}[-/][0-9]{1,2}+[-/][0-9]{1,2}+\z"


def _matching(cell: Column | str, pattern: str) -> Column:
    """Return the trimmed cell if it fully matches `pattern`, otherwise null."""
    return F.get(F.regexp_extract_all(cell, F.lit(rf"(?U)^\s*({pattern})\s*\z"), 1), 0)


def _try_parse_decimal(text: Column | str, decimal_type: str) -> Column:
    """Parse a numeric string as `decimal_type`, returning null if it is invalid or overflows."""
    parsed = _matching(text, _SHORT_EXPONENT_NUMBER).try_cast(decimal_type)
    # The decimal cast would take minutes on `1e-99999999` and rejects `0e99`; treat both as zero.
    is_zero = _matching(text, _NUMBER).try_cast("double") == 0
    return F.coalesce(parsed, F.when(is_zero, F.lit(0).cast(decimal_type)))


def parse_amount(cell: Column | str) -> Column:
    """Parse a currency string such as `NT$1,200.50` or `-$50`, rounding half away from zero."""
    text = F.col(cell) if isinstance(cell, str) else cell
    cleaned_amount = _try_parse_decimal(
        F.translate(text, CURRENCY_CHARS + WHITE_SPACE, ""), MONEY_TYPE
    )
    return F.when(text.rlike(_PLAIN_AMOUNT), text.try_cast(MONEY_TYPE)).otherwise(
        cleaned_amount
    )


def parse_exact_number(cell: Column | str) -> Column:
    """Parse a stored sheet cell as an exact decimal below 1e16, ignoring surrounding whitespace."""
    return _try_parse_decimal(cell, EXACT_NUMBER_TYPE)


def parse_number(cell: Column | str) -> Column:
    """Parse a cell as a double, accepting the same input as `parse_exact_number`."""
    return F.when(
        parse_exact_number(cell).isNotNull(),
        _matching(cell, _NUMBER).try_cast("double"),
    )


def parse_timestamp(cell: Column | str) -> Column:
    """Parse a year-first date such as `2025/3/7` or `2025-03-07 9:05` as `timestamp_ntz`."""

    def normalize_separators(text: Column | str) -> Column:
        return F.replace(text, F.lit("/"), F.lit("-"))

    parsed_date = normalize_separators(cell).try_cast("date").cast("timestamp_ntz")
    parsed_timestamp = normalize_separators(_matching(cell, _TIMESTAMP)).try_cast(
        "timestamp_ntz"
    )
    return F.when(F.rlike(cell, F.lit(_PLAIN_DATE)), parsed_date).otherwise(
        parsed_timestamp
    )
