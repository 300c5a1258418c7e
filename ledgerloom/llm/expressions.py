"""Text column expressions shared by the native Spark operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_PATTERN = r"\s+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark otherwise re-evaluates an expression inside a lambda for every reference and element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty() -> Column:
    """Return the `text` column, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        lowered
    )


def split_words(text: Column, delimiter: str = WHITESPACE_PATTERN) -> Column:
    """Split the text on the `delimiter` regex and drop empty strings."""
    return F.array_remove(F.split(text, delimiter), "")


def positions(count: Column) -> Column:
    """Return the integers from 0 to `count - 1`, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def array_or_empty(array: Column) -> Column:
    """Return the array, replacing null with an empty array."""
    return F.coalesce(array, F.array())


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array with a Hillis-Steele scan."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            positions(F.length(F.bin(F.size(values)))), values, scan_step
        )

    return let(numbers, scan)
