"""Column expressions for manually entered text and arrays of cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's `trim` only strips the ASCII space.
_WHITE_SPACE_CODES = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
]
_WHITE_SPACE_CODES += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def or_empty(cell: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(cell, F.lit(""))


def _is_known_non_whitespace(char: Column) -> Column:
    return (char > max(WHITE_SPACE)) | char.between("!", "~")


def trimmed(cell: str) -> Column:
    """Strip leading and trailing Unicode whitespace, replacing null with an empty string."""
    # Fast path: checking both end characters costs under half of a trim and covers most cells.
    first_char = F.substring(cell, 1, 1)
    last_char = F.substring(cell, -1, 1)
    is_trimmed = _is_known_non_whitespace(first_char) & _is_known_non_whitespace(
        last_char
    )
    return F.coalesce(
        F.when(is_trimmed, F.col(cell)), F.btrim(cell, F.lit(WHITE_SPACE)), F.lit("")
    )


def count_occurrences(cells: Column | str, value: Column) -> Column:
    """Count the elements of `cells` that equal `value`."""
    return F.size(cells) - F.size(F.array_remove(cells, value))
