"""Money types, exact sums and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# Fits any number below 1e16, with spare precision to multiply by a few digits without rounding.
EXACT_NUMBER_TYPE = "decimal(34,18)"

# Digits beyond this many decimal places in a computed double are treated as floating-point noise.
RELIABLE_DECIMALS = 9


def total_or_zero(total: Column | str) -> Column:
    """Cast a monetary total to `TOTAL_TYPE`, replacing null with 0."""
    return F.coalesce(total, F.lit(0)).cast(TOTAL_TYPE)


def sum_amount_where(condition: Column) -> Column:
    """Sum `amount` over the rows matching `condition`, returning 0 if none match."""
    return total_or_zero(F.sum(F.when(condition, F.col("amount"))))


def cents(amount: Column) -> Column:
    """Convert an amount to a whole number of cents, stored as a double.

    Sums, halves and quarters of these values are exact up to about 20 trillion currency units, so
    ties are preserved at a fraction of the cost of high-precision decimals.
    """
    return (amount * 100).cast("double")


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round a double half to even, removing floating-point noise first so ties are detected."""
    return F.bround(F.bround(value, RELIABLE_DECIMALS), decimals)


def rounded_sort_key(value: Column, decimals: int = RELIABLE_DECIMALS) -> Column:
    """Build a sort key that treats doubles as equal if they match to `decimals` places."""
    return F.rint(value * 10.0**decimals)


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format an already rounded number with exactly `decimals` places and no exponent."""
    return value.try_cast(f"decimal(38,{decimals})").cast("string")
