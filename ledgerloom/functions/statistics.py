"""Basic statistics as column expressions."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column) -> Column:
    """Sum an array of doubles, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def sorted_quantile(values: Column | str, probability: float) -> Column:
    """Return the exact, linearly interpolated quantile of ascending decimals, or null if empty."""
    numerator, denominator = Decimal(str(probability)).as_integer_ratio()
    scaled_rank = (F.size(values) - 1).cast("bigint") * numerator
    lower_index = F.call_function("div", scaled_rank, F.lit(denominator)).cast("int")
    lower = F.get(values, lower_index)
    upper = F.get(values, lower_index + 1)
    remainder = (scaled_rank % denominator).cast(f"decimal({len(str(denominator))})")
    fraction = remainder * F.lit(Decimal(1) / denominator)
    return F.when(scaled_rank % denominator == 0, lower).otherwise(
        lower + (upper - lower) * fraction
    )
