"""A bounded-size Bloom filter that drops nearly all non-matching rows before a join's shuffle.

The filter is blocked: all bits for a value are in the same 64-bit word (Putze et al., 2007).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.lookup import dense_array, choose_slot_count

_BITS_PER_VALUE = 4


def _bit_mask(value: Column) -> Column:
    positions = (
        F.shiftright(value, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_VALUE)
    )
    one = F.lit(1).cast("bigint")
    return reduce(
        Column.bitwiseOR, (F.call_function("shiftleft", one, pos) for pos in positions)
    )


def may_be_among(column: str, materialized_df: DataFrame) -> Column:
    """Return a Bloom filter predicate for the 64-bit hashes in `column` of a materialized table.

    There are no false negatives. The false positive rate is at most 1 in 4,000 for up to four
    million rows, where the filter reaches its maximum size, and 1 in 15 for ten times as many.
    """
    value = F.col(column)
    num_slots = choose_slot_count(materialized_df.count(), least=2**10)
    slot = F.shiftrightunsigned(value, 65 - num_slots.bit_length())
    entries = materialized_df.select(slot.alias("id"), _bit_mask(value).alias("value"))
    bloom_filter = dense_array(entries, num_slots, F.bit_or("value"))
    return bloom_filter[slot].bitwiseAND(_bit_mask(value)) == _bit_mask(value)
