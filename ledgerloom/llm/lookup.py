"""Arrays of a known size that built-in expressions can index, where a join would shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.scratch import materialize

# Every task gets a copy of the array, so it may take 32 MB at most.
MAX_SLOTS = 2**22
_CHUNK_BITS = 12


def choose_slot_count(wanted: float, least: int) -> int:
    """The first power of two that reaches both numbers, or else `MAX_SLOTS`."""
    return min(1 << (max(int(wanted), least) - 1).bit_length(), MAX_SLOTS)


def dense_array(rows: DataFrame, slots: int, merged: Column) -> Column:
    """An array that holds at each `id` the aggregate `merged` of the rows' `value`, and of a zero.

    The result is a subquery, which a lambda may not name. Put it into a column that is used just
    once: that is inlined, and never copied into the rows.
    """

    def in_order() -> Column:
        return F.sort_array(F.collect_list(F.struct("id", "value")))["value"]

    zeros = rows.sparkSession.range(slots).withColumn("value", F.lit(0))
    values = rows.unionByName(zeros).groupBy("id").agg(merged.alias("value"))
    chunks = (
        values.groupBy(F.shiftright("id", _CHUNK_BITS))
        .agg(in_order())
        .toDF("id", "value")
    )
    return materialize(chunks.agg(F.flatten(in_order()))).scalar()
