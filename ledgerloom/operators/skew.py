"""Skew-resistant joins, ranking and partitioning that split a large ledger across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import is_local_mode
from ledgerloom.sources.scratch import materialize

ROWS_PER_BLOCK = 2**16
ROWS_PER_TASK = 2**19
MAX_REPLICATION_FACTOR = 2**16
BANDS_PER_DOUBLING = 4
BROADCAST_LIMIT_CONF = "spark.ledgerloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_SHARE_ROW_BYTES = 24


def position_block(position_col: str = "row_no", size: int = ROWS_PER_BLOCK) -> Column:
    """Bucket rows by position. Positions are unique per ledger, so `size` caps a block's rows."""
    return F.expr(f"{position_col} div {size}")


def amount_block() -> Column:
    """Bucket rows by `amount`. With two decimals, a block has at most 100,000 distinct amounts."""
    return F.floor(F.col("amount") / 1000)


def magnitude_band(value: Column) -> Column:
    """Bucket a number into a band on a signed log scale; the mapping is non-decreasing.

    All monetary values fit into about 500 bands, each about a fifth as wide as its magnitude.
    Nulls map to a band above all others.
    """
    hundredths = value.cast("double") * 100
    band = F.signum(hundredths) * F.floor(
        F.log2(1 + F.abs(hundredths)) * BANDS_PER_DOUBLING
    )
    return F.coalesce(band.cast("int"), F.lit(2**31 - 1))


def exclusive_running_total(
    weight: Column | str, keys: Sequence[str], order: Column | str
) -> Column:
    """Sum `weight` over the preceding rows of the window partition, excluding the current row."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(weight).over(window), F.lit(0))


def fits_broadcast(stored: DataFrame, row_bytes: Column | int) -> bool:
    """Check whether a materialized table fits within `spark.ledgerloom.broadcastBytes`."""
    limit = int(
        stored.sparkSession.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_BYTES))
    )
    return (stored.agg(F.sum(F.lit(row_bytes))).first()[0] or 0) <= limit


def broadcast_if_small(stored: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits; otherwise its joins shuffle."""
    return F.broadcast(stored) if fits_broadcast(stored, row_bytes) else stored


def _hashed_block(block: Column | None) -> Column:
    """Hash the block into a fixed range to cap how often a ledger's facts are replicated."""
    return F.hash(position_block() if block is None else block).bitwiseAND(
        MAX_REPLICATION_FACTOR - 1
    )


def with_block(
    df: DataFrame, *columns: Column | str, block: Column | None = None
) -> DataFrame:
    """Select `ledger_id`, `block` and the given columns, dropping rows with a null `ledger_id`."""
    non_null_df = df.filter(F.col("ledger_id").isNotNull())
    return non_null_df.select(
        "ledger_id", _hashed_block(block).alias("block"), *columns
    )


def repartition_by_block(
    df: DataFrame, *columns: str, block: Column | None = None
) -> DataFrame:
    """Repartition by `ledger_id` and `block` in one shuffle that all plan branches can reuse.

    Spark reuses an exchange only between branches that need exactly the same rows and columns.
    Packing the columns into an array of structs prevents column pruning and predicate pushdown.
    """
    packed = F.array(F.struct(*columns)).alias("packed")
    return (
        with_block(df, packed, block=block)
        .repartition("ledger_id", "block")
        .select("ledger_id", "block", F.inline_outer("packed"))
    )


def join_block_facts(
    blocked_df: DataFrame,
    facts: DataFrame,
    how: str = "inner",
    blocks_of: DataFrame | None = None,
) -> DataFrame:
    """Like `join_ledger_facts`, for rows that have a `block`, e.g. from `repartition_by_block`."""
    blocks = (
        (blocked_df if blocks_of is None else blocks_of)
        .select("ledger_id", "block")
        .distinct()
    )
    return blocked_df.join(
        blocks.join(facts, "ledger_id"), ["ledger_id", "block"], how
    ).drop("block")


def join_ledger_facts(
    df: DataFrame,
    facts: DataFrame,
    how: str = "inner",
    block: Column | None = None,
    blocks_of: DataFrame | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Join `facts`, which has one row per ledger, to `df` while avoiding skew.

    `facts` grows with the number of ledgers, so it cannot be broadcast, and a plain join would
    send a skewed ledger to one task. Instead, `facts` is replicated once per non-empty block and
    joined on ledger and block: a typical ledger needs one copy, and a skewed one spans many tasks.

    `block` defaults to the block of `row_no`. `blocks_of` is an optional superset of `df` whose
    blocks are cheaper to list. `row_count` sets the join's partition count as in `spread`.
    """
    block = _hashed_block(block)
    block_source_df = (df if blocks_of is None else blocks_of).withColumn(
        "block", block
    )
    blocked_df = df.withColumn("block", block)
    if row_count:
        blocked_df = spread(blocked_df, "ledger_id", "block", row_count=row_count)
    return join_block_facts(blocked_df, facts, how, block_source_df)


def join_ledger_facts_salted(
    df: DataFrame, facts: DataFrame, rows_per_salt: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Left-join `facts` using salted keys, for a batch with no row positions to bucket by.

    A ledger's salt count scales with its row count in the batch, so a typical ledger gets one
    salt. For a small batch, the facts of ledgers that are not in the batch are never shuffled.
    """
    num_salts = F.ceil(F.count("*") / rows_per_salt).alias("salts")
    salt_counts = materialize(df.groupBy("ledger_id").agg(num_salts))
    skewed_ledgers = salt_counts.filter(F.col("salts") > 1)
    if fits_broadcast(salt_counts, _SHARE_ROW_BYTES):
        salt_counts = F.broadcast(salt_counts)
        skewed_ledgers = F.broadcast(skewed_ledgers)
    else:
        skewed_ledgers = broadcast_if_small(skewed_ledgers, _SHARE_ROW_BYTES)
    salt = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    replicated_facts = (
        facts.join(salt_counts, "ledger_id").withColumn("salt", salt).drop("salts")
    )
    return (
        df.join(skewed_ledgers, "ledger_id", "left")
        .withColumn(
            "salt", F.pmod(F.xxhash64(*df.columns), F.coalesce("salts", F.lit(1)))
        )
        .join(replicated_facts, ["ledger_id", "salt"], "left")
        .drop("salt", "salts")
    )


def rank_in_ledger(
    df: DataFrame, value: Column, tiebreak_col: str, name: str
) -> DataFrame:
    """Number each ledger's rows from 1 by ascending value, nulls last.

    Rows are sorted only within their magnitude band, then offset by the row count of lower bands.
    The same pass adds `ledger_total`, the sum of `value` over the ledger.
    """
    keys = ["ledger_id", "band"]
    banded_df = df.withColumn("band", magnitude_band(value))
    offsets = (
        banded_df.groupBy(*keys)
        .agg(F.count("*").alias("size"), F.sum(value).alias("total"))
        .select(
            *keys,
            exclusive_running_total("size", ["ledger_id"], "band").alias("offset"),
            F.sum("total").over(Window.partitionBy("ledger_id")).alias("ledger_total"),
        )
    )
    band_window = Window.partitionBy(*keys).orderBy(value, tiebreak_col)
    rank = F.col("offset") + F.row_number().over(band_window)
    return banded_df.join(offsets, keys).select(
        *df.columns, rank.cast("int").alias(name), "ledger_total"
    )


def sort_into_range_partitions(df: DataFrame, *order: str) -> DataFrame:
    """Sort globally by ledger and the `order` columns, and materialize with row positions.

    Range partitions are about equal in size, so a skewed ledger spans many. `slice` is the
    partition ID, and `place` increases by one per row within a partition.
    """
    position_cols = {
        "slice": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy("ledger_id", *order).withColumns(position_cols))


def spread(df: DataFrame, *keys: str, row_count: int = 0) -> DataFrame:
    """Repartition by `keys` with an explicit partition count, ahead of CPU-intensive work.

    AQE would otherwise coalesce these small partitions and leave most cores idle. The count is
    `spark.sql.shuffle.partitions`, capped in local mode, where exceeding the core count gains
    nothing. With `row_count`, there is at least one partition per `ROWS_PER_TASK` rows, so more
    input produces more tasks rather than larger ones.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if is_local_mode(spark):
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    return df.repartition(max(num_partitions, -(-row_count // ROWS_PER_TASK)), *keys)


def repartition_by_size(
    df: DataFrame, *keys: str, sizes: DataFrame | None = None
) -> DataFrame:
    """Repartition by `ledger_id` and `part` to bound task size; equal keys get the same part.

    Grouping by ledger, part and keys then needs no further shuffle. Otherwise, partial aggregation
    on nearly unique keys would build a hash table as large as an input split, for no benefit. A
    typical ledger has one part, and a skewed one has a part per `ROWS_PER_BLOCK` rows.

    `sizes` can supply each ledger's row `count`, or an upper bound, if that is cheaper to compute.
    """
    count = F.col("count")
    sizes = materialize(df.groupBy("ledger_id").count() if sizes is None else sizes)
    skewed = sizes.filter(count > ROWS_PER_BLOCK).select(
        "ledger_id", F.ceil(count / ROWS_PER_BLOCK).alias("parts")
    )
    part = F.when(F.col("parts").isNull(), 0).otherwise(
        F.pmod(F.xxhash64(*keys), "parts")
    )
    salted_df = df.join(
        broadcast_if_small(skewed, _SHARE_ROW_BYTES), "ledger_id", "left"
    ).select(*df.columns, part.alias("part"))
    return spread(
        salted_df,
        "ledger_id",
        "part",
        row_count=sizes.agg(F.sum(count)).first()[0] or 0,
    )
