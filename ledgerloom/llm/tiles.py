"""Partitioning of all-pairs comparisons between two large groups into tasks of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_KEYS = ("left_block", "right_block")


def assign_tiles(
    left: DataFrame, right: DataFrame, id_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add the `TILE_KEYS` columns so that each left/right pair in a group shares exactly one tile.

    Every row must have `left_blocks` and `right_blocks`, the block counts for its group. A row is
    hashed on `id_cols` into one block on its own side and replicated to every block on the other.
    """

    def assign_blocks(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        other_blocks = F.sequence(
            F.lit(0), F.col(f"{other_block_col}s").cast("bigint") - 1
        )
        return (
            df.withColumn(
                block_col, F.pmod(F.xxhash64(*id_cols), F.col(f"{block_col}s"))
            )
            .withColumn(other_block_col, F.explode(other_blocks))
            .drop(f"{block_col}s", f"{other_block_col}s")
        )

    return assign_blocks(left, *TILE_KEYS), assign_blocks(right, *reversed(TILE_KEYS))
