"""Shared helpers for the embedding operators: vector validation and tiled comparison."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import with_struct_fields
from ledgerloom.llm.tiles import TILE_KEYS, assign_tiles
from ledgerloom.operators.skew import spread


def is_finite(vector: Column | str) -> Column:
    """Return whether the vector is non-empty and has no null, infinite or NaN components."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(all_finite & (F.size(vector) > 0), F.lit(False))


def quantized(vector: Column | str, scale: int, offset: int = 0) -> Column:
    """Map each component x to `floor(scale * x) + offset`, or null if that does not fit a bigint."""

    def quantize_component(x: Column) -> Column:
        scaled = scale * x.cast("double")
        return F.when(
            F.abs(scaled) < 2.0**63, F.try_add(F.floor(scaled), F.lit(offset))
        )

    return F.transform(vector, quantize_component)


def quantize(
    df: DataFrame, scale: int, offset: int = 0, source_col: str = "embedding"
) -> DataFrame:
    """Set `embedding` to the quantized `source_col`, evaluated once per row.

    With a plain projection, Spark would inline the expression into every downstream predicate on
    the vector.
    """
    return with_struct_fields(
        df, F.struct(quantized(source_col, scale, offset).alias("embedding"))
    )


def mean_embedding() -> Column:
    """Return an aggregate for the mean of `embedding`; each task emits one partial sum per group."""
    vector = array_to_vector(F.col("embedding").cast("array<double>"))
    return vector_to_array(Summarizer.mean(vector))


def most_common_dimension(df: DataFrame) -> int:
    """Return the most common length of the finite `embedding` vectors, or 0 if there are none.

    Ties resolve to the larger length.
    """
    by_length = df.filter(is_finite("embedding")).groupBy(
        F.size("embedding").alias("length")
    )
    return (
        by_length.count().agg(F.max(F.struct("count", "length"))["length"]).first()[0]
        or 0
    )


def has_dimension(dimension: int) -> Column:
    """Return whether `embedding` is a finite vector of length `dimension`."""
    return is_finite("embedding") & (F.size("embedding") == dimension)


def clean_labelled_vectors(df: DataFrame) -> DataFrame:
    """Keep finite, labelled vectors of the most common dimension and deduplicate by `vec_id`.

    The minimum (`label`, `embedding`) pair is kept for each id.
    """
    df = df.select(F.col("vec_id").cast("bigint"), "label", "embedding").dropna()
    return (
        df.filter(has_dimension(most_common_dimension(df)))
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "embedding")).alias("least"))
        .select("vec_id", "least.*")
    )


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compare` to every pair of left and right vector blocks with the same `keys`.

    Both sides must have `vec_id` and the columns required by `assign_tiles`. A block may be empty.
    """
    sides = (
        spread(side, *keys, *TILE_KEYS)
        for side in assign_tiles(left, right, ["vec_id"])
    )
    left_blocks, right_blocks = (side.groupBy(*keys, *TILE_KEYS) for side in sides)
    return left_blocks.cogroup(right_blocks).applyInArrow(compare, schema)
