"""Gather a ledger's standardized day vectors in one task, regardless of its category count.

The vectors are shuffled as *slabs*, column blocks that each cover a subset of a ledger's categories.
A slab holds the `offsets` of the days with expenses in those categories, the daily totals in
`cents`, and the row-major `coordinates`, where `unit` is one standard deviation. Coordinates are not
centered, which leaves distances unchanged and keeps empty days at zero. Since n days span at most n
dimensions, QR decomposition can reduce any number of slabs to one with no more columns than days.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ledgerloom.kernels.arrays import (
    distinct_rows,
    flatten,
    unflatten,
    split,
    start_offsets,
)
from ledgerloom.operators.categories import with_scalers
from ledgerloom.operators.skew import spread

SLABS_PER_TASK = 2048

_SLAB_SCHEMA = (
    "ledger_id bigint, first_day date, day_count int, slab_no bigint, unit double, "
    "offsets array<int>, cents array<double>, coordinates array<double>"
)


class DayVectors(NamedTuple):
    """One ledger's day vectors, deduplicated into centered `points` weighted by their day count."""

    points: np.ndarray
    weights: np.ndarray
    point_of_day: np.ndarray
    cents_of_day: np.ndarray


def _align_slabs(slabs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Outer-join slabs on day and return the combined offsets, cents and coordinates."""
    offsets, lengths = flatten(slabs["offsets"])
    days, row_idx = np.unique(offsets, return_inverse=True)
    values, sizes = flatten(slabs["coordinates"])
    widths = sizes // lengths
    units = np.repeat(slabs["unit"].to_numpy(), sizes)
    order = np.argsort(slabs["slab_no"].to_numpy())
    slab_rows = split(row_idx, lengths)
    slab_values = split(values / units, sizes)
    coordinates = np.zeros((len(days), widths.sum()))
    for slab_idx, start_col in zip(order, start_offsets(widths[order])):
        block = slab_values[slab_idx].reshape(-1, widths[slab_idx])
        coordinates[slab_rows[slab_idx], start_col : start_col + widths[slab_idx]] = (
            block
        )
    return days, np.bincount(row_idx, flatten(slabs["cents"])[0]), coordinates


def _merge_slabs(slabs: pa.Table) -> pa.Table:
    """Merge slabs into one with no more columns than days, preserving pairwise distances."""
    days, cents, coordinates = _align_slabs(slabs)
    points, day_to_point = distinct_rows(coordinates)
    rotated = np.linalg.qr(points.T, mode="r").T[day_to_point]
    arrays = {"offsets": days, "cents": cents, "coordinates": rotated.ravel()}
    return pa.table(
        {name: slabs[name][:1] for name in ("ledger_id", "first_day", "day_count")}
        | {"slab_no": slabs["parent"][:1], "unit": [1.0]}
        | {name: unflatten(values, [len(values)]) for name, values in arrays.items()}
    )


def apply_to_slabs(
    matrix_df: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    slabs_per_task: int = SLABS_PER_TASK,
) -> DataFrame:
    """Apply `func` to each ledger's matrix, passed as one merged slab per block of categories.

    The block size is the larger of `slabs_per_task` and the geometric mean of the ledger's category
    and day counts, so a ledger's merged slabs have no more columns in total than one block. Blocks
    of a wide ledger are merged in separate tasks. Any other ledger needs a single task, and skips
    the merge if it is known to have no more categories than days with expenses.
    """
    balanced_block_size = F.ceil(F.sqrt(F.col("category_count") * F.col("day_count")))
    slab_no = F.col("category_no").cast("bigint") - 1
    categories_df = with_scalers(matrix_df).select(
        "ledger_id",
        (F.col("category_count") > slabs_per_task).alias("is_wide"),
        "first_day",
        "day_count",
        slab_no.alias("slab_no"),
        F.floor(slab_no / F.greatest(balanced_block_size, F.lit(slabs_per_task))).alias(
            "parent"
        ),
        (F.col("scale") * 100).alias("unit"),
        "offsets",
        "cents",
    )

    def group_slabs(is_wide: bool, *keys: str) -> GroupedData:
        partitioned_df = spread(
            categories_df.filter(F.col("is_wide") == is_wide), *keys
        )
        return partitioned_df.withColumn("coordinates", F.col("cents")).groupBy(*keys)

    def merge_and_apply(slabs: pa.Table) -> pa.Table:
        is_narrow = len(slabs) <= pc.max(pc.list_value_length(slabs["offsets"])).as_py()
        return func(slabs if is_narrow else _merge_slabs(slabs))

    merged_df = group_slabs(True, "ledger_id", "parent").applyInArrow(
        _merge_slabs, _SLAB_SCHEMA
    )
    wide_results_df = (
        spread(merged_df, "ledger_id").groupBy("ledger_id").applyInArrow(func, schema)
    )
    return (
        group_slabs(False, "ledger_id")
        .applyInArrow(merge_and_apply, schema)
        .union(wide_results_df)
    )


def build_day_vectors(slabs: pa.Table) -> DayVectors:
    """Build one ledger's day vectors from all its slabs, including empty days. Runs on executors."""
    day_count = slabs["day_count"][0].as_py()
    days, cents, coordinates = _align_slabs(slabs)
    day_to_row = np.full(day_count, len(days))
    day_to_row[days] = np.arange(len(days))
    if len(days) < day_count:
        coordinates = np.vstack([coordinates, np.zeros(coordinates.shape[1])])
    points, row_to_point = distinct_rows(coordinates)
    day_to_point = row_to_point[day_to_row]
    weights = np.bincount(day_to_point).astype(float)
    centered = points - weights @ points / day_count
    return DayVectors(centered, weights, day_to_point, np.append(cents, 0)[day_to_row])
