"""Same-day and lagged correlations between a ledger's spending categories.

Categories are split into tiles, and each tile pair is computed as one small matrix product. A
typical ledger fits in a single tile; one with thousands of categories is distributed across the
cluster. Transactions and days are never self-joined, and only the requested category pairs are
emitted as rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import (
    RELIABLE_DECIMALS,
    rounded_sort_key,
    round_half_even,
)
from ledgerloom.kernels import pearson
from ledgerloom.kernels.arrays import flatten
from ledgerloom.operators.skew import spread
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.vocabulary import INSUFFICIENT_DATA

CATEGORIES_PER_TILE = 64

_PAIR_SCHEMA = (
    "ledger_id bigint, category_a string, category_b string, lag_days int, overlap_days bigint, "
    "r double"
)


@dataclass(frozen=True)
class CorrelationSpec:
    """Specifies which correlations to compute.

    Each of the `lags` with at least `min_overlap` overlapping days is computed for the ordered pairs
    whose category numbers satisfy the `wanted` predicate. If `strongest` is set to k, pairs that
    cannot be in their ledger's top k are pruned early.
    """

    lags: tuple[int, ...] = (0,)
    min_overlap: int = 1
    wanted: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None
    strongest: int | None = None


def _top_k_candidates(r: np.ndarray, k: int | None) -> np.ndarray:
    """Return the indices of the top `k` correlations by absolute value, including possible ties."""
    if k is None or len(r) <= k:
        return np.arange(len(r))
    cutoff = np.partition(np.nan_to_num(np.abs(r)), -k)[-k]
    return np.flatnonzero(np.abs(r) >= cutoff - 2 * 10.0**-RELIABLE_DECIMALS)


def _correlate_tiles(table: pa.Table, spec: CorrelationSpec) -> pa.Table:
    """Correlate the category pairs within a single tile, or across two different tiles."""
    day_count = table["day_count"][0].as_py()
    offsets, lengths = flatten(table["offsets"])
    # Each day with an expense gets its own column; all other days share a final column of zeros.
    active_days, column_idx = np.unique(offsets, return_inverse=True)
    amounts = np.zeros((len(table), len(active_days) + 1))
    amounts[np.repeat(np.arange(len(table)), lengths), column_idx] = flatten(
        table["amounts"]
    )[0]
    day_to_column = np.full(day_count, len(active_days))
    day_to_column[active_days] = np.arange(len(active_days))

    tile = table["tile"].to_numpy()
    category_no = table["category_no"].to_numpy()
    pair_mask = (tile[:, None] != tile) | (np.ptp(tile) == 0)
    if spec.wanted:
        pair_mask &= spec.wanted(category_no[:, None], category_no)
    a_idx, b_idx = np.nonzero(pair_mask)
    lags = np.array([lag for lag in spec.lags if day_count - lag >= spec.min_overlap])
    r = np.concatenate(
        [
            pearson.lagged_correlations(amounts, day_to_column, lag)[pair_mask]
            for lag in lags
        ]
    )

    top_idx = _top_k_candidates(r, spec.strongest)
    lag_idx, pair_idx = np.divmod(top_idx, max(len(a_idx), 1))
    return pa.table(
        {
            "ledger_id": pa.repeat(table["ledger_id"][0], len(top_idx)),
            "category_a": table["category"].take(a_idx[pair_idx]),
            "category_b": table["category"].take(b_idx[pair_idx]),
            "lag_days": lags[lag_idx].astype(np.int32),
            "overlap_days": day_count - lags[lag_idx],
            "r": pa.array(r[top_idx], mask=np.isnan(r[top_idx])),
        }
    )


def correlate(
    matrix_df: DataFrame, spec: CorrelationSpec, tile_size: int = CATEGORIES_PER_TILE
) -> DataFrame:
    """Compute Pearson's `r` between daily `category_a` and `category_b` `lag_days` later.

    Ledgers with a single category produce no rows. `r` is null if either series is constant.
    """

    def tile_index(col_name: str) -> Column:
        return F.floor((F.col(col_name) - 1) / tile_size)

    def correlate_tiles(table: pa.Table) -> pa.Table:
        return _correlate_tiles(table, spec)

    replicated_df = (
        matrix_df.filter(F.col("category_count") > 1)
        .filter(F.col("day_count") >= min(spec.lags) + spec.min_overlap)
        .withColumn("tile", tile_index("category_no"))
        .withColumn(
            "partner", F.explode(F.sequence(F.lit(0), tile_index("category_count")))
        )
        .select(
            "ledger_id",
            F.least("tile", "partner").alias("lower_tile"),
            F.greatest("tile", "partner").alias("upper_tile"),
            "tile",
            "category",
            "category_no",
            "day_count",
            "offsets",
            F.col("amounts").cast("array<double>"),
        )
    )
    tile_pair_keys = ["ledger_id", "lower_tile", "upper_tile"]
    grouped = spread(replicated_df, *tile_pair_keys).groupBy(*tile_pair_keys)
    return grouped.applyInArrow(correlate_tiles, _PAIR_SCHEMA)


def _correlate_same_day(matrix_df: DataFrame, spec: CorrelationSpec) -> DataFrame:
    return (
        correlate(matrix_df, spec)
        .drop("lag_days")
        .withColumnRenamed("overlap_days", "day_count")
    )


def correlation_matrix(matrix_df: DataFrame) -> DataFrame:
    """Return the full same-day correlation matrix, with non-null diagonal entries set to 1."""
    is_diagonal = (F.col("category_a") == F.col("category_b")) & F.col("r").isNotNull()
    r = F.when(is_diagonal, 1.0).otherwise(F.col("r"))
    return _correlate_same_day(matrix_df, CorrelationSpec()).withColumn("r", r)


def same_day_correlations(
    matrix_df: DataFrame, strongest: int | None = None
) -> DataFrame:
    """Return the same-day correlation of each category pair, with names in code-point order."""
    return _correlate_same_day(
        matrix_df, CorrelationSpec(wanted=np.less, strongest=strongest)
    )


def lagged_links(
    matrix_df: DataFrame, settings: Settings = DEFAULTS, strongest: int | None = None
) -> DataFrame:
    """Return the lagged correlations of each ordered pair of distinct categories."""
    spec = CorrelationSpec(
        settings.link_lags, settings.min_overlap_days, np.not_equal, strongest
    )
    return correlate(matrix_df, spec)


def with_significance(
    correlations_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add a two-sided `p_value` and an `is_significant` flag to lagged correlations.

    No multiple-testing correction is applied, so treat the results as exploratory.
    """

    @F.arrow_udf("double")
    def p_value_udf(r: pa.Array, n: pa.Array) -> pa.Array:
        p_values = pearson.p_values(r.to_numpy(zero_copy_only=False), n.to_numpy())
        return pa.array(p_values, mask=np.isnan(p_values))

    is_significant = F.coalesce(F.col("p_value") < settings.significance, F.lit(False))
    p_values_df = correlations_df.withColumn(
        "p_value", p_value_udf("r", "overlap_days")
    )
    return p_values_df.withColumn("is_significant", is_significant)


def _top_correlations(
    correlations_df: DataFrame, k: int, *tiebreak_cols: str
) -> DataFrame:
    window = Window.partitionBy("ledger_id").orderBy(
        rounded_sort_key(F.abs("r")).desc(), *tiebreak_cols
    )
    return (
        correlations_df.filter(F.col("r").isNotNull())
        .withColumn("rank_no", F.row_number().over(window))
        .filter(F.col("rank_no") <= k)
    )


def top_same_day_links(
    matrix_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ledger's top same-day correlations by absolute value, ranked in `rank_no`."""
    correlations_df = same_day_correlations(matrix_df, settings.top_links)
    return _top_correlations(
        correlations_df, settings.top_links, "category_a", "category_b"
    )


def top_lagged_links(matrix_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each ledger's top correlations across all lags, with `rank_no` and significance."""
    correlations_df = lagged_links(matrix_df, settings, settings.top_links)
    top_df = _top_correlations(
        correlations_df, settings.top_links, "lag_days", "category_a", "category_b"
    )
    return with_significance(top_df, settings)


def same_day_label() -> Column:
    """Format a same-day category pair as `A×B`."""
    return F.concat("category_a", F.lit("×"), "category_b")


def lagged_label() -> Column:
    """Format a lagged category pair as `A(t)→B(t+2)`."""
    return F.format_string("%s(t)→%s(t+%d)", "category_a", "category_b", "lag_days")


def summarize_top_correlations(
    ledgers_df: DataFrame, top_same_day_df: DataFrame, top_lagged_df: DataFrame
) -> DataFrame:
    """Pivot the top two same-day correlations and the top lagged one into one row per ledger."""

    def assign_slots(
        ranked_df: DataFrame, label: Column, *slot_names: str
    ) -> DataFrame:
        slot = F.element_at(F.lit(list(slot_names)), F.col("rank_no"))
        return ranked_df.filter(F.col("rank_no") <= len(slot_names)).select(
            "ledger_id",
            slot.alias("slot"),
            label.alias("pair"),
            round_half_even("r", 3).alias("r"),
        )

    slots_df = assign_slots(
        top_same_day_df, same_day_label(), "first", "second"
    ).unionByName(assign_slots(top_lagged_df, lagged_label(), "lagged"))
    agg_exprs = [
        F.coalesce(
            F.max(F.when(F.col("slot") == slot, F.col(field))), F.lit(default)
        ).alias(f"{slot}_{field}")
        for slot in ("first", "second", "lagged")
        for field, default in (("pair", INSUFFICIENT_DATA), ("r", 0.0))
    ]
    return (
        ledgers_df.join(slots_df, "ledger_id", "left")
        .groupBy("ledger_id")
        .agg(*agg_exprs)
    )
