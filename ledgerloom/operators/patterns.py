"""K-means clustering of each ledger's standardized day vectors into spending patterns.

Every ledger has its own categories and needs its own models, which rules out MLlib's one model per
call. Spark reduces each ledger to its day vectors and fits the ledgers in parallel.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import rounded_sort_key, total_or_zero
from ledgerloom.functions.statistics import array_sum
from ledgerloom.kernels import kmeans, silhouette
from ledgerloom.kernels.arrays import unflatten
from ledgerloom.operators.categories import with_scalers
from ledgerloom.operators.day_vectors import (
    SLABS_PER_TASK,
    DayVectors,
    apply_to_slabs,
    build_day_vectors,
)
from ledgerloom.operators.skew import join_ledger_facts, position_block
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.vocabulary import PATTERN_NAMES

_CLUSTERING_SCHEMA = (
    "ledger_id bigint, k int, first_day date, day_count int, inertia double, silhouette double, "
    "labels array<int>, distances array<double>"
)


def _distances_to_centroids(days: DayVectors, point_labels: np.ndarray) -> np.ndarray:
    member_weights = (
        point_labels == np.arange(point_labels.max() + 1)[:, None]
    ) * days.weights
    centroids = member_weights @ days.points / member_weights.sum(axis=1, keepdims=True)
    return np.linalg.norm(days.points - centroids[point_labels], axis=1)[
        days.point_of_day
    ]


def _relabel_by_mean_spend(days: DayVectors, point_labels: np.ndarray) -> np.ndarray:
    """Return each day's cluster label, renumbered by ascending mean spend, then by earliest day."""
    day_labels = point_labels[days.point_of_day]
    _, earliest_day, sizes = np.unique(
        day_labels, return_index=True, return_counts=True
    )
    mean_spending = np.bincount(day_labels, days.cents_of_day) / sizes
    return np.argsort(np.lexsort([earliest_day, mean_spending]))[day_labels]


def _cluster_ledger_days(slabs: pa.Table, settings: Settings) -> pa.Table:
    """Cluster one ledger's days for every feasible k in `settings.cluster_counts`."""
    days = build_day_vectors(slabs)
    points = days.points
    weights = days.weights
    day_count = len(days.point_of_day)
    k_values = [
        k for k in settings.cluster_counts if k < day_count and k <= len(points)
    ]
    labels = np.empty((len(k_values), day_count), dtype=np.int32)
    distances = np.empty(labels.shape)
    silhouettes = np.empty(0)
    if k_values:
        clusterings = kmeans.fit_kmeans(
            points, weights, k_values, settings.cluster_restarts, settings.seed
        )
        scores = silhouette.scores(points, weights, clusterings, np.arange(len(points)))
        silhouettes = scores @ weights / day_count
        labels[:] = [
            _relabel_by_mean_spend(days, point_labels) for point_labels in clusterings
        ]
        distances[:] = [
            _distances_to_centroids(days, point_labels) for point_labels in clusterings
        ]

    lengths = np.full(len(k_values), day_count)
    return pa.table(
        {
            "ledger_id": pa.repeat(slabs["ledger_id"][0], len(k_values)),
            "k": pa.array(k_values, pa.int32()),
            "first_day": pa.repeat(slabs["first_day"][0], len(k_values)),
            "day_count": lengths.astype(np.int32),
            "inertia": (distances**2).sum(axis=1),
            "silhouette": silhouettes,
            "labels": unflatten(labels.ravel(), lengths),
            "distances": unflatten(distances.ravel(), lengths),
        }
    )


def cluster_days(
    matrix: DataFrame,
    settings: Settings = DEFAULTS,
    slabs_per_task: int = SLABS_PER_TASK,
) -> DataFrame:
    """Return one clustering per ledger and cluster count `k`, with its `inertia` and `silhouette`.

    `labels` holds each day's cluster, numbered from 0 by ascending mean spend, and `distances` its
    distance to that cluster's centroid. A k is skipped unless there are more than k days and at
    least k distinct day vectors. The result depends on the seed, but not on row order or on other
    ledgers.
    """

    def cluster_ledger(slabs: pa.Table) -> pa.Table:
        return _cluster_ledger_days(slabs, settings)

    return apply_to_slabs(matrix, cluster_ledger, _CLUSTERING_SCHEMA, slabs_per_task)


def explode_day_assignments(clusterings: DataFrame) -> DataFrame:
    """Explode the clusterings into one row per ledger, k and day."""
    days = F.posexplode(F.arrays_zip("labels", "distances")).alias("offset", "entry")
    return clusterings.select("ledger_id", "k", "first_day", days).select(
        "ledger_id",
        "k",
        F.date_add("first_day", F.col("offset")).alias("day"),
        F.col("entry.labels").alias("cluster_no"),
        F.col("entry.distances").alias("distance"),
    )


def flag_best_clustering(clusterings: DataFrame) -> DataFrame:
    """Add `is_best` for each ledger's highest silhouette score, breaking ties by smallest k."""
    rank_window = Window.partitionBy("ledger_id").orderBy(
        rounded_sort_key(F.col("silhouette")).desc(), "k"
    )
    return clusterings.withColumn("is_best", F.row_number().over(rank_window) == 1)


def compute_centroids(matrix: DataFrame, best_clusterings: DataFrame) -> DataFrame:
    """Compute the best clustering's centroids (`centre`) per cluster and category, in currency units.

    `cents` is the cluster's total spend in the category, and `mean` and `scale` are the category's
    scaler parameters. `is_latest` marks the cluster containing `latest_day`, and `latest_amount` is
    the category's spend on that day.
    """
    labels = F.col("labels")
    cluster_no = F.col("cluster_no")
    day_count = F.col("day_count")
    cluster_cents = F.zip_with(
        "offsets",
        "cents",
        lambda offset, cents: F.when(labels[offset] == cluster_no, cents).otherwise(0),
    )
    cluster_name = F.coalesce(
        F.get(F.lit(list(PATTERN_NAMES)), cluster_no), cluster_no.cast("string")
    )
    has_latest_day_spend = F.element_at("offsets", -1) == day_count - 1
    latest_amount = total_or_zero(
        F.when(has_latest_day_spend, F.element_at("amounts", -1))
    )
    labelled = join_ledger_facts(
        with_scalers(matrix).withColumn("latest_amount", latest_amount).drop("amounts"),
        best_clusterings.select("ledger_id", "k", "labels"),
        block=position_block("category_no", SLABS_PER_TASK),
    )
    return (
        labelled.withColumn(
            "cluster_no", F.explode(F.sequence(F.lit(0), F.col("k") - 1))
        )
        .select(
            "ledger_id",
            "k",
            "cluster_no",
            cluster_name.alias("cluster_name"),
            day_count.cast("bigint").alias("matrix_days"),
            (day_count - F.size(F.array_remove(labels, cluster_no)))
            .cast("bigint")
            .alias("day_count"),
            "category",
            "mean",
            "scale",
            array_sum(cluster_cents).alias("cents"),
            (F.element_at(labels, -1) == cluster_no).alias("is_latest"),
            F.date_add("first_day", day_count - 1).alias("latest_day"),
            "latest_amount",
        )
        .withColumn("centre", F.col("cents") / F.col("day_count") / 100)
    )


def summarize_clusters(centroids: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute each cluster's `day_share`, `mean_total`, `top_category` and any extra aggregates.

    `latest_total` is the ledger's total spend on its `latest_day`.
    """
    cluster_keys = [
        "ledger_id",
        "k",
        "cluster_no",
        "cluster_name",
        "is_latest",
        "latest_day",
    ]
    return centroids.groupBy(*cluster_keys, "matrix_days", "day_count").agg(
        (F.col("day_count") / F.col("matrix_days")).alias("day_share"),
        (F.sum("cents") / F.col("day_count") / 100).alias("mean_total"),
        F.min(F.struct(-F.col("cents"), "category"))["category"].alias("top_category"),
        total_or_zero(F.sum("latest_amount")).alias("latest_total"),
        *aggregates,
    )
