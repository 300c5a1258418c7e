"""Day-pattern queries: fitting new clusters and scoring days against the stored model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import categories, patterns, stored_model
from ledgerloom.queries.inputs import analysis, shared_analysis
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import CENTROID_ROWS


def standardized_day_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the day-by-category matrix as per-category z-scores."""
    return categories.standardize_cells(analysis(spark, folder).matrix)


def day_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's cluster assignment and distance to its centroid, for k from 2 to 6."""
    return patterns.explode_day_assignments(shared_analysis(spark, folder).partitions)


def cluster_count_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inertia and silhouette score for each k, flagging the best k per ledger."""
    return shared_analysis(spark, folder).partitions.select(
        "ledger_id",
        "k",
        F.col("day_count").cast("bigint"),
        "inertia",
        "silhouette",
        "is_best",
    )


def _cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.summarize_clusters(
        shared_analysis(spark, folder, keep=["matrix"]).centres
    )


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ledger's cluster profiles, labeled in ascending order of spend."""
    return _cluster_profiles(spark, folder).select(
        "ledger_id",
        "cluster_no",
        "cluster_name",
        "matrix_days",
        "day_count",
        "day_share",
        "mean_total",
        "top_category",
    )


def latest_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cluster of each ledger's latest day, with that cluster's top category."""
    profiles = _cluster_profiles(spark, folder)
    return profiles.filter(F.col("is_latest")).select(
        "ledger_id",
        F.col("latest_day").alias("day"),
        F.col("latest_total").alias("day_total"),
        "k",
        "cluster_no",
        "cluster_name",
        "top_category",
    )


def _scored_days(spark: SparkSession, folder: str) -> DataFrame:
    stored_clusters = materialize(
        stored_model.parse_cluster_rows(CENTROID_ROWS.read(spark, folder))
    )
    return stored_model.score_series(
        shared_analysis(spark, folder).cells,
        stored_model.filter_valid_clusters(stored_clusters),
    )


def stored_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each day in the series to the nearest cluster in its ledger's stored model."""
    return _scored_days(spark, folder).drop("point")


def monthly_pattern_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of each month's days across the stored clusters."""
    return stored_model.monthly_cluster_shares(_scored_days(spark, folder))


def stored_model_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stored model's silhouette score on its ledger's current data."""
    return stored_model.compute_silhouette_scores(_scored_days(spark, folder))


def approx_stored_model_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each stored model's silhouette score in time linear in the number of days."""
    return stored_model.compute_silhouette_scores(
        _scored_days(spark, folder), stored_model.SILHOUETTE_SAMPLE_DAYS
    )
