"""Parse the stored day-pattern model and score days against it without refitting."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.numeric import rounded_sort_key
from ledgerloom.functions.parsing import parse_number
from ledgerloom.functions.statistics import array_sum
from ledgerloom.functions.text import or_empty
from ledgerloom.kernels import silhouette
from ledgerloom.kernels.arrays import distinct_rows, flatten
from ledgerloom.operators.grids import header_aggregates
from ledgerloom.operators.series import fill_gaps
from ledgerloom.operators.skew import join_ledger_facts, spread
from ledgerloom.vocabulary import PATTERN_HEADER, SCALER_MEAN, SCALER_STD

CLUSTER_ID_PATTERN = r"^-*[0-9]+\z"

# Number of days sampled per ledger, and scored exactly, to estimate the silhouette.
SILHOUETTE_SAMPLE_DAYS = 128
# A ledger's days are split into one block per this many centroid values in its model.
CENTRES_PER_BLOCK = 1024


def _parse_category_values(cells_col: str) -> Column:
    """Parse a row's numeric value for each of the header's `categories`, null if missing."""
    return F.transform(
        "categories",
        lambda _, i: parse_number(F.get(cells_col, i + len(PATTERN_HEADER))),
    )


def parse_model_layouts(centroid_rows: DataFrame) -> DataFrame:
    """Return one row per grid that has `categories`, with its last scaler `means` and `scales`."""

    def last_row_cells(marker: str) -> Column:
        return F.max_by("cells", F.when(F.get("cells", 0) == marker, F.col("row_no")))

    category_names = F.slice("header", len(PATTERN_HEADER) + 1, F.size("header"))
    return (
        centroid_rows.groupBy("ledger_id")
        .agg(
            *header_aggregates(),
            last_row_cells(SCALER_MEAN).alias("means"),
            last_row_cells(SCALER_STD).alias("scales"),
        )
        .filter(F.size("header") > len(PATTERN_HEADER))
        .withColumn("categories", F.transform(category_names, or_empty))
        .withColumns(
            {name: _parse_category_values(name) for name in ("means", "scales")}
        )
        .drop("header")
    )


def parse_cluster_rows(centroid_rows: DataFrame) -> DataFrame:
    """Parse each grid's cluster rows, with their `centres` and the grid's layout.

    A cluster row starts with an integer, which distinguishes it from blank, note and scaler rows.
    """
    candidates = centroid_rows.filter(F.get("cells", 0).rlike(CLUSTER_ID_PATTERN))
    return (
        join_ledger_facts(
            candidates, parse_model_layouts(centroid_rows), blocks_of=centroid_rows
        )
        .filter(F.col("row_no") > F.col("header_row_no"))
        .select(
            "ledger_id",
            "row_no",
            F.get("cells", 0).alias("cluster_id"),
            F.get("cells", 1).alias("cluster_name"),
            parse_number(F.get("cells", 2)).alias("day_count"),
            parse_number(F.get("cells", 3)).alias("share_pct"),
            parse_number(F.get("cells", 4)).alias("mean_total"),
            _parse_category_values("cells").alias("centres"),
            "categories",
            "means",
            "scales",
        )
    )


def explode_centroids(centroid_rows: DataFrame) -> DataFrame:
    """Unpivot grids of any width to long format: one row per cluster row and header category."""
    cells = F.arrays_zip("categories", "centres", "means", "scales")
    return (
        parse_cluster_rows(centroid_rows)
        .select("*", F.posexplode(cells).alias("position", "cell"))
        .select(
            "ledger_id",
            "row_no",
            (F.col("position") + 1).alias("category_no"),
            "cluster_id",
            "cluster_name",
            "day_count",
            "share_pct",
            "mean_total",
            F.col("cell.categories").alias("category"),
            F.col("cell.centres").alias("centre"),
            F.col("cell.means").alias("scaler_mean"),
            F.col("cell.scales").alias("scaler_scale"),
        )
    )


def pattern_shares(centroid_rows: DataFrame) -> DataFrame:
    """Recompute each cluster's share from its day count; the stored percentage is not trusted."""
    clusters = parse_cluster_rows(centroid_rows).select(
        "ledger_id", "row_no", "cluster_id", "cluster_name", "day_count"
    )
    totals = clusters.groupBy("ledger_id").agg(F.sum("day_count").alias("all_days"))
    share = F.when(F.col("all_days") > 0, F.col("day_count") / F.col("all_days"))
    return join_ledger_facts(clusters, totals, blocks_of=centroid_rows).select(
        *clusters.columns, share.alias("day_share")
    )


def filter_valid_clusters(clusters: DataFrame) -> DataFrame:
    """Keep the clusters of models with no null centroid values and only positive scales."""
    has_centres = F.forall("centres", lambda centre: centre.isNotNull())
    has_scales = F.forall("scales", lambda scale: F.coalesce(scale > 0, F.lit(False)))
    invalid_ledgers = (
        clusters.filter(~(has_centres & has_scales)).select("ledger_id").distinct()
    )
    return clusters.join(invalid_ledgers, "ledger_id", "left_anti")


def build_day_baskets(category_days: DataFrame, clusters: DataFrame) -> DataFrame:
    """Collect `amount` per ledger, day and category into one feature vector per day, `basket`.

    The vector follows the category order of the ledger's model, so it is no wider than the model.
    It is truncated after the last category present on that day.
    """
    exploded_categories = F.posexplode("categories").alias("position", "category")
    positions = clusters.select("ledger_id", exploded_categories).distinct()
    entry = F.struct("position", F.col("amount").cast("double").alias("amount"))
    entries = F.sort_array(F.collect_list(F.when(F.col("position").isNotNull(), entry)))

    def left_pad_with_zeros(entry: Column, index: Column) -> Column:
        gap_start = F.coalesce(F.get("entries", index - 1)["position"] + 1, F.lit(0))
        zeros = F.array_repeat(F.lit(0.0), entry["position"] - gap_start)
        return F.concat(zeros, F.array(entry["amount"]))

    basket = F.flatten(F.transform("entries", left_pad_with_zeros))
    return (
        category_days.join(positions, ["ledger_id", "category"], "left")
        .groupBy("ledger_id", "day")
        .agg(entries.alias("entries"))
        .select("ledger_id", "day", basket.alias("basket"))
    )


def _join_days_to_clusters(days: DataFrame, clusters: DataFrame) -> DataFrame:
    """Join each day to its ledger's cluster rows, salting the join key based on model size.

    A typical model needs one block. A large model is replicated to each of its blocks, which are
    capped at the number of days in a year.
    """
    num_blocks = F.least(
        F.ceil(F.sum(F.size("centres")) / CENTRES_PER_BLOCK), F.lit(366)
    )
    sizes = clusters.groupBy("ledger_id").agg(num_blocks.alias("blocks"))
    blocks = F.col("blocks")
    block_id = F.explode(F.sequence(F.lit(0), blocks - 1))
    replicated_clusters = clusters.join(sizes, "ledger_id").withColumn(
        "block", block_id
    )
    salted = days.join(sizes, "ledger_id").withColumn(
        "block", F.pmod(F.unix_date("day"), blocks)
    )
    return spread(salted, "ledger_id", "block").join(
        replicated_clusters, ["ledger_id", "block"]
    )


def assign_nearest_cluster(baskets: DataFrame, clusters: DataFrame) -> DataFrame:
    """Assign each day to the nearest valid cluster by standardized Euclidean `distance`.

    Scaling keeps a category from dominating by magnitude alone. Ties go to the lowest `row_no`.
    `point` is the day's scaled feature vector.
    """

    def amount_at(position: Column) -> Column:
        return F.coalesce(F.get("basket", position), F.lit(0.0))

    sq_diffs = F.transform(
        "scales", lambda scale, i: ((amount_at(i) - F.col("centres")[i]) / scale) ** 2
    )
    candidate = F.struct(
        rounded_sort_key(F.col("distance")).alias("rank"),
        F.col("row_no").alias("model_row_no"),
        "cluster_id",
        "cluster_name",
        "distance",
    )
    point = F.transform("scales", lambda scale, i: amount_at(i) / scale)
    return (
        _join_days_to_clusters(baskets, clusters)
        .withColumn("distance", F.sqrt(array_sum(sq_diffs)))
        .groupBy("ledger_id", "block", "day")
        .agg(F.min(candidate).alias("nearest"), F.any_value(point).alias("point"))
        .select("ledger_id", "day", "nearest.*", "point")
        .drop("rank")
    )


def score_series(category_days: DataFrame, clusters: DataFrame) -> DataFrame:
    """Assign the nearest cluster to every day from a ledger's first to its last.

    `category_days` is the output of `aggregate_category_days`.
    """
    baskets = build_day_baskets(
        category_days.filter(F.col("dated_count") > 0), clusters
    )
    return assign_nearest_cluster(
        fill_gaps(spread(baskets, "ledger_id"), "day", "day", {}), clusters
    )


def monthly_cluster_shares(scored_days: DataFrame) -> DataFrame:
    """Compute the count and share of each month's days assigned to each stored cluster."""
    month_keys = ["ledger_id", "month_start"]
    return (
        scored_days.withColumn("month_start", month_start("day"))
        .groupBy(*month_keys, "model_row_no", "cluster_id", "cluster_name")
        .agg(F.count("*").alias("day_count"))
        .withColumn(
            "day_share",
            F.col("day_count")
            / F.sum("day_count").over(Window.partitionBy(*month_keys)),
        )
    )


def _ledger_silhouette(days: pa.Table, sample_size: int | None) -> pa.Table:
    clusters, day_labels = np.unique(
        days["model_row_no"].to_numpy(), return_inverse=True
    )
    score = None
    if len(clusters) > 1:
        order = np.lexsort(
            [days["day"].to_numpy(), days["distance"].to_numpy(), day_labels]
        )
        vectors = flatten(days["point"])[0].reshape(len(days), -1)
        points, point_ids = distinct_rows(vectors[order])
        # Identical days have the same nearest cluster, so each distinct point has one label.
        labels = np.empty((1, len(points)), dtype=int)
        labels[0, point_ids] = day_labels[order]

        num_samples = min(sample_size or len(days), len(days))
        sample_indices = (
            (2 * np.arange(num_samples) + 1) * len(days) // (2 * num_samples)
        )
        sample_ids, sample_weights = np.unique(
            point_ids[sample_indices], return_counts=True
        )
        scores = silhouette.scores(
            points, np.bincount(point_ids).astype(float), labels, sample_ids
        )
        score = scores[0] @ sample_weights / num_samples
    return pa.table(
        {
            "ledger_id": days["ledger_id"][:1],
            "day_count": [len(days)],
            "cluster_count": [len(clusters)],
            "silhouette": pa.array([score], pa.float64()),
        }
    )


def compute_silhouette_scores(
    scored_days: DataFrame, sample_size: int | None = None
) -> DataFrame:
    """Compute each ledger's silhouette score; null if all its days fall into one cluster.

    The exact score compares all pairs of days. With `sample_size`, only that many days are scored,
    each against all days, which makes the cost linear. To keep the sample representative, it is
    drawn at even intervals from the days sorted by cluster and distance to the centroid.
    """

    def score_ledger(days: pa.Table) -> pa.Table:
        return _ledger_silhouette(days, sample_size)

    return (
        scored_days.select("ledger_id", "day", "model_row_no", "distance", "point")
        .groupBy("ledger_id")
        .applyInArrow(
            score_ledger,
            "ledger_id bigint, day_count bigint, cluster_count bigint, silhouette double",
        )
    )
