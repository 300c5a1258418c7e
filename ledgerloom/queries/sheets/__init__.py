"""Queries that read only the stored sheets, not the transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import sheets, stored_model
from ledgerloom.sources import tables


def stored_key_values(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the parameter and metric sheets into key-value pairs with text and numeric values."""
    params = sheets.parse_key_values(
        tables.PARAM_ROWS.read(spark, folder), "param_name", "param_value"
    )
    metrics = sheets.parse_key_values(
        tables.METRIC_ROWS.read(spark, folder), "metric", "metric_value"
    )
    return (
        params.withColumn("sheet", F.lit("params"))
        .unionByName(metrics.withColumn("sheet", F.lit("metrics")))
        .select("ledger_id", "sheet", "entry_name", "value_text", "value_num")
    )


def stored_cluster_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored day-pattern centroids in long format."""
    centroids = stored_model.explode_centroids(tables.CENTROID_ROWS.read(spark, folder))
    return centroids.drop("scaler_mean", "scaler_scale")


def stored_pattern_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored cluster's share of days for the pie chart."""
    return stored_model.pattern_shares(tables.CENTROID_ROWS.read(spark, folder))


def stored_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all four stored diagnostics sections into entries with text and numeric values."""
    return sheets.parse_diagnostic_entries(tables.DIAGNOSTIC_ROWS.read(spark, folder))


def stored_coefficient_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the stored forecast coefficients in chart order."""
    return sheets.coefficient_ranking(tables.DIAGNOSTIC_ROWS.read(spark, folder))


def weekend_lead_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Flag ledgers whose stored weekend coefficient leads the others by too small a ratio."""
    return sheets.weekend_coefficient_ratios(tables.DIAGNOSTIC_ROWS.read(spark, folder))


def stored_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored forecast errors and best model for the model comparison chart."""
    return sheets.model_comparison(tables.METRIC_ROWS.read(spark, folder))


def outlook_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Split the one-year outlook into titled sections and flag negative values."""
    return sheets.outlook_sections(tables.OUTLOOK_ROWS.read(spark, folder))
