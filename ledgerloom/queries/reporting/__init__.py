"""Queries for the monthly close and its report."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import close, report
from ledgerloom.queries.inputs import AS_OF, create_scratch_run


def monthly_close(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Close the previous month using the stored calibration and return each ledger's overview."""
    return close.close_month(create_scratch_run(spark, folder, as_of))


def monthly_report_bundles(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write one nested report record per ledger and return each report's table of contents."""
    return report.build_table_of_contents(
        report.write_reports(create_scratch_run(spark, folder, as_of))
    )
