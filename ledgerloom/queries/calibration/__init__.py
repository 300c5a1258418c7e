"""Queries for the calibration job and its individual output tables, returned as written."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import cleaning, spending, stored_model
from ledgerloom.operators.parameters import SOURCE_VALUE
from ledgerloom.plans.analysis import SharedAnalysis
from ledgerloom.queries.inputs import AS_OF, create_scratch_run, transactions
from ledgerloom.sources.tables import (
    CENTROID_ROWS,
    METRIC_ROWS,
    PARAM_ROWS,
    SYNCED_LEDGER_ROWS,
)
