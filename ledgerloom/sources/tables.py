"""Input table definitions. Each is a `<table>.parquet` file or directory in the input directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.sources import files


class InputError(ValueError):
    """Raised when a required input table or column is missing."""


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


@dataclass(frozen=True)
class InputTable:
    """An input table and its required schema. Extra columns are ignored."""

    name: str
    columns: str
    may_be_absent: bool = False

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def path(self, folder: str) -> str:
        return files.join_path(folder, f"{self.name}.parquet")

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the declared columns, failing fast with `InputError` if any are missing."""
        path, schema = self.path(folder), self.schema
        if not files.exists(spark, path):
            if self.may_be_absent:
                return empty_table(spark, schema)
            raise InputError(f"table {self.name} is missing from {folder}")
        df = spark.read.parquet(path)
        missing_columns = [name for name in schema.names if name not in df.columns]
        if missing_columns:
            raise InputError(
                f"table {self.name} lacks the columns {', '.join(missing_columns)}"
            )
        return df.to(schema)

    def read_stream(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        path = self.path(folder)
        if files.is_file(spark, path):
            # The file source accepts only directories and globs, so match a single file by glob.
            path = files.join_path(folder, f"{{{self.name}}}.parquet")
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path)


_ROW_KEY_SCHEMA = "ledger_id bigint, row_no bigint"

LEDGER_ROWS = InputTable(
    "ledger_rows",
    f"{_ROW_KEY_SCHEMA}, txn_date string, txn_type string, category string, amount string",
)
SYNCED_LEDGER_ROWS = InputTable(
    "ledger_rows", f"{LEDGER_ROWS.columns}, synced_at timestamp_ntz"
)
TRANSACTIONS = InputTable(
    "transactions",
    f"{_ROW_KEY_SCHEMA}, ts timestamp_ntz, day date, txn_type string, category string, "
    "amount decimal(18,2), txn_month string",
)
LIVE_ENTRIES = InputTable(
    "live_entries",
    "ledger_id bigint, logged_at timestamp_ntz, entry_date date, txn_type string, "
    "category string, amount decimal(18,2)",
)
IMPORT_GRIDS = InputTable("import_grids", f"{_ROW_KEY_SCHEMA}, cells array<string>")
PARAM_ROWS = InputTable(
    "param_rows",
    f"{_ROW_KEY_SCHEMA}, param_name string, param_value string, description string",
)
METRIC_ROWS = InputTable(
    "metric_rows",
    f"{_ROW_KEY_SCHEMA}, metric string, metric_value string, updated_at string",
)
CENTROID_ROWS = InputTable("centroid_rows", f"{_ROW_KEY_SCHEMA}, cells array<string>")
DIAGNOSTIC_ROWS = InputTable(
    "diagnostic_rows",
    f"{_ROW_KEY_SCHEMA}, section_name string, item string, item_value string, note string, "
    "updated_at string",
)
OUTLOOK_ROWS = InputTable(
    "outlook_rows",
    f"{_ROW_KEY_SCHEMA}, row_label string, row_value string, description string",
)
GOAL_ROWS = InputTable(
    "goal_rows",
    "ledger_id bigint, goal_no bigint, goal_type string, description string, "
    "target_value decimal(18,2), category string, baseline decimal(18,2), goal_month date, "
    "created_at timestamp_ntz",
    may_be_absent=True,
)
