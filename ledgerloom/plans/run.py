"""Run context: input and output access for a single run date."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_label
from ledgerloom.operators import monthly
from ledgerloom.operators.cleaning import parse_rows
from ledgerloom.plans.analysis import SharedAnalysis
from ledgerloom.plans.stored import StoredSheets
from ledgerloom.session import run_concurrently
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources import tables
from ledgerloom.sources.snapshots import SnapshotStore
from ledgerloom.sources.tables import InputTable


@dataclass(frozen=True)
class Run:
    """A run at local time `as_of` that reads from the `source` folder and writes under `output`.

    If `typed` is set, transactions are read from the ingested table in that folder, which skips
    parsing. If `resume` is set, tables already completed for the run date are skipped.
    """

    spark: SparkSession
    source: str
    output: str
    as_of: datetime
    settings: Settings = DEFAULTS
    typed: str | None = None
    resume: bool = False

    @property
    def snapshots(self) -> SnapshotStore:
        return SnapshotStore(self.spark, self.output)

    def transactions(self) -> DataFrame:
        """Return all typed transactions."""
        if self.typed:
            return tables.TRANSACTIONS.read(self.spark, self.typed)
        return parse_rows(self.given(tables.LEDGER_ROWS))

    def analysis(self, keep: Collection[str] = ()) -> SharedAnalysis:
        """Create the analysis plan for the run's transactions."""
        return SharedAnalysis(self.transactions(), self.settings, keep)

    def month_transactions(self, month: date) -> DataFrame:
        """Return one month's transactions, pruning other months as far as the input allows."""
        if self.typed:
            typed_df = tables.TRANSACTIONS.read(self.spark, self.typed)
            return typed_df.filter(F.col("txn_month") == month_label(F.lit(month)))
        return monthly.month_transactions(self.given(tables.LEDGER_ROWS), month)

    def given(self, table: InputTable) -> DataFrame:
        """Read an input table from the source folder."""
        return table.read(self.spark, self.source)

    def latest(self, name: str) -> DataFrame | None:
        """Return the latest snapshot of a result table on or before the run date, if any."""
        return self.snapshots.newest(name, self.as_of.date())

    def current(self, table: InputTable) -> DataFrame:
        """Return a stored sheet as written on the run date, falling back to its previous state."""
        stored_sheets = StoredSheets(self.source, self.snapshots)
        run_date = self.as_of.date()
        is_fresh = stored_sheets.was_written_on(table, run_date)
        sheet = (
            stored_sheets.written(table, run_date) if is_fresh else self.previous(table)
        )
        return sheet.select(*table.schema.names)

    def previous(self, table: InputTable) -> DataFrame:
        """Return a stored sheet without the run date's results, so reruns see the same input."""
        previous_date = self.as_of.date() - timedelta(days=1)
        return StoredSheets(self.source, self.snapshots).sheet(table, previous_date)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the run date's snapshot of a result table and return the written snapshot."""
        return self.snapshots.write(name, self.as_of.date(), df)

    def write_all(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Build and write several result tables concurrently."""

        def build_and_write(name: str) -> None:
            if not (
                self.resume and self.as_of.date() in self.snapshots.run_dates(name)
            ):
                self.write(name, builders[name]())

        run_concurrently(
            self.spark, [partial(build_and_write, name) for name in builders]
        )
