"""Current state of the stored sheets: the owners' source tables merged with run results.

Owners keep editing their sheets and new ledgers arrive, so a snapshot never replaces a source
table. It only overlays computed results, whether or not they have been synced back to the source.
"""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import edits, exports, goals, parameters
from ledgerloom.sources import files, tables
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.snapshots import SnapshotStore
from ledgerloom.sources.tables import InputTable

DIAGNOSTICS = "diagnostics"
# Digests of the sheet contents that a calibration replaces, used by later runs to detect edits.
SHEET_DIGESTS = "sheet_digests"


@dataclass(frozen=True)
class StoredSheets:
    """Reader for the sheets in the `source` folder and their run snapshots."""

    source: str
    snapshots: SnapshotStore

    def written(self, table: InputTable, end_date: date) -> DataFrame | None:
        """Return the latest snapshot of a sheet on or before `end_date`, if any."""
        if table != tables.DIAGNOSTIC_ROWS:
            return self.snapshots.newest(table.name, end_date)
        diagnostics_df = self.snapshots.newest(DIAGNOSTICS, end_date)
        return (
            None
            if diagnostics_df is None
            else exports.build_diagnostic_sheets(diagnostics_df)
        )

    def was_written_on(self, table: InputTable, run_date: date) -> bool:
        name = DIAGNOSTICS if table == tables.DIAGNOSTIC_ROWS else table.name
        return run_date in self.snapshots.run_dates(name)

    def sheet(self, table: InputTable, end_date: date = date.max) -> DataFrame:
        """Merge a source table with the latest results up to `end_date`, preserving later edits."""
        snapshot_df = self.written(table, end_date)
        source_table = replace(
            table, may_be_absent=table.may_be_absent or snapshot_df is not None
        )
        source_df = source_table.read(self.snapshots.spark, self.source)
        if table == tables.PARAM_ROWS:
            source_df = source_df.withColumn(
                parameters.SOURCE_VALUE, F.lit(None).cast("string")
            )
            return (
                source_df
                if snapshot_df is None
                else parameters.carry_forward_parameters(source_df, snapshot_df)
            )
        if snapshot_df is None:
            return source_df
        if table == tables.GOAL_ROWS:
            merged_df = goals.replace_goals(
                source_df, goals.find_unsynced_goals(snapshot_df, source_df)
            )
            return merged_df.select(*table.schema.names)
        results_df = (
            snapshot_df.filter(F.col("is_new"))
            if table == tables.METRIC_ROWS
            else snapshot_df
        )
        # A missing source table must not be treated as if all of its rows had been deleted.
        if not files.exists(self.snapshots.spark, table.path(self.source)):
            return results_df.select(*table.schema.names)
        digests_df = self.snapshots.newest(SHEET_DIGESTS, end_date)
        if digests_df is None:
            digests_df = edits.compute_entry_digests({table: source_df})
        ledgers = self._calibrated(results_df, end_date)
        # Materialize the merge so that its many joins are not recomputed by every consumer.
        return materialize(
            edits.merge_edits(table, source_df, results_df, ledgers, digests_df)
        )

    def _calibrated(self, results_df: DataFrame, end_date: date) -> DataFrame:
        """Return the latest calibration's ledger IDs, including ledgers too short to fit a model."""
        ledgers = results_df.select("ledger_id")
        metrics = self.written(tables.METRIC_ROWS, end_date)
        if metrics is not None:
            ledgers = ledgers.union(metrics.filter(F.col("is_new")).select("ledger_id"))
        return ledgers.distinct()
