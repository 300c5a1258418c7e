"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.dates import current_month
from ledgerloom.plans import calibration, close, cycle, history, ingest, report, resync
from ledgerloom.plans.run import Run
from ledgerloom.queries.catalog import catalog
from ledgerloom.session import build_session
from ledgerloom.settings import DEFAULTS, Settings, load_settings
from ledgerloom.sources.tables import LEDGER_ROWS, InputError
from ledgerloom.streaming import live, synced
from ledgerloom.streaming.job import StreamContext

DATED_JOBS = {
    "calibrate": calibration.calibrate,
    "refresh-threshold": calibration.refresh_threshold,
    "close": close.close_month,
    "renew-goals": close.renew_goals,
    "cycle": cycle.run_cycle,
    "report": report.write_reports,
}
INGEST_JOBS = {
    "ingest-rows": ingest.ingest_rows,
    "ingest-csv": ingest.ingest_csv_exports,
    "import-sheets": ingest.import_sheets,
    "audit": ingest.audit_quality,
}
STREAMS = {
    "transactions": synced.ingest,
    "monthly-balances": synced.monthly_balances,
    "event-thresholds": synced.event_thresholds,
    "low-spend-streaks": synced.low_spend_streaks,
    "large-event-alerts": live.large_event_alerts,
    "daily-spend": live.daily_spend,
    "goal-progress": live.goal_progress,
    "day-patterns": live.day_patterns,
}


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _run_dated(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    run = Run(
        spark,
        args.source,
        args.output,
        args.as_of,
        args.settings,
        args.typed,
        args.resume,
    )
    return DATED_JOBS[args.command](run)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return INGEST_JOBS[args.command](spark, args.source, args.output)


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return history.merge_monthly_totals(
        spark, args.source, args.output, args.first_load_before
    )


def _run_resync(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return resync.resync(
        LEDGER_ROWS.read(spark, args.source), args.output, args.fetch_no
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return history.backfill_closes(spark, args.source, args.output, args.settings)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    context = StreamContext(
        spark,
        args.source,
        args.output,
        args.settings,
        args.files_per_batch,
        args.stored,
    )
    if args.name == "goal-progress":
        job = live.goal_progress(context, current_month(args.as_of))
    else:
        job = STREAMS[args.name](context)
    if args.every is None:
        return job.catch_up()
    job.follow(args.every).awaitTermination()
    return job.table()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = catalog()[args.name]
    use_as_of = args.as_of and "as_of" in inspect.signature(query).parameters
    result_df = (
        query(spark, args.source, args.as_of)
        if use_as_of
        else query(spark, args.source)
    )
    if args.output is None:
        return result_df
    result_df.write.parquet(args.output, mode="errorifexists")
    return spark.read.parquet(args.output)


def _parse_settings_arg(path: str) -> Settings:
    try:
        return load_settings(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ledgerloom", description="Spending analytics for ledgers."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    as_of_kwargs = {
        "type": datetime.fromisoformat,
        "help": "local time of the run: '2025-07-03 06:00'",
    }
    settings_kwargs = {
        "type": _parse_settings_arg,
        "default": DEFAULTS,
        "help": "TOML file of changed rules",
    }
    conf_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "help": "Spark KEY=VALUE",
    }

    def add_command(
        name: str, summary: str, handler: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("--source", required=True, help="folder of the input")
        subparser.add_argument(
            "--output", required=name != "query", help="folder of the results"
        )
        subparser.add_argument(
            "--show", type=int, default=10, help="result rows to print"
        )
        subparser.add_argument("--conf", **conf_kwargs)
        subparser.set_defaults(run=handler)
        return subparser

    for name, job in DATED_JOBS.items():
        subparser = add_command(name, _docstring_summary(job), _run_dated)
        subparser.add_argument("--as-of", required=True, **as_of_kwargs)
        subparser.add_argument("--settings", **settings_kwargs)
        subparser.add_argument(
            "--typed", help="output folder of an ingest, to read instead of cells"
        )
        subparser.add_argument(
            "--resume", action="store_true", help="skip finished tables"
        )

    for name, job in INGEST_JOBS.items():
        add_command(name, _docstring_summary(job), _run_ingest)

    subparser = add_command(
        "merge-totals", _docstring_summary(history.merge_monthly_totals), _run_merge
    )
    subparser.add_argument(
        "--first-load-before", required=True, type=date.fromisoformat
    )

    subparser = add_command("resync", _docstring_summary(resync.resync), _run_resync)
    subparser.add_argument(
        "--fetch-no", required=True, type=int, help="number of the fetch"
    )

    subparser = add_command(
        "backfill", _docstring_summary(history.backfill_closes), _run_backfill
    )
    subparser.add_argument("--settings", **settings_kwargs)

    subparser = add_command(
        "stream", "Run a streaming job over the rows that have arrived.", _run_stream
    )
    subparser.add_argument("name", choices=STREAMS)
    subparser.add_argument("--as-of", **as_of_kwargs)
    subparser.add_argument("--settings", **settings_kwargs)
    subparser.add_argument(
        "--stored", help="output folder of the batch jobs, to take sheets from"
    )
    subparser.add_argument(
        "--files-per-batch", type=int, help="largest batch, in input files"
    )
    subparser.add_argument(
        "--every", help="keep running with a batch this often: '5 minutes'"
    )

    subparser = add_command("query", "Compute one named result.", _run_query)
    subparser.add_argument(
        "name", choices=catalog(), metavar="name", help="see the command `list`"
    )
    subparser.add_argument("--as-of", **as_of_kwargs)

    subparsers.add_parser("list", help="List the named results.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in catalog().items():
            print(f"{name:32}{_docstring_summary(query)}")
        return 0
    if args.command == "stream" and args.name == "goal-progress" and args.as_of is None:
        parser.error("goal-progress needs --as-of to know the month")

    try:
        result_df = args.run(build_session(options=dict(args.conf)), args)
    except InputError as error:
        print(f"ledgerloom: {error}", file=sys.stderr)
        return 1
    if args.show > 0:
        result_df.show(args.show)
    return 0
