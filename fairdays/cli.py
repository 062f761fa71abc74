"""Command-line interface. Exits with 1 if any run date fails, so schedulers can detect it."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from fairdays.options import DailyOptions
from fairdays.plans import (
    archive,
    daily,
    exchange,
    history,
    inspection,
    reporting,
    runs,
    star,
)
from fairdays.plans.runs import RunReport
from fairdays.queries import catalog
from fairdays.reports.travel import COMPARED_YEARS
from fairdays.runtime import build_session
from fairdays.schemas import FRENCH_HEADERS
from fairdays.sources import csv_files
from fairdays.sources.landing import Landing, read_archive
from fairdays.sources.warehouse import Warehouse
from fairdays.streaming import loaders, monitors

STREAMS = {
    job.name: job
    for job in (
        loaders.HistoryStream,
        loaders.DailyFileStream,
        loaders.StarStream,
        monitors.BestMonthsStream,
        monitors.CityStatusStream,
        monitors.FetchHealthStream,
    )
}

DAILY_OPTIONS = {
    f"--{name.replace('_', '-')}": {
        "type": str if default is None else type(default),
        "help": f"by default as saved with the warehouse, or else {default}",
    }
    for name, default in DailyOptions().as_dict().items()
}

OPTIONS = {
    "--data": {"required": True, "help": "the landing folder"},
    "--warehouse": {"required": True, "help": "the root folder of the stored tables"},
    "--input": {"required": True, "help": "the file or folder to read"},
    "--output": {"required": True, "help": "the folder to overwrite"},
    "--save-to": {
        "help": "a new folder for the result as Parquet; without it, rows are shown"
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the extraction time; by default, now",
    },
    "--run-date": {"type": date.fromisoformat, "required": True},
    "--run-dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "by default, all runs",
    },
    "--until": {
        "choices": [step.name.lower() for step in daily.Step],
        "default": "mark",
    },
    **DAILY_OPTIONS,
    "--history": {"required": True, "help": "the history as a CSV file or folder"},
    "--years": {
        "type": int,
        "nargs": 2,
        "default": COMPARED_YEARS,
        "help": "the years to compare",
    },
    "--keep-forecasts": {
        "action": "store_true",
        "help": "also use the stored forecast runs",
    },
    "--french": {
        "dest": "headers",
        "action": "store_const",
        "const": FRENCH_HEADERS,
        "help": "use the French column names",
    },
    "--every": {
        "help": "keep running, with a batch every so often, such as '5 minutes'"
    },
    "--files-per-batch": {"type": int, "help": "the most files to take in at once"},
    "stream": {"choices": sorted(STREAMS)},
    "query": {"choices": sorted(catalog()), "metavar": "query"},
}


@dataclass(frozen=True)
class Call:
    """The Spark session and parsed arguments passed to a command."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def landing(self) -> Landing:
        return Landing(self.spark, self.args.data)

    @property
    def warehouse(self) -> Warehouse:
        saved_options, cli_args = Warehouse(
            self.spark, self.args.warehouse
        ).options, vars(self.args)
        overrides = {
            name: cli_args[name]
            for name in saved_options.as_dict()
            if cli_args.get(name) is not None
        }
        return Warehouse(
            self.spark, self.args.warehouse, saved_options.changed(**overrides)
        )


Command = Callable[[Call], RunReport | None]
COMMANDS: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand that accepts the named ``OPTIONS``."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = options
        return handler

    return register


@command("--input", "--output")
def consolidate_archive(call: Call) -> None:
    """Combine a directory of archive downloads into one CSV archive."""
    archive.consolidate_downloads(
        csv_files.read_lines(call.spark, call.args.input), call.args.output
    )


@command("--input", "--warehouse", "--as-of")
def convert_archive(call: Call) -> None:
    """Write the archive as raw observations."""
    archive.write_raw_archive(
        read_archive(call.spark, call.args.input), call.warehouse, call.args.as_of
    )


@command("--input", "--warehouse", "--as-of")
def init_archive(call: Call) -> None:
    """Convert, clean and score the archive."""
    archive.write_scored_archive(
        read_archive(call.spark, call.args.input), call.warehouse, call.args.as_of
    )


@command("--input", "--warehouse", "--as-of")
def backfill_archive(call: Call) -> None:
    """Backfill the history and star schema from an archive download; daily rows take precedence."""
    archive.backfill(
        read_archive(call.spark, call.args.input), call.warehouse, call.args.as_of
    )


@command("--data", "--warehouse", "--run-date", "--until", *DAILY_OPTIONS)
def daily_run(call: Call) -> RunReport:
    """Load one run date's forecasts into the history and star schema."""
    last_step = daily.Step[call.args.until.upper()]
    return daily.run_daily(call.landing, call.warehouse, call.args.run_date, last_step)


@command("--data", "--warehouse", "--run-date", *DAILY_OPTIONS)
def recalibrate(call: Call) -> RunReport:
    """Run with new options, convert and rescore all stored rows, and save the options."""
    return daily.recalibrate(call.landing, call.warehouse, call.args.run_date)


@command("--data", "--warehouse", *DAILY_OPTIONS)
def catch_up(call: Call) -> RunReport:
    """Load every landed forecast run into the history."""
    return daily.catch_up(call.landing, call.warehouse)


@command("--data", "--warehouse", "--as-of", "--keep-forecasts")
def rebuild(call: Call) -> RunReport:
    """Rebuild the history and star schema from the archive and the daily files."""
    return daily.rebuild(
        call.landing, call.warehouse, call.args.as_of, call.args.keep_forecasts
    )


@command("--data", "--warehouse", "--run-dates", *DAILY_OPTIONS)
def extract(call: Call) -> RunReport:
    """Aggregate landed forecasts into raw observations and score them."""
    args = call.args
    landing = call.landing
    warehouse = call.warehouse
    responses_df = landing.forecasts(args.run_dates)
    expected_dates = args.run_dates or ()
    report = runs.extract_forecasts(
        landing.geocodes(), responses_df, warehouse, expected_dates
    )
    runs.score_raw_runs(warehouse, report.succeeded)
    return report


@command("--data", "--warehouse", "--run-dates", "--time-pattern")
def clean_files(call: Call) -> RunReport:
    """Score the daily CSV files."""
    run_dates = call.args.run_dates
    files_df = call.landing.daily_files(run_dates)
    return runs.clean_daily_files(files_df, call.warehouse, run_dates or ())


@command("--data", "--warehouse", "--time-pattern")
def score(call: Call) -> None:
    """Score the landed observations and copy rows that fail validation to the quarantine table."""
    observations_df = call.landing.observations()
    runs.score_observations(observations_df, call.warehouse)
    runs.quarantine_invalid_rows(observations_df, call.warehouse)


@command("--warehouse", "--run-dates")
def merge(call: Call) -> None:
    """Merge scored runs into the history table, creating it if it does not exist."""
    history.merge_runs(call.warehouse, call.args.run_dates)


@command("--warehouse", "--output", "--run-dates")
def export_runs(call: Call) -> None:
    """Export scored runs as one CSV per run date."""
    exchange.export_runs(call.warehouse, call.args.output, call.args.run_dates)


@command("--input", "--warehouse", "--run-dates")
def merge_files(call: Call) -> None:
    """Merge CSV exports of scored runs into the history."""
    exchange.merge_run_files(call.warehouse, call.args.input, call.args.run_dates)


@command("--warehouse")
def load_star(call: Call) -> None:
    """Load history rows newer than the saved watermark into the star schema."""
    star.load_star(call.warehouse)


@command("--warehouse", "--run-dates")
def refresh_facts(call: Call) -> None:
    """Upsert the selected runs' late-arriving and corrected history rows into the fact table."""
    run_date = col("run_date")
    requested_dates = call.args.run_dates
    run_filter = (
        run_date.isin(requested_dates) if requested_dates else run_date.isNotNull()
    )
    star.refresh_facts(call.warehouse, call.warehouse.history.read().filter(run_filter))


@command("--input", "--warehouse")
def report_archive(call: Call) -> None:
    """Write the exploratory reports for the archive."""
    archive_df = read_archive(call.spark, call.args.input)
    reporting.write_archive_reports(archive_df, call.warehouse)["summary"].show()


@command("--warehouse")
def report_history(call: Call) -> None:
    """Write the data profile and travel reports for the history."""
    reporting.write_history_reports(call.warehouse.history.read(), call.warehouse)[
        "summary"
    ].show()


@command("--warehouse")
def refresh_indicators(call: Call) -> None:
    """Refresh the monthly comfort indicators."""
    reporting.refresh_indicators(call.warehouse)


@command("--warehouse", "--years")
def refresh_dashboard(call: Call) -> None:
    """Refresh the four dashboard reports from the star schema."""
    reporting.refresh_dashboard(call.warehouse, tuple(call.args.years))


@command("--warehouse")
def check(call: Call) -> None:
    """Show table sizes and months with out-of-sync facts, and fail on a dangling foreign key."""
    warehouse = call.warehouse
    inspection.table_status(warehouse).show()
    drift_df = inspection.star_drift(warehouse.history.read(), warehouse.star())
    drift_df.filter("missing + stale + orphaned > 0").orderBy("year", "month").show(
        1000
    )
    star.check_referential_integrity(warehouse)


@command("--warehouse", "--output", "--french")
def export_history(call: Call) -> None:
    """Export the history as CSV in chronological order."""
    exchange.export_history(
        call.warehouse.history.read(), call.args.output, call.args.headers
    )


@command("--warehouse", "--output", "--french")
def export_star(call: Call) -> None:
    """Export the fact and dimension tables as CSV, and the load state as JSON."""
    exchange.export_star(call.warehouse, call.args.output, call.args.headers)


@command("--input", "--warehouse", "--french")
def import_history(call: Call) -> None:
    """Overwrite the history from a CSV export."""
    exchange.import_history(call.warehouse, call.args.input, call.args.headers)


@command("--input", "--warehouse", "--french")
def import_star(call: Call) -> None:
    """Overwrite the star schema from a CSV export, preserving the exported ids."""
    exchange.import_star(call.warehouse, call.args.input, call.args.headers)


@command("--history", "--input", "--warehouse", "--french")
def take_over(call: Call) -> None:
    """Overwrite the history, star schema and watermark from a CSV-based warehouse."""
    exchange.take_over(
        call.warehouse, call.args.history, call.args.input, call.args.headers
    )


@command("stream", "--input", "--warehouse", "--every", "--files-per-batch")
def stream(call: Call) -> None:
    """Run a streaming job over the Parquet files that arrive in a directory."""
    job = STREAMS[call.args.stream](call.warehouse)
    stream_df = job.watch(call.args.input, call.args.files_per_batch)
    job.start(stream_df, call.args.every).awaitTermination()


@command("--input", "--data", "--warehouse", "--every", "--files-per-batch")
def stream_forecasts(call: Call) -> None:
    """Aggregate forecast responses as they arrive in a directory."""
    job = loaders.ForecastStream(call.warehouse, call.landing)
    stream_df = job.watch(call.args.input, call.args.files_per_batch)
    job.start(stream_df, call.args.every).awaitTermination()


@command("--input", "--warehouse", "--every", "--files-per-batch")
def stream_folders(call: Call) -> None:
    """Merge CSV files into the history as they arrive in run-date directories."""
    files_df = csv_files.watch_run_folders(
        call.spark, call.args.input, call.args.files_per_batch
    )
    loaders.DailyFileStream(call.warehouse).start(
        files_df, call.args.every
    ).awaitTermination()


@command("query", "--data", "--save-to")
def query(call: Call) -> None:
    """Run a named query over a landing directory."""
    result_df = catalog()[call.args.query](call.spark, call.args.data)
    if call.args.save_to:
        result_df.write.parquet(call.args.save_to)
    else:
        result_df.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="fairdays", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(function=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fairdays").setLevel(logging.INFO)
    report = args.function(Call(spark or build_session(), args))
    return 1 if report and report.failed else 0
