"""Run Curbstone's jobs from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from curbstone import catalog
from curbstone.cleaning.prepare import CORRECTED, LEGACY, YEARS, prepare
from curbstone.models.classifiers import CANDIDATES, Classifier
from curbstone.models.examples import Examples, select_usable_tickets
from curbstone.plans import analysis, editions, loading, publishing
from curbstone.schema import TICKET_FEED
from curbstone.session import build_session
from curbstone.sources.calendars import holiday_calendar
from curbstone.sources.extracts import read_extracts, write_csv
from curbstone.sources.feed import stream_deliveries
from curbstone.sources.scratch import temporary_scratch
from curbstone.streaming import counts, expiry, extracts, runs, tickets

SHOWN_ROWS = 40

STREAMS = {
    "prepare": tickets.prepared_deliveries,
    "merge": tickets.merged_tickets,
    "predict": tickets.county_predictions,
    "hourly-counts": counts.hourly_counts,
    "top-codes": counts.top_codes,
    "holiday-counts": counts.holiday_counts,
    "arrival-lag": counts.arrival_lag,
    "expired-percent": expiry.expired_percent,
    "vehicle-runs": runs.vehicle_runs,
}

# How to open what a streaming job needs besides the feed, from the path given with --using.
STREAM_INPUTS = {
    "merge": lambda spark, path: loading.ticket_table(spark, path).read(),
    "predict": Classifier.load,
    "holiday-counts": lambda spark, path: holiday_calendar(spark.read.parquet(path)),
}


def analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the whole analysis on CSV extracts, or finish a run that was stopped."""
    _show(
        analysis.run_analysis(
            spark, args.extracts, args.output, args.years, args.reading
        )
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV extracts into a stored ticket table, in place of what it holds."""
    loading.load(loading.ticket_table(spark, args.table), args.extracts)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace one fiscal year of a stored ticket table by newly downloaded CSV extracts."""
    download = read_extracts(spark, args.extracts)
    loading.refresh(loading.ticket_table(spark, args.table), download, args.fiscal_year)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the standard reports on a stored ticket table."""
    reports = publishing.publish(
        loading.ticket_table(spark, args.table).read(),
        args.output,
        args.years,
        args.reading,
    )
    _show(publishing.summarise(reports))


def update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the reports on a stored ticket table up to date with a folder of deliveries, and show what changed."""
    batch = spark.read.schema(TICKET_FEED).parquet(args.deliveries)
    _show(
        editions.update_reports(
            loading.ticket_table(spark, args.table).read(),
            [batch],
            args.output,
            args.years,
        )
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a county classifier on a stored ticket table and save it to a new folder."""
    usable = select_usable_tickets(
        prepare(loading.ticket_table(spark, args.table).read(), args.years)
    )
    CANDIDATES[args.model](Examples.of(usable).for_training()).save(spark, args.output)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the CSV extracts that have landed since the last run."""
    extracts.extract_loader(spark, args.landing, args.output).catch_up()


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a streaming job's result with the deliveries that have arrived since its last run."""
    other_input = [STREAM_INPUTS[args.job](spark, args.using)] if args.using else []
    job = STREAMS[args.job](
        stream_deliveries(spark, args.inbox), args.output, *other_input
    )
    if args.every:
        job.start(processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()
        _show(job.result())


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of Parquet tables, and show or write its result."""
    result = catalog.get_all_queries()[args.name](spark, args.data)
    if args.output is None:
        _show(result)
    elif args.format == "csv":
        write_csv(result, args.output)
    else:
        result.write.save(args.output, args.format)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "stream" and bool(args.using) != (args.job in STREAM_INPUTS):
        parser.error(
            f"--using goes with exactly these jobs: {', '.join(STREAM_INPUTS)}"
        )
    if args.command == "list":
        _list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("curbstone").setLevel(logging.INFO)
    spark = build_session(f"curbstone {args.command}")
    with temporary_scratch(spark):
        args.run(spark, args)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="curbstone", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add(
        run: Callable[[SparkSession, argparse.Namespace], None], *folders: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for folder in folders:
            command.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return command

    analysing = add(analyse, "extracts", "output")
    add(load, "extracts", "table")
    add(refresh, "extracts", "table").add_argument(
        "--fiscal-year", type=int, required=True
    )
    reporting = add(publish, "table", "output")
    updating = add(update, "table", "deliveries", "output")
    training = add(train, "table", "output")
    training.add_argument("model", choices=CANDIDATES)
    for command in (analysing, reporting, updating, training):
        command.add_argument(
            "--years",
            type=int,
            nargs="+",
            default=YEARS,
            help="the years of issue to cover",
        )
    for command in (analysing, reporting):
        command.set_defaults(reading=CORRECTED)
        command.add_argument(
            "--legacy",
            dest="reading",
            action="store_const",
            const=LEGACY,
            help="give older figures",
        )
    add(ingest, "landing", "output")

    streams = add(stream, "inbox", "output")
    streams.add_argument("job", choices=STREAMS)
    streams.add_argument(
        "--using", metavar="PATH", help="the job's ticket table, classifier or holidays"
    )
    streams.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, with a batch every "5 minutes", say',
    )

    queries = add(query, "data")
    queries.add_argument("name", choices=catalog.get_all_queries(), metavar="NAME")
    queries.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the whole result"
    )
    queries.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )

    commands.add_parser("list", help="List the named queries.")
    return parser


def _list_queries() -> None:
    for package in catalog.PACKAGES:
        print(package)
        for name, function in catalog.get_package_queries(package).items():
            print(f"  {name:28}{inspect.getdoc(function).splitlines()[0]}")


def _show(result: DataFrame) -> None:
    result.show(SHOWN_ROWS, truncate=60)
