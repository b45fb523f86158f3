"""Customer and campaign analytics on Spark."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spendlens.plans import analysis, ingestion, merging, refresh
from spendlens.plans.tables import CleanedTables, Warehouse
from spendlens.queries import catalogue
from spendlens.session import build_session
from spendlens.settings import DEFAULTS, Settings
from spendlens.sources.raw import RawFolder
from spendlens.sources.store import MissingTableError, Store
from spendlens.streaming import feeds, jobs

EXIT_OK = 0
EXIT_MISSING_TABLE = 1
EXIT_USAGE = 2
EXIT_REFUSED = 3

_STREAMS = {job.name: job for job in jobs.ALL_JOBS}
_log = logging.getLogger("spendlens")


def _show_result(frame: DataFrame, args: argparse.Namespace) -> int:
    frame.show(args.rows, truncate=False)
    return EXIT_OK


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run all jobs from the raw tables to the marts, resuming a run that stopped."""
    store = Store(spark, args.output)
    statuses = refresh.run_all(RawFolder(spark, args.input), store, args.settings)
    _show_result(refresh.run_summary(store, statuses), args)
    return EXIT_REFUSED if refresh.REFUSED in statuses.values() else EXIT_OK


def _job(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one job of the refresh on what the earlier ones stored."""
    status = refresh.run_job(
        args.name,
        RawFolder(spark, args.input),
        Store(spark, args.output),
        args.settings,
    )
    print(f"{args.name}: {status}")
    return EXIT_REFUSED if status == refresh.REFUSED else EXIT_OK


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Answer one question from raw tables or a loaded warehouse. With --output, also publish the answer as CSV."""
    query = catalogue()[args.name]
    accepted = inspect.signature(query).parameters
    if args.warehouse and "source" not in accepted:
        _log.error("%s reads the raw tables; give it --input", args.name)
        return EXIT_USAGE
    options = {
        name: getattr(args, name) for name in ("settings", "output") if name in accepted
    }
    answer = query(
        spark, Store(spark, args.warehouse) if args.warehouse else args.input, **options
    )
    if args.output:
        store = Store(spark, args.output)
        name = analysis.result_table_name(args.name)
        with store.publish() as out:
            out.replace(name, answer, "csv")
        answer = store.read(name)
    return _show_result(answer, args)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Read INPUT/<dataset>.csv, or all files in INPUT/<dataset>/. OUTPUT can then be any other command's input."""
    with Store(spark, args.output).publish() as out:
        files = ingestion.ingest_folder(
            args.input, args.load_date or args.settings.end, out
        )
    return _show_result(files, args)


def _merge(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge the CSV files in DELIVERY into the clean tables of INPUT that OUTPUT stores."""
    tables = CleanedTables.from_folder(spark, args.input, args.settings)
    lines = ingestion.read_delivery_records(spark, args.delivery)
    return _show_result(
        merging.merge_delivery(lines, tables, Store(spark, args.output)), args
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Update a live result from the feed files in LANDING; INPUT gives customers, merchants and campaigns."""
    static = CleanedTables.from_folder(spark, args.input, args.settings)
    store = Store(spark, args.output)
    if args.name == jobs.AmountAlerts.name:
        job = jobs.AmountAlerts(args.live_from or args.settings.start_of_last(months=6))
        job.calibrate(static, store)
    else:
        job = _STREAMS[args.name]()
    trigger = {"processingTime": args.every} if args.every else {}
    feeds.start(job, args.landing, static, store, **trigger).awaitTermination()
    return _show_result(job.result(store), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run Spark SQL over the warehouse's five tables and rfm_segments."""
    Warehouse(Store(spark, args.output)).register_views()
    return _show_result(spark.sql(args.statement), args)


def _tables(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show one published table, or list all of them with the folders that currently hold them."""
    store = Store(spark, args.output)
    if args.name:
        return _show_result(store.read(args.name), args)
    for name in store.names():
        print(name, *store.locations(name), sep="\t")
    return EXIT_OK


def _settings_file(path: str) -> Settings:
    try:
        return Settings.from_mapping(
            tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spendlens", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *, reads: bool = True, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        if reads:
            source = options.add_mutually_exclusive_group(required=True)
            source.add_argument("--input", help="folder to read from")
            if run is _query:
                source.add_argument(
                    "--warehouse",
                    help="output folder in which a warehouse has been loaded",
                )
            options.add_argument(
                "--settings",
                type=_settings_file,
                default=DEFAULTS,
                help="TOML file of parameters",
            )
        options.add_argument(
            "--output", required=needs_output, help="folder of the published tables"
        )
        options.add_argument(
            "--rows", type=int, default=20, help="rows to print (default: %(default)s)"
        )
        return options

    command(_refresh)
    command(_job).add_argument("name", choices=refresh.JOBS)
    command(_query, needs_output=False).add_argument(
        "name", choices=catalogue(), metavar="NAME", help="%(choices)s"
    )
    command(_ingest).add_argument(
        "--load-date", type=date.fromisoformat, help="default: the end of the window"
    )
    command(_merge).add_argument(
        "--delivery", required=True, help="folder of CSV files, named as for ingest"
    )
    stream = command(_stream)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--landing",
        required=True,
        help="folder with a subfolder of Parquet files for each feed",
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--live-from",
        type=date.fromisoformat,
        help="first day of arrival that can raise an alert",
    )
    command(_sql, reads=False).add_argument("statement")
    command(_tables, reads=False).add_argument("name", nargs="?")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args)
    except MissingTableError as error:
        _log.error("%s", error)
        return EXIT_MISSING_TABLE
    except analysis.UnknownCustomerError as error:
        _log.error("%s", error)
        return EXIT_REFUSED
