"""The command line: ``python -m feedloom <command>``, or the same through spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators.service_day import ServiceDay
from feedloom.plans import coverage, legacy, outputs
from feedloom.plans.backfill import backfill
from feedloom.plans.catalog import fetch_catalog
from feedloom.plans.daily import run_daily
from feedloom.plans.editions import FeedStore
from feedloom.plans.progress import DEFAULT_BATCHES
from feedloom.plans.releases import ReleaseStore
from feedloom.plans.report import run_network_report
from feedloom.queries.directory import TOPICS, get_all_queries, get_topic_queries
from feedloom.schemas import STORED_SCHEMAS
from feedloom.session import build_session
from feedloom.sources.catalog import read_catalog_pages
from feedloom.sources.csv_files import read_registry
from feedloom.sources.folder import DataFolder
from feedloom.sources.tables import read_feeds, read_stored_table
from feedloom.sources.transports import Web
from feedloom.streaming.archives import ingest_archives
from feedloom.streaming.catalog import CurrentResources
from feedloom.streaming.downloads import DownloadWindows
from feedloom.streaming.frequency import RunningPeakFrequency
from feedloom.streaming.inbox import drain, read_inbox

# The streaming jobs, and the table whose rows arrive in the inbox of each.
STREAM_INPUTS = {
    "archives": "feed_archives",
    "catalog": "catalog_docs",
    "downloads": "feed_archives",
    "frequency": "stop_times",
}


def _load_catalog_pages(
    folder: DataFolder, options: argparse.Namespace
) -> DataFrame | None:
    if options.catalog_url:
        return fetch_catalog(folder, options.date, options.catalog_url, Web(timeout=60))
    return (
        read_catalog_pages(folder.spark, options.catalog_pages, options.date)
        if options.catalog_pages
        else None
    )


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Download and process a date's feeds into the national table. Started again, it skips finished feeds."""
    folder = DataFolder(
        spark, options.data_dir, legacy.SECTION if options.legacy else None
    )
    (legacy.run_legacy if options.legacy else run_daily)(
        folder,
        options.date,
        catalog_docs=_load_catalog_pages(folder, options),
        transport=None if options.offline else Web(per_host=options.per_host),
        redownload=options.redownload,
        batches=options.batches,
    )
    folder.read(outputs.RUN_SUMMARY, options.date).orderBy("n_feeds").show(
        50, truncate=False
    )


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the network report of a date that has been run."""
    folder = DataFolder(spark, options.data_dir)
    n_rows = run_network_report(folder, options.date).count()
    print(f"{n_rows} resources in {folder.path(outputs.NETWORK_REPORT, options.date)}")


def audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the catalogue, download the regional aggregates and list the authorities they miss."""
    folder = DataFolder(spark, options.data_dir)
    documents = _load_catalog_pages(folder, options)
    if documents is None:
        raise FileNotFoundError(
            "The audit needs a catalogue: give --catalog-pages or a --catalog-url that answers."
        )
    coverage.export_catalogs(
        folder, options.date, documents, read_registry(spark, options.registry)
    )
    if not options.offline:
        coverage.download_aggregates(
            folder, options.date, Web(per_host=options.per_host)
        )
    coverage.run_coverage_audit(folder, options.date, documents)
    folder.read(outputs.MISSING_BY_REGION, options.date).orderBy(
        "scope", "region"
    ).show(50, truncate=False)


def rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the national table of every date in a stored table of archives."""
    national = backfill(
        DataFolder(spark, options.data_dir),
        read_stored_table(spark, options.tables, "feed_archives"),
    )
    national.groupBy("date_extraction").count().orderBy("date_extraction").show(
        truncate=False
    )


def release(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the stored timetable tables, then one whole version of them for each new day of archives."""
    releases = ReleaseStore(spark, f"{options.data_dir}/{outputs.RELEASES}")
    releases.load(read_feeds(spark, options.tables))
    releases.publish_all(read_stored_table(spark, options.tables, "feed_archives"))
    print(f"Version {releases.log.version().number} is current in {releases.log.root}")


def expire(spark: SparkSession, options: argparse.Namespace) -> None:
    """Make old versions unreadable, and list the folders that can then be deleted, one per line."""
    folders = [
        DataFolder(spark, options.data_dir, section)
        for section in (None, legacy.SECTION)
    ]
    logs = [folder.versions(day) for folder in folders for day in folder.dates()]
    for log in [
        *logs,
        ReleaseStore(spark, f"{options.data_dir}/{outputs.RELEASES}").log,
    ]:
        for path in log.expire(options.keep_versions).left:
            print(path)


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a saved table current from Parquet files that arrive in a folder."""
    arriving = read_inbox(
        spark, options.inbox, STORED_SCHEMAS[STREAM_INPUTS[options.job]]
    )
    if options.job == "archives":
        job = ingest_archives(FeedStore(spark, options.target), arriving)
    elif options.job == "frequency":
        day = ServiceDay(read_feeds(spark, options.tables), options.date)
        job = RunningPeakFrequency(day, f"{options.target}/{options.date}").job(
            arriving
        )
    else:
        job = (CurrentResources if options.job == "catalog" else DownloadWindows)(
            spark, options.target
        ).job(arriving)
    if options.every:
        job.trigger(processingTime=options.every).start().awaitTermination()
    else:
        drain(job)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one query over a folder of stored tables."""
    function = get_all_queries()[options.name]
    given = {"run_date": options.date, "data_dir": options.data_dir}
    accepted = inspect.signature(function).parameters
    result = function(
        spark,
        options.tables,
        **{name: given[name] for name in accepted if given.get(name)},
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def list_queries() -> None:
    """List the queries."""
    for topic in TOPICS:
        print(topic)
        for name, function in get_topic_queries(topic).items():
            print(f"  {name}: {inspect.getdoc(function)}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "feedloom", description="National tables from many GTFS feeds."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    commands = parser.add_subparsers(required=True)

    def command(action, name: str | None = None) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name or action.__name__, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    on = {
        action: command(action)
        for action in [run, report, audit, rebuild, release, expire, stream, query]
    }
    command(list_queries, "queries")

    for action in [run, report, audit, rebuild, release, expire]:
        on[action].add_argument(
            "--data-dir", required=True, help="shared folder of archives and results"
        )
    for action in [run, report, audit, stream]:
        on[action].add_argument(
            "--date",
            type=date.fromisoformat,
            default=date.today(),
            help="default: today",
        )
    for action in [run, audit]:
        source = on[action].add_mutually_exclusive_group()
        source.add_argument(
            "--catalog-url",
            action="append",
            help="address of the catalogue; repeat per page",
        )
        source.add_argument(
            "--catalog-pages", help="file or folder of catalogue pages saved earlier"
        )
        on[action].add_argument(
            "--offline", action="store_true", help="download no archive"
        )
        on[action].add_argument(
            "--per-host",
            type=int,
            default=Web.per_host,
            help="downloads at once from one host",
        )
    for action in [rebuild, release, stream, query]:
        on[action].add_argument(
            "--tables",
            required=action is not stream,
            help="folder of stored Parquet tables",
        )

    on[run].add_argument(
        "--redownload",
        action="store_true",
        help="fetch archives that have landed already",
    )
    on[run].add_argument(
        "--batches",
        type=int,
        default=DEFAULT_BATCHES,
        help="commit the feeds in this many steps or more",
    )
    on[run].add_argument(
        "--legacy",
        action="store_true",
        help="apply the original rules, in the subfolder legacy",
    )

    on[audit].add_argument(
        "--registry",
        required=True,
        help="the registry of transport authorities, as CSV",
    )

    on[expire].add_argument(
        "--keep-versions", type=int, default=2, help="of each date, and of the releases"
    )

    on[stream].add_argument("job", choices=STREAM_INPUTS)
    on[stream].add_argument(
        "--inbox", required=True, help="folder in which files arrive"
    )
    on[stream].add_argument(
        "--target", required=True, help="folder for the job's checkpoint and tables"
    )
    on[stream].add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )

    on[query].add_argument(
        "name", choices=get_all_queries(), metavar="name", help='see "feedloom queries"'
    )
    on[query].add_argument(
        "--date", type=date.fromisoformat, help="run date, for queries that have one"
    )
    on[query].add_argument(
        "--data-dir", help="where a query that stands for a job saves its tables"
    )
    on[query].add_argument(
        "--output", help="new folder for the result as Parquet; default: show some rows"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(arguments)
    if options.action is list_queries:
        return list_queries()
    if options.action is stream and options.job == "frequency" and not options.tables:
        parser.error("the frequency job needs --tables")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("feedloom").setLevel(logging.INFO)
    try:
        options.action(build_session(options.master), options)
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from error
