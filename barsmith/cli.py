"""The command line: one subcommand per job, and ``query`` for every ready-made query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from barsmith.jobs import transfer
from barsmith.jobs.build import build_and_check, build_report, check_core
from barsmith.jobs.daily import run_daily
from barsmith.jobs.id_merge import merge_ids
from barsmith.jobs.ingest import ingest_all, ingest_files
from barsmith.jobs.maintenance import compact_raw_prices
from barsmith.jobs.refresh import IncrementalGolden
from barsmith.jobs.resume import ingest_new_loads, get_unresolved_rejections
from barsmith.jobs.setup import ensure_tables
from barsmith.jobs.transfer import IMPORTABLE_TABLES, import_tables
from barsmith.jobs.withdrawal import read_changed_rows, withdraw_loads
from barsmith.operators.feeds import FEEDS, feeds_with_lookback
from barsmith.plans.catalog import all_queries
from barsmith.plans.inputs import Inputs
from barsmith.schemas import LANDED_RESPONSES, REGISTRY
from barsmith.session import build_session
from barsmith.sources.core_store import CoreStore
from barsmith.sources.database import Database
from barsmith.sources.settings import Settings, load_settings
from barsmith.sources.tables import read_table
from barsmith.streaming.actions import ActionNotifier
from barsmith.streaming.fetches import FailureEpisodes, FeedHealth, RetryPairing
from barsmith.streaming.ingest import StreamingIngest
from barsmith.streaming.prices import LiveGolden, QuoteBoard
from barsmith.streaming.quality import QualityMonitor
from barsmith.streaming.runner import await_all

_LIVE_TABLES = (
    "golden",
    "quotes",
    "quality",
    "actions",
    "health",
    "failures",
    "retries",
)


class Commands:
    """The subcommands. Each returns whether it fully succeeded."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self._spark = spark
        self._args = args
        self._landing = args.landing or args.data
        self._raw = args.raw or args.data
        self._core = args.core or args.data
        self._settings = (
            load_settings(spark, args.settings) if args.settings else Settings()
        )
        self._feeds = feeds_with_lookback(self._settings.lookback_years)

    def setup(self) -> bool:
        """Create the raw and core tables that are absent."""
        created = ensure_tables(self._spark, self._raw, self._core)
        print("created:", ", ".join(created) or "nothing")
        return True

    def ingest(self) -> bool:
        """Append all landed payloads to the raw tables."""
        return _print_ingest_report(
            ingest_all(
                self._spark, self._landing, self._raw, self._feeds, self._registry()
            )
        )

    def catch_up(self) -> bool:
        """Append the landed payloads that are not stored yet; safe to stop and repeat."""
        stored = ingest_new_loads(
            self._spark, self._landing, self._raw, self._feeds, self._registry()
        )
        for feed, loads in stored.items():
            print(f"{feed}: stored loads {loads}")
        return True

    def rejections(self) -> bool:
        """Show the latest rejected payloads, with the vendor's message or the first bad value."""
        rejected = get_unresolved_rejections(self._spark, self._raw)
        rejected.orderBy("ingest_seq", "payload_id", ascending=False).show(
            50, truncate=80
        )
        return True

    def ingest_files(self) -> bool:
        """Append one feed from a folder of downloaded files."""
        feed = next(feed for feed in self._feeds if feed.name == self._args.feed)
        rows = ingest_files(
            self._spark, feed, self._args.folder, self._registry(), self._raw
        )
        print(f"{feed.name}: appended {rows} rows")
        return True

    def stream(self) -> bool:
        """Append payloads as they land, each exactly once."""
        job = StreamingIngest(self._spark, self._raw, self._registry(), self._feeds)
        await_all(job.start(self._landing, self._args.every))
        job.log_rejections()
        return True

    def build(self) -> bool:
        """Refresh the core tables from the raw tables, then check them."""
        build, findings = build_and_check(
            self._spark, self._raw, self._core, self._settings.priority, self._args.full
        )
        build_report(CoreStore(self._spark, self._core), build).show(truncate=False)
        _print_findings(findings)
        return build.committed

    def check(self) -> bool:
        """Run the quality checks on the published prices. Findings are advice, not failure."""
        _print_findings(check_core(CoreStore(self._spark, self._core)))
        return True

    def daily(self) -> bool:
        """Set up, ingest, build and check in one go."""
        run = run_daily(
            self._spark,
            self._landing,
            self._raw,
            self._core,
            self._feeds,
            self._settings.priority,
            self._registry(),
            self._args.new_only,
        )
        all_ingested = _print_ingest_report(run.ingested)
        _print_findings(run.findings)
        return all_ingested and run.build.committed

    def withdraw(self) -> bool:
        """Take loads out of the raw and core tables, and show the core rows that change."""
        core = CoreStore(self._spark, self._core)
        self._report(
            read_changed_rows(core, withdraw_loads(self._raw, core, self._args.loads))
        )
        return True

    def merge_ids(self) -> bool:
        """Fold ids that share a vendor symbol into one, throughout the core tables."""
        core = CoreStore(self._spark, self._core)
        record = merge_ids(self._registry(), core, self._settings.priority)
        print("mapping and displaced rows:", record)
        return True

    def refresh(self) -> bool:
        """Bring a separate golden table up to date from the loads that it has not seen."""
        golden = IncrementalGolden(self._spark, self._args.out, self._settings.priority)
        print("at refresh", golden.refresh(Inputs(self._spark, self._raw).raw_bars()))
        return True

    def compact(self) -> bool:
        """Write the raw price tables with identical redeliveries folded into one row."""
        for vendor, rows in compact_raw_prices(
            self._spark, self._raw, self._args.out
        ).items():
            print(f"{vendor}: {rows.count()} rows")
        return True

    def watch(self) -> bool:
        """Keep a live table current from arriving raw rows or responses, then show it."""
        spark = self._spark
        out = self._args.out
        priority = self._settings.priority
        job = {
            "golden": LiveGolden(spark, out, priority),
            "quotes": QuoteBoard(spark, out, priority),
            "quality": QualityMonitor(spark, out),
            "actions": ActionNotifier(spark, out, CoreStore(spark, self._core)),
            "health": FeedHealth(spark, out),
            "failures": FailureEpisodes(spark, out),
            "retries": RetryPairing(spark, out),
        }[self._args.table]
        source = (
            self._landing if job.inputs[0].name == LANDED_RESPONSES.name else self._raw
        )
        job.start(source, self._args.every).awaitTermination()
        job.read().show(truncate=False)
        return True

    def superseded(self) -> bool:
        """List the folders that the latest releases no longer need. Nothing is deleted."""
        for folder in CoreStore(self._spark, self._core).superseded(self._args.keep):
            print(folder)
        return True

    def export(self) -> bool:
        """Merge the core tables into the database that spark.barsmith.jdbc.url names."""
        core = CoreStore(self._spark, self._core)
        return _print_row_counts(
            "changed", transfer.export_core(core, self._database(), self._args.schema)
        )

    def export_raw(self) -> bool:
        """Append the raw feed tables to that database."""
        target = self._database(), self._args.schema
        return _print_row_counts(
            "appended", transfer.export_raw(self._spark, self._raw, *target)
        )

    def ingest_database(self) -> bool:
        """Append all landed payloads to the raw tables of that database."""
        target = self._database(), self._args.schema
        appended = transfer.ingest_into_database(
            self._landing, self._registry(), self._raw, *target, self._feeds
        )
        return _print_row_counts("appended", appended)

    def build_database(self) -> bool:
        """Refresh the core tables of that database from the raw tables of the folder."""
        changed = transfer.refresh_database(
            self._spark,
            self._raw,
            self._database(),
            self._args.schema,
            self._settings.priority,
        )
        return changed is not None and _print_row_counts("changed", changed)

    def import_tables(self) -> bool:
        """Take over raw and core tables from the database that spark.barsmith.jdbc.url names."""
        core = CoreStore(self._spark, self._core)
        schema = self._args.schema
        tables = [
            table for table in IMPORTABLE_TABLES if table.name in self._args.tables
        ]
        for name, rows in import_tables(
            self._database(), schema, self._raw, core, tables
        ).items():
            print(f"{name}: imported {rows} rows")
        return True

    def query(self) -> bool:
        """Run a ready-made query on the data folder."""
        self._report(all_queries()[self._args.name](self._spark, self._args.data))
        return True

    def _report(self, result: DataFrame) -> None:
        if self._args.out:
            result.write.parquet(self._args.out)
        else:
            result.show(truncate=False)

    def _database(self) -> Database:
        database = Database.from_session(self._spark)
        if database is None:
            raise SystemExit("set spark.barsmith.jdbc.url to the database to use")
        return database

    def _registry(self) -> DataFrame:
        if self._settings.instruments:
            return self._settings.registry(self._spark)
        return read_table(self._spark, self._landing, REGISTRY)


def _print_ingest_report(report: DataFrame) -> bool:
    report.show(truncate=False)
    return report.filter("status = 'failed'").isEmpty()


def _print_row_counts(verb: str, counts: dict[str, int | None]) -> bool:
    for name, rows in counts.items():
        print(f"{name}: failed" if rows is None else f"{name}: {verb} {rows} rows")
    return None not in counts.values()


def _print_findings(findings: DataFrame) -> None:
    print("\n".join(row.message for row in findings.collect()) or "no findings")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barsmith")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("queries", help="List the ready-made queries.")

    def command(method: Callable[[Commands], bool]) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            method.__name__.replace("_", "-"), help=method.__doc__
        )
        sub.set_defaults(method=method)
        sub.add_argument("data", help="the folder that holds the tables")
        for layer in ("landing", "raw", "core"):
            sub.add_argument(
                f"--{layer}", help=f"another folder for the {layer} tables"
            )
        sub.add_argument(
            "--settings", help="YAML file of instruments, vendor order and lookback"
        )
        sub.add_argument(
            "--conf", action="append", default=[], help="a Spark setting, KEY=VALUE"
        )
        return sub

    for plain in ("setup", "ingest", "catch_up", "rejections", "check", "merge_ids"):
        command(getattr(Commands, plain))
    command(Commands.daily).add_argument(
        "--new-only",
        action="store_true",
        help="ingest like catch-up, skipping stored payloads",
    )
    command(Commands.build).add_argument(
        "--full",
        action="store_true",
        help="rank all raw bars, not just those of touched keys",
    )
    files = command(Commands.ingest_files)
    files.add_argument("feed", choices=[feed.name for feed in FEEDS])
    files.add_argument("folder", help="the feed's folder of downloaded files")
    watch = command(Commands.watch)
    watch.add_argument("table", choices=_LIVE_TABLES)
    for writer in (watch, command(Commands.refresh), command(Commands.compact)):
        writer.add_argument("out", help="the folder to write to")
    for stream in (watch, command(Commands.stream)):
        stream.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    command(Commands.superseded).add_argument(
        "--keep", type=int, default=2, help="releases"
    )
    importer = command(Commands.import_tables)
    names = [table.name for table in IMPORTABLE_TABLES]
    importer.add_argument(
        "--tables", nargs="+", choices=names, default=names, metavar="TABLE"
    )
    exporters = ("export", "export_raw", "ingest_database", "build_database")
    for mover in (importer, *(command(getattr(Commands, name)) for name in exporters)):
        mover.add_argument("--schema", default="public")
    query = command(Commands.query)
    query.add_argument("name", choices=all_queries(), metavar="name")
    withdraw = command(Commands.withdraw)
    withdraw.add_argument("loads", nargs="+", type=int, help="their ingest_seq numbers")
    for reporter in (query, withdraw):
        reporter.add_argument(
            "--out", help="write the result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. The exit status is 1 if a feed failed or a build was refused."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barsmith").setLevel(logging.INFO)
    conf = dict(setting.split("=", 1) for setting in args.conf)
    spark = SparkSession.getActiveSession() or build_session(conf=conf)
    return 0 if args.method(Commands(spark, args)) else 1
