"""Clean, aggregate and publish soil-probe readings."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

import pandas as pd
from pyspark.sql import SparkSession

from tilth.config import CLOCK_SHIFT_HOURS, DECIMALS, DOCUMENT_ROOT, FALLBACK_VALUE
from tilth.jobs import JOBS
from tilth.operators.cleaning import FillScope
from tilth.operators.documents import build_documents
from tilth.plans.catch_up import catch_up
from tilth.plans.incremental import refresh_incrementally
from tilth.plans.landing import extract_readings
from tilth.plans.publishing import refresh_all, refresh_from_cursor
from tilth.session import build_session
from tilth.sinks.journal import DeliveryJournal
from tilth.sinks.store import DocumentStore
from tilth.sinks.tables import write_table
from tilth.sinks.transports import RestTransport
from tilth.sources.database import Database
from tilth.sources.tables import SCHEMAS, Fleet, Telemetry
from tilth.sources.tree import read_tree_dumps
from tilth.streaming.hourly import ClosedHoursJob, HourlyMeansJob
from tilth.streaming.ingest import IngestJob
from tilth.streaming.jobs import (
    MAX_BATCH_BYTES,
    FleetSource,
    StreamJob,
    current,
    read_stream,
)
from tilth.streaming.live import LatestReadingsJob, DocumentRefreshJob
from tilth.streaming.ranges import RangeAlertsJob, RangeRepairJob
from tilth.streaming.sessions import DeviceSessionsJob

DATABASE = "database"
REMOTE = "remote"

_TABLE_STREAMS: dict[str, Callable[[FleetSource, str], StreamJob]] = {
    "ingest": IngestJob,
    "repair": RangeRepairJob,
    "alerts": RangeAlertsJob,
    "hourly": HourlyMeansJob,
    "closed-hours": ClosedHoursJob,
    "latest": LatestReadingsJob,
    "sessions": lambda fleet, state_dir: DeviceSessionsJob(
        build_session(), state_dir, shift_hours=current(fleet).shift_hours
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(level=logging.WARNING)
    parser = _build_parser()
    args = parser.parse_args(argv)
    if missing := [
        name for name in _get_required_env_vars(args) if name not in os.environ
    ]:
        parser.error(f"set the environment variables {', '.join(missing)}")
    args.handler(args)


def _get_required_env_vars(args: argparse.Namespace) -> Iterator[str]:
    if getattr(args, "source", None) == DATABASE and "DB_URL" not in os.environ:
        yield from ("DB_HOST", "DB_NAME")
    if getattr(args, "store", None) == REMOTE:
        yield from ("STORE_URL", "STORE_SECRET")


def _build_parser() -> argparse.ArgumentParser:
    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--source",
        required=True,
        help=f"a folder of Parquet tables, or '{DATABASE}' (see DB_* variables)",
    )
    source_parser.add_argument(
        "--rules",
        choices=["table", "default"],
        default="table",
        help="a folder's range_rules, or the soil ranges",
    )
    source_parser.add_argument(
        "--shift-hours",
        type=int,
        default=CLOCK_SHIFT_HOURS,
        help="how far reports run ahead",
    )
    source_parser.add_argument(
        "--fallback",
        type=float,
        default=FALLBACK_VALUE,
        help="stands in where no reading was valid",
    )
    source_parser.add_argument(
        "--decimals",
        type=int,
        default=DECIMALS,
        help="the precision of published numbers",
    )
    store_parser = argparse.ArgumentParser(add_help=False)
    store_parser.add_argument(
        "--store",
        required=True,
        help=f"a shared folder, or '{REMOTE}' (see STORE_URL and STORE_SECRET)",
    )
    store_parser.add_argument(
        "--root", default=DOCUMENT_ROOT, help="where the documents go in the store"
    )
    store_parser.add_argument(
        "--manifests",
        help="a shared folder for a remote store's manifests; give it every time",
    )
    rebuild_parser = argparse.ArgumentParser(add_help=False)
    rebuild_parser.add_argument(
        "--devices", type=int, nargs="+", help="device ids; all by default"
    )
    rebuild_parser.add_argument(
        "--scope", type=FillScope, choices=list(FillScope), default=FillScope.GLOBAL
    )
    inbox_parser = argparse.ArgumentParser(add_help=False)
    inbox_parser.add_argument(
        "--inbox",
        required=True,
        help="the folder where Parquet files of the feed arrive",
    )
    inbox_parser.add_argument(
        "--state", required=True, help="the folder for checkpoint, state and tables"
    )
    inbox_parser.add_argument(
        "--every", help="keep running with this interval, such as '1 minute'"
    )
    inbox_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=MAX_BATCH_BYTES,
        help="further files wait for the next batch",
    )

    parser = argparse.ArgumentParser(prog="tilth", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    refresh_parser = add_command(
        "refresh", _refresh, source_parser, store_parser, rebuild_parser
    )
    refresh_parser.add_argument(
        "--compare",
        choices=["manifest", "store"],
        default="manifest",
        help="'store' also finds changes made by others",
    )
    cursor_parser = add_command(
        "cursor", _cursor, source_parser, store_parser, rebuild_parser
    )
    cursor_parser.add_argument(
        "--tree",
        help="JSON dumps of the tree that holds the cursor; by default the store is listed",
    )
    catch_up_parser = add_command(
        "catch-up", _catch_up, source_parser, store_parser, rebuild_parser
    )
    catch_up_parser.add_argument(
        "--output", required=True, help="gets the tables 'hourly' and 'live'"
    )
    deliver_parser = add_command(
        "deliver", _deliver, source_parser, store_parser, rebuild_parser
    )
    deliver_parser.add_argument(
        "--journal", required=True, help="the folder for this publication's receipts"
    )
    increment_parser = add_command("increment", _increment, source_parser, store_parser)
    increment_parser.add_argument(
        "--state", required=True, help="the folder that keeps progress between runs"
    )
    increment_parser.add_argument("--feed", help="Parquet files of further readings")
    add_command("follow", _follow, source_parser, store_parser, inbox_parser)
    add_command("stream", _stream, source_parser, inbox_parser).add_argument(
        "job", choices=_TABLE_STREAMS
    )
    extract_parser = add_command("extract", _extract)
    extract_parser.add_argument("--output", required=True, help="the table to replace")
    extract_parser.set_defaults(source=DATABASE)
    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "--source", required=True, help="a folder of Parquet tables"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--output",
        required=True,
        help="gets the rows as 'result', other files as 'stored'",
    )
    run_parser.add_argument(
        "--since", help="only messages after this time on the devices' clock"
    )
    run_parser.add_argument("--devices", nargs="+", help="device ids; all by default")
    run_parser.add_argument(
        "--options",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="such as strict=true lateness=3h",
    )
    add_command("list", _list)
    return parser


def _get_fleet_options(args: argparse.Namespace) -> dict[str, float]:
    return {
        "shift_hours": args.shift_hours,
        "fallback": args.fallback,
        "decimals": args.decimals,
    }


def _load_telemetry(spark: SparkSession, args: argparse.Namespace) -> Telemetry:
    if args.source != DATABASE:
        return Telemetry.from_parquet(
            spark,
            args.source,
            default_rules=args.rules == "default",
            **_get_fleet_options(args),
        )
    telemetry = Database.from_environment().telemetry(spark)
    return replace(
        telemetry, fleet=replace(telemetry.fleet, **_get_fleet_options(args))
    )


def _load_fleet(spark: SparkSession, args: argparse.Namespace) -> Fleet:
    if args.source != DATABASE:
        return Fleet.from_parquet(
            spark, args.source, args.rules == "default", **_get_fleet_options(args)
        )
    return replace(Database.from_environment().fleet(spark), **_get_fleet_options(args))


def _create_store(spark: SparkSession, args: argparse.Namespace) -> DocumentStore:
    if args.store != REMOTE:
        return DocumentStore.in_folder(spark, args.store)
    transport = RestTransport(os.environ["STORE_URL"], os.environ["STORE_SECRET"])
    return DocumentStore(spark, transport, manifests=args.manifests)


def _refresh(args: argparse.Namespace) -> None:
    """Rebuild all hourly and live documents and overwrite the existing ones in the store."""
    spark = build_session()
    telemetry = _load_telemetry(spark, args)
    refresh_all(
        telemetry,
        _create_store(spark, args),
        args.root,
        args.devices,
        args.scope,
        args.compare == "store",
    )


def _cursor(args: argparse.Namespace) -> None:
    """Upsert documents for messages newer than the cursor shared by all devices."""
    spark = build_session()
    telemetry = _load_telemetry(spark, args).only_devices(args.devices)
    tree = read_tree_dumps(spark, args.tree) if args.tree else None
    refresh_from_cursor(
        telemetry, tree, _create_store(spark, args), args.root, args.scope
    )


def _catch_up(args: argparse.Namespace) -> None:
    """Compute the hourly and live reports starting from each device's last published hour."""
    spark = build_session()
    telemetry = _load_telemetry(spark, args).only_devices(args.devices)
    catch_up(telemetry, _create_store(spark, args), args.output, args.root, args.scope)


def _deliver(args: argparse.Namespace) -> None:
    """Publish all documents to an unreliable store; rerun to resume after a failure."""
    spark = build_session()
    telemetry = _load_telemetry(spark, args).only_devices(args.devices)
    documents = build_documents(telemetry, args.scope, args.root)
    DeliveryJournal(spark, args.journal).deliver(documents, _create_store(spark, args))


def _increment(args: argparse.Namespace) -> None:
    """Upsert the documents affected by new and late-arriving readings."""
    spark = build_session()
    feed = (
        spark.read.schema(SCHEMAS["reading_feed"]).parquet(args.feed)
        if args.feed
        else None
    )
    store = _create_store(spark, args)
    refresh_incrementally(
        _load_telemetry(spark, args), store, args.state, feed, args.root
    )


def _follow(args: argparse.Namespace) -> None:
    """Keep the documents up to date from the streaming feed."""
    spark = build_session()
    _run_stream_job(
        DocumentRefreshJob(
            partial(_load_fleet, spark, args),
            args.state,
            _create_store(spark, args),
            args.root,
        ),
        args,
    )


def _stream(args: argparse.Namespace) -> None:
    """Keep a table up to date from the streaming feed."""
    _run_stream_job(
        _TABLE_STREAMS[args.job](
            partial(_load_fleet, build_session(), args), args.state
        ),
        args,
    )


def _run_stream_job(job: StreamJob, args: argparse.Namespace) -> None:
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.run(read_stream(job.spark, args.inbox, batch_bytes=args.batch_bytes), **trigger)


def _extract(args: argparse.Namespace) -> None:
    """Extract the joined readings from the database into a Parquet table."""
    extract_readings(build_session(), Database.from_environment(), args.output)


def _run(args: argparse.Namespace) -> None:
    """Run a report, analysis or model on a directory of Parquet tables."""
    job = JOBS[args.job]
    type_hints = get_type_hints(job)
    raw_options = {
        "since": args.since,
        "devices": args.devices and ",".join(args.devices),
    }
    raw_options |= (option.partition("=")[::2] for option in args.options)
    options = {"output": f"{args.output}/stored"} if "output" in type_hints else {}
    for name, text in raw_options.items():
        try:
            options |= (
                {} if text is None else {name: _parse_option(text, type_hints[name])}
            )
        except (KeyError, ValueError):
            raise SystemExit(f"{args.job} can't take {name}={text}") from None
    write_table(job(build_session(), args.source, **options), f"{args.output}/result")


def _parse_option(text: str, type_hint: Any) -> Any:
    """Parse ``text`` as the type declared by the job; list items are comma-separated."""
    if get_origin(type_hint) is UnionType:
        return _parse_option(text, get_args(type_hint)[0])
    if get_origin(type_hint):
        return [_parse_option(item, get_args(type_hint)[0]) for item in text.split(",")]
    if type_hint is bool:
        return {"true": True, "false": False}[text.lower()]
    if type_hint is timedelta:
        return pd.Timedelta(text).to_pytimedelta()
    return (
        type_hint.fromisoformat(text)
        if type_hint in (date, datetime)
        else type_hint(text)
    )


def _list(_: argparse.Namespace) -> None:
    """List the jobs available to 'run'."""
    for name, job in JOBS.items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
