"""Command-line interface with one subcommand per job."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flightmarts.catalog import named_queries
from flightmarts.curated.domains import DOMAINS
from flightmarts.curated.landing import LOOKBACK_HOURS, export_recent
from flightmarts.curated.zone import run_curation
from flightmarts.plans.batch_run import FullBatchRun
from flightmarts.plans.lake_cycle import LakeCycle
from flightmarts.plans.live_collector import LiveCollector
from flightmarts.plans.views import Views
from flightmarts.serving.bundle import export_bundle, load_dashboard_datasets
from flightmarts.serving.copy import to_plain_types
from flightmarts.serving.explorer import register_lake_views
from flightmarts.serving.mirrors import Target
from flightmarts.serving.workbench import run_read_only_sql
from flightmarts.session import build_session
from flightmarts.sources.kafka import read_bus, write_bus
from flightmarts.sources.raw import RawZone
from flightmarts.storage.exports import write_csv
from flightmarts.storage.files import to_json, utc_now
from flightmarts.storage.lake import Lake
from flightmarts.streaming.coverage import SourceCoverage
from flightmarts.streaming.delay_board import DelayBoard
from flightmarts.streaming.feed_health import FeedHealth
from flightmarts.streaming.live_state import LiveFlights, LivePositions
from flightmarts.streaming.positions import (
    EmergencyAlerts,
    PositionEnricher,
    PositionSampler,
)
from flightmarts.streaming.route_memory import RouteMemory
from flightmarts.streaming.route_tracker import RouteTracker

# Streaming job name -> (input table, job class, static tables passed to the constructor).
STREAM_JOBS = {
    "live-positions": ("position_reports", LivePositions, ()),
    "live-flights": ("flight_reports", LiveFlights, ()),
    "sampling": ("position_reports", PositionSampler, ()),
    "alerts": ("position_reports", EmergencyAlerts, ()),
    "enrichment": ("position_reports", PositionEnricher, ("lookups", "airports")),
    "routes": ("position_reports", RouteMemory, ("airports",)),
    "live-routes": ("position_reports", RouteTracker, ("lookups", "airports")),
    "coverage": ("position_reports", SourceCoverage, ()),
    "delay-board": ("flight_reports", DelayBoard, ()),
    "feed-health": ("bus_messages", FeedHealth, ()),
}

OPTIONS = {
    "--raw": {"required": True, "help": "the folder of raw tables"},
    "--lake": {
        "required": True,
        "help": "the folder of the lake's tables, progress and reports",
    },
    "--out": {"required": True, "help": "the folder that the job writes to"},
    "--csv": {
        "help": "write the result into this new folder instead of showing its first rows"
    },
    "--every": {
        "help": "keep running with this trigger interval, such as '15 seconds'"
    },
    "--kafka": {"metavar": "SERVERS", "help": "use the bus on these Kafka brokers"},
    "--domains": {"nargs": "+", "choices": list(DOMAINS), "default": list(DOMAINS)},
    "--hours": {
        "type": float,
        "default": LOOKBACK_HOURS,
        "help": "how far to look back",
    },
    "--days": {
        "nargs": "+",
        "type": date.fromisoformat,
        "default": [],
        "help": "only these dates",
    },
    "--strict": {
        "action": "store_true",
        "help": "publish nothing while a data check fails",
    },
    "--mirror": {
        "action": "append",
        "default": [],
        "help": "a further serving copy's folder",
    },
    "--feed-health": {
        "metavar": "STATE",
        "help": "include this folder of 'stream feed-health'",
    },
    "job": {"choices": list(STREAM_JOBS)},
    "name": {"help": "the name of a query, as shown by 'list'"},
    "text": {"help": "one SELECT statement"},
}


def lake_cycle(spark: SparkSession, args: Namespace) -> None:
    """Run one cycle from the bus to the serving copy."""
    messages = read_bus(spark, _build_kafka_options(args)) if args.kafka else None
    mirrors = [Target(path, path, strict=args.strict) for path in args.mirror]
    cycle = LakeCycle(RawZone(spark, args.raw), args.lake, args.strict, mirrors)
    print(to_json(cycle.run(messages)))


def batch_run(spark: SparkSession, args: Namespace) -> None:
    """Process new responses from all providers into Silver tables, dimensions and marts."""
    print(to_json(FullBatchRun(RawZone(spark, args.raw), args.lake, args.strict).run()))


def live_collector(spark: SparkSession, args: Namespace) -> None:
    """Merge, enrich and publish live positions."""
    views = Views.over(spark, args.raw)
    kafka_sink = (
        partial(write_bus, options=_build_kafka_options(args), topic="positions")
        if args.kafka
        else None
    )
    job = LiveCollector(
        spark, args.out, views.lookups, views.silver["airports"], kafka_sink
    )
    job.run(views.raw.stream("provider_payloads"), args.every)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run one streaming job, by default until it has caught up."""
    views = Views.over(spark, args.raw)
    table, job_class, dependencies = STREAM_JOBS[args.job]
    static_tables = {"lookups": views.lookups, "airports": views.silver["airports"]}
    job = job_class(
        spark, args.out, **{name: static_tables[name] for name in dependencies}
    )
    job.run(views.raw.stream(table), args.every).show()


def land(spark: SparkSession, args: Namespace) -> None:
    """Export raw data within the lookback window to a landing zone."""
    export_recent(RawZone(spark, args.raw), args.out, args.domains, args.hours).show(
        truncate=False
    )


def curate(spark: SparkSession, args: Namespace) -> None:
    """Curate raw tables, or a landing zone, into date-partitioned tables."""
    print(*run_curation(spark, args.raw, args.out, args.domains), sep="\n")


def bundle(spark: SparkSession, args: Namespace) -> None:
    """Export the dashboard's static JSON files from a stored lake."""
    datasets = load_dashboard_datasets(Lake(spark, args.lake), utc_now())
    if args.feed_health:
        datasets["feed_health"] = FeedHealth(spark, args.feed_health).result()
    export_bundle(spark, datasets, args.out).show(truncate=False)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over the raw tables."""
    queries = named_queries()
    if args.name not in queries:
        raise SystemExit(f"there is no query named {args.name}")
    _output_result(queries[args.name](spark, args.raw), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run read-only SQL over a lake's warehouse tables and gold_ views."""
    register_lake_views(Lake(spark, args.lake))
    _output_result(run_read_only_sql(spark, args.text), args)


COMMANDS = {
    lake_cycle: ("--raw", "--lake", "--kafka", "--strict", "--mirror"),
    batch_run: ("--raw", "--lake", "--strict"),
    live_collector: ("--raw", "--out", "--every", "--kafka"),
    stream: ("job", "--raw", "--out", "--every"),
    land: ("--raw", "--out", "--domains", "--hours"),
    curate: ("--raw", "--out", "--domains", "--days"),
    bundle: ("--lake", "--out", "--feed-health"),
    query: ("name", "--raw", "--csv"),
    sql: ("text", "--lake", "--csv"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in ``argv``, creating a SparkSession if none is given."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in named_queries().items():
            print(f"{name:28}{inspect.getdoc(function)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flightmarts").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    args.run(spark or build_session(args.master, spark_conf), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "flightmarts", description="A flight-operations lakehouse on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _build_kafka_options(args: Namespace) -> dict[str, str]:
    return {"kafka.bootstrap.servers": args.kafka}


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.csv:
        write_csv(to_plain_types(result), args.csv)
    else:
        result.show(truncate=False)
