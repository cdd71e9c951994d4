"""Command-line interface. Run with ``--help`` to list the jobs and their options."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from zonetrail.catalog import QUERIES
from zonetrail.operators.zoning import Zones
from zonetrail.plans.incremental.activity import HourlyCountTable, ZoneActivityTable
from zonetrail.plans.incremental.positions import LastPositionTable, RecommendationTable
from zonetrail.plans.incremental.travel import UserTravelTable
from zonetrail.plans.ingest.feeds import unify_feeds
from zonetrail.plans.ingest.quality import validate_events
from zonetrail.plans.ingest.zone_files import load_zone_files, read_zone_lines
from zonetrail.plans.location.event_store import (
    BY_DAY,
    BY_REGION,
    DistinctEventStore,
    EventStore,
)
from zonetrail.plans.publishing import marts
from zonetrail.plans.publishing.jobs import publish_all, publish_mart
from zonetrail.plans.publishing.purge import MartStore, purge_and_report
from zonetrail.session import get_session
from zonetrail.sinks.folders import Folder
from zonetrail.sources.events import read_events
from zonetrail.sources.reviews import get_latest_verdicts
from zonetrail.sources.zones import read_zone_list
from zonetrail.streaming.jobs import (
    Inbox,
    deduplicate_messages,
    start_incremental_updates,
    tag_events,
)

_MARTS = {
    "users": marts.USER_MART,
    "zones": marts.ZONE_MART,
    "zones-running": marts.RUNNING_ZONE_MART,
    "recommendations": marts.RECOMMENDATION_MART,
}
_TABLES = {
    "users": UserTravelTable,
    "zones": ZoneActivityTable,
    "recommendations": RecommendationTable,
    "positions": LastPositionTable,
    "hourly": HourlyCountTable,
}
_PATHS = {
    "events": "Parquet file or folder of raw events",
    "zones": "zone list, as Parquet or as a semicolon-separated file with a header",
    "output": "folder to write to",
    "inbox": "folder in which Parquet files of raw events arrive",
    "store": "folder of the stored events or tables",
    "reviews": "Parquet table of moderators' reviews",
    "files": "file or folder of semicolon-separated zone files",
    "data": "data folder with geo_events.parquet, geo_zones.parquet and the other tables",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected job, creating a session if ``spark`` is not provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(f"{name:32}{query.__doc__}" for name, query in QUERIES.items()))
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("zonetrail").setLevel(logging.INFO)
    args.run(spark or get_session(f"zonetrail {args.command}"), args)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Rebuild one mart from the full history and overwrite its directory."""
    publish_mart(
        spark,
        _MARTS[args.mart],
        args.events,
        args.zones,
        args.output,
        args.name,
        _build_mart_options(args),
    )


def _publish_all(spark: SparkSession, args: Namespace) -> None:
    """Build the user, zone and recommendation marts in order, or resume an interrupted run."""
    publish_all(
        spark,
        args.events,
        args.zones,
        args.output,
        _build_mart_options(args),
        args.run_id,
    ).show()


def _apply_delivery(spark: SparkSession, args: Namespace) -> None:
    """Apply one batch of events to an incremental table."""
    _TABLES[args.table](spark, args.output, _read_zones(spark, args)).apply(
        read_events(spark, args.events), args.delivery
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the current snapshot of an incremental table to a new Parquet directory."""
    output_path = _require_new_path(spark, args.output)
    _TABLES[args.table](
        spark, args.store, _read_zones(spark, args)
    ).current().write.parquet(output_path)


def _store_marts(spark: SparkSession, args: Namespace) -> None:
    """Store all events and the three marts so that accounts can be purged from them."""
    MartStore(spark, args.store).fill(
        read_events(spark, args.events), _read_zones(spark, args)
    )


def _purge(spark: SparkSession, args: Namespace) -> None:
    """Delete accounts that reviews flagged as automated and write a per-zone impact report to a new directory."""
    output_path = _require_new_path(spark, args.output)
    banned_df = get_latest_verdicts(spark.read.parquet(args.reviews)).filter(
        "automated"
    )
    purge_and_report(
        MartStore(spark, args.store), banned_df, _read_zones(spark, args)
    ).write.parquet(output_path)


def _unify_feeds(spark: SparkSession, args: Namespace) -> None:
    """Convert several event feeds to the declared schema and overwrite the output directory with their union."""
    if len(feeds := dict(args.feed)) < len(args.feed):
        raise SystemExit("Two feeds have the same name")
    unify_feeds(spark, feeds, args.output)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Update an incremental table as event files arrive."""
    start_incremental_updates(
        _build_inbox(spark, args),
        _TABLES[args.table](spark, args.output, _read_zones(spark, args)),
    ).awaitTermination()


def _stream_tagging(spark: SparkSession, args: Namespace) -> None:
    """Tag incoming events with their zone and local time."""
    tag_events(
        _build_inbox(spark, args), _read_zones(spark, args), args.output
    ).awaitTermination()


def _stream_dedup(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate incoming messages, writing each exactly once."""
    deduplicate_messages(_build_inbox(spark, args), args.output).awaitTermination()


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Write a data quality report for raw events and quarantine invalid rows."""
    validate_events(read_events(spark, args.events), args.output)


def _load_zones(spark: SparkSession, args: Namespace) -> None:
    """Validate zone files and write the accepted zones and rejected lines."""
    load_zone_files(read_zone_lines(spark, args.files), args.output).groupBy(
        "status"
    ).count().show()


def _store_events(spark: SparkSession, args: Namespace) -> None:
    """Store every geolocated event with its zone."""
    EventStore(spark, args.store, args.layout).replace(
        read_events(spark, args.events), _read_zones(spark, args)
    )


def _revise_zones(spark: SparkSession, args: Namespace) -> None:
    """Apply a new zone list to stored events and write a zone reassignment report to a new directory."""
    output_path = _require_new_path(spark, args.output)
    EventStore(spark, args.store, args.layout).revise(
        _read_zones(spark, args)
    ).write.parquet(output_path)


def _merge_events(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch into a deduplicated event store, inserting only new events."""
    DistinctEventStore(spark, args.store).merge(
        read_events(spark, args.events), _read_zones(spark, args)
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory and write its result to a new Parquet directory."""
    output_path = _require_new_path(spark, args.output)
    QUERIES[args.name](spark, args.data).write.parquet(output_path)


def _require_new_path(spark: SparkSession, path: str) -> str:
    if Folder(spark, path).exists():
        raise SystemExit(f"{path} exists already; name a new folder")
    return path


def _read_zones(spark: SparkSession, args: Namespace) -> Zones:
    return Zones(read_zone_list(spark, args.zones))


def _build_inbox(spark: SparkSession, args: Namespace) -> Inbox:
    return Inbox(spark, args.inbox, args.files_per_batch, args.interval)


def _build_mart_options(args: Namespace) -> marts.MartOptions:
    overrides = {
        field.name: getattr(args, field.name, None)
        for field in fields(marts.MartOptions)
    }
    defaults = marts.LEGACY_OPTIONS if args.legacy else marts.MartOptions()
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "zonetrail", description="Spark jobs over location-tagged social events."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Show the named queries.")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        *path_options: str,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, help=_PATHS[option])
        return subparser

    publish_parser = add_command("publish", _publish, "events", "zones", "output")
    publish_parser.add_argument("mart", choices=_MARTS)
    publish_parser.add_argument(
        "--name", help="name of the mart's folder inside the output folder"
    )
    publish_all_parser = add_command(
        "publish-all", _publish_all, "events", "zones", "output"
    )
    publish_all_parser.add_argument(
        "--run-id",
        help="marts finished under this id are kept; by default a digest of the inputs",
    )
    for mart_parser in (publish_parser, publish_all_parser):
        mart_parser.add_argument(
            "--home-after-days",
            type=int,
            help="a longer stay makes a city the home (27)",
        )
        mart_parser.add_argument(
            "--radius-km", type=float, help="how close recommended users must be (1)"
        )
        mart_parser.add_argument(
            "--by-year", action="store_true", help="keep years apart in the zone marts"
        )
        mart_parser.add_argument(
            "--processed-at",
            type=_parse_timestamp,
            help="ISO time to stamp on recommendations (now)",
        )
        mart_parser.add_argument(
            "--loaded-until",
            type=date.fromisoformat,
            help="leave out rows loaded after this day",
        )
        mart_parser.add_argument(
            "--account-scores",
            help="table from automated_account_detection, to leave bots out",
        )
        mart_parser.add_argument(
            "--convert-types",
            action="store_true",
            help="accept timestamps and 32-bit ids",
        )
        mart_parser.add_argument(
            "--legacy", action="store_true", help="apply the rules of the earlier marts"
        )

    apply_parser = add_command("apply", _apply_delivery, "events", "zones", "output")
    apply_parser.add_argument("table", choices=_TABLES)
    apply_parser.add_argument(
        "--delivery",
        required=True,
        help="unique name of the delivery; a known one is skipped",
    )

    add_command("export", _export, "store", "zones", "output").add_argument(
        "table", choices=_TABLES
    )

    stream_parser = add_command("stream", _stream, "inbox", "zones", "output")
    stream_parser.add_argument("table", choices=_TABLES)
    tagging_parser = add_command(
        "stream-tagging", _stream_tagging, "inbox", "zones", "output"
    )
    for job_parser in (
        stream_parser,
        tagging_parser,
        add_command("stream-dedup", _stream_dedup, "inbox", "output"),
    ):
        job_parser.add_argument(
            "--interval",
            help='keep running with a batch every so often, such as "1 minute"',
        )
        job_parser.add_argument(
            "--files-per-batch", type=int, help="the most files that one batch takes"
        )

    add_command("validate", _validate, "events", "output")
    add_command("unify", _unify_feeds, "output").add_argument(
        "--feed",
        nargs=2,
        action="append",
        required=True,
        metavar=("NAME", "PATH"),
        help="a feed; can be repeated",
    )
    add_command("store-marts", _store_marts, "events", "zones", "store")
    add_command("purge", _purge, "store", "reviews", "zones", "output")
    add_command("load-zones", _load_zones, "files", "output")
    add_command("merge-events", _merge_events, "events", "zones", "store")
    store_events_parser = add_command(
        "store-events", _store_events, "events", "zones", "store"
    )
    for job_parser in (
        store_events_parser,
        add_command("revise-zones", _revise_zones, "zones", "store", "output"),
    ):
        job_parser.add_argument(
            "--layout",
            choices=(BY_DAY, BY_REGION),
            default=BY_DAY,
            help="partitioning of the store",
        )
    add_command("query", _query, "data", "output").add_argument(
        "name", choices=QUERIES, metavar="NAME"
    )
    return parser
