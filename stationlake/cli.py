"""Build, maintain and query a store of weather-station data."""

from __future__ import annotations

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from stationlake.jobs import build, extend, maintain, reports
from stationlake.operators.crosswalk import as_crosswalk
from stationlake.operators.daily import FEEDS
from stationlake.plans.catalog import named_queries
from stationlake.session import RECOMMENDED_SETTINGS
from stationlake.store import Store
from stationlake.streaming.files import GhcndLoader, SynopticLoader

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and show its result or write it to ``--output``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    if spark is None:
        settings = {**RECOMMENDED_SETTINGS, "spark.ui.enabled": args.ui}
        spark = (
            SparkSession.builder.appName("stationlake")
            .config(map=settings)
            .getOrCreate()
        )
    try:
        result = args.run(spark, args)
    except (FileNotFoundError, FileExistsError, ValueError) as problem:
        raise SystemExit(f"stationlake: {problem}") from problem
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _establish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build all stores from the raw folders, or finish a run that stopped."""
    return build.establish(Store(spark, args.root), _read_crosswalk(spark, args))


def _build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build one feed's store, or all three, from the raw folders."""
    store = Store(spark, args.root)
    mode = "overwrite" if args.overwrite else "error"
    if args.store == "unified":
        return build.build_unified(
            store, _read_crosswalk(spark, args), mode, args.prefer
        )
    if args.store == "synoptic":
        return build.build_synoptic(store, mode)
    build.build_ghcnd(store, mode=mode)
    return store.ghcnd_weather.read()


def _unify(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the unified store from the feed stores, as after a change to the crosswalk."""
    store = Store(spark, args.root)
    crosswalk = _read_crosswalk(spark, args)
    return build.unify_stores(store, crosswalk, "overwrite", args.prefer)


def _extend(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append the raw files that the feed stores don't have yet; show the loaded files."""
    store = Store(spark, args.root)
    extend.extend_stores(store)
    return store.synoptic_weather.loaded_files().union(
        store.ghcnd_weather.loaded_files()
    )


def _watch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the files that are new in a raw folder, once or at an interval."""
    loader = {"synoptic": SynopticLoader, "ghcnd": GhcndLoader}[args.feed](
        Store(spark, args.root)
    )
    if args.every:
        loader.watch(pd.Timedelta(args.every).total_seconds())
    return loader.catch_up(loader.new_files())


def _merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a folder of new downloads into a feed's store."""
    return maintain.merge_delivery(Store(spark, args.root), args.feed, args.delivery)


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update both unified tables with what the feed stores received since a time."""
    since = args.since.replace(tzinfo=args.since.tzinfo or datetime.timezone.utc)
    store = Store(spark, args.root)
    crosswalk = _read_crosswalk(spark, args)
    return maintain.refresh_store(store, crosswalk, since, args.prefer)


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Drop repeated and superseded readings from the sub-daily store."""
    readings = Store(spark, args.root).synoptic_weather
    return maintain.compact_readings(readings.read(), readings)


def _quarantine(spark: SparkSession, args: Arguments) -> DataFrame:
    """Record the raw lines that a load drops."""
    return reports.quarantine_lines(Store(spark, args.root))


def _fetch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Look up stations and dates."""
    store = Store(spark, args.root)
    shape = {"strict_end": args.strict_end, "nested": not args.flat}
    if args.resolution == "daily":
        return store.fetch_daily(args.stations, args.dates, **shape)
    return store.fetch_subdaily(args.stations, args.dates, args.zone, **shape)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query on a dataset folder."""
    return named_queries()[args.name](spark, args.data_dir)


def _read_crosswalk(spark: SparkSession, args: Arguments) -> DataFrame:
    if not args.crosswalk:
        raise SystemExit("This command needs --crosswalk.")
    if args.crosswalk.endswith(".csv"):
        return as_crosswalk(spark, spark.read.csv(args.crosswalk, header=True))
    return as_crosswalk(spark, spark.read.parquet(args.crosswalk))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stationlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, on_store: bool = True, **details
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, **details
        )
        added.set_defaults(run=run)
        added.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        added.add_argument(
            "--ui", action="store_true", help="serve Spark's web page meanwhile"
        )
        if on_store:
            added.add_argument(
                "--root", required=True, help="the folder or URI of the store"
            )
        return added

    establish, building, unify, refresh = map(
        command, (_establish, _build, _unify, _refresh)
    )
    for linking in (establish, building, unify, refresh):
        linking.add_argument(
            "--crosswalk", help="CSV or Parquet with station_id and ghcn_id"
        )
    for merging in (building, unify, refresh):
        merging.add_argument(
            "--prefer", choices=FEEDS, default="ghcnd", help="the feed that wins"
        )
    building.add_argument("store", choices=(*FEEDS, "unified"))
    building.add_argument(
        "--overwrite", action="store_true", help="replace existing tables"
    )
    refresh.add_argument(
        "--since",
        required=True,
        type=datetime.datetime.fromisoformat,
        help="an ISO time, in UTC unless it has an offset",
    )

    watch = command(_watch)
    watch.add_argument("feed", choices=FEEDS)
    watch.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )

    merge = command(_merge)
    merge.add_argument("feed", choices=FEEDS)
    merge.add_argument("delivery", help="the folder with the new files")

    command(_extend)
    command(_compact)
    command(_quarantine)

    fetch = command(_fetch)
    fetch.add_argument("resolution", choices=("subdaily", "daily"))
    fetch.add_argument(
        "--stations", nargs="+", required=True, help="sub-daily ids in any case"
    )
    fetch.add_argument(
        "--dates", nargs="+", required=True, help="the earliest and latest count"
    )
    fetch.add_argument("--zone", help="the IANA zone of a sub-daily lookup")
    fetch.add_argument(
        "--strict-end", action="store_true", help="stop short of the following day"
    )
    fetch.add_argument("--flat", action="store_true", help="one row per observation")

    catalogue = (
        f"{name}\n    {query.__doc__}" for name, query in named_queries().items()
    )
    query = command(
        _query,
        on_store=False,
        epilog="\n".join(catalogue),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=named_queries(), metavar="name")
    query.add_argument("data_dir")
    return parser
