"""Queries that ingest raw files and build and maintain the stored tables."""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.units import Conversion, Mappings
from stationlake.jobs import build, extend, maintain, reports
from stationlake.operators import daily, deliveries
from stationlake.operators.columns import union_by_name
from stationlake.operators.joins import lookup_join
from stationlake.operators.numbering import with_row_numbers
from stationlake.plans.dataset import Dataset
from stationlake.schemas import (
    CORE_ELEMENTS,
    DAILY_ELEMENTS,
    DAY_KEY,
    FILE_ORDER,
    LINK_ATTRIBUTES,
    READING_KEY,
    READING_MEASURES,
    STATION_DAY_KEY,
    SYNOPTIC_ATTRIBUTES,
)
from stationlake.session import materialize, run_concurrently
from stationlake.sources import audit, ghcnd, synoptic
from stationlake.sources.filesystem import Folder
from stationlake.sources.raw_folder import (
    list_files,
    read_data_files,
    read_listed_files,
    unpack,
)
from stationlake.store import Store

LAST_REFRESH = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)
FIRST_BUILD = datetime.datetime(2025, 1, 17, tzinfo=datetime.timezone.utc)

# Map source column names to canonical measure names and convert values to SI units.
HARMONIZED_MAPPINGS = Mappings(
    names={
        "air_temp": "temperature",
        "air_temp_set_1": "temperature",
        "precip_increment": "precipitation",
        "precip_set_1": "precipitation",
    },
    units={
        "Celsius": Conversion("Kelvin", plus=273.15),
        "Fahrenheit": Conversion("Kelvin", plus=459.67, times=5 / 9),
        "Inches": Conversion("Millimeters", times=25.4),
        "Miles/hour": Conversion("m/s", times=0.44704),
        "Hectopascals": Conversion("Pascals", times=100),
    },
)

_FEED_TABLES = ("synoptic_weather", "synoptic_meta", "ghcnd_weather", "ghcnd_meta")


def ingest_synoptic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each sub-daily file as one row with top-level station attributes and nested readings."""
    files = Dataset(spark, data_dir).raw_files("synoptic")
    return synoptic.read_nested_readings(files).select(
        "file_name", "station_id", *SYNOPTIC_ATTRIBUTES, "obs"
    )


def ingest_ghcnd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily files in standard units, with daily records nested under each station."""
    return ghcnd.parse_nested(Dataset(spark, data_dir).raw_files("ghcnd"))


def ingest_file_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered files from a manifest, regardless of name, with row-level lineage."""
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store("synoptic", "ghcnd")

    def load_feed(feed: str) -> DataFrame:
        path = F.concat(
            F.lit(Folder(spark, f"{store.root}/raw/{feed}").uri + "/"), "file_name"
        )
        manifest = with_row_numbers(
            dataset.table(f"{feed}_files").select(*FILE_ORDER),
            FILE_ORDER,
            "list_position",
        )
        files = read_listed_files(
            spark, manifest.select(*FILE_ORDER, path.alias("path"))
        )
        df = (
            synoptic.readings(files)
            if feed == "synoptic"
            else ghcnd.parse_standard_lines(files)
        )
        df = lookup_join(
            df, manifest.drop("received_at"), ["file_name"], ["line_number"], "left"
        )
        id_col = "station_id" if feed == "synoptic" else "ghcn_id"
        return df.withColumn("feed", F.lit(feed)).withColumnRenamed(id_col, "source_id")

    df = union_by_name(
        *run_concurrently(
            spark, partial(load_feed, "synoptic"), partial(load_feed, "ghcnd")
        )
    )
    lineage_cols = ("feed", "file_name", "line_number", "list_position", "source_id")
    return df.select(
        *lineage_cols, "date_time", *READING_MEASURES, "obs_date", *DAILY_ELEMENTS
    )


def harmonize_synoptic_units(
    spark: SparkSession, data_dir: str, mappings: Mappings = HARMONIZED_MAPPINGS
) -> DataFrame:
    """Unpivot all numeric values in the sub-daily files, with canonical names and units."""
    return synoptic.unpivot_measures(
        Dataset(spark, data_dir).raw_files("synoptic"), mappings
    )


def ghcnd_elements_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the daily files to one row per value, keeping all elements and their flags."""
    return ghcnd.unpivot_elements(Dataset(spark, data_dir).raw_files("ghcnd"))


def list_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in both raw folders with their size, load eligibility and duplicate status."""
    store = Dataset(spark, data_dir).new_store("synoptic", "ghcnd")
    inventories = (
        audit.build_file_inventory(
            list_files(spark, folder), read_data_files(spark, folder)
        ).select(F.lit(feed).alias("feed"), "*")
        for feed, folder in (
            ("synoptic", store.raw_synoptic),
            ("ghcnd", store.raw_ghcnd),
        )
    )
    return union_by_name(*inventories)


def missing_raw_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily stations in the crosswalk that have not been downloaded yet."""
    dataset = Dataset(spark, data_dir)
    listing = list_files(spark, dataset.new_store("ghcnd").raw_ghcnd, recursive=False)
    return audit.find_missing_stations(dataset.table("crosswalk"), listing)


def raw_column_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw columns: where they appear and how often they are populated and numeric."""
    dataset = Dataset(spark, data_dir)
    layouts = (synoptic.LAYOUT, ghcnd.LAYOUT)
    return union_by_name(
        *(
            audit.profile_column_usage(dataset.archived_files(layout.feed), layout)
            for layout in layouts
        )
    )


def rejected_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every raw line rejected during ingestion, with its location and the reason."""
    return reports.quarantine_lines(
        Dataset(spark, data_dir).new_store("synoptic", "ghcnd")
    )


def build_synoptic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sub-daily store from its raw folder and return the stored readings."""
    store = Dataset(spark, data_dir).new_store("synoptic")
    return build.build_synoptic(store).select(*READING_KEY, *READING_MEASURES)


def build_ghcnd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily store from its raw folder and return the records of crosswalk stations."""
    dataset = Dataset(spark, data_dir)
    days = build.build_ghcnd(dataset.new_store("ghcnd"), dataset.table("crosswalk"))
    return days.select(*DAY_KEY, *DAILY_ELEMENTS)


def build_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three stores from the raw folders and return the unified daily table."""
    dataset = Dataset(spark, data_dir)
    unified_df = build.build_unified(
        dataset.new_store("synoptic", "ghcnd"), dataset.table("crosswalk")
    )
    return unified_df.select(*STATION_DAY_KEY, *DAILY_ELEMENTS)


def establish_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full resumable setup and report row and station counts for each table."""
    dataset = Dataset(spark, data_dir)
    return build.establish(
        dataset.new_store("synoptic", "ghcnd"), dataset.table("crosswalk")
    )


def extend_stores(
    spark: SparkSession, data_dir: str, built_at: datetime.datetime = FIRST_BUILD
) -> DataFrame:
    """Run a full load, then three incremental loads with one compaction, and count rows per run."""
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store()
    received_at = F.col("received_at")
    extended_at = built_at + datetime.timedelta(hours=48)
    assigned_run = (
        F.when(received_at < built_at, 1)
        .when(received_at < extended_at, 2)
        .otherwise(3)
    )

    def snapshot_tables(run: int, sign: int) -> list[DataFrame]:
        tables = Store(spark, store.root).tables()
        return [
            tables[name]
            .read()
            .select(
                F.lit(run).alias("run_number"),
                F.lit(name).alias("table_name"),
                F.col("ghcn_id" if name.startswith("ghcnd") else "station_id").alias(
                    "source_id"
                ),
                F.lit(sign).alias("sign"),
            )
            for name in _FEED_TABLES
        ]

    def stage_files(run: int, feed: str) -> None:
        unpack(
            dataset.table(f"{feed}_files").filter(assigned_run == run),
            f"{store.root}/raw/{feed}",
        )

    snapshots = []
    for run in (1, 2, 3, 4):
        run_concurrently(
            spark, *(partial(stage_files, run, feed) for feed in daily.FEEDS)
        )
        if run == 3:
            maintain.compact_readings(
                store.synoptic_weather.read(), store.synoptic_weather
            )
        if run == 1:
            run_concurrently(
                spark,
                partial(build.build_synoptic, store),
                partial(build.build_ghcnd, store),
            )
        else:
            snapshots += snapshot_tables(run, sign=-1)
            extend.extend_stores(store)
        snapshots += snapshot_tables(run, sign=1)
    grouped = union_by_name(*snapshots).groupBy("run_number", "table_name", "source_id")
    return grouped.agg(
        F.count_if(F.col("sign") > 0).alias("row_count"),
        F.sum("sign").alias("rows_added"),
    )


def update_unified_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into both feed stores and update both unified tables."""
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store("synoptic", "ghcnd")
    crosswalk = dataset.table("crosswalk")
    tables = store.tables()
    run_concurrently(
        spark,
        *(partial(tables[name].write, dataset.table(name)) for name in _FEED_TABLES),
    )
    build.unify_stores(store, crosswalk)
    folders = {"synoptic": store.raw_synoptic, "ghcnd": store.raw_ghcnd}
    maintain.apply_delivery(store, crosswalk, folders)
    joined_df = store.unified_meta.read().join(
        store.unified_daily_weather.read(), "station_id", "left"
    )
    return joined_df.select(
        *STATION_DAY_KEY, *CORE_ELEMENTS, *SYNOPTIC_ATTRIBUTES, *LINK_ATTRIBUTES
    )


def preview_daily_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per station that the delivered daily files would insert, update and delete."""
    dataset = Dataset(spark, data_dir)
    incoming_df = ghcnd.days(
        ghcnd.parse_and_materialize(dataset.archived_files("ghcnd"))
    )
    return deliveries.preview_replacement(dataset.table("ghcnd_weather"), incoming_df)


def delivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conflicting readings in delivered sub-daily files and the line that takes precedence."""
    files = Dataset(spark, data_dir).archived_files("synoptic")
    return deliveries.conflicting_readings(synoptic.readings(files))


def refresh_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite all daily records of each re-delivered station, leaving the others unchanged."""
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store("ghcnd")
    existing_df = dataset.table("ghcnd_weather")
    days = maintain.refresh_stations(existing_df, store.raw_ghcnd, store.ghcnd_weather)
    return days.select(*existing_df.columns)


def upsert_synoptic_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered sub-daily files into the stored readings and report each change type."""
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store("synoptic")
    existing_df = dataset.table("synoptic_weather")
    merged_df = maintain.upsert_readings(
        existing_df, store.raw_synoptic, store.synoptic_weather
    )
    return merged_df.select(*READING_KEY, *READING_MEASURES, "change_kind")


def refresh_unified_daily(
    spark: SparkSession, data_dir: str, since: datetime.datetime = LAST_REFRESH
) -> DataFrame:
    """Write the unified table as of ``since``, merge in later arrivals and return the changes."""
    dataset = Dataset(spark, data_dir)
    readings = dataset.table("synoptic_weather")
    days = dataset.table("ghcnd_weather").drop("snow")
    stations = dataset.synoptic_stations()
    links = dataset.links()
    before_cutoff = F.col("received_at") < F.lit(since)
    target = dataset.new_store().unified_daily_weather
    # Compute these once, since both the initial build and the refresh use them.
    stations = materialize(stations, "stations")
    links = daily.mark_daily_only(links, stations)
    spans = daily.compute_reading_spans(readings)
    initial_df = daily.unify_daily(
        readings.filter(before_cutoff),
        stations,
        days.filter(before_cutoff),
        links,
        reading_counts=spans,
    )
    target.write(initial_df)
    changes = maintain.refresh_unified(
        target, readings, stations, days, links, since, spans=spans
    )
    old_value_cols = (f"old_{name}" for name in CORE_ELEMENTS)
    return changes.select(
        *STATION_DAY_KEY, "change_kind", *CORE_ELEMENTS, *old_value_cols
    )


def compact_synoptic_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the readings without duplicates or superseded versions and report the removals."""
    dataset = Dataset(spark, data_dir)
    target = dataset.new_store().synoptic_weather
    return maintain.compact_readings(dataset.table("synoptic_weather"), target)
