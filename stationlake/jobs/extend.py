"""Incrementally load raw files into an existing store, ingesting each file exactly once.

Observation tables record the source files of each write, so builds, these jobs and the folder
watchers share the same load state. Station rows are written first and only if they are new, so a
run that fails before writing the observations is safe to retry.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.columns import union_by_name
from stationlake.operators.versions import get_current_records
from stationlake.schemas import DAY_KEY, FILE_ORDER
from stationlake.session import materialize, run_concurrently
from stationlake.sources import ghcnd, raw_folder, synoptic
from stationlake.sources.table import Table
from stationlake.store import Store


def extend_stores(store: Store) -> None:
    """Append rows from the files in both raw folders that have not been loaded yet."""
    list_file_names = partial(raw_folder.data_file_names, store.spark)
    run_concurrently(
        store.spark,
        lambda: add_synoptic_files(store, list_file_names(store.raw_synoptic)),
        lambda: add_ghcnd_files(
            store, list_file_names(store.raw_ghcnd), store.ghcnd_weather
        ),
    )


def add_synoptic_files(store: Store, file_names_df: DataFrame) -> None:
    """Append the readings and station row of each listed file that has not been loaded yet."""
    if (
        new_files_df := _find_new_files(
            file_names_df, store.raw_synoptic, store.synoptic_weather
        )
    ) is None:
        return
    raw_df = raw_folder.read_named_files(new_files_df, store.raw_synoptic)
    extra_measures, _ = run_concurrently(
        store.spark,
        partial(synoptic.extra_measures, raw_df, store.mappings),
        partial(
            _add_unseen, store.synoptic_meta, synoptic.stations(raw_df), FILE_ORDER
        ),
    )
    store.synoptic_weather.append(
        synoptic.readings(raw_df, extra_measures, store.mappings), files=new_files_df
    )


def add_ghcnd_files(store: Store, file_names_df: DataFrame, daily_table: Table) -> None:
    """Load each listed file that has not been loaded yet, upserting if ``daily_table`` has keys."""
    if (
        new_files_df := _find_new_files(file_names_df, store.raw_ghcnd, daily_table)
    ) is None:
        return
    parsed_df = ghcnd.parse_and_materialize(
        raw_folder.read_named_files(new_files_df, store.raw_ghcnd)
    )
    _add_unseen(store.ghcnd_meta, ghcnd.stations(parsed_df), ghcnd.STATION_COLUMNS)
    daily_table.append(
        (
            get_current_records(ghcnd.days(parsed_df), DAY_KEY)
            if daily_table.keys
            else ghcnd.days(parsed_df)
        ),
        files=new_files_df,
    )


def _find_new_files(
    file_names_df: DataFrame, folder: str, table: Table
) -> DataFrame | None:
    """Return files not yet loaded, or None. Compares names only, without opening loaded files."""
    new_files_df = file_names_df.join(table.loaded_files(), "file_name", "left_anti")
    new_files_df = materialize(
        raw_folder.with_arrival_times(new_files_df, folder).hint("rebalance"),
        "new-files",
    )
    return None if new_files_df.isEmpty() else new_files_df


def _add_unseen(table: Table, stations: DataFrame, identity: Sequence[str]) -> None:
    if table.exists():
        existing_df = union_by_name(table.read(), stations.limit(0))
        existing_df = existing_df.select(F.struct(*identity).alias("known"))
        stations = stations.join(
            existing_df, F.struct(*identity) == F.col("known"), "left_anti"
        )
    table.append(stations.hint("rebalance"))
