"""Queries over the station tables and the crosswalk between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.jobs import build
from stationlake.operators import crosswalk, sites, stations, versions
from stationlake.plans.dataset import Dataset


def relate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sub-daily station metadata enriched with daily station ids from the crosswalk."""
    dataset = Dataset(spark, data_dir)
    snapshots = dataset.table("synoptic_meta")
    return build.relate_stations(
        dataset.new_store(), dataset.table("crosswalk"), snapshots
    )


def link_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unified station table from both feeds, with reconciled coordinates."""
    return Dataset(spark, data_dir).unified_stations()


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of station relocations, renames and time zone changes."""
    dataset = Dataset(spark, data_dir)
    return versions.build_station_history(
        dataset.table("synoptic_meta"), dataset.table("ghcnd_meta")
    )


def stations_without_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stations excluded from the roll-up for lacking a valid time zone, with the reason."""
    dataset = Dataset(spark, data_dir)
    return stations.find_stations_without_zone(
        dataset.table("synoptic_weather"), dataset.synoptic_stations()
    )


def suggest_time_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the nearest station's time zone for each sub-daily station without a valid one."""
    return stations.suggest_zones(Dataset(spark, data_dir).synoptic_stations())


def validate_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the crosswalk for missing keys, conflicts, duplicates and orphaned station ids."""
    dataset = Dataset(spark, data_dir)
    crosswalk_df = dataset.table("crosswalk")
    return crosswalk.validate(
        crosswalk_df, dataset.table("synoptic_meta"), dataset.table("ghcnd_meta")
    )


def crosswalk_distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between the stations in each crosswalk pair to detect mismatches."""
    dataset = Dataset(spark, data_dir)
    crosswalk_df = dataset.table("crosswalk")
    return crosswalk.audit_pair_distances(
        crosswalk_df, dataset.synoptic_stations(), dataset.ghcnd_stations()
    )


def suggest_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the three nearest daily stations for each unmatched sub-daily station."""
    dataset = Dataset(spark, data_dir)
    crosswalk_df = dataset.table("crosswalk")
    return crosswalk.suggest_pairs(
        crosswalk_df, dataset.synoptic_stations(), dataset.ghcnd_stations()
    )


def same_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station ids from both feeds by physical site, using crosswalk pairs and proximity."""
    dataset = Dataset(spark, data_dir)
    crosswalk_df = dataset.table("crosswalk")
    return sites.group_stations_by_site(
        dataset.synoptic_stations(), dataset.ghcnd_stations(), crosswalk_df
    )
