"""Group station ids that refer to the same physical site and splice their records."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.geo import cartesian_km, has_coordinates
from stationlake.operators.columns import union_by_name
from stationlake.operators.crosswalk import filter_complete_pairs
from stationlake.operators.joins import LOW_SALT_COUNT, skew_join, lookup_join
from stationlake.operators.nearest import find_candidate_pairs
from stationlake.schemas import DAILY_ELEMENTS
from stationlake.session import materialize


def group_stations_by_site(
    synoptic: DataFrame, ghcnd: DataFrame, crosswalk: DataFrame, within_km: float = 1.0
) -> DataFrame:
    """Group station ids that are transitively connected by crosswalk pairs or proximity.

    ``group_id`` is the smallest ``feed:id`` label in a group.
    """
    pairs = filter_complete_pairs(crosswalk)
    subdaily_id = _node_label("synoptic", "station_id")
    daily_id = _node_label("ghcnd", "ghcn_id")
    node_records = union_by_name(
        synoptic.select(subdaily_id.alias("node"), "latitude", "longitude"),
        ghcnd.select(daily_id.alias("node"), "latitude", "longitude"),
        pairs.select(F.explode(F.array(subdaily_id, daily_id)).alias("node")),
    )
    coordinate_aggs = (F.max(name).alias(name) for name in ("latitude", "longitude"))
    nodes = materialize(node_records.groupBy("node").agg(*coordinate_aggs), "site-ids")
    crosswalk_edges = pairs.select(subdaily_id.alias("node"), daily_id.alias("other"))
    components = connected_components(
        crosswalk_edges.unionByName(_build_proximity_edges(nodes, within_km))
    )
    members = nodes.join(components, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    members = materialize(members, "site-members")
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    label_parts = F.split("node", ":", 2)
    return lookup_join(
        members, groups, ["component"], ["node"], salts=LOW_SALT_COUNT
    ).select(
        label_parts[0].alias("feed"),
        label_parts[1].alias("source_id"),
        "group_id",
        "group_size",
    )


def splice_site_records(
    days: DataFrame, stations: DataFrame, within_km: float = 1.0
) -> DataFrame:
    """Cluster stations by proximity and splice their current daily records into one series per site.

    A site's stations are ranked by last observation date, latest first, and the top station's id
    becomes ``site_id``. Each element takes the non-null value from the highest-ranked station,
    whose id is recorded in ``*_from``.
    """
    last_days = days.groupBy("ghcn_id").agg(
        F.max(F.unix_date("obs_date")).alias("last_day")
    )
    nodes = last_days.join(
        stations.select("ghcn_id", "latitude", "longitude"), "ghcn_id", "left"
    )
    members = cluster_by_proximity(
        nodes.withColumn("node", F.col("ghcn_id")), within_km
    )
    rank = F.struct((-F.col("last_day")).alias("age"), "ghcn_id")
    sites = members.groupBy("component").agg(F.min(rank)["ghcn_id"].alias("site_id"))
    ranked = skew_join(members, sites, "component", ["ghcn_id"])
    ranked = materialize(ranked.select("ghcn_id", "site_id", "last_day"), "site-ranks")
    preferred_values = (
        F.min(
            F.when(F.col(name).isNotNull(), F.struct(rank.alias("rank"), name))
        ).alias(name)
        for name in DAILY_ELEMENTS
    )
    site_days = days.join(ranked, "ghcn_id").groupBy("site_id", "obs_date")
    return site_days.agg(
        F.count("*").cast("int").alias("station_count"), *preferred_values
    ).select(
        "site_id",
        "obs_date",
        "station_count",
        *(F.col(name)[name].alias(name) for name in DAILY_ELEMENTS),
        *(
            F.col(name)["rank"]["ghcn_id"].alias(f"{name}_from")
            for name in DAILY_ELEMENTS
        ),
    )


def cluster_by_proximity(
    nodes: DataFrame, within_km: float, blocking_keys: Column | None = None
) -> DataFrame:
    """Assign each ``node`` a ``component`` by transitively linking nodes within ``within_km``.

    :param blocking_keys: An array column. If given, only nodes that share an element are linked.
    """
    nodes = materialize(nodes, "nodes")
    if blocking_keys is None:
        edges = _build_proximity_edges(nodes, within_km)
    else:
        edges = _build_proximity_edges(
            nodes.withColumn("occasion", F.explode(blocking_keys)),
            within_km,
            ["occasion"],
        )
    members = nodes.join(connected_components(edges), "node", "left")
    return materialize(
        members.withColumn("component", F.coalesce("component", "node")), "members"
    )


def _node_label(feed: str, id_col: str) -> Column:
    return F.concat(F.lit(f"{feed}:"), id_col)


def _build_proximity_edges(
    nodes: DataFrame, within_km: float, blocking_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a sparse edge list with the same connectivity as all pairs within ``within_km``.

    Nodes are bucketed into grid cells small enough that all nodes in a cell are within range of
    each other. Each node is linked to its cell's hub, the node with the smallest id. Two hubs are
    linked if any node in one cell is within range of its nearest neighbour in the other.
    """
    cell_size_km = within_km / 2
    cell_indices = (
        F.floor(axis / cell_size_km) for axis in cartesian_km("latitude", "longitude")
    )
    cell_id = F.concat_ws(" ", *cell_indices, *blocking_cols).alias("patch")
    gridded_nodes = nodes.filter(has_coordinates()).select(
        "node", "latitude", "longitude", *blocking_cols, cell_id
    )
    hubs = gridded_nodes.groupBy("patch").agg(F.min("node").alias("other"))
    members = lookup_join(
        gridded_nodes, hubs, ["patch"], ["node"], salts=LOW_SALT_COUNT
    ).drop("patch")
    nearby_pairs = find_candidate_pairs(
        members.withColumnsRenamed({"node": "origin", "other": "hub"}),
        members.withColumnRenamed("node", "target"),
        needed=1,
        radius_km=within_km,
        per=["other"],
        within=blocking_cols,
    )
    return members.select("node", "other").union(nearby_pairs.select("hub", "other"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in a ``node``/``other`` edge list to a representative of its ``component``.

    Each iteration merges every node into the lowest-hashing node among itself and its neighbours.
    This shrinks any graph by a constant factor on average, so even long chains converge in
    O(log n) iterations (randomised contraction; Bögeholz, Brand and Todor, ICDE 2020).
    """
    merge_maps = []
    for seed in itertools.count():
        endpoints = F.least("node", "other").alias("node"), F.greatest(
            "node", "other"
        ).alias("other")
        edges = materialize(
            edges.filter("node <> other").select(*endpoints).distinct(), "edges"
        )
        if edges.isEmpty():
            break
        ranked_endpoints = (
            F.struct(
                F.xxhash64(F.lit(seed), endpoint).alias("rank"),
                F.col(endpoint).alias("id"),
            )
            for endpoint in ("node", "other")
        )
        candidates = edges.select(
            F.explode(F.array("node", "other")).alias("member"),
            F.least(*ranked_endpoints).alias("choice"),
        )
        merge_map = candidates.groupBy("member").agg(
            F.min("choice")["id"].alias("merged_into")
        )
        merge_maps.append(materialize(merge_map, "merges"))
        edges = _remap_merged_ids(
            _remap_merged_ids(edges, "node", merge_maps[-1]), "other", merge_maps[-1]
        )

    # Resolve the mappings in reverse order so each table is joined only with smaller ones.
    resolved = edges.toDF("member", "merged_into")
    for merge_map in reversed(merge_maps):
        resolved = _remap_merged_ids(
            merge_map.toDF("node", "component"), "component", resolved
        )
        resolved = resolved.toDF("member", "merged_into")
    return resolved.toDF("node", "component")


def _remap_merged_ids(df: DataFrame, id_col: str, merge_map: DataFrame) -> DataFrame:
    """Replace the ids in ``id_col`` with the ids they were merged into."""
    lookup = merge_map.withColumnRenamed("member", id_col)
    joined = lookup_join(df, lookup, [id_col], df.columns, "left", LOW_SALT_COUNT)
    return joined.withColumn(id_col, F.coalesce("merged_into", id_col)).select(
        *df.columns
    )
