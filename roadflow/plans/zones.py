"""Zone and neighbor-graph jobs over the lane inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import network, roads
from roadflow.operators import zones as Z
from roadflow.session import run_folder
from roadflow.sources import tables, textfiles


def zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per zone: lane centroid, normalized road and direction, lane count."""
    return Z.zone_table(tables.read_lanes(spark, data_dir))


def zone_neighbor_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone pairs on one road and direction under 10 miles apart, with miles."""
    return Z.zone_neighbor_edges(zone_table(spark, data_dir))


def build_zone_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's ascending neighbor ids; zones without neighbors are absent."""
    return Z.neighbor_lists(zone_neighbor_edges(spark, data_dir))


def zone_neighbor_distance_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's (neighbor_id, miles) list ordered by neighbor."""
    return Z.neighbor_distance_lists(zone_neighbor_edges(spark, data_dir))


def zone_road_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbor zones less than 10 miles apart along major roads, with both distances."""
    ways = tables.read_map_ways(spark, data_dir)
    positions = roads.way_positions(ways, tables.read_map_nodes(spark, data_dir))
    return network.zone_road_distances(zone_table(spark, data_dir), ways.where(roads.is_major()), positions)


def neighbor_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the neighbor file and read it back as (zone_id, neighbor_id) edges."""
    path = run_folder(spark, "neighbor-file")
    textfiles.write_neighbor_file(build_zone_neighbors(spark, data_dir), path)
    return textfiles.read_neighbor_file(spark, path)


def run_build_zone_neighbors(spark: SparkSession, input_dir: str, output_path: str) -> None:
    """Entry point: lane inventory in, neighbor file out."""
    textfiles.write_neighbor_file(build_zone_neighbors(spark, input_dir), output_path)


# DuckDB statement of the zone table over the view ``lanes``.
ZONE_TABLE_SQL = r"""
SELECT zone_id,
       avg(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN latitude END) AS latitude,
       avg(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN longitude END) AS longitude,
       lower(regexp_replace(arg_min(road, lane_id), '^\s+|\s+$', '', 'g')) AS road,
       lower(regexp_replace(arg_min(direction, lane_id), '^\s+|\s+$', '', 'g')) AS direction,
       count(*) AS n_lanes
FROM lanes GROUP BY zone_id
"""
