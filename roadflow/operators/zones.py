"""Detector zones and their neighbor graph.

A zone is the set of lanes of one direction at one site. Its position is the
centroid of its lanes; two zones are neighbors when they lie on the same road
in the same direction less than a radius apart along the WGS-84 geodesic.
The pair search is a grid-cell equi-join on (road, direction, cell), so a long
road never produces all pairs of its zones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.geodesic import METERS_PER_MILE
from roadflow.operators.spatial import pairs_within


def normalize_text(c: Column) -> Column:
    """Lower-cased, with surrounding white space removed."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def zone_table(lanes: DataFrame) -> DataFrame:
    """One row per zone: lane centroid, road and direction of its first lane.

    The centroid averages the lanes that have both coordinates. Road and
    direction come from the lane with the smallest lane_id, normalized so
    that case and stray blanks do not split a road.
    """
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    first = F.min_by(F.struct("road", "direction"), F.col("lane_id"))
    return (lanes.groupBy("zone_id").agg(
        F.avg(F.when(located, F.col("latitude"))).alias("latitude"),
        F.avg(F.when(located, F.col("longitude"))).alias("longitude"),
        first.alias("_first"),
        F.count(F.lit(1)).alias("n_lanes"),
    ).select(
        "zone_id", "latitude", "longitude",
        normalize_text(F.col("_first.road")).alias("road"),
        normalize_text(F.col("_first.direction")).alias("direction"),
        "n_lanes",
    ))


def zone_neighbor_edges(zones: DataFrame, max_miles: float = 10.0) -> DataFrame:
    """Ordered pairs of distinct zones on one road and direction, strictly
    closer than ``max_miles``, with the geodesic distance between centroids.
    The relation is symmetric by construction."""
    located = zones.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    probes = located.select("zone_id", "road", "direction", "latitude", "longitude")
    targets = located.select(
        F.col("zone_id").alias("neighbor_id"), F.col("road").alias("n_road"),
        F.col("direction").alias("n_direction"), F.col("latitude").alias("n_latitude"),
        F.col("longitude").alias("n_longitude"))
    pairs = pairs_within(
        probes, targets, max_miles * METERS_PER_MILE, "latitude", "longitude",
        "n_latitude", "n_longitude", keys=(("road", "n_road"), ("direction", "n_direction")),
        inclusive=False)
    return (pairs.filter(F.col("zone_id") != F.col("neighbor_id"))
            .select("zone_id", "neighbor_id",
                    (F.col("meters") / F.lit(METERS_PER_MILE)).alias("miles")))


def neighbor_lists(edges: DataFrame) -> DataFrame:
    """Each zone's neighbor ids, ascending and distinct; isolated zones absent."""
    return edges.groupBy("zone_id").agg(
        F.sort_array(F.collect_set("neighbor_id")).alias("neighbor_ids"))


def neighbor_distance_lists(edges: DataFrame) -> DataFrame:
    """Each zone's (neighbor_id, miles) pairs ordered by neighbor_id."""
    return edges.groupBy("zone_id").agg(
        F.sort_array(F.collect_list(F.struct("neighbor_id", "miles"))).alias("neighbors"))
