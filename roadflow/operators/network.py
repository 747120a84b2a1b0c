"""Distances along roads between detector zones.

The road network is cut down to its stops: nodes where roads meet and nodes at
which zones enter. No point of a route shorter than the limit is farther than the
limit from where it begins, so the map is dealt into tiles, each task gets the
roads within that reach of its tile, and all routes that begin in a tile are
searched there. A task's work depends on how dense the roads around one tile
are, not on the size of the map.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.geodesic import METERS_PER_MILE, geodesic_miles
from roadflow.operators.roads import nearest_road
from roadflow.operators.spatial import with_own_cell, with_reached_cells
from roadflow.operators.zones import zone_neighbor_edges

#: Width of a tile in degrees.
TILE = 0.25


def road_links(segments: DataFrame, positions: DataFrame, entries: DataFrame) -> DataFrame:
    """``(node_id, to_node, length, latitude, longitude)``: stretches of road between consecutive stops.

    Stops are nodes that ``segments`` pass more than once in all, and those of
    ``entries (node_id)``. Nodes that the map lacks are skipped, so their neighbors join
    directly. The place is that of ``node_id``; each stretch is listed once.
    """
    present = positions.where("NOT is_missing").join(segments.select("way_id"), "way_id", "left_semi")
    in_order = Window.partitionBy("way_id").orderBy("seq")
    before = [F.lag(c).over(in_order).alias(f"last_{c}") for c in ("latitude", "longitude")]
    step = F.coalesce(geodesic_miles("last_latitude", "last_longitude", "latitude", "longitude"), F.lit(0.0))
    along = present.select("*", *before).withColumn("step", step).withColumn("along", F.sum("step").over(in_order))
    stops = present.groupBy("node_id").count().where("count > 1").select("node_id").unionByName(
        entries.select("node_id")).distinct()
    return along.join(stops, "node_id").select(
        "node_id", "latitude", "longitude", F.lag("node_id").over(in_order).alias("to_node"),
        (F.col("along") - F.lag("along").over(in_order)).alias("length")).where("to_node <> node_id")


def shortest_routes(links: pd.DataFrame, asked: dict[int, set[int]], limit: float) -> dict[tuple[int, int], float]:
    """Length of the shortest route from each node to those it is asked about, if below ``limit``."""
    roads = defaultdict(list)
    for a, b, length in zip(links["node_id"], links["to_node"], links["length"]):
        roads[a].append((b, length))
        roads[b].append((a, length))
    found = {}
    for start, ends in asked.items():
        open_ends, settled, reached = set(ends), set(), [(0.0, start)]
        while reached and open_ends:
            far, node = heapq.heappop(reached)
            if node in settled:
                continue
            settled.add(node)
            if node in open_ends:
                open_ends.remove(node)
                found[start, node] = far
            for other, length in roads[node]:
                if far + length < limit and other not in settled:
                    heapq.heappush(reached, (far + length, other))
    return found


def zone_road_distances(zones: DataFrame, segments: DataFrame, positions: DataFrame, max_miles: float = 10.0,
                        entry_miles: float = 0.25) -> DataFrame:
    """``(zone_id, neighbor_id, miles, road_miles)`` of neighbor zones less than ``max_miles`` apart by road.

    A zone enters the network at the nearest node of a segment within
    ``entry_miles``, and the way to that node counts. Roads may be taken in both directions.
    """
    on_segments = positions.join(segments.select("way_id"), "way_id", "left_semi")
    entries = nearest_road(zones, on_segments, entry_miles, key="zone_id").where("node_id IS NOT NULL").select(
        "zone_id", "node_id", F.col("miles").alias("entry"))
    places = positions.where("NOT is_missing").groupBy("node_id").agg(
        F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude"))
    # Each pair is searched from one side, so that both directions have the same length.
    pairs = (zone_neighbor_edges(zones, max_miles).where("zone_id < neighbor_id")
             .join(entries.join(places, "node_id"), "zone_id")
             .join(entries.select(F.col("zone_id").alias("neighbor_id"), F.col("node_id").alias("to_node"),
                                  F.col("entry").alias("exit")), "neighbor_id"))
    pairs = with_own_cell(pairs, "latitude", "longitude", TILE).select(
        "_cy", "_cx", "zone_id", "neighbor_id", "miles", "node_id", "to_node", (F.col("entry") + F.col("exit")).alias("ends"))
    links = with_reached_cells(road_links(segments, positions, entries), "latitude", "longitude",
                               max_miles * METERS_PER_MILE, TILE).select("_cy", "_cx", "node_id", "to_node", "length")

    def routes(asked: pd.DataFrame, roads: pd.DataFrame) -> pd.DataFrame:
        found = shortest_routes(roads, asked.groupby("node_id")["to_node"].agg(set).to_dict(), max_miles) if len(asked) else {}
        length = [found.get(pair, float("inf")) for pair in zip(asked["node_id"], asked["to_node"])]
        out = asked[["zone_id", "neighbor_id", "miles"]].assign(road_miles=asked["ends"] + length)
        return out[out["road_miles"] < max_miles]

    tasks = int(zones.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile = ["_cy", "_cx"]
    one_way = pairs.repartition(tasks, *tile).groupBy(tile).cogroup(links.repartition(tasks, *tile).groupBy(tile)).applyInPandas(
        routes, "zone_id long, neighbor_id long, miles double, road_miles double")
    # A route can't be shorter than the straight line, but sums of its parts are rounded.
    ends = F.explode(F.array(F.struct("zone_id", "neighbor_id"),
                             F.struct(F.col("neighbor_id").alias("zone_id"), F.col("zone_id").alias("neighbor_id"))))
    return one_way.select(ends.alias("pair"), "miles", F.greatest("miles", "road_miles").alias("road_miles")).select(
        "pair.*", "miles", "road_miles")
