"""Places where events pile up: density clustering over grid cells.

A cell is so small that any two events in it are near each other. Events of a
well-filled cell are therefore dense without a look at their neighbors, dense
events of one cell belong together, and a hot spot is a set of linked cells, however
many events it has. Whether two cells are linked is decided by the bounding boxes
of ever smaller parts of them. Events are compared one by one only where a cell holds
few of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.geodesic import METERS_PER_MILE, geodesic_meters
from roadflow.operators.components import component_of_nodes
from roadflow.operators.spatial import pairs_within, with_own_cell
from roadflow.session import materialize

#: The radius in metres over the width of a cell in degrees; keeps a cell's diagonal below the radius.
_RADIUS_PER_CELL = 180_000.0
#: Each step cuts the parts of a cell into this many in both directions.
_FINER, _STEPS = 8, 3
_CORNERS = ("south", "north", "west", "east")


def _boxes(dense: DataFrame, cell_deg: float, step: int) -> DataFrame:
    """Bounding boxes of the dense places in each part of each cell."""
    width = cell_deg / _FINER ** step
    part = F.struct(*(F.floor(F.col(c) / width).alias(c) for c in ("latitude", "longitude"))) if step else F.lit(0)
    return dense.groupBy("node", part.alias("part")).agg(
        F.min("latitude").alias("south"), F.max("latitude").alias("north"),
        F.min("longitude").alias("west"), F.max("longitude").alias("east"))


def _box_distance(farthest: bool) -> Column:
    """Metres between the farthest or the closest points of the boxes ``a`` and ``b``."""
    ends = []
    for low, high in (("south", "north"), ("west", "east")):
        a, b = (F.col("a." + low), F.col("a." + high)), (F.col("b." + low), F.col("b." + high))
        if farthest:
            a_first = b[1] - a[0] >= a[1] - b[0]
            ends.append((F.when(a_first, a[0]).otherwise(a[1]), F.when(a_first, b[1]).otherwise(b[0])))
        else:
            ends.append((F.greatest(a[0], F.least(a[1], b[0])), F.greatest(b[0], F.least(b[1], a[0]))))
    (lat_a, lat_b), (lon_a, lon_b) = ends
    return geodesic_meters(lat_a, lon_a, lat_b, lon_b)


def _linked_cells(dense: DataFrame, radius: float, cell_deg: float) -> DataFrame:
    """Pairs of cells ``(a, b)`` with dense places within ``radius`` of each other."""
    cells = _boxes(dense, cell_deg, 0).join(dense.select("node", "event_type").distinct(), "node").select(
        "node", "event_type", ((F.col("south") + F.col("north")) / 2).alias("latitude"),
        ((F.col("west") + F.col("east")) / 2).alias("longitude"))
    others = cells.toDF("other", "o_type", "o_latitude", "o_longitude")
    undecided = materialize(pairs_within(cells, others, 2 * radius, "latitude", "longitude", "o_latitude", "o_longitude",
                                         keys=(("event_type", "o_type"),)).where("node < other").select("node", "other"))
    found = undecided.limit(0)
    parts = undecided
    for step in range(_STEPS + 1):
        boxes = _boxes(dense, cell_deg, step)
        box = F.struct("part", *_CORNERS)
        # Parts that are still in question are replaced by what they consist of.
        within = [] if step < 2 else [F.floor(F.col(f"box.part.{c}") / _FINER) for c in ("latitude", "longitude")]

        def of(side: str, node: str) -> DataFrame:
            inner = boxes.select(F.col("node").alias(node), box.alias("box"))
            return inner.select(node, F.col("box").alias(side), *(
                [F.struct(*(w.alias(c) for w, c in zip(within, ("latitude", "longitude")))).alias(f"in_{side}")] if within else []))

        compared = parts.join(of("a", "node"), ["node", "in_a"] if within else "node").join(
            of("b", "other"), ["other", "in_b"] if within else "other")
        measured = materialize(compared.select("node", "other", "a", "b", _box_distance(True).alias("far"),
                                               _box_distance(False).alias("close")))
        # Boxes are measured at their corners, which is right to a small share of the distance.
        found = found.unionByName(measured.where(F.col("far") <= radius * 0.9999).select("node", "other").distinct())
        parts = measured.where((F.col("far") > radius * 0.9999) & (F.col("close") <= radius * 1.0001)).join(
            found, ["node", "other"], "left_anti").select("node", "other", *(
                [F.col(f"{s}.part").alias(f"in_{s}") for s in "ab"] if step else []))
        if parts.isEmpty():
            return found.toDF("a", "b")
    # What is left are tiny parts as far apart as the radius; their places are compared.
    width = cell_deg / _FINER ** _STEPS
    place = dense.select("node", F.struct(*(F.floor(F.col(c) / width).alias(c) for c in ("latitude", "longitude"))).alias("in_a"),
                         "latitude", "longitude")
    last = parts.join(place, ["node", "in_a"]).join(place.toDF("other", "in_b", "o_latitude", "o_longitude"), ["other", "in_b"])
    near = last.withColumn("meters", geodesic_meters(*map(F.col, ("latitude", "longitude", "o_latitude", "o_longitude"))))
    return found.unionByName(near.where(F.col("meters") <= radius).select("node", "other").distinct()).toDF("a", "b")


def event_hot_spots(events: DataFrame, max_miles: float = 0.1, min_events: int = 10) -> DataFrame:
    """Clusters of ``events (event_id, event_type, latitude, longitude)`` of one type.

    An event is dense if ``min_events`` of its type, itself included, are within ``max_miles``. Dense
    events near each other share a hot spot, others join that of the closest dense event
    near them, ties to the smaller id. Returns ``(event_type, hot_spot_id, n_events, n_dense, latitude,
    longitude)``: the id is the smallest of a dense event, the place the mean of all its events.
    Hot spots end at longitude 180.
    """
    radius = max_miles * METERS_PER_MILE
    cell_deg = radius / _RADIUS_PER_CELL
    places = events.groupBy("event_type", "latitude", "longitude").agg(F.count("*").alias("n"), F.min("event_id").alias("first_id"))
    places = with_own_cell(places, "latitude", "longitude", cell_deg)
    cell = ["event_type", "_cy", "_cx"]
    filled = places.groupBy(cell).agg(F.sum("n").alias("in_cell"))
    places = materialize(places.join(filled, cell))

    few = places.where(F.col("in_cell") < min_events).select("event_type", "first_id", "latitude", "longitude")
    around = places.select(F.col("event_type").alias("o_type"), "n", F.col("latitude").alias("o_latitude"),
                           F.col("longitude").alias("o_longitude"))
    same_type, where = (("event_type", "o_type"),), ("latitude", "longitude", "o_latitude", "o_longitude")
    counted = pairs_within(few, around, radius, *where, keys=same_type).groupBy("first_id").agg(F.sum("n").alias("near"))
    judged = materialize(places.join(counted, "first_id", "left").withColumn(
        "is_dense", F.coalesce("near", "in_cell") >= min_events))

    # A cell goes by the smallest id of a dense event in it, and so does a set of cells.
    dense = judged.where("is_dense")
    dense = materialize(dense.join(dense.groupBy(cell).agg(F.min("first_id").alias("node")), cell))
    spots = component_of_nodes(_linked_cells(dense, radius, cell_deg))
    core = materialize(dense.join(spots, "node", "left").withColumn("hot_spot_id", F.coalesce("component", "node")).select(
        "event_type", "hot_spot_id", "first_id", "n", "latitude", "longitude"))
    targets = core.select(F.col("event_type").alias("o_type"), "hot_spot_id", F.col("first_id").alias("o_id"),
                          F.col("latitude").alias("o_latitude"), F.col("longitude").alias("o_longitude"))
    rim = pairs_within(judged.where("NOT is_dense").select("event_type", "first_id", "n", "latitude", "longitude"), targets,
                       radius, *where, keys=same_type).groupBy("event_type", "first_id", "n", "latitude", "longitude").agg(
        F.min(F.struct("meters", "o_id", "hot_spot_id")).alias("closest"))
    members = core.withColumn("dense", F.col("n")).unionByName(
        rim.select("event_type", "closest.hot_spot_id", "first_id", "n", "latitude", "longitude", F.lit(0).cast("long").alias("dense")))
    return members.groupBy("event_type", "hot_spot_id").agg(
        F.sum("n").alias("n_events"), F.sum("dense").alias("n_dense"),
        *((F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in ("latitude", "longitude")))
