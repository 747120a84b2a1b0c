"""Road-map operators: way positions, ways per box, nearest road, segments.

The map extract is two tables: nodes (points) and ways (ordered node id
lists with tags). Positions are exploded once (``posexplode``) and joined to
the nodes; every spatial question then runs as a grid-cell equi-join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow import BOX_COLS, EVENT_TYPES
from roadflow.functions.geodesic import METERS_PER_MILE, geodesic_meters, geodesic_miles
from roadflow.operators.linalg import grouped_r_factors, min_norm_solve, split_xy
from roadflow.operators.spatial import pairs_within, points_in_boxes
from roadflow.operators.zones import normalize_text

TAG_COLUMNS = ("highway", "lanes", "name", "maxspeed", "oneway")
MAJOR_HIGHWAYS = ("motorway", "trunk", "primary")


def way_positions(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per way and position with the node's location, if present."""
    pos = ways.select("way_id", F.posexplode("node_ids").alias("seq", "node_id"))
    located = pos.join(nodes.select("node_id", "latitude", "longitude"), "node_id", "left")
    return located.select("way_id", F.col("seq").cast("int").alias("seq"), "node_id",
                          "latitude", "longitude", F.col("latitude").isNull().alias("is_missing"))


def way_tags(ways: DataFrame) -> DataFrame:
    """Every non-null tag of every way as (tag_key, tag_value) rows."""
    return (ways.unpivot("way_id", list(TAG_COLUMNS), "tag_key", "tag_value")
            .filter(F.col("tag_value").isNotNull()))


def ways_in_boxes(positions: DataFrame, boxes: DataFrame) -> DataFrame:
    """(box, way) pairs where at least one present node of the way is inside."""
    present = positions.filter(~F.col("is_missing")).select("way_id", "latitude", "longitude")
    return points_in_boxes(present, boxes).select(*BOX_COLS, "way_id").dropDuplicates()


def ways_contained_in_boxes(positions: DataFrame, boxes: DataFrame) -> DataFrame:
    """(box, way) pairs where every present node of the way is inside."""
    present = positions.filter(~F.col("is_missing")).select("way_id", "latitude", "longitude")
    per_way = present.groupBy("way_id").agg(F.count(F.lit(1)).alias("_present"))
    inside = (points_in_boxes(present, boxes)
              .groupBy(*BOX_COLS, "way_id").agg(F.count(F.lit(1)).alias("_inside")))
    return (inside.join(per_way, "way_id")
            .filter(F.col("_inside") == F.col("_present"))
            .select(*BOX_COLS, "way_id"))


def box_sizes(boxes: DataFrame) -> DataFrame:
    """Corner-to-corner diagonal and the width along lat1, in miles."""
    return boxes.select(
        *BOX_COLS,
        geodesic_miles(F.col("lat1"), F.col("long1"), F.col("lat2"), F.col("long2"))
        .alias("diagonal_miles"),
        geodesic_miles(F.col("lat1"), F.col("long1"), F.col("lat1"), F.col("long2"))
        .alias("width_miles"))


def box_road_counts(boxes: DataFrame, box_ways: DataFrame) -> DataFrame:
    """Size, number of touching ways and whether the box has roads."""
    counts = box_ways.groupBy(*BOX_COLS).agg(F.count(F.lit(1)).alias("road_count"))
    return (box_sizes(boxes).join(counts, list(BOX_COLS), "left")
            .withColumn("road_count", F.coalesce("road_count", F.lit(0).cast("long")))
            .withColumn("has_roads", F.col("road_count") > 0))


def map_extent(nodes: DataFrame) -> DataFrame:
    """Bounding rectangle of the nodes and its diagonal in miles."""
    ext = nodes.agg(F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
                    F.min("longitude").alias("min_longitude"),
                    F.max("longitude").alias("max_longitude"))
    return ext.withColumn("diagonal_miles", geodesic_miles(
        F.col("min_latitude"), F.col("min_longitude"), F.col("max_latitude"),
        F.col("max_longitude")))


def referenced_nodes(positions: DataFrame) -> DataFrame:
    """Present nodes referenced by a way, each with its smallest referencing way."""
    return (positions.filter(~F.col("is_missing"))
            .groupBy("node_id").agg(F.min("way_id").alias("way_id"),
                                    F.first("latitude").alias("n_latitude"),
                                    F.first("longitude").alias("n_longitude")))


def roads_in_reach(points: DataFrame, positions: DataFrame, max_miles: float = 0.25,
                   key: str = "event_id", carry: tuple[str, ...] = (), few_pairs: bool = False) -> DataFrame:
    """The referenced node nearest each point within ``max_miles`` and its way.

    Nodes, the smaller side, are expanded to the grid cells that the radius can
    reach and a point has one cell; ties in distance go to the smaller node.
    Points with no node in range have no row, and copies of a point share one.
    ``carry`` names further columns of the points to keep. With ``few_pairs``,
    only nodes that can be the nearest are measured exactly, which suits many
    points; ``miles`` may then differ by some micrometres, since distances are
    refined together until all have settled.
    """
    nodes = referenced_nodes(positions)
    pairs = pairs_within(nodes, points.select(key, *carry, "latitude", "longitude"), max_miles * METERS_PER_MILE,
                         "n_latitude", "n_longitude", "latitude", "longitude", nearest=few_pairs)
    best = pairs.groupBy(key, *carry).agg(F.min(F.struct("meters", "node_id", "way_id")).alias("_b"))
    return best.select(key, *carry, F.col("_b.node_id").alias("node_id"), F.col("_b.way_id").alias("way_id"),
                       (F.col("_b.meters") / F.lit(METERS_PER_MILE)).alias("miles"))


def nearest_road(points: DataFrame, positions: DataFrame, max_miles: float = 0.25,
                 key: str = "event_id") -> DataFrame:
    """``roads_in_reach`` with a row for every point; those with no node in range get nulls."""
    return points.select(key).join(roads_in_reach(points, positions, max_miles, key), key, "left")


def is_major() -> Column:
    """Ways that are road segments of the segment model."""
    return F.lower(F.col("highway")).isin(*MAJOR_HIGHWAYS)


def segment_features(ways: DataFrame, positions: DataFrame) -> DataFrame:
    """Length and lane count of each major-road way.

    Length sums geodesic steps between consecutive present nodes in list
    order (absent nodes are skipped; a closed ring includes its closing
    step). ``lanes`` is the tag as an integer when it is only digits.
    """
    segs = ways.filter(is_major()).select(
        "way_id", "highway", "lanes")
    present = positions.filter(~F.col("is_missing")).join(segs.select("way_id"), "way_id", "left_semi")
    w = Window.partitionBy("way_id").orderBy("seq")
    steps = (present.withColumn("_plat", F.lag("latitude").over(w))
             .withColumn("_plon", F.lag("longitude").over(w))
             .filter(F.col("_plat").isNotNull())
             .withColumn("_m", geodesic_meters(F.col("_plat"), F.col("_plon"),
                                               F.col("latitude"), F.col("longitude"))))
    length = steps.groupBy("way_id").agg((F.sum("_m") / F.lit(METERS_PER_MILE)).alias("length_miles"))
    lanes_text = normalize_text(F.col("lanes"))
    lanes = F.when(lanes_text.rlike("^[0-9]+$"), lanes_text.try_cast("int"))
    return (segs.join(length, "way_id", "left")
            .select("way_id", "highway",
                    F.coalesce("length_miles", F.lit(0.0)).alias("length_miles"),
                    lanes.alias("lanes")))


def month_grid(start: str, months: int) -> Column:
    return F.sequence(F.lit(start).cast("date"),
                      F.add_months(F.lit(start).cast("date"), months - 1),
                      F.expr("INTERVAL 1 MONTH"))


def segment_monthly_event_counts(segments: DataFrame, event_ways: DataFrame,
                                 first_month: str = "2012-01-01", months: int = 60) -> DataFrame:
    """Events per segment, type and month over a fixed range, zeros included.

    ``event_ways`` has ``way_id``, ``event_type`` and ``month`` per event.
    """
    counts = (event_ways.groupBy("way_id", "event_type", "month")
              .agg(F.count(F.lit(1)).alias("event_count")))
    dense = (segments.select("way_id", "length_miles", "lanes")
             .withColumn("event_type", F.explode(F.array(*[F.lit(t) for t in EVENT_TYPES])))
             .withColumn("month", F.explode(month_grid(first_month, months))))
    keys = ["way_id", "event_type", "month"]
    return (dense.join(counts, keys, "left")
            .select(*keys, F.month("month").alias("month_of_year"), "length_miles", "lanes",
                    F.coalesce("event_count", F.lit(0).cast("long")).alias("event_count")))


SEGMENT_FEATURES = ("length_miles", "lanes", "month_of_year")


def quadratic_terms(cols=SEGMENT_FEATURES) -> list[Column]:
    """1, each feature, and every product of two features."""
    terms = [F.lit(1.0)] + [F.col(c).cast("double") for c in cols]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            terms.append(F.col(cols[i]).cast("double") * F.col(cols[j]).cast("double"))
    return terms


def fit_per_type(training: DataFrame, terms: list[Column], label: str = "event_count"
                 ) -> dict[str, np.ndarray]:
    """Minimum-norm least squares per event type from one distributed pass."""
    factors = grouped_r_factors(training, [*terms, F.col(label)], F.col("event_type"))
    d = len(terms)
    models = {}
    for t, (n, r) in factors.items():
        r_x, r_y, _ = split_xy(r, d)
        models[t] = min_norm_solve(r_x, r_y, n)
    return models


def per_type_prediction(models: dict[str, np.ndarray], terms: list[Column]) -> Column:
    """A CASE over event_type of each type's polynomial with inlined weights."""
    out = F.lit(None).cast("double")
    for t, w in models.items():
        expr = F.lit(0.0)
        for c, e in zip(w, terms):
            expr = expr + F.lit(float(c)) * e
        out = F.when(F.col("event_type") == t, expr).otherwise(out)
    return out


def typical_segments(training: DataFrame) -> np.ndarray:
    """For every observed lane count and month of year, the mean segment length of that lane count.

    Their number is bounded by the distinct lane counts times twelve.
    """
    rows = (training.groupBy("lanes", "month_of_year")
            .agg(F.avg("length_miles").alias("length_miles")).collect())
    return np.array(sorted((r["length_miles"], r["lanes"], r["month_of_year"]) for r in rows), dtype=float)
