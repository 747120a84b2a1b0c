"""Geodesics, box geometry and grid joins against brute force."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from roadflow.functions import geodesic as G
from roadflow.operators import roads as RD
from roadflow.operators.spatial import pairs_within, points_in_boxes
from roadflow.plans import roads


def dms(d, m, s):
    sign = -1 if d < 0 else 1
    return sign * (abs(d) + m / 60 + s / 3600)


def test_published_geodesic_line():
    # Flinders Peak to Buninyong, the classic worked example of Vincenty (1975).
    lat1, lon1 = dms(-37, 57, 3.72030), dms(144, 25, 29.52440)
    lat2, lon2 = dms(-37, 39, 10.15610), dms(143, 55, 35.38390)
    d = G.inverse_meters([lat1], [lon1], [lat2], [lon2])[0]
    assert abs(d - 54972.271) < 1e-3


def test_equator_degree_and_zero_distance():
    d = G.inverse_meters([0.0, 39.0], [0.0, -77.0], [0.0, 39.0], [1.0, -77.0])
    assert abs(d[0] - 111319.491) < 1e-3
    assert d[1] == 0.0


def test_direct_inverse_round_trip():
    rng = np.random.default_rng(7)
    lat = rng.uniform(38.8, 39.4, 200)
    lon = rng.uniform(-77.5, -76.5, 200)
    dist = rng.uniform(1.0, 20000.0, 200)
    az = rng.uniform(0, 360, 200)
    lat2, lon2 = G.direct_point(lat, lon, az, dist)
    back = G.inverse_meters(lat, lon, lat2, lon2)
    assert np.max(np.abs(back - dist)) < 1e-6


def test_geodesic_column_matches_numpy(spark):
    df = spark.createDataFrame([(39.0, -77.0, 39.1, -76.9), (38.9, -77.2, 38.9, -77.2),
                                (None, -77.0, 39.0, -77.0)], "a double, b double, c double, d double")
    got = [r["m"] for r in df.select(G.geodesic_meters(F.col("a"), F.col("b"), F.col("c"),
                                                       F.col("d")).alias("m")).collect()]
    assert abs(got[0] - G.inverse_meters([39.0], [-77.0], [39.1], [-76.9])[0]) < 1e-9
    assert got[1] == 0.0 and got[2] is None


def test_grid_join_equals_naive_join(spark):
    # Points and boxes are made up for the test, some on box edges.
    rng = np.random.default_rng(3)
    pts = pd.DataFrame({"pid": np.arange(400), "latitude": np.round(rng.uniform(38.8, 39.4, 400), 3),
                        "longitude": np.round(rng.uniform(-77.5, -76.5, 400), 3)})
    boxes = []
    for i in range(30):
        la, lo = float(rng.uniform(38.8, 39.3)), float(rng.uniform(-77.5, -76.6))
        h, w = float(rng.uniform(0.01, 0.12)), float(rng.uniform(0.01, 0.12))
        la, lo = round(la, 3), round(lo, 3)
        box = (la, lo, round(la + h, 3), round(lo + w, 3))
        boxes.append(box if i % 4 else (box[2], box[3], box[0], box[1]))
    p0 = (float(pts.latitude[0]), float(pts.longitude[0]))
    boxes.append((p0[0], p0[1], p0[0] + 0.05, p0[1] + 0.05))
    bdf = spark.createDataFrame(boxes, "lat1 double, long1 double, lat2 double, long2 double")
    got = {(r["pid"], r["lat1"], r["long1"]) for r in
           points_in_boxes(spark.createDataFrame(pts), bdf, cell_deg=0.02).collect()}
    want = set()
    for p, (a, b, c, d) in itertools.product(pts.itertuples(), boxes):
        if min(a, c) <= p.latitude <= max(a, c) and min(b, d) <= p.longitude <= max(b, d):
            want.add((p.pid, a, b))
    assert got == want


def test_radius_join_equals_naive_join(spark):
    rng = np.random.default_rng(5)
    a = pd.DataFrame({"aid": np.arange(150), "la": rng.uniform(38.9, 39.1, 150),
                      "lo": rng.uniform(-77.1, -76.9, 150)})
    b = pd.DataFrame({"bid": np.arange(300), "lb": rng.uniform(38.9, 39.1, 300),
                      "lob": rng.uniform(-77.1, -76.9, 300)})
    radius = 2000.0
    got = {(r["aid"], r["bid"]) for r in pairs_within(
        spark.createDataFrame(a), spark.createDataFrame(b), radius, "la", "lo", "lb", "lob").collect()}
    d = G.inverse_meters(np.repeat(a.la.values, len(b)), np.repeat(a.lo.values, len(b)),
                         np.tile(b.lb.values, len(a)), np.tile(b.lob.values, len(a)))
    idx = np.argwhere(d.reshape(len(a), len(b)) <= radius)
    assert got == {(int(i), int(j)) for i, j in idx}


def test_radius_join_across_the_antimeridian_and_at_the_poles(spark):
    rng = np.random.default_rng(8)
    spots = [(0.0, 180.0), (64.0, -180.0), (89.95, 20.0), (-89.99, 0.0), (90.0, 0.0), (60.0, 10.0)]
    lat, lon = (np.repeat([s[i] for s in spots], 40) for i in (0, 1))
    lat = np.clip(lat + rng.uniform(-0.1, 0.1, 240), -90, 90)
    lon = lon + rng.uniform(-0.2, 0.2, 240) * np.where(np.abs(lat) > 89, 900, 1)
    lon = (lon + 180) % 360 - 180
    a = pd.DataFrame({"aid": np.arange(240), "la": lat, "lo": lon})
    b = a.rename(columns={"aid": "bid", "la": "lb", "lo": "lob"})
    got = {(r["aid"], r["bid"]) for r in pairs_within(
        spark.createDataFrame(a), spark.createDataFrame(b), 9000.0, "la", "lo", "lb", "lob").collect()}
    d = G.inverse_meters(np.repeat(lat, 240), np.repeat(lon, 240), np.tile(lat, 240), np.tile(lon, 240))
    want = {(int(i), int(j)) for i, j in np.argwhere(d.reshape(240, 240) <= 9000.0)}
    assert any(lon[i] * lon[j] < -30_000 for i, j in want)
    assert got == want


def test_boxes_of_very_different_extent(spark):
    pts = [(i, float(la), float(lo)) for i, (la, lo) in enumerate(itertools.product(range(-90, 91, 15), range(-180, 181, 20)))]
    boxes = [(-90.0, -100.0, 90.0, 100.0), (10.0, -180.0, 80.0, 180.0), (14.99, 19.99, 15.01, 20.01), (0.0, 0.0, 30.0, 40.0),
             (0.0, 0.0, 0.0, 0.0)]
    got = {(r["pid"], r["lat1"], r["long1"], r["lat2"]) for r in points_in_boxes(
        spark.createDataFrame(pts, "pid long, latitude double, longitude double"),
        spark.createDataFrame(boxes, "lat1 double, long1 double, lat2 double, long2 double")).collect()}
    assert got == {(i, a, b, c) for i, la, lo in pts for a, b, c, d in boxes if a <= la <= c and b <= lo <= d}


def test_box_key_text(spark):
    from roadflow.functions.boxes import box_key
    df = spark.createDataFrame([(39.1, 39.0, -77.5, -0.0001)], "lat1 double, long1 double, lat2 double, long2 double")
    assert df.select(box_key().alias("k")).first()["k"] == "39.1_39.0_-77.5_-0.0001"


def test_boxes_from_anchors_law(spark, sf001):
    from roadflow.plans import roads
    rows = roads.boxes_from_anchors(spark, sf001).toPandas()
    d = G.inverse_meters(rows.lat1, rows.long1, rows.far_lat, rows.far_long)
    assert np.max(np.abs(d - 2.5 * G.METERS_PER_MILE)) < 1e-6
    assert (rows.far_lat > rows.lat1).all() and (rows.far_long > rows.long1).all()


def test_zone_edges_symmetric_without_loops(spark, odd):
    from roadflow.plans import zones
    edges = {(r["zone_id"], r["neighbor_id"]) for r in zones.zone_neighbor_edges(spark, odd).collect()}
    assert all((b, a) in edges for a, b in edges)
    assert all(a != b for a, b in edges)


def test_neighbor_file_round_trip_on_tables(spark, sf01):
    from roadflow.plans import zones
    back = {tuple(r) for r in zones.neighbor_file_roundtrip(spark, sf01).collect()}
    edges = {(r["zone_id"], r["neighbor_id"]) for r in zones.zone_neighbor_edges(spark, sf01).collect()}
    assert back == edges


def test_contained_ways_are_a_subset(spark, odd):
    from roadflow.plans import roads
    inside = {tuple(r) for r in roads.ways_contained_in_boxes(spark, odd).collect()}
    touching = {tuple(r) for r in roads.ways_in_boxes(spark, odd).collect()}
    assert inside <= touching


def test_nearest_pairs_hold_the_closest_point_and_few_others(spark):
    """Crowded points, two of them in one place, and targets that come twice, lack a place or have nothing in range."""
    rng = np.random.default_rng(5)
    crowd = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(rng.uniform(64.0, 64.004, 300), rng.uniform(-180.004, -179.996, 300)))]
    points = [(i, a, b + 360 if b < -180 else b) for i, a, b in crowd]
    points.append((300, *points[7][1:]))
    places = [(float(a), float(b)) for a, b in zip(rng.uniform(64.0, 64.004, 80), rng.uniform(-180.0, -179.996, 80))]
    targets = [(i, "a" if i % 3 else None, *place) for i, place in enumerate([*places, points[7][1:], (10.0, 10.0), (None, 10.0)])]
    probes = spark.createDataFrame(points, "node_id long, n_latitude double, n_longitude double").withColumn("way_id", F.lit(1))
    events = spark.createDataFrame([*targets, *targets[:20]], "event_id long, kind string, latitude double, longitude double")
    columns = ("n_latitude", "n_longitude", "latitude", "longitude")
    every = pairs_within(probes, events, 400.0, *columns).toPandas()
    few = pairs_within(probes, events, 400.0, *columns, nearest=True).toPandas()
    assert len(few) < 2 * len(targets) < len(every) / 10
    closest = [pairs.sort_values(["meters", "node_id"]).drop_duplicates("event_id").set_index("event_id").sort_index()
               for pairs in (every, few)]
    assert len(closest[0]) == 81 and closest[0].node_id[80] == 7
    assert closest[0].node_id.equals(closest[1].node_id) and np.allclose(closest[0].meters, closest[1].meters)


def test_segment_counts_measure_few_pairs_exactly(spark, sf001, monkeypatch):
    asked = []
    monkeypatch.setattr(RD, "pairs_within", lambda *args, **options: asked.append(pairs_within(*args, **options)) or asked[-1])
    roads.segment_monthly_event_counts(spark, sf001)
    pairs = asked[0].select("event_id", "node_id").toPandas()
    assert 0 < pairs.event_id.nunique() <= len(pairs) < 1.5 * pairs.event_id.nunique()
