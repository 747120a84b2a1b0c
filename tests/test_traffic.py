"""Stuck detectors, traffic around events and on segments, against SQL and brute force."""

from __future__ import annotations

import datetime as dt
import re
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadflow import EVENT_TYPES
from roadflow.functions.geodesic import METERS_PER_MILE, geodesic_meters, inverse_meters
from roadflow.operators import roads as RD
from roadflow.operators.zones import zone_table
from roadflow.plans import cleaning, events, roads, traffic
from roadflow.session import spread_out
from roadflow.sources import tables
from tests.conftest import duck
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_frozen_runs_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    con.execute("CREATE VIEW usable AS " + cleaning.INGEST_READINGS_SQL)
    assert_same_rows(traffic.frozen_detector_runs(spark, data_dir).toPandas(),
                     con.execute(traffic.FROZEN_DETECTOR_RUNS_SQL).df())


def test_frozen_runs_join_at_midnight(spark):
    # Made-up readings: 7 repeats from the first day into the third, once re-sent.
    rows = [(1, 1, 100, 9), (2, 1, 80000, 7), (3, 1, 90000, 7), (3, 1, 90000, 7), (4, 1, 180000, 7),
            (5, 1, 180001, 0), (6, 1, 180002, 5), (7, 1, 180003, 5), (8, 2, 5, 0), (9, 2, 6, None)]
    parsed = spark.createDataFrame(rows, "reading_id long, lane_id long, local_epoch_seconds long, flow int").select(
        "*", F.lit(0).alias("utc_offset_hours"),
        F.timestamp_seconds("local_epoch_seconds").cast("timestamp_ntz").alias("measured_local"))
    from roadflow.operators.traffic import frozen_runs
    got = frozen_runs(parsed).collect()
    assert [(r["lane_id"], r["flow"], r["n_readings"]) for r in got] == [(1, 7, 3)]


def test_frozen_runs_keep_a_row_for_each_run_only(spark, sf01, capsys):
    traffic.frozen_detector_runs(spark, sf01).explain()
    plan = capsys.readouterr().out
    # Readings are put in order twice, to drop copies and by time; the other three sorts are of runs.
    assert plan.count("Sort [") <= 5


def _distances(spark, left, right):
    """All pairs of two small tables with their distance in miles."""
    return left.join(right).withColumn(
        "miles", geodesic_meters(*map(F.col, ("a_lat", "a_lon", "b_lat", "b_lon"))) / METERS_PER_MILE)


def test_event_impact_matches_sql(spark, odd):
    zones = zone_table(tables.read_lanes(spark, odd)).where("latitude IS NOT NULL").selectExpr(
        "zone_id", "latitude AS a_lat", "longitude AS a_lon")
    found = events.ingest_traffic_events(spark, odd).selectExpr(
        "event_id", "event_type", "created_tstamp", "latitude AS b_lat", "longitude AS b_lon")
    near = _distances(spark, zones, found).where("miles < 1").toPandas()
    con = duck(odd)
    con.register("near", near)
    con.execute("CREATE VIEW labeled AS " + cleaning.CLEAN_ZONE_READINGS_SQL)
    con.execute("CREATE VIEW usable AS " + cleaning.INGEST_READINGS_SQL)
    con.execute("CREATE VIEW valid AS SELECT u.* FROM usable u JOIN labeled l USING (reading_id) WHERE l.is_valid")
    want = con.execute(traffic.EVENT_FLOW_IMPACT_SQL).df()
    assert_same_rows(traffic.event_flow_impact(spark, odd).toPandas(), want)


def test_segment_profile_by_all_pairs(spark, odd):
    segments = roads.segment_features(spark, odd).select("way_id")
    nodes = RD.referenced_nodes(roads.ingest_map_extract(spark, odd).join(segments, "way_id", "left_semi")).selectExpr(
        "node_id", "way_id", "n_latitude AS b_lat", "n_longitude AS b_lon")
    lanes = tables.read_lanes(spark, odd).where("latitude IS NOT NULL AND longitude IS NOT NULL").selectExpr(
        "lane_id", "latitude AS a_lat", "longitude AS a_lon")
    pairs = _distances(spark, lanes, nodes).where("miles <= 0.25").toPandas()
    own = pairs.sort_values(["miles", "node_id"]).drop_duplicates("lane_id")[["lane_id", "way_id"]]
    con = duck(odd)
    valid = con.execute(f"SELECT l.lane_id, l.flow, r.speed FROM ({cleaning.CLEAN_ZONE_READINGS_SQL}) l "
                        "JOIN (SELECT DISTINCT reading_id, speed FROM readings) r USING (reading_id) WHERE is_valid").df()
    valid = valid.merge(own, on="lane_id")
    got = traffic.segment_traffic_profile(spark, odd).toPandas().set_index("way_id")
    assert len(got) == segments.count() and got.n_lanes.sum() == len(own)
    for way, row in got.iterrows():
        part = valid[valid.way_id == way]
        assert row.n_lanes == (own.way_id == way).sum() and row.n_valid == len(part)
        assert np.isclose(row.mean_flow, part.flow.mean(), equal_nan=True)
        assert np.isclose(row.mean_speed, part.speed[part.speed >= 0].mean(), equal_nan=True)


def test_segment_backtest_by_lstsq(spark, sf001):
    counts = roads.segment_monthly_event_counts(spark, sf001).where("lanes IS NOT NULL").toPandas()
    history = pd.read_parquet(f"{sf001}/box_history.parquet")
    history["date"] = pd.to_datetime(history["date"])
    last = history[history.date.dt.year == 2016]
    touching = RD.ways_in_boxes(roads.ingest_map_extract(spark, sf001),
                                tables.read_box_history(spark, sf001).select(
                                    "lat1", "long1", "lat2", "long2").distinct()).toPandas()
    segments = counts[["way_id", "length_miles", "lanes"]].drop_duplicates()

    def matrix(d):
        x = [d.length_miles.to_numpy(float), d.lanes.to_numpy(float), d.month_of_year.to_numpy(float)]
        return np.column_stack([np.ones(len(d)), *x, *(x[i] * x[j] for i in range(3) for j in range(i, 3))])

    got = roads.segment_forecast_backtest(spark, sf001).toPandas().set_index("event_type")
    assert sorted(got.index) == sorted(EVENT_TYPES)
    for t in EVENT_TYPES:
        mine = counts[counts.event_type == t]
        later = pd.to_datetime(mine.month) >= "2016-01-01"
        w, *_ = np.linalg.lstsq(matrix(mine[~later]), mine[~later].event_count.to_numpy(float), rcond=None)
        error = np.abs(mine[later].event_count - matrix(mine[later]) @ w)
        assert got.n_segment_months[t] == later.sum() and np.isclose(got.segment_mae[t], error.mean())
        rows = last[last[t].notna()].reset_index(drop=True).reset_index().assign(month_of_year=lambda d: d.date.dt.month)
        parts = rows.merge(touching, on=["lat1", "long1", "lat2", "long2"]).merge(segments, on="way_id")
        parts["prediction"] = matrix(parts) @ w
        total = parts.groupby("index").prediction.sum().reindex(rows["index"], fill_value=0.0)
        assert got.n_scored[t] == len(rows)
        assert np.isclose(got.mae[t], np.abs(rows[t].to_numpy(float) - total.to_numpy()).mean())


def _with_valid(data_dir):
    con = duck(data_dir)
    con.execute("CREATE VIEW labeled AS " + cleaning.CLEAN_ZONE_READINGS_SQL)
    con.execute("CREATE VIEW usable AS " + cleaning.INGEST_READINGS_SQL)
    con.execute("CREATE VIEW valid AS SELECT u.* FROM usable u JOIN labeled l USING (reading_id) WHERE l.is_valid")
    return con


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_lane_state_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lanes = tables.read_lanes(spark, data_dir).where("latitude IS NOT NULL AND longitude IS NOT NULL").selectExpr(
        "lane_id", "latitude AS a_lat", "longitude AS a_lon")
    found = events.ingest_traffic_events(spark, data_dir).where("created_tstamp >= '2015-10-18'").where(
        "created_tstamp < '2015-11-17'").selectExpr(
        "event_id", "event_type", "created_tstamp", "latitude AS b_lat", "longitude AS b_lon")
    con = _with_valid(data_dir)
    con.register("near", _distances(spark, lanes, found).where("miles < 1").toPandas())
    want = con.execute(traffic.EVENT_LANE_STATE_SQL).df()
    assert len(want)
    assert_same_rows(traffic.event_lane_state(spark, data_dir).toPandas(), want)


def test_lane_state_at_the_edges_of_the_hour(spark):
    from roadflow.operators.traffic import event_lane_state
    at = lambda text: dt.datetime.fromisoformat(f"2015-11-01 {text}")
    found = spark.createDataFrame([(1, "accidents", at("08:00:00"), 39.0, -77.0), (2, "accidents", at("08:30:00"), 39.0, -77.0)],
                                  "event_id long, event_type string, created_tstamp timestamp_ntz, latitude double, longitude double")
    lanes = spark.createDataFrame([(n, 39.0, -77.0) for n in range(1, 6)] + [(9, None, -77.0)],
                                  "lane_id long, latitude double, longitude double")
    rows = [(1, 10, "07:00:00"), (2, 11, "06:59:59"), (3, 12, "08:00:00"), (3, 13, "08:00:00"), (3, 14, "08:00:01"),
            (4, 15, "07:45:00"), (4, 16, "07:50:00"), (9, 17, "07:50:00")]
    valid = spark.createDataFrame([(lane, i, at(t), None, -1.0) for lane, i, t in rows],
                                  "lane_id long, reading_id long, measured_local timestamp_ntz, flow int, speed double")
    got = {(r.event_id, r.lane_id): r.reading_id for r in event_lane_state(found, valid, lanes).collect()}
    assert got == {(1, 1): 10, (1, 3): 13, (1, 4): 16, (2, 3): 14, (2, 4): 16}


def test_only_events_near_readings_in_time_look_for_detectors(spark):
    from roadflow.operators.traffic import events_while_measured
    at = dt.datetime.fromisoformat
    found = spark.createDataFrame([(1, at("2015-11-01 06:59:59")), (2, at("2015-11-01 07:00:00")), (3, at("2015-11-01 09:59:59")),
                                   (4, at("2015-11-01 10:00:00"))], "event_id long, created_tstamp timestamp_ntz")
    readings = spark.createDataFrame([(at("2015-11-01 08:30:00"),)] * 2, "measured_local timestamp_ntz")
    assert sorted(r.event_id for r in events_while_measured(found, readings).collect()) == [2, 3]


def test_best_split_equals_trying_all():
    from roadflow.operators.traffic import best_split
    rng = np.random.default_rng(8)
    for n in (14, 15, 30):
        for high in (2, 4, 1000):
            levels = [int(v) for v in rng.integers(0, high, n)]
            levels[0] = levels[-1] + 1

            def error(at):
                return sum(sum((x - Fraction(sum(part), len(part))) ** 2 for x in part) for part in (levels[:at], levels[at:]))

            want = min(range(7, n - 6), key=error)
            at, before, after, explained = best_split(levels, 7)
            whole = sum((x - Fraction(sum(levels), n)) ** 2 for x in levels)
            assert at == want and explained == pytest.approx(float(1 - error(want) / whole), abs=1e-12)
            assert (before, after) == (sum(levels[:at]) / at, sum(levels[at:]) / (n - at))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_lane_shifts_equal_trying_all_days(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    days = con.execute(f"""SELECT lane_id, reading_date, median(flow) AS level FROM ({cleaning.INGEST_READINGS_SQL})
                           WHERE flow >= 0 GROUP BY ALL ORDER BY ALL""").df()
    want = {}
    for lane, g in days.groupby("lane_id"):
        x = g.level.to_numpy()
        if len(x) >= 14 and len(set(x)) > 1:
            errors = [len(a) * a.var() + len(b) * b.var() for a, b in ((x[:i], x[i:]) for i in range(7, len(x) - 6))]
            best = min(errors)
            want[lane] = len(x), {g.reading_date.iloc[i + 7].date() for i, e in enumerate(errors) if e < best + 1e-6}, 1 - best / (len(x) * x.var())
    got = traffic.lane_flow_shifts(spark, data_dir).collect()
    assert {r.lane_id for r in got} == set(want)
    for r in got:
        n, dates, explained = want[r.lane_id]
        assert r.n_days == n and r.shift_date == min(dates) and r.explained == pytest.approx(explained, abs=1e-9)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_travel_times_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    links = []
    zones = zone_table(tables.read_lanes(spark, data_dir)).where("latitude IS NOT NULL").toPandas()
    for (road, direction), g in zones.groupby(["road", "direction"]):
        axis = {"north": g.latitude, "south": -g.latitude, "east": g.longitude, "west": -g.longitude}.get(direction)
        if axis is not None:
            g = g.assign(axis=axis).sort_values(["axis", "zone_id"])
            length = inverse_meters(*(g[c].to_numpy()[s] for s in (slice(None, -1), slice(1, None))
                                      for c in ("latitude", "longitude"))) / METERS_PER_MILE
            links += [(road, direction, len(g) - 1, *link) for link in zip(g.zone_id, g.zone_id[1:], length)]
    con = _with_valid(data_dir)
    con.register("links", pd.DataFrame(links, columns=["road", "direction", "n_links", "zone_id", "next_zone_id", "length"]))
    want = con.execute(traffic.ROAD_TRAVEL_TIMES_SQL).df()
    assert len(want)
    assert_same_rows(traffic.road_travel_times(spark, data_dir).toPandas(), want, digits=4)


def test_hourly_speeds_spread_over_tasks_by_the_number_of_readings(spark, sf001, monkeypatch, capsys):
    few = traffic.road_travel_times(spark, sf001).toPandas()
    monkeypatch.setattr(spread_out, "__kwdefaults__", {"task_rows": 100})
    tasks = -(-tables.read_readings(spark, sf001).count() // 100)
    many = traffic.road_travel_times(spark, sf001)
    many.explain()
    plan = capsys.readouterr().out
    assert re.search(rf"hashpartitioning\(next_zone_id#\d+L, reading_date#\d+, hour#\d+, {tasks}\)", plan)
    assert_same_rows(many.toPandas(), few, digits=9)
