"""Queries without a SQL statement, recomputed by brute force in pandas/NumPy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from roadflow.functions import geodesic as G
from roadflow.plans import cleaning, events, roads, zones
from tests.conftest import duck
from tests.helpers import assert_same_rows


def _zone_labels(data_dir):
    return duck(data_dir).execute(cleaning.CLEAN_ZONE_READINGS_SQL).df()


def _pools(labels, lanes, edges):
    """Pool count, sum and sum of squares per zone minute, by explicit lists."""
    lane_no = dict(zip(lanes.lane_id, lanes.lane_number))
    valid = labels[labels.is_valid].copy()
    valid["lane_number"] = valid.lane_id.map(lane_no)
    pools: dict = {}
    for r in valid.itertuples():
        pools.setdefault((r.zone_id, r.reading_date, r.minute_of_day), [[], 0])[0].append(r.flow)
    senders = {}
    for r in valid[valid.lane_number == 1].itertuples():
        senders.setdefault((r.zone_id, r.reading_date, r.minute_of_day), []).append(r.flow)
    targets = edges.groupby("zone_id").neighbor_id.apply(list).to_dict()
    for (z, d, m), flows in senders.items():
        for nb in targets.get(z, []):
            entry = pools.setdefault((nb, d, m), [[], 0])
            entry[0].extend(flows)
            entry[1] += len(flows)
    return pools


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_neighbor_recheck_by_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    labels = _zone_labels(data_dir)
    lanes = pd.read_parquet(f"{data_dir}/lanes.parquet")
    edges = zones.zone_neighbor_edges(spark, data_dir).toPandas()
    pools = _pools(labels, lanes, edges)
    want_labels = labels.copy()
    for i, r in want_labels.iterrows():
        if not r.is_valid:
            continue
        xs = pools[(r.zone_id, r.reading_date, r.minute_of_day)][0]
        n, s = len(xs), sum(xs)
        m = s // n
        if n * (r.flow - m) ** 2 > 9 * sum((x - m) ** 2 for x in xs):
            want_labels.at[i, "is_valid"] = False
            want_labels.at[i, "reason"] = "neighbor_outlier"
    got = cleaning.clean_neighbor_readings(spark, data_dir).toPandas()
    assert_same_rows(got, want_labels)
    stats = []
    for (z, d, m_), (xs, received) in pools.items():
        n, s = len(xs), sum(xs)
        t = s // n
        stats.append((z, d, m_, n - received, received, n, s, t,
                      math.sqrt(sum((x - t) ** 2 for x in xs) / n)))
    want = pd.DataFrame(stats, columns=["zone_id", "reading_date", "minute_of_day", "own_count",
                                        "received_count", "pool_size", "pool_sum",
                                        "truncated_mean", "stddev"])
    assert_same_rows(cleaning.neighborhood_flow_stats(spark, data_dir).toPandas(), want)


def test_flow_model_by_lstsq(spark, sf01):
    labels = _zone_labels(sf01)
    lanes = pd.read_parquet(f"{sf01}/lanes.parquet")[["lane_id", "latitude", "longitude"]]
    valid = labels[labels.is_valid]
    max_flow = valid.flow.max()
    train = valid.merge(lanes, on="lane_id").dropna(subset=["latitude", "longitude"])
    x = np.column_stack([(train.longitude + 180) / 360, (train.latitude + 90) / 180])
    y = train.flow.to_numpy(float) / max_flow
    w, *_ = np.linalg.lstsq(x, y, rcond=None)
    mse = np.mean((y - x @ w) ** 2)
    got = cleaning.train_flow_model(spark, sf01).first()
    assert got["max_flow"] == max_flow and got["n_train"] == len(train)
    assert abs(got["train_mse"] - mse) <= 1e-9 + 1e-6 * mse
    # Compare predictions rather than the poorly conditioned weights.
    pred = x @ np.array([got["w_longitude"], got["w_latitude"]])
    assert np.max(np.abs(pred - x @ w)) < 1e-6
    imputed = cleaning.impute_rejected_flows(spark, sf01).toPandas()
    assert len(imputed) == int((~labels.is_valid).sum())
    rej = imputed.merge(lanes, on="lane_id", how="left")
    expect = max_flow * (got["w_longitude"] * (rej.longitude + 180) / 360
                         + got["w_latitude"] * (rej.latitude + 90) / 180)
    assert np.allclose(rej.predicted_flow.fillna(-1), expect.fillna(-1))


def test_event_nearest_road_by_brute_force(spark, odd):
    ev = pd.read_parquet(f"{odd}/traffic_events.parquet").dropna(subset=["latitude", "longitude"])
    ev = ev.drop_duplicates("event_id")
    nodes = pd.read_parquet(f"{odd}/map_nodes.parquet")
    ways = pd.read_parquet(f"{odd}/map_ways.parquet")
    refs = ways.explode("node_ids").dropna(subset=["node_ids"])
    refs["node_id"] = refs.node_ids.astype("int64")
    first_way = refs.groupby("node_id").way_id.min()
    ref_nodes = nodes[nodes.node_id.isin(first_way.index)].reset_index(drop=True)
    got = roads.event_nearest_road(spark, odd).toPandas().set_index("event_id")
    limit = 0.25 * G.METERS_PER_MILE
    for e in ev.itertuples():
        d = G.inverse_meters(np.full(len(ref_nodes), e.latitude), np.full(len(ref_nodes), e.longitude),
                             ref_nodes.latitude.to_numpy(), ref_nodes.longitude.to_numpy())
        ok = d <= limit
        row = got.loc[e.event_id]
        if not ok.any():
            assert pd.isna(row.node_id)
            continue
        cand = pd.DataFrame({"d": d[ok], "node_id": ref_nodes.node_id[ok]}).sort_values(["d", "node_id"])
        assert row.node_id == cand.node_id.iloc[0]
        assert row.way_id == first_way[cand.node_id.iloc[0]]
        assert abs(row.miles * G.METERS_PER_MILE - cand.d.iloc[0]) < 1e-5
    assert len(got) == len(ev)


def test_segment_features_by_brute_force(spark, odd):
    nodes = pd.read_parquet(f"{odd}/map_nodes.parquet").set_index("node_id")
    ways = pd.read_parquet(f"{odd}/map_ways.parquet")
    got = roads.segment_features(spark, odd).toPandas().set_index("way_id")
    major = ways[ways.highway.str.lower().isin(["motorway", "trunk", "primary"]).fillna(False)]
    assert set(got.index) == set(major.way_id)
    for w in major.itertuples():
        pts = [nodes.loc[n, ["latitude", "longitude"]].to_numpy(float) for n in w.node_ids
               if n in nodes.index]
        length = 0.0
        if len(pts) > 1:
            a, b = np.array(pts[:-1]), np.array(pts[1:])
            length = G.inverse_meters(a[:, 0], a[:, 1], b[:, 0], b[:, 1]).sum() / G.METERS_PER_MILE
        assert abs(got.loc[w.way_id, "length_miles"] - length) < 1e-9
        text = (w.lanes or "").strip()
        lanes = int(text) if text.isdigit() else None
        assert (pd.isna(got.loc[w.way_id, "lanes"]) and lanes is None) or got.loc[w.way_id, "lanes"] == lanes


def test_segment_forecast_by_lstsq(spark, sf001):
    training = roads.segment_monthly_event_counts(spark, sf001).toPandas()
    training = training[training.lanes.notna()]
    got = roads.forecast_segment_events(spark, sf001).toPandas().set_index("trial_id")
    box_ways = roads.ways_in_boxes(spark, sf001).toPandas()
    trials = pd.read_parquet(f"{sf001}/trials.parquet")
    seg = training.drop_duplicates("way_id").set_index("way_id")[["length_miles", "lanes"]]

    def terms(l, n, m):
        f = [l, n, m]
        return [1.0, *f] + [f[i] * f[j] for i in range(3) for j in range(i, 3)]

    for t, part in training.groupby("event_type"):
        x = np.array([terms(r.length_miles, r.lanes, r.month_of_year) for r in part.itertuples()])
        w, *_ = np.linalg.lstsq(x, part.event_count.to_numpy(float), rcond=None)
        for tr in trials.itertuples():
            ways_here = box_ways[(box_ways.lat1 == tr.lat1) & (box_ways.long1 == tr.long1)
                                 & (box_ways.lat2 == tr.lat2) & (box_ways.long2 == tr.long2)].way_id
            ways_here = [wid for wid in ways_here if wid in seg.index]
            month = pd.Timestamp(tr.start_date).month
            want = sum(np.dot(terms(seg.loc[wid, "length_miles"], seg.loc[wid, "lanes"], month), w)
                       for wid in ways_here)
            assert abs(got.loc[tr.trial_id, t] - want) <= 1e-6 * max(1.0, abs(want))


def test_box_geometry(spark, odd):
    trials = pd.read_parquet(f"{odd}/trials.parquet")
    boxes = trials[["lat1", "long1", "lat2", "long2"]].drop_duplicates()
    got = roads.box_sizes(spark, odd).toPandas()
    assert len(got) == len(boxes)
    g = got.sort_values(["lat1", "long1", "lat2", "long2"]).reset_index(drop=True)
    diag = G.inverse_meters(g.lat1, g.long1, g.lat2, g.long2) / G.METERS_PER_MILE
    width = G.inverse_meters(g.lat1, g.long1, g.lat1, g.long2) / G.METERS_PER_MILE
    assert np.allclose(g.diagonal_miles, diag) and np.allclose(g.width_miles, width)
    top = roads.max_box_diagonal(spark, odd).first()
    assert abs(top["max_diagonal_miles"] - diag.max()) < 1e-9 and top["n_boxes"] == len(boxes)
    nodes = pd.read_parquet(f"{odd}/map_nodes.parquet")
    ext = roads.map_extent(spark, odd).first()
    assert ext["min_latitude"] == nodes.latitude.min() and ext["max_longitude"] == nodes.longitude.max()
    d = G.inverse_meters([nodes.latitude.min()], [nodes.longitude.min()],
                         [nodes.latitude.max()], [nodes.longitude.max()])[0] / G.METERS_PER_MILE
    assert abs(ext["diagonal_miles"] - d) < 1e-9


def test_study_area_diagonal():
    # The study area's corners, about 75.86 miles corner to corner.
    d = G.inverse_meters([38.79226], [-77.57], [39.42083], [-76.411881])[0] / G.METERS_PER_MILE
    assert abs(d - 75.858) < 1e-3


def test_missing_box_keys(spark, odd):
    trials = pd.read_parquet(f"{odd}/trials.parquet")
    hist = pd.read_parquet(f"{odd}/box_history.parquet")
    cols = ["lat1", "long1", "lat2", "long2"]
    known = set(map(tuple, hist[cols].drop_duplicates().to_numpy()))
    want = {tuple(b) for b in trials[cols].drop_duplicates().to_numpy() if tuple(b) not in known}
    got = events.missing_boxes(spark, odd).toPandas()
    assert {tuple(r) for r in got[cols].to_numpy()} == want
    for r in got.itertuples():
        parts = r.box_key.split("_")
        assert [float(p) for p in parts] == [r.lat1, r.long1, r.lat2, r.long2]
        assert all("e" not in p.lower() and "." in p for p in parts)
