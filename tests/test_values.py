"""Values of queries that vary another one, recomputed with pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd

from roadflow.plans import cleaning, roads, zones
from tests.conftest import duck
from tests.helpers import assert_same_rows


def test_flow_model_with_time_by_lstsq(spark, sf001):
    labels = duck(sf001).execute(
        f"SELECT l.*, epoch(CAST(substr(r.measurement_start, 1, 19) AS TIMESTAMP)) AS seconds "
        f"FROM ({cleaning.CLEAN_ZONE_READINGS_SQL}) l JOIN (SELECT DISTINCT reading_id, measurement_start "
        f"FROM readings) r USING (reading_id) WHERE is_valid").df()
    lanes = pd.read_parquet(f"{sf001}/lanes.parquet")[["lane_id", "latitude", "longitude"]]
    train = labels.merge(lanes, on="lane_id").dropna(subset=["latitude", "longitude"])
    as_of = pd.Timestamp("2016-01-01").timestamp()
    x = np.column_stack([train.seconds / as_of, (train.longitude + 180) / 360, (train.latitude + 90) / 180])
    y = train.flow.to_numpy(float) / labels.flow.max()
    w, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = cleaning.train_flow_model_as_of(spark, sf001).first()
    assert got["n_train"] == len(train) and got["max_flow"] == labels.flow.max()
    assert np.allclose([got["w_time"], got["w_longitude"], got["w_latitude"]], w, rtol=1e-5)
    assert np.isclose(got["train_mse"], np.mean((y - x @ w) ** 2), rtol=1e-7)


def test_five_minute_check_by_exact_sums(spark, odd):
    labels = duck(odd).execute(cleaning.CLEAN_ZONE_READINGS_SQL).df()
    labels["bucket"] = labels.minute_of_day // 5
    want = []
    for _, group in labels.groupby(["zone_id", "reading_date", "bucket"]):
        kept = [int(x) for x in group.flow if x >= 0]
        n, s, q = len(kept), sum(kept), sum(x * x for x in kept)
        for r in group.itertuples():
            x = int(r.flow)
            reason = "negative_flow" if x < 0 else "zone_outlier" if (n * x - s) ** 2 > n * q - s * s else None
            want.append((r.reading_id, r.bucket, reason is None, reason))
    got = cleaning.clean_zone_readings_5min(spark, odd).toPandas()[["reading_id", "bucket", "is_valid", "reason"]]
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns))


def test_road_counts_by_all_pairs(spark, odd):
    nodes = pd.read_parquet(f"{odd}/map_nodes.parquet").dropna(subset=["latitude", "longitude"])
    ways = pd.read_parquet(f"{odd}/map_ways.parquet").explode("node_ids").dropna(subset=["node_ids"])
    places = ways.assign(node_id=ways.node_ids.astype("int64")).merge(nodes, on="node_id")
    got = roads.box_road_counts(spark, odd).toPandas()
    assert len(got) == len(pd.read_parquet(f"{odd}/trials.parquet")[["lat1", "long1", "lat2", "long2"]].drop_duplicates())
    assert got.road_count.sum() > 0
    for box in got.itertuples():
        inside = (places.latitude.between(*sorted([box.lat1, box.lat2]))
                  & places.longitude.between(*sorted([box.long1, box.long2])))
        assert box.road_count == places[inside].way_id.nunique()
        assert box.has_roads == (box.road_count > 0)


def test_distance_lists_hold_every_edge(spark, sf001):
    edges = zones.zone_neighbor_edges(spark, sf001).toPandas().sort_values(["zone_id", "neighbor_id"])
    want = {z: list(zip(g.neighbor_id, g.miles, strict=True)) for z, g in edges.groupby("zone_id")}
    got = {r["zone_id"]: [tuple(n) for n in r["neighbors"]]
           for r in zones.zone_neighbor_distance_lists(spark, sf001).collect()}
    assert got == want and want
