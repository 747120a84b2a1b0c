"""Distances along roads, against a search over every node of the map."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from roadflow.functions.geodesic import METERS_PER_MILE, inverse_meters
from roadflow.operators import network
from roadflow.plans import zones as jobs


def miles(a, b):
    return float(inverse_meters(*(np.array([v]) for v in (*a, *b)))[0]) / METERS_PER_MILE


def all_distances(nodes, ways):
    """Shortest distance between all nodes of the ways, by relaxing every stretch until nothing changes."""
    place = {n: i for i, n in enumerate(sorted({n for way in ways for n in way if n in nodes}))}
    far = np.full((len(place), len(place)), np.inf)
    np.fill_diagonal(far, 0.0)
    for way in ways:
        way = [n for n in way if n in nodes]
        for a, b in zip(way, way[1:]):
            i, j = place[a], place[b]
            far[i, j] = far[j, i] = min(far[i, j], miles(nodes[a], nodes[b]))
    for k in range(len(place)):
        np.minimum(far, far[:, k:k + 1] + far[k:k + 1], out=far)
    return place, far


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_zone_distances_equal_the_full_search(spark, request, folder):
    data = request.getfixturevalue(folder)
    table = pd.read_parquet(f"{data}/map_nodes.parquet")
    nodes = dict(zip(table.node_id, zip(table.latitude, table.longitude)))
    table = pd.read_parquet(f"{data}/map_ways.parquet")
    major = table[table.highway.str.lower().isin(["motorway", "trunk", "primary"])]
    place, far = all_distances(nodes, major.node_ids)

    entry = {}
    for z in jobs.zone_table(spark, data).where("latitude IS NOT NULL").collect():
        there = np.array([nodes[n] for n in place])
        d = inverse_meters(np.full(len(there), z.latitude), np.full(len(there), z.longitude), there[:, 0], there[:, 1])
        best, node = min(zip(d / METERS_PER_MILE, place))
        if best <= 0.25:
            entry[z.zone_id] = best, place[node]
    want = {}
    for e in jobs.zone_neighbor_edges(spark, data).collect():
        if e.zone_id in entry and e.neighbor_id in entry:
            (a, i), (b, j) = entry[e.zone_id], entry[e.neighbor_id]
            if a + b + far[i, j] < 10:
                want[e.zone_id, e.neighbor_id] = e.miles, a + b + far[i, j]
    got = {(r.zone_id, r.neighbor_id): (r.miles, r.road_miles) for r in jobs.zone_road_distances(spark, data).collect()}
    assert want and set(got) == set(want)
    for pair, (straight, road) in got.items():
        assert (straight, road) == pytest.approx(want[pair], abs=1e-6)
        assert road == got[pair[::-1]][1] and road >= straight


def test_small_tiles_change_nothing(spark, sf01, monkeypatch):
    want = sorted(map(tuple, jobs.zone_road_distances(spark, sf01).collect()))
    monkeypatch.setattr(network, "TILE", 0.02)
    assert sorted(map(tuple, jobs.zone_road_distances(spark, sf01).collect())) == want
