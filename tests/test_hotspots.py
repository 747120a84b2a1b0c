"""Hot spots, against clustering by all pairs of events."""

from __future__ import annotations

import numpy as np
import pytest

from roadflow.functions.geodesic import inverse_meters
from roadflow.operators.components import component_of_nodes
from roadflow.operators.hotspots import event_hot_spots
from roadflow.plans import events as jobs

SCHEMA = "event_id long, event_type string, latitude double, longitude double"


def all_pairs(rows, radius=160.9344, least=10):
    want = []
    for kind in sorted({r[1] for r in rows}):
        ids, lat, lon = (np.array(c) for c in zip(*sorted((r[0], r[2], r[3]) for r in rows if r[1] == kind)))
        i, j = np.nonzero((abs(lat[:, None] - lat) < 0.0016) & (abs(lon[:, None] - lon) < 0.004))
        far = inverse_meters(lat[i], lon[i], lat[j], lon[j])
        i, j, far = (a[far <= radius] for a in (i, j, far))
        dense = np.bincount(i, minlength=len(ids)) >= least
        spot = np.where(dense, np.arange(len(ids)), len(ids))
        while True:
            both = dense[i] & dense[j]
            before = spot.copy()
            np.minimum.at(spot, i[both], spot[j[both]])
            if (spot == before).all():
                break
        for at in np.flatnonzero(~dense):
            near = [(d, b) for d, b in zip(far[i == at], j[i == at]) if dense[b]]
            if near:
                spot[at] = spot[min(near)[1]]
        for s in np.unique(spot[spot < len(ids)]):
            inside = spot == s
            want.append((kind, int(ids[s]), int(inside.sum()), int((inside & dense).sum()), lat[inside].mean(), lon[inside].mean()))
    return sorted(want)


def check(got, want):
    got = sorted(map(tuple, got.collect()))
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert np.allclose([g[4:] for g in got], [w[4:] for w in want], atol=1e-9)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_events(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = [(r.event_id, r.event_type, r.latitude, r.longitude) for r in jobs.ingest_traffic_events(spark, data).collect()]
    want = all_pairs(rows)
    assert want
    check(jobs.event_hot_spots(spark, data), want)


def test_made_up_places(spark):
    """Chains of cells, copies at one place, and clumps whose distance is close to the radius."""
    rng = np.random.default_rng(5)
    step = 160.9344 / 110_990
    places = [(39 + i * step / 2, -77.0) for i in range(25) for _ in range(5)] + [(39.1, -77.0)] * 40
    for k, gap in enumerate((0.9, 0.99, 0.999, 0.99999, 1.0001, 1.01)):
        for side in (0, gap * step):
            places += [(39.2 + k / 100 + side - (1 if side else -1) * d, -77.0) for d in rng.random(12) * 1e-6]
    places += [tuple(p) for p in rng.normal((39.5, -77.2), 0.0012, (400, 2))]
    rows = [(int(i), "accidents", float(a), float(b)) for i, (a, b) in zip(rng.permutation(len(places)), places)]
    check(event_hot_spots(spark.createDataFrame(rows, SCHEMA)), all_pairs(rows))
    assert event_hot_spots(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components(spark):
    links = [(i + 1, i) for i in range(10, 60)] + [(100, 105), (105, 103), (103, 103), (7, 7), (200, 201), (201, 202), (202, 200)]
    got = dict(map(tuple, component_of_nodes(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 10 for i in range(10, 61)}, 100: 100, 105: 100, 103: 100, 200: 200, 201: 200, 202: 200}
