"""Per-box forecasts: hand-worked series, SVR optimality and table laws."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from roadflow.operators import forecast as FC

BOX = (39.0, -77.0, 39.1, -76.9)


def history(spark, points, box=BOX):
    """Box history rows with accidents and roadwork set from (year, month, count)."""
    from roadflow.sources.schemas import BOX_HISTORY
    rows = [(*box, dt.date(y, m, 1), c, c, None, None, None, None) for y, m, c in points]
    return spark.createDataFrame(rows, BOX_HISTORY)


def trials(spark, when, box=BOX, trial_id=1):
    from roadflow.sources.schemas import TRIALS
    return spark.createDataFrame([(trial_id, *box, when, when)], TRIALS)


def predict(spark, method, points, when):
    series = FC.box_series(history(spark, points))
    pts = FC.request_points(trials(spark, when), types=["accidents"])
    rows = FC.METHODS[method](series.filter("event_type = 'accidents'"), pts).collect()
    return rows[0]["prediction"] if rows else None


def test_linear_and_knn_hand_cases(spark):
    pts = [(2012, 1, 1), (2012, 2, 2), (2013, 1, 3), (2013, 2, 4)]
    assert abs(predict(spark, "linear", pts, dt.date(2014, 3, 1)) - 7.0) < 1e-9
    assert abs(predict(spark, "knn", pts, dt.date(2014, 3, 1)) - 3.0) < 1e-9


def test_linear_collinear_and_single_point(spark):
    assert abs(predict(spark, "linear", [(2012, 1, 1), (2013, 2, 3)], dt.date(2014, 1, 1)) - 3.0) < 1e-9
    assert abs(predict(spark, "linear", [(2012, 5, 7)], dt.date(2016, 1, 1)) - 7.0) < 1e-9
    # A constant month gets slope 0; the year trend alone remains.
    assert abs(predict(spark, "linear", [(2012, 3, 1), (2013, 3, 2), (2014, 3, 3)],
                       dt.date(2015, 7, 1)) - 4.0) < 1e-9


def test_linear_matches_lstsq(spark):
    rng = np.random.default_rng(11)
    pts = [(int(y), int(m), int(c)) for y, m, c in
           zip(rng.integers(2012, 2017, 40), rng.integers(1, 13, 40), rng.integers(0, 30, 40))]
    got = predict(spark, "linear", pts, dt.date(2017, 4, 1))
    x = np.array([[y, m] for y, m, _ in pts], dtype=float)
    y = np.array([c for _, _, c in pts], dtype=float)
    a = np.column_stack([np.ones(len(x)), x])
    w, *_ = np.linalg.lstsq(a, y, rcond=None)
    assert abs(got - (w[0] + w[1] * 2017 + w[2] * 4)) < 1e-6


def test_knn_needs_three_rows(spark):
    assert predict(spark, "knn", [(2012, 1, 1), (2012, 2, 2)], dt.date(2014, 3, 1)) is None


def test_svr_kkt_conditions():
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.integers(2012, 2017, 50), rng.integers(1, 13, 50)]).astype(float)
    y = rng.integers(0, 20, 50).astype(float)
    c, eps = 1.0, 0.2
    coef, rho = FC.svr_fit(x, y, c=c, epsilon=eps)
    k = np.exp(-0.5 * ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    f = k @ coef - rho
    r = y - f
    tol = 1e-5
    assert abs(coef.sum()) < 1e-8 and np.all(np.abs(coef) <= c + 1e-12)
    free = (np.abs(coef) > tol) & (np.abs(coef) < c - tol)
    assert np.all(np.abs(np.abs(r[free]) - eps) < 1e-4)
    zero = np.abs(coef) <= tol
    assert np.all(np.abs(r[zero]) <= eps + 1e-4)
    bound = np.abs(coef) >= c - tol
    assert np.all(np.abs(r[bound]) >= eps - 1e-4)
    assert np.all(np.sign(coef[bound]) == np.sign(r[bound]))


def test_svr_single_point_predicts_itself():
    coef, rho = FC.svr_fit(np.array([[2012.0, 5.0]]), np.array([7.0]))
    assert abs(-rho + coef.sum() - 7.0) < 1e-9


def test_unknown_box_and_short_series_fall_back(spark):
    hist = history(spark, [(2012, 1, 1), (2012, 2, 2)])
    other = (38.0, -78.0, 38.1, -77.9)
    from roadflow.sources.schemas import TRIALS
    req = spark.createDataFrame([(1, *BOX, dt.date(2014, 1, 1), dt.date(2014, 2, 1)),
                                 (2, *other, dt.date(2014, 1, 1), dt.date(2014, 2, 1))], TRIALS)
    out = {r["trial_id"]: r for r in FC.forecast_requests(hist, req).collect()}
    assert out[1]["has_history"] and not out[2]["has_history"]
    assert out[1]["roadwork"] == 0.0
    assert all(out[2][t] == 0.0 for t in ("accidents", "roadwork", "device_status"))


def test_forecast_job_laws(spark, odd):
    from roadflow.plans import events
    fc = events.forecast_box_events(spark, odd)
    n_trials = spark.read.parquet(f"{odd}/trials.parquet").count()
    assert fc.count() == n_trials
    assert fc.select("trial_id").distinct().count() == n_trials
    missing = events.missing_boxes(spark, odd)
    known = fc.filter(~F.col("has_history")).select("trial_id").count()
    assert (missing.count() == 0) == (known == 0)


def test_backtest_uses_assigned_methods(spark, sf001):
    from roadflow.plans import events
    rows = {r["event_type"]: r["method"] for r in events.forecast_backtest(spark, sf001).collect()}
    assert rows == {t: m for t, m in FC.METHOD_BY_TYPE.items() if t in rows}
    cmp = events.forecast_method_comparison(spark, sf001)
    assert cmp.filter("best").groupBy("event_type").count().filter("count != 1").count() == 0


def test_svr_repeated_points_equal_multiplicity():
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.integers(2012, 2017, 25), rng.integers(1, 13, 25)]).astype(float)
    y = rng.integers(0, 15, 25).astype(float)
    reps = rng.integers(1, 4, 25)
    xq = np.array([[2017.0, 1.0], [2016.0, 6.0], [2013.0, 12.0]])
    expanded = FC.svr_fit_predict(np.repeat(x, reps, axis=0), np.repeat(y, reps), xq)
    merged = FC.svr_fit_predict(x, y, xq, weights=reps)
    assert np.allclose(expanded, merged, atol=1e-6)


def test_knn_counts_repeated_rows(spark):
    # Three copies of the nearest month fill all three places.
    pts = [(2012, 1, 5), (2012, 1, 5), (2012, 1, 5), (2013, 1, 1), (2012, 2, 9)]
    assert abs(predict(spark, "knn", pts, dt.date(2012, 1, 1)) - 5.0) < 1e-9
    # Two copies, then the later year wins the tie at distance one.
    pts = [(2012, 6, 4), (2012, 6, 4), (2011, 6, 1), (2013, 6, 7)]
    assert abs(predict(spark, "knn", pts, dt.date(2012, 6, 1)) - 5.0) < 1e-9
