"""Forecasts by a model of the user's own."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np

from roadflow import BOX_COLS, EVENT_TYPES
from roadflow.operators import forecast as FC
from roadflow.plans import events

BOX = (1.0, 2.0, 3.0, 4.0)


class LastValue:
    """Answers the last count it saw; made up for the test to fail in several ways."""

    last = None

    def fit(self, x, y):
        assert self.last is None, "a fitted model came back"
        assert np.all(np.diff(x[:, 0] * 12 + x[:, 1]) >= 0)
        if y[0] == 13:
            raise RuntimeError("unlucky")
        self.last = y[-1]

    def predict(self, x):
        if (x[:, 1] == 5).any():
            raise KeyError("May")
        return [math.nan if month == 6 else self.last for month in x[:, 1]]


def history(spark, boxes):
    rows = [(*box, dt.date(2014, m, 1), *([n] * 6)) for box, counts in boxes.items() for m, n in enumerate(counts, 1)]
    return spark.createDataFrame(rows, f"lat1 double, long1 double, lat2 double, long2 double, date date, "
                                       f"{', '.join(f'{t} long' for t in EVENT_TYPES)}")


def test_requests_are_answered_by_an_own_model(spark):
    other, failing, unknown = (5.0, *BOX[1:]), (6.0, *BOX[1:]), (7.0, *BOX[1:])
    known = history(spark, {BOX: [3, 4, 8], other: [1], failing: [13, 1]})
    asked = [(BOX, 4), (BOX, 5), (BOX, 6), (other, 7), (failing, 7), (unknown, 7), (BOX, 4)]
    requests = spark.createDataFrame([(i, *box, dt.date(2016, m, 3)) for i, (box, m) in enumerate(asked)],
                                     "trial_id long, lat1 double, long1 double, lat2 double, long2 double, start_date date")
    model = LastValue()
    got = FC.forecast_requests(known, requests, {**FC.METHOD_BY_TYPE, "roadwork": model, "obstruction": model})
    assert [r.roadwork for r in got.orderBy("trial_id").collect()] == [8, 0, 0, 1, 0, 0, 8]
    assert model.last is None

    answers = FC.forecast_own(FC.box_series(known), FC.request_points(requests), model).where("event_type = 'roadwork'")
    errors = {(r.lat1, r.t_month): r.error for r in answers.collect()}
    assert errors == {(1.0, 4): None, (1.0, 5): "KeyError: 'May'", (1.0, 6): "prediction is not a finite number",
                      (5.0, 7): None, (6.0, 7): "RuntimeError: unlucky", (7.0, 7): "IndexError: "
                      "index 0 is out of bounds for axis 0 with size 0"}


def seasonal_errors(rows):
    """Scored rows, failures and mean error of the monthly means, by event type."""
    series = defaultdict(lambda: ([], []))
    for r in rows:
        for t in EVENT_TYPES:
            if r[t] is not None and r.date.year <= 2016:
                series[(t, *(r[c] for c in BOX_COLS))][r.date.year == 2016].append((r.date.month, r[t]))
    errors, failed = defaultdict(list), defaultdict(int)
    for (t, *_), (train, scored) in series.items():
        for month, count in scored:
            same = [n for m, n in train if m == month]
            answered = len(train) >= 12 and same
            failed[t] += not answered
            errors[t].append(abs(count - (sum(same) / len(same) if answered else 0.0)))
    return {t: (len(e), failed[t], sum(e) / len(e)) for t, e in errors.items()}


def test_backtest_of_the_monthly_means(spark, odd, tmp_path):
    want = seasonal_errors(spark.read.parquet(f"{odd}/box_history.parquet").collect())
    got = {r.event_type: r for r in events.own_model_backtest(spark, odd, failures_path=str(tmp_path / "failed")).collect()}
    assert set(got) == set(want)
    for t, (n, failed, mae) in want.items():
        assert (got[t].n_scored, got[t].n_failed) == (n, failed) and abs(got[t].own_mae - mae) < 1e-9
    compared = {(r.event_type, r.method): r.mae for r in events.forecast_method_comparison(spark, odd).collect()}
    for t, r in got.items():
        assert all(abs(r[f"{m}_mae"] - compared[t, m]) < 1e-9 for m in ("linear", "knn", "svr"))
    reasons = {r.error for r in spark.read.parquet(str(tmp_path / "failed")).collect()}
    assert reasons and all(r.startswith(("ValueError: fewer than 12 rows", "ValueError: no rows for month")) for r in reasons)
