"""The Gaussian process, against dense covariance matrices of all rows."""

from __future__ import annotations

import numpy as np
import pytest

from roadflow import EVENT_TYPES
from roadflow.operators import gaussian_process as GP
from roadflow.plans import roads


def dense(x, y, scales, length, ratio, height, asked):
    """Log likelihood of all rows, and mean and covariance of the process at ``asked``."""
    def k(a, b):
        return height * np.exp(-(((a[:, None] - b[None]) / scales) ** 2).sum(axis=2) / (2 * length ** 2))

    cov = k(x, x) + ratio * height * np.eye(len(x))
    centered = y - y.mean()
    solved = np.linalg.solve(cov, centered)
    likelihood = -0.5 * (centered @ solved + np.linalg.slogdet(cov)[1] + len(y) * np.log(2 * np.pi))
    at = k(asked, x)
    return likelihood, y.mean() + at @ solved, k(asked, asked) - at @ np.linalg.solve(cov, at.T)


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(6)
    inputs = np.column_stack([rng.normal(size=14) * 3, rng.integers(1, 13, 14)]).astype(float)
    x = inputs[rng.integers(0, 14, 90)]
    return inputs, x, 5 + 3 * np.sin(x[:, 0]) + x[:, 1] / 4 + rng.normal(size=90) * 0.4


def test_fit_equals_the_dense_process(spark, sample):
    inputs, x, y = sample
    df = spark.createDataFrame([("a", *map(float, r), float(v)) for r, v in zip(x, y)] + [("b", 0.0, 1.0, 2.0)] * 3,
                               "t string, u double, v double, y double")
    fit = GP.fit_process(df, ["u", "v"], "y", "t", inputs)
    p, scales = fit.posteriors["a"], fit.scales

    def likelihood(length, ratio):
        cov = np.exp(-(((x[:, None] - x[None]) / scales) ** 2).sum(axis=2) / (2 * length ** 2)) + ratio * np.eye(len(x))
        height = (y - y.mean()) @ np.linalg.solve(cov, y - y.mean()) / len(y)
        return dense(x, y, scales, length, ratio, height, inputs)[0], ratio, height

    best, ratio, height = max(likelihood(fit.length_scale, r) for r in GP.NOISE_RATIOS)
    assert p.log_likelihood == pytest.approx(best, rel=1e-6)
    assert p.noise == pytest.approx(ratio * height, rel=1e-5)
    totals = {length: max(likelihood(length, r) for r in GP.NOISE_RATIOS)[0] for length in GP.LENGTH_SCALES}
    assert fit.length_scale == max(totals, key=totals.get)

    asked = spark.createDataFrame([(g, *map(float, inputs[i])) for g, i in ((1, 0), (1, 3), (1, 3), (2, 5))],
                                  "g long, u double, v double")
    got = {r.g: r for r in GP.predict_sums(asked, fit, "g", ["a", "c"]).collect()}
    _, mean, cov = dense(x, y, scales, fit.length_scale, ratio, height, inputs)
    for g, rows in ((1, [0, 3, 3]), (2, [5])):
        assert got[g].a == pytest.approx(mean[rows].sum(), rel=1e-5)
        assert got[g].a_sd == pytest.approx(np.sqrt(cov[np.ix_(rows, rows)].sum() + len(rows) * p.noise), rel=1e-4)
        assert got[g].c is None


def test_no_training_rows(spark):
    df = spark.createDataFrame([], "t string, u double, y double")
    fit = GP.fit_process(df, ["u"], "y", "t", np.zeros((1, 1)))
    assert fit.posteriors == {}


def test_segment_forecasts_follow_the_counts(spark, sf01):
    """The process learns from the counts that the polynomial learns from, so both agree on the level."""
    process = roads.forecast_segment_events_gp(spark, sf01).toPandas()
    polynomial = roads.forecast_segment_events(spark, sf01).toPandas()
    assert len(process) == len(polynomial)
    for t in EVENT_TYPES:
        assert process[t].sum() == pytest.approx(polynomial[t].sum(), rel=0.25)
        assert (process[f"{t}_sd"][process[t] != 0] > 0).all()
