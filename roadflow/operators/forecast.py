"""Per-box monthly event forecasts.

A box's series for an event type is its history rows with a count of that
type; features are the raw (year, month) numbers and the target the count.
Three methods answer a request point (box, type, year, month):

* ``linear``: least squares with an intercept, after centering each feature
  and scaling it to unit root sum of squares; computed in closed form from
  exact integer moments per series, entirely in Spark aggregates;
* ``knn``: the mean count of the three series rows nearest the point by
  Euclidean distance on the raw pair, ties to the later year, later month,
  larger count; a window rank per point;
* ``svr``: epsilon-insensitive support-vector regression with an RBF kernel
  and unpenalized intercept, solved to optimality per series by an SMO
  solver inside ``cogroup().applyInPandas`` (one small series per task call).

Wherever a method is named, an own model can stand instead: any object with
``fit(x, y)`` and ``predict(x)``, where a row of ``x`` is a year and a month.

Each method is fitted once per series and evaluated at every distinct
request point of that series; requests join back on the point.
"""

from __future__ import annotations

import copy
from typing import Any, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow import BOX_COLS, EVENT_TYPES

SERIES_KEYS = [*BOX_COLS, "event_type"]
POINT_KEYS = [*SERIES_KEYS, "t_year", "t_month"]

# Method assigned to each event type by the forecast job.
METHOD_BY_TYPE = {
    "accidents": "linear",
    "roadwork": "knn",
    "precipitation": "knn",
    "device_status": "svr",
    "obstruction": "svr",
    "traffic_condition": "svr",
}

PREDICTION_SCHEMA = T.StructType([
    T.StructField("lat1", T.DoubleType()), T.StructField("long1", T.DoubleType()),
    T.StructField("lat2", T.DoubleType()), T.StructField("long2", T.DoubleType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("t_year", T.IntegerType()), T.StructField("t_month", T.IntegerType()),
    T.StructField("n_history", T.LongType()), T.StructField("prediction", T.DoubleType()),
])


def box_series(history: DataFrame, types=EVENT_TYPES) -> DataFrame:
    """Long form of the history: one row per box row and type with a count."""
    return (history.unpivot([*BOX_COLS, "date"], list(types), "event_type", "event_count")
            .filter(F.col("event_count").isNotNull())
            .withColumn("year", F.year("date"))
            .withColumn("month", F.month("date")))


def request_points(requests: DataFrame, date_col: str = "start_date",
                   types=EVENT_TYPES) -> DataFrame:
    """Requests with one row per event type and the (year, month) asked for."""
    return (requests
            .withColumn("event_type", F.explode(F.array(*[F.lit(t) for t in types])))
            .withColumn("t_year", F.year(date_col))
            .withColumn("t_month", F.month(date_col)))


def distinct_points(points: DataFrame) -> DataFrame:
    return points.select(*POINT_KEYS).dropDuplicates()


# ------------------------------------------------------------------ linear


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def _dbl(c: Column) -> Column:
    return c.cast("double")


def forecast_linear(series: DataFrame, points: DataFrame) -> DataFrame:
    """Linear-trend prediction at each point whose series is non-empty."""
    y1, y2, y = F.col("year").cast("long"), F.col("month").cast("long"), F.col("event_count")
    m = series.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.sum(y1).alias("s1"), F.sum(y2).alias("s2"),
        F.sum(y).alias("sy"), F.sum(y1 * y1).alias("s11"), F.sum(y2 * y2).alias("s22"),
        F.sum(y1 * y2).alias("s12"), F.sum(y1 * y).alias("s1y"), F.sum(y2 * y).alias("s2y"))
    n, s1, s2, sy = (_dec(F.col(c)) for c in ("n", "s1", "s2", "sy"))
    c11 = n * _dec(F.col("s11")) - s1 * s1
    c22 = n * _dec(F.col("s22")) - s2 * s2
    c12 = n * _dec(F.col("s12")) - s1 * s2
    c1y = n * _dec(F.col("s1y")) - s1 * sy
    c2y = n * _dec(F.col("s2y")) - s2 * sy
    det = c11 * c22 - c12 * c12
    nd = F.col("n").cast("double")
    # Deviations of the asked point from the series means, times n.
    dx1 = F.col("t_year").cast("double") * nd - _dbl(F.col("s1"))
    dx2 = F.col("t_month").cast("double") * nd - _dbl(F.col("s2"))
    mean = _dbl(F.col("sy")) / nd
    full = mean + (_dbl(c22 * c1y - c12 * c2y) * dx1 + _dbl(c11 * c2y - c12 * c1y) * dx2) / (_dbl(det) * nd)
    only1 = mean + _dbl(c1y) / _dbl(c11) * dx1 / nd
    only2 = mean + _dbl(c2y) / _dbl(c22) * dx2 / nd
    sign = F.when(c12 > 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    collinear = mean + 0.5 * (_dbl(c1y) / _dbl(c11) * dx1 / nd
                              + sign * _dbl(c1y) / F.sqrt(_dbl(c11) * _dbl(c22)) * dx2 / nd)
    zero = F.lit(0).cast("decimal(38,0)")
    prediction = (F.when((c11 == zero) & (c22 == zero), mean)
                  .when(c11 == zero, only2)
                  .when(c22 == zero, only1)
                  .when(det == zero, collinear)
                  .otherwise(full))
    return (distinct_points(points).join(m, SERIES_KEYS)
            .select(*POINT_KEYS, F.col("n").alias("n_history"), prediction.alias("prediction")))


# --------------------------------------------------------------------- knn


def forecast_knn(series: DataFrame, points: DataFrame, k: int = 3) -> DataFrame:
    """Mean count of the k nearest series rows, for series with at least k rows.

    Repeated (month, count) rows are merged into one candidate with a
    multiplicity first; candidates are ranked per point by distance and the
    tie-break order, and the first k units of multiplicity are averaged, so
    a point's window holds distinct candidates however often rows repeat.
    """
    merged = (series.groupBy(*SERIES_KEYS, "year", "month", "event_count")
              .agg(F.count(F.lit(1)).alias("mult")))
    sizes = merged.groupBy(*SERIES_KEYS).agg(F.sum("mult").alias("n_history"))
    eligible = sizes.filter(F.col("n_history") >= k)
    pts = distinct_points(points).join(eligible, SERIES_KEYS)
    cand = pts.join(merged, SERIES_KEYS)
    dist = ((F.col("year") - F.col("t_year")).cast("long") ** 2
            + (F.col("month") - F.col("t_month")).cast("long") ** 2)
    order = Window.partitionBy(*POINT_KEYS).orderBy(
        dist.asc(), F.col("year").desc(), F.col("month").desc(), F.col("event_count").desc())
    before = F.coalesce(F.sum("mult").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    taken = (cand.withColumn("_take", F.greatest(F.least(F.col("mult"), F.lit(k) - before),
                                                 F.lit(0)))
             .filter(F.col("_take") > 0))
    return taken.groupBy(*POINT_KEYS, "n_history").agg(
        (F.sum(F.col("event_count").cast("double") * F.col("_take")) / F.lit(float(k)))
        .alias("prediction")).select(*POINT_KEYS, "n_history", "prediction")


# --------------------------------------------------------------------- svr


def svr_fit(x: np.ndarray, y: np.ndarray, c: float = 1.0, epsilon: float = 0.2,
            gamma: float = 0.5, tol: float = 1e-9,
            weights: np.ndarray | None = None):
    """Epsilon-SVR with an RBF kernel, solved by SMO.

    Dual in 2n variables (alpha, alpha*): minimize
    ``1/2 a^T Q a + p^T a`` s.t. ``s^T a = 0``, ``0 <= a <= C_i`` with
    ``s = (1..1, -1..-1)``, working-set selection by second-order gain
    (Fan, Chen and Lin, 2005). ``weights`` gives each point a multiplicity:
    m identical points have the same optimum as one point with bound m * C,
    so repeated rows need not be expanded. The intercept is the mean over
    free variables, or the midpoint of its feasible interval when none is
    free. Runs until the optimum is reached to ``tol``, or to the precision of
    doubles. Returns the dual coefficients ``alpha - alpha*`` and the offset
    ``rho``; the model is ``f(x) = sum_i coef_i k(x_i, x) - rho``.
    """
    n = len(y)
    m = np.ones(n) if weights is None else np.asarray(weights, dtype=float)
    kern = np.exp(-gamma * ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = np.concatenate([np.ones(n), -np.ones(n)])
    idx = np.concatenate([np.arange(n), np.arange(n)])
    kk = kern[np.ix_(idx, idx)]
    q = s[:, None] * s[None, :] * kk
    qd = np.diag(kk).copy()
    p = np.concatenate([epsilon - y, epsilon + y])
    cap = np.concatenate([c * m, c * m])
    a = np.zeros(2 * n)
    g = p.copy()
    tau = 1e-12
    pos = s > 0
    # Index sets of the working-set rule, kept up to date as two entries change:
    # "up" may increase s_t * a_t, "low" may decrease it. At a = 0 they are the
    # alpha and the alpha* halves.
    up = pos.copy()
    low = ~pos
    ninf = np.full(2 * n, -np.inf)
    pinf = np.full(2 * n, np.inf)
    # Rounding errors grow with the labels, so the tolerance does too.
    tol *= max(1.0, float(np.abs(y).max(initial=0.0)))
    while True:
        syg = s * g
        i = int(np.argmax(np.where(up, -syg, ninf)))
        gmax = -syg[i]
        if not gmax + np.where(low, syg, ninf).max() >= tol:
            break
        grad_diff = gmax + syg
        quad = qd[i] + qd - 2.0 * kk[i]
        np.maximum(quad, tau, out=quad)
        score = np.where(low & (grad_diff > 0), -(grad_diff * grad_diff) / quad, pinf)
        j = int(np.argmin(score))
        if score[j] == np.inf:
            break
        ai, aj, ci, cj = a[i], a[j], cap[i], cap[j]
        if s[i] != s[j]:
            quad_ij = max(qd[i] + qd[j] + 2.0 * q[i, j], tau)
            delta = (-g[i] - g[j]) / quad_ij
            diff = ai - aj
            ni, nj = ai + delta, aj + delta
            if diff > 0:
                if nj < 0:
                    nj, ni = 0.0, diff
            elif ni < 0:
                ni, nj = 0.0, -diff
            if diff > ci - cj:
                if ni > ci:
                    ni, nj = ci, ci - diff
            elif nj > cj:
                nj, ni = cj, cj + diff
        else:
            quad_ij = max(qd[i] + qd[j] - 2.0 * q[i, j], tau)
            delta = (g[i] - g[j]) / quad_ij
            total = ai + aj
            ni, nj = ai - delta, aj + delta
            if total > ci:
                if ni > ci:
                    ni, nj = ci, total - ci
            elif nj < 0:
                nj, ni = 0.0, total
            if total > cj:
                if nj > cj:
                    nj, ni = cj, total - cj
            elif ni < 0:
                ni, nj = 0.0, total
        di, dj = ni - ai, nj - aj
        if di == 0 and dj == 0:
            break
        a[i], a[j] = ni, nj
        g += q[:, i] * di + q[:, j] * dj
        for t in (i, j):
            if pos[t]:
                up[t], low[t] = a[t] < cap[t], a[t] > 0
            else:
                up[t], low[t] = a[t] > 0, a[t] < cap[t]
    syg = s * g
    free = (a > 0) & (a < cap)
    if free.any():
        rho = float(np.mean(syg[free]))
    else:
        at_upper = a >= cap
        ub_mask = (at_upper & ~pos) | (~at_upper & pos)
        lb_mask = (at_upper & pos) | (~at_upper & ~pos)
        ub = np.min(syg[ub_mask]) if ub_mask.any() else np.inf
        lb = np.max(syg[lb_mask]) if lb_mask.any() else -np.inf
        rho = float((ub + lb) / 2)
    return a[:n] - a[n:], rho


def svr_fit_predict(x: np.ndarray, y: np.ndarray, xq: np.ndarray, c: float = 1.0,
                    epsilon: float = 0.2, gamma: float = 0.5,
                    weights: np.ndarray | None = None) -> np.ndarray:
    """Fit the SVR on (x, y) and evaluate it at the rows of ``xq``."""
    if len(y) == 0:
        return np.zeros(len(xq))
    coef, rho = svr_fit(x, y, c=c, epsilon=epsilon, gamma=gamma, weights=weights)
    kq = np.exp(-gamma * ((xq[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    return kq @ coef - rho


def _svr_group(hist: pd.DataFrame, req: pd.DataFrame) -> pd.DataFrame:
    cols = [f.name for f in PREDICTION_SCHEMA.fields]
    if len(hist) == 0 or len(req) == 0:
        return pd.DataFrame(columns=cols)
    x = hist[["year", "month"]].to_numpy(dtype=float)
    y = hist["event_count"].to_numpy(dtype=float)
    m = hist["multiplicity"].to_numpy(dtype=float)
    xq = req[["t_year", "t_month"]].to_numpy(dtype=float)
    out = req[POINT_KEYS].copy()
    out["n_history"] = int(m.sum())
    out["prediction"] = svr_fit_predict(x, y, xq, weights=m)
    return out[cols]


def _by_series(series: DataFrame, points: DataFrame):
    """Both sides grouped by series (box and type), for ``applyInPandas``.

    A group holds one monthly series' distinct points and its distinct request
    points, so its size is bounded by the history length however many requests
    or repeated rows a box has.
    """
    spark = series.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # An explicit partition count keeps adaptive execution from folding the
    # (small) series table into one task: each series is solved in Python,
    # so the work must stay spread over the configured partitions.
    # Repeated (month, count) rows of a series are merged into one point with
    # a multiplicity before the shuffle, so a series' group holds its distinct
    # points however often rows repeat.
    hist = (series.groupBy(*SERIES_KEYS, "year", "month", F.col("event_count").cast("double")
                           .alias("event_count"))
            .agg(F.count(F.lit(1)).alias("multiplicity"))
            .repartition(parts, *SERIES_KEYS))
    pts = distinct_points(points).repartition(parts, *SERIES_KEYS)
    return hist.groupBy(*SERIES_KEYS).cogroup(pts.groupBy(*SERIES_KEYS))


def forecast_svr(series: DataFrame, points: DataFrame) -> DataFrame:
    """SVR prediction at each point whose series is non-empty."""
    return _by_series(series, points).applyInPandas(_svr_group, PREDICTION_SCHEMA)


# -------------------------------------------------------------- own models


class SeriesModel(Protocol):
    """What an own forecast model must offer; it may raise wherever it has no answer."""

    def fit(self, x: np.ndarray, y: np.ndarray) -> Any:
        """Learn counts ``y`` from the (year, month) rows of ``x``."""

    def predict(self, x: np.ndarray) -> np.ndarray:
        """One number for each (year, month) row of ``x``."""


class SeasonalMean:
    """The mean count of a month over the years, for series of at least ``min_rows`` rows."""

    def __init__(self, min_rows: int = 12) -> None:
        self.min_rows = min_rows

    def fit(self, x: np.ndarray, y: np.ndarray) -> None:
        if len(y) < self.min_rows:
            raise ValueError(f"fewer than {self.min_rows} rows")
        self.means = {month: float(y[x[:, 1] == month].mean()) for month in np.unique(x[:, 1])}

    def predict(self, x: np.ndarray) -> np.ndarray:
        missing = sorted({int(month) for month in x[:, 1]} - set(self.means))
        if missing:
            raise ValueError(f"no rows for month {missing[0]}")
        return np.array([self.means[month] for month in x[:, 1]])


def _predictions(model: SeriesModel, x: np.ndarray) -> list[tuple[float | None, str | None]]:
    """A finite number or a reason for each row; rows are asked one by one if they fail together."""
    try:
        values = np.asarray(model.predict(x), dtype=float).reshape(len(x))
        return [(float(v), None) if np.isfinite(v) else (None, "prediction is not a finite number") for v in values]
    except Exception as error:  # own code may fail in any way
        if len(x) == 1:
            return [(None, f"{type(error).__name__}: {error}")]
        return [found for row in x for found in _predictions(model, row[None, :])]


def forecast_own(series: DataFrame, points: DataFrame, model: SeriesModel) -> DataFrame:
    """An own model's answer at each point, or ``error``: why it has none.

    Every series gets a fresh copy of ``model``, fitted to all its rows in order of
    time, repeated ones included. Where fitting or predicting fails, ``prediction``
    is null and the other points are answered all the same.
    """

    def group(hist: pd.DataFrame, req: pd.DataFrame) -> pd.DataFrame:
        hist = hist.sort_values(["year", "month", "event_count"])
        times = hist["multiplicity"].to_numpy(dtype=int)
        own, out = copy.deepcopy(model), req[POINT_KEYS].copy()
        try:
            own.fit(np.repeat(hist[["year", "month"]].to_numpy(dtype=float), times, axis=0),
                    np.repeat(hist["event_count"].to_numpy(dtype=float), times))
            found = _predictions(own, req[["t_year", "t_month"]].to_numpy(dtype=float)) if len(req) else []
        except Exception as error:  # own code may fail in any way
            found = [(None, f"{type(error).__name__}: {error}")] * len(req)
        out["n_history"] = int(times.sum())
        out["prediction"] = pd.array([value for value, _ in found], dtype="Float64")
        out["error"] = pd.Series([error for _, error in found], index=out.index, dtype=object)
        return out

    schema = T.StructType([*PREDICTION_SCHEMA.fields, T.StructField("error", T.StringType())])
    return _by_series(series, points).applyInPandas(group, schema)


METHODS = {"linear": forecast_linear, "knn": forecast_knn, "svr": forecast_svr}


def predict_points(method: str | SeriesModel, series: DataFrame, points: DataFrame) -> DataFrame:
    """Predictions at the points by a named method or an own model."""
    if isinstance(method, str):
        return METHODS[method](series, points)
    return forecast_own(series, points, method)


def forecast_by_method(series: DataFrame, points: DataFrame,
                       method_by_type: dict[str, str | SeriesModel]) -> DataFrame:
    """Predictions at the points, each type by its assigned method or own model."""
    types_of: dict[int | str, list[str]] = {}
    for t, m in method_by_type.items():
        types_of.setdefault(m if isinstance(m, str) else id(m), []).append(t)
    parts = []
    for types in types_of.values():
        method = method_by_type[types[0]]
        s = series.filter(F.col("event_type").isin(*types))
        p = points.filter(F.col("event_type").isin(*types))
        parts.append(predict_points(method, s, p).select(
            *POINT_KEYS, "n_history", "prediction",
            F.lit(method if isinstance(method, str) else type(method).__name__).alias("method")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def forecast_requests(history: DataFrame, requests: DataFrame,
                      method_by_type: dict[str, str | SeriesModel] | None = None) -> DataFrame:
    """One row per request with a value per event type; 0.0 where no answer.

    ``method_by_type`` gives each event type the name of a method or an own model.
    ``has_history`` tells whether the request's exact box occurs in the
    history. Boxes match by their exact four values.
    """
    method_by_type = method_by_type or METHOD_BY_TYPE
    series = box_series(history)
    points = request_points(requests)
    preds = forecast_by_method(series, points, method_by_type)
    joined = points.select("trial_id", *POINT_KEYS).join(preds.drop("method"), POINT_KEYS, "left")
    values = joined.groupBy("trial_id").agg(*[
        F.coalesce(F.max(F.when(F.col("event_type") == t, F.col("prediction"))), F.lit(0.0)).alias(t)
        for t in EVENT_TYPES])
    known = history.select(*BOX_COLS).dropDuplicates().withColumn("has_history", F.lit(True))
    flags = requests.select("trial_id", *BOX_COLS).join(known, list(BOX_COLS), "left").select(
        "trial_id", F.coalesce("has_history", F.lit(False)).alias("has_history"))
    return flags.join(values, "trial_id").select("trial_id", "has_history", *EVENT_TYPES)


def backtest_split(history: DataFrame, holdout_start: str = "2016-01-01",
                   holdout_end: str = "2017-01-01"):
    """Training series (before the hold-out year) and scored rows (in it)."""
    series = box_series(history)
    train = series.filter(F.col("date") < F.lit(holdout_start).cast("date"))
    scored = (series.filter((F.col("date") >= F.lit(holdout_start).cast("date"))
                            & (F.col("date") < F.lit(holdout_end).cast("date")))
              .withColumn("t_year", F.col("year")).withColumn("t_month", F.col("month")))
    return train, scored


def score_methods(train: DataFrame, scored: DataFrame, methods: dict[str, list[str]],
                  own: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every scored row with each requested method's prediction (0.0 fallback).

    ``methods`` maps a method name to the event types it is scored on; predictions
    at the scored points that exist already are given by method name in ``own``.
    Returns scored rows with ``method``, ``prediction`` and ``fallback``.
    """
    parts = []
    for method, types in methods.items():
        s = train.filter(F.col("event_type").isin(*types))
        rows = scored.filter(F.col("event_type").isin(*types))
        found = own[method] if own and method in own else METHODS[method](s, rows)
        pred = found.select(*POINT_KEYS, "prediction")
        part = (rows.join(pred, POINT_KEYS, "left")
                .withColumn("fallback", F.col("prediction").isNull())
                .withColumn("prediction", F.coalesce("prediction", F.lit(0.0)))
                .withColumn("method", F.lit(method)))
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
