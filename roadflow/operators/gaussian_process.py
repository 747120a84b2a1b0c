"""Gaussian-process regression on large tables, with fitted kernel settings.

The process is represented by its values at a few inducing inputs Z, which turns
it into a Bayesian linear model of the kernel features k(x, z_j) (the subset of
regressors of Quinonero-Candela and Rasmussen, 2005). One distributed pass per
length scale reduces the training rows to a small factor. Likelihoods,
posteriors and predictive variances all follow from that factor, so the
settings are compared on the driver without touching the rows again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.operators.linalg import grouped_r_factors, split_xy
from roadflow.session import materialize

LENGTH_SCALES = (0.5, 1.0, 2.0, 4.0)
#: Noise variance as a multiple of the kernel's height.
NOISE_RATIOS = np.geomspace(1e-6, 1e6, 97)
#: Directions of the inducing inputs' kernel matrix below this share of the largest are left out.
_SMALLEST = 1e-10


@dataclass
class Posterior:
    """One key's process: ``mean + w . features`` with ``w ~ N(weights, covariance)``, and the noise variance."""

    mean: float
    weights: np.ndarray
    covariance: np.ndarray
    noise: float
    log_likelihood: float


@dataclass
class Process:
    """Kernel inputs shared by all keys, and each key's posterior."""

    features: list[str]
    inducing: np.ndarray
    scales: np.ndarray
    length_scale: float
    posteriors: dict[str, Posterior]


def kernel_columns(features: list[str], inducing: np.ndarray, scales: np.ndarray, length_scale: float) -> list[Column]:
    """k(x, z) = exp(-|(x - z) / scales|^2 / (2 length_scale^2)) for each inducing input."""
    out = []
    for z in inducing:
        squares = [F.pow((F.col(c).cast("double") - float(at)) / float(s), 2)
                   for c, at, s in zip(features, z, scales, strict=True)]
        out.append(F.exp(sum(squares[1:], squares[0]) / (-2 * length_scale ** 2)))
    return out


def _posterior(kernel: np.ndarray, r_x: np.ndarray, r_y: np.ndarray, rest: float, n: int, mean: float) -> Posterior:
    """The most likely height and noise, and what they make of the weights.

    ``r_x`` and ``r_y`` stand for the kernel features and labels of ``n`` rows, and
    ``rest`` is the part of the labels' sum of squares that they don't hold.
    """
    values, vectors = np.linalg.eigh(kernel)
    kept = values > values[-1] * _SMALLEST
    white = vectors[:, kept] / np.sqrt(values[kept])
    spread, turn = np.linalg.eigh((r_x @ white).T @ (r_x @ white))
    spread, basis = np.maximum(spread, 0.0), white @ turn
    along = basis.T @ (r_x.T @ r_y)
    squares = r_y @ r_y + rest

    def height(ratio: float) -> float:
        return max((squares - np.sum(along ** 2 / (spread + ratio))) / ratio / n, np.finfo(float).tiny)

    def log_likelihood(ratio: float) -> float:
        determinant = np.sum(np.log(spread + ratio)) + (n - len(spread)) * np.log(ratio)
        return -0.5 * (n * np.log(2 * np.pi * height(ratio)) + n + determinant)

    ratio = max(NOISE_RATIOS, key=log_likelihood)
    noise = ratio * height(ratio)
    return Posterior(mean, basis @ (along / (spread + ratio)), (basis * (noise / (spread + ratio))) @ basis.T,
                     noise, log_likelihood(ratio))


def fit_process(training: DataFrame, features: list[str], label: str, key: str, inducing: np.ndarray,
                length_scales: tuple[float, ...] = LENGTH_SCALES) -> Process:
    """A Gaussian process per value of ``key``, all with the length scale under which their labels are most likely.

    Features are measured in standard deviations. Labels are taken from their mean.
    """
    spread = training.agg(*(F.stddev_pop(c).alias(c) for c in features)).first()
    scales = np.array([spread[c] or 1.0 for c in features])
    y = F.col(label).cast("double")
    # Rows with equal features count as one row with their mean label; how they differ from it is added to the noise.
    pooled = materialize(training.groupBy(key, *features).agg(
        F.count("*").alias("_n"), F.avg(y).alias("_y"), F.coalesce(F.var_pop(y), F.lit(0.0)).alias("_v")))
    totals = {r[key]: r for r in pooled.groupBy(key).agg(
        F.sum("_n").alias("n"), (F.sum(F.col("_n") * F.col("_y")) / F.sum("_n")).alias("mean"),
        F.sum(F.col("_n") * F.col("_v")).alias("rest")).collect()}
    if not totals:
        return Process(features, inducing, scales, length_scales[0], {})
    mean = F.create_map(*(F.lit(v) for k, r in totals.items() for v in (k, r["mean"])))[F.col(key)]
    z, fits = inducing / scales, []
    for length in length_scales:
        kernel = np.exp(-((z[:, None] - z[None]) ** 2).sum(axis=2) / (2 * length ** 2))
        columns = [*kernel_columns(features, inducing, scales, length), F.col("_y") - mean]
        factors = grouped_r_factors(pooled, [c * F.sqrt("_n") for c in columns], F.col(key))
        posteriors = {}
        for k, (_, r) in factors.items():
            r_x, r_y, left = split_xy(r, len(z))
            posteriors[k] = _posterior(kernel, r_x, r_y, left ** 2 + totals[k]["rest"], totals[k]["n"], totals[k]["mean"])
        fits.append(Process(features, inducing, scales, length, posteriors))
    return max(fits, key=lambda fit: sum(p.log_likelihood for p in fit.posteriors.values()))


def predict_sums(rows: DataFrame, process: Process, group: str, keys: list[str]) -> DataFrame:
    """For each ``group``, every key's expected sum over its rows and ``<key>_sd``, that sum's standard deviation.

    What is unknown about the process is shared by the rows and doesn't average out; the noise is
    each row's own. A key without training rows has nulls.
    """
    kernels = kernel_columns(process.features, process.inducing, process.scales, process.length_scale)
    sums = rows.groupBy(group).agg(F.count("*").alias("n"), *(F.sum(k).alias(f"k{i}") for i, k in enumerate(kernels)))
    packed = sums.select(group, "n", F.array(*(f"k{i}" for i in range(len(kernels)))).alias("k"))
    posteriors, width = process.posteriors, len(kernels)

    def predicted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = {group: batch[group]}
            n, k = batch["n"].to_numpy(), np.stack(batch["k"].to_numpy()) if len(batch) else np.zeros((0, width))
            for key in keys:
                p = posteriors.get(key)
                out[key] = n * p.mean + k @ p.weights if p else None
                out[f"{key}_sd"] = np.sqrt(np.einsum("ij,jk,ik->i", k, p.covariance, k) + n * p.noise) if p else None
            yield pd.DataFrame(out)

    columns = ", ".join(f"`{k}` double, `{k}_sd` double" for k in keys)
    return packed.mapInPandas(predicted, f"`{group}` {rows.schema[group].dataType.simpleString()}, {columns}")
