"""Distributed least squares by tall-skinny QR.

Every fit in this package reduces its training table to a small square
matrix on Spark and solves that on the driver. Each task factors its block
of rows as ``[X | y] = Q R`` and emits only ``R`` (d x d); the blocks' R
factors are stacked and factored again, so the driver never sees rows and
the condition number is not squared as with normal equations.

``grouped_r_factors`` does the same per key (event type, fold, ...), with the
per-task factors combined per key.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Partial factors are combined in this many groups per key before reaching the driver.
_COMBINE_GROUPS = 64


def _r_of(block: np.ndarray) -> np.ndarray:
    d = block.shape[1]
    if block.shape[0] == 0:
        return np.zeros((0, d))
    r = np.linalg.qr(block, mode="r")
    return r


def _stack_r(rs: list[np.ndarray], d: int) -> np.ndarray:
    rs = [r for r in rs if r.shape[0] > 0]
    if not rs:
        return np.zeros((0, d))
    r = _r_of(np.vstack(rs))
    return r


def _emit(key, n, r: np.ndarray) -> dict:
    return {"key": key, "n": int(n), "rows": int(r.shape[0]), "r": r.ravel().tolist()}


def grouped_r_factors(df: DataFrame, columns: list[Column], key: Column | None = None
                      ) -> dict:
    """R factor and row count of ``columns`` per key (``None`` when no key).

    Returns ``{key: (n, R)}`` where R is upper triangular with at most
    ``len(columns)`` rows.
    """
    d = len(columns)
    names = [f"_c{i}" for i in range(d)]
    key_col = (key if key is not None else F.lit("")).cast("string").alias("_key")
    data = df.select(key_col, *[c.cast("double").alias(nm) for c, nm in zip(columns, names)])
    schema = "key string, n long, rows int, r array<double>"

    def factor_partition(batches):
        acc: dict[str, list] = {}
        for pdf in batches:
            for k, part in pdf.groupby("_key", sort=False, dropna=False):
                block = part[names].to_numpy(dtype=float)
                entry = acc.setdefault(k, [0, []])
                entry[0] += block.shape[0]
                entry[1].append(_r_of(block))
                if len(entry[1]) > 8:
                    entry[1] = [_stack_r(entry[1], d)]
        out = [_emit(k, n, _stack_r(rs, d)) for k, (n, rs) in acc.items()]
        yield pd.DataFrame(out, columns=["key", "n", "rows", "r"])

    partial = data.mapInPandas(factor_partition, schema)

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        rs = [np.asarray(r, dtype=float).reshape(rows, d) for r, rows in zip(pdf["r"], pdf["rows"])]
        r = _stack_r(rs, d)
        return pd.DataFrame([_emit(pdf["key"].iloc[0], pdf["n"].sum(), r)],
                            columns=["key", "n", "rows", "r"])

    # One tree level: partial factors are combined per key in groups on the
    # executors, so the driver receives a bounded number of d x d blocks.
    level = (partial.withColumn("_grp", F.spark_partition_id() % _COMBINE_GROUPS)
             .groupBy("key", "_grp").applyInPandas(combine, schema))
    result: dict = {}
    for row in level.collect():
        rows = int(row["rows"])
        r = np.asarray(row["r"], dtype=float).reshape(rows, d)
        n_prev, r_prev = result.get(row["key"], (0, np.zeros((0, d))))
        result[row["key"]] = (n_prev + int(row["n"]), _stack_r([r_prev, r], d))
    if key is None:
        return result.get("", (0, np.zeros((0, d))))
    return result


def r_factor(df: DataFrame, columns: list[Column]) -> tuple[int, np.ndarray]:
    """Row count and R factor of the matrix whose columns are ``columns``."""
    return grouped_r_factors(df, columns, None)


def min_norm_solve(r_x: np.ndarray, r_y: np.ndarray, n_rows: int | None = None,
                   rcond: float | None = None) -> np.ndarray:
    """Minimum-norm least-squares coefficients from the factor of ``[X | y]``.

    ``r_x`` is the leading d x d block and ``r_y`` the top d entries of the
    last column: the problem reduces to ``min ||r_x w - r_y||`` with the same
    minimizers as the original one. Singular values below
    ``eps * max(n_rows, d)`` times the largest count as zero, the usual
    cutoff for the full n x d problem.
    """
    d = r_x.shape[1]
    if r_x.shape[0] == 0:
        return np.zeros(d)
    if rcond is None:
        rcond = np.finfo(float).eps * max(n_rows or 0, d)
    w, *_ = np.linalg.lstsq(r_x, r_y, rcond=rcond)
    return w


def split_xy(r: np.ndarray, d: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Split the factor of ``[X | y]`` into R_X, Q^T y and the residual norm."""
    full = np.zeros((d + 1, d + 1))
    full[: r.shape[0], :] = r[: d + 1, :]
    return full[:d, :d], full[:d, d], abs(full[d, d])


def least_squares(df: DataFrame, features: list[Column], label: Column, n_rows: int | None = None
                  ) -> tuple[int, np.ndarray, float]:
    """Minimum-norm least squares without an intercept.

    Returns ``(n, coefficients, residual sum of squares)``. Where ``df`` stands
    for a larger table, ``n_rows`` is that table's number of rows.
    """
    n, r = r_factor(df, [*features, label])
    d = len(features)
    r_x, r_y, resid = split_xy(r, d)
    w = min_norm_solve(r_x, r_y, n_rows or n)
    rss = float(np.sum((r_x @ w - r_y) ** 2) + resid ** 2)
    return n, w, rss
