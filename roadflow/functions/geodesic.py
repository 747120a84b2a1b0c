"""Geodesic distance and destination on the WGS-84 ellipsoid.

Spark has no geodesic function, and both of Vincenty's methods iterate to
convergence, which as nested column expressions grows the plan with every
step. They run instead as Arrow-batched pandas UDFs over NumPy arrays: one
vectorized loop per batch, no per-row Python.

Vincenty, T. (1975), "Direct and inverse solutions of geodesics on the
ellipsoid with application of nested equations", Survey Review 23(176).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A
# International mile in metres.
METERS_PER_MILE = 1609.344

_MAX_ITER = 200
_TOL = 1e-12


def inverse_meters(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Vincenty's inverse method on NumPy arrays of degrees; NaN where it fails."""
    lat1, lon1, lat2, lon2 = (np.asarray(v, dtype=float) for v in (lat1, lon1, lat2, lon2))
    a, b, f = WGS84_A, WGS84_B, WGS84_F
    big_l = np.radians(lon2 - lon1)
    u1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    sin_u1, cos_u1 = np.sin(u1), np.cos(u1)
    sin_u2, cos_u2 = np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    converged = np.zeros(lam.shape, dtype=bool)
    sin_sigma = cos_sigma = sigma = cos_sq_alpha = cos2_sigma_m = np.zeros_like(lam)
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(_MAX_ITER):
            sin_lam, cos_lam = np.sin(lam), np.cos(lam)
            sin_sigma = np.sqrt((cos_u2 * sin_lam) ** 2
                                + (cos_u1 * sin_u2 - sin_u1 * cos_u2 * cos_lam) ** 2)
            cos_sigma = sin_u1 * sin_u2 + cos_u1 * cos_u2 * cos_lam
            sigma = np.arctan2(sin_sigma, cos_sigma)
            sin_alpha = np.where(sin_sigma == 0, 0.0, cos_u1 * cos_u2 * sin_lam / sin_sigma)
            cos_sq_alpha = 1 - sin_alpha ** 2
            cos2_sigma_m = np.where(cos_sq_alpha == 0, 0.0,
                                    cos_sigma - 2 * sin_u1 * sin_u2 / cos_sq_alpha)
            c = f / 16 * cos_sq_alpha * (4 + f * (4 - 3 * cos_sq_alpha))
            lam_prev = lam
            lam = big_l + (1 - c) * f * sin_alpha * (
                sigma + c * sin_sigma * (cos2_sigma_m + c * cos_sigma * (-1 + 2 * cos2_sigma_m ** 2)))
            converged = np.abs(lam - lam_prev) <= _TOL
            if converged.all():
                break
        u_sq = cos_sq_alpha * (a * a - b * b) / (b * b)
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        delta_sigma = big_b * sin_sigma * (
            cos2_sigma_m + big_b / 4 * (
                cos_sigma * (-1 + 2 * cos2_sigma_m ** 2)
                - big_b / 6 * cos2_sigma_m * (-3 + 4 * sin_sigma ** 2) * (-3 + 4 * cos2_sigma_m ** 2)))
        s = b * big_a * (sigma - delta_sigma)
    s = np.where(sin_sigma == 0, 0.0, s)
    return np.where(converged, s, np.nan)


def rough_meters(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Straight-line distance on a sphere, from built-in functions alone.

    Of two points, the one that is nearer on the ellipsoid is at most 1.1 percent
    farther by this measure.
    """
    across = F.sin(F.radians(lon2 - lon1) / 2)
    up = F.sin(F.radians(lat2 - lat1) / 2)
    return F.lit(2 * WGS84_A) * F.sqrt(up * up + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * across * across)


def direct_point(lat1, lon1, azimuth_deg, distance_m):
    """Vincenty's direct method: the point reached from (lat1, lon1) in degrees."""
    lat1, lon1 = np.asarray(lat1, dtype=float), np.asarray(lon1, dtype=float)
    a, b, f = WGS84_A, WGS84_B, WGS84_F
    alpha1 = np.radians(np.asarray(azimuth_deg, dtype=float)) + np.zeros_like(lat1)
    s = np.asarray(distance_m, dtype=float) + np.zeros_like(lat1)
    sin_alpha1, cos_alpha1 = np.sin(alpha1), np.cos(alpha1)
    tan_u1 = (1 - f) * np.tan(np.radians(lat1))
    cos_u1 = 1 / np.sqrt(1 + tan_u1 ** 2)
    sin_u1 = tan_u1 * cos_u1
    sigma1 = np.arctan2(tan_u1, cos_alpha1)
    sin_alpha = cos_u1 * sin_alpha1
    cos_sq_alpha = 1 - sin_alpha ** 2
    u_sq = cos_sq_alpha * (a * a - b * b) / (b * b)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    sigma = s / (b * big_a)
    cos2_sigma_m = np.cos(2 * sigma1 + sigma)
    for _ in range(_MAX_ITER):
        cos2_sigma_m = np.cos(2 * sigma1 + sigma)
        sin_sigma, cos_sigma = np.sin(sigma), np.cos(sigma)
        delta_sigma = big_b * sin_sigma * (
            cos2_sigma_m + big_b / 4 * (
                cos_sigma * (-1 + 2 * cos2_sigma_m ** 2)
                - big_b / 6 * cos2_sigma_m * (-3 + 4 * sin_sigma ** 2) * (-3 + 4 * cos2_sigma_m ** 2)))
        sigma_prev = sigma
        sigma = s / (b * big_a) + delta_sigma
        if np.all(np.abs(sigma - sigma_prev) <= _TOL):
            break
    cos2_sigma_m = np.cos(2 * sigma1 + sigma)
    sin_sigma, cos_sigma = np.sin(sigma), np.cos(sigma)
    tmp = sin_u1 * sin_sigma - cos_u1 * cos_sigma * cos_alpha1
    lat2 = np.arctan2(sin_u1 * cos_sigma + cos_u1 * sin_sigma * cos_alpha1,
                      (1 - f) * np.sqrt(sin_alpha ** 2 + tmp ** 2))
    lam = np.arctan2(sin_sigma * sin_alpha1, cos_u1 * cos_sigma - sin_u1 * sin_sigma * cos_alpha1)
    c = f / 16 * cos_sq_alpha * (4 + f * (4 - 3 * cos_sq_alpha))
    big_l = lam - (1 - c) * f * sin_alpha * (
        sigma + c * sin_sigma * (cos2_sigma_m + c * cos_sigma * (-1 + 2 * cos2_sigma_m ** 2)))
    lon2 = lon1 + np.degrees(big_l)
    return np.degrees(lat2), (lon2 + 540) % 360 - 180


@pandas_udf(T.DoubleType())
def _geodesic_meters_udf(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series,
                         lon2: pd.Series) -> pd.Series:
    out = inverse_meters(lat1.to_numpy(dtype=float, na_value=np.nan),
                         lon1.to_numpy(dtype=float, na_value=np.nan),
                         lat2.to_numpy(dtype=float, na_value=np.nan),
                         lon2.to_numpy(dtype=float, na_value=np.nan))
    result = pd.Series(out, dtype="Float64")
    result[np.isnan(out)] = pd.NA
    return result


@pandas_udf(T.StructType([T.StructField("lat", T.DoubleType()),
                           T.StructField("lon", T.DoubleType())]))
def _destination_udf(lat1: pd.Series, lon1: pd.Series, azimuth: pd.Series,
                     meters: pd.Series) -> pd.DataFrame:
    lat, lon = direct_point(lat1.to_numpy(dtype=float, na_value=np.nan),
                            lon1.to_numpy(dtype=float, na_value=np.nan),
                            azimuth.to_numpy(dtype=float, na_value=np.nan),
                            meters.to_numpy(dtype=float, na_value=np.nan))
    return pd.DataFrame({"lat": lat, "lon": lon})


# Declared non-deterministic only so that the optimizer does not copy the
# call into a filter on its result: each distance is then computed once.
_geodesic_meters_once = _geodesic_meters_udf.asNondeterministic()


def geodesic_meters(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """WGS-84 geodesic distance in metres; null if an input is null or the
    iteration does not converge (nearly antipodal points)."""
    return _geodesic_meters_once(lat1, lon1, lat2, lon2)


def geodesic_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """WGS-84 geodesic distance in international miles."""
    return geodesic_meters(lat1, lon1, lat2, lon2) / F.lit(METERS_PER_MILE)


def destination(lat: Column, lon: Column, azimuth_deg: Column, meters: Column) -> Column:
    """Struct ``(lat, lon)`` reached along the geodesic leaving at an azimuth."""
    return _destination_udf(lat, lon, azimuth_deg.cast("double"), meters.cast("double"))
