"""Spatial joins as equi-joins on grid cells.

A bare range or distance predicate between two tables plans as a nested
loop. Here both sides are keyed by cells of a fixed latitude/longitude grid:
one side gets exactly one cell per row, the other side every cell it could
touch, so each candidate pair meets in exactly one cell and appears once.
The exact predicate then runs on the candidates. Skewed cells (hot spots)
are split by adaptive execution's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions import boxes as B
from roadflow.functions.geodesic import geodesic_meters, rough_meters

# Metres per degree of latitude at the equator, the smallest anywhere, and a
# radius below that of any point's curvature, so that angles come out too large
# rather than too small.
_MIN_M_PER_DEG_LAT = 110_574.0
_SMALLEST_RADIUS_M = 6_335_000.0
# Each coarser grid has cells this many times as wide. A box uses the finest
# grid on which it spans at most _MOST_CELLS cells in either direction.
_COARSER, _MOST_CELLS = 16, 64


def cell_of(c: Column, cell_deg: float | Column) -> Column:
    return F.floor(c / (cell_deg if isinstance(cell_deg, Column) else F.lit(cell_deg))).cast("long")


def cells_between(lo: Column, hi: Column, cell_deg: float | Column) -> Column:
    return F.sequence(cell_of(lo, cell_deg), cell_of(hi, cell_deg))


def points_in_boxes(points: DataFrame, boxes: DataFrame, lat: str = "latitude",
                    lon: str = "longitude", cell_deg: float = 0.05) -> DataFrame:
    """All (point, box) pairs with the point inside the box, edges included.

    ``boxes`` must have ``lat1, long1, lat2, long2``; the result carries every
    column of both sides. A box is expanded to the grid cells it covers, on a
    grid that suits its extent, and a point is keyed by its one cell of each
    grid in use: one unless some boxes are much larger than others. The box
    lies between its two longitudes, however far apart they are.
    """
    span = F.greatest(B.north() - B.south(), B.east() - B.west())
    sizes = [cell_deg * _COARSER**i for i in range(32) if cell_deg * _COARSER ** (i - 1) < 360]
    size = F.coalesce(*(F.when(span <= s * _MOST_CELLS, F.lit(s)) for s in sizes), F.lit(sizes[-1]))
    sized = boxes.withColumn("_cell", F.when(span.isNotNull(), size))
    used = sorted(r["_cell"] for r in sized.filter("_cell IS NOT NULL").select("_cell").distinct().collect())
    keyed_points = (points.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
                    .withColumn("_cell", F.explode(F.array(*map(F.lit, used or sizes[:1]))))
                    .withColumn("_cy", cell_of(F.col(lat), F.col("_cell")))
                    .withColumn("_cx", cell_of(F.col(lon), F.col("_cell"))))
    keyed_boxes = (sized.filter("_cell IS NOT NULL")
                   .withColumn("_cy", F.explode(cells_between(B.south(), B.north(), F.col("_cell"))))
                   .withColumn("_cx", F.explode(cells_between(B.west(), B.east(), F.col("_cell")))))
    return (keyed_points.join(keyed_boxes, ["_cell", "_cy", "_cx"])
            .filter(B.contains(F.col(lat), F.col(lon)))
            .drop("_cell", "_cy", "_cx"))


def _columns_of(row: Column, cell_deg: float) -> Column:
    """Number of cells around the globe in a grid row: fewer toward the poles, one at them."""
    farthest = F.least(F.greatest(F.abs(row), F.abs(row + 1)) * F.lit(cell_deg), F.lit(90.0))
    return F.greatest(F.floor(F.cos(F.radians(farthest)) * F.lit(360.0 / cell_deg)), F.lit(1)).cast("long")


def with_own_cell(df: DataFrame, lat: str, lon: str, cell_deg: float, row: str = "_cy", column: str = "_cx") -> DataFrame:
    """The located rows of ``df`` with the one cell that each lies in.

    Rows of the grid wrap around at longitude 180 and have fewer cells toward the poles.
    """
    around = _columns_of(F.col(row), cell_deg)
    return (df.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
            .withColumn(row, cell_of(F.col(lat), cell_deg))
            .withColumn(column, F.pmod(F.floor((F.col(lon) + 180) * around / 360), around)))


def with_reached_cells(df: DataFrame, lat_col: str, lon_col: str, radius_m: float, cell_deg: float) -> DataFrame:
    """The located rows of ``df``, once for each cell ``(_cy, _cx)`` that a point within ``radius_m`` can lie in."""
    lat, lon = F.col(lat_col), F.col(lon_col)
    dlat = radius_m / _MIN_M_PER_DEG_LAT * 1.001
    # The farthest longitude on a circle around a point; a circle around a pole has them all.
    reach = F.sin(F.lit(min(radius_m * 1.001 / _SMALLEST_RADIUS_M, 1.57))) / F.cos(F.radians(lat))
    dlon = F.when(F.abs(lat) + F.lit(2 * dlat) >= 90, F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.least(reach, F.lit(1.0)))) * F.lit(1.01))
    count = F.col("_n")
    first = F.floor((lon - dlon + 180) * count / 360)
    last = F.least(F.floor((lon + dlon + 180) * count / 360), first + count - 1)
    return (df.filter(lat.isNotNull() & lon.isNotNull())
            .withColumn("_cy", F.explode(cells_between(lat - F.lit(dlat), lat + F.lit(dlat), cell_deg)))
            .withColumn("_n", _columns_of(F.col("_cy"), cell_deg))
            .withColumn("_cx", F.explode(F.sequence(first, last)))
            .withColumn("_cx", F.pmod("_cx", "_n")).drop("_n"))


def pairs_within(probes: DataFrame, targets: DataFrame, radius_m: float,
                 probe_lat: str, probe_lon: str, target_lat: str, target_lon: str,
                 keys: tuple[tuple[str, str], ...] = (), cell_deg: float | None = None,
                 inclusive: bool = True, nearest: bool = False) -> DataFrame:
    """Pairs of probe and target rows whose geodesic distance is within range.

    Targets get one grid cell; each probe is expanded to the cells that its
    radius can reach, so the exact distance is computed only for nearby
    candidates. ``keys`` adds equality column pairs ``(probe_col, target_col)``
    (for example road and direction). The result has both sides' columns and
    ``meters``. Column names of the two sides must not clash.

    With ``nearest``, a target and its copies have only the pairs that can be its
    closest one, so that a caller who looks for that needn't hold all the others.
    """
    if cell_deg is None:
        cell_deg = max(radius_m / _MIN_M_PER_DEG_LAT, 1e-3)
    keyed_probes = with_reached_cells(probes, probe_lat, probe_lon, radius_m, cell_deg)
    keyed_targets = with_own_cell(targets, target_lat, target_lon, cell_deg, "_tcy", "_tcx")
    cond = [F.col("_cy") == F.col("_tcy"), F.col("_cx") == F.col("_tcx")]
    cond += [F.col(a) == F.col(b) for a, b in keys]
    if nearest:
        # Grouped by target alone, not by cell, so that a crowded cell can still be split over tasks.
        rough = rough_meters(F.col(probe_lat), F.col(probe_lon), F.col(target_lat), F.col(target_lon))
        least = keyed_probes.join(keyed_targets, cond).groupBy(*targets.columns).agg(F.min(rough).alias("_least"))
        keyed_targets = with_own_cell(least, target_lat, target_lon, cell_deg, "_tcy", "_tcx")
        cond.append(rough <= F.col("_least") * 1.02 + 0.01)
    candidates = keyed_probes.join(keyed_targets, cond).drop("_cy", "_cx", "_tcy", "_tcx", "_least")
    meters = geodesic_meters(F.col(probe_lat), F.col(probe_lon), F.col(target_lat), F.col(target_lon))
    with_d = candidates.withColumn("meters", meters)
    inside = F.col("meters") <= radius_m if inclusive else F.col("meters") < radius_m
    return with_d.filter(inside)
