"""Bounding-box helpers.

A box is identified by the exact values of its four corners as written
(``lat1, long1, lat2, long2``); containment orders the corners first, so a
box given with its corners the other way round covers the same area.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from roadflow import BOX_COLS


def box_columns(prefix: str = "") -> list[Column]:
    return [F.col(prefix + c) for c in BOX_COLS]


def south(prefix: str = "") -> Column:
    return F.least(F.col(prefix + "lat1"), F.col(prefix + "lat2"))


def north(prefix: str = "") -> Column:
    return F.greatest(F.col(prefix + "lat1"), F.col(prefix + "lat2"))


def west(prefix: str = "") -> Column:
    return F.least(F.col(prefix + "long1"), F.col(prefix + "long2"))


def east(prefix: str = "") -> Column:
    return F.greatest(F.col(prefix + "long1"), F.col(prefix + "long2"))


def contains(lat: Column, lon: Column, prefix: str = "") -> Column:
    """True when the point lies in the box, edges included."""
    return (lat.between(south(prefix), north(prefix))
            & lon.between(west(prefix), east(prefix)))


def _plain_decimal(values: pd.Series) -> pd.Series:
    # Shortest text that reads back as the same double, never in exponent form.
    return values.map(lambda v: None if pd.isna(v)
                      else np.format_float_positional(float(v), unique=True, trim="0"))


@pandas_udf(T.StringType())
def _plain_decimal_udf(values: pd.Series) -> pd.Series:
    return _plain_decimal(values)


def box_key(prefix: str = "") -> Column:
    """The four corners joined by '_', each as its shortest plain decimal."""
    return F.concat_ws("_", *[_plain_decimal_udf(F.col(prefix + c)) for c in BOX_COLS])
