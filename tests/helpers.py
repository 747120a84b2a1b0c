"""Comparison helpers for DataFrame results."""

from __future__ import annotations

import numpy as np
import pandas as pd


def normalized(df: pd.DataFrame, digits: int = 6) -> pd.DataFrame:
    """Rows as sorted strings with doubles rounded, for order-free comparison."""
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
        if pd.api.types.is_bool_dtype(out[c]):
            continue
        if pd.api.types.is_numeric_dtype(out[c]):
            out[c] = out[c].astype("float64").round(digits)
        elif isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None).astype(str)
        elif pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype(str)
    out = out.astype(str)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, digits: int = 6) -> None:
    expected = expected[list(got.columns)]
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = normalized(got, digits), normalized(expected, digits)
    if not a.equals(b):
        merged = a.merge(b, how="outer", indicator=True)
        raise AssertionError(merged[merged["_merge"] != "both"].head(10).to_string())
