import datetime
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        return pd.Timestamp(v).isoformat()
    return str(v)


def canon(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(_norm)
        elif pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].map(lambda v: None if pd.isna(v) else pd.Timestamp(v).isoformat())
    return out.sort_values(list(out.columns), na_position="first").reset_index(drop=True)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9):
    assert list(actual.columns) == list(expected.columns[: len(actual.columns)]) or \
        set(actual.columns) == set(expected.columns), (actual.columns, expected.columns)
    expected = expected[list(actual.columns)]
    a, b = canon(actual), canon(expected)
    assert len(a) == len(b), f"rows {len(a)} != {len(b)}"
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            assert np.allclose(xv, yv, rtol=rel, atol=rel, equal_nan=True), c
        else:
            xs = [_norm(v) for v in x]
            ys = [_norm(v) for v in y]
            assert xs == ys, c
