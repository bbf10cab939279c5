"""Comparison helpers for the tests."""

import numpy as np
import pandas as pd


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        sample = df[c].dropna()
        if len(sample) and isinstance(sample.iloc[0], (list, tuple, np.ndarray)):
            df[c] = df[c].apply(lambda v: None if v is None else tuple(np.round(np.asarray(v, dtype=float), 5)))
    return df


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same columns, same multiset of rows; floats compared with a tolerance."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    got, want = _norm(got), _norm(want)
    keys = list(got.columns)
    got = got.sort_values(keys, na_position="last").reset_index(drop=True)
    want = want.sort_values(keys, na_position="last").reset_index(drop=True)
    for c in keys:
        x, y = got[c], want[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            ok = np.isclose(x.astype(float), y.astype(float), rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"{c}: {x[~ok].head().tolist()} vs {y[~ok].head().tolist()}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            assert xs == ys, f"{c} differs"


def check_against_sql(df, duck, sql: str) -> None:
    got = df.toPandas()
    want = duck.execute(sql).fetchdf()
    want = want[[c for c in got.columns]] if set(got.columns) <= set(want.columns) else want
    assert_frames_match(got, want)
