"""Helpers to run reference SQL on DuckDB over a table folder and compare with a Spark result."""

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys, tol: float = 1e-6):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.sort_values(keys).reset_index(drop=True)
    e = expected.sort_values(keys).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if x.dtype.kind == "M" or y.dtype.kind == "M":
            x, y = pd.to_datetime(x).astype(str), pd.to_datetime(y).astype(str)
        if x.dtype.kind in "fc" or y.dtype.kind in "fc":
            xf = pd.to_numeric(x, errors="coerce").astype(float).to_numpy()
            yf = pd.to_numeric(y, errors="coerce").astype(float).to_numpy()
            ok = np.isclose(xf, yf, rtol=tol, atol=tol) | (np.isnan(xf) & np.isnan(yf)) | (xf == yf)
            assert ok.all(), (c, a[~ok].head(3).to_dict("records"), e[~ok].head(3).to_dict("records"))
        else:
            xs = [str(_norm(v)) for v in x]
            ys = [str(_norm(v)) for v in y]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, (c, [xs[i] for i in bad[:3]], [ys[i] for i in bad[:3]])
