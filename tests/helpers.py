"""Shared test helpers: DuckDB over the test tables and tolerant frame comparison."""

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(sql, data_dir):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def assert_frames_match(got, want, rel=1e-6):
    assert sorted(got.columns) == sorted(want.columns)
    assert len(got) == len(want)
    cols = list(want.columns)
    floats = [c for c in cols if pd.api.types.is_float_dtype(want[c]) or pd.api.types.is_float_dtype(got[c])]
    keys = [c for c in cols if c not in floats]
    g = got[cols].astype({c: "object" for c in keys}).sort_values(keys + floats, na_position="first").reset_index(drop=True)
    w = want[cols].astype({c: "object" for c in keys}).sort_values(keys + floats, na_position="first").reset_index(drop=True)
    for c in keys:
        for x, y in zip(g[c], w[c]):
            if pd.isna(x) and pd.isna(y):
                continue
            assert x == y, (c, x, y)
    for c in floats:
        a = pd.to_numeric(g[c]).to_numpy(dtype=float)
        b = pd.to_numeric(w[c]).to_numpy(dtype=float)
        scale = max(1.0, float(np.nanmax(np.abs(b)))) if not np.all(np.isnan(b)) else 1.0
        ok = (np.isnan(a) & np.isnan(b)) | (np.abs(a - b) <= 1e-9 + rel * scale)
        assert ok.all(), (c, a[~ok][:3], b[~ok][:3])


def finite(x):
    return x is not None and not (isinstance(x, float) and math.isnan(x))
