"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.map(lambda v: None if pd.isna(v) else pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f"))
        elif s.dtype == object:
            out[c] = s.map(_plain)
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
    return out


def _plain(v):
    if v is None:
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return (1, float(v))
    return (2, str(v))


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns, same row count and the same multiset of rows (floats within tolerance)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"rows: got {len(got)}, expected {len(expected)}"
    g, e = _normalise(got), _normalise(expected)
    cols = list(g.columns)
    g_rows = sorted(map(tuple, g.astype(object).where(g.notna(), None).values.tolist()), key=lambda r: [_sort_key(x) for x in r])
    e_rows = sorted(map(tuple, e.astype(object).where(e.notna(), None).values.tolist()), key=lambda r: [_sort_key(x) for x in r])
    for i, (gr, er) in enumerate(zip(g_rows, e_rows)):
        for c, a, b in zip(cols, gr, er):
            if a is None or b is None:
                assert a is None and b is None, f"row {i} column {c}: {a!r} != {b!r}\n{gr}\n{er}"
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), f"row {i} column {c}: {a!r} != {b!r}\n{gr}\n{er}"
            else:
                assert _plain(a) == _plain(b) or str(a) == str(b), f"row {i} column {c}: {a!r} != {b!r}\n{gr}\n{er}"
