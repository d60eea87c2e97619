"""Compare a Spark result with DuckDB running a reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (pd.Timestamp,)):
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.value // 1000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return (v - dt.date(1970, 1, 1)).days * 86_400_000_000
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (2, str(v)) for v in row)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def to_rows(pdf: pd.DataFrame, cols):
    pdf = pdf.copy()
    for c in cols:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            s = pdf[c]
            if s.dt.tz is None:
                s = s.dt.tz_localize("UTC")
            s = s.dt.tz_convert("UTC").astype("datetime64[ns, UTC]")
            pdf[c] = s.map(lambda t: None if pd.isna(t) else int(t.value // 1000)).astype(object)
        elif pdf[c].dtype == object:
            pdf[c] = pdf[c].map(lambda v: None if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v))
                                else _norm_value(v))
        elif isinstance(pdf[c].dtype, pd.api.extensions.ExtensionDtype):
            pdf[c] = pdf[c].astype(object).map(lambda v: None if v is pd.NA or v is None else _norm_value(v))
        elif pd.api.types.is_float_dtype(pdf[c]):
            pdf[c] = pdf[c].astype("float64").map(lambda v: None if pd.isna(v) else float(v))
            pdf[c] = pdf[c].astype(object)
    rows = [tuple(None if (x is pd.NA or x is pd.NaT or (isinstance(x, float) and math.isnan(x))) else x for x in r)
            for r in pdf[cols].itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def assert_same(spark_df, folder: str, sql: str, rel=1e-6, abs_=1e-6):
    got = spark_df.toPandas()
    want = duck(folder, sql)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g, w = to_rows(got, cols), to_rows(want[cols], cols)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from the reference query"
    bad = [(a, b) for a, b in zip(g, w) if not all(_close(x, y, rel, abs_) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
