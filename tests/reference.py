"""Helpers that compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "order_lines", "store_inventory", "supplier_survey", "commodity_catalog", "quote_payloads", "supplier_master",
    "sku_catalog", "stock_positions", "sku_sourcing", "purchase_orders", "demand_forecasts", "stream_messages",
    "documents", "embeddings", "conversations", "purchase_order_lines", "external_records", "training_runs", "hub_log",
)


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normal(series: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(series):
        s = pd.to_datetime(series)
        if getattr(s.dt, "tz", None) is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        return s.dt.strftime("%Y-%m-%d %H:%M:%S.%f").where(s.notna(), None)
    if series.dtype == object:
        def conv(v):
            if isinstance(v, decimal.Decimal):
                return float(v)
            if v is None or (isinstance(v, float) and np.isnan(v)):
                return None
            if hasattr(v, "isoformat"):
                t = pd.Timestamp(v)
                if t.tzinfo is not None:
                    t = t.tz_convert("UTC").tz_localize(None)
                return t.strftime("%Y-%m-%d %H:%M:%S.%f")
            if hasattr(v, "asDict"):
                return tuple(sorted(v.asDict().items()))
            if isinstance(v, dict):
                return tuple(sorted(v.items()))
            if isinstance(v, (list, tuple, np.ndarray)):
                return tuple(x.item() if isinstance(x, np.generic) else x for x in v)
            return v
        out = series.map(conv)
        if out.map(lambda v: v is None or isinstance(v, (int, float))).all() and out.map(lambda v: isinstance(v, float)).any():
            return out.astype(float)
        return out
    if pd.api.types.is_bool_dtype(series):
        return series.astype(object)
    if pd.api.types.is_integer_dtype(series) or str(series.dtype).startswith(("Int", "UInt")):
        return series.astype("float64") if series.isna().any() else series.astype("int64")
    if pd.api.types.is_float_dtype(series):
        return series.astype("float64")
    return series


def frames_match(spark_pdf: pd.DataFrame, ref: pd.DataFrame, atol: float = 0.011, rtol: float = 1e-6) -> list[str]:
    """Differences between two results compared as multisets of rows; empty when they agree."""
    problems = []
    if sorted(spark_pdf.columns) != sorted(ref.columns):
        return [f"columns differ: {list(spark_pdf.columns)} vs {list(ref.columns)}"]
    ref = ref[list(spark_pdf.columns)]
    if len(spark_pdf) != len(ref):
        problems.append(f"row counts differ: {len(spark_pdf)} vs {len(ref)}")
        return problems
    a = spark_pdf.apply(_normal).reset_index(drop=True)
    b = ref.apply(_normal).reset_index(drop=True)
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c])]
    others = [c for c in a.columns if c not in floats]

    def order(df: pd.DataFrame) -> pd.DataFrame:
        keys = pd.DataFrame({c: df[c].map(lambda v: "" if v is None else str(v)) for c in others})
        for c in floats:
            keys[c] = pd.to_numeric(df[c], errors="coerce").round(1).fillna(-1e300)
        idx = keys.sort_values(list(keys.columns), kind="stable").index if len(keys.columns) else keys.index
        return df.loc[idx].reset_index(drop=True)

    a, b = order(a), order(b)
    for c in others:
        left = a[c].map(lambda v: None if v is None else str(v))
        right = b[c].map(lambda v: None if v is None else str(v))
        bad = ~((left == right) | (left.isna() & right.isna()))
        if bad.any():
            i = int(np.flatnonzero(bad.to_numpy())[0])
            problems.append(f"{c}: {int(bad.sum())} rows differ, first {left[i]!r} vs {right[i]!r}")
    for c in floats:
        x = pd.to_numeric(a[c], errors="coerce").to_numpy(dtype=float)
        y = pd.to_numeric(b[c], errors="coerce").to_numpy(dtype=float)
        both_nan = np.isnan(x) & np.isnan(y)
        close = np.isclose(x, y, rtol=rtol, atol=atol) | both_nan | (np.isinf(x) & np.isinf(y) & (np.sign(x) == np.sign(y)))
        if not close.all():
            i = int(np.flatnonzero(~close)[0])
            problems.append(f"{c}: {int((~close).sum())} rows differ, first {x[i]!r} vs {y[i]!r}")
    return problems
