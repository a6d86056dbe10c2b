"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["films", "film_feed_lines", "inflation_multipliers", "stores", "store_sales",
          "forecast_requests", "band_predictions", "evaluation_reports"]


def duckdb_frame(sql: str, root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    if hasattr(v, "date") and type(v).__name__ == "Timestamp":
        return v.to_pydatetime()
    return v


def _key(row):
    return tuple((0, "") if v is None else ((1, round(v, 3)) if isinstance(v, float) else (1, str(v)))
                 for v in row)


def _key_text(v):
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return str(v.date())
    return str(v)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if type(a).__name__ == "date" and hasattr(b, "date") and type(b).__name__ == "datetime":
        return a == b.date()
    if type(b).__name__ == "date" and hasattr(a, "date") and type(a).__name__ == "datetime":
        return b == a.date()
    return a == b


def compare(spark_df, sql: str, root: str, key_cols=None, rel=1e-9):
    """Return a list of mismatch descriptions (empty when the results agree)."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    ref = duckdb_frame(sql, root)
    missing = [c for c in cols if c not in ref.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    exp = [tuple(_norm(v) for v in row) for row in ref[cols].itertuples(index=False, name=None)]
    problems = []
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} != {len(exp)}")
    if key_cols:
        idx = [cols.index(k) for k in key_cols]
        gm = {tuple(_key_text(r[i]) for i in idx): r for r in got}
        em = {tuple(_key_text(r[i]) for i in idx): r for r in exp}
        for k in list(em)[:100000]:
            if k not in gm:
                problems.append(f"missing key {k}")
            elif not all(_close(a, b, rel) for a, b in zip(gm[k], em[k])):
                problems.append(f"differs at {k}: {gm[k]} vs {em[k]}")
            if len(problems) > 5:
                break
        extra = [k for k in gm if k not in em][:3]
        problems += [f"extra key {k}" for k in extra]
    else:
        gs, es = sorted(got, key=_key), sorted(exp, key=_key)
        for a, b in zip(gs, es):
            if not all(_close(x, y, rel) for x, y in zip(a, b)):
                problems.append(f"differs: {a} vs {b}")
                if len(problems) > 5:
                    break
    return problems
