"""Compare a Spark job with its reference SQL run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

from armwise.plans.reference_sql import reference_sql


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(root).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, 6) + 0.0
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        import numpy as np
        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    return v


def normalized_rows(rows, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def compare(spark_df, con, sql: str, tol: float = 1e-6):
    """Return a list of mismatch descriptions (empty when equal)."""
    columns = spark_df.columns
    got = normalized_rows([r.asDict() for r in spark_df.collect()], columns)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    missing = [c for c in columns if c not in names]
    if missing:
        return [f"reference lacks columns {missing}"]
    ref_rows = [dict(zip(names, row)) for row in cur.fetchall()]
    want = normalized_rows(ref_rows, columns)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) and isinstance(b, float):
                if not (abs(a - b) <= tol * max(1.0, abs(b))):
                    problems.append(f"{c}: {a} != {b} in {g} vs {w}")
                    break
            elif a != b:
                problems.append(f"{c}: {a!r} != {b!r} in {g} vs {w}")
                break
        if len(problems) > 5:
            break
    return problems


def compare_job(spark, job, root: str, name: str):
    con = duck_connection(root)
    return compare(job(spark, root), con, reference_sql(name))
