"""Helpers to compare a Spark result with the rows of reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

from riskloom.sources.tables import SCHEMAS, table_path


def duckdb_rows(base_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with one view per landed table of ``base_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base_dir, name)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (dt.datetime, pd.Timestamp)) or type(v) is dt.date:
        if isinstance(v, pd.Timestamp):
            if v.tzinfo is not None:
                v = v.tz_convert("UTC").tz_localize(None)
            v = v.to_pydatetime()
        elif isinstance(v, dt.datetime) and v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if isinstance(v, dt.datetime):
            return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, (bool, int, float)):
            out.append((1, float(f"{float(v):.6g}"), ""))
        else:
            out.append((2, 0.0, str(v)))
    return tuple(out)


def compare_frames(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6,
                   abs_tol: float = 1e-9) -> list[str]:
    """Differences between two row sets (order ignored, doubles compared with a tolerance)."""
    problems = []
    if sorted(actual.columns) != sorted(expected.columns):
        return [f"columns differ: {sorted(actual.columns)} vs {sorted(expected.columns)}"]
    cols = list(expected.columns)
    a_rows = sorted((tuple(_norm(v) for v in r) for r in actual[cols].itertuples(index=False)), key=_key)
    e_rows = sorted((tuple(_norm(v) for v in r) for r in expected[cols].itertuples(index=False)), key=_key)
    if len(a_rows) != len(e_rows):
        problems.append(f"row count {len(a_rows)} vs {len(e_rows)}")
    for a, e in zip(a_rows, e_rows):
        for c, x, y in zip(cols, a, e):
            if x is None or y is None:
                if x is not y and not (x is None and y is None):
                    problems.append(f"{c}: {x!r} vs {y!r} in {a}")
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    problems.append(f"{c}: {x!r} vs {y!r} in {a}")
            elif x != y:
                problems.append(f"{c}: {x!r} vs {y!r} in {a}")
        if len(problems) > 10:
            break
    return problems
