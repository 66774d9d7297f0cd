"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from fieldsurvey.sources.tables import table_path

LANDED_TABLES = [
    "site_visit", "visit_crew", "env_reading", "field_collection", "filter_sample",
    "site_registry", "asv_reads", "sequenced_sample",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((v is None, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9) -> str | None:
    """None when the two row multisets agree (floats within tolerance), else a message."""
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(v, (float, int)):
                if not math.isclose(u, float(v), rel_tol=rel, abs_tol=abs_tol):
                    return f"row {i} column {j}: {u!r} vs {v!r}\n{x}\n{y}"
            elif u != v:
                return f"row {i} column {j}: {u!r} vs {v!r}\n{x}\n{y}"
    return None
