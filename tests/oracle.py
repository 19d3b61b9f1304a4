"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        if abs(v) < 10.0 ** -(digits + 3):
            return 0.0
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(values, digits: int = 6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in values), key=repr)


def compare(spark_df, con, sql: str, digits: int = 6) -> tuple[list, list]:
    """Returns (spark rows, duckdb rows), normalized and sorted, for an equality assertion."""
    cols = spark_df.columns
    got = rows_of(spark_df.select(*cols).collect(), digits)
    want = rows_of(con.execute(sql).fetchall(), digits)
    return got, want


def _key(row):
    return tuple((0, "") if v is None else (1, v) if isinstance(v, (int, float)) else (2, repr(v)) for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if a == "nan" or b == "nan":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql: str, rel: float = 1e-6, abs_tol: float = 1e-9) -> int:
    """Rows equal as multisets; floats compared with a relative tolerance.  Returns the row count."""
    cols = spark_df.columns
    got = sorted((tuple(_norm(x, 17) for x in r) for r in spark_df.select(*cols).collect()), key=_key)
    want = sorted((tuple(_norm(x, 17) for x in r) for r in con.execute(sql).fetchall()), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w, rel, abs_tol), f"{g} != {w}"
    return len(got)
