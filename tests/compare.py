"""Compare a Spark DataFrame with rows from DuckDB as multisets, floats approximately."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = ("observations", "places", "indicators", "area_groups", "feed_pages",
               "panel_extract", "orders", "customer", "nation", "region")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    return ("v", v)


def _key(row):
    out = []
    for v in row:
        n = _norm(v)
        if n[0] == "f":
            out.append(("f", round(n[1], 6)))
        else:
            out.append(n)
    return tuple((x is None, repr(x)) for x in out)


def _close(a, b) -> bool:
    na, nb = _norm(a), _norm(b)
    if na[0] == "f" and nb[0] == "f":
        x, y = na[1], nb[1]
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return na == nb


def assert_same_rows(spark_rows, duck_rows, columns=None):
    """Multiset equality; floats equal within 1e-9 (relative)."""
    a = sorted((tuple(r) for r in spark_rows), key=_key)
    b = sorted((tuple(r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs DuckDB {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        assert len(ra) == len(rb), f"widths differ at {i}: {ra} vs {rb}"
        for j, (x, y) in enumerate(zip(ra, rb)):
            name = columns[j] if columns else j
            assert _close(x, y), f"row {i} column {name}: spark {ra} vs DuckDB {rb}"


def check_against_sql(df, con, sql: str):
    rows = df.collect()
    ref = con.execute(sql).fetchall()
    assert_same_rows(rows, ref, df.columns)
    return rows
