"""Run a SQL twin in DuckDB over a folder of tables and compare it with a Spark result.

Rows are compared as multisets after normalising values: floats to ten
significant digits, NaN to a marker, maps to sorted key/value tuples, lists
and structs to tuples.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

TABLES = ("product_catalog", "archive_files", "scan_files", "rain_cells")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for path in glob.glob(os.path.join(folder, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        table = con.sql(sql).arrow()
        if hasattr(table, "read_all"):
            table = table.read_all()
    finally:
        con.close()
    return table.column_names, [tuple(r.values()) for r in table.to_pylist()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    return table.column_names, [tuple(r.values()) for r in table.to_pylist()]


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0.0:
            return 0.0
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _map_norm(v):
    # a map read through Arrow is a list of (key, value) pairs: order does not matter
    if isinstance(v, tuple) and v and all(isinstance(x, tuple) and len(x) == 2 for x in v):
        keys = [x[0] for x in v]
        if len(set(keys)) == len(keys) and all(isinstance(k, str) for k in keys):
            return tuple(sorted(v))
    return v


def canon(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_map_norm(norm(x)) for x in r) for r in rows]
    return sorted(out, key=repr)


def compare(df, folder: str, sql: str) -> None:
    """Assert that a Spark DataFrame and the SQL twin hold the same rows and columns."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    got, want = canon(s_rows), canon(d_rows)
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:5]
        extra = [r for r in got if r not in want_set][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
        )
