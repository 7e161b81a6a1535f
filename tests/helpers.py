"""Comparison of Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["ft_search_pages", "az_search_pages", "ft_rome_list", "ft_naf_list", "ft_contract_list",
          "ft_commune_list", "az_category_list", "postcode_gazetteer"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.6g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows, drop: set[int] = frozenset()) -> list[tuple]:
    out = [tuple(_norm(x) for i, x in enumerate(r) if i not in drop) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, con, sql: str, ignore: tuple[str, ...] = ()):
    """Spark result equals the SQL result as a multiset of rows, with the
    same column names; columns in ``ignore`` are left out of the rows."""
    got_rows = spark_df.collect()
    cols = spark_df.columns
    rel = con.sql(sql)
    assert cols == list(rel.columns), (cols, rel.columns)
    want_rows = rel.fetchall()
    drop = {cols.index(c) for c in ignore}
    got, want = normalise([tuple(r) for r in got_rows], drop), normalise(want_rows, drop)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
