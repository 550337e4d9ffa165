"""Comparison helpers: run DuckDB reference SQL over the same Parquet tables as views."""

from __future__ import annotations

import math
import os
import re

import duckdb


def duck(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    names = {m for m in re.findall(r"\b([a-z_]+)\b", sql)}
    for f in os.listdir(base_dir):
        name = f[:-len(".parquet")] if f.endswith(".parquet") else None
        if name and name in names:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{f}')")
    return con.execute(sql).fetchall()


def norm(value, digits=9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v, digits)) for k, v in value.items()))
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def same_rows(spark_rows, duck_rows) -> bool:
    a = sorted((tuple(norm(v) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(norm(v) for v in r) for r in duck_rows), key=repr)
    return a == b
