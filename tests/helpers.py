"""Shared test helpers: compare DataFrames with SQL run in DuckDB."""

import datetime
import glob
import os

import duckdb
from pyspark.sql import Row


def plain(x):
    if isinstance(x, Row):
        return {k: plain(v) for k, v in x.asDict().items()}
    if isinstance(x, dict):
        return {k: plain(v) for k, v in x.items()}
    if isinstance(x, (list, tuple)):
        return [plain(v) for v in x]
    if hasattr(x, "tolist"):
        return plain(x.tolist())
    if isinstance(x, float) and x != x:
        return None
    if isinstance(x, datetime.datetime) and x.tzinfo is not None:
        return x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return x


def rows_of(df):
    return sorted(repr(plain(tuple(r))) for r in df.collect())


def duck(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(base, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return sorted(repr(plain(tuple(r))) for r in con.execute(sql).fetchall())
