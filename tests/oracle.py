"""Compare a Spark result with the same statement run by DuckDB over the raw feed files."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from starhouse.schemas import FEEDS


def duck_rows(sql: str, feeds_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feeds_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_df, sql: str, feeds_dir: str) -> list[str]:
    """Differences between the Spark DataFrame and the SQL result; an empty list means they agree."""
    problems = []
    s_cols = spark_df.columns
    s_rows = normalized(tuple(r) for r in spark_df.collect())
    d_cols, d = duck_rows(sql, feeds_dir)
    d_rows = normalized(d)
    if s_cols != d_cols:
        problems.append(f"columns differ: spark {s_cols} sql {d_cols}")
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} sql {len(d_rows)}")
    if s_rows != d_rows:
        s_set, d_set = set(s_rows), set(d_rows)
        only_s = [r for r in s_rows if r not in d_set][:3]
        only_d = [r for r in d_rows if r not in s_set][:3]
        problems.append(f"rows differ; only in spark {only_s}; only in sql {only_d}")
    return problems
