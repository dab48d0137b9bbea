"""Helpers for comparing a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

# Columns that hold the run clock; only their presence is compared.
CLOCK_COLUMNS = {"alert_timestamp", "ingestion_timestamp", "bronze_ingestion_timestamp",
                 "silver_ingestion_timestamp"}

RAW_TABLES = ("txn_messages", "cardholders", "cardholder_updates", "merchants",
              "watchlist_source", "watchlist_landed")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def normalized_rows(rows, columns):
    keep = [i for i, c in enumerate(columns) if c not in CLOCK_COLUMNS]
    out = [tuple(_norm(r[i]) for i in keep) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    # A non-UTC session zone checks that the statements do not depend on it.
    con.execute("SET TimeZone = 'America/New_York'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, sql: str, data_dir: str):
    """Return (ok, message) comparing a Spark DataFrame with a DuckDB statement."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    if s_cols != d_cols:
        return False, f"columns differ: spark {s_cols} duckdb {d_cols}"
    a, b = normalized_rows(s_rows, s_cols), normalized_rows(d_rows, d_cols)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:3]
    only_d = [r for r in b if r not in sa][:3]
    return False, f"spark {len(a)} rows, duckdb {len(b)} rows; only spark {only_s}; only duckdb {only_d}"
