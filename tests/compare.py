"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

UTC = dt.timezone.utc

WAREHOUSE_TABLES = ["rate_docs", "raw_rates", "rate_changes", "applied_ranges", "stg_rates", "ods_rates", "dim_currency",
                    "dim_date", "fact_rate", "rate_alerts", "top_rates"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every warehouse table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in WAREHOUSE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(UTC).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, Decimal):
        return ("dec", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("float", repr(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v).hex())
    if v is None:
        return ("null", "")
    return (type(v).__name__, str(v))


def rows_of_spark(df) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duckdb(con, sql: str) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall())


def compare(df, con, sql: str) -> tuple[bool, str]:
    """(equal, message): row multisets must match exactly, column names too."""
    names = [d[0] for d in con.sql(sql).description]
    if names != df.columns:
        return False, f"columns differ: spark {df.columns} duckdb {names}"
    a, b = rows_of_spark(df), rows_of_duckdb(con, sql)
    if a == b:
        return True, f"{len(a)} rows equal"
    only_a = [r for r in a if r not in set(b)][:3]
    only_b = [r for r in b if r not in set(a)][:3]
    return False, f"spark {len(a)} rows, duckdb {len(b)} rows; only spark {only_a}; only duckdb {only_b}"
