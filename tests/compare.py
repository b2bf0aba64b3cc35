"""Helpers to compare a Spark result with a reference result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ["users_names_data", "person_records", "person_payloads", "name_responses", "load_batches"]


def duckdb_result(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return _norm(v.to_pydatetime())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """True when the two row bags are equal (floats within ``rel``)."""
    a = sorted((tuple(_norm(x) for x in r) for r in a), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in b), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False, f"widths differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                if not math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-12):
                    return False, f"{ra} != {rb}"
            elif isinstance(y, float) and isinstance(x, int):
                if not math.isclose(float(x), y, rel_tol=rel, abs_tol=1e-12):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
