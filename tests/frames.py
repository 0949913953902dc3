"""Helpers for comparing Spark results with expected rows as multisets."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("processor_txns", "ledger_postings", "rule_presets")


def _norm(v):
    if v is None or v is pd.NaT:
        return (0, "")
    if isinstance(v, datetime.datetime) or isinstance(v, pd.Timestamp):
        return (1, pd.Timestamp(v).to_pydatetime().replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return (1, datetime.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if isinstance(v, pd.Timestamp):
        return (1, v.to_pydatetime().replace(tzinfo=None).isoformat())
    if hasattr(v, "isoformat"):
        return (1, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x) for x in v))
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (1, float(v))
    return (1, v)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    pdf = con.execute(sql).df()
    return list(pdf.columns), rows_of_pandas(pdf)


def same_multiset(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=repr) == sorted(b, key=repr)


def diff_sample(a: list[tuple], b: list[tuple], n: int = 5):
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    return list((ca - cb).items())[:n], list((cb - ca).items())[:n]
