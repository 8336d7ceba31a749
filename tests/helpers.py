"""Comparison of Spark results with DuckDB answers over the same tables."""

import datetime as dt
import math

import duckdb
import pandas as pd


def duckdb_answer(sql: str, sf_dir: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    """A comparable form: floats to 6 places, times to UTC microseconds."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (pd.Timestamp, dt.date)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows of a pandas answer, normalised and sorted."""
    rows = [tuple(_norm_value(x) for x in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def spark_rows(sdf, columns: list[str]) -> list[tuple]:
    """Rows of a Spark result, normalised and sorted."""
    rows = [tuple(_norm_value(x) for x in r) for r in sdf.select(*columns).collect()]
    return sorted(rows, key=_sort_key)


def assert_same_rows(sdf, expected: pd.DataFrame, columns: list[str]) -> None:
    got = spark_rows(sdf, columns)
    want = rows_of(expected, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
