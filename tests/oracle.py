"""Comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd
from pyspark.sql.types import IntegralType


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            name = f[:-len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return ("0null",)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, (datetime.datetime, pd.Timestamp)):
        if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
            return ("6time", v.date().isoformat())
        return ("6time", v.isoformat(sep=" "))
    if isinstance(v, datetime.date):
        return ("6time", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("2nan",)
        return ("1num", v)
    try:
        if pd.isna(v):
            return ("0null",)
    except (TypeError, ValueError):
        pass
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("3list", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("4dict", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("1num", float(v))
    return ("5val", str(v))


def _close(a, b, rel=1e-9) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "1num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == "3list" or a[0] == "4dict":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False))


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Multiset equality of two results, with a relative tolerance on numbers."""
    got = spark_df.toPandas()
    for field in spark_df.schema:
        if isinstance(field.dataType, IntegralType):  # pandas turns a NULL among them into NaN
            got[field.name] = got[field.name].astype("Int64")
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert all(_close(p, q, rel) for p, q in zip(x, y)), (x, y)
