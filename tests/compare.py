"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb
import pandas as pd

from plantflow.schemas import TABLES


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _as_date(v):
    return v.date() if isinstance(v, _dt.datetime) else v


def rows(df: pd.DataFrame, columns: list[str], dates: set[str]) -> list[tuple]:
    df = df[columns].astype(object).where(pd.notna(df[columns]), None)
    out = []
    for r in df.itertuples(index=False, name=None):
        vals = [_norm(v) for v in r]
        out.append(tuple(_as_date(v) if c in dates else v for c, v in zip(columns, vals)))
    return sorted(out, key=repr)


def assert_same(spark_df, duck_df: pd.DataFrame) -> None:
    from pyspark.sql.types import DateType
    columns = list(spark_df.columns)
    dates = {f.name for f in spark_df.schema.fields if isinstance(f.dataType, DateType)}
    got = rows(spark_df.toPandas(), columns, dates)
    want = rows(duck_df, columns, dates)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
