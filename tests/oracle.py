"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["feed_actions", "message_actions", "daily_metrics"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame, cols) -> list:
    rows = []
    for rec in df[cols].itertuples(index=False):
        out = []
        for v in rec:
            if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                out.append(None)
            elif isinstance(v, float):
                out.append(round(v, 6))
            elif hasattr(v, "isoformat"):
                out.append(pd.Timestamp(v).tz_localize(None).isoformat() if getattr(v, "tzinfo", None) else pd.Timestamp(v).isoformat())
            else:
                try:
                    out.append(int(v) if float(v) == int(v) and not isinstance(v, str) else v)
                except (TypeError, ValueError):
                    out.append(v)
        rows.append(tuple(out))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, data_dir: str, sql: str) -> int:
    got = spark_df.toPandas()
    want = duck(data_dir, sql)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    a, b = _norm(got, cols), _norm(want, cols)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
    return len(a)
