"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import duckdb
import pandas as pd

TABLES = ["posts", "feed_messages", "post_labels", "word_lists"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _fmt(v) -> str:
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return "[" + ", ".join(_fmt(x) for x in v) + "]"
    if v is None or pd.isna(v):
        return "null"
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else f"{v:.9g}"
    return repr(v) if isinstance(v, str) else str(v)


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype(str)
        else:
            df[c] = s.map(_fmt)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_same(spark_df, data_dir: str, sql: str) -> int:
    got = spark_df.toPandas()
    want = duck(data_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = _norm(got), _norm(want)
    if not a.equals(b):
        merged = a.merge(b, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; differing rows:\n{diff.head(20).to_string()}")
    return len(a)
