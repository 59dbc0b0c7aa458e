"""Order-insensitive comparison of Spark results with DuckDB reference rows."""

import datetime as dt
import decimal
from collections import Counter

import duckdb

from marketlens.sources.schemas import RAW_TABLES


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, source_dir: str, sql: str):
    expected = normalised(duckdb_rows(source_dir, sql))
    got = normalised(spark_df.collect())
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
