"""Row-multiset comparison of a Spark result with DuckDB over the same tables."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["hits", "requests", "domains", "log_lines", "mirrored_lines", "marketplaces"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(seq) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in seq)


def duckdb_over(tables_dir) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def assert_same_rows(spark_df, con, sql):
    got = rows_of(spark_df.collect())
    want = rows_of(con.execute(sql).fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
