"""Compare a Spark result with DuckDB rows as multisets; maps compare as ordered entry lists."""

from __future__ import annotations

import collections
import decimal
import os

from pyspark.sql import functions as F


def canon(v):
    if isinstance(v, dict):
        return ("map", tuple(sorted((canon(k), canon(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return canon(v.asDict(recursive=False))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def duckdb_tables(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{tables_dir}/{f}'")
    return con


def spark_rows(df):
    maps = [f.name for f in df.schema.fields if f.dataType.typeName() == "map"]
    return df.select(*[F.map_entries(c).alias(c) if c in maps else F.col(c) for c in df.columns]).collect()


def sql_rows(con, sql: str):
    rel = con.sql(sql)
    cols = rel.columns
    maps = [c for c, ty in zip(rel.columns, rel.types) if str(ty).startswith("MAP")]
    if maps:
        rel = rel.select(", ".join(f'map_entries("{c}") AS "{c}"' if c in maps else f'"{c}"' for c in cols))
    return cols, rel.fetchall()


def assert_same(df, con, sql: str):
    cols, want = sql_rows(con, sql)
    assert df.columns == cols
    got = collections.Counter(canon(tuple(r)) for r in spark_rows(df))
    exp = collections.Counter(canon(tuple(r)) for r in want)
    assert got == exp, (list((got - exp).items())[:3], list((exp - got).items())[:3])
