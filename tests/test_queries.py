"""Table runs compared with the reference SQL kept beside each job, on small and odd tables."""

import os

import pytest

from colflow.plans import  events
from colflow.streaming import runs
from tests.compare_util import duckdb_tables


TABLE_SETS = ["sf0.001", "odd"]  # the smallest scale, and a copy with nulls, repeats and repeated keys


@pytest.fixture(scope="module", params=TABLE_SETS)
def tables(request, tables_root):
    path = os.path.join(tables_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(tables):
    return duckdb_tables(tables)


def test_device_order_ranks(spark, small_tables):
    # Ties in receipt time may rank in any order, so check ranks against the times only.
    rows = events.run_device_timeline(spark, small_tables).collect()
    per = {}
    for r in rows:
        per.setdefault(r.phone_udid, []).append((r.pos, r.server_time))
    for items in per.values():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        assert [t for _, t in items] == sorted(t for _, t in items)


def test_params_with_day(spark, small_tables):
    from pyspark.sql import functions as F

    src = spark.read.parquet(f"{small_tables}/app_events.parquet")
    out = events.params_with_day(src)
    a = {(r.phone_udid, r.server_time, tuple((e.key, e.value) for e in r.e) if r.e is not None else None)
         for r in out.select("phone_udid", "server_time", F.map_entries("event_paralist").alias("e")).collect()}
    b = {(r.phone_udid, r.server_time, tuple([(e.key, e.value) for e in r.e] + [("ds", r.ds)]) if r.e is not None else None)
         for r in src.select("phone_udid", "server_time", "ds", F.map_entries("event_paralist").alias("e")).collect()}
    assert a == b and out.count() == src.count()
