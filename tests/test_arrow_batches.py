"""Arrow steps carry state across batches: force tiny batches so runs and splits span many of them."""

import os

import pytest
from pyspark.sql import functions as F

from colflow.operators.maps import append_map_entry


@pytest.fixture
def tiny_batches(spark):
    prev = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", prev)


def _check_ranks(got, rows):
    for k in {r[0] for r in rows}:
        items = sorted((r.pos, r.v) for r in got if r.k == k)
        assert [p for p, _ in items] == list(range(1, len(items) + 1)), k
        assert [v for _, v in items] == sorted(r[1] for r in rows if r[0] == k), k


def test_map_append_with_tiny_batches(spark, tiny_batches):
    df = spark.range(100).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.create_map(F.lit("a"), F.col("id").cast("string"))).alias("m"),
    )
    out = {r.id: r.m for r in append_map_entry(df, "m", "ds", F.lit("d")).collect()}
    for i in range(100):
        assert out[i] == (None if i % 3 == 0 else {"a": str(i), "ds": "d"})
