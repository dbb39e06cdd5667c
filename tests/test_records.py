import os

import pyarrow.parquet as pq


def _first_file(folder):
    return [os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.endswith(".parquet")][0]
import pytest
from pyspark.sql import functions as F

from colflow.operators.records import (
    SchemaMismatchError,
    conform_to_schema,
)
from colflow.schemas import ACCOUNT_SCHEMA, EVENT_SCHEMA, PAYOUT_RECORD_FIELDS


def _accounts(spark, with_nulls=True):
    # Made-up accounts for the test; the mail domain is a reserved test domain.
    rows = [(f"{i}@id", f"user{i}@mail.test", i, (f"test1{i}", f"test2{i}")) for i in range(10)]
    if with_nulls:
        rows += [("n1@id", None, 3, ("g", "m")), ("n2@id", "x", None, ("g", "m")), ("n3@id", "x", 3, None),
                 ("n4@id", "x", 3, (None, "m")), ("n5@id", None, None, (None, None))]
    return spark.createDataFrame(rows, "id string, name string, age int, group1 struct<test1:string,test2:string>")


def _records(spark):
    # Made-up payout records for the test.
    good = {f: f"v_{f}" for f in PAYOUT_RECORD_FIELDS}
    rows = [
        ("b1", good),
        ("b1", dict(reversed(list(good.items())))),  # same fields in another order
        ("b1", {**good, "remark": "x"}),
        ("b1", {k: v for k, v in good.items() if k != "value"}),
        ("b1", {**good, "agent_name": None}),
        ("b2", {**good, "Value": "1", "value": None}),
    ]
    return spark.createDataFrame(rows, "batch string, record map<string,string>")


def test_conform_to_schema_binds_by_name(spark):
    df = spark.createDataFrame([("x", "y")], "event_id string, os string")
    out = conform_to_schema(df, EVENT_SCHEMA)
    assert out.columns == [f.name for f in EVENT_SCHEMA.fields]
    r = out.first()
    assert (r.os, r.event_id, r.phone_udid) == ("y", "x", None)
    with pytest.raises(SchemaMismatchError):
        conform_to_schema(df.withColumn("ds", F.lit("d")), EVENT_SCHEMA)
    with pytest.raises(SchemaMismatchError):
        conform_to_schema(df, ACCOUNT_SCHEMA)
