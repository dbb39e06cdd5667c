import pytest
from pyspark.sql import functions as F

from colflow.operators.maps import (
    append_map_entry,
    build_map,
    count_map_entries,
    explode_map_entries,
    key_usage,
    map_values_to_columns,
)

ROWS_SQL = """
SELECT * FROM VALUES
  (1, map('test1', 'test2', 'test11', 'test22', 'test111', 'test222'), 'd1'),
  (2, CAST(NULL AS map<string,string>), 'd2'),
  (3, map(), 'd3'),
  (4, map('k', CAST(NULL AS string)), 'd4')
AS t(id, m, ds)
"""


@pytest.fixture
def maps(spark):
    return spark.sql(ROWS_SQL).withColumn("m", F.col("m").cast("map<string,string>"))


@pytest.fixture
def dup_maps(spark, workdir):
    # A map holding a duplicate key can only come from a file; write one with pyarrow.
    import pyarrow as pa
    import pyarrow.parquet as pq

    t = pa.table(
        {
            "id": [1, 2],
            "m": pa.array([[("a", "1"), ("b", None), ("a", "3")], None], pa.map_(pa.string(), pa.string())),
            "ds": ["d1", "d2"],
        }
    )
    pq.write_table(t, f"{workdir}/dup.parquet")
    return spark.read.parquet(f"{workdir}/dup.parquet")


def test_count_and_explode(spark, maps):
    counts = {r.id: r.n for r in maps.select("id", count_map_entries("m").alias("n")).collect()}
    assert counts == {1: 3, 2: None, 3: 0, 4: 1}
    rows = [(r.id, r.pos, r.key, r.value) for r in explode_map_entries(maps, "m", ["id"]).orderBy("id", "pos").collect()]
    assert rows == [(1, 0, "test1", "test2"), (1, 1, "test11", "test22"), (1, 2, "test111", "test222"), (4, 0, "k", None)]


def test_duplicates_survive_explode_and_lookup(spark, dup_maps):
    rows = [(r.pos, r.key, r.value) for r in explode_map_entries(dup_maps, "m", ["id"]).orderBy("pos").collect()]
    assert rows == [(0, "a", "1"), (1, "b", None), (2, "a", "3")]
    first = dup_maps.select(*map_values_to_columns("m", ["a", "b", "zz"])).orderBy(F.col("a").desc_nulls_last()).first()
    assert (first.a, first.b, first.zz) == ("1", None, None)
    usage = {r.key: (r.entries, r.known) for r in key_usage(dup_maps, "m", ["a"]).collect()}
    assert usage == {"a": (2, True), "b": (1, False)}


def test_append_keeps_entries_and_nulls(spark, maps, dup_maps):
    out = append_map_entry(maps, "m", "ds", F.col("ds")).select("id", F.map_entries("m").alias("e")).orderBy("id").collect()
    got = {r.id: None if r.e is None else [(x.key, x.value) for x in r.e] for r in out}
    assert got[1] == [("test1", "test2"), ("test11", "test22"), ("test111", "test222"), ("ds", "d1")]
    assert got[2] is None
    assert got[3] == [("ds", "d3")]
    assert got[4] == [("k", None), ("ds", "d4")]
    dup = append_map_entry(dup_maps, "m", "ds", F.col("ds")).select("id", F.map_entries("m").alias("e")).orderBy("id").collect()
    assert [(x.key, x.value) for x in dup[0].e] == [("a", "1"), ("b", None), ("a", "3"), ("ds", "d1")]
    assert dup[1].e is None


def test_append_refuses_existing_key(spark, maps):
    with pytest.raises(Exception, match="already holds key 'test1'"):
        append_map_entry(maps, "m", "test1", F.lit("x")).collect()


def test_build_map_rejects_duplicates(spark):
    df = spark.range(1)
    assert df.select(build_map([("a", "1"), ("b", F.lit(None).cast("string"))]).alias("m")).first().m == {"a": "1", "b": None}
    with pytest.raises(Exception, match="DUPLICATED_MAP_KEY"):
        df.select(build_map([("a", "1"), ("a", "2")]).alias("m")).collect()
