import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from colflow.sinks.guard import OverwriteOwnInputError, refuse_overwrite_of_input, target_contains
from colflow.sinks.parquet import PLAIN_LAYOUT, write_parquet
from colflow.sources.parquet import (
    column_report,
    scan_parquet_files,
    scan_parquet_partition,
    scan_parquet_tolerant,
    scan_parquet_with_schema,
    unreadable_parquet_files,
)

# Lines of assorted shapes, including multi-byte text, blanks and long lines.
LINES = ["b,3", "", "阅文,4", "   ", "x" * 3000, "a,\t1", "末尾,-5"] * 40


def test_overwrite_guard(spark, workdir):
    src = os.path.join(workdir, "src")
    spark.range(10).write.parquet(src)
    df = spark.read.parquet(src)
    with pytest.raises(OverwriteOwnInputError, match="src"):
        write_parquet(df, src)
    with pytest.raises(OverwriteOwnInputError):
        refuse_overwrite_of_input(df, workdir)
    assert spark.read.parquet(src).count() == 10
    assert target_contains("file:/a/b", "/a/b/c.parquet") and not target_contains("/a/bc", "/a/b/c")


def test_plain_layout_footer(spark, workdir):
    out = os.path.join(workdir, "plain")
    write_parquet(spark.range(1000).withColumn("s", F.lit("abc")), out, PLAIN_LAYOUT)
    f = [os.path.join(out, x) for x in os.listdir(out) if x.endswith(".parquet")][0]
    md = pq.ParquetFile(f).metadata
    assert md.row_group(0).column(0).compression == "UNCOMPRESSED"


def test_partition_scan_and_union(spark, workdir):
    root = os.path.join(workdir, "days")
    df = spark.createDataFrame([(i, f"2019-04-{1 + i % 3:02d}") for i in range(30)], "x int, ds string")
    write_parquet(df, root, partition_by=["ds"])
    day = scan_parquet_partition(spark, root, ds="2019-04-02")
    assert day.schema["ds"].dataType.simpleString() == "string"
    assert sorted(r.x for r in day.collect()) == [i for i in range(30) if i % 3 == 1]
    both = scan_parquet_files(spark, [f"{root}/ds=2019-04-01", [f"{root}/ds=2019-04-01", f"{root}/ds=2019-04-02"]])
    assert both.count() == 30


def test_schema_read_tolerant_read_and_report(spark, workdir):
    folder = os.path.join(workdir, "ev")
    spark.createDataFrame([("a", "1", None)], "os string, event_id string, extra string").write.parquet(folder)
    spark.createDataFrame([("b", "2")], "os string, event_id string").write.mode("append").parquet(folder)
    df = scan_parquet_with_schema(spark, folder, "event_id string, os string, missing string")
    assert column_report(df) == "event_id,os,missing"
    assert sorted((r.event_id, r.os, r.missing) for r in df.collect()) == [("1", "a", None), ("2", "b", None)]
    with open(os.path.join(folder, "part-junk.parquet"), "wb") as f:
        f.write(b"junk" * 10)  # made-up corrupt file for the test
    assert scan_parquet_tolerant(spark, folder, "os string").count() == 2
    bad = [r.path for r in unreadable_parquet_files(spark, folder).collect()]
    assert len(bad) == 1 and bad[0].endswith("part-junk.parquet")
    empty = scan_parquet_with_schema(spark, os.path.join(workdir, "ev"), "os string").where("false")
    assert empty.columns == ["os"]


def test_compaction_sizes_from_footers(spark, workdir):
    from colflow.plans.events import compact_files
    from colflow.sources.parquet import parquet_file_stats

    src = os.path.join(workdir, "small")
    df = spark.range(20000).withColumn("s", F.concat(F.lit("row-"), F.col("id").cast("string")))
    df.repartition(4).write.option("maxRecordsPerFile", 500).parquet(src)
    stats = parquet_file_stats(spark, src).collect()
    assert sum(r.rows for r in stats) == 20000 and len(stats) >= 40
    total = sum(r.data_bytes for r in stats)
    n = compact_files(spark, src, os.path.join(workdir, "big"), target_file_bytes=total // 3 + 1)
    assert n == 3
    out = os.path.join(workdir, "big")
    assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) == 3
    assert sorted(r.id for r in spark.read.parquet(out).select("id").collect()) == list(range(20000))


def test_requested_schema_binds_exact_names(spark, workdir):
    folder = os.path.join(workdir, "cases")
    spark.createDataFrame([("x", "1")], "OS string, event_id string").write.parquet(folder)
    df = scan_parquet_with_schema(spark, folder, "os string, event_id string")
    assert df.columns == ["os", "event_id"]
    assert [(r.os, r.event_id) for r in df.collect()] == [(None, "1")]


def test_event_log_footer(spark, workdir):
    import pyarrow as pa

    from colflow.plans.events import event_log_to_parquet
    from colflow.schemas import EVENT_COLUMNS, EVENT_TABLE_SCHEMA

    rows = [
        {"os": " android", "event_id": "page_view", "server_time": "2019-04-01 00:00:01", "ds": "2019-04-01",
         "event_paralist": {"book_id": "1", "comment": None}},
        {"os": None, "event_id": "app_start", "server_time": "2019-04-01 00:00:02", "ds": "2019-04-01",
         "event_paralist": None},
        {"os": "iOS", "event_id": "read_chapter", "server_time": "2019-04-01 00:00:03", "ds": "2019-04-01",
         "event_paralist": {}},
    ]
    out = os.path.join(workdir, "events")
    event_log_to_parquet(spark.createDataFrame(rows, EVENT_TABLE_SCHEMA), out)
    files = [pq.ParquetFile(os.path.join(out, x)) for x in sorted(os.listdir(out)) if x.endswith(".parquet")]
    pf = [p for p in files if p.metadata.num_row_groups > 0][0]
    schema = pf.schema_arrow
    assert schema.names == EVENT_COLUMNS
    m = schema.field("event_paralist").type
    assert isinstance(m, pa.MapType) and not m.key_field.nullable and m.item_field.nullable
    assert all(pf.metadata.row_group(0).column(i).compression == "UNCOMPRESSED" for i in range(pf.metadata.num_columns))
    back = {r.event_id: r.event_paralist for r in spark.read.parquet(out).collect()}
    assert back == {"page_view": {"book_id": "1", "comment": None}, "app_start": None, "read_chapter": {}}


def test_requested_schema_on_empty_folder(spark, workdir):
    folder = os.path.join(workdir, "empty")
    os.makedirs(folder)
    df = scan_parquet_with_schema(spark, folder, "os string, event_id string")
    assert df.columns == ["os", "event_id"] and df.count() == 0


def test_partitioned_compaction_sizes_each_day(spark, workdir):
    from colflow.plans.events import compact_partitioned

    src = os.path.join(workdir, "days")
    big = spark.range(30000).select(F.concat(F.lit("row-"), F.col("id").cast("string")).alias("s"), F.lit("2019-04-01").alias("ds"))
    small = spark.range(300).select(F.col("id").cast("string").alias("s"), F.lit("2019-04-02").alias("ds"))
    big.unionByName(small).repartition(4).write.option("maxRecordsPerFile", 300).partitionBy("ds").parquet(src)
    out = os.path.join(workdir, "compacted")
    plan = {r.ds: r.files for r in compact_partitioned(spark, src, out, target_file_bytes=100_000).collect()}
    assert plan["2019-04-02"] == 1 and plan["2019-04-01"] > 1
    for ds, n in plan.items():
        files = [f for f in os.listdir(os.path.join(out, f"ds={ds}")) if f.endswith(".parquet")]
        assert 1 <= len(files) <= n
    back = spark.read.parquet(out)
    assert back.count() == 30300 and back.where(F.col("ds") == "2019-04-02").count() == 300


def test_compaction_writes_the_planned_files(spark, workdir):
    from colflow.plans.events import compact_files, compact_partitioned
    from colflow.sources.parquet import parquet_file_stats

    rows = spark.range(40_000).selectExpr("id", "cast(id % 7 as string) as k", "case when id % 8 < 7 then concat('a:b+', id % 8) end as ds")
    flat, days = os.path.join(workdir, "one"), os.path.join(workdir, "days")
    rows.coalesce(1).write.parquet(flat)
    planned = compact_files(spark, flat, os.path.join(workdir, "more"), target_file_bytes=100_000)
    sizes = [r.rows for r in parquet_file_stats(spark, os.path.join(workdir, "more")).collect()]
    assert planned == len(sizes) > 1 and max(sizes) < 1.25 * 40_000 / planned

    rows.write.partitionBy("ds").parquet(days)
    out = os.path.join(workdir, "days-compacted")
    plan = compact_partitioned(spark, days, out, target_file_bytes=20_000)
    files = parquet_file_stats(spark, out).collect()
    assert len(files) == sum(r.files for r in plan.collect()) > 8
    assert max(r.rows for r in files) < 1.25 * min(r.rows for r in files)
    back = spark.read.parquet(out).select("id", "k", "ds")
    assert back.count() == 40_000 and back.exceptAll(rows).isEmpty()  # also the rows without a day
