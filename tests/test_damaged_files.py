"""Damaged Parquet files are found and named, and exact column names per file. All rows are made up for the tests."""

import os
from glob import glob

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from colflow.sources.integrity import check_parquet_files, partition_health
from colflow.sources.parquet import case_variants, scan_parquet_with_schema


def _damage(pattern, change):
    (path,) = glob(pattern)
    with open(path, "rb") as f:
        data = bytearray(f.read())
    with open(path, "wb") as f:
        f.write(change(data))
    return path


def _zeros(data, start, end):
    data[start:end] = bytes(end - start)
    return data


def test_damage_is_found_and_named(spark, workdir):
    rows = spark.range(4000).selectExpr("id", "map('k', cast(id as string)) m", "'v' v", "concat('d:', id % 5) ds")
    rows.repartition(1).write.partitionBy("ds").parquet(f"{workdir}/t")
    folder = f"{workdir}/t/ds=d%3A"
    cut = _damage(f"{folder}1/*.parquet", lambda d: d[: len(d) // 2])
    junk = _damage(f"{folder}2/*.parquet", lambda d: b"made up for the test " * 50)
    page = _damage(f"{folder}3/*.parquet", lambda d: _zeros(d, 5, 101))
    empty = _damage(f"{folder}4/*.parquet", lambda d: b"")
    problems = {r["path"].removeprefix("file:"): r["problem"] for r in check_parquet_files(spark, f"{workdir}/t").collect()}
    for path in (cut, junk, empty):
        assert problems.pop(path).startswith("footer: ")
    assert problems.pop(page).startswith("row group 0, column id: ")
    assert list(problems.values()) == [None]
    health = partition_health(check_parquet_files(spark, f"{workdir}/t")).orderBy("ds").collect()
    assert [tuple(r) for r in health] == [("d:0", 800, True, 800), ("d:1", None, False, 0), ("d:2", None, False, 0), ("d:3", 800, False, 0), ("d:4", None, False, 0)]


def test_changed_bytes_in_a_later_row_group(spark, workdir):
    table = pa.table({"a.b": range(30_000), "text": [f"text {i}" for i in range(30_000)]})
    pq.write_table(table, f"{workdir}/x.parquet", row_group_size=10_000, compression="none", use_dictionary=False, write_page_checksum=True, data_page_size=4096)
    column = pq.ParquetFile(f"{workdir}/x.parquet").metadata.row_group(1).column(1)
    at = column.data_page_offset + column.total_compressed_size - 10  # valid text, but not what was written
    _damage(f"{workdir}/x.parquet", lambda d: d[:at] + bytes([d[at] ^ 1]) + d[at + 1 :])
    (row,) = check_parquet_files(spark, workdir).collect()
    assert row["rows_stored"] == 30_000 and 20_000 <= row["rows_read"] < 30_000
    assert row["problem"].startswith("row group 1, column text: ")


def test_empty_files_and_tables_are_intact(spark, workdir):
    spark.range(0).write.parquet(f"{workdir}/none")
    assert [(r["rows_stored"], r["rows_read"], r["problem"]) for r in check_parquet_files(spark, f"{workdir}/none").collect()] == [(0, 0, None)]


@pytest.fixture
def spellings(spark, workdir):
    pq.write_table(pa.table({"os": ["a"], "n": [1]}), f"{workdir}/1.parquet")
    pq.write_table(pa.table({"OS": ["b"], "n": [2]}), f"{workdir}/2.parquet")
    pq.write_table(pa.table({"OS": ["other"], "n": [3], "os": ["c"]}), f"{workdir}/3.parquet")
    return workdir


def test_columns_bind_by_exact_name_in_each_file(spark, spellings):
    df = scan_parquet_with_schema(spark, spellings, "os string, more int, n bigint")
    assert df.columns == ["os", "more", "n"]
    assert sorted(map(tuple, df.collect()), key=lambda r: r[2]) == [("a", None, 1), (None, None, 2), ("c", None, 3)]
    assert df.where("os = 'c'").count() == 1 and df.where("OS is null").count() == 1
    df.createOrReplaceTempView("spellings")
    assert spark.sql("select count(*) from spellings join (select 3 n) using (n)").first()[0] == 1
    assert [t.name for t in spark.catalog.listTables("global_temp") if t.name.startswith("exact_names")] == []


def test_files_in_another_case_are_named(spark, spellings):
    with open(f"{spellings}/junk.parquet", "wb") as f:
        f.write(b"made up for the test")
    rows = case_variants(spark, spellings, "os string, n bigint").collect()
    assert [(os.path.basename(r["path"]), r["requested"], r["stored"]) for r in rows] == [("2.parquet", "os", "OS")]
