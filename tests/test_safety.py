"""Jobs don't destroy their input, and readers report what they leave out."""

import os

import pytest
from pyspark.sql import functions as F
from colflow.sinks.guard import OverwriteOwnInputError, qualified, refuse_overwrite_of_input, target_contains
from colflow.sources.parquet import tolerant_read_losses


def test_guard_sees_cached_relative_and_spaced_inputs(spark, workdir):
    folder = f"{workdir}/with space"
    spark.range(5).write.parquet(folder)
    df = spark.read.parquet(folder)
    for target in (folder, workdir, os.path.relpath(folder), f"file:{folder}"):
        with pytest.raises(OverwriteOwnInputError):
            refuse_overwrite_of_input(df, target)
    cached = df.cache()
    cached.count()
    with pytest.raises(OverwriteOwnInputError):
        refuse_overwrite_of_input(cached.where("id > 1"), folder)
    cached.unpersist()
    refuse_overwrite_of_input(df, f"{folder}2")
    refuse_overwrite_of_input(df, f"{folder}/new")
    assert spark.read.parquet(folder).count() == 5


def test_target_without_scheme_belongs_to_the_default_file_system(spark):
    spark.conf.set("fs.defaultFS", "hdfs://nn:8020")
    try:
        target = qualified(spark, "/data/a")
    finally:
        spark.conf.unset("fs.defaultFS")
    assert target == "hdfs://nn:8020/data/a"
    assert target_contains(target, "hdfs://nn:8020/data/a/part-0") and not target_contains(target, "/data/a/part-0")


def test_tolerant_read_names_files_that_lose_rows(spark, workdir):
    spark.range(100).coalesce(1).write.parquet(f"{workdir}/t/a")
    spark.range(50).select(F.concat(F.lit("x"), "id").alias("id")).coalesce(1).write.parquet(f"{workdir}/t/b")
    with open(f"{workdir}/t/a/broken.parquet", "wb") as f:
        f.write(b"PAR1 made up for the test, no footer PAR1")
    losses = tolerant_read_losses(spark.newSession(), f"{workdir}/t/a", "id bigint").collect()
    assert [(os.path.basename(r["path"]), r["stored_rows"]) for r in losses] == [("broken.parquet", None)]
    losses = tolerant_read_losses(spark, f"{workdir}/t/b", "id bigint").collect()
    assert [(r["stored_rows"], r["read_rows"]) for r in losses] == [(50, 0)]
