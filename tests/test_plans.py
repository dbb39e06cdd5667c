"""Physical plans: shuffles only where the job needs them, filters and column pruning at the scan."""

import os

from pyspark.sql import functions as F
from colflow.operators.records import project_columns


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_prunes_columns(spark, small_tables):
    part = spark.read.parquet(os.path.join(small_tables, "cp_summary.parquet"))
    plan = _plan(project_columns(part, ["agent_id"], {"kind": "x"}))
    assert "ReadSchema: struct<agent_id:int>" in plan and "Exchange" not in plan


def test_text_to_nested_record_has_no_shuffle(spark, small_tables):
    lines = spark.read.parquet(os.path.join(small_tables, "web_book_lines.parquet"))
    plan = _plan(lines.select(F.lit(1).alias("a"), F.struct(F.lit("111").alias("value")).alias("family")))
    assert "Exchange" not in plan


def test_one_day_scan_lists_only_that_folder(spark, workdir):
    from colflow.sources.parquet import scan_parquet_partition

    root = os.path.join(workdir, "days")
    spark.createDataFrame([(i, f"2019-04-{1 + i % 5:02d}") for i in range(50)], "x int, ds string").write.partitionBy(
        "ds"
    ).parquet(root)
    day = scan_parquet_partition(spark, root, ds="2019-04-03")
    assert len(day.inputFiles()) >= 1 and all("/ds=2019-04-03/" in f for f in day.inputFiles())
    assert sorted(r.x for r in day.collect()) == [i for i in range(50) if i % 5 == 2]
