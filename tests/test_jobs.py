import os

from pyspark.sql import functions as F

from colflow.plans.events import events_by_day
from colflow.plans.launcher import launch, main
from colflow.schemas import EVENT_TABLE_SCHEMA


def _events(spark, days, tag):
    rows = [{"os": tag, "event_id": "page_view", "server_time": f"{d} 10:00:00", "ds": d, "event_paralist": {"k": "v"}}
            for d in days for _ in range(3)]
    return spark.createDataFrame(rows, EVENT_TABLE_SCHEMA)


def test_rerun_replaces_only_written_days(spark, workdir):
    table = os.path.join(workdir, "events")
    events_by_day(_events(spark, ["2019-04-01", "2019-04-02"], "first"), table)
    events_by_day(_events(spark, ["2019-04-02"], "second"), table)
    got = spark.read.schema(EVENT_TABLE_SCHEMA).parquet(table).groupBy("ds", "os").count().orderBy("ds").collect()
    assert [(r.ds, r.os, r["count"]) for r in got] == [("2019-04-01", "first", 3), ("2019-04-02", "second", 3)]
    assert sorted(d for d in os.listdir(table) if d.startswith("ds=")) == ["ds=2019-04-01", "ds=2019-04-02"]


def test_launcher_runs_named_job(spark, workdir):
    src = os.path.join(workdir, "src")
    _events(spark, ["2019-04-03"], "x").write.parquet(src)
    report = launch(spark, "event_log_to_parquet", src, os.path.join(workdir, "out"))
    assert report.succeeded and report.seconds >= 0
    assert spark.read.parquet(os.path.join(workdir, "out")).where(F.col("os") == "x").count() == 3
    failed = launch(spark, "event_log_to_parquet", os.path.join(workdir, "missing"), os.path.join(workdir, "o2"))
    assert not failed.succeeded and failed.error
    unknown = launch(spark, "no_such_job")
    assert (unknown.succeeded, unknown.seconds) == (False, 0)
    assert main(["no_such_job"]) == 2


def test_every_launcher_job_takes_its_arguments(spark, workdir):
    import inspect

    from colflow.plans.launcher import JOBS

    for name, fn in JOBS.items():
        params = list(inspect.signature(fn).parameters)
        assert params[0] == "spark" and len(params) >= 3, name
    src = os.path.join(workdir, "summary")
    spark.createDataFrame(
        [(1, "a", 10001, "p", 1, "2019-03")], "agent_id int, agent_name string, product_id int, product_name string, type int, ds string"
    ).withColumn("value", F.lit("1.50").cast("decimal(18,2)")).write.parquet(src)
    report = launch(spark, "summary_months_to_text", src, os.path.join(workdir, "months"))
    assert report.succeeded, report.error
    assert [r.value for r in spark.read.text(os.path.join(workdir, "months")).collect()] == ["1,a,10001,p,1.50,1"]


def test_delimited_text_loads_or_is_set_aside(spark, workdir):
    """Made-up lines: two that fit, and four with a wrong count, a space, a number out of range or an empty number."""
    from colflow.plans.launcher import launch

    lines = ["a||+1", "\\N||\\N", "a||1||2", "a|| 1", "a||2147483648", "b||"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{workdir}/in")
    args = (f"{workdir}/in", f"{workdir}/out", f"{workdir}/bad")
    assert launch(spark, "text_to_parquet", *args, "name string, n int", "||", "\\N").succeeded
    assert sorted(map(tuple, spark.read.parquet(args[1]).collect()), key=str) == [("a", 1), (None, None)]
    assert sorted(r[0] for r in spark.read.text(args[2]).collect()) == sorted(lines[2:])
    assert not launch(spark, "text_to_parquet", *args, "name strin", "||", "\\N").succeeded
    assert not launch(spark, "parquet_to_text", args[1], args[2], "name,other").succeeded
    assert spark.read.parquet(args[1]).count() == 2 and spark.read.text(args[2]).count() == 4
