"""Replacing output: a failed run leaves the version before. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F
from colflow.plans.events import compact_current
from colflow.sinks.versions import current_output, read_current, replace_output, superseded_outputs


def test_a_run_stopped_before_its_record_doesn_t_count(spark, workdir):
    with pytest.raises(FileNotFoundError):
        current_output(spark, workdir)

    def stopped(folder):
        spark.range(9).write.parquet(folder)
        raise KeyboardInterrupt

    replace_output(spark, workdir, lambda f: spark.range(3).write.parquet(f))
    with pytest.raises(KeyboardInterrupt):
        replace_output(spark, workdir, stopped)
    assert read_current(spark, workdir).count() == 3


def test_a_run_may_read_what_it_replaces(spark, workdir):
    replace_output(spark, workdir, lambda f: spark.range(1000).repartition(20).write.parquet(f))
    old = read_current(spark, workdir)
    assert compact_current(spark, workdir) == 1
    assert read_current(spark, workdir).select(F.sum("id")).first()[0] == 499500
    assert read_current(spark, workdir).inputFiles() != old.inputFiles() and old.count() == 1000
    assert len(superseded_outputs(spark, workdir)) == 1
