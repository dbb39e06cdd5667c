"""A small log of records beside a dataset, each published in one step.

A record is one row in a file of its own. The file gets its name only when it is complete, so a reader sees the
record whole or not at all. That makes a record the moment at which data written before it begins to count.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def append_record(spark: SparkSession, log: str, record: tuple, schema: str) -> None:
    spark.createDataFrame([record], schema).coalesce(1).write.mode("append").parquet(log)


def read_records(spark: SparkSession, log: str, schema: str) -> DataFrame:
    """All records of ``log``, in no order; none if nothing has been published."""
    try:
        return spark.read.schema(schema).parquet(log)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
