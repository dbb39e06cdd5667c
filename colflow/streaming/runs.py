"""Streaming jobs run once over the platform tables folder.

Each function streams one table (``<name>.parquet``, a file or a folder of files), processes
everything available, stops, and returns the sink's content read back. Progress is kept in a fresh
checkpoint folder below the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colflow.plans.summary import read_month_lines
from colflow.plans.tables import table_path
from colflow.plans.usage import late_uploads
from colflow.schemas import EVENT_TABLE_SCHEMA, PAYOUT_RECORD_FIELDS
from colflow.session import fresh_dir
from colflow.streaming.jobs import (
    read_batches,
    start_counts,
    start_events_to_day_table,
    start_map_records,
    start_param_entries,
    start_summary_to_text,
)
from colflow.streaming.sources import stream_parquet


def _table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    path = table_path(tables_dir, name)
    # A stream takes a single file only by a pattern; this one matches just the table.
    return stream_parquet(spark, path.removesuffix(".parquet") + "[.]parquet", spark.read.parquet(path).schema)


def run_stream_events_to_day_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_dir(spark, "stream-events")
    q = start_events_to_day_table(_table_stream(spark, tables_dir, "app_events"), f"{work}/table", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(EVENT_TABLE_SCHEMA).parquet(f"{work}/table")


def run_stream_summary_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_dir(spark, "stream-summary")
    q = start_summary_to_text(_table_stream(spark, tables_dir, "cp_summary"), f"{work}/text", f"{work}/checkpoint")
    q.awaitTermination()
    return read_month_lines(spark, f"{work}/text")


def run_stream_map_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_dir(spark, "stream-records")
    q = start_map_records(
        _table_stream(spark, tables_dir, "split_money_maps"),
        f"{work}/records",
        f"{work}/quarantine",
        f"{work}/checkpoint",
    )
    q.awaitTermination()
    return read_batches(spark, f"{work}/records", ["batch", *PAYOUT_RECORD_FIELDS])


def run_stream_param_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_dir(spark, "stream-entries")
    q = start_param_entries(_table_stream(spark, tables_dir, "app_events"), f"{work}/entries", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/entries")


def run_stream_late_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_dir(spark, "stream-late")
    counts = late_uploads(_table_stream(spark, tables_dir, "app_events"))
    start_counts(counts, f"{work}/counts", f"{work}/checkpoint").awaitTermination()
    table = spark.read.parquet(f"{work}/counts")
    return table.join(table.agg(F.max("batch").alias("batch")), "batch").select(*counts.columns)
