"""An event table in which one device's events are found without reading the rest.

Within each day, rows are sorted by device, so every row group and page covers a narrow range of ids, and Bloom filters
tell whether it holds the id at all. Readers that filter by the id then skip nearly everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colflow.plans.tables import read_table
from colflow.schemas import EVENT_COLUMNS, EVENT_TABLE_SCHEMA
from colflow.session import fresh_dir
from colflow.sinks.parquet import MIB, ParquetLayout, write_parquet
from colflow.sources.parquet import rows_that_may_match

DEVICE = "phone_udid"
LOOKUP_LAYOUT = ParquetLayout(row_group_bytes=16 * MIB, bloom_filters=(DEVICE,))


def events_by_day_and_device(events: DataFrame, output: str, layout: ParquetLayout = LOOKUP_LAYOUT) -> None:
    """Write events into ``ds=<day>`` folders, sorted by device; a rerun replaces only the days it writes.

    The receipt time is part of the order, so a busy device's day spreads over several tasks.
    """
    order = ["ds", DEVICE, "server_time"]
    laid = events.select(*EVENT_COLUMNS, "ds").repartitionByRange(*order).sortWithinPartitions(*order)
    write_parquet(laid, output, layout, partition_by=["ds"], replace_written_partitions_only=True)


def device_history(spark: SparkSession, table: str, device: str) -> DataFrame:
    """All stored events of one device, from all days; no rows for an unknown id."""
    return spark.read.schema(EVENT_TABLE_SCHEMA).parquet(table).where(F.col(DEVICE) == device)


def lookup_cost(spark: SparkSession, table: str, device: str) -> tuple[int, int]:
    """How many stored rows a lookup of ``device`` reads at most, and how many the table has."""
    read, stored = rows_that_may_match(spark, table, DEVICE, device).agg(F.sum("rows_read"), F.sum("rows_stored")).first()
    return read or 0, stored or 0


def run_device_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay the events out for lookups and fetch those of the device with the last id."""
    table, events = fresh_dir(spark, "device-lookup"), read_table(spark, tables_dir, "app_events")
    events_by_day_and_device(events, table)
    device = events.agg(F.max(DEVICE)).first()[0]
    return device_history(spark, table, device)


# Reference SQL (DuckDB, tables as views) stating what the table run returns
LAST_DEVICE_SQL = "SELECT * FROM app_events WHERE phone_udid = (SELECT max(phone_udid) FROM app_events)"
