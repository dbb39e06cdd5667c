"""Jobs over the app SDK event log (``app_events``): 22 optional strings, a parameter map and ``ds``.

* writing the log under the declared event schema with the platform's plain file layout, as a
  Hive-style table by receipt day, or compacted into large files;
* reading it back: one day, several versions of the schema, a requested column subset;
* parameter maps: explode, count, append, turn chosen keys into columns, audit key usage;
* per-device order: each device's events ranked and laid out by receipt time, and one ascending list
  of receipt times per device;
* a comma-joined text export of chosen columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colflow.operators.maps import (
    append_map_entry,
    count_map_entries,
    explode_map_entries,
    key_usage,
    map_values_to_columns,
    top_map_values,
)
from colflow.operators.sorting import (
    group_sorted_value_chunks,
    group_sorted_values,
    number_hash_layout,
    number_in_order,
    secondary_sort,
)
from colflow.plans.tables import read_table
from colflow.schemas import EVENT_COLUMNS, EVENT_MAP_FIELD
from colflow.session import fresh_dir
from colflow.sinks.parquet import DEFAULT_LAYOUT, MIB, PLAIN_LAYOUT, ParquetLayout, write_parquet
from colflow.sinks.text import write_delimited
from colflow.sinks.versions import current_output, replace_output
from colflow.sources.parquet import parquet_file_stats, partition_value

# Parameter keys the SDK documents, used to flag unexpected keys in an audit.
DECLARED_PARAM_KEYS = [
    "book_id", "chapter_id", "duration", "page", "ref", "launch_type", "ad_id", "slot", "keyword",
    "push_id", "order_id", "amount", "pay_type", "channel", "login_type", "comment", "size",
]
# Parameters turned into columns for reporting.
REPORT_PARAM_KEYS = ["book_id", "chapter_id", "duration", "keyword", "order_id", "amount"]

EVENT_KEY_COLUMNS = ["phone_udid", "server_time", "event_id"]
# A device's events in receipt-time order; equal times are ordered by event name (nulls first) so
# that ranks are reproducible.
TIMELINE_ORDER = ["server_time", "event_id"]
# Receipt times in one row of the chunked list.
TIME_CHUNK_SIZE = 100


def event_log_to_parquet(events: DataFrame, output: str, layout: ParquetLayout = PLAIN_LAYOUT) -> None:
    """Write events in the declared column order (no ``ds``) with the given file layout."""
    write_parquet(events.select(*EVENT_COLUMNS), output, layout)


def events_by_day(events: DataFrame, output: str, layout: ParquetLayout | None = None) -> None:
    """Write events into ``ds=<day>`` folders; a rerun replaces only the days it writes.

    Rows are rebalanced by day before writing, so each day gets a few well-filled files instead of
    one file per task and day, and adaptive execution splits a large day over several tasks.
    """
    out = events.select(*EVENT_COLUMNS, "ds").hint("rebalance", "ds")
    write_parquet(out, output, layout or DEFAULT_LAYOUT, partition_by=["ds"], replace_written_partitions_only=True)


def day_row_counts(table: DataFrame) -> DataFrame:
    """``ds, rows`` per day folder of an event table."""
    return table.groupBy("ds").agg(F.count(F.lit(1)).alias("rows"))


def compact_files(
    spark: SparkSession,
    source: str,
    output: str,
    target_file_bytes: int = 128 * MIB,
    layout: ParquetLayout = PLAIN_LAYOUT,
) -> int:
    """Rewrite the Parquet files under ``source`` into about ``size / target_file_bytes`` files at ``output``.

    Rows, columns and map entry order are unchanged. The size comes from the file footers: the
    uncompressed data size for an uncompressed layout, else the stored size. The new files are
    complete before anything points at them: ``output`` must differ from ``source``, and readers
    switch to it afterwards. Returns the number of files written.
    """
    measure = "data_bytes" if layout.compression in ("none", "uncompressed") else "stored_bytes"
    total = parquet_file_stats(spark, source).agg(F.sum(measure)).first()[0] or 0
    n = max(1, -(-int(total) // target_file_bytes))
    # The scan already packs small files into read partitions; coalescing merges them into n
    # output files without a shuffle. Only a scan with fewer partitions than files is dealt anew.
    data = spark.read.parquet(source)
    write_parquet(data.coalesce(n) if data.rdd.getNumPartitions() >= n else data.repartition(n), output, layout)
    return n


def compact_current(spark: SparkSession, table: str, target_file_bytes: int = 128 * MIB, layout: ParquetLayout = PLAIN_LAYOUT) -> int:
    """Compact a table kept by :func:`colflow.sinks.versions.replace_output` in place.

    Readers see the small files until all large ones are complete. Returns the number of files written.
    """
    source, files = current_output(spark, table), []
    replace_output(spark, table, lambda folder: files.append(compact_files(spark, source, folder, target_file_bytes, layout)))
    return files[0]


def compact_partitioned(
    spark: SparkSession,
    source: str,
    output: str,
    partition_col: str = "ds",
    target_file_bytes: int = 128 * MIB,
    layout: ParquetLayout = PLAIN_LAYOUT,
) -> DataFrame:
    """Rewrite a ``<partition_col>=<value>`` Parquet table into about ``bytes / target`` files per partition.

    Each partition's size comes from its file footers (one row per file, read in tasks). The
    per-partition file counts form a small cached table with one row per partition value, which
    adaptive execution broadcasts while it is small. Every output file has a number of its own, and rows are
    spread over a partition's files by row id, so a large partition is written by several tasks and a
    small one by one. Rows and map entry order are unchanged; ``output`` must differ from ``source``. Returns
    ``<partition_col>, files`` as planned.
    """
    measure = "data_bytes" if layout.compression in ("none", "uncompressed") else "stored_bytes"
    sizes = parquet_file_stats(spark, source).withColumn(partition_col, partition_value(F.col("path"), partition_col)).groupBy(partition_col).agg(
        F.greatest(F.lit(1), F.ceil(F.sum(measure) / F.lit(target_file_bytes))).cast("int").alias("files")
    )
    earlier = Window.orderBy(partition_col).rowsBetween(Window.unboundedPreceding, -1)  # a row per partition value
    plan = sizes.withColumn("first_file", F.coalesce(F.sum("files").over(earlier), F.lit(0)).cast("int")).cache()
    data = spark.read.option("basePath", source).parquet(source)
    data = data.withColumn(partition_col, F.col(partition_col).cast("string"))
    slots = plan.select(F.col(partition_col).alias("_value"), "files", "first_file")
    # A row id, not a hash of the row, picks the file, so copies of one row are spread too. Rows whose value
    # reads otherwise than its folder name (007 as 7) still find a file.
    file = F.col("first_file") + F.pmod(F.monotonically_increasing_id(), F.col("files")).cast("int")
    spread = data.join(slots, F.col(partition_col).eqNullSafe(F.col("_value")), "left").withColumn("_file", F.coalesce(file, F.lit(0)))
    total = plan.agg(F.sum("files")).first()[0] or 1
    laid = spread.repartitionById(int(total), "_file").select(*data.columns)
    write_parquet(laid, output, layout, partition_by=[partition_col])
    return plan.select(partition_col, "files")


def events_text_export(
    events: DataFrame, output: str, columns: Sequence[str] = ("phone_udid", "event_id", "server_time", "ds")
) -> None:
    """Export chosen columns as comma-joined lines, unquoted; a null is an empty field."""
    write_delimited(events, output, list(columns))


def param_entries(events: DataFrame) -> DataFrame:
    """One row per parameter-map entry with the event's device, time and name, position, key, value."""
    return explode_map_entries(events, EVENT_MAP_FIELD, EVENT_KEY_COLUMNS)


def param_counts(events: DataFrame) -> DataFrame:
    """Per event: device, time, name and the number of map entries (null for a null map)."""
    return events.select(*EVENT_KEY_COLUMNS, count_map_entries(EVENT_MAP_FIELD).alias("entries"))


def params_with_day(events: DataFrame) -> DataFrame:
    """Per event: device, time and the parameter map with ``ds`` appended as its last entry."""
    slim = events.select("phone_udid", "server_time", EVENT_MAP_FIELD, "ds")
    appended = append_map_entry(slim, EVENT_MAP_FIELD, "ds", F.col("ds"))
    return appended.select("phone_udid", "server_time", EVENT_MAP_FIELD)


def params_to_columns(events: DataFrame, keys: Sequence[str] = REPORT_PARAM_KEYS) -> DataFrame:
    """Per event: device, time, name and one string column per chosen parameter key."""
    return events.select(*EVENT_KEY_COLUMNS, *map_values_to_columns(EVENT_MAP_FIELD, keys))


def param_key_audit(events: DataFrame, declared: Sequence[str] = DECLARED_PARAM_KEYS) -> DataFrame:
    """Per distinct parameter key: entry count over all events and whether it is declared."""
    return key_usage(events, EVENT_MAP_FIELD, declared)


def top_param_values(events: DataFrame, most: int = 10) -> DataFrame:
    """``key, rank, value, entries``: the most frequent values of every parameter over all events."""
    return top_map_values(events, EVENT_MAP_FIELD, most)


def device_timeline_job(events: DataFrame, output: str, num_files: int | None = None) -> None:
    """Write each device's events into one file, contiguous and ordered by receipt time, with ``pos``.

    The layout is hash-partitioned by device, so every device's rows are in exactly one file; the
    ranks come from a window over the same sorted partitions, with no extra shuffle or sort.
    """
    n = num_files or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    laid = secondary_sort(events.select(*EVENT_KEY_COLUMNS), ["phone_udid"], TIMELINE_ORDER, n)
    write_parquet(number_hash_layout(laid, ["phone_udid"], TIMELINE_ORDER), output)


def device_event_order(events: DataFrame) -> DataFrame:
    """``phone_udid, server_time, event_id, pos``: rank by receipt time within each device.

    Hot devices are split over several tasks (see :func:`colflow.operators.sorting.number_in_order`).
    """
    return number_in_order(events.select(*EVENT_KEY_COLUMNS), ["phone_udid"], TIMELINE_ORDER).select(
        *EVENT_KEY_COLUMNS, "pos"
    )


def device_times(events: DataFrame) -> DataFrame:
    """Per device (null is one device): number of events and all receipt times ascending."""
    return group_sorted_values(events, ["phone_udid"], "server_time", out="times", count_name="events").select(
        "phone_udid", "events", "times"
    )


def device_time_chunks(events: DataFrame, chunk_size: int = TIME_CHUNK_SIZE) -> DataFrame:
    """``phone_udid, chunk, times``: receipt times ascending in chunks, so no row or task holds a busy device's whole list."""
    chunks = group_sorted_value_chunks(events, ["phone_udid"], "server_time", chunk_size)
    return chunks.withColumnRenamed("values", "times")


# ---------------------------------------------------------------------------------------------
# Runs over the tables folder


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_events")


def run_event_log_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "event-log")
    event_log_to_parquet(_events(spark, tables_dir), out)
    return spark.read.parquet(out)


def run_events_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "events-by-day")
    events_by_day(_events(spark, tables_dir), out)
    return day_row_counts(spark.read.schema("ds string").parquet(out))


def run_events_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "events-text")
    events_text_export(_events(spark, tables_dir), out)
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))


def run_param_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return param_entries(_events(spark, tables_dir))


def run_param_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return param_counts(_events(spark, tables_dir))


def run_params_with_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return params_with_day(_events(spark, tables_dir))


def run_params_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return params_to_columns(_events(spark, tables_dir))


def run_top_param_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_param_values(_events(spark, tables_dir))


def run_param_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return param_key_audit(_events(spark, tables_dir))


def run_device_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the per-device timeline files and return their rows with ranks."""
    out = fresh_dir(spark, "device-timeline")
    device_timeline_job(_events(spark, tables_dir), out)
    return spark.read.parquet(out).select(*EVENT_KEY_COLUMNS, "pos")


def run_device_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_times(_events(spark, tables_dir))


def run_device_time_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_time_chunks(_events(spark, tables_dir))


def run_device_event_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_event_order(_events(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views) stating what the table runs return

EVENT_LOG_SQL = f"SELECT {', '.join(EVENT_COLUMNS)} FROM app_events"

DAY_ROW_COUNTS_SQL = "SELECT ds, count(*) AS rows FROM app_events GROUP BY ds"

EVENT_TEXT_LINES_SQL = """
SELECT concat_ws(',', coalesce(phone_udid, ''), coalesce(event_id, ''), coalesce(server_time, ''),
                 coalesce(ds, '')) AS line
FROM app_events
"""

PARAM_ENTRIES_SQL = """
SELECT phone_udid, server_time, event_id, CAST(i - 1 AS INTEGER) AS pos,
       map_keys(event_paralist)[i] AS key, map_values(event_paralist)[i] AS value
FROM (SELECT *, generate_subscripts(map_keys(event_paralist), 1) AS i FROM app_events
      WHERE cardinality(event_paralist) > 0)
"""

PARAM_COUNTS_SQL = """
SELECT phone_udid, server_time, event_id, CAST(cardinality(event_paralist) AS INTEGER) AS entries FROM app_events
"""

PARAMS_TO_COLUMNS_SQL = (
    "SELECT phone_udid, server_time, event_id, "
    + ", ".join(
        f"list_extract(list_filter(map_entries(event_paralist), lambda e: e.key = '{k}'), 1).value AS {k}"
        for k in REPORT_PARAM_KEYS
    )
    + " FROM app_events"
)

PARAM_KEY_AUDIT_SQL = f"""
SELECT key, count(*) AS entries, list_contains([{', '.join(repr(k) for k in DECLARED_PARAM_KEYS)}], key) AS known
FROM (SELECT unnest(map_keys(event_paralist)) AS key FROM app_events WHERE cardinality(event_paralist) > 0)
GROUP BY key
"""

DEVICE_EVENT_ORDER_SQL = """
SELECT phone_udid, server_time, event_id,
       row_number() OVER (PARTITION BY phone_udid ORDER BY server_time, event_id NULLS FIRST) AS pos
FROM app_events
"""

DEVICE_TIMES_SQL = """
SELECT phone_udid, count(*) AS events, list(server_time ORDER BY server_time) AS times
FROM app_events GROUP BY phone_udid
"""

DEVICE_TIME_CHUNKS_SQL = f"""
SELECT phone_udid, chunk, list(server_time ORDER BY server_time) AS times
FROM (SELECT phone_udid, server_time,
             (row_number() OVER (PARTITION BY phone_udid ORDER BY server_time) - 1) // {TIME_CHUNK_SIZE} AS chunk
      FROM app_events)
GROUP BY phone_udid, chunk
"""

EVENT_TABLE_SQL = f"SELECT {', '.join(EVENT_COLUMNS)}, ds FROM app_events"

TOP_PARAM_VALUES_SQL = """
WITH entries AS (SELECT unnest(map_entries(event_paralist)) AS e FROM app_events),
counted AS (SELECT e.key AS key, e.value AS value, count(*) AS entries FROM entries WHERE e.value IS NOT NULL GROUP BY 1, 2)
SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY entries DESC, value) AS INTEGER) AS rank, value, entries
FROM counted QUALIFY rank <= 10
"""
