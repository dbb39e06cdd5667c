"""Reports on how readers use the app, from the event log: repeats removed, sessions, reading time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colflow.operators.maps import map_values_to_columns
from colflow.plans.tables import read_table
from colflow.schemas import EVENT_COLUMNS, EVENT_MAP_FIELD
from colflow.session import fresh_dir
from colflow.sinks.parquet import write_parquet

# Seconds without an event after which a device's next event starts a new session.
MAX_PAUSE = 1800


def without_repeats(events: DataFrame) -> DataFrame:
    """One copy of each distinct row; parameter maps are equal if they hold the same entries in the same order."""
    others = [c for c in events.columns if c != EVENT_MAP_FIELD]
    entries = events.withColumn("_entries", F.map_entries(EVENT_MAP_FIELD))
    return entries.dropDuplicates([*others, "_entries"]).drop("_entries")


def clock_seconds(time: str) -> Column:
    """Seconds since 1970 of a ``yyyy-MM-dd HH:mm:ss`` text, with 24 hours in every day whatever the time zone."""
    hours, minutes, seconds = (F.substring(time, at, 2).cast("bigint") for at in (12, 15, 18))
    return F.unix_date(F.to_date(F.substring(time, 1, 10))).cast("bigint") * 86400 + hours * 3600 + minutes * 60 + seconds


def _join_runs(runs: DataFrame, keys: list[str], max_pause: int) -> DataFrame:
    """Join runs of events that follow each other within ``max_pause`` seconds and have equal ``keys``."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    starts = (F.col("first") - F.lag("last").over(in_order) > max_pause).cast("int")
    numbered = runs.withColumn("_starts", F.coalesce(starts, F.lit(1))).withColumn("_run", F.sum("_starts").over(in_order))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"),
    )


def device_sessions(events: DataFrame, max_pause: int = MAX_PAUSE) -> DataFrame:
    """``phone_udid, session_start, session_end, events, seconds`` per session; rows without a device are left out.

    Events of the same second are counted first, then joined within each hour, and only then are a
    device's few runs per hour joined, so the busiest device never has all its events in one task.
    """
    counted = events.where("phone_udid is not null").groupBy("phone_udid", "server_time").agg(F.count(F.lit(1)).alias("events"))
    at = clock_seconds("server_time")
    single = counted.select(
        "phone_udid", F.floor(at / 3600).alias("hour"), F.col("server_time").alias("session_start"),
        F.col("server_time").alias("session_end"), at.alias("first"), at.alias("last"), "events",
    )
    sessions = _join_runs(_join_runs(single, ["phone_udid", "hour"], max_pause), ["phone_udid"], max_pause)
    return sessions.select("phone_udid", "session_start", "session_end", "events", (F.col("last") - F.col("first")).alias("seconds"))


def reading_time_per_day(events: DataFrame) -> DataFrame:
    """``ds, minutes, devices``: how many devices read for how many whole minutes on each day.

    Repeated uploads count once. Chapters whose duration isn't a plain number of seconds are left out.
    """
    read = events.where((F.lower(F.trim("event_id")) == "read_chapter") & F.col("phone_udid").isNotNull())
    (duration,) = map_values_to_columns(EVENT_MAP_FIELD, ["duration"])
    seconds = without_repeats(read).select("ds", "phone_udid", duration).where(F.col("duration").rlike(r"^[0-9]{1,9}\z"))
    per_device = seconds.groupBy("ds", "phone_udid").agg(F.floor(F.sum(F.col("duration").cast("bigint")) / 60).alias("minutes"))
    return per_device.groupBy("ds", "minutes").agg(F.count(F.lit(1)).alias("devices"))


def late_uploads(events: DataFrame) -> DataFrame:
    """``day, late_rows``: events received on a later day than they happened, per day of the device's clock.

    ``time`` counts if it is 13 digits of epoch milliseconds; days are those of UTC+8, the zone of ``server_time``.
    Works on a stream too, whose watermark then trails the newest receipt by 30 days.
    """
    seconds = F.floor(F.col("time").cast("bigint") / 1000) + 8 * 3600
    timed = events.where(F.col("time").rlike(r"^[0-9]{13}\z")).select(
        F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).cast("string").alias("day"),
        "ds", F.to_timestamp("server_time").alias("received"),
    )
    late = timed.withWatermark("received", "30 days").where(F.col("day") < F.col("ds"))
    return late.groupBy("day").agg(F.count(F.lit(1)).alias("late_rows"))


def run_log_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the event log without repeated rows; returns what was written."""
    out = fresh_dir(spark, "events-once")
    write_parquet(without_repeats(read_table(spark, tables_dir, "app_events").select(*EVENT_COLUMNS, "ds")), out)
    return spark.read.parquet(out)


def run_device_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_sessions(read_table(spark, tables_dir, "app_events"))


def run_reading_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reading_time_per_day(read_table(spark, tables_dir, "app_events"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views) stating what the table runs return

LOG_WITHOUT_REPEATS_SQL = f"SELECT DISTINCT {', '.join(EVENT_COLUMNS)}, ds FROM app_events"

DEVICE_SESSIONS_SQL = """
WITH timed AS (SELECT phone_udid, server_time, epoch(CAST(server_time AS TIMESTAMP)) AS t FROM app_events WHERE phone_udid IS NOT NULL),
marked AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY phone_udid ORDER BY t) <= 1800 THEN 0 ELSE 1 END AS starts FROM timed),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY phone_udid ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT phone_udid, min(server_time) AS session_start, max(server_time) AS session_end, count(*) AS events,
       CAST(max(t) - min(t) AS BIGINT) AS seconds
FROM numbered GROUP BY phone_udid, run
"""

LATE_UPLOADS_SQL = """
SELECT day, count(*) AS late_rows FROM (
  SELECT strftime(make_timestamp((CAST(time AS BIGINT) + 28800000) * 1000), '%Y-%m-%d') AS day, ds
  FROM app_events WHERE regexp_full_match(time, '[0-9]{13}'))
WHERE day < ds GROUP BY day
"""

READING_TIME_SQL = """
WITH once AS (SELECT DISTINCT * FROM app_events WHERE lower(trim(event_id)) = 'read_chapter' AND phone_udid IS NOT NULL),
timed AS (SELECT ds, phone_udid, list_extract(list_filter(map_entries(event_paralist), lambda e: e.key = 'duration'), 1).value AS d FROM once),
per_device AS (SELECT ds, phone_udid, CAST(sum(CAST(d AS BIGINT)) // 60 AS BIGINT) AS minutes
               FROM timed WHERE regexp_full_match(d, '[0-9]{1,9}') GROUP BY ds, phone_udid)
SELECT ds, minutes, count(*) AS devices FROM per_device GROUP BY ds, minutes
"""
