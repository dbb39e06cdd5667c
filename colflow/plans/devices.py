"""Reports on the devices behind the event log: which are one phone, which come back, and what channels brought them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colflow.operators.components import connected_components
from colflow.operators.maps import map_values_to_columns
from colflow.plans.tables import read_table
from colflow.plans.usage import clock_seconds, without_repeats
from colflow.schemas import EVENT_MAP_FIELD

HARDWARE_IDS = ("phone_imei", "phone_mac")
#: What emulators and phones that hide their ids send instead; many unrelated devices share these.
PLACEHOLDERS = ("", "000000000000000", "02:00:00:00:00:00")


def phones(events: DataFrame, hardware: Sequence[str] = HARDWARE_IDS, placeholders: Sequence[str] = PLACEHOLDERS) -> DataFrame:
    """``phone_udid, phone``: the least id among all that belong to the same phone, for every device id.

    Two ids belong together if they were seen with the same value in one of the ``hardware`` columns, directly or over
    other ids. Nulls and ``placeholders`` connect nothing. Each hardware value ties its ids to the least of them, so a value
    that very many ids share gives one row for each, not one for each pair.
    """
    ids = events.where("phone_udid is not null")
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("kind"), F.col(c).alias("value")) for i, c in enumerate(hardware)]))
    seen = ids.select("phone_udid", values.alias("id")).where(F.col("id.value").isNotNull() & ~F.col("id.value").isin(*placeholders)).distinct()
    least = seen.groupBy("id").agg(F.min("phone_udid").alias("least"), F.count(F.lit(1)).alias("ids")).where("ids > 1")
    groups = connected_components(seen.join(least, "id").select("phone_udid", "least"))
    devices = ids.select("phone_udid").distinct().join(groups.withColumnRenamed("id", "phone_udid"), "phone_udid", "left")
    return devices.select("phone_udid", F.coalesce("component", "phone_udid").alias("phone"))


def retention(events: DataFrame) -> DataFrame:
    """``first_day, days_later, devices``: of the devices first seen on a day, how many were active so many days later.

    Days are receipt days. Only a device's distinct days are shuffled, however many events it sent.
    """
    active = events.where("phone_udid is not null").groupBy("phone_udid").agg(F.collect_set("ds").alias("days"))
    days = active.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    later = F.date_diff(F.to_date("day"), F.to_date("first_day")).alias("days_later")
    return days.groupBy("first_day", later).agg(F.count(F.lit(1)).alias("devices"))


def channel_return(events: DataFrame) -> DataFrame:
    """``cpid, devices, payers, revenue`` for each channel, a device counting for the first channel it was seen with.

    Equally early channels are decided by byte order; devices without any form a row with a null ``cpid``. Payments sent
    twice count once, and those whose amount isn't a plain number with at most two decimals are left out.
    """
    known = events.where("phone_udid is not null")
    # A numeric minimum is hashed while scanning; only the few channels of each device are then compared as structs.
    channels = known.groupBy("phone_udid", "cpid").agg(F.min(clock_seconds("server_time")).alias("first"))
    touch = F.min(F.when(F.col("cpid").isNotNull(), F.struct("first", "cpid")))
    devices = channels.groupBy("phone_udid").agg(touch["cpid"].alias("cpid"))
    (amount,) = map_values_to_columns(EVENT_MAP_FIELD, ["amount"])
    payments = without_repeats(known.where(F.lower(F.trim("event_id")) == "pay_success")).select("phone_udid", amount)
    payments = payments.where(F.col("amount").rlike(r"^[0-9]{1,9}([.][0-9]{1,2})?\z"))
    paid = payments.groupBy("phone_udid").agg(F.sum(F.col("amount").cast("decimal(11,2)")).alias("paid"))
    return devices.join(paid, "phone_udid", "left").groupBy("cpid").agg(
        F.count(F.lit(1)).alias("devices"), F.count("paid").alias("payers"), F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(28,2)").alias("revenue")
    )


def run_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention(read_table(spark, tables_dir, "app_events"))


def run_channel_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_return(read_table(spark, tables_dir, "app_events"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views) stating what the table runs return

RETENTION_SQL = """
WITH active AS (SELECT DISTINCT phone_udid, ds FROM app_events WHERE phone_udid IS NOT NULL),
firsts AS (SELECT phone_udid, min(ds) AS first_day FROM active GROUP BY phone_udid)
SELECT first_day, date_diff('day', CAST(first_day AS DATE), CAST(ds AS DATE)) AS days_later, count(*) AS devices
FROM active JOIN firsts USING (phone_udid) GROUP BY 1, 2
"""

CHANNEL_RETURN_SQL = r"""
WITH once AS (SELECT DISTINCT * FROM app_events WHERE phone_udid IS NOT NULL),
touched AS (SELECT phone_udid, cpid, row_number() OVER (PARTITION BY phone_udid ORDER BY cpid IS NULL, server_time, cpid) AS place FROM once),
amounts AS (SELECT phone_udid, list_extract(list_filter(map_entries(event_paralist), lambda e: e.key = 'amount'), 1).value AS amount
            FROM once WHERE lower(trim(event_id)) = 'pay_success'),
paid AS (SELECT phone_udid, sum(CAST(amount AS DECIMAL(28,2))) AS paid FROM amounts
         WHERE regexp_full_match(amount, '[0-9]{1,9}([.][0-9]{1,2})?') GROUP BY phone_udid)
SELECT cpid, count(*) AS devices, count(paid) AS payers, coalesce(sum(paid), 0) AS revenue
FROM touched LEFT JOIN paid USING (phone_udid) WHERE place = 1 GROUP BY cpid
"""
