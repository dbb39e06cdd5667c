"""Compare the monthly payout summary with the loaded payout records before money is paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colflow.functions.keyvalue import int32_or_null
from colflow.operators.records import map_record_reason, map_to_columns
from colflow.plans.payouts import RECORD, VALID_RECORDS_SQL, load_day
from colflow.plans.tables import read_table
from colflow.schemas import PAYOUT_RECORD_FIELDS
from colflow.session import fresh_dir
from colflow.sinks.parquet import write_parquet

_MONEY = "decimal(18,2)"


def with_fault(records: DataFrame) -> DataFrame:
    """``batch, record``, the record's fields and ``reason``: why it can't be reconciled, or null."""
    fields = records.select("batch", RECORD, map_record_reason(RECORD, PAYOUT_RECORD_FIELDS).alias("_fields"), *map_to_columns(RECORD, PAYOUT_RECORD_FIELDS))
    fault = F.when(F.col("_fields").isNotNull(), F.col("_fields"))
    for name in ("agent_id", "product_id"):
        fits = F.col(name).rlike(r"^[0-9]+\z") & int32_or_null(F.col(name)).isNotNull()
        fault = fault.when(~F.coalesce(fits, F.lit(False)), F.lit(f"bad_{name}"))
    fault = fault.when(~F.col("value").rlike(r"^-?[0-9]{1,16}([.][0-9]{1,2})?\z"), F.lit("bad_value"))
    return fields.withColumn("reason", fault.when(load_day().isNull(), F.lit("no_load_day"))).drop("_fields")


def reconcile_payouts(summary: DataFrame, records: DataFrame, quarantine: str) -> DataFrame:
    """Sums of both sides per month, provider and product, and records less summary.

    A record loaded twice in one batch counts once. Records that can't be used go to ``quarantine``
    with a reason. The sides are stacked and summed together, which takes one shuffle and no join.
    """
    checked = with_fault(records)
    write_parquet(checked.where("reason is not null").select("batch", RECORD, "reason"), quarantine)
    usable = checked.where("reason is null").select("batch", *PAYOUT_RECORD_FIELDS).distinct()
    none = F.lit(None).cast(_MONEY)
    stated = summary.select(F.col("ds").alias("month"), "agent_id", "product_id", F.col("value").cast(_MONEY).alias("summary_value"), none.alias("record_value"))
    loaded = usable.select(
        F.substring(load_day(), 1, 7).alias("month"), F.col("agent_id").cast("int"), F.col("product_id").cast("int"),
        none.alias("summary_value"), F.col("value").cast(_MONEY).alias("record_value"),
    )
    sums = stated.unionByName(loaded).groupBy("month", "agent_id", "product_id").agg(
        F.sum("summary_value").alias("summary_value"), F.sum("record_value").alias("record_value")
    )
    zero = F.lit(0).cast(_MONEY)
    difference = F.coalesce("record_value", zero) - F.coalesce("summary_value", zero)
    return sums.withColumn("difference", difference.cast("decimal(28,2)"))


def run_payout_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary, records = (read_table(spark, tables_dir, name) for name in ("cp_summary", "split_money_maps"))
    return reconcile_payouts(summary, records, fresh_dir(spark, "payout-faults"))


# Reference SQL (DuckDB, tables as views) stating what the table run returns
RECONCILIATION_SQL = f"""
WITH usable AS (
  SELECT DISTINCT *, regexp_extract(batch, '(?:^|/)(\\d{{4}}-\\d{{2}})-\\d{{2}}(?:/|$)', 1) AS month FROM ({VALID_RECORDS_SQL})
  WHERE regexp_full_match(agent_id, '[0-9]+') AND try_cast(agent_id AS INTEGER) IS NOT NULL
    AND regexp_full_match(product_id, '[0-9]+') AND try_cast(product_id AS INTEGER) IS NOT NULL
    AND regexp_full_match(value, '-?[0-9]{{1,16}}([.][0-9]{{1,2}})?')),
sides AS (
  SELECT ds AS month, agent_id, product_id, CAST(value AS DECIMAL(18,2)) AS s, NULL::DECIMAL(18,2) AS r FROM cp_summary
  UNION ALL
  SELECT month, CAST(agent_id AS INTEGER), CAST(product_id AS INTEGER), NULL, CAST(value AS DECIMAL(18,2)) FROM usable WHERE month != '')
SELECT month, agent_id, product_id, CAST(sum(s) AS DECIMAL(28,2)) AS summary_value, CAST(sum(r) AS DECIMAL(28,2)) AS record_value,
       CAST(coalesce(sum(r), 0) - coalesce(sum(s), 0) AS DECIMAL(28,2)) AS difference
FROM sides GROUP BY month, agent_id, product_id
"""
