"""Monthly payout statements: one nested record per content provider and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colflow.plans.tables import read_table
from colflow.session import fresh_dir
from colflow.sinks.parquet import DEFAULT_LAYOUT, ParquetLayout, write_parquet

STATEMENT_SCHEMA = (
    "ds string, agent_id int, agent_name string, lines array<struct<product_id:int,rows:bigint,value:decimal(28,2)>>, "
    "total decimal(28,2), year_total decimal(28,2)"
)


def payout_statements(summary: DataFrame) -> DataFrame:
    """A provider's month with a line per product, its total, and the total of the year so far.

    Every row counts, repeats too. Sums are exact, and null where no row has a value. Rows are summed per product before a
    statement's lines are gathered, so a statement holds one line for each product, however many rows it has.
    """
    products = summary.groupBy("ds", "agent_id", "product_id").agg(
        F.min("agent_name").alias("name"), F.count(F.lit(1)).alias("rows"), F.sum("value").cast("decimal(28,2)").alias("value")
    )
    statements = products.groupBy("ds", "agent_id").agg(
        F.min("name").alias("agent_name"),
        F.sort_array(F.collect_list(F.struct("product_id", "rows", "value"))).alias("lines"),
        F.sum("value").cast("decimal(28,2)").alias("total"),
    )
    year_so_far = Window.partitionBy("agent_id", F.substring("ds", 1, 4)).orderBy("ds")
    return statements.withColumn("year_total", F.sum("total").over(year_so_far).cast("decimal(28,2)"))


def write_statements(summary: DataFrame, output: str, layout: ParquetLayout = DEFAULT_LAYOUT) -> None:
    """Write the statements into one ``ds=<month>`` folder per month, replacing earlier output."""
    write_parquet(payout_statements(summary).hint("rebalance", "ds"), output, layout, partition_by=["ds"])


def run_payout_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the statements of all months; returns what was written."""
    out = fresh_dir(spark, "statements")
    write_statements(read_table(spark, tables_dir, "cp_summary"), out)
    return spark.read.schema(STATEMENT_SCHEMA).parquet(out).select("ds", "agent_id", "agent_name", "lines", "total", "year_total")


# Reference SQL (DuckDB, tables as views) stating what the table run returns
PAYOUT_STATEMENTS_SQL = """
WITH products AS (SELECT ds, agent_id, product_id, min(agent_name) AS name, count(*) AS rows, sum(value) AS value FROM cp_summary GROUP BY ALL),
statements AS (
  SELECT ds, agent_id, min(name) AS agent_name,
         list({'product_id': product_id, 'rows': rows, 'value': value} ORDER BY product_id) AS lines, sum(value) AS total
  FROM products GROUP BY ds, agent_id)
SELECT *, sum(total) OVER (PARTITION BY agent_id, ds[1:4] ORDER BY ds) AS year_total FROM statements
"""
