"""Jobs over nested link documents (``link_docs``): lists, groups and repeated groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colflow.operators.nested import flatten_links, flatten_name_languages
from colflow.plans.tables import table_path
from colflow.sources.parquet import scan_parquet


def check_links(docs: DataFrame) -> DataFrame:
    """``source, target, in_forward, in_backward, dangling`` per distinct link that either of its documents states.

    A document that states a link exists, so only the other end of a one-sided link is looked up.
    """
    forward = docs.select(F.col("DocId").alias("source"), F.explode("Links.Forward").alias("target"), F.lit(True).alias("in_forward"))
    backward = docs.select(F.explode("Links.Backward").alias("source"), F.col("DocId").alias("target"), F.lit(False).alias("in_forward"))
    links = forward.unionByName(backward).dropna().groupBy("source", "target").agg(
        F.bool_or("in_forward").alias("in_forward"), F.bool_or(~F.col("in_forward")).alias("in_backward")
    )
    other = F.when(F.col("in_forward"), F.col("target")).otherwise(F.col("source"))
    known = docs.select(F.col("DocId").alias("_other")).distinct().withColumn("_known", F.lit(True))
    looked_up = links.withColumn("_other", other).join(known, "_other", "left")
    both = F.col("in_forward") & F.col("in_backward")
    return looked_up.select("source", "target", "in_forward", "in_backward", (~both & F.col("_known").isNull()).alias("dangling"))


def run_scan_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with the schema from the files: lists, groups and nulls as stored."""
    return scan_parquet(spark, table_path(tables_dir, "link_docs"))


def run_links_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_links(run_scan_docs(spark, tables_dir))


def run_name_languages_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_name_languages(run_scan_docs(spark, tables_dir))


def run_link_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_links(run_scan_docs(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views) stating what the table runs return

DOCS_SQL = "SELECT DocId, Links, Name FROM link_docs"

LINKS_FLAT_SQL = """
SELECT DocId, 'backward' AS direction, CAST(i - 1 AS INTEGER) AS pos, Links.Backward[i] AS target
FROM (SELECT DocId, Links, generate_subscripts(Links.Backward, 1) AS i FROM link_docs WHERE len(Links.Backward) > 0)
UNION ALL
SELECT DocId, 'forward' AS direction, CAST(i - 1 AS INTEGER) AS pos, Links.Forward[i] AS target
FROM (SELECT DocId, Links, generate_subscripts(Links.Forward, 1) AS i FROM link_docs WHERE len(Links.Forward) > 0)
"""

LINK_CHECK_SQL = """
WITH stated AS (
  SELECT DocId AS source, unnest(Links.Forward) AS target, true AS forward FROM link_docs
  UNION ALL SELECT unnest(Links.Backward), DocId, false FROM link_docs)
SELECT source, target, bool_or(forward) AS in_forward, bool_or(NOT forward) AS in_backward,
       source NOT IN (SELECT DocId FROM link_docs) OR target NOT IN (SELECT DocId FROM link_docs) AS dangling
FROM stated WHERE source IS NOT NULL AND target IS NOT NULL GROUP BY source, target
"""

NAME_LANGUAGES_FLAT_SQL = """
WITH names AS (
  SELECT DocId, CAST(n - 1 AS INTEGER) AS name_pos, Name[n] AS nm
  FROM (SELECT DocId, Name, generate_subscripts(Name, 1) AS n FROM link_docs WHERE len(Name) > 0)
)
SELECT DocId, name_pos, CAST(l - 1 AS INTEGER) AS lang_pos, nm.Language[l].Code AS code,
       nm.Language[l].Country AS country, nm.Url AS url
FROM (SELECT *, generate_subscripts(nm.Language, 1) AS l FROM names WHERE len(nm.Language) > 0)
"""
