"""Rank linked documents by the links to them, each weighted by the rank of the document that it comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colflow.plans.docs import run_scan_docs


def document_links(docs: DataFrame) -> DataFrame:
    """``source, target``: every distinct link between two documents of ``docs`` that either of them states.

    Links from a document to itself, and from or to an id that no document has, are left out.
    """
    forward = docs.select(F.col("DocId").alias("source"), F.explode("Links.Forward").alias("target"))
    backward = docs.select(F.explode("Links.Backward").alias("source"), F.col("DocId").alias("target"))
    links = forward.unionByName(backward).where("source != target").distinct()
    for end in ("source", "target"):
        links = links.join(docs.select(F.col("DocId").alias(end)), end, "left_semi")
    return links.select("source", "target")


def rank_documents(docs: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``DocId, links_in, rank`` for every document; ranks are positive and add up to 1.

    A document passes ``damping`` of its rank on in equal parts over its links, or over all documents if it has none; the
    rest is spread evenly. Rounds repeat until no rank changes by more than the share ``tolerance``; each ends in a
    checkpoint. Sums are formed before rows are shuffled, so documents with very many links to them don't slow a round.
    """
    links = document_links(docs).checkpoint()
    share = links.groupBy("source").agg((1 / F.count(F.lit(1))).alias("share"))
    links_in = links.groupBy(F.col("target").alias("DocId")).agg(F.count(F.lit(1)).alias("links_in"))
    ids = docs.select("DocId").where("DocId is not null").distinct()
    known = ids.join(links_in, "DocId", "left").join(share.withColumnRenamed("source", "DocId"), "DocId", "left")
    n = ids.count()
    ranks = known.select("DocId", F.coalesce("links_in", F.lit(0)).alias("links_in"), "share", F.lit(1 / max(n, 1)).alias("rank"), F.lit(1.0).alias("change")).checkpoint()
    while True:
        state = ranks.agg(F.max("change"), F.sum(F.when(F.col("share").isNull(), F.col("rank")))).first()
        if (state[0] or 0) <= tolerance:
            return ranks.select("DocId", "links_in", "rank")
        even = (1 - damping + damping * (state[1] or 0)) / n
        passed = ranks.where("share is not null").select(F.col("DocId").alias("source"), (F.col("rank") * F.col("share")).alias("part"))
        got = links.join(passed, "source").groupBy(F.col("target").alias("DocId")).agg(F.sum("part").alias("got"))
        new = F.lit(even) + damping * F.coalesce("got", F.lit(0.0))
        ranks = ranks.join(got, "DocId", "left").select("DocId", "links_in", "share", new.alias("rank"), (F.abs(new - F.col("rank")) / new).alias("change")).checkpoint()


def run_rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_documents(run_scan_docs(spark, tables_dir))
