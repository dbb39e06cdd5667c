"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``edges`` (two columns of ids); the component is its least id.

    Works by alternating two steps until nothing changes: every node ties its larger neighbours to
    the least node around it, then its smaller ones. Rounds grow with the logarithm of a
    component's width, and each ends in a checkpoint. Edges from a node to itself and null ids are left out, so
    nodes without other neighbours have no row.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct().checkpoint()
    mark, before = _mark(links), None
    while mark != before:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()
        before, mark = mark, _mark(links)
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
