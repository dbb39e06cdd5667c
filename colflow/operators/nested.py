"""Nested-data operators: packing fields into groups and flattening repeated groups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest_struct(fields: Mapping[str, Column | str]) -> Column:
    """Pack named columns into one struct column, in the given order."""
    return F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()])


def flatten_links(df: DataFrame, doc_id: str = "DocId", links: str = "Links") -> DataFrame:
    """One row per element of the backward and forward link lists: DocId, direction, pos, target.

    Both lists are exploded in one pass over the data; a null group or empty lists give no rows.
    """
    lists = F.array(
        F.struct(F.lit("backward").alias("direction"), F.col(f"{links}.Backward").alias("targets")),
        F.struct(F.lit("forward").alias("direction"), F.col(f"{links}.Forward").alias("targets")),
    )
    per_list = df.select(F.col(doc_id), F.explode(lists).alias("l"))
    return per_list.select(
        F.col(doc_id),
        F.col("l.direction").alias("direction"),
        F.posexplode(F.col("l.targets")).alias("pos", "target"),
    )


def flatten_name_languages(df: DataFrame, doc_id: str = "DocId", name: str = "Name") -> DataFrame:
    """One row per Language element of every Name element: DocId, name_pos, lang_pos, code, country, url."""
    names = df.select(F.col(doc_id), F.posexplode(name).alias("name_pos", "n"))
    return names.select(
        F.col(doc_id),
        "name_pos",
        F.posexplode(F.col("n.Language")).alias("lang_pos", "l"),
        F.col("n.Url").alias("url"),
    ).select(
        doc_id,
        "name_pos",
        "lang_pos",
        F.col("l.Code").alias("code"),
        F.col("l.Country").alias("country"),
        "url",
    )
