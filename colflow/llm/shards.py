"""Assign documents to a fixed number of shards by vector bin packing.

Bytes, tokens and rows are balanced together. Documents with equal texts form a group and stay in one shard
unless the group is larger than a shard; it is then divided into as few parts as fit. Small groups are
gathered by hash into lots, so the number of things to place depends on the number of shards alone. Each is
placed where the dot product of its size with the shard's remaining capacity is highest, among shards with room for its bytes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Lots of small groups per shard. Its inverse is the share of a shard above which a group is placed on its own.
LOTS_PER_SHARD = 256
_MEASURES = ["bytes", "tokens", "rows"]
_ROWS_PER_BLOCK = 1 << 16


def pack_lots(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each row of ``sizes`` (a column per measure), largest first.

    Only shards with room for the first measure are considered, so that one comes out even whatever the others do.
    """
    shares = sizes / np.maximum(sizes.sum(axis=0), 1)
    left = np.full((shards, sizes.shape[1]), 1 / shards)
    out = np.zeros(len(sizes), np.int64)
    for lot in np.lexsort([np.arange(len(sizes)), -shares.max(axis=1)]):
        room = left[:, 0] >= shares[lot, 0]
        out[lot] = shard = int(np.where(room, left @ shares[lot], -np.inf).argmax() if room.any() else left[:, 0].argmax())
        left[shard] -= shares[lot]
    return out


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text", extra_bytes: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, tokens, shard, slot``: every row's shard and its place there, from 0 without gaps.

    ``size`` is the text's UTF-8 bytes plus ``extra_bytes``; tokens are counted as words. A null text has no bytes.
    Rows with a repeated id are placed like any others.
    """
    spark = docs.sparkSession
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(whole) + extra_bytes).cast("bigint").alias("size"), F.crc32(whole).alias("text_crc32"),
        F.regexp_count(whole, F.lit(r"\S+")).cast("bigint").alias("tokens"), F.xxhash64(whole).alias("_text"),
    ).checkpoint()
    measures = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")]
    total = rows.agg(*measures).first()
    if not total["rows"]:
        return rows.drop("_text").withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("bigint")})
    # How many lots' worth a group has in its largest measure. Groups of more than one lot number
    # at most one per lot and measure, so the table of them is bounded and can be broadcast.
    lots = shards * LOTS_PER_SHARD
    share = F.greatest(*[F.col(m) / F.lit(max(total[m] or 0, 1)) for m in _MEASURES])
    large = rows.groupBy("_text").agg(*measures).withColumn("_share", share).where(F.col("_share") > 1 / lots)
    large = large.select("_text", F.ceil(F.col("_share") * shards).alias("_parts"))
    part = F.when(F.col("_parts") > 1, F.pmod(F.xxhash64("doc_id", "_text"), F.col("_parts"))).otherwise(0)
    lot = F.when(F.col("_parts").isNull(), F.pmod(F.col("_text"), F.lit(lots))).otherwise(F.col("_text"))
    placed = rows.join(F.broadcast(large), "_text", "left").withColumns({"_lot": lot, "_part": part})
    sizes = placed.groupBy("_lot", "_part").agg(*measures).orderBy("_lot", "_part").toPandas()
    sizes["shard"] = pack_lots(sizes[_MEASURES].to_numpy(float), shards)
    where = spark.createDataFrame(sizes[["_lot", "_part", "shard"]].astype({"shard": "int32"}))
    placed = placed.join(F.broadcast(where), ["_lot", "_part"])
    # Slots: number the rows of each block of a shard, then add the rows of the blocks before it.
    blocks = -(-total["rows"] // (shards * _ROWS_PER_BLOCK))
    placed = placed.withColumn("_block", F.pmod(F.xxhash64("doc_id", F.lit("block")), F.lit(blocks)))
    counts = placed.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("shard", "_block").orderBy("doc_id", "_text")
    slot = (F.col("_before") + F.row_number().over(within) - 1).cast("bigint")
    return placed.join(counts, ["shard", "_block"]).select("doc_id", "size", "text_crc32", "tokens", F.col("shard").cast("int").alias("shard"), slot.alias("slot"))
