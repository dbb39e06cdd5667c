"""The prefix trie of a set of conversations, with totals for every subtree.

A node is a distinct sequence of first turns. Walking down a conversation chains a hash from turn to turn, so equal
beginnings meet in one node. Totals rise in bands of :data:`BAND` levels: a node counts towards its ancestors within its
band only. The tops of the bands form a trie that is as many times less deep; their totals are completed there by the
same rule, and each then counts towards the ancestors in the band above. So no row multiplies by more than
:data:`BAND`, and the rounds grow with the logarithm of the longest conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAND = 8
#: Ids joined to one piece of text before they are hashed.
_IDS_PER_PIECE = 10_000
#: A node with more than this share of all nodes as children is looked up apart; there are fewer than 1,000 such nodes.
_WIDE = 1 / 1000
_VISIT = pa.schema([("node", pa.binary()), ("above", pa.list_(pa.list_(pa.binary()))), ("depth", pa.int64()), ("chars", pa.int64()), ("conv_id", pa.int64()), ("ends", pa.bool_())])


class _Walk:
    """Walks down one conversation after another; remembers a few ancestors per level of bands, never a whole path."""

    def __init__(self) -> None:
        self.conv_id, self.last = None, None

    def start(self, conv_id: int) -> None:
        self.conv_id, self.depth, self.node = conv_id, 0, bytes(16)
        self.tops = [[self.node]]
        self.last = (self.node, [], 0, 0, conv_id)

    def step(self, role: bytes, text: bytes, chars: int) -> None:
        self.depth += 1
        self.node = blake2b(self.node + len(role).to_bytes(8) + role + text, digest_size=16).digest()
        above, unit = [], 1
        while self.depth % unit == 0:
            if len(above) == len(self.tops):
                self.tops.append([bytes(16)])
            tops = self.tops[len(above)]
            self.tops[len(above)] = [self.node] if self.depth // unit % BAND == 0 else [*tops, self.node]
            above.append(tops)
            unit *= BAND
        self.last = (self.node, above, self.depth, chars, self.conv_id)


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every node that a conversation passes; ``ends`` marks its last one.

    ``above[i]`` lists the node's ancestors among the tops of the ``i``-th level of bands, down to the nearest:
    those within its band or, for the top of a band, those in the band above.
    """
    walk = _Walk()
    for batch in batches:
        rows = []
        for conv_id, turns, role, text, chars in zip(*[c.to_pylist() for c in batch.columns]):
            if conv_id != walk.conv_id:
                if walk.last:
                    rows.append((*walk.last, True))
                walk.start(conv_id)
            if turns:
                rows.append((*walk.last, False))
                walk.step(role, text, chars)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _VISIT.types)], schema=_VISIT)
    if walk.last:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*walk.last, True), _VISIT.types)], schema=_VISIT)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of each node, which arrive in order, to pieces of bounded length."""
    node, ids = None, []
    for batch in batches:
        pieces = []
        for new, conv_id in zip(*[c.to_pylist() for c in batch.columns]):
            if ids and (new != node or len(ids) == _IDS_PER_PIECE):
                pieces.append((node, ids[0], ",".join(map(str, ids))))
                ids = []
            node = new
            ids.append(conv_id)
        if pieces:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*pieces)], names=["node", "first", "ids"])
    if ids:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([ids[0]]), pa.array([",".join(map(str, ids))])], names=["node", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the pieces of each node in order, one after another."""
    node, digest = None, None
    for batch in batches:
        done = []
        for new, ids in zip(*[c.to_pylist() for c in batch.select([0, 2]).columns]):
            if new == node:
                digest.update(b",")
            else:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = new, sha256()
            digest.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def _end_digests(visits: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the hash of the ids of all conversations that end at a node, ascending.

    Copies of one conversation can be a large part of all, so their ids are sorted and joined in many tasks. Only the
    hash itself, which can't be divided, takes a node's pieces in one task.
    """
    ends = visits.where("ends").select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = ends.mapInArrow(_joined_ids, "node binary, first bigint, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, "node binary, ends_sha256 string")


def _subtree_totals(nodes: DataFrame, values: list[str], deepest: int, level: int = 0) -> DataFrame:
    """``node`` and the sum of each of ``values`` over its subtree, for nodes that are tops of bands ``level`` times over.

    ``nodes`` has ``node, depth, above`` and ``values``; ``deepest`` is the greatest depth.
    """
    sums = [F.sum(v).alias(v) for v in values]
    band = BAND ** (level + 1)
    top = F.col("depth") % band == 0
    itself, ancestors = F.array("node"), F.get("above", F.lit(level))
    within = nodes.select(F.explode(F.when(top, itself).otherwise(F.concat(itself, ancestors))).alias("node"), *values)
    if deepest < band:
        return within.groupBy("node").agg(*sums)
    band_tops = nodes.where(top).select("node", "depth", "above").join(within.groupBy("node").agg(*sums), "node").checkpoint()
    complete = _subtree_totals(band_tops, values, deepest, level + 1)
    carried = band_tops.select("node", ancestors.alias("above")).join(complete, "node").select(F.explode("above").alias("node"), *values)
    return within.unionByName(carried).groupBy("node").agg(*sums)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per node: ``node, parent, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256``.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``. Turns go in order of ``turn``, null first, equal
    ones by role and text; repeated rows stay. Null roles and texts count as empty. ``conversations`` may name further ids
    (``conv_id``) that count even without turns; null ids belong to no conversation. No conversations give no nodes.

    ``conv_id`` is the least of the ``n_convs`` conversations that begin with the node's turns. ``n_leaves`` counts the nodes
    without children in its subtree, itself included. ``saved_tokens`` is what storing each turn of the subtree once saves,
    in characters. ``ends_sha256`` identifies the conversations that end at the node.
    """
    whole = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))  # null counts as empty
    conv_id = F.col("conv_id").cast("bigint").alias("conv_id")
    said = turns.select(conv_id, F.lit(True).alias("turns"), "turn", whole("role").alias("role"), whole("text").alias("text"))
    if conversations is not None:
        ids = conversations.select(conv_id, F.lit(False).alias("turns")).distinct()
        said = said.unionByName(ids, allowMissingColumns=True)
    laid = said.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turns", "turn", "role", "text")
    rows = laid.select("conv_id", "turns", F.col("role").cast("binary"), F.col("text").cast("binary"), F.length("text").cast("bigint").alias("chars"))
    visits = rows.mapInArrow(_visits, "node binary, above array<array<binary>>, depth bigint, chars bigint, conv_id bigint, ends boolean").checkpoint()

    nodes = visits.groupBy("node").agg(
        F.first("above").alias("above"), F.min("depth").alias("depth"), F.min("chars").alias("chars"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")
    ).withColumn("parent", F.element_at(F.get("above", F.lit(0)), -1))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    n_children = F.coalesce("n_children", F.lit(0))
    nodes = nodes.join(children, "node", "left").withColumns(
        {"n_children": n_children, "n_leaves": (n_children == 0).cast("bigint"), "saved_tokens": (F.col("n_convs") - 1) * F.col("chars")}
    ).checkpoint()
    size = nodes.agg(F.count(F.lit(1)).alias("n"), F.max("depth").alias("deepest")).first()
    totals = _subtree_totals(nodes, ["n_leaves", "saved_tokens"], size["deepest"] or 0)

    # Children of a node with very many of them don't meet in one task: its row is sent to them.
    name = nodes.select(F.col("node").alias("_key"), F.col("conv_id").alias("_name"), "n_children")
    wide = name.where(F.col("n_children") > size["n"] * _WIDE).select(F.col("_key").alias("parent"), F.col("_name").alias("_wide"))
    named = nodes.drop("above", "n_leaves", "saved_tokens").join(F.broadcast(wide), "parent", "left")
    named = named.withColumn("_key", F.when(F.col("_wide").isNull(), F.col("parent")).otherwise(F.col("node"))).join(name.drop("n_children"), "_key", "left")
    nothing = F.lit(sha256().hexdigest())
    return named.join(totals, "node").join(_end_digests(visits), "node", "left").select(
        "node", "parent", "conv_id", "depth", F.coalesce("_wide", "_name").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
    )
