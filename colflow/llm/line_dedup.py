"""Drop lines that many documents share, reversibly.

The index of a corpus has two parts. The exact one is a table of references, a row per document and
distinct long line, from which counts follow. The compact one is a cuckoo filter per shard of line keys. It
holds the keys that enough documents share, and takes both insertions and deletions. Adding or removing
documents changes only the keys in them, so a removal takes back exactly what the addition did.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colflow.llm.texts import slices, with_text_columns

_SPACE = b" \t\n\v\f\r"
#: Shared keys that a shard holds, about; its filter takes some four bytes for each.
_KEYS_PER_SHARD = 100_000
#: Parts into which a shard's references are dealt, so that a line in very many documents doesn't fill one task.
_PARTS = 16
#: A key with more than this share of the references is looked up apart; there are fewer than 1,000 such keys.
_COMMON = 1 / 1000


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without outer ASCII white space and the case of A-Z; None if it is too short."""
    line = line.strip(_SPACE).lower()
    if len(line) < min_chars or len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


class CuckooFilter:
    """A set of 16-byte keys kept as 16-bit marks in buckets of four; may report keys it doesn't hold.

    A key has two possible buckets. A full pair makes room by moving a mark to its other bucket;
    if that goes on for too long, a table of twice the size is added. Only with one table is removal exact: equal
    marks that share a bucket then share both, so it doesn't matter whose is cleared.
    """

    def __init__(self, tables: list[bytes] | None = None, room: int = 64) -> None:
        self.tables = [np.frombuffer(t, np.uint16).reshape(-1, 4).copy() for t in tables or []]
        self.room = room

    def to_bytes(self) -> list[bytes]:
        return [t.tobytes() for t in self.tables]

    @staticmethod
    def _marks(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
        return (words[:, 0] % np.uint64(65535) + np.uint64(1)).astype(np.int64), (words[:, 1] >> np.uint64(16)).astype(np.int64)

    @staticmethod
    def _other(bucket, mark, buckets: int):
        return (bucket ^ (mark * 0x5BD1E995)) & (buckets - 1)

    def contains(self, keys: list[bytes]) -> np.ndarray:
        marks, places = self._marks(keys)
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            one = places & (len(table) - 1)
            for bucket in (one, self._other(one, marks, len(table))):
                found |= (table[bucket] == marks[:, None]).any(axis=1)
        return found

    def remove(self, key: bytes) -> None:
        """Take out a key that was added."""
        (mark,), (place,) = self._marks([key])
        for table in self.tables:
            one = place & (len(table) - 1)
            for bucket in (one, self._other(one, mark, len(table))):
                slots = np.flatnonzero(table[bucket] == mark)
                if len(slots):
                    table[bucket, slots[0]] = 0
                    return
        raise KeyError(key)

    def add(self, key: bytes) -> None:
        (mark,), (place,) = self._marks([key])
        if not self.tables:
            self.tables.append(np.zeros((1 << max(4, int(self.room / 3).bit_length()), 4), np.uint16))
        table, moved = self.tables[-1], []
        bucket = place & (len(table) - 1)
        for turn in range(200):
            for at in (bucket, self._other(bucket, mark, len(table))):
                free = np.flatnonzero(table[at] == 0)
                if len(free):
                    table[at, free[0]] = mark
                    return
            slot = turn % 4
            moved.append((at, slot, table[at, slot]))
            table[at, slot], mark = mark, int(table[at, slot])
            bucket = self._other(at, mark, len(table))
        for at, slot, mark in reversed(moved):
            table[at, slot] = mark
        self.tables.append(np.zeros((2 * len(table), 4), np.uint16))
        self.add(key)


@dataclass(frozen=True)
class LineIndex:
    """``references`` (``key``, ``doc_id``) and ``filters`` (``shard``, ``tables``) of a corpus' long lines."""

    references: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int
    min_chars: int


def line_references(docs: DataFrame, doc_id: str, text: str, min_chars: int) -> DataFrame:
    """``key, doc_id`` for each distinct line of ``min_chars`` or more in each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, batch.column(1)):
                keys = [{k for line in t.encode().split(b"\n") if (k := line_key(line, min_chars))} for t in texts]
                ids = np.repeat(rows.column(0).to_numpy(), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array([k for ks in keys for k in ks], pa.binary()), pa.array(ids)], names=["key", "doc_id"])

    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).dropna()
    return source.mapInArrow(run, "key binary, doc_id bigint")


def _shard(key: str, shards: int):
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def _change_filters(filters: DataFrame | None, changes: DataFrame, shards: int) -> DataFrame:
    """Take the keys with ``step`` -1 out of their shard's filter, then add those with 1.

    A new filter has one table. One from ``filters`` that outgrows its table comes back with several.
    """
    rows = changes.select(_shard("key", shards).alias("shard"), "key", "step", F.lit(None).cast("array<binary>").alias("tables"))
    if filters is not None:
        rows = rows.unionByName(filters.select("shard", F.lit(None).cast("binary").alias("key"), F.lit(0).alias("step"), "tables"))

    def change(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        old = [t for t in table.column("tables").to_pylist() if t is not None]
        steps = sorted((s, k) for k, s in zip(table.column("key").to_pylist(), table.column("step").to_pylist()) if k)
        room = table.num_rows
        while True:
            filter_ = CuckooFilter(old[0] if old else None, room)
            for step, k in steps:
                filter_.add(k) if step > 0 else filter_.remove(k)
            if (old and old[0]) or len(filter_.tables) < 2:
                break
            room *= 2
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "tables": pa.array([filter_.to_bytes()], pa.list_(pa.binary()))})

    return rows.groupBy("shard").applyInArrow(change, "shard int, tables array<binary>")


def index_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_docs: int = 5, min_chars: int = 40, shards: int | None = None
) -> LineIndex:
    """Index a corpus. One shard's shared keys are handled in one task; by default their number sets that of ``shards``."""
    references = line_references(docs, doc_id, text, min_chars).distinct().checkpoint()
    shared = references.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_docs).checkpoint()
    shards = shards or 16 + shared.count() // _KEYS_PER_SHARD
    filters = _change_filters(None, shared.select("key", F.lit(1).alias("step")), shards).checkpoint()
    return LineIndex(references, filters, shards, min_docs, min_chars)


def _changed(index: LineIndex, references: DataFrame, changed: DataFrame) -> LineIndex:
    """The index with new ``references``, given the keys whose counts may differ from before."""
    keys = changed.select("key").distinct()
    old, new = (r.join(keys, "key", "left_semi").groupBy("key").agg(F.count(F.lit(1)).alias(n)) for r, n in ((index.references, "old"), (references, "new")))
    many = lambda n: (F.coalesce(n, F.lit(0)) >= index.min_docs).cast("int")
    steps = old.join(new, "key", "full").select("key", (many("new") - many("old")).alias("step")).where("step != 0")
    filters = _change_filters(index.filters, steps, index.shards).checkpoint()
    outgrown = [r["shard"] for r in filters.where(F.size("tables") > 1).select("shard").collect()]
    if outgrown:
        shared = references.where(_shard("key", index.shards).isin(outgrown)).groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= index.min_docs)
        rebuilt = _change_filters(None, shared.select("key", F.lit(1).alias("step")), index.shards)
        filters = filters.where(~F.col("shard").isin(outgrown)).unionByName(rebuilt).checkpoint()
    return LineIndex(references, filters, index.shards, index.min_docs, index.min_chars)


def add_documents(index: LineIndex, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> LineIndex:
    """The index with the lines of ``docs``; documents it already has add nothing."""
    added = line_references(docs, doc_id, text, index.min_chars)
    references = index.references.unionByName(added).distinct().checkpoint()
    return _changed(index, references, added)


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents whose ids are in the first column of ``doc_ids``."""
    gone = doc_ids.select(F.col(f"`{doc_ids.columns[0]}`").alias("doc_id")).distinct()
    references = index.references.join(gone, "doc_id", "left_anti").select("key", "doc_id").checkpoint()
    return _changed(index, references, index.references.join(gone, "doc_id", "left_semi"))


def _maybe_shared(index: LineIndex) -> DataFrame:
    """The references whose key is in its shard's filter: all shared lines, and few others.

    References are dealt by shard and part, and each part gets its shard's filter as its first row.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS)).cast("int")
    references = index.references.select(_shard("key", index.shards).alias("shard"), part.alias("part"), "key", "doc_id")
    filters = index.filters.select("shard", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("part"), "tables")
    rows = references.unionByName(filters, allowMissingColumns=True).repartition("shard", "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, known = None, None
        for batch in batches:
            places = batch.column(0).to_numpy().astype(np.int64) * _PARTS + batch.column(1).to_numpy()
            keep = np.zeros(batch.num_rows, bool)
            cuts = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), batch.num_rows]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:  # an empty batch
                    continue
                if places[begin] != place:
                    place, tables = places[begin], batch.column(4)[begin].as_py()
                    known = CuckooFilter(tables) if tables else None
                    begin += tables is not None
                if known and begin < end:
                    keep[begin:end] = known.contains(batch.column(2).slice(begin, end - begin).to_pylist())
            yield batch.select([2, 3]).filter(pa.array(keep))

    return rows.sortWithinPartitions("shard", "part", F.col("tables").isNull()).mapInArrow(run, "key binary, doc_id bigint")


def drop_shared_lines(docs: DataFrame, index: LineIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``kept_text``, ``n_lines`` and ``n_dropped`` to indexed documents.

    A line of at least ``min_chars`` code points that ``min_docs`` documents or more hold stays only in the one
    with the largest id, with all its repeats there. Lines end at ``\\n``; the others stay as they are, joined by ``\\n``. A null or
    empty text is one empty line. Rows without an id keep all lines. Columns named like the new ones are replaced.
    """
    maybe = _maybe_shared(index).checkpoint()
    shared = maybe.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("last")).where(F.col("n") >= index.min_docs)
    # References to a very common line don't meet in one task: its last document is sent to them.
    common = shared.where(F.col("n") > maybe.count() * _COMMON).select("key", F.col("last").alias("_common"))
    alone = F.concat(F.lit("doc "), F.col("doc_id").cast("string")).cast("binary")  # matches no key
    known = maybe.join(F.broadcast(common), "key", "left").withColumn("_key", F.when(F.col("_common").isNull(), F.col("key")).otherwise(alone))
    known = known.join(shared.select(F.col("key").alias("_key"), "last"), "_key", "left")
    dropped = known.where(F.col("doc_id") < F.coalesce("_common", "last")).groupBy(F.col("doc_id").alias("_dropped_id")).agg(F.collect_list("key").alias("_dropped"))
    with_keys = docs.join(dropped, F.col(doc_id).cast("bigint") == F.col("_dropped_id"), "left").drop("_dropped_id")
    fields = [T.StructField("kept_text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]
    min_chars = index.min_chars

    def start():
        def split(t, keys):
            lines = (t or "").encode().split(b"\n")
            keys = set(keys or ())
            kept = [x for x in lines if line_key(x, min_chars) not in keys] if keys else lines
            return b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)

        return lambda texts, rows: list(zip(*map(split, texts, rows.column("_dropped").to_pylist())))

    return with_text_columns(with_keys, text, fields, start).drop("_dropped")
