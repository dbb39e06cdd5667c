"""Token ids in files: frequency-ranked, in one to four bytes each.

A file set is a Parquet folder with one row per document in ascending document id: ``doc_id``,
``n_tokens``, ``control``, ``data`` and ``before``, the number of tokens before it in the same ``file``.
Each token is written as its rank by frequency in the whole corpus (0 for the most frequent), in as
few bytes as the rank needs. ``control`` holds the number of bytes less one of four tokens in each byte,
the first token in the lowest bits, and ``data`` the bytes of all ranks, lowest first. With the sizes
apart from the data, numpy finds all byte places by table lookup instead of reading byte after byte.
The folder ``ranks`` beside it names the id of each rank.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colflow.llm.pieces import tokenizer_file
from colflow.llm.texts import SpacedWordEncoder, byte_rows, slices

#: For each code (byte count less one), which of the four bytes of a rank are written: four flags, moved as one number.
_WRITTEN = (np.arange(4)[None, :] <= np.arange(4)[:, None]).astype(np.uint8).view("<u4").reshape(-1)
#: The same for the four tokens of each control byte.
_WRITTEN_BY_FOURS = _WRITTEN[np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3]


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Code ranks below 2**32 as (control, data)."""
    ranks = ranks.astype("<u4", copy=False)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes = padded[: len(ranks)]
    for largest in (0xFF, 0xFFFF, 0xFFFFFF):
        codes += ranks > largest
    fours = padded.view("<u4")
    control = (fours | fours >> 6 | fours >> 12 | fours >> 18).astype(np.uint8)
    return control.tobytes(), ranks.view(np.uint8)[_WRITTEN.take(codes).view(bool)].tobytes()


def unpack_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that :func:`pack_ranks` coded."""
    written = _WRITTEN_BY_FOURS.take(np.frombuffer(control, np.uint8), axis=0).reshape(-1)[:n].view(bool)
    out = np.zeros(4 * n, np.uint8)
    out[written] = np.frombuffer(data, np.uint8)
    return out.view("<u4")


#: Texts that can't be lower-cased first: with letters beyond Latin, combining marks, or what may be a special token.
_KEEP_CASE = re.compile(r"[^\x00-\u02ff\u2000-\u206f]|<\|").search
#: Closing marks after a letter or digit, from which the vocabulary's split pattern always parts them.
_CLOSING_MARKS = re.compile(r"([.,!?:;*$%&#](?<=[^\W_].)[.,!?:;*$%&#]*)(?= |$)").sub


class LowerCaseWordTokenizer:
    """The tokenizers library over texts cut at spaces and line ends, which no token spans.

    The vocabulary lower-cases texts, so Latin texts are cut into lower-case words and their closing marks, and
    each distinct one is encoded once.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        #: How the vocabulary spells the bytes of Latin letters beyond ASCII.
        self.spelling = {c: spell(chr(c))[0][0] for c in range(0x80, 0x300) if chr(c).isalpha()}
        probe = "Ab's  x.\nÉ!?"
        if self._library([probe])[0] != sum(self._library(["ab's", "x", ".", "é", "!?"]), []):
            raise ValueError(f"{path}: the vocabulary must drop case and white space")
        #: One more than the largest id.
        self.n_ids = max(self.tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        self.encode = SpacedWordEncoder(self._space, self._encode_words, remembered=1_000_000)

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    @staticmethod
    def _space(text: str) -> str:
        text = text.replace("\n", " ")
        plain = "<|" not in text if text.isascii() else not _KEEP_CASE(text)
        return _CLOSING_MARKS(r" \1", text.lower()) if plain else text

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        # A lower-case word of Latin letters passes the library's other steps unchanged, so its model takes it directly.
        tokenize, spelling = self.tokenizer.model.tokenize, self.spelling
        direct = [w.isalpha() and w.islower() and (w.isascii() or not _KEEP_CASE(w)) for w in words]
        rest = iter(self._library([w for w, known in zip(words, direct) if not known]))
        return [[t.id for t in tokenize(w if w.isascii() else w.translate(spelling))] if known else next(rest) for w, known in zip(words, direct)]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> LowerCaseWordTokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    return LowerCaseWordTokenizer(path)


def write_token_files(
    docs: DataFrame, folder: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
    tokenizer: str = "word_bpe_49k.json", tokenizer_dir: str | None = None,
) -> None:
    """Encode all texts, end each document with ``end_id`` and write the file set to the new ``folder``.

    A null or empty text is written as the end id alone; of repeated document ids every row is written.
    Below ``folder`` are ``ids`` (the encoded documents before ranking), ``ranks`` and ``tokens``.
    Ids are encoded and counted in one pass, then put in order of the document id and coded by rank.
    The rank table has a row per vocabulary entry, however large the corpus is.
    """
    spark, names = docs.sparkSession, ["doc_id", "n_tokens", "ids", "id", "n"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer_file(tokenizer, tokenizer_dir))
        total = np.zeros(max(words.n_ids, end_id + 1), np.int64)
        unit = np.dtype("<u2" if len(total) <= 1 << 16 else "<u4")
        for batch in batches:
            for rows, texts in slices(batch, batch.column(1)):
                ids, sizes = words.encode(texts)
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                total += np.bincount(ids, minlength=len(total))
                none = pa.nulls(len(texts), pa.int64())
                made = [rows.column(0), pa.array(sizes + 1), byte_rows(ids.astype(unit), sizes + 1), none, none]
                yield pa.RecordBatch.from_arrays(made, names=names)
        seen = np.flatnonzero(total)
        none = pa.nulls(len(seen), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, pa.nulls(len(seen), pa.binary()), pa.array(seen), pa.array(total[seen])], names=names)

    keyed = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    # After its documents, each task writes a row per id that it met, with the number of times.
    encoded = keyed.mapInArrow(encode, "doc_id bigint, n_tokens bigint, ids binary, id bigint, n bigint")
    encoded.write.option("compression", "zstd").parquet(f"{folder}/ids")
    encoded = spark.read.parquet(f"{folder}/ids")

    counts = encoded.where("id is not null").groupBy("id").agg(F.sum("n").alias("n"))
    # One row per vocabulary entry: its size is that of the tokenizer, not of the corpus.
    by_rank = np.array([r["id"] for r in counts.orderBy(F.desc("n"), "id").select("id").collect()], np.int64)
    spark.createDataFrame([(r, int(i)) for r, i in enumerate(by_rank)], "rank int, id int").coalesce(1).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        placed = 0
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            ids = [np.frombuffer(x.as_buffer(), f"<u{x.as_buffer().size // n}") for x, n in zip(batch.column(2), sizes.tolist())]
            packed = [pack_ranks(rank_of.take(x)) for x in ids]
            control, data = zip(*packed) if packed else ((), ())
            ends = placed + np.cumsum(sizes)
            placed += int(sizes.sum())
            arrays = [batch.column(0), batch.column(1), pa.array(ends - sizes), pa.array(control, pa.binary()), pa.array(data, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_tokens", "before", "control", "data"])

    rows = encoded.where("ids is not null").select("doc_id", "n_tokens", "ids")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", "ids")
    coded = ordered.mapInArrow(code, "doc_id bigint, n_tokens bigint, before bigint, control binary, data binary")
    coded.withColumn("file", F.spark_partition_id()).write.option("compression", "zstd").parquet(f"{folder}/tokens")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a file set: ``doc_id``, ``start`` (tokens before it), ``n_tokens``, ``ids_crc32``, ``ids``.

    ``ids`` is the document's ids as little-endian unsigned 32-bit integers, ``ids_crc32`` their checksum.
    """
    id_of = np.array([r["id"] for r in spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()], "<u4")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("control"), batch.column("data"), batch.column("n_tokens").to_pylist())
            ids = [id_of.take(unpack_ranks(c.as_buffer(), d.as_buffer(), n)).tobytes() for c, d, n in rows]
            made = [pa.array(map(zlib.crc32, ids), pa.int64()), pa.array(ids, pa.binary())]
            kept = [batch.column(c) for c in ("doc_id", "file", "before", "n_tokens")]
            yield pa.RecordBatch.from_arrays(kept + made, names=["doc_id", "file", "before", "n_tokens", "ids_crc32", "ids"])

    files = spark.read.parquet(f"{folder}/tokens")
    sizes = files.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    starts = sizes.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start"))
    schema = "doc_id bigint, file int, before bigint, n_tokens bigint, ids_crc32 bigint, ids binary"
    read = files.mapInArrow(decode, schema).join(F.broadcast(starts), "file")
    return read.select("doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "ids")
