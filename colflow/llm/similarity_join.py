"""Join documents whose word n-grams have a high Jaccard similarity.

Texts with the same set of n-grams are joined first and stand for one. Banded MinHash values bring together the
rest that may be similar. A cluster too large for one task is taken apart again by band, so that only texts that share
a band meet there. Each pair's MinHash values are compared a few at a time. After each
step the number of agreements gives the posterior probability that the similarity reaches the
threshold, and the pair is dropped once that falls below a small tolerance. What remains is verified
on the n-grams themselves. Counts and groups come back, never the pairs, whose number grows with the square of a group.
"""

from __future__ import annotations

import hashlib
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colflow.llm.texts import REMEMBERED_WORDS, WordNumbers, with_text_columns
from colflow.operators.components import connected_components

#: MinHash values by bands and rows. At similarity 0.8 all bands differ for one pair in a million.
BANDS, ROWS = 45, 6
#: MinHash values compared at once, and the posterior probability below which a pair is dropped.
STEP, TOLERANCE = 30, 1e-6
#: N-grams compared in one task. Larger clusters are compared band by band; a band that is still larger is divided, and
#: its parts are compared two by two.
PART_NGRAMS, LEAST_NGRAMS = 1 << 20, 512

_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_TERMS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_BAND_FACTORS = _random.integers(0, 1 << 64, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


class NGrams:
    """Hashes of the distinct n-grams of a text's white-space separated words, in ascending order."""

    def __init__(self, n: int) -> None:
        self.n, self.words, self.hashes = n, WordNumbers(), np.zeros(0, np.uint64)

    def __call__(self, text: str | None) -> np.ndarray:
        if len(self.words) > REMEMBERED_WORDS:
            self.__init__(self.n)
        numbers = self.words.numbers((text or "").split())
        if new := self.words.take_new():
            made = b"".join(hashlib.blake2b(w.encode("utf-8", "replace"), digest_size=8).digest() for w in new)
            if len(self.hashes) < len(self.words):
                self.hashes = np.concatenate([self.hashes, np.zeros(len(self.words), np.uint64)])
            self.hashes[len(self.words) - len(new) : len(self.words)] = np.frombuffer(made, np.uint64)
        words = self.hashes[numbers]
        n = min(self.n, len(words))
        grams = np.zeros(len(words) - n + 1 if n else 0, np.uint64)
        for i in range(n):
            grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(grams)]
        return np.unique(grams)


def min_hashes(grams: np.ndarray) -> np.ndarray:
    """The MinHash values of a non-empty set of n-grams."""
    grams = (grams ^ (grams >> np.uint64(32))).astype(np.uint32)
    parts = [grams[i : i + 2048] for i in range(0, len(grams), 2048)]
    return np.min([(_FACTORS[:, None] * p + _TERMS[:, None]).min(axis=1) for p in parts], axis=0)


def band_values(hashes: np.ndarray) -> np.ndarray:
    """One number per band for each row of MinHash values; texts share a band if its numbers are equal."""
    bands = (hashes.reshape(-1, BANDS, ROWS).astype(np.uint64) * _BAND_FACTORS).sum(axis=2, dtype=np.uint64)
    return ((bands ^ (bands >> np.uint64(31))) * _BAND_FACTORS[:, 0]).view(np.int64)


def least_agreements(threshold: float, compared: int, tolerance: float = TOLERANCE) -> int:
    """Fewest agreements among ``compared`` MinHash values that keep a pair.

    With every similarity equally likely beforehand, the posterior probability of at least
    ``threshold`` after m agreements is that of at most m successes in ``compared + 1`` trials at it.
    """
    posterior = 0.0
    for m in range(compared + 1):
        posterior += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if posterior >= tolerance:
            return m
    return compared


def link_texts(
    grams: list[np.ndarray], left: np.ndarray, right: np.ndarray, weights: np.ndarray, threshold: float, earlier_bands: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """For each text the weight of those similar to it, and the first text of its group.

    A pair is compared if one of it is marked ``left``, the other ``right``, and it shares none of the first
    ``earlier_bands`` bands, where it was compared already.
    """
    hashes = np.array([min_hashes(g) for g in grams])
    earlier = band_values(hashes)[:, :earlier_bands]
    sizes = np.array([len(g) for g in grams])
    # N-grams that two texts or more share get a bit each; others can't be in an intersection.
    flat, owner = np.concatenate(grams), np.repeat(np.arange(len(grams)), sizes)
    _, number, count = np.unique(flat, return_inverse=True, return_counts=True)
    place = np.cumsum(count > 1) - 1
    bits = np.zeros((len(grams), -(-int((count > 1).sum()) // 64) * 8 or 8), np.uint8)
    shared = count[number] > 1
    at = place[number[shared]]
    np.bitwise_or.at(bits, (owner[shared], at // 8), (1 << at % 8).astype(np.uint8))
    bits = bits.view(np.uint64)
    steps = [(i, min(i + STEP, hashes.shape[1])) for i in range(0, hashes.shape[1], STEP)]
    steps = [(a, b, least_agreements(threshold, b)) for a, b in steps]
    links, first = np.zeros(len(grams), np.int64), np.arange(len(grams))
    for i in range(len(grams)):
        later = np.arange(i + 1, len(grams))
        later = later[(left[i] & right[later]) | (right[i] & left[later])]
        for band in range(earlier_bands):
            later = later[earlier[later, band] != earlier[i, band]]
        agreed = np.zeros(len(later), np.int64)
        for a, b, least in steps:
            agreed += (hashes[later, a:b] == hashes[i, a:b]).sum(axis=1)
            later, agreed = later[agreed >= least], agreed[agreed >= least]
            if not len(later):
                break
        else:
            both = np.bitwise_count(bits[later] & bits[i]).sum(axis=1, dtype=np.int64)
            later = later[both >= threshold * (sizes[i] + sizes[later] - both) - 1e-9]
            links[i] += weights[later].sum()
            links[later] += weights[i]
            groups = np.unique(first[np.append(later, i)])
            if len(groups) > 1:
                first[np.isin(first, groups)] = groups[0]
    return links, first


def in_parts(members: DataFrame) -> DataFrame:
    """Add ``part`` and ``last_part``: components of more than PART_NGRAMS n-grams are dealt into parts by a hash of the id."""
    total = F.sum(F.greatest("n_grams", F.lit(LEAST_NGRAMS)))
    large = members.groupBy("component").agg(F.floor(total / PART_NGRAMS).cast("int").alias("last_part")).where("last_part > 0")
    last = F.coalesce("last_part", F.lit(0))
    dealt = members.join(F.broadcast(large), "component", "left")  # a row for each large cluster only
    return dealt.withColumns({"part": F.pmod(F.xxhash64("id"), last + 1).cast("int"), "last_part": last})


def by_shared_band(members: DataFrame) -> DataFrame:
    """``id, copies, n_grams, component, band``: members of a divided component go to one group per band they share.

    The others keep their component, with band -1.
    """
    whole = F.array(F.struct(F.lit(-1).alias("band"), F.col("component").alias("component")))
    bands = F.transform("bands", lambda value, band: F.struct(band.alias("band"), value.alias("component")))
    groups = members.select("id", "copies", "n_grams", F.inline(F.when(F.col("last_part") == 0, whole).otherwise(bands)))
    shared = groups.groupBy("component", "band").count().where("count > 1")
    return groups.join(shared, ["component", "band"], "left_semi")


def join_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id, class_id, n_links``: each document's group and how many others are similar to it.

    Two texts are similar if the Jaccard similarity of their sets of word ``n``-grams is ``threshold``
    or more; a text of fewer words is one n-gram. ``class_id`` is the least id among the documents
    reached over similar ones. A text without words (null, empty, blank) is similar to none. Rows without an id are left out,
    and repeated rows of one id count as one document.
    """
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    fields = [T.StructField("grams_key", T.BinaryType()), T.StructField("n_grams", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))]

    def start():
        ngrams = NGrams(n)

        def describe(t):
            grams = ngrams(t)
            if not len(grams):
                return None, 0, None
            return hashlib.blake2b(grams.tobytes(), digest_size=16).digest(), len(grams), band_values(min_hashes(grams))[0]

        return lambda texts, _: list(zip(*map(describe, texts)))

    sets = with_text_columns(source, "text", fields, start, keep=["doc_id"]).dropDuplicates(["doc_id"]).checkpoint()
    worded = sets.where("grams_key is not null")
    copies = worded.groupBy("grams_key").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    firsts = copies.join(worded, (copies["grams_key"] == worded["grams_key"]) & (copies["first_id"] == worded["doc_id"]))
    firsts = firsts.select("first_id", "copies", "n_grams", "bands").checkpoint()

    banded = firsts.select("first_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("first_id").alias("hub"), F.count(F.lit(1)).alias("size")).where("size > 1")
    clusters = connected_components(banded.join(hubs, "band").select("first_id", "hub"))

    # Divide what is too large for a task into parts of a bounded size, and give each member to every pair of parts it is in.
    members = by_shared_band(in_parts(clusters.join(firsts, F.col("id") == F.col("first_id"))))
    members = in_parts(members).join(source, F.col("id") == F.col("doc_id"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), "last_part")))
    members = members.select("component", "band", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), "part", "id", "copies", "text")

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, band, a, b = (k.as_py() for k in key)
        ids, rows = np.unique(table.column("id").to_numpy(), return_index=True)
        parts, weights = table.column("part").to_numpy()[rows], table.column("copies").to_numpy()[rows]
        ngrams = NGrams(n)
        grams = [ngrams(table.column("text")[int(i)].as_py()) for i in rows]
        links, first = link_texts(grams, parts == a, parts == b, weights, threshold, max(band, 0))
        return pa.table({"id": ids, "links": links, "first": ids[first]})

    compared = members.groupBy("component", "band", "a", "b").applyInArrow(compare, "id bigint, links bigint, first bigint").checkpoint()
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(compared.select("id", "first")).withColumnRenamed("id", "grouped_id")

    copies = copies.join(links, F.col("first_id") == F.col("id"), "left").join(groups, F.col("first_id") == F.col("grouped_id"), "left")
    copies = copies.select("grams_key", F.coalesce("component", "first_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sets.join(copies, "grams_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links")
    )
