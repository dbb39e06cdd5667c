"""Text quality scores: random-indexing word vectors, pooled per document, and a small network.

Every word (hashed to one of ``WORDS`` rows) has a sparse random index vector. Its word vector is the sum
of the index vectors of the words around it and its own, over the whole corpus. A document is the mean
of its words' vectors, scaled to unit length. A network with one hidden layer learns the labels from such means;
one temperature, fitted on labelled rows kept apart, calibrates its probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colflow.llm.texts import REMEMBERED_WORDS, WordNumbers, slices, with_text_columns

WORDS, DIMENSIONS, WINDOW = 1 << 14, 32, 2
_TOKENS = re.compile(r"\w+|[^\w\s]+")
_HIDDEN, _STEPS, _BATCH = 32, 3000, 256


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the two entries of each word's index vector."""
    random = np.random.default_rng(7)
    return random.integers(0, DIMENSIONS, (2, WORDS)), random.choice([-1.0, 1.0], (2, WORDS))


class HashedWords:
    """Turns texts into the row numbers of their words."""

    def __init__(self) -> None:
        self.words, self.rows = WordNumbers(), np.zeros(0, np.int64)

    def __call__(self, text: str | None) -> np.ndarray:
        if len(self.words) > REMEMBERED_WORDS:
            self.__init__()
        numbers = self.words.numbers(_TOKENS.findall(text or ""))
        if self.words.new:
            new = self.words.take_new()
            if self.words and len(self.rows) < len(self.words):
                grown = np.zeros(max(2 * len(self.rows), len(self.words)), np.int64)
                grown[: len(self.rows)] = self.rows
                self.rows = grown
            self.rows[len(self.words) - len(new) : len(self.words)] = [zlib.crc32(w.encode("utf-8", "replace")) % WORDS for w in new]
        return self.rows[numbers]


def learn_word_vectors(df: DataFrame, text: str = "text") -> np.ndarray:
    """The unit word vectors over all texts; a word that never occurs has a zero vector.

    Each task adds up its own texts, and Spark the tasks' sums, so a fixed number of rows
    reaches the driver.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _index_vectors()
        rows_of, total = HashedWords(), np.zeros(WORDS * DIMENSIONS)
        for batch in batches:
            for _, texts in slices(batch, batch.column(0)):
                rows = np.concatenate([np.append(rows_of(t), np.full(WINDOW, -1)) for t in texts])  # gaps keep texts apart
                for distance in range(WINDOW + 1):
                    left, right = rows[: len(rows) - distance], rows[distance:]
                    both = (left >= 0) & (right >= 0)
                    for word, near in ((left[both], right[both]), (right[both], left[both]))[: 1 + (distance > 0)]:
                        for place, sign in zip(places, signs):
                            total += np.bincount(word * DIMENSIONS + place[near], weights=sign[near], minlength=len(total))
        sums = total.reshape(WORDS, DIMENSIONS)
        seen = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, sums[seen].T.copy())], names=["word", *names])

    names = [f"v{i}" for i in range(DIMENSIONS)]
    sums = df.select(F.col(text).alias("text")).mapInArrow(gather, "word bigint, " + ", ".join(f"{n} double" for n in names))
    rows = sums.groupBy("word").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    vectors = np.zeros((WORDS, DIMENSIONS))
    vectors[rows["word"]] = rows[names]
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool_documents(df: DataFrame, vectors: np.ndarray, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``pooled``, the mean word vector of each whole text; zeros for a text without words."""

    def start():
        rows_of = HashedWords()

        def mean(t):
            rows = rows_of(t)
            parts = [vectors[rows[i : i + 65536]].sum(axis=0, dtype=np.float64) for i in range(0, len(rows), 65536)]
            return np.sum(parts, axis=0) / len(rows) if parts else np.zeros(DIMENSIONS)

        return lambda texts, _: [[mean(t) for t in texts]]

    return with_text_columns(df, text, [T.StructField("pooled", T.ArrayType(T.DoubleType()))], start, keep)


@dataclass(frozen=True)
class QualityNetwork:
    """Weights of the two layers, the scaling of the inputs, and the temperature of the outputs."""

    center: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.maximum((pooled - self.center) / self.scale @ w1 + b1, 0) @ w2 + b2)[:, 0]

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -50, 50)))


def train_network(pooled: np.ndarray, labels: np.ndarray) -> QualityNetwork:
    """Fit the network to 0/1 labels; every fifth row only calibrates.

    Without rows of both labels the network gives the share of label 1 (0.5 without rows) to all.
    """
    random = np.random.default_rng(11)
    if len(set(labels.tolist())) < 2:
        share = np.clip(labels.mean() if len(labels) else 0.5, 1e-6, 1 - 1e-6)
        zero = np.zeros((DIMENSIONS, 1))
        return QualityNetwork(np.zeros(DIMENSIONS), np.ones(DIMENSIONS), (zero, np.zeros(1), np.zeros((1, 1)), np.log(share / (1 - share)) * np.ones(1)), 1.0)
    center, scale = pooled.mean(axis=0), pooled.std(axis=0) + 1e-6
    layers = [random.normal(0, np.sqrt(2 / DIMENSIONS), (DIMENSIONS, _HIDDEN)), np.zeros(_HIDDEN), random.normal(0, np.sqrt(1 / _HIDDEN), (_HIDDEN, 1)), np.zeros(1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    held = np.arange(len(labels)) % 5 == 4
    x, y = (pooled[~held] - center) / scale, labels[~held].astype(float)
    for step in range(1, _STEPS + 1):
        rows = random.integers(0, len(y), _BATCH)
        hidden = np.maximum(x[rows] @ layers[0] + layers[1], 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -50, 50)))[:, 0] - y[rows])[:, None] / _BATCH
        back = error @ layers[2].T * (hidden > 0)
        slopes = [x[rows].T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-4 * layers[2], error.sum(axis=0)]
        for i, (slope, (mean, square)) in enumerate(zip(slopes, moments)):  # Adam
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            layers[i] = layers[i] - 0.003 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    network = QualityNetwork(center, scale, tuple(layers), 1.0)
    sign = np.where(labels[held] == 1, 1, -1)
    if not held.any():
        return network
    logits = network.logits(pooled[held])
    loss = {t: np.logaddexp(0, -sign * logits / t).mean() for t in np.geomspace(0.25, 8, 41)}
    return QualityNetwork(center, scale, tuple(layers), float(min(loss, key=loss.get)))


def score_quality(pooled: DataFrame, network: QualityNetwork) -> DataFrame:
    """Replace ``pooled`` by ``score``, the probability of label 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("pooled")
            means = batch.column(at).flatten().to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS)
            columns = [c for i, c in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(network.scores(means))], names=schema.names)

    schema = T.StructType([f for f in pooled.schema if f.name != "pooled"] + [T.StructField("score", T.DoubleType())])
    return pooled.mapInArrow(run, schema)


def near_first_rows(df: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows of ``df``, or all if there are fewer, that come first by a hash of ``doc_id``; a tenth more to be safe."""
    share = min(1.0, 1.1 * most / max(df.count(), 1))
    return df.where(F.xxhash64("doc_id") <= F.lit(int((share - 0.5) * (2**64 - 4096))))


def first_rows(df: DataFrame, most: int) -> DataFrame:
    """The first ``most`` rows by a hash of ``doc_id``.

    Every task sends its own first rows to the driver, so rows that can't be among the first of all are left out before.
    """
    return near_first_rows(df, most).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def classify_quality(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", max_training_rows: int = 20_000
) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``, learned from ``labels`` (``doc_id``, ``label``).

    The word vectors cover all texts. The network is fitted to at most ``max_training_rows`` labelled
    documents, the first by a hash of their id, and every document is scored. Null labels don't
    count; null and empty texts are scored like texts without words.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    pooled = pool_documents(source, learn_word_vectors(source), keep=["doc_id"]).checkpoint()
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")).dropna().dropDuplicates(["doc_id"])
    rows = first_rows(pooled.join(known, "doc_id"), max_training_rows).select("pooled", "label").toPandas()
    means = np.array(rows["pooled"].tolist()).reshape(-1, DIMENSIONS)
    return score_quality(pooled, train_network(means, rows["label"].to_numpy()))
