"""Language identification by piece probabilities, summed over all segmentations of each word.

Every language has a probability for each piece of a fixed public vocabulary, learned from labelled
texts. A word's probability in a language is the sum over all ways to cut it into pieces, found by the
forward algorithm for all languages at once. Texts are lower-cased; words are independent, so a text's
score adds up those of its words, and a worker scores each distinct word once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colflow.llm.pieces import SPACE, piece_codec, tokenizer_file
from colflow.llm.texts import REMEMBERED_WORDS, WordNumbers, slices, with_text_columns

UNKNOWN = "und"
_RESCALED = 16  # characters after which sums are rescaled, which keeps them in range
_WORDS_AT_ONCE = 8192  # their sums fit into a processor's cache
_GAP = "\x00"  # stands between words; no piece holds it
_SMOOTHING = 0.1  # occurrences every piece is given in every language
_UNKNOWN_CHARACTER = 1e-7  # probability of a character without a piece
_MARKS = ".,;:!?"  # say little about a language, but would make new words


def _words(text: str) -> list[str]:
    text = text.lower()
    for mark in _MARKS:
        text = text.replace(mark, " ")
    return text.split()


@dataclass(frozen=True)
class LanguageModel:
    """``languages`` in alphabetical order, the log share of each in the training texts, and a row of
    piece probabilities per piece id with a column per language."""

    languages: list[str]
    log_priors: np.ndarray
    pieces: np.ndarray
    vocabulary: str


def sample_labelled(df: DataFrame, max_rows: int = 5_000, doc_id: str = "doc_id", lang: str = "lang") -> DataFrame:
    """About ``max_rows`` rows of each language, chosen by a hash of their id, or all where there are fewer.

    Piece probabilities hardly change beyond some thousand texts. Rows without a label or id are left out.
    """
    counts = df.where(F.col(lang).isNotNull()).groupBy(F.col(lang).cast("string").alias("lang")).count().collect()  # a row per language
    if not counts:
        return df.where("false")
    shares = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], max_rows / r["count"])])
    return df.where(F.pmod(F.xxhash64(doc_id), F.lit(1 << 20)) < shares[F.col(lang).cast("string")] * (1 << 20)).where(F.col(doc_id).isNotNull())


def learn_languages(
    df: DataFrame, text: str = "text", lang: str = "lang", vocabulary: str = "piece_bpe_32k.model", tokenizer_dir: str | None = None
) -> LanguageModel:
    """Count the pieces of all labelled texts per language; rows without a label or text are left out.

    Tasks return their sums per language and piece, so the size of what is gathered is that of the
    vocabulary for each language. Without any labelled text the model has no languages.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(tokenizer_file(vocabulary, tokenizer_dir))
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows, texts in slices(batch, batch.column(1)):
                ids, sizes = codec.encode([" ".join(_words(t)) for t in texts])
                names, number = np.unique(rows.column(0).to_pylist(), return_inverse=True)
                for i, name in enumerate(names.tolist()):
                    total = totals.setdefault(name, np.zeros(len(codec.texts) + 1, np.int64))
                    total[:-1] += np.bincount(ids[np.repeat(number == i, sizes)], minlength=len(codec.texts))
                    total[-1] += (number == i).sum()
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen)), pa.array(seen), pa.array(total[seen])], names=["lang", "piece", "n"])

    labelled = df.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    counts = labelled.mapInArrow(count, "lang string, piece bigint, n bigint").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    size = len(piece_codec(tokenizer_file(vocabulary, tokenizer_dir)).texts)
    table = np.zeros((size + 1, len(languages)))
    table[counts["piece"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    pieces, texts = table[:-1] + _SMOOTHING, table[-1]
    return LanguageModel(languages, np.log(texts / max(texts.sum(), 1)), pieces / pieces.sum(axis=0), vocabulary)


def word_log_probabilities(words: list[str], codec, pieces: np.ndarray) -> np.ndarray:
    """For each word and language, the log of the summed probability of all segmentations.

    Works through all words a character at a time. Only the sums that a piece can still reach are kept, and they are
    rescaled on the way, so words may have any length.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    longest_first = np.argsort(-sizes, kind="stable")
    sizes = sizes[longest_first]
    first = np.cumsum(sizes + 1) - sizes - 1
    found = np.fromiter(codec.automaton.iter(_GAP.join(words[i] for i in longest_first)), [("end", "i8"), ("piece", "i8")])
    row = np.searchsorted(first, found["end"], side="right") - 1
    end = found["end"] - first[row] + 1
    start = end - np.array(codec.sizes)[found["piece"]]
    order = np.argsort(end, kind="stable")  # within an end, rows stay in order
    places = np.arange(sizes.max(initial=0) + 2)
    cuts = np.searchsorted(end[order], places)
    reaching = np.searchsorted(-sizes, -places, side="right")  # words of at least that length
    kept = max(codec.sizes) + 1
    sums = np.zeros((kept, len(words), pieces.shape[1]))
    sums[0] = 1
    scales, logs = np.zeros(sums.shape[1:]), np.zeros(sums.shape[1:])
    for at in places[1:-1]:
        now, n = sums[at % kept], reaching[at]
        now[:n] = sums[(at - 1) % kept, :n] * _UNKNOWN_CHARACTER  # stays where no piece ends
        hits = order[cuts[at] : cuts[at + 1]]
        if len(hits):
            firsts = np.flatnonzero(np.diff(row[hits], prepend=-1))
            now[row[hits[firsts]]] = np.add.reduceat(sums[start[hits] % kept, row[hits]] * pieces[found["piece"][hits]], firsts, axis=0)
        if at % _RESCALED == 0:
            newest = now[:n].copy()
            sums[:, :n] /= newest
            scales[:n] += np.log(newest)
        done = slice(reaching[at + 1], n)
        logs[longest_first[done]] = np.log(now[done]) + scales[done]
    return logs


def predict_language(
    df: DataFrame, model: LanguageModel, text: str = "text", tokenizer_dir: str | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language among those learned.

    A null text, one without any letter, and every text under a model without languages get ``und``
    with score 0. Of equally likely languages the first in the alphabet wins.
    """
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]

    def start():
        codec = piece_codec(tokenizer_file(model.vocabulary, tokenizer_dir))
        known = {"words": WordNumbers(), "scores": np.zeros((0, len(model.languages)))}

        def compute(texts, _):
            if len(known["words"]) > REMEMBERED_WORDS:
                known.update(words=WordNumbers(), scores=known["scores"][:0])
            numbers = [known["words"].numbers(_words(t)) if t else None for t in texts]
            new = [SPACE + w for w in known["words"].take_new()]
            if new and model.languages:
                blocks = [new[i : i + _WORDS_AT_ONCE] for i in range(0, len(new), _WORDS_AT_ONCE)]
                known["scores"] = np.concatenate([known["scores"], *[word_log_probabilities(b, codec, model.pieces) for b in blocks]])
            names, scores = [], []
            for t, n in zip(texts, numbers):
                if not t or not model.languages or not any(map(str.isalpha, t)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                logs = model.log_priors + known["scores"][n].sum(axis=0)
                best = int(logs.argmax())
                names.append(model.languages[best])
                scores.append(float(1 / np.exp(logs - logs[best]).sum()))
            return [names, scores]

        return compute

    return with_text_columns(df, text, fields, start, keep)
