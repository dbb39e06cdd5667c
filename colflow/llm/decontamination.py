"""Find passages of benchmark items in documents, also slightly edited ones.

Texts are sequences of lower-cased words, and closeness is their edit distance. A random walk over
a sequence (the CGK embedding) repeats or skips ahead by a random bit per step and word, the same for all texts, so
that a small edit distance becomes a small Hamming distance. Each of several repetitions walks anew and hashes a
few random places of the walk. Item-sized windows of the documents that agree with an item in one hash are
compared with it exactly.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colflow.llm.texts import slices

#: Edits allowed, as a share of an item's words.
EDITS = 0.2
#: Walks, and places of a walk hashed together: an item edited to the limit is found with about 0.99.
REPETITIONS, PLACES = 32, 2
#: Items compared in one pass over the documents.
ITEMS_PER_PASS = 20_000
#: Characters of a text read at a time, its words searched at a time, and windows hashed at a time: bounds on memory.
_CHARACTERS, _SEGMENT, _WINDOWS = 1 << 20, 1 << 16, 1 << 13
_WORDS, _NO_WORD = re.compile(r"\w+"), re.compile(r"\W")
_GRAM_BITS = 22


class _Vocabulary(dict):
    """Numbers of the items' words from 1; any other word is 0."""

    def __missing__(self, word: str) -> int:
        return 0


def walk(words: np.ndarray, factors: np.ndarray, places: np.ndarray) -> np.ndarray:
    """What the CGK embedding by each row of ``factors``, one per step, shows at its ``places``, for each row of ``words``.

    The rows of ``places`` go by their last place, descending: a walk ends there.
    """
    symbols = np.pad(words + 1, ((0, 0), (0, 1))).astype(np.uint64).reshape(-1)  # after the last word comes 0, where a walk stays
    at = np.tile(np.arange(len(words)) * (words.shape[1] + 1), (len(factors), 1))
    seen = np.zeros((*places.shape, len(words)), np.uint64)
    last = places.max(axis=1)
    for step in range(last[0] + 1):
        at = at[: np.count_nonzero(last >= step)]
        shown = symbols[at]
        for repetition, place in np.argwhere(places == step):
            seen[repetition, place] = shown[repetition]
        at += (shown * factors[: len(at), step, None] >> np.uint64(63)).view(np.int64)
    return seen


def least_edits(item: np.ndarray, window: np.ndarray) -> int:
    """Fewest word edits that turn ``item`` into some stretch of ``window``."""
    places = np.arange(len(window) + 1)
    row = np.zeros(len(window) + 1, np.int64)
    for word in item:
        changed = np.append(row[0] + 1, np.minimum(row[:-1] + (window != word), row[1:] + 1))
        row = np.minimum.accumulate(changed - places) + places
    return int(row.min())


class PassageFinder:
    """Finds the items in one document after another."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.vocabulary = _Vocabulary()
        self.by_size: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
        for item, text in items:
            if words := _WORDS.findall((text or "").lower()):
                numbers = np.array([dict.setdefault(self.vocabulary, w, len(self.vocabulary) + 1) for w in words])
                self.by_size[len(words)].append((item, numbers))
        #: For each hashed pair of neighbouring words, a bit per size (by order, modulo 64) of the items that have it.
        self.sizes_of_pair = np.zeros(1 << _GRAM_BITS, np.uint64)
        self.plans = {}
        random = np.random.default_rng(3)
        for bit, (size, own) in enumerate(self.by_size.items()):
            rows = np.array([numbers for _, numbers in own])
            self.sizes_of_pair[self._pairs(rows)] |= np.uint64(1 << bit % 64)
            # A walk takes about two steps a word, so this many cover the whole item.
            factors = random.integers(0, 1 << 63, (REPETITIONS, 2 * size), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            places = random.integers(0, 2 * size, (REPETITIONS, PLACES))
            places = places[np.argsort(-places.max(axis=1))]
            keys = self._keys(rows, factors, places)
            order = np.argsort(keys, axis=None)
            self.plans[size] = bit % 64, factors, places, keys.reshape(-1)[order], order // REPETITIONS

    @staticmethod
    def _keys(words: np.ndarray, factors: np.ndarray, places: np.ndarray) -> np.ndarray:
        """For each row and repetition, a hash of what the walk shows at the sampled places."""
        seen = walk(words, factors, places)
        keys = np.arange(len(factors), dtype=np.uint64)[:, None]
        for place in range(places.shape[1]):
            keys = (keys ^ keys >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + seen[:, place]
        return keys.T

    @staticmethod
    def _pairs(words: np.ndarray) -> np.ndarray:
        first, second = words[..., :-1].astype(np.uint64), words[..., 1:].astype(np.uint64)
        mixed = (first * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed >> np.uint64(64 - _GRAM_BITS)).astype(np.int64)

    def _numbers(self, text: str) -> np.ndarray:
        """The numbers of the words of a text."""
        text, start, parts = text.lower(), 0, [np.zeros(0, np.int64)]
        while start < len(text):
            gap = _NO_WORD.search(text, start + _CHARACTERS)
            end = gap.start() if gap else len(text)
            names = _WORDS.findall(text, start, end)
            parts.append(np.fromiter(map(self.vocabulary.__getitem__, names), np.int64, len(names)))
            start = end
        return np.concatenate(parts)

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """``(item, word, edits)`` of the closest place of each item found."""
        found: dict[int, tuple[int, int]] = {}
        words, overlap = self._numbers(text), 2 * max(self.by_size, default=0)
        for first in range(0, len(words), _SEGMENT):
            self._search(words[first : first + _SEGMENT + overlap], first, found)
        return [(item, max(0, start), least) for item, (least, start) in sorted(found.items())]

    @staticmethod
    def _distinct(words: np.ndarray, begins: np.ndarray, size: int) -> np.ndarray:
        """Which of the stretches of ``size`` words at ``begins`` are the first with their words, by a rolling hash."""
        mixed = (words + 2).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        base = 0xD6E8FEB86659FD93
        powers, inverse = (np.cumprod(np.full(len(words), b, np.uint64)) for b in (base, pow(base, -1, 1 << 64)))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((mixed ^ mixed >> np.uint64(29)) * powers)])
        hashes = (sums[begins + size] - sums[begins]) * inverse[begins]
        return np.sort(np.unique(hashes, return_index=True)[1])

    def _search(self, words: np.ndarray, offset: int, found: dict[int, tuple[int, int]]) -> None:
        """Add the items found in a segment, which begins at word ``offset`` of its text, to ``found``."""
        known = np.concatenate([[0], np.cumsum(words > 0)])
        sizes_of_pair = self.sizes_of_pair[self._pairs(words)] if len(words) else np.zeros(0, np.uint64)
        # Most texts have too few of an item size's pairs close together, which the places of those pairs alone show.
        marked = np.flatnonzero(sizes_of_pair)
        bits = np.unpackbits(sizes_of_pair[marked].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(bool)
        totals = bits.sum(axis=0).tolist()
        for size, own in self.by_size.items():
            bit, factors, places, item_keys, items = self.plans[size]
            edits = int(EDITS * size)
            least = size - 1 - 2 * edits
            if least > 0:
                if totals[bit] < least:
                    continue
                at = marked[bits[:, bit]]
                if (at[least - 1 :] - at[: len(at) - least + 1]).min() > size - 2:
                    continue
            pairs = np.concatenate([[0], np.cumsum(sizes_of_pair >> np.uint64(bit) & np.uint64(1), dtype=np.int64)])
            # The text may begin inside an item; unknown words then stand for the item's first ones.
            starts = np.arange(-edits, len(words) - size + edits + 1)
            # An edit spoils one word and two pairs of neighbours; windows with fewer left can't be close enough.
            begins, ends = np.maximum(starts, 0), np.minimum(starts + size, len(words))
            enough = pairs[np.maximum(ends - 1, 0)] - pairs[np.minimum(begins, len(pairs) - 1)] >= least
            starts = starts[enough & (known[ends] - known[begins] >= size - edits)]
            if not len(starts):
                continue
            padded = np.concatenate([np.zeros(2 * edits, np.int64), words, np.full(size + 2 * edits, -1)])
            if len(starts) > _WINDOWS:
                # Where all words that a comparison sees were seen before, nothing closer can be found.
                starts = starts[self._distinct(padded, starts + edits, size + 3 * edits)]
            own_words = [set(numbers.tolist()) for _, numbers in own]
            compared: dict[int, int] = {}  # the last place where each item was compared, which covers its surroundings
            for block in range(0, len(starts), _WINDOWS):
                some = starts[block : block + _WINDOWS]
                keys = self._keys(padded[some[:, None] + np.arange(2 * edits, 2 * edits + size)], factors, places)
                first, last = np.searchsorted(item_keys, keys), np.searchsorted(item_keys, keys, side="right")
                for row in np.flatnonzero((first < last).any(axis=1)).tolist():
                    start = int(some[row])
                    agreed = {i for a, b in zip(first[row].tolist(), last[row].tolist()) if a < b for i in items[a:b].tolist()}
                    around = set(words[max(0, start - edits) : start + size + 2 * edits].tolist())
                    for i in agreed:
                        if start <= compared.get(i, -size) or found.get(own[i][0], (1,))[0] == 0:
                            continue
                        if len(own_words[i] - around) > edits:  # each missing word takes an edit
                            continue
                        compared[i] = start + edits
                        low = max(0, start - edits)
                        changed = least_edits(own[i][1], words[low : start + size + 2 * edits])
                        if changed <= edits and (changed, offset + start) < found.get(own[i][0], (size, 0)):
                            found[own[i][0]] = (changed, offset + start)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``doc_id, item_id, word, edits`` for each benchmark item that a document contains.

    An item counts as contained if at most a fifth of its words are edited (added, dropped or replaced). ``word`` is about where the
    closest such place begins, ``edits`` how many edits it has. Case and punctuation don't matter. Items and documents
    without words match nothing, nor do items without an id. Large benchmarks are compared in several passes.
    """
    items = benchmark.select(F.col(item_id).cast("bigint").alias("item_id"), F.col(item_text).alias("text")).dropna().distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    items = items.withColumn("pass", F.pmod(F.xxhash64("item_id"), F.lit(passes)))
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("text is not null")
    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, item_id bigint, word bigint, edits int"

    def finder(own: list[tuple[int, str]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = PassageFinder(own)
            for batch in batches:
                for rows, texts in slices(batch, batch.column(1)):
                    found = [(i, *hit) for i, t in enumerate(texts) for hit in passages.find(t)]
                    row, item, word, edits = zip(*found) if found else ((), (), (), ())
                    columns = [rows.column(0).take(pa.array(row, pa.int64())), pa.array(item, pa.int64()), pa.array(word, pa.int64()), pa.array(edits, pa.int32())]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "word", "edits"])

        return run

    found = None
    for i in range(passes):
        own = [(r["item_id"], r["text"]) for r in items.where(F.col("pass") == i).orderBy("item_id", "text").collect()]
        part = source.mapInArrow(finder(own), schema)
        found = part if found is None else found.unionByName(part)
    return found
