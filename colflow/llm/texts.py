"""Apply a Python function to a text column in bounded Arrow slices, and reuse work between words.

Corpora repeat most of their words, so the per-word work of the operators (tokenizing, hashing,
scoring) is done once per distinct word of a worker. :class:`WordNumbers` numbers the words,
and numpy arrays hold what is known about each number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text bytes handed to a function at once; one longer text makes a slice of its own.
SLICE_BYTES = 4 << 20
#: Words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


def slices(batch: pa.RecordBatch, text: pa.Array) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Cut ``batch`` into stretches of rows whose texts have about ``SLICE_BYTES`` together."""
    import pyarrow.compute as pc

    ends = np.cumsum(pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES)))
        yield batch.slice(start, stop - start), text.slice(start, stop - start).to_pylist()
        start = stop


def with_text_columns(
    df: DataFrame,
    text: str,
    fields: list[T.StructField],
    start: Callable[[], Callable[[list[str | None], pa.RecordBatch], list]],
    keep: Iterable[str] | None = None,
) -> DataFrame:
    """Add columns computed from the whole texts of ``df``.

    ``start`` runs once per task and returns the function that turns a list of texts, and the batch of
    their rows, into one array (or list) per new field. ``keep`` names the columns to carry along, by default all. A carried
    column with the name of a new one gives way to it.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias("_whole_text"))
    schema = T.StructType(source.schema.fields[:-1] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(T.StructType(fields))
        compute = start()
        for batch in batches:
            for rows, texts in slices(batch, batch.column(batch.num_columns - 1)):
                made = [a if isinstance(a, pa.Array) else pa.array(a, types.field(i).type) for i, a in enumerate(compute(texts, rows))]
                yield pa.RecordBatch.from_arrays(rows.columns[:-1] + made, names=schema.names)

    return source.mapInArrow(run, schema)


class WordNumbers(dict):
    """Numbers words from 0 in order of first sight; unseen words wait in ``new``."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def numbers(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def take_new(self) -> list[str]:
        new, self.new = self.new, []
        return new


class RaggedRows:
    """Rows of integers of different lengths in one flat array, appended to and gathered by row number."""

    def __init__(self) -> None:
        self.flat = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)

    def append(self, rows: list[list[int]]) -> None:
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(rows), np.int32, int(sizes.sum()))])

    def gather(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows ``numbers`` joined end to end, and the size of each."""
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[numbers] - ends + sizes, sizes) + np.arange(int(sizes.sum()))
        return self.flat[at], sizes


class WordEncoder:
    """Encodes texts word by word, calling ``encode`` once for each word it doesn't remember.

    ``split`` cuts a text into the words that can be encoded apart; ``encode`` turns a list of new
    words into a list of id lists. ``remembered`` bounds the words kept.
    """

    def __init__(
        self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[list[int]]], remembered: int = REMEMBERED_WORDS
    ) -> None:
        self.split, self.encode, self.remembered = split, encode, remembered
        self._forget()

    def _forget(self) -> None:
        self.words, self.rows, self.remembered_chars = WordNumbers(), RaggedRows(), 0

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` end to end, and how many each text has; a null text counts as empty."""
        if len(self.words) > self.remembered or self.remembered_chars > 16 * self.remembered:
            self._forget()
        numbers, counts = self._number_words(texts)
        new = self.words.take_new()
        self.remembered_chars += sum(map(len, new))
        self.rows.append(self.encode(new))
        ids, sizes = self.rows.gather(numbers)
        before = np.concatenate([[0], np.cumsum(sizes)])
        return ids, np.diff(before[np.cumsum(counts, dtype=np.int64)], prepend=0)

    def _number_words(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words of ``texts`` end to end, and how many words each text has."""
        numbers = [self.words.numbers(self.split(t)) if t else np.zeros(0, np.int64) for t in texts]
        return np.concatenate([np.zeros(0, np.int64), *numbers]), np.array(list(map(len, numbers)), np.int64)


class SpacedWordEncoder(WordEncoder):
    """A :class:`WordEncoder` whose ``split`` returns a text with one space between its words.

    Arrow cuts such texts and finds their distinct words, so only these are looked up one by one.
    """

    def _number_words(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        import pyarrow.compute as pc

        words = pc.split_pattern(pa.array([self.split(t) if t else "" for t in texts], pa.large_string()), " ")
        distinct = words.flatten().dictionary_encode()
        numbers = self.words.numbers(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
        return numbers[distinct.indices.to_numpy()], words.value_lengths().to_numpy()


def int_lists(flat: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """An Arrow list array with ``sizes[i]`` consecutive values of ``flat`` in row ``i``."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def byte_rows(flat: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """An Arrow binary array with the bytes of ``sizes[i]`` consecutive values of ``flat`` in row ``i``."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64) * flat.itemsize
    rows = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])
    return rows.cast(pa.binary())
