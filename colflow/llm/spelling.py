"""Group spelling variants: tie each word to a much more frequent word that is one edit away.

Two words are near if one inserted, deleted or replaced character turns one into the other. Candidates come from
asymmetric chunks. The shorter word of a pair is cut into two disjoint chunks. One edit leaves one of them whole, and it
stands in the other word at the same place or one character on. Chunks of common stems belong to very many words, so the
half that may hold the edit is cut in two once more by the same rule: words meet only if they agree in everything but a
quarter. Every pair that meets is then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = 4


def text_words(text: Column) -> Column:
    """The runs of Latin letters of a text, A-Z in lower case; a null text has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), F.lit("([a-zÀ-ÿ]+)"), 1)


def count_words(words: DataFrame, least_chars: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n`` for the words of ``words`` (a row per occurrence) that are long and frequent enough."""
    return words.where(F.length("word") >= least_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def _chunks(word: Column, shift: int) -> Column:
    """What words of ``length(word) - shift`` characters share with ``word`` if only one quarter of them differs.

    With ``shift`` 0 these are the chunks of the word itself. With 1 they are its grams at the places where a chunk of a
    word shorter by one can be: unmoved before the edit, one on after it.
    """
    length = F.length(word) - shift
    cuts = [F.floor(length * i / _PARTS).cast("int") for i in range(_PARTS + 1)]
    rest = [F.concat(F.substring(word, F.lit(1), cuts[i]), F.substring(word, cuts[i + 1] + shift + 1, length)) for i in range(_PARTS)]
    return F.array(*[F.concat_ws(" ", length, F.lit(i), r) for i, r in enumerate(rest)])


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every ordered pair of the distinct words in ``words`` (``word, n``) that are one edit apart."""
    short = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(_chunks(F.col("word"), 0)).alias("chunk"))
    either = F.explode(F.concat(_chunks(F.col("word"), 0), _chunks(F.col("word"), 1)))
    long = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), either.alias("chunk"))
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))  # words of one length meet both ways
    pairs = short.join(long, "chunk").where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n").distinct()
    both = F.array(F.struct("a", "b", "b_n"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("a_n").alias("b_n")))
    return pairs.select(F.inline(both).alias("word", "near", "near_n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of the chain of forms that starts at each word of ``forms`` (``word, form``).

    A form is at least twice as frequent as its word, so chains are short and have no circles. Each round doubles the
    steps taken and ends in a checkpoint.
    """
    roots, moved = forms.select("word", F.col("form").alias("root")).checkpoint(), 1
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        step = roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")).checkpoint()
        moved = step.where("_moved").count()
        roots = step.drop("_moved")
    return roots


def group_spellings(words: DataFrame, least_chars: int = 5, least_count: int = 3, times_as_frequent: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word that is long and frequent enough.

    ``words`` has a row per occurrence with the column ``word``; null words and other columns don't count. ``form`` is the
    most frequent near word (equally frequent ones: the first in code-point order) if it is ``times_as_frequent`` as the
    word, else null. ``root`` is where following the forms ends: the word itself if it has none.
    """
    counted = count_words(words, least_chars, least_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    tied = F.coalesce(-F.col("best.less") >= times_as_frequent * F.col("n"), F.lit(False))
    found = counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(tied, F.col("best.form")).alias("form"), F.when(tied, -F.col("best.less")).alias("form_n")
    ).checkpoint()
    roots = _last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(docs: DataFrame, text: str = "text") -> DataFrame:
    """:func:`group_spellings` over the words of whole documents."""
    return group_spellings(docs.select(F.explode(text_words(F.col(f"`{text}`").cast("string"))).alias("word")))
