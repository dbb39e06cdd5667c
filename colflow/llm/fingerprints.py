"""I-Match fingerprints: hashes of the informative terms of a text under several random lexicons.

Terms outside a band of inverse document frequency are left out: very common ones say little, very
rare ones are often errors. The rest is split by chance into lexicons of different densities, and the sorted
distinct terms of a text in each lexicon get one hash. Equal hashes mean equal terms there, so the
share of equal hashes tells how alike two texts are. Dense lexicons tell short texts apart, sparse ones still agree for long texts with
many changes.

Everything is an expression over the text. Terms are hashed to a fixed number of places, so the lexicon has a fixed
size, and no term is ever joined or shuffled after it is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms in the band are in at most a fifth and at least a 2,000th of the documents.
LEAST_IDF, MOST_IDF = 1.6, 7.6
#: Places that terms are hashed to.
PLACES = 1 << 20
#: A lexicon of density d holds one in d of the terms; there are as many of each as LEXICONS says.
DENSITIES, LEXICONS = (4, 16, 64, 256, 1024), 16


def _terms(text: Column) -> Column:
    """Hashes of the distinct lower-cased words of a text."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def _place(term: Column) -> Column:
    return F.pmod(term, F.lit(PLACES))


def learn_lexicon(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row with ``lexicon``: a bit per place, set if the terms there are in the band. Covers all documents."""
    places = docs.select(F.explode(F.array_distinct(F.transform(_terms(F.col(text)), _place))).alias("place"))
    counts = places.groupBy("place").agg(F.count(F.lit(1)).alias("n"))
    total = max(docs.count(), 1)
    idf = F.log(F.lit(total) / F.col("n"))
    kept = counts.where(idf.between(LEAST_IDF, MOST_IDF))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("place") % 64).cast("int"))
    words = kept.groupBy((F.col("place") / 64).cast("bigint").alias("id")).agg(F.bit_or(bit).alias("bits"))
    every = docs.sparkSession.range(PLACES // 64).join(words, "id", "left").select("id", F.coalesce("bits", F.lit(0)).alias("bits"))
    return every.agg(F.sort_array(F.collect_list(F.struct("id", "bits"))).alias("words")).select(F.col("words.bits").alias("lexicon"))


def with_fingerprint(docs: DataFrame, lexicon: DataFrame, text: str = "text", name: str = "prints") -> DataFrame:
    """Add ``name``: a hash per lexicon, 0 where the text has no term in it.

    Equal texts get equal hashes. A text without terms in the band is described by all its terms; one
    without any term (null, empty) has only zeros.
    """
    terms = docs.withColumn("_terms", _terms(F.col(text))).withColumn("_lexicon", lexicon.scalar())

    def in_band(term: Column) -> Column:
        place = _place(term)
        word = F.get("_lexicon", (place / 64).cast("int"))
        return F.call_function("shiftrightunsigned", word, (place % 64).cast("int")).bitwiseAND(F.lit(1)) == 1

    band = terms.withColumn("_band", F.filter("_terms", in_band)).drop("_lexicon")
    band = band.withColumn("_band", F.array_sort(F.when(F.size("_band") > 0, F.col("_band")).otherwise(F.col("_terms")))).drop("_terms")

    def in_lexicon(number: int, density: int):
        return lambda term: F.pmod(F.xxhash64(term, F.lit(number)), F.lit(density)) == 0

    # Thinner lexicons are parts of the densest one with their number, so each looks only at what that one kept.
    densest = [f"_own{number}" for number in range(LEXICONS)]
    band = band.withColumns({own: F.filter("_band", in_lexicon(i, DENSITIES[0])) for i, own in enumerate(densest)})
    owns = [F.filter(own, in_lexicon(i, d)) if d > DENSITIES[0] else F.col(own) for d in DENSITIES for i, own in enumerate(densest)]
    prints = [F.when(F.size(own) > 0, F.hash(own)).otherwise(0) for own in owns]
    return band.withColumn(name, F.array(*prints)).drop("_band", *densest)


def fingerprint_text(prints: Column) -> Column:
    """The hashes as one string of eight hexadecimal digits each."""
    return F.array_join(F.transform(prints, lambda p: F.lpad(F.hex(p.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    Of the densities, the first counts at which a quarter of the lexicons or more have no term of either text (else
    the last): there most hashes stand for one or two terms. The result is the share of equal hashes among lexicons with a
    term. Equal fingerprints have 1.
    """
    out = F.lit(None).cast("double")
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))
    for i in reversed(range(len(DENSITIES))):
        own = F.filter(F.slice(pairs, i * LEXICONS + 1, LEXICONS), lambda p: (p["a"] != 0) | (p["b"] != 0))
        share = F.size(F.filter(own, lambda p: p["a"] == p["b"])) / F.greatest(F.size(own), F.lit(1))
        last = i == len(DENSITIES) - 1
        out = share if last else F.when(F.size(own) <= 0.75 * LEXICONS, share).otherwise(out)
    return F.when(a == b, 1.0).otherwise(out)
