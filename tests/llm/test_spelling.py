"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

import random
from collections import Counter

from colflow.llm.spelling import document_spellings, group_spellings


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def compared(words, least_chars=5, least_count=3):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= least_chars).items() if n >= least_count}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return rows


def test_variants_match_a_comparison_of_all_pairs(spark):
    chance = random.Random(5)
    words = [None, None, "", "ab", "ééééé", "éééé", "éèééé", *["z" * 3000] * 3, *["z" * 3001] * 7]
    for stem in ["".join(chance.choices("abé", k=chance.randint(4, 13))) for _ in range(60)]:
        for _ in range(6):
            at = chance.randint(0, len(stem))
            variant = stem[:at] + chance.choice(["", "a", "b"]) + stem[at + chance.randint(0, 1) :]
            words += [variant] * chance.choice([1, 3, 7, 15, 31])
        words += [stem] * 40
    words += ["ééééé", "éèééé"] * 3 + ["qqqqqq"] * 3 + ["qqqqqr"] * 7 + ["qqqqrr"] * 15 + ["qqqqrrr"] * 31  # a chain of forms
    got = group_spellings(spark.createDataFrame([(w, 1) for w in words], "word string, n int")).collect()
    assert len(got) == len({r["word"] for r in got}) and {tuple(r) for r in got} == compared(words)
    assert any(r["root"] != (r["form"] or r["word"]) for r in got)


def test_words_of_documents(spark):
    texts = ["Straße straße STRAße, naïve-Naïve naïve2naïve", None, "", "naïvé naïvé", "naïvé " * 2 + "ÉTUDE Étude étude étude étude"]
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], "doc_id int, text string, word string, n string")
    got = {r["word"]: (r["form"], r["n"]) for r in document_spellings(docs).collect()}
    assert got == {"straße": (None, 3), "naïve": (None, 4), "naïvé": (None, 4), "étude": (None, 3)}


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).count() == 0
