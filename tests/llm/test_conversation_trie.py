"""The conversation trie against one built in memory. All turns are made up for the tests."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

from colflow.llm import conversation_trie as trie

SCHEMA = "conv_id bigint, turn int, role string, text string, node string, depth string"  # extra columns with clashing names


def in_memory(rows, more_ids=()):
    turns = defaultdict(list, {c: [] for c in more_ids})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    members = defaultdict(list)
    for conv_id, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv_id)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for path, ids in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += children[path] == 0
            saved[path[:d]] += (len(ids) - 1) * len(path[-1][1]) if path else 0
    ends = {p: ",".join(str(c) for c in sorted(ids) if len(paths[c]) == len(p)) for p, ids in members.items()}
    return Counter(
        (min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), children[p], leaves[p], saved[p], sha256(ends[p].encode()).hexdigest()) for p, ids in members.items()
    )


def built(spark, rows, more_ids=None):
    frame = spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA)
    ids = None if more_ids is None else spark.createDataFrame([(i, "own") for i in more_ids], "conv_id bigint, turn string")
    return Counter(tuple(r) for r in trie.conversation_trie(frame, ids).drop("node", "parent").collect())


def test_trie_matches_one_built_in_memory(spark, monkeypatch):
    monkeypatch.setattr(trie, "_WIDE", 1 / 40)  # also take the way for nodes with very many children
    chance = random.Random(3)
    rows = []
    for conv_id in range(300):
        for turn in range(chance.choice([1, 2, 3, 5, 9, 17])):
            rows.append((conv_id, turn, chance.choice(["user", "assistant"]), chance.choice(["yes", "no", "é😀"])))
    rows += [(c, t, "user", "again and again") for c in range(400, 480) for t in range(3)]  # copies of one conversation
    rows += [(c, t, "user", str(t)) for c in (500, 501) for t in range(150 + c % 2)]  # long enough for three levels of bands
    rows += [(510, None, None, None), (510, 1, "user", None), (510, 1, "user", None), (None, 1, "user", "x"), (511, 1, "user", "long " * 200_000)]
    more = [1, 600, 601, None]
    assert built(spark, rows, more) == in_memory(rows, [1, 600, 601])


def test_ids_of_copies_are_joined_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(trie, "_IDS_PER_PIECE", 7)
    pieces = list(trie._joined_ids(iter([trie.pa.record_batch({"node": [b"a"] * 15 + [b"b"], "conv_id": [*range(15), 3]})])))
    rows = [r for p in pieces for r in p.to_pylist()]
    assert [r["first"] for r in rows] == [0, 7, 14, 3]
    digests = {r["node"]: r["ends_sha256"] for b in trie._digests(iter(pieces)) for r in b.to_pylist()}
    assert digests == {b"a": sha256(",".join(map(str, range(15))).encode()).hexdigest(), b"b": sha256(b"3").hexdigest()}


def test_no_turns(spark):
    assert built(spark, []) == Counter()
    assert built(spark, [], [4, 2]) == in_memory([], [4, 2])
