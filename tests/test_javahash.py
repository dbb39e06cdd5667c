from hypothesis import given, settings
from hypothesis import strategies as st

from colflow.functions.javahash import java_hash_bucket, java_string_hash


def reference_hash(s: str) -> int:
    """String.hashCode over UTF-16 code units with 32-bit wrap."""
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


FIXED = ["", "a", "aa", "h", "b", "阅文", "Aa", "BB", "🙂x", "polygenelubricants", "bk_123456", " key "]


def _check(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = df.select("k", java_string_hash("k").alias("h"), java_hash_bucket("k", 10).alias("b")).collect()
    for r in got:
        h = reference_hash(r.k)
        assert r.h == h, r.k
        assert r.b == (h & 0x7FFFFFFF) % 10, r.k


def test_fixed_keys(spark):
    _check(spark, FIXED)
    # "polygenelubricants" hashes to Integer.MIN_VALUE, whose masked value is 0.
    assert reference_hash("polygenelubricants") == -(1 << 31)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=60))
def test_random_keys(spark, keys):
    _check(spark, keys)
