"""Java ``String.hashCode`` and the hash-partitioner bucket derived from it, as Spark expressions.

``hashCode`` is ``h = 31 * h + unit`` over the UTF-16 code units of the string, starting at 0, with
32-bit wrap-around. The bucket of a key among ``n`` reducers is ``(h & 0x7fffffff) % n``. Only the
low 31 bits matter for the bucket, so the fold is carried out modulo 2^31, which never overflows a
64-bit accumulator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _utf16_units(s: Column) -> Column:
    # Four hex digits per UTF-16 code unit, big-endian, split into an array.
    return F.regexp_extract_all(F.hex(F.encode(s, "UTF-16BE")), F.lit("(.{4})"), 1)


def java_hash_low31(s: str | Column) -> Column:
    """``String.hashCode(s) & 0x7fffffff`` as ``bigint``."""
    col = F.col(s) if isinstance(s, str) else s
    return F.aggregate(
        _utf16_units(col),
        F.lit(0).cast("bigint"),
        lambda h, u: (h * 31 + F.conv(u, 16, 10).cast("bigint")) % F.lit(2147483648),
    )


def java_string_hash(s: str | Column) -> Column:
    """``String.hashCode(s)`` as a signed ``int`` (full 32-bit value)."""
    col = F.col(s) if isinstance(s, str) else s
    full = F.aggregate(
        _utf16_units(col),
        F.lit(0).cast("bigint"),
        lambda h, u: (h * 31 + F.conv(u, 16, 10).cast("bigint")) % F.lit(4294967296),
    )
    return F.when(full >= 2147483648, full - 4294967296).otherwise(full).cast("int")


def java_hash_bucket(s: str | Column, num_buckets: int) -> Column:
    """The reducer a Java hash partitioner sends key ``s`` to, among ``num_buckets``."""
    return (java_hash_low31(s) % num_buckets).cast("int")
