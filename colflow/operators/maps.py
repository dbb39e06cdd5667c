"""Map-column operators: build, append, count, explode, look up and audit keys.

Maps read from Parquet keep their entries in stored order and may hold duplicate keys. The operators
here preserve both: explode keeps every entry in order, lookups take the first matching entry, and
appending an entry keeps the stored entries unchanged (Spark's map builders would reject a map that
already holds a duplicate key, so the append is done on the Arrow layout).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def build_map(entries: Sequence[tuple[str | Column, str | Column]]) -> Column:
    """A map from ``(key, value)`` pairs in order; a duplicate key is an error."""
    args: list[Column] = []
    for k, v in entries:
        args += [F.lit(k) if isinstance(k, str) else k, F.lit(v) if isinstance(v, str) else v]
    return F.create_map(*args)


def count_map_entries(m: str | Column) -> Column:
    """Number of entries (duplicate keys and null values counted); null for a null map, 0 when empty."""
    mc = _c(m)
    return F.when(mc.isNull(), F.lit(None).cast("int")).otherwise(F.size(mc))


def explode_map_entries(df: DataFrame, m: str, keep: Sequence[str], pos: str = "pos") -> DataFrame:
    """One row per map entry: ``keep`` columns, 0-based ``pos``, ``key`` and ``value``.

    Null and empty maps give no rows; null values and duplicate keys are kept in stored order.
    """
    return df.select(*[F.col(k) for k in keep], F.posexplode(m).alias(pos, "key", "value"))


def map_values_to_columns(m: str | Column, keys: Sequence[str]) -> list[Column]:
    """One string column per key, holding the value of the first entry whose key equals it exactly."""
    mc = _c(m)
    return [mc.getItem(k).alias(k) for k in keys]


def key_usage(df: DataFrame, m: str, declared: Sequence[str]) -> DataFrame:
    """Per distinct map key: ``entries`` (every entry counted) and ``known`` (declared exactly).

    Keys are counted with map-side partial aggregation, so only one row per key and task is shuffled.
    """
    return (
        df.select(F.explode(F.map_keys(m)).alias("key"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("entries"))
        .withColumn("known", F.col("key").isin(list(declared)))
    )


def _append_entry(map_name: str, key: str, value_name: str):
    """Arrow batch function appending one entry to every non-null map (self-contained for workers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            idx = batch.schema.get_field_index(map_name)
            maps = batch.column(idx)
            n = len(maps)
            if n == 0:
                yield batch
                continue
            valid = maps.is_valid().to_numpy(zero_copy_only=False)
            off = maps.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
            old_keys, old_vals = maps.keys, maps.items
            shift = off[0] if len(old_keys) < off[-1] else 0  # keys may or may not honour a slice
            lengths = np.where(valid, off[1:] - off[:-1], 0)
            old_start = off[:-1] - shift
            new_len = lengths + valid.astype(np.int64)
            new_off = np.zeros(n + 1, dtype=np.int32)
            np.cumsum(new_len, out=new_off[1:])
            total = int(new_off[-1])
            row_of = np.repeat(np.arange(n, dtype=np.int64), new_len)
            within = np.arange(total, dtype=np.int64) - new_off[:-1].astype(np.int64)[row_of]
            appended = within == lengths[row_of]
            stored_at = old_start[row_of] + within
            keys = pa.concat_arrays([old_keys, pa.array([key], old_keys.type)])
            key_idx = np.where(appended, len(old_keys), stored_at)
            added = batch.column(batch.schema.get_field_index(value_name)).cast(old_vals.type)
            vals = pa.concat_arrays([old_vals, added])
            val_idx = np.where(appended, len(old_vals) + row_of, stored_at)
            new_map = pa.MapArray.from_arrays(
                pa.array(new_off, pa.int32()),
                keys.take(pa.array(key_idx, pa.int64())),
                vals.take(pa.array(val_idx, pa.int64())),
                type=maps.type,
                mask=pa.array(~valid),
            )
            cols = list(batch.columns)
            cols[idx] = new_map
            yield pa.RecordBatch.from_arrays(cols, schema=batch.schema)

    return run


def append_map_entry(df: DataFrame, m: str, key: str, value: str | Column) -> DataFrame:
    """Append entry ``(key, value)`` after the stored entries of map column ``m``.

    A null map stays null. A map that already holds ``key`` makes the job fail. Stored entries,
    including null values and duplicate keys, are kept in order.
    """
    vname = "_append_value"
    guarded = df.withColumn(
        vname,
        F.when(
            F.array_contains(F.map_keys(m), F.lit(key)),
            F.raise_error(F.concat(F.lit(f"map {m} already holds key '{key}'"))).cast("string"),
        ).otherwise(_c(value).cast("string")),
    )
    out = guarded.mapInArrow(_append_entry(m, key, vname), guarded.schema)
    return out.drop(vname)


def top_map_values(df: DataFrame, m: str, most: int = 10) -> DataFrame:
    """``key, rank, value, entries``: the most frequent values of each map key, equal ones in byte order.

    Every entry with a value counts. Counts are exact. They are formed per key and value, so a key with millions of values
    spreads over all tasks, and each task passes on only its ``most`` best values of a key.
    """
    counted = df.select(F.explode(m).alias("key", "value")).where("value is not null").groupBy("key", "value").agg(F.count(F.lit(1)).alias("entries"))
    best = Window.partitionBy("key").orderBy(F.desc("entries"), "value")
    return counted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("key", "rank", "value", "entries")
