"""A table of each key's sorted values, kept current by adding batches as deltas.

* ``<table>/runs/<name>/`` holds a run: distinct ``key, value`` pairs with their count ``n``, sorted over its files.
* ``<table>/log/`` holds a record per change. The last one lists the runs that make up the table.

A batch writes one run of its own pairs. When :data:`MERGED_AT` runs of a level have gathered, they become one run of the
next level. So a pair is written again only as often as the table has levels, however large the table is. A hot key
spreads over rows, files and tasks; only a reader that asks for whole lists brings its values together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from colflow.operators.lines import parse_key_value_lines
from colflow.operators.sorting import values_from_counts
from colflow.sinks.records import append_record, read_records

MERGED_AT = 8
_PAIRS = "key string, value int, n bigint"
_RECORD = "number bigint, batch bigint, runs array<struct<level:int,name:string>>, retired array<string>, at timestamp"


class ValueCounts:
    """The runs of one table as of its last record. Only one stream may write to a table at a time."""

    def __init__(self, spark: SparkSession, table: str) -> None:
        self.spark, self.table = spark, table.rstrip("/")
        last = read_records(spark, f"{self.table}/log", _RECORD).orderBy(F.desc("number")).first()
        self.number, self.batch = (last["number"], last["batch"]) if last else (0, -1)
        self.runs = [tuple(r) for r in last["runs"]] if last else []

    def read(self, names: list[str] | None = None) -> DataFrame:
        """``key, value, n`` of the whole table or of the runs ``names``."""
        chosen = [name for _, name in self.runs] if names is None else names
        if not chosen:
            return self.spark.createDataFrame([], _PAIRS)
        pairs = self.spark.read.schema(_PAIRS).parquet(*[f"{self.table}/runs/{name}" for name in chosen])
        return pairs.groupBy("key", "value").agg(F.sum("n").alias("n")) if len(chosen) > 1 else pairs

    def _write_run(self, pairs: DataFrame) -> str:
        name = uuid.uuid4().hex
        pairs.repartitionByRange("key", "value").sortWithinPartitions("key", "value").write.parquet(f"{self.table}/runs/{name}")
        return name

    def _publish(self, batch: int, runs: list[tuple[int, str]]) -> None:
        retired = [name for level, name in self.runs if (level, name) not in runs]
        now = self.spark.sql("select current_timestamp()").first()[0]
        append_record(self.spark, f"{self.table}/log", (self.number + 1, batch, runs, retired, now), _RECORD)
        self.number, self.batch, self.runs = self.number + 1, batch, runs

    def add(self, pairs: DataFrame, batch: int) -> None:
        """Add the rows of ``pairs`` (``key``, ``value``) unless the table has this batch or a later one."""
        if batch > self.batch:
            counted = pairs.groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))
            self._publish(batch, [*self.runs, (0, self._write_run(counted))])
        level = 0
        while level <= max((n for n, _ in self.runs), default=-1):
            full = [name for n, name in self.runs if n == level]
            if len(full) >= MERGED_AT:
                merged = (level + 1, self._write_run(self.read(full)))
                self._publish(self.batch, [r for r in self.runs if r[0] != level] + [merged])
            level += 1


def read_sorted_values_table(spark: SparkSession, table: str) -> DataFrame:
    """``key, values``: every key's values ascending, repeats kept; no rows before the first batch."""
    return values_from_counts(ValueCounts(spark, table).read(), ["key"], "value", "n")


def retired_runs(spark: SparkSession, table: str) -> DataFrame:
    """``folder, at``: runs that later ones replaced, and since when. They can go once no reader uses them."""
    records = read_records(spark, f"{table.rstrip('/')}/log", _RECORD).select("at", F.explode("retired").alias("name"))
    return records.select(F.concat(F.lit(f"{table.rstrip('/')}/runs/"), "name").alias("folder"), "at")


def start_sorted_values_merge(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``table`` current as ``key,int`` lines arrive; read it with :func:`read_sorted_values_table`.

    A batch counts from the moment of its record. One that is replayed after a stop is written again if it has none, and
    left out if it has, so each line counts once. Invalid lines are left out.
    """
    counts = ValueCounts(lines.sparkSession, table)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        counts.add(parse_key_value_lines(batch).where(F.col("reason").isNull()).select("key", "value"), batch_id)

    writer = lines.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
