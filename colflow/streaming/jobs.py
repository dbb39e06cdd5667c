"""Streaming jobs. Each ``start_*`` function starts one query and returns it.

``trigger`` is a keyword dictionary for ``DataStreamWriter.trigger``: ``{"availableNow": True}``
processes what has arrived and stops, ``{"processingTime": "1 minute"}`` runs continuously. A query
restarted with the same checkpoint folder resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from colflow.operators.lines import parse_key_value_lines
from colflow.operators.maps import explode_map_entries
from colflow.operators.records import map_record_reason, map_to_columns
from colflow.plans.summary import summary_line
from colflow.schemas import EVENT_COLUMNS, EVENT_MAP_FIELD, PAYOUT_RECORD_FIELDS

AVAILABLE_NOW = {"availableNow": True}


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/micro_batch={batch_id:012d}"


def start_events_to_day_table(
    events: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append arriving events to a Parquet table partitioned by ``ds`` (file sink, exactly once)."""
    return (
        events.select(*EVENT_COLUMNS, "ds")
        .writeStream.format("parquet")
        .partitionBy("ds")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(output)
    )


def start_summary_to_text(
    summary: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append arriving summary rows as text lines into ``ds=<month>`` folders (file sink, exactly once)."""
    return (
        summary.select(summary_line().alias("value"), "ds")
        .writeStream.format("text")
        .partitionBy("ds")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(output)
    )


def start_param_entries(events: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append one row per parameter-map entry of arriving events to a Parquet table (exactly once)."""
    entries = explode_map_entries(events, EVENT_MAP_FIELD, ["phone_udid", "server_time", "event_id"])
    return (
        entries.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(output)
    )


def start_lines_to_pairs(
    lines: DataFrame, output: str, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Parse arriving ``key,int`` lines; valid pairs and rejected lines go to two Parquet folders.

    Each micro-batch is written to ``batch=<id>`` folders with overwrite, so a batch replayed after
    a failure replaces its own partial output and every line counts once.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_key_value_lines(batch).persist()
        try:
            ok = parsed.where(F.col("reason").isNull()).select("key", "value")
            bad = parsed.where(F.col("reason").isNotNull()).select("path", "line", "reason")
            ok.write.mode("overwrite").parquet(_batch_folder(output, batch_id))
            bad.write.mode("overwrite").parquet(_batch_folder(quarantine, batch_id))
        finally:
            parsed.unpersist()

    return (
        lines.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def start_map_records(
    records: DataFrame, output: str, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Convert arriving payout maps to flat records; records breaking the schema go to quarantine."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", map_record_reason("record", PAYOUT_RECORD_FIELDS)).persist()
        try:
            cols = map_to_columns("record", PAYOUT_RECORD_FIELDS)
            ok = tagged.where(F.col("reason").isNull()).select("batch", *cols)
            bad = tagged.where(F.col("reason").isNotNull()).select("batch", "record", "reason")
            ok.write.mode("overwrite").parquet(_batch_folder(output, batch_id))
            bad.write.mode("overwrite").parquet(_batch_folder(quarantine, batch_id))
        finally:
            tagged.unpersist()

    return (
        records.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def read_batches(spark, root: str, columns: list[str]) -> DataFrame:
    """Rows written by a ``foreachBatch`` job, all batches together."""
    return spark.read.parquet(root).select(*columns)


def start_counts(counts: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Write the full, current counts of an aggregated stream to a folder ``batch=<n>`` after each batch.

    The latest folder is the result. Counts are part of the saved progress, and a repeated batch replaces its own
    folder, so every row counts once across restarts.
    """

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={number}")

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return writer.foreachBatch(write).start()
