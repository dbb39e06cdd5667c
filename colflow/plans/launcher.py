"""Run a job by name with its arguments and report success and elapsed time.

Jobs are registered by name with a function ``(spark, *args)``; arguments are the job's input and
output locations. From the command line::

    python -m colflow.plans.launcher event_log_to_parquet <events.parquet> <output folder>

prints one JSON line ``{"job", "succeeded", "seconds"}`` and exits with status 0 on success, 1 on
failure and 2 for an unknown job name (nothing is run then).
"""

from __future__ import annotations

import json
import sys
import time
import traceback
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colflow.plans import accounts, booklines, convert, events, payouts, summary
from colflow.plans.tables import table_path
from colflow.session import fresh_dir


def _event_log_to_parquet(spark: SparkSession, source: str, output: str) -> None:
    events.event_log_to_parquet(spark.read.parquet(source), output)


def _events_by_day(spark: SparkSession, source: str, output: str) -> None:
    events.events_by_day(spark.read.parquet(source), output)


def _secondary_sort(spark: SparkSession, source: str, output: str, num_files: str = "10") -> None:
    booklines.secondary_sort_job(spark, source, output, int(num_files))


def _secondary_sort_quarantine(spark: SparkSession, source: str, output: str, quarantine: str) -> None:
    booklines.secondary_sort_quarantine_job(spark, source, output, quarantine)


def _summary_month_to_text(spark: SparkSession, source: str, ds: str, output: str) -> None:
    summary.export_month_legacy(spark, source, ds, output)


def _text_to_nested_parquet(spark: SparkSession, source: str, output: str) -> None:
    booklines.text_to_nested_parquet(spark, source, output)


def _payout_records_to_parquet(spark: SparkSession, source: str, output: str) -> None:
    payouts.records_to_parquet(spark.read.parquet(source), output)


def _accounts_to_parquet(spark: SparkSession, source: str, output: str) -> None:
    accounts.accounts_to_parquet(spark.read.parquet(source), output)


def _reference_layout(spark: SparkSession, source: str, output: str) -> None:
    booklines.secondary_sort_reference_layout(spark, source, output)


def _summary_months_to_text(spark: SparkSession, source: str, output: str) -> None:
    summary.export_all_months(spark.read.parquet(source), output)


def _summary_table_by_month(spark: SparkSession, source: str, output: str) -> None:
    summary.write_summary_table(spark.read.parquet(source), output)


def _payout_records_quarantine(spark: SparkSession, source: str, output: str, quarantine: str) -> None:
    payouts.records_quarantine_job(spark.read.parquet(source), output, quarantine)


def _payout_records_by_load_day(spark: SparkSession, source: str, output: str) -> None:
    payouts.records_by_load_day(spark.read.parquet(source), output)


def _accounts_quarantine(spark: SparkSession, source: str, output: str, quarantine: str) -> None:
    accounts.accounts_quarantine_job(spark.read.parquet(source), output, quarantine)


def _compact(spark: SparkSession, source: str, output: str) -> None:
    events.compact_files(spark, source, output)


def _compact_by_day(spark: SparkSession, source: str, output: str) -> None:
    events.compact_partitioned(spark, source, output)


def _parquet_to_text(spark: SparkSession, source: str, output: str, columns: str, sep: str = ",", null_text: str = "") -> None:
    convert.parquet_to_text(spark, source, output, columns.split(","), sep, null_text)


def _text_to_parquet(
    spark: SparkSession, source: str, output: str, quarantine: str, schema: str, sep: str = ",", null_text: str = ""
) -> None:
    convert.delimited_to_parquet(spark, source, output, quarantine, T.StructType.fromDDL(schema), sep, null_text)


JOBS: dict[str, Callable[..., None]] = {
    "event_log_to_parquet": _event_log_to_parquet,
    "events_by_day": _events_by_day,
    "secondary_sort": _secondary_sort,
    "secondary_sort_quarantine": _secondary_sort_quarantine,
    "summary_month_to_text": _summary_month_to_text,
    "text_to_nested_parquet": _text_to_nested_parquet,
    "payout_records_to_parquet": _payout_records_to_parquet,
    "accounts_to_parquet": _accounts_to_parquet,
    "reference_layout": _reference_layout,
    "summary_months_to_text": _summary_months_to_text,
    "summary_table_by_month": _summary_table_by_month,
    "payout_records_quarantine": _payout_records_quarantine,
    "payout_records_by_load_day": _payout_records_by_load_day,
    "accounts_quarantine": _accounts_quarantine,
    "parquet_to_text": _parquet_to_text,
    "text_to_parquet": _text_to_parquet,
    "compact": _compact,
    "compact_by_day": _compact_by_day,
}


@dataclass(frozen=True)
class JobReport:
    job: str
    succeeded: bool
    seconds: int
    error: str | None = None


def launch(spark: SparkSession, job: str, *args: str) -> JobReport:
    """Run job ``job`` with ``args``; an unknown name fails without running anything."""
    fn = JOBS.get(job)
    if fn is None:
        return JobReport(job, False, 0, f"unknown job '{job}'")
    started = time.monotonic()
    try:
        fn(spark, *args)
        ok, err = True, None
    except Exception as exc:  # the report carries the failure; the caller decides what to do
        ok, err = False, f"{exc.__class__.__name__}: {exc}"
    return JobReport(job, ok, int(time.monotonic() - started), err)


def report_frame(spark: SparkSession, report: JobReport) -> DataFrame:
    return spark.createDataFrame(
        [(report.job, report.succeeded, report.seconds)], "job string, succeeded boolean, seconds bigint"
    )


def run_launch_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launch ``event_log_to_parquet`` over the event table into a fresh folder; one report row."""
    report = launch(spark, "event_log_to_parquet", table_path(tables_dir, "app_events"), fresh_dir(spark, "launched"))
    return report_frame(spark, report)


def run_launch_accounts_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launch the generic text export over the reader accounts; returns the written lines."""
    out = fresh_dir(spark, "accounts-text")
    columns = "id,name,age,group1.test1,group1.test2"
    report = launch(spark, "parquet_to_text", table_path(tables_dir, "reader_accounts"), out, columns, "\t", "\\N")
    if not report.succeeded:
        raise RuntimeError(report.error)
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))


# Reference SQL (DuckDB, tables as views) stating what the text export returns
ACCOUNT_LINES_SQL = """
SELECT concat_ws(chr(9), coalesce(CAST(id AS VARCHAR), '\\N'), coalesce(CAST(name AS VARCHAR), '\\N'), coalesce(CAST(age AS VARCHAR), '\\N'),
                 coalesce(CAST(group1.test1 AS VARCHAR), '\\N'), coalesce(CAST(group1.test2 AS VARCHAR), '\\N')) AS line
FROM reader_accounts
"""


def main(argv: list[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv:
        print(f"usage: launcher <job> [args...]; jobs: {', '.join(sorted(JOBS))}", file=sys.stderr)
        return 2
    job, args = argv[0], argv[1:]
    if job not in JOBS:
        print(json.dumps({"job": job, "succeeded": False, "seconds": 0}))
        return 2
    spark = SparkSession.builder.appName(f"colflow:{job}").getOrCreate()
    report = launch(spark, job, *args)
    print(json.dumps({"job": report.job, "succeeded": report.succeeded, "seconds": report.seconds}))
    if report.error:
        traceback.print_exception(RuntimeError(report.error), file=sys.stderr)
    return 0 if report.succeeded else 1


if __name__ == "__main__":
    sys.exit(main())
