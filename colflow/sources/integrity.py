"""Find damaged Parquet files by decoding every value they hold.

A footer can be intact while a page isn't, and a tolerant read then loses rows without a word. The check decodes
every column of every row group in tasks, compares page checksums where a file has them, and reports what it finds
instead of failing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colflow.sinks.guard import qualified
from colflow.sources.parquet import file_opener, partition_value

_GROUP = "path string, row_group int, rows_stored bigint"
#: Rows decoded at once, and bytes of a column read ahead: memory doesn't grow with the row group.
_ROWS, _READ_AHEAD = 8192, 1 << 20


def _children(open_fs, recursive: bool):
    """pandas batch function: files and folders in each folder; hidden ones, which no scan reads, are left out."""

    def hidden(name: str) -> bool:
        return name.startswith(".") or name.startswith("_") and "=" not in name

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas as pd
        from pyarrow import fs

        for pdf in batches:
            for path in pdf["path"]:
                filesystem, inner = open_fs(path)
                inner = inner.rstrip("/")
                found = filesystem.get_file_info(fs.FileSelector(inner, recursive=recursive))
                below = [(path.rstrip("/") + i.path[len(inner) :], i) for i in found if not any(map(hidden, i.path[len(inner) + 1 :].split("/")))]
                yield pd.DataFrame({"path": [p for p, _ in below], "folder": [not i.is_file for _, i in below]})

    return run


def _data_files(spark: SparkSession, path: str, tasks: int) -> DataFrame:
    """``path`` of every data file below a folder, listed in tasks. Unlike a scan's own list it has empty files too."""
    open_fs = file_opener()
    root = spark.createDataFrame([(qualified(spark, path),)], "path string")
    top = root.mapInPandas(_children(open_fs, False), "path string, folder boolean")
    deeper = top.where("folder").select("path").repartition(tasks).mapInPandas(_children(open_fs, True), "path string, folder boolean")
    return top.unionByName(deeper).where("not folder").select("path")


def _row_groups(open_fs):
    """pandas batch function: a row per row group, or one with the problem if the footer can't be read."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow as pa
        import pyarrow.parquet as pq

        for pdf in batches:
            found = []
            for path in pdf["path"]:
                filesystem, inner = open_fs(path)
                try:
                    with filesystem.open_input_file(inner) as f:
                        footer = pq.ParquetFile(f).metadata
                    found += [(path, i, footer.row_group(i).num_rows, None) for i in range(footer.num_row_groups)] or [(path, None, 0, None)]
                except (OSError, pa.ArrowException) as exc:
                    found.append((path, None, None, f"footer: {exc}"))
            out = pd.DataFrame(found, columns=["path", "row_group", "rows_stored", "problem"])
            yield out.astype({"row_group": "Int32", "rows_stored": "Int64"})

    return run


def _decode(open_fs):
    """pandas batch function: add ``rows_read`` and ``problem`` to row groups by decoding them column by column."""

    def leading_rows(file, group: int, column: str) -> tuple[int, str | None]:
        import pyarrow as pa

        rows = 0
        try:
            for batch in file.iter_batches(_ROWS, row_groups=[group], columns=[column]):
                batch.validate(full=True)
                rows += batch.num_rows
        except (OSError, ValueError, pa.ArrowException) as exc:
            return rows, f"row group {group}, column {column}: {exc}"
        return rows, None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow as pa
        import pyarrow.parquet as pq

        for pdf in batches:
            read, problems = [], []
            for path, group, stored, problem in pdf[["path", "row_group", "rows_stored", "problem"]].itertuples(index=False):
                rows = 0
                if not pd.isna(group):
                    filesystem, inner = open_fs(path)
                    try:
                        with filesystem.open_input_file(inner) as f:
                            file = pq.ParquetFile(f, buffer_size=_READ_AHEAD, page_checksum_verification=True)
                            found = [leading_rows(file, int(group), c) for c in file.schema_arrow.names]
                    except (OSError, pa.ArrowException) as exc:  # gone or changed since it was listed
                        found = [(0, f"footer: {exc}")]
                    rows = min([stored, *(n for n, _ in found)])
                    problem = next((p for _, p in found if p), None if rows == stored else f"row group {group}: values are missing")
                read.append(rows)
                problems.append(problem)
            yield pdf.assign(rows_read=read, problem=problems)[["path", "row_group", "rows_stored", "rows_read", "problem"]]

    return run


def check_parquet_files(spark: SparkSession, path: str) -> DataFrame:
    """``path, rows_stored, rows_read, problem`` for every Parquet file below the folder ``path``.

    ``rows_stored`` is what the footer declares, null if it can't be read. ``rows_read`` counts the rows of each row group
    up to the first value that can't be read. ``problem`` is null for an intact file, else the first one found.
    Row groups are dealt over tasks, so one large file is checked by many.
    """
    open_fs = file_opener()
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    groups = _data_files(spark, path, tasks).repartition(tasks).mapInPandas(_row_groups(open_fs), f"{_GROUP}, problem string").repartition(tasks)
    checked = groups.mapInPandas(_decode(open_fs), f"{_GROUP}, rows_read bigint, problem string")
    stored = F.when(F.count("rows_stored") == F.count(F.lit(1)), F.sum("rows_stored"))
    damaged = F.when(F.col("problem").isNotNull(), F.coalesce("row_group", F.lit(0)))
    return checked.groupBy("path").agg(stored.alias("rows_stored"), F.sum("rows_read").alias("rows_read"), F.min_by("problem", damaged).alias("problem"))


def partition_health(files: DataFrame, partition_col: str = "ds") -> DataFrame:
    """Sum up :func:`check_parquet_files` by partition: ``<partition_col>, rows_stored, intact, rows_read``.

    ``rows_stored`` is null if any footer of the partition can't be read.
    """
    stored = F.when(F.count("rows_stored") == F.count(F.lit(1)), F.sum("rows_stored"))
    return files.groupBy(partition_value(F.col("path"), partition_col).alias(partition_col)).agg(
        stored.alias("rows_stored"), F.bool_and(F.col("problem").isNull()).alias("intact"), F.sum("rows_read").alias("rows_read")
    )
