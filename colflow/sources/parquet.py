"""Parquet readers: whole datasets, one partition, a requested schema, path lists, and tolerant scans."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_parquet(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | str | None = None) -> DataFrame:
    """Parallel scan with the schema from the file footers (or ``schema`` when given)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*([path] if isinstance(path, str) else list(path)))


def scan_parquet_partition(spark: SparkSession, root: str, **partition: str) -> DataFrame:
    """Read only the Hive-style folder ``root/k1=v1/k2=v2...`` of a partitioned table.

    Only that folder is listed and read. Partition values come back as strings (``ds=2019-04-15``
    would otherwise be inferred as a date), as columns after the file's own columns.
    """
    leaf = root.rstrip("/") + "/" + "/".join(f"{k}={v}" for k, v in partition.items())
    file_schema = spark.read.parquet(leaf).schema
    schema = T.StructType(
        [f for f in file_schema.fields if f.name not in partition]
        + [T.StructField(k, T.StringType(), True) for k in partition]
    )
    return spark.read.schema(schema).option("basePath", root).parquet(leaf)


def scan_parquet_with_schema(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read under a requested schema: in each file, columns bind by exact name, in the requested order.

    A requested column absent from a file reads as null for that file's rows; columns not requested
    are never read. ``df.columns`` reports the requested names, also when there are no rows. A session's
    Parquet reads match names in any case unless ``spark.sql.caseSensitive`` is set, and fail on a file that
    holds two spellings. So the scan is planned in a session of its own that has it set, and
    handed over as a view. :func:`case_variants` names the files where only the case differs.
    """
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    view = f"exact_names_{uuid.uuid4().hex}"
    exact.read.schema(schema).parquet(path).createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase', 'global_temp')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def case_variants(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """``path, requested, stored``: columns that a file holds in another case than requested, and not as requested too.

    Reads only footers, in tasks. Unreadable files have no row.
    """
    names = schema.names if isinstance(schema, T.StructType) else spark.createDataFrame([], schema).columns
    open_fs = file_opener()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas as pd
        import pyarrow as pa
        import pyarrow.parquet as pq

        for pdf in batches:
            found = []
            for p in pdf["path"]:
                filesystem, inner = open_fs(p)
                try:
                    with filesystem.open_input_file(inner) as f:
                        stored = pq.ParquetFile(f).schema_arrow.names
                except (OSError, pa.ArrowException):
                    continue
                found += [(p, n, s) for n in names if n not in stored for s in stored if s.lower() == n.lower()]
            yield pd.DataFrame(found, columns=["path", "requested", "stored"])

    return list_files(spark, path).mapInPandas(run, "path string, requested string, stored string")


def column_report(df: DataFrame) -> str:
    """Comma-joined top-level column names of a dataset, taken from its schema."""
    return ",".join(df.columns)


def scan_parquet_files(
    spark: SparkSession,
    paths: Sequence[str | Sequence[str]],
    schema: T.StructType | None = None,
    base_path: str | None = None,
) -> DataFrame:
    """Concatenate the rows of every entry of ``paths``, duplicates kept (``UNION ALL``).

    An entry is a file, a folder or a list of them. Entries are read separately and unioned by name,
    so a file named by two entries contributes its rows twice. With ``base_path``, partition folders
    below it (``ds=...``) become columns, typed by ``schema`` when it declares them.
    """
    parts = []
    for entry in paths:
        group = [entry] if isinstance(entry, str) else list(entry)
        reader = spark.read if schema is None else spark.read.schema(schema)
        if base_path:
            reader = reader.option("basePath", base_path)
        parts.append(reader.parquet(*group))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def scan_parquet_tolerant(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the rows of every readable Parquet file under ``path``; unreadable files add no rows."""
    return spark.read.schema(schema).option("ignoreCorruptFiles", "true").parquet(path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` of every Parquet file below ``path``; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return files.load(path).select("path")


def partition_value(path: Column, name: str) -> Column:
    """The value that a file's ``<name>=<value>`` folder stands for; folder names escape some characters and nulls."""
    folder = F.regexp_extract(path, f"/{name}=([^/]+)/", 1)
    return F.when(folder != "__HIVE_DEFAULT_PARTITION__", F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B"))))


def file_opener():
    """A function, self-contained for workers, from a listed path to its file system and the file's path there."""

    def open_fs(path: str):
        from urllib.parse import quote

        from pyarrow import fs

        if path.startswith(("/", "file:")):  # Spark lists paths unescaped
            return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
        return fs.FileSystem.from_uri(quote(path, safe=":/@"))

    return open_fs


def _footer_check():
    """pandas batch function: check each listed file's Parquet magic bytes."""
    open_fs = file_opener()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas as pd

        for pdf in batches:
            problems = []
            for p in pdf["path"]:
                problem = None
                try:
                    filesystem, inner = open_fs(p)
                    size = filesystem.get_file_info(inner).size or 0
                    if size < 12:
                        problem = "shorter than a Parquet file"
                    else:
                        with filesystem.open_input_file(inner) as f:
                            head = f.read_at(4, 0)
                            tail = f.read_at(4, size - 4)
                        if head != b"PAR1" or tail != b"PAR1":
                            problem = "no Parquet magic bytes"
                except OSError as exc:
                    problem = f"cannot open: {exc.__class__.__name__}"
                problems.append(problem)
            out = pd.DataFrame({"path": pdf["path"], "problem": problems})
            yield out[out["problem"].notna()]

    return run


def unreadable_parquet_files(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path`` that are not Parquet files, with the problem found (``path``, ``problem``).

    Files are listed by Spark without reading their content; each task then reads only the first and
    last four bytes of its files.
    """
    return list_files(spark, path).mapInPandas(_footer_check(), "path string, problem string")


def tolerant_read_losses(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Files whose rows :func:`scan_parquet_tolerant` doesn't return in full: ``path, stored_rows, read_rows, checksum``.

    ``stored_rows`` comes from the footer and is null if that can't be read. Damaged pages and columns
    of another type than asked for also show: ``checksum`` over the rows read makes the count read every column.
    """

    def footer_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow as pa

        one = _footer_sizes()
        for pdf in batches:
            rows = []
            for i in range(len(pdf)):
                try:
                    rows.append(int(next(one(iter([pdf.iloc[i : i + 1]])))["rows"].iloc[0]))
                except (OSError, pa.ArrowException):
                    rows.append(None)
            yield pdf.assign(stored_rows=pd.array(rows, "Int64"))

    stored = list_files(spark, path).mapInPandas(footer_rows, "path string, stored_rows bigint")
    rows = scan_parquet_tolerant(spark, path, schema)
    values = F.xxhash64(*[F.to_json(F.struct(F.col(f"`{c}`"))) for c in rows.columns])
    read = rows.select(F.url_decode(F.col("_metadata.file_path")).alias("file"), values.alias("v")).groupBy("file").agg(F.count("v").alias("n"), F.bit_xor("v").alias("checksum"))
    same = F.regexp_replace("path", "^file:/+", "/") == F.regexp_replace("file", "^file:/+", "/")
    both = stored.join(read, same, "left").select("path", "stored_rows", F.coalesce("n", F.lit(0)).alias("read_rows"), "checksum")
    return both.where("stored_rows is null or read_rows < stored_rows")


def _footer_sizes():
    """pandas batch function: uncompressed data bytes and rows from each file's footer."""
    open_fs = file_opener()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas as pd
        import pyarrow.parquet as pq

        for pdf in batches:
            sizes, stored, rows = [], [], []
            for p in pdf["path"]:
                filesystem, inner = open_fs(p)
                with filesystem.open_input_file(inner) as f:
                    md = pq.ParquetFile(f).metadata
                groups = [md.row_group(i) for i in range(md.num_row_groups)]
                sizes.append(sum(g.total_byte_size for g in groups))
                stored.append(sum(g.column(j).total_compressed_size for g in groups for j in range(g.num_columns)))
                rows.append(md.num_rows)
            yield pd.DataFrame({"path": pdf["path"], "data_bytes": sizes, "stored_bytes": stored, "rows": rows})

    return run


def parquet_file_stats(spark: SparkSession, path: str) -> DataFrame:
    """Per Parquet file under ``path``: uncompressed and stored data bytes and rows, from the footers.

    Files are listed by Spark without reading content, and each task reads only its files' footers.
    """
    return list_files(spark, path).mapInPandas(_footer_sizes(), "path string, data_bytes bigint, stored_bytes bigint, rows bigint")


def rows_that_may_match(spark: SparkSession, path: str, column: str, value: str) -> DataFrame:
    """``path, rows_stored, rows_read``: rows of each file, and of its row groups that may hold ``value`` in a text column.

    Judged by the least and greatest values in the footers, as a scan that filters by the column does. Page indexes and
    Bloom filters let a scan skip more than this.
    """
    open_fs, wanted = file_opener(), value.encode()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas as pd
        import pyarrow.parquet as pq

        def may_hold(group) -> bool:
            chunk = next((c for c in map(group.column, range(group.num_columns)) if c.path_in_schema == column), None)
            if chunk is None or chunk.statistics is None or not chunk.statistics.has_min_max:
                return chunk is not None and (chunk.statistics is None or chunk.statistics.null_count != group.num_rows)
            return chunk.statistics.min.encode() <= wanted <= chunk.statistics.max.encode()

        for pdf in batches:
            stored, read = [], []
            for p in pdf["path"]:
                filesystem, inner = open_fs(p)
                with filesystem.open_input_file(inner) as f:
                    footer = pq.ParquetFile(f).metadata
                groups = [footer.row_group(i) for i in range(footer.num_row_groups)]
                stored.append(footer.num_rows)
                read.append(sum(g.num_rows for g in groups if may_hold(g)))
            yield pd.DataFrame({"path": pdf["path"], "rows_stored": stored, "rows_read": read})

    return list_files(spark, path).mapInPandas(run, "path string, rows_stored bigint, rows_read bigint")
