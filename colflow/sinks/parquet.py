"""Parquet sinks with explicit file layout.

:class:`ParquetLayout` names the writer settings that shape files: codec, row-group size, page sizes
and dictionary encoding. :data:`PLAIN_LAYOUT` is the platform's file layout for record tables:
uncompressed, 128 MiB row groups, 5 MiB data and dictionary pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from colflow.sinks.guard import refuse_overwrite_of_input

MIB = 1024 * 1024


@dataclass(frozen=True)
class ParquetLayout:
    compression: str = "snappy"
    row_group_bytes: int | None = None
    page_bytes: int | None = None
    dictionary_page_bytes: int | None = None
    dictionary: bool | None = None
    #: Columns with a Bloom filter per row group, sized by the number of their distinct values.
    bloom_filters: tuple[str, ...] = ()

    def options(self) -> dict[str, str]:
        opts = {"compression": self.compression}
        if self.row_group_bytes is not None:
            opts["parquet.block.size"] = str(self.row_group_bytes)
        if self.page_bytes is not None:
            opts["parquet.page.size"] = str(self.page_bytes)
        if self.dictionary_page_bytes is not None:
            opts["parquet.dictionary.page.size"] = str(self.dictionary_page_bytes)
        if self.dictionary is not None:
            opts["parquet.enable.dictionary"] = str(self.dictionary).lower()
        for column in self.bloom_filters:
            opts[f"parquet.bloom.filter.enabled#{column}"] = "true"
        if self.bloom_filters:
            opts["parquet.bloom.filter.adaptive.enabled"] = "true"
        return opts


# Uncompressed, 128 MiB row groups, 5 MiB data and dictionary pages.
PLAIN_LAYOUT = ParquetLayout(
    compression="none", row_group_bytes=128 * MIB, page_bytes=5 * MIB, dictionary_page_bytes=5 * MIB
)
DEFAULT_LAYOUT = ParquetLayout()


def write_parquet(
    df: DataFrame,
    path: str,
    layout: ParquetLayout = DEFAULT_LAYOUT,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    replace_written_partitions_only: bool = False,
) -> None:
    """Write ``df`` as Parquet under ``path`` with the given layout.

    Overwrite mode replaces earlier output after checking that ``path`` is not an input of ``df``.
    With ``replace_written_partitions_only`` a partitioned overwrite replaces only the partition
    folders this write produces and leaves the others in place.
    """
    if mode == "overwrite":
        refuse_overwrite_of_input(df, path)
    writer = df.write.mode(mode).options(**layout.options())
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if replace_written_partitions_only:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
