"""Replace a dataset as a whole, so that its readers always have a complete version.

Spark's overwrite mode deletes earlier output before it writes, and a run that fails then leaves nothing. Here every run
writes a version of its own below the target, and one record publishes it when it is complete:

* ``<target>/_versions/<name>/`` holds the files of a version, in any format;
* ``<target>/_published/`` lists the versions in order; the last one is current.

A run may read the version that it replaces. Versions that are no longer current stay, for readers that still use them;
:func:`superseded_outputs` names them for clean-up.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from colflow.sinks.records import append_record, read_records

_RECORD = "number bigint, name string"


def _published(spark: SparkSession, target: str) -> list[tuple[int, str]]:
    """Number and name of the versions of ``target``, in order: one row per completed run."""
    return sorted(map(tuple, read_records(spark, f"{target.rstrip('/')}/_published", _RECORD).collect()))


def _folder(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/_versions/{name}"


def replace_output(spark: SparkSession, target: str, write: Callable[[str], object]) -> str:
    """Call ``write`` with a new folder and make what it writes there the current version of ``target``.

    If ``write`` fails, or the run is stopped at any moment, the version before stays current. Returns the new folder.
    """
    name = uuid.uuid4().hex
    write(_folder(target, name))
    earlier = _published(spark, target)
    append_record(spark, f"{target.rstrip('/')}/_published", (earlier[-1][0] + 1 if earlier else 1, name), _RECORD)
    return _folder(target, name)


def current_output(spark: SparkSession, target: str) -> str:
    """The folder of the last complete version, to be read by any tool."""
    versions = _published(spark, target)
    if not versions:
        raise FileNotFoundError(f"no run has completed an output at {target}")
    return _folder(target, versions[-1][1])


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The current version of a Parquet dataset."""
    return spark.read.parquet(current_output(spark, target))


def superseded_outputs(spark: SparkSession, target: str) -> list[str]:
    """Folders of the versions before the current one, oldest first."""
    return [_folder(target, name) for _, name in _published(spark, target)[:-1]]
