"""The history of payout records over repeated deliveries, with the days on which each version was valid.

The stored state is one folder of distinct records per delivery day. Merging a day replaces its own folder and nothing
else, so days may come twice or in any order. Periods follow from the days on which a record's id was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colflow.schemas import PAYOUT_RECORD_FIELDS
from colflow.sinks.parquet import write_parquet

_DELIVERED = ", ".join(f"{f} string" for f in PAYOUT_RECORD_FIELDS) + ", delivered date"


def merge_deliveries(deliveries: DataFrame, table: str) -> None:
    """Merge whole days of records (the payout fields and the date ``delivered``) into the history at ``table``."""
    days = deliveries.select(*PAYOUT_RECORD_FIELDS, "delivered").distinct().hint("rebalance", "delivered")
    write_parquet(days, table, partition_by=["delivered"], replace_written_partitions_only=True)


def record_history(spark: SparkSession, table: str) -> DataFrame:
    """A row per version of a record and unbroken period: the payout fields, ``valid_from`` and ``valid_to``.

    A version is a distinct combination of all fields. It is valid from a day that delivers it until the next day that
    delivers its ``gid`` without it; ``valid_to`` is that day, or null if there is none. Several versions delivered on
    one day are valid side by side.
    """
    rows = spark.read.schema(_DELIVERED).parquet(table)
    of_gid = Window.partitionBy("gid").orderBy(F.unix_date("delivered"))
    of_version = Window.partitionBy(*PAYOUT_RECORD_FIELDS).orderBy("delivered")
    # A version delivered on every delivery day of its gid keeps the same distance between the two counts.
    numbered = rows.withColumns(
        {
            "_next": F.min("delivered").over(of_gid.rangeBetween(1, Window.unboundedFollowing)),
            "_period": F.dense_rank().over(of_gid) - F.row_number().over(of_version),
        }
    )
    periods = numbered.groupBy(*PAYOUT_RECORD_FIELDS, "_period").agg(F.min("delivered").alias("valid_from"), F.max_by("_next", "delivered").alias("valid_to"))
    return periods.drop("_period")
