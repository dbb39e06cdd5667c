"""Text formatting expressions for delimited exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(c: Column, dtype: T.DataType | None = None) -> Column:
    """Render a value as plain text: integers in decimal, decimals with their declared scale."""
    if isinstance(dtype, T.DecimalType):
        # format_number would add grouping; a plain cast keeps the declared scale and no exponent.
        return c.cast(dtype).cast("string")
    return c.cast("string")


def join_fields(cols: Sequence[Column], sep: str = ",", null_as: str = "") -> Column:
    """Join fields with ``sep`` without quoting or escaping; a null field becomes ``null_as``.

    ``concat_ws`` drops null arguments, which would shift later fields, so nulls are replaced first.
    """
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit(null_as)) for c in cols])
