"""Null guards that make a job fail on a row that breaks a declared schema.

``required(c, name, dtype)`` evaluates to ``c`` but raises an error naming the field when ``c`` is
null. Because the last branch is a non-null literal, Spark types the result as non-nullable, so a
Parquet writer marks the column ``required``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PLACEHOLDER = {
    T.StringType: "",
    T.IntegerType: 0,
    T.LongType: 0,
    T.ShortType: 0,
    T.ByteType: 0,
    T.DoubleType: 0.0,
    T.FloatType: 0.0,
    T.BooleanType: False,
}


def _placeholder(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DecimalType):
        return F.lit(0).cast(dtype)
    for cls, value in _PLACEHOLDER.items():
        if isinstance(dtype, cls):
            return F.lit(value).cast(dtype)
    raise TypeError(f"no required-guard placeholder for {dtype.simpleString()}")


def required(c: Column, name: str, dtype: T.DataType, message: Column | None = None) -> Column:
    """``c``, typed non-nullable; a null raises an error that names ``name`` (or ``message``)."""
    msg = message if message is not None else F.lit(f"null value in required field '{name}'")
    return F.coalesce(c.cast(dtype), F.raise_error(msg).cast(dtype), _placeholder(dtype))


def first_null(named: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first column in ``named`` that is null, or null when none is."""
    expr = F.lit(None).cast("string")
    for name, c in reversed(list(named)):
        expr = F.when(c.isNull(), F.lit(name)).otherwise(expr)
    return expr
