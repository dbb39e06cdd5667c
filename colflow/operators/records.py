"""Record operators: projections, binding to a declared schema, and string-map records.

Binding is by exact field name. Fields declared but not supplied are null (optional fields), and a
supplied column the schema does not declare is an error, as is a null in a required field.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colflow.functions.guards import first_null, required

UNKNOWN_KEY = "unknown_key"
MISSING_KEY = "missing_key"
NULL_VALUE = "null_value"


class SchemaMismatchError(ValueError):
    """Supplied columns do not fit the declared schema."""


def project_columns(df: DataFrame, columns: Sequence[str], constants: Mapping[str, object] | None = None) -> DataFrame:
    """Pick columns by name and append constant columns."""
    cols = [F.col(c) for c in columns]
    cols += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*cols)


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns by exact name into the schema's order; absent fields become typed nulls.

    Raises :class:`SchemaMismatchError` for a column the schema does not declare, and for an absent
    field the schema declares required.
    """
    supplied = set(df.columns)
    declared = {f.name for f in schema.fields}
    unknown = [c for c in df.columns if c not in declared]
    if unknown:
        raise SchemaMismatchError(f"columns not in the declared schema: {unknown}")
    cols = []
    for f in schema.fields:
        if f.name in supplied:
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
        elif f.nullable:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            raise SchemaMismatchError(f"required field '{f.name}' is not supplied")
    return df.select(*cols)


def _require_struct(c: Column, name: str, st: T.StructType) -> Column:
    fields = []
    for f in st.fields:
        sub = c.getField(f.name)
        msg = F.when(c.isNull(), F.lit(f"null value in required field '{name}'")).otherwise(
            F.lit(f"null value in required field '{name}.{f.name}'")
        )
        if isinstance(f.dataType, T.StructType):
            fields.append(_require_struct(sub, f"{name}.{f.name}", f.dataType).alias(f.name))
        else:
            fields.append(required(sub, f"{name}.{f.name}", f.dataType, msg).alias(f.name))
    return F.struct(*fields)


def enforce_required(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s fields, failing on a null in any non-nullable field (nested ones included).

    The result's non-nullable fields are typed non-nullable, so a Parquet writer marks them
    ``required``; the error names the field (``group``, ``group.field``).
    """
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StructType) and not f.nullable:
            cols.append(_require_struct(c, f.name, f.dataType).alias(f.name))
        elif not f.nullable:
            cols.append(required(c, f.name, f.dataType).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def null_field_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, Column]]:
    """``(dotted name, column)`` for every required field, parents before their children."""
    out: list[tuple[str, Column]] = []
    for f in schema.fields:
        name = f"{prefix}{f.name}"
        col = F.col(name)
        if not f.nullable:
            out.append((name, col))
        if isinstance(f.dataType, T.StructType):
            out.extend(null_field_paths(f.dataType, name + "."))
    return out


def first_null_required(schema: T.StructType, skip: Sequence[str] = ()) -> Column:
    """Name of the first null required field in schema order (a null group before its fields)."""
    return first_null([(n, c) for n, c in null_field_paths(schema) if n not in skip])


# ---------------------------------------------------------------------------------------------
# String-map records


def map_record_reason(m: str | Column, fields: Sequence[str]) -> Column:
    """Why map ``m`` does not fit ``fields``: ``unknown_key``, ``missing_key``, ``null_value`` or null.

    Keys compare as exact strings; entry order does not matter.
    """
    mc = F.col(m) if isinstance(m, str) else m
    declared = F.array(*[F.lit(f) for f in fields])
    keys = F.map_keys(mc)
    unknown = F.exists(keys, lambda k: ~F.array_contains(declared, k))
    missing = F.exists(declared, lambda d: ~F.array_contains(keys, d))
    has_null = F.exists(F.map_values(mc), lambda v: v.isNull())
    return (
        F.when(mc.isNull(), F.lit(MISSING_KEY))
        .when(unknown, F.lit(UNKNOWN_KEY))
        .when(missing, F.lit(MISSING_KEY))
        .when(has_null, F.lit(NULL_VALUE))
        .otherwise(F.lit(None).cast("string"))
    )


def map_record_problem(m: str | Column, fields: Sequence[str]) -> Column:
    """Human-readable description of the first problem of ``m``, naming the field; null if none."""
    mc = F.col(m) if isinstance(m, str) else m
    declared = F.array(*[F.lit(f) for f in fields])
    keys = F.map_keys(mc)
    unknown = F.filter(keys, lambda k: ~F.array_contains(declared, k))
    missing = F.filter(declared, lambda d: ~F.array_contains(keys, d))
    nulls = F.filter(F.map_entries(mc), lambda e: e["value"].isNull())
    reason = map_record_reason(mc, fields)
    field = (
        F.when(mc.isNull(), F.lit("<record>"))
        .when(reason == UNKNOWN_KEY, F.get(unknown, 0))
        .when(reason == MISSING_KEY, F.get(missing, 0))
        .when(reason == NULL_VALUE, F.get(nulls, 0)["key"])
    )
    return F.when(
        reason.isNotNull(),
        F.concat(F.lit("record breaks the declared schema ("), reason, F.lit("): field '"), field, F.lit("'")),
    )


def map_to_columns(m: str | Column, fields: Sequence[str], fail: bool = False) -> list[Column]:
    """One column per declared field, holding the map's value for it, as stored.

    With ``fail=True`` the columns are non-nullable and evaluating a record that does not fit the
    declared fields raises an error naming the offending field.
    """
    mc = F.col(m) if isinstance(m, str) else m
    if not fail:
        return [mc.getItem(f).alias(f) for f in fields]
    problem = map_record_problem(mc, fields)
    cols = []
    for f in fields:
        checked = F.when(problem.isNull(), mc.getItem(f)).otherwise(F.raise_error(problem).cast("string"))
        cols.append(required(checked, f, T.StringType()).alias(f))
    return cols
