"""Reshaping operators: flattening repeated fields, decoding overloaded columns, routing and
stacking per-dimension reports, and projecting into fixed layouts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.operators.merge import union_all
from tablesync.schemas import struct_type


def flatten_repeated(df: DataFrame, array_col: str, renames: Mapping[str, str] | None = None,
                     keep: Sequence[str] | None = None) -> DataFrame:
    """One row per array element, with the parent's columns.

    A null or empty array keeps its parent row with null element columns.  ``renames`` maps
    element fields to output names; without it every element field keeps its name.
    """
    elem_type = df.schema[array_col].dataType.elementType
    if not isinstance(elem_type, StructType):
        raise TypeError(f"{array_col} is not an array of structs")
    fields = renames or {f.name: f.name for f in elem_type.fields}
    parents = list(keep) if keep is not None else [c for c in df.columns if c != array_col]
    exploded = df.select(*parents, F.explode_outer(array_col).alias("_elem"))
    return exploded.select(*parents, *[F.col("_elem").getField(src).alias(dst) for src, dst in fields.items()])


def project_to_layout(df: DataFrame, layout: str | StructType, sources: Mapping[str, Column | str] | None = None) -> DataFrame:
    """Select, rename and cast into a fixed layout.

    ``sources`` maps an output column to its expression or source column; an output column with
    no source and no input column of its name is a retired column and becomes a typed null.
    """
    schema = struct_type(layout) if isinstance(layout, str) else layout
    sources = sources or {}
    cols = []
    for f in schema.fields:
        src = sources.get(f.name, f.name if f.name in df.columns else None)
        if src is None:
            expr = F.lit(None)
        else:
            expr = F.col(src) if isinstance(src, str) else src
        cols.append(expr.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def decode_event_variants(df: DataFrame, code_col: str, labels: Mapping[int, str],
                          variants: Mapping[str, tuple[str, Sequence[int]]], passthrough: Sequence[str],
                          filler: str, label_col: str = "event_type") -> DataFrame:
    """Turn overloaded positional columns into named ones by event code, in one projection.

    ``variants`` maps an output column to (input column, codes that set it); other codes give
    ``filler``.  Rows with a code not in ``labels`` (or null) are dropped.
    """
    code = F.col(code_col)
    label = None
    for c, text in labels.items():
        label = (F.when(code == c, F.lit(text)) if label is None else label.when(code == c, F.lit(text)))
    out = [label.alias(label_col)]
    for name in passthrough:
        out.append(F.col(name))
    for name, (src, codes) in variants.items():
        out.append(F.when(code.isin(*codes), F.col(src)).otherwise(F.lit(filler)).alias(name))
    return df.where(code.isin(*labels)).select(*out)


def split_by_value(df: DataFrame, col: Column | str, routes: Mapping[object, object]) -> dict:
    """One DataFrame per route value, matching the value exactly; other values are dropped.

    ``routes`` maps a value to a function of the routed rows (or to ``None`` for identity).
    """
    c = F.col(col) if isinstance(col, str) else col
    out = {}
    for value, fn in routes.items():
        part = df.where(c == F.lit(value))
        out[value] = fn(part) if fn else part
    return out


def stack_dimension_reports(reports: Mapping[str, DataFrame], value_col: str = "dimension_value",
                            name_col: str = "dimension_name") -> DataFrame:
    """Stack per-dimension reports into (dimension name, dimension value) rows, aligning the
    remaining columns by name; the ``overview`` report has no dimension value."""
    parts = []
    for dim, df in reports.items():
        part = df.withColumn(name_col, F.lit(dim))
        if value_col not in part.columns:
            part = part.withColumn(value_col, F.lit(None).cast("string"))
        parts.append(part)
    return reduce_union(parts)


def reduce_union(parts: Sequence[DataFrame]) -> DataFrame:
    from functools import reduce

    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort (a range-partitioned global sort)."""
    return df.orderBy(*[F.col(k).asc() for k in keys])


__all__ = [
    "decode_event_variants",
    "flatten_repeated",
    "project_to_layout",
    "reduce_union",
    "sort_rows",
    "split_by_value",
    "stack_dimension_reports",
    "union_all",
]
