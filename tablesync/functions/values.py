"""Typed reading of untidy JSON documents, as column expressions.

Documents arrive from document stores and vendor APIs with values in several spellings: extended
JSON wrappers (``{"$oid": "a1"}``, ``{"$numberLong": "9"}``), whole numbers written as ``7.0``,
and numbers written as text.  ``conform`` parses a JSON text column against a declared schema,
reading every leaf's raw text and JSON type first and converting it with explicit rules, so that a
value that does not fit is reported instead of silently nulled.  Everything stays in the JVM: the
conversions are plain Spark SQL expressions and higher-order functions.

Conversion rules:

* bigint: an integer, a whole-valued number such as ``7.0`` or ``1e3``, or the text of an integer;
* double: any number or numeric text;
* string: any scalar as its text; ``{"$oid": x}`` becomes ``x``, ``{"$numberLong": "n"}`` ``n``;
* boolean: only ``true`` or ``false``, not their text;
* ``{"$numberLong": "n"}`` stands for ``n`` wherever a number is expected;
* structs and arrays: only an object or an array;
* unknown fields are dropped and missing ones are null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from tablesync.schemas import struct_type

INTEGER_TEXT = r"^-?[0-9]+$"
WHOLE_DECIMAL_TEXT = r"^-?[0-9]+\.0*$"
EXPONENT_TEXT = r"^-?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+$"


def parse_typed(text: Column) -> Column:
    """The text as a variant, which knows its JSON types; null if it is not JSON.

    Of a repeated key the last value counts.  Spark takes that from a setting of the session alone.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(text)


def is_object(text: Column, typed: Column) -> Column:
    """True when the text is a JSON object (not an array, scalar or malformed text)."""
    return F.coalesce(typed.isNotNull() & text.rlike(r"^\s*\{"), F.lit(False))


def _long_of(u: Column) -> Column:
    whole = F.regexp_extract(u, r"^(-?[0-9]+)(\.0*)?$", 1)
    exact = u.try_cast("decimal(38,18)")
    return (
        F.when(whole != "", whole.try_cast("bigint"))
        .when(
            u.rlike(EXPONENT_TEXT) & (exact == F.floor(exact)), exact.try_cast("bigint"),
        )
    )


def to_long(raw: Column) -> Column:
    """bigint from raw JSON text; null when it is absent or does not convert."""
    wrapped = F.get_json_object(raw, "$['$numberLong']")
    return F.when(raw.startswith("{"), _long_of(wrapped)).otherwise(_long_of(raw))


def _wrapped(raw: Column, *names: str) -> Column:
    """The value inside an extended-JSON wrapper such as ``{"$oid": x}``."""
    return F.coalesce(*[F.get_json_object(raw, f"$['{n}']") for n in names])


def _double_of(u: Column) -> Column:
    return F.when(u.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), u.try_cast("double"))


@dataclass
class Conformed:
    """A converted value and the paths of the fields that failed to convert."""

    value: Column
    errors: Column


def _convert_leaf(raw: Column, kind: Column, dtype: DataType) -> tuple[Column, Column]:
    """(value, bad) for one leaf: its raw text, and its JSON type as ``schema_of_variant`` names it."""
    is_text, is_object = kind == "STRING", kind.startswith("OBJECT")
    if isinstance(dtype, LongType):
        value = F.when(is_text, F.when(raw.rlike(INTEGER_TEXT), raw.try_cast("bigint"))).otherwise(to_long(raw))
    elif isinstance(dtype, DoubleType):
        value = _double_of(F.when(is_object, _wrapped(raw, "$numberLong")).otherwise(raw))
    elif isinstance(dtype, BooleanType):
        value = F.when(kind == "BOOLEAN", raw == "true")
    elif isinstance(dtype, DateType):
        value = F.when(is_text, F.try_to_timestamp(raw, F.lit("yyyy-MM-dd")).cast("date"))
    elif isinstance(dtype, StringType):
        value = F.when(is_object, _wrapped(raw, "$oid", "$numberLong")).when(~kind.startswith("ARRAY"), raw)
    else:
        raise TypeError(f"no conversion for {dtype.simpleString()}")
    return value, raw.isNotNull() & value.isNull()


def text_schema(dtype: DataType) -> str:
    """The DDL of ``dtype`` with every scalar leaf read as raw JSON text."""
    if isinstance(dtype, StructType):
        return "struct<" + ",".join(f"`{f.name}`:{text_schema(f.dataType)}" for f in dtype.fields) + ">"
    if isinstance(dtype, ArrayType):
        return f"array<{text_schema(dtype.elementType)}>"
    return "string"


def _convert_parsed(parsed: Column, typed: Column, dtype: DataType, path: str) -> tuple[Column, list[tuple[str, Column]]]:
    """Convert a value read twice, with ``text_schema`` and as a variant that knows its JSON types:
    (value, [(path, bad flag), ...]).  A struct or an array must be one in the document, too."""
    kind = F.schema_of_variant(typed)
    present = F.coalesce(kind != "VOID", F.lit(False))
    if isinstance(dtype, StructType):
        fields, checks = [], [(path, present & ~kind.startswith("OBJECT"))]
        for f in dtype.fields:
            inner = F.try_variant_get(typed, f"$['{f.name}']", "variant")
            v, c = _convert_parsed(parsed.getField(f.name), inner, f.dataType, f"{path}.{f.name}".lstrip("."))
            fields.append(v.alias(f.name))
            checks.extend(c)
        return F.when(parsed.isNotNull(), F.struct(*fields)), checks
    if isinstance(dtype, ArrayType):
        elem = dtype.elementType

        def one(x: Column, t: Column) -> Column:
            v, c = _convert_parsed(x, t, elem, f"{path}[]")
            flag = F.lit(False)
            for _, b in c:
                flag = flag | F.coalesce(b, F.lit(False))
            return F.struct(v.alias("v"), flag.alias("bad"))

        of_type = F.array().cast(f"array<{text_schema(elem)}>")
        converted = F.zip_with(F.coalesce(parsed, of_type), F.try_variant_get(typed, "$", "array<variant>"), one)
        value = F.when(parsed.isNotNull(), F.transform(converted, lambda e: e.getField("v")))
        bad = F.coalesce(F.exists(converted, lambda e: e.getField("bad")), F.lit(False))
        return value, [(path, bad | (present & ~kind.startswith("ARRAY")))]
    v, b = _convert_leaf(parsed, kind, dtype)
    return v, [(path, b)]


def conform_frame(df: DataFrame, text_col: str, schema: str | StructType, keep: Sequence[str] = (),
                  errors_col: str = "_errors", flags: Mapping[str, str] | None = None) -> DataFrame:
    """Parse a JSON text column against a declared schema, one column per top-level field.

    The text is parsed twice, for the raw text of every leaf and for its JSON type; conversions
    then run over those parsed columns in a second projection, so none re-parses the document.  The
    ``errors_col`` array names every field whose value did not convert, ``$`` when the text is
    not a JSON object.  Unknown fields are dropped and missing ones are null.  ``flags`` names
    further columns that say whether a field is there and not null, and under ``$`` whether the text is an object.
    """
    dtype = struct_type(schema) if isinstance(schema, str) else schema
    parsed = df.select(
        *keep,
        F.from_json(F.col(text_col), text_schema(dtype)).alias("_parsed"),
        parse_typed(F.col(text_col)).alias("_typed"),
        F.col(text_col).alias("_text"),
    ).withColumn("_is_object", is_object(F.col("_text"), F.col("_typed")))
    cols, checks = [], []
    for f in dtype.fields:
        typed = F.try_variant_get("_typed", f"$['{f.name}']", "variant")
        v, c = _convert_parsed(F.col("_parsed").getField(f.name), typed, f.dataType, f.name)
        cols.append(v.alias(f.name))
        checks.extend(c)
    errors = F.array_compact(F.array(
        F.when(~F.col("_is_object"), F.lit("$")),
        *[F.when(F.col("_is_object") & b, F.lit(p)) for p, b in checks],
    ))
    there = [(F.col("_is_object") if f == "$" else F.col("_parsed").getField(f).isNotNull()).alias(c) for c, f in (flags or {}).items()]
    return parsed.select(*keep, *cols, errors.alias(errors_col), *there)


def conform(text: Column, schema: str | StructType) -> Conformed:
    """Column form of ``conform_frame`` for nested values; the text is parsed once for all fields."""
    dtype = struct_type(schema) if isinstance(schema, str) else schema

    def convert(read: Column) -> Column:
        value, checks = _convert_parsed(read["parsed"], read["typed"], dtype, "")
        errors = F.array_compact(F.array(*[F.when(b, F.lit(p or "$")) for p, b in checks]))
        return F.struct(F.when(read["is_object"], value).alias("value"), errors.alias("errors"))

    typed = parse_typed(text)
    parsed = F.struct(F.from_json(text, text_schema(dtype)).alias("parsed"), typed.alias("typed"), is_object(text, typed).alias("is_object"))
    both = F.transform(F.array(parsed), convert)[0]
    return Conformed(both["value"], both["errors"])
