"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A group is sorted in so many parts, so that one task never holds a whole hot group.
PARTS = 64


def numbered(df: DataFrame, group: list[str], order: list[str], name: str, parts: int = PARTS) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each ``group``, the same on every run.

    Rows are dealt into ``parts`` by a hash of ``order``, sorted within their part, and moved up
    by the sizes of the parts before theirs.  Rows equal in every ``order`` column are
    interchangeable.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int")
    rows = df.withColumn("_part", part)
    sizes = rows.groupBy(*group, "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *[F.col(c).alias(f"_{c}") for c in group], F.col("_part").alias("_of"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
    )
    same: Column = F.col("_part") == F.col("_of")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    within = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(*order))
    return (
        rows.withColumn("_within", within).join(starts, same)
        .withColumn(name, F.col("_start") + F.col("_within") - 1)
        .drop("_part", "_of", "_start", "_within", *[f"_{c}" for c in group])
    )
