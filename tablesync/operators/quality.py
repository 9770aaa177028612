"""Data-quality checks: error budgets, the empty-extract guard and replica health.

Checks that decide whether a load may proceed return small per-night or per-table frames; only
those aggregates ever reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class LoadRefused(RuntimeError):
    """A load was refused by a quality check; the target and watermark stay as they were."""


def bad_rows_flag(df: DataFrame, required: Sequence[str], errors_col: str | None = None) -> Column:
    """True for a row with a null required field, or with conversion errors."""
    flag = F.lit(False)
    for c in required:
        flag = flag | F.col(c).isNull()
    if errors_col:
        flag = flag | (F.size(errors_col) > 0)
    return flag


def night_budget(df: DataFrame, bad: Column, budget: int, night: str = "extracted_at") -> DataFrame:
    """Per night: total rows, bad rows and whether the night is within its error budget."""
    return df.groupBy(night).agg(
        F.count(F.lit(1)).alias("total_docs"),
        F.count_if(bad).alias("bad_docs"),
    ).select(night, "total_docs", "bad_docs", F.lit(budget).cast("bigint").alias("budget"),
             (F.col("bad_docs") <= F.lit(budget)).alias("passed"))


def passing_nights(df: DataFrame, bad: Column, budget: int, night: str = "extracted_at") -> DataFrame:
    """Rows of the nights that are within budget; nights above it load nothing.

    The failed nights, at most one short row per night, are sent to the rows: dealing the rows out by
    night would shuffle all of them, and into no more tasks than there are nights.
    """
    failed = night_budget(df, bad, budget, night).where(~F.col("passed")).select(night)
    return df.join(F.broadcast(failed), on=night, how="left_anti")


def enforce_error_budget(df: DataFrame, bad: Column, max_bad: int) -> DataFrame:
    """Skip up to ``max_bad`` bad rows and refuse the load above that."""
    n_bad = df.where(bad).count()
    if n_bad > max_bad:
        raise LoadRefused(f"{n_bad} bad rows exceed the budget of {max_bad}")
    return df.where(~bad)


def require_rows(df: DataFrame, what: str = "extract") -> DataFrame:
    """Refuse an empty extract."""
    if df.isEmpty():
        raise LoadRefused(f"empty {what}")
    return df


def replica_health(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``GOOD`` when the source holds no more rows than the replica, else ``BAD``.

    ``pairs`` maps a table name to (source rows, replica rows); both are counted where they lie,
    and only one row per table comes back.
    """
    parts = []
    for name, (source, replica) in pairs.items():
        s = source.agg(F.count(F.lit(1)).alias("source_count"))
        r = replica.agg(F.count(F.lit(1)).alias("replica_count"))
        parts.append(s.crossJoin(r).select(F.lit(name).alias("table_name"), "source_count", "replica_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(
        "health", F.when(F.col("source_count") <= F.col("replica_count"), F.lit("GOOD")).otherwise(F.lit("BAD"))
    )


def table_drift(table: DataFrame, rebuilt: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ between a maintained table and its full rebuild, repeats counted.

    ``drift`` is ``missing`` when only the rebuild has the key, ``extra`` when only the table has
    it, else ``changed``.  Both sides are counted by whole row before they meet, so one shuffle
    of distinct rows compares them.
    """
    columns = rebuilt.columns
    sides = table.select(*columns, F.lit(1).alias("_view"), F.lit(0).alias("_new")).unionByName(
        rebuilt.select(*columns, F.lit(0).alias("_view"), F.lit(1).alias("_new"))
    )
    rows = sides.groupBy(*columns).agg(F.sum("_view").alias("_view"), F.sum("_new").alias("_new"))
    keys = rows.groupBy(key).agg(
        F.sum("_view").alias("view_rows"), F.sum("_new").alias("rebuilt_rows"), F.bool_or(F.col("_view") != F.col("_new")).alias("_differs"),
    )
    drift = F.when(F.col("view_rows") == 0, "missing").when(F.col("rebuilt_rows") == 0, "extra").otherwise("changed")
    return keys.where("_differs").select(key, drift.alias("drift"), "view_rows", "rebuilt_rows")
