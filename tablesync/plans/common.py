"""Shared pieces of the dataset jobs: nightly loads, latest-version reconstruction and publishing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.merge import replay_upserts
from tablesync.operators.quality import bad_rows_flag, passing_nights
from tablesync.session import scratch_dir
from tablesync.sinks import publish_table, table_name

NIGHT = "extracted_at"


def nightly_upserts(extracts: DataFrame, keys: Sequence[str], required: Sequence[str] = (),
                    budget: int = 0, night: str = NIGHT) -> DataFrame:
    """The table left by keyed upserts of every landed night, in ascending order.

    A night with more bad rows (null required fields) than ``budget`` loads nothing; within
    budget its bad rows are skipped.  The result keeps the ``night`` column.
    """
    if required:
        bad = bad_rows_flag(extracts, required)
        extracts = passing_nights(extracts, bad, budget, night).where(~bad)
    return replay_upserts(extracts, keys, night)


def latest_version(df: DataFrame, key: str, order: Sequence[str] = (), night: str = NIGHT) -> DataFrame:
    """One row per key: the row of its greatest ``night``, then greatest ``order`` columns.

    Copies of a row collapse; nulls order lowest.  This is a single aggregate of
    ``max(struct(...))``, combined map-side, so a key with many versions costs no more than one
    row per partition in the shuffle.
    """
    others = [c for c in df.columns if c not in (key, night, *order)]
    best = F.max(F.struct(night, *order, *others)).alias("_best")
    cols = [c for c in df.columns]
    return df.groupBy(key).agg(best).select(key, "_best.*").select(*cols)


def publish(df: DataFrame, name: str) -> DataFrame:
    """Publish a job result as a catalog table in a fresh folder and return the published table.

    The result is written completely before the table points at it.
    """
    spark = df.sparkSession
    table = table_name(name)
    publish_table(df, table, scratch_dir(spark, name))
    return spark.table(table)
