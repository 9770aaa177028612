"""How long each loaded row stays in its table.

A load adds the rows of one night and takes others out.  These functions say for every row of many
nights at once which later load takes it out, in the column ``_until`` (null: it stays).  Rows
without one are the table after the last load; the number of rows after any load in between is a
count over the same column.  So a load that was missed for months and one that runs every night
use the same code, each in one pass, and rows that an earlier run left in the table simply come in
as rows of their own night.

``night`` names the column with the load that brought a row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNTIL = "_until"


def next_load(night: str, loads: Sequence[int]) -> Column:
    """The first of the ascending ``loads`` after a row's own."""
    return F.get(F.filter(F.lit(list(loads)).cast("array<bigint>"), lambda n: n > F.col(night)), F.lit(0))


def until_replaced(rows: DataFrame, keys: Sequence[str], night: str) -> DataFrame:
    """Keyed upserts: a row goes when its key comes again.  A null key part never matches.

    Nights are looked up over distinct (key, night) pairs, so a key with many copies is combined
    before it meets one task.
    """
    keys = list(keys)
    pairs = rows.select(*keys, night).dropna(subset=keys).distinct()
    following = F.lead(night).over(Window.partitionBy(*keys).orderBy(night))
    return rows.join(pairs.select(*keys, night, following.alias(UNTIL)), [*keys, night], "left")


def until_cut(rows: DataFrame, time_col: str, night: str, cuts: Sequence[tuple[int, int | None]]) -> DataFrame:
    """Reloaded tails: each load in ``cuts`` takes out what is undated or from its cut on.

    ``cuts`` holds (load, cut) in ascending order; a load without a cut takes out undated rows only.
    """
    marks = F.arrays_zip(
        F.lit([n for n, _ in cuts]).cast("array<bigint>").alias("load"), F.lit([c for _, c in cuts]).cast("array<bigint>").alias("cut"),
    ).cast("array<struct<load:bigint,cut:bigint>>")
    time = F.col(time_col)
    hits = F.filter(marks, lambda m: (m["load"] > F.col(night)) & (time.isNull() | (time >= m["cut"])))
    return rows.withColumn(UNTIL, F.get(hits, F.lit(0))["load"])


def until_republished(rows: DataFrame, keys: Sequence[str], night: str, loads: Sequence[int]) -> DataFrame:
    """Replaced versions: as ``until_replaced``, and the next load also makes the kept rows distinct."""
    columns = [c for c in rows.columns if c != night]
    keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    copies = Window.partitionBy(*columns, F.when(keyed, F.col(night))).orderBy(night)
    marked = until_replaced(rows.withColumn("_copy", F.row_number().over(copies)), keys, night)
    spare = F.when(F.col("_copy") > 1, next_load(night, loads))
    return marked.withColumn(UNTIL, F.least(UNTIL, spare)).drop("_copy")


def compacted(rows: DataFrame, keys: Sequence[str], max_col: str, night: str) -> DataFrame:
    """Appended and compacted reports: one row per key (nulls alike) with its greatest ``max_col`` and first night."""
    both = rows.groupBy(*keys).agg(F.max(max_col).alias(max_col), F.min(night).alias(night))
    return both.withColumn(UNTIL, F.lit(None).cast("bigint"))


def net_changes(rows: DataFrame, night: str, by: Sequence[str] = (), keys: Sequence[str] = ()) -> DataFrame:
    """Per load, and per value of the columns ``by``: ``appended`` and ``removed`` rows, and how many
    distinct ``keys`` the removed ones had."""
    key = F.struct(*keys) if keys else F.lit(None)
    ends = F.explode(F.array(
        F.struct(F.col(night).alias("load"), F.lit(1).alias("appended"), F.lit(0).alias("removed")),
        F.struct(F.col(UNTIL).alias("load"), F.lit(0).alias("appended"), F.lit(1).alias("removed")),
    ))
    changes = rows.select(ends.alias("e"), *by, key.alias("key")).select("e.*", *by, "key").where("load IS NOT NULL")
    return changes.groupBy("load", *by).agg(
        F.sum("appended").alias("appended"), F.sum("removed").alias("removed"), F.count_distinct(F.when(F.col("removed") == 1, F.col("key"))).alias("keys"),
    )
