"""Incremental upkeep of the derived order-line table.

Each night joins only lines changed since the table's own bookmarks, its greatest creation and
update time less a look-back, and replaces those lines.  What a night takes over thus depends on
the table that the night before left.  Still, many nights need no loop over tables: with any
guess of all bookmarks, one pass over a few narrow columns tells when each line was replaced, and
so what the bookmarks really were.  They are right at least up to the first night where guess and
finding differ, so the pass is repeated with what it found until nothing changes, mostly
two or three times.  Wide rows are joined once, when all bookmarks are known.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync import schemas
from tablesync.operators.audit import high_water_marks
from tablesync.operators.joins import BOM_COLUMNS, LINE_COLUMNS, ORDER_LINE_VIEW, changed_after, to_view_layout
from tablesync.operators.lifetimes import UNTIL, until_replaced
from tablesync.operators.loads import NIGHT, KeyedUpsert, watermark_after
from tablesync.operators.quality import bad_rows_flag, passing_nights, table_drift
from tablesync.plans import orders
from tablesync.plans.ledger import warehouse_of
from tablesync.session import scratch_dir
from tablesync.sinks.lasting import PART, LastingTable

#: How far before its bookmarks a refresh looks back, in epoch milliseconds.
LOOKBACK_MS = 100
TIMES = ("createdat", "updatedat")


class Marks(NamedTuple):
    """The table's greatest times as a night begins; ``rows`` is 0 if it is empty, which joins everything."""

    created: int | None
    updated: int | None
    rows: int


class Span(NamedTuple):
    """Rows that one night took over and another replaced: how many, and their greatest times."""

    night: int
    until: int | None
    created: int | None
    updated: int | None
    rows: int


def versions(extracts: DataFrame, key: str, required: Sequence[str], since: int) -> DataFrame:
    """Every landed version of a keyed table that was current after ``since``, with the night it was replaced."""
    bad = bad_rows_flag(extracts, list(required))
    spans = until_replaced(passing_nights(extracts, bad, 0).where(~bad), [key], NIGHT)
    return spans.where(F.col(UNTIL).isNull() | (F.col(UNTIL) > since))


def joined_versions(lines: DataFrame, boms: DataFrame) -> DataFrame:
    """Each pair of a line and a BOM version of its product in the table's layout, with the nights
    ``_from`` and ``_to`` between which both are current."""
    left = lines.select(*LINE_COLUMNS, F.col(NIGHT).alias("_line_from"), F.col(UNTIL).alias("_line_to"))
    right = boms.select(F.col("productid").alias("_product"), *BOM_COLUMNS, F.col(NIGHT).alias("_bom_from"), F.col(UNTIL).alias("_bom_to"))
    overlap = (F.coalesce(F.col("_line_to") > F.col("_bom_from"), F.lit(True))) & (F.coalesce(F.col("_bom_to") > F.col("_line_from"), F.lit(True)))
    pairs = left.join(right, (left["productid"] == right["_product"]) & overlap)
    both = pairs.withColumns({"_from": F.greatest("_line_from", "_bom_from"), "_to": F.least("_line_to", "_bom_to")})
    return to_view_layout(both, ["_from", "_to"])


def takeovers(pairs: DataFrame, marks: dict[int, Marks], lookback: int) -> DataFrame:
    """``pairs`` once for each night that joins them, by that night's marks; the night is ``extracted_at``."""
    nights = F.lit([n for n in marks]).cast("array<bigint>")
    past = [F.lit([None if m.rows and getattr(m, c) is None else getattr(m, c) - lookback if m.rows else -(2**63) for m in marks.values()]).cast("array<bigint>")
            for c in ("created", "updated")]
    table = F.arrays_zip(nights.alias("night"), past[0].alias("created"), past[1].alias("updated")).cast("array<struct<night:bigint,created:bigint,updated:bigint>>")

    def joins(m: Column) -> Column:
        current = (m["night"] >= F.col("_from")) & (F.col("_to").isNull() | (m["night"] < F.col("_to")))
        changed = (F.col("createdat") >= m["created"]) | (F.col("updatedat") >= m["updated"]) | (m["created"] == -(2**63))
        return current & F.coalesce(changed, F.lit(False))

    return pairs.withColumn(NIGHT, F.explode(F.transform(F.filter(table, joins), lambda m: m["night"])))


def with_replacement(rows: DataFrame, key: str = "orderlineid") -> DataFrame:
    """The next night that took over the same line, or other ``key``, as ``_until``."""
    later = Window.partitionBy(key).orderBy(NIGHT).rangeBetween(1, Window.unboundedFollowing)
    return rows.withColumn(UNTIL, F.min(NIGHT).over(later))


def marks_before(night: int, spans: Sequence[Span]) -> Marks:
    held = [s for s in spans if s.night < night and (s.until is None or s.until >= night)]
    greatest = lambda values: max((v for v in values if v is not None), default=None)
    return Marks(greatest(s.created for s in held), greatest(s.updated for s in held), sum(s.rows for s in held))


def settle(stored: DataFrame, pairs: DataFrame, nights: Sequence[int], lookback: int, key: str = "orderlineid") -> tuple[dict[int, Marks], list[Span]]:
    """The marks of each night, and what the nights took over and replaced.

    ``stored`` has the rows that were in the table before.  At most a row per pair of nights comes to the Spark driver.
    """
    columns = [key, *TIMES, NIGHT]
    figures = [F.max("createdat"), F.max("updatedat"), F.count(F.lit(1))]
    landed = pairs.where(F.col("_from") >= nights[0]).withColumn(NIGHT, F.col("_from"))  # so the first night's marks are right at once
    first = [Span(r[0], None, *r[1:]) for r in stored.select(*columns).unionByName(landed.select(*columns)).groupBy(NIGHT).agg(*figures).collect()]
    marks = {n: marks_before(n, first) for n in nights}
    while True:
        rows = with_replacement(stored.select(*columns).unionByName(takeovers(pairs, marks, lookback).select(*columns)), key)
        spans = [Span(*r) for r in rows.groupBy(NIGHT, UNTIL).agg(*figures).collect()]
        found = {n: marks_before(n, spans) for n in nights}
        if found == marks:
            return marks, spans
        marks = found


def may_change(marks: dict[int, Marks], lookback: int) -> Column:
    """Lines that some night can take over: those past the lowest marks, or all if a night starts from an empty table."""
    if not all(m.rows for m in marks.values()):
        return F.lit(True)
    lowest = (min((v for v in column if v is not None), default=None) for column in zip(*((m.created, m.updated) for m in marks.values())))
    return changed_after(*lowest, lookback)


def refresh_nights(view: LastingTable, lines: DataFrame, boms: DataFrame, nights: Sequence[int], lookback: int) -> None:
    """Refresh the table for all ``nights`` from ``versions`` of lines and BOMs, and log each night."""
    state = view.state()
    stored = view.read(state)
    if len(nights) == 1 and state.rows:  # the only marks are known before anything is joined
        lines = lines.where(changed_after(*high_water_marks(stored).first(), lookback))
    candidates = joined_versions(lines, boms).select("orderlineid", *TIMES, "_from", "_to")
    path = scratch_dir(view.spark, "order_line_versions")
    candidates.write.parquet(path)
    pairs = view.spark.read.schema(candidates.schema).parquet(path)
    marks, spans = settle(stored, pairs, nights, lookback)
    bucket = KeyedUpsert(("orderlineid",)).part()
    touched = {r[0] for r in takeovers(pairs, marks, lookback).select(bucket).distinct().collect()}  # at most one per bucket
    version, parts = None, []
    if touched:
        taken = takeovers(joined_versions(lines.where(may_change(marks, lookback)), boms), marks, lookback)
        kept = view.read(state, touched).select(*view.schema.names).unionByName(taken.select(*view.schema.names))
        version, parts = view.write(with_replacement(kept).where(F.col(UNTIL).isNull()).withColumn(PART, bucket), touched)
    records, rows = [], state.rows
    for n in nights:
        added, removed = (sum(s.rows for s in spans if at(s) == n) for at in (lambda s: s.night, lambda s: s.until))
        rows += added - removed
        details = {"created_mark": marks[n].created, "updated_mark": marks[n].updated, "full_build": int(not marks[n].rows), "removed_rows": removed}
        last = n == nights[-1]
        records.append((n, added, 0, "success", watermark_after(n), rows, version if last else None, parts if last else None, details))
    view.commit(records)


def refresh_order_line_view(spark: SparkSession, root: str, lookback: int = LOOKBACK_MS, warehouse: str | None = None, until: int | None = None) -> LastingTable:
    """Bring the lasting order-line table up to date with all nights landed since its last refresh, or those up to ``until``."""
    view = LastingTable(spark, warehouse or warehouse_of(spark, root), "order_line_view", f"{ORDER_LINE_VIEW}, {NIGHT} bigint")
    since = view.state().last_load or 0
    lines, boms = (df if until is None else df.where(F.col(NIGHT) <= until) for df in (orders.lines(spark, root), orders.boms(spark, root)))
    landed = lines.select(NIGHT).unionByName(boms.select(NIGHT)).where(F.col(NIGHT) > since).distinct()
    nights = sorted(r[0] for r in landed.collect())
    if nights:
        required = schemas.REQUIRED
        current = versions(lines, "orderlineid", required["order_lines"], nights[0]), versions(boms, "orderbomid", required["order_boms"], nights[0])
        refresh_nights(view, *current, nights, lookback)
    return view


def order_line_view_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The derived order-line table after its incremental refresh for every night landed so far."""
    return refresh_order_line_view(spark, root).read().select(*schemas.field_names(ORDER_LINE_VIEW))


def order_line_view_refresh_history(spark: SparkSession, root: str) -> DataFrame:
    """Per refresh of the derived order-line table: the bookmarks it started from, what it added and
    replaced, and how large the table became."""
    detail = lambda name: F.col("details")[name]
    return refresh_order_line_view(spark, root).log().select(
        F.col("load").alias(NIGHT), detail("created_mark").alias("created_mark"), detail("updated_mark").alias("updated_mark"),
        (detail("full_build") == 1).alias("full_build"), F.col("rows_read").alias("delta_rows"), detail("removed_rows").alias("removed_rows"),
        F.col("target_rows").alias("view_rows"),
    )


def order_line_view_drift(spark: SparkSession, root: str) -> DataFrame:
    """Order lines on which the incrementally refreshed order-line table differs from a full rebuild."""
    return table_drift(order_line_view_refresh(spark, root), orders.order_line_view_build(spark, root), "orderlineid")
