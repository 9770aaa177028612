"""Loads into lasting tables: each run applies the nights that its table has not seen yet.

A load strategy says in which part of the table a row lies, which parts a night can change and how
long each row stays.  ``load_pending`` reads only nights after the last one in the table's log,
refuses those with too many bad rows, rewrites the parts that the others change and appends one
record per night to the log.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablesync.functions.times import BEGINNING_OF_TIME
from tablesync.operators.audit import WATERMARK_OVERLAP_SECONDS
from tablesync.operators.lifetimes import UNTIL, compacted, net_changes, until_cut, until_replaced, until_republished
from tablesync.sinks.lasting import PART, LastingTable, State

NIGHT, BAD = "extracted_at", "_bad"
#: Days of a log in epoch milliseconds, and the part of its undated rows.
DAY_MS, UNDATED = 86_400_000, -(2**40)


def watermark_after(success: int | None) -> int:
    """From when on the next extract reads, in epoch seconds."""
    return (BEGINNING_OF_TIME if success is None else success) - WATERMARK_OVERLAP_SECONDS


@dataclass(frozen=True)
class KeyedUpsert:
    """Every row of a key that comes again is replaced."""

    keys: Sequence[str]
    buckets: int = 16

    def part(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets))

    def reached(self, nights: list[Row], state: State) -> set[int]:
        return {p for n in nights for p in n["parts"]}

    def lifetimes(self, rows: DataFrame, night: str, nights: list[Row], state: State) -> DataFrame:
        return until_replaced(rows, self.keys, night)


@dataclass(frozen=True)
class VersionReplace(KeyedUpsert):
    """As ``KeyedUpsert``; what a load keeps is also made distinct."""

    def reached(self, nights: list[Row], state: State) -> set[int]:
        latest = next((r["parts"] for r in reversed(state.records) if r["parts"]), [])  # earlier rows are distinct
        return super().reached(nights, state) | {p for p, _ in latest}

    def lifetimes(self, rows: DataFrame, night: str, nights: list[Row], state: State) -> DataFrame:
        return until_republished(rows, self.keys, night, [n["load"] for n in nights])


@dataclass(frozen=True)
class Compaction(KeyedUpsert):
    """One row per key with its greatest ``max_col``."""

    max_col: str = ""

    def lifetimes(self, rows: DataFrame, night: str, nights: list[Row], state: State) -> DataFrame:
        return compacted(rows, self.keys, self.max_col, night)


@dataclass(frozen=True)
class KeepLatest(KeyedUpsert):
    """One row per key: the greatest by ``order``, then by the other columns.  Older rows change nothing."""

    order: Sequence[str] = ()

    def lifetimes(self, rows: DataFrame, night: str, nights: list[Row], state: State) -> DataFrame:
        rest = [c for c in rows.columns if c not in (*self.keys, *self.order, night)]
        best = F.max(F.struct(*self.order, *rest, night)).alias("_best")
        return rows.groupBy(*self.keys).agg(best).select(*self.keys, "_best.*").withColumn(UNTIL, F.lit(None).cast("bigint"))


@dataclass(frozen=True)
class Appended:
    """Every load adds a part of its own and rewrites none; ``current`` then finds the rows that ``rule`` keeps.

    A load so costs what it brings, however large the table has become.  The table holds replaced rows, too,
    and its log counts them.
    """

    rule: KeyedUpsert
    night: str = NIGHT

    def part(self) -> Column:
        return F.col(self.night)

    def reached(self, nights: list[Row], state: State) -> set[int]:
        return {p for n in nights for p in n["parts"]}

    def lifetimes(self, rows: DataFrame, night: str, nights: list[Row], state: State) -> DataFrame:
        return rows.withColumn(UNTIL, F.lit(None).cast("bigint"))

    def current(self, rows: DataFrame) -> DataFrame:
        return self.rule.lifetimes(rows, self.night, [], State()).where(F.col(UNTIL).isNull()).drop(UNTIL)


@dataclass(frozen=True)
class SliceRestate(KeyedUpsert):
    """Every slice (``keys``) that comes again is replaced; the table lies in months of ``date_col``.

    The log's details say for each value of ``by`` how many rows a load appended and removed, and from how many slices.
    """

    date_col: str = ""
    by: str = ""

    def part(self) -> Column:
        return F.year(self.date_col) * 12 + F.month(self.date_col)

    def details(self, rows: DataFrame, night: str) -> dict[int, dict[str, int]]:
        found: dict[int, dict[str, int]] = {}
        for r in net_changes(rows, night, [self.by], self.keys).collect():  # a row per load and value
            found.setdefault(r["load"], {}).update({f"{r[self.by]} {c}": r[c] for c in ("appended", "removed", "keys")})
        return found


@dataclass(frozen=True)
class TailFromDelta:
    """A log in days whose tail from a night's earliest time on is replaced."""

    time_col: str

    def part(self) -> Column:
        return F.coalesce(F.floor(F.col(self.time_col) / DAY_MS), F.lit(UNDATED))

    def cuts(self, nights: list[Row], state: State) -> list[tuple[int, int | None]]:
        return [(n["load"], n["earliest"]) for n in nights]

    def reached(self, nights: list[Row], state: State) -> set[int]:
        first = min((c // DAY_MS for _, c in self.cuts(nights, state) if c is not None), default=None)
        return {p for n in nights for p in n["parts"]} | {p for p in state.parts if p == UNDATED or (first is not None and p >= first)}

    def lifetimes(self, rows: DataFrame, night: str, nights: list[Row], state: State) -> DataFrame:
        return until_cut(rows, self.time_col, night, self.cuts(nights, state))


@dataclass(frozen=True)
class TailFromMark(TailFromDelta):
    """A log in days whose tail from the watermark on is replaced."""

    def cuts(self, nights: list[Row], state: State) -> list[tuple[int, int | None]]:
        before = [state.last_success, *(n["load"] for n in nights)]
        return [(n["load"], watermark_after(b) * 1000) for b, n in zip(before, nights)]


def load_pending(target: LastingTable, extracts: DataFrame, strategy: KeyedUpsert | Appended | TailFromDelta, budget: int = 0, night: str = NIGHT) -> int:
    """Apply every night of ``extracts`` that ``target`` has not seen, and log each; returns how many.

    ``extracts`` has the target's columns, ``night`` among them, and ``_bad``.  A night with more than ``budget``
    bad rows is refused: it changes neither table nor watermark and is not tried again.  Bad rows within
    the budget are skipped.  Without new nights nothing is written.
    """
    state = target.state()
    pending = extracts if state.last_load is None else extracts.where(F.col(night) > state.last_load)
    pending = pending.persist()  # documents are parsed once
    try:
        records = applied(target, pending, strategy, budget, night, state)
        if records:
            target.commit(records)
        return len(records)
    finally:
        pending.unpersist()


def applied(target: LastingTable, pending: DataFrame, strategy: KeyedUpsert | Appended | TailFromDelta, budget: int, night: str, state: State) -> list[tuple]:
    """Write what the ``pending`` nights make of the table; returns the log records that make it visible."""
    good = ~F.coalesce(F.col(BAD), F.lit(False))
    earliest = F.min(F.when(good, F.col(strategy.time_col))) if isinstance(strategy, TailFromDelta) else F.lit(None)
    nights = sorted(pending.groupBy(F.col(night).alias("load")).agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(~good).alias("bad_rows"), earliest.cast("bigint").alias("earliest"),
        F.collect_set(F.when(good, strategy.part().cast("bigint"))).alias("parts"),  # as many as a night has days or buckets
    ).collect(), key=lambda n: n["load"])
    loading = [n for n in nights if n["bad_rows"] <= budget]
    version, parts, changes, details = None, [], {}, {}
    if loading:
        reached = strategy.reached(loading, state)
        refused = [n["load"] for n in nights if n["bad_rows"] > budget]
        new = pending.where(good & ~F.col(night).isin(refused) if refused else good).select(*target.schema.names)
        rows = strategy.lifetimes(target.read(state, reached).unionByName(new), night, loading, state)
        if len(loading) > 1:  # else the parts written say it all
            changes = {r["load"]: r["appended"] - r["removed"] for r in net_changes(rows, night).collect()}
        details = strategy.details(rows, night) if isinstance(strategy, SliceRestate) else {}
        version, parts = target.write(rows.where(F.col(UNTIL).isNull()).withColumn(PART, strategy.part()), reached)
    after = State(parts={**state.parts, **{p: (version, n) for p, n in parts}}).rows
    held, success, records = state.rows, state.last_success, []
    for n in nights:
        ok, last = n["bad_rows"] <= budget, bool(loading) and n is loading[-1]
        if ok:
            success, held = n["load"], after if last else held + changes.get(n["load"], 0)
        records.append((
            n["load"], n["rows_read"], n["bad_rows"], "success" if ok else "failed", watermark_after(success) if night == NIGHT else None,
            held, version if last else None, parts if last else None, details.get(n["load"]),
        ))
    return records
