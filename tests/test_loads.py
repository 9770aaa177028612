"""Loads into lasting tables against the same loads applied one night at a time in plain Python.
All extracts below are made up for the test."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tablesync.operators.loads import BAD, NIGHT, Compaction, KeyedUpsert, TailFromDelta, TailFromMark, VersionReplace, load_pending, watermark_after
from tablesync.operators.quality import passing_nights
from tablesync.sinks.lasting import PART, LastingTable

from helpers import bag

SCHEMA = f"k bigint, v bigint, t bigint, {NIGHT} bigint"
DAY = 86_400_000


def nights(seed):
    """Twelve nights of few keys, with repeats, null keys and times, late rows and bad ones."""
    rng = random.Random(seed)
    rows = []
    for n in range(1, 13):
        for _ in range(rng.choice([1, 4, 9])):
            row = (rng.choice([1, 2, 3, 4, None]), rng.choice([0, 1]), rng.choice([None, *(d * DAY // 2 + rng.randrange(3) for d in range(max(0, n - 4), n + 1))]), n * 86_400)
            rows += [(*row, False)] * rng.choice([1, 1, 2])
        rows += [(9, 9, n * DAY, n * 86_400, True)] * rng.choice([0, 0, 1, 3])
    return rows


def upsert(table, new, n, before):
    keys = {r[0] for r in new} - {None}
    return [r for r in table if r[0] not in keys] + new


def replace_versions(table, new, n, before):
    keys = {r[0] for r in new} - {None}
    return list({r[:3]: r for r in table if r[0] not in keys}.values()) + new


def compact(table, new, n, before):
    best = {}
    for r in [*table, *new]:
        times = [t for t in (r[2], best.get(r[:2])) if t is not None]
        best[r[:2]] = max(times, default=None)
    return [(*k, t) for k, t in best.items()]


def cut(table, new, mark):
    return [r for r in table if r[2] is not None and (mark is None or r[2] < mark)] + new


def tail_from_delta(table, new, n, before):
    return cut(table, new, min((r[2] for r in new if r[2] is not None), default=None))


def tail_from_mark(table, new, n, before):
    return cut(table, new, watermark_after(before) * 1000)


STRATEGIES = [
    (KeyedUpsert(("k",), buckets=3), upsert), (VersionReplace(("k",), buckets=3), replace_versions),
    (Compaction(("k", "v"), buckets=3, max_col="t"), compact), (TailFromDelta("t"), tail_from_delta), (TailFromMark("t"), tail_from_mark),
]


@pytest.mark.parametrize("strategy,plain", STRATEGIES, ids=lambda x: getattr(x, "__name__", type(x).__name__))
def test_loads_equal_one_night_at_a_time(spark, tmp_path, strategy, plain):
    rows = nights(5)
    table, before, expected = [], None, []
    for n in sorted({r[3] for r in rows}):
        night = [r for r in rows if r[3] == n]
        bad = sum(r[4] for r in night)
        if bad <= 1:
            table, before = plain(table, [r[:3] for r in night if not r[4]], n, before), n
        expected.append((n, len(night), bad, "success" if bad <= 1 else "failed", watermark_after(before), len(table)))
    extracts = spark.createDataFrame(rows, f"{SCHEMA}, {BAD} boolean")
    landings = {"at once": [13], "in steps": [1, 2, 3, 7, 12, 13]}
    for name, ends in landings.items():
        target = LastingTable(spark, str(tmp_path), name.replace(" ", "_"), SCHEMA)
        for end in ends:
            load_pending(target, extracts.where(F.col(NIGHT) < end * 86_400), strategy, budget=1)
        assert load_pending(target, extracts, strategy, budget=1) == 0
        assert bag(tuple(r)[:6] for r in target.log().collect()) == bag(expected), name
        assert bag(tuple(r) for r in target.read().select("k", "v", "t").collect()) == bag(table), name


def versions(target):
    return {part: version for part, (version, _) in target.state().parts.items()}


def test_a_load_rewrites_only_what_it_changes(spark, tmp_path):
    days = spark.createDataFrame([(d, 0, d * DAY, 100, False) for d in range(6)], f"{SCHEMA}, {BAD} boolean")
    log = LastingTable(spark, str(tmp_path), "log", SCHEMA)
    load_pending(log, days, TailFromDelta("t"))
    first = versions(log)
    load_pending(log, days.where("k = 4").withColumn(NIGHT, F.lit(200).cast("bigint")), TailFromDelta("t"))
    assert {p for p, v in versions(log).items() if v != first[p]} == {4, 5}
    assert bag(r["k"] for r in log.read().collect()) == [0, 1, 2, 3, 4]


def test_what_is_written_counts_only_once_it_is_logged(spark, tmp_path):
    rows = spark.createDataFrame([(1, 1, 1, 100, False)], f"{SCHEMA}, {BAD} boolean")
    target = LastingTable(spark, str(tmp_path), "orders", SCHEMA)
    load_pending(target, rows, KeyedUpsert(("k",)))
    before = bag(target.read().collect())
    target.write(rows.withColumn("v", F.lit(2).cast("bigint")).withColumn(PART, F.lit(0)), [0])  # a run that stops here
    assert bag(target.read().collect()) == before and target.state().last_load == 100
    files = sum(len(f) for _, _, f in os.walk(tmp_path))
    assert load_pending(target, rows, KeyedUpsert(("k",))) == 0
    assert sum(len(f) for _, _, f in os.walk(tmp_path)) == files


def test_large_tables_are_not_shuffled_to_leave_out_failed_nights(spark):
    rows = spark.createDataFrame([(1, 100), (None, 200), (2, 200), (3, None)], f"k bigint, {NIGHT} bigint")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if the table were too large to guess that few nights fail
    try:
        good = passing_nights(rows, F.col("k").isNull(), 0)
        assert "SortMergeJoin" not in good._jdf.queryExecution().executedPlan().toString()
        assert bag(good.select("k", NIGHT).collect()) == bag([(1, 100), (3, None)])
    finally:
        spark.conf.set(limit, before)
