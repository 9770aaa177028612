"""Near-real-time cycles against plain loops over small extracts made up for the test."""

import random

from tablesync import schemas
from tablesync.operators.loads import KeyedUpsert
from tablesync.plans.replica import lasting_replica, near_real_time_line_view, order_replica_poll_cycle, poll_and_upsert, reseed_if_behind

from helpers import bag


def latest(rows, key, until):
    """The rows of each key's latest extract, repeats kept."""
    rows = [r for r in rows if r[-1] <= until]
    last = {k: max(r[-1] for r in rows if r[key] == k) for k in {r[key] for r in rows}}
    return [r for r in rows if r[-1] == last[r[key]]]


def greatest(rows, column):
    return max((r[column] for r in rows if r[column] is not None), default=None)


def past(value, mark, back=0):
    return None not in (value, mark) and (value >= mark - back if back else value > mark)


def poll(replica, source, created, updated):
    c, u = greatest(replica, created), greatest(replica, updated)
    pulled = {r for r in source if past(r[created], c) or past(r[updated], u)}
    return [r for r in replica if r[0] not in {p[0] for p in pulled}] + sorted(pulled, key=repr)


def order_line_rows(seed):
    rng, lines, boms = random.Random(seed), [], []
    for night in range(1, 9):
        for _ in range(4):
            lines += [(rng.randrange(9), 10, rng.randrange(100, 105), night, night * 1000 + rng.randrange(600), "a", rng.choice([None, night * 1000 + rng.randrange(-2500, 900)]), None, None, night)] * rng.choice([1, 2])
        for _ in range(2):
            boms.append((rng.randrange(50, 57), 10, rng.randrange(100, 105), night * 1000 - rng.randrange(1500), night * 1000, "d", "m", f"t{night}", 1, 2.5, -2.5, 0, None, None, night))
    return lines, boms


def join(lines, boms, night):
    return [(*x[:7], *b[5:9], 2, -2, b[11], None, None, None, None, night) for x in lines for b in boms if x[2] == b[2]]


def refresh(view, lines, boms, night):
    if view:
        c, u = greatest(view, 3), greatest(view, 5)
        lines = [x for x in lines if past(x[4], c, 100) or past(x[6], u, 100)]
    delta = join([(x[0], x[1], x[2], x[4], x[4], x[5], x[6], x[7]) for x in lines], boms, night)
    delta = [(d[0], d[1], d[2], d[3], d[5], d[6], None, *d[7:]) for d in delta]
    return [v for v in view if v[0] not in {d[0] for d in delta}] + delta


def test_view_follows_the_polled_replicas(spark, tmp_path):
    lines, boms = order_line_rows(3)
    for name, rows, ddl in (("order_lines", lines, schemas.ORDER_LINES), ("order_boms", boms, schemas.ORDER_BOMS)):
        spark.createDataFrame(rows, ddl).write.parquet(str(tmp_path / f"{name}.parquet"))
    view = []
    for night in range(1, 6):
        view = refresh(view, latest(lines, 0, night), latest(boms, 0, night), night)
    held = {"lines": latest(lines, 0, 5), "boms": latest(boms, 0, 5)}
    for night in range(6, 9):
        held["lines"] = poll(held["lines"], set(latest(lines, 0, night)), 4, 6)
        held["boms"] = poll(held["boms"], set(latest(boms, 0, night)), 3, 4)
        view = refresh(view, held["lines"], held["boms"], night)
    got = near_real_time_line_view(spark, str(tmp_path), cut=5).select("orderlineid", "createdat", "updatedat", "title", "refreshed_at")
    expected = [(v[0], v[3], v[5], next(x for x in v if isinstance(x, str) and x.startswith("t")), v[-1] if v[-1] > 5 else None) for v in view]
    assert bag(got.collect()) == bag(expected)


def test_many_cycles_write_a_replica_once(spark, tmp_path):
    lines, _ = order_line_rows(5)
    extracts = spark.createDataFrame(lines, schemas.ORDER_LINES)
    replica = lasting_replica(spark, str(tmp_path), "order_lines")
    reseed_if_behind(replica, spark.createDataFrame(latest(lines, 0, 4), schemas.ORDER_LINES), "orderlineid", 4)
    poll_and_upsert(replica, extracts, "orderlineid", [5, 6, 7, 8])
    held = latest(lines, 0, 4)
    for night in range(5, 9):
        held = poll(held, set(latest(lines, 0, night)), 4, 6)
    assert bag(replica.read().drop("extracted_at").collect()) == bag(r[:-1] for r in held)
    assert len([f for f in (tmp_path / "order_lines" / "data").iterdir() if f.is_dir()]) == 2  # the copy it began with, and all cycles


def test_poll_takes_rows_past_either_bookmark_only(spark, tmp_path):
    row = lambda k, created, updated, status, night: (k, created, updated, "c", None, status, 5, "true", 1.0, night)
    rows = [row(1, 10, None, 0, 1), row(2, 20, 50, 0, 1), row(2, 20, 50, 0, 1), row(1, 10, 40, 1, 2), row(3, 21, None, 0, 2), row(2, 20, 51, 2, 2)]
    spark.createDataFrame(rows, schemas.ORDER_HEADERS).write.parquet(str(tmp_path / "order_headers.parquet"))
    got = order_replica_poll_cycle(spark, str(tmp_path), cut=1)
    assert bag((r["orderid"], r["status"]) for r in got.collect()) == [(1, 0), (2, 2), (3, 0)]  # the change of order 1 is stamped too early


def test_only_a_short_replica_is_reseeded(spark, tmp_path):
    rows = spark.createDataFrame([(k, 1, None, "c", None, 0, 5, "true", 1.0, 1) for k in range(4)], schemas.ORDER_HEADERS)
    replica = lasting_replica(spark, str(tmp_path), "order_headers")
    assert reseed_if_behind(replica, rows, "orderid", 1) == "reseeded" and replica.read().count() == 4
    assert reseed_if_behind(replica, rows.where("orderid < 3"), "orderid", 2) == "kept"
    assert reseed_if_behind(replica, rows.unionByName(rows), "orderid", 2) == "reseeded" and replica.read().count() == 8
    assert replica.state().rows == 8 and KeyedUpsert(("orderid",)).buckets == 16


def test_a_missing_replica_is_copied_without_a_count(spark, tmp_path, monkeypatch):
    """Counting the warehouse table would compute it twice; only an existing replica is compared with it."""
    warehouse = spark.createDataFrame([(k, k, *[None] * 7, 5) for k in range(20)], schemas.ORDER_HEADERS)
    target, counted, count = lasting_replica(spark, str(tmp_path), "order_headers"), [], type(warehouse).count
    monkeypatch.setattr(type(warehouse), "count", lambda self: counted.append(1) or count(self))
    assert reseed_if_behind(target, warehouse, "orderid", 5) == "reseeded" and not counted
    assert reseed_if_behind(target, warehouse, "orderid", 6) == "kept" and counted
    assert target.state().rows == 20
