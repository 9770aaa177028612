"""Sessions against a plain reading of the rule."""

import os

from pyspark.sql import functions as F

from tablesync.plans.events import APP_EVENT_COLUMNS, clean_app_events
from tablesync.plans.sessions import app_session_build, build_sessions
from tablesync.sources.tables import read_table


def test_gaps_of_exactly_the_limit_do_not_split(spark):
    """Made-up events; the late one at 3000 joins what would be two sessions."""
    rows = [("a", "u", 0), ("b", "u", 1800), ("a", "u", 5000), ("c", "u", 3400), ("a", "v", 10), ("a", "v", 1811), ("a", "u", -5)]
    got = build_sessions(spark.createDataFrame(rows, "event string, distinct_id string, time long")).collect()
    assert sorted(tuple(r) for r in got) == [("u", -5, 5000, 5, ["a", "b", "c"]), ("v", 10, 10, 1, ["a"]), ("v", 1811, 1811, 1, ["a"])]


def test_sessions_of_all_events(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    events = clean_app_events(read_table(spark, root, "app_events")).select(*[c for c in APP_EVENT_COLUMNS if c != "dt"])
    users, expected = {}, []
    for r in {tuple(x) for x in events.where(F.col("distinct_id").isNotNull() & F.col("time").isNotNull()).collect()}:
        users.setdefault(r[2], []).append((r[1], r[0]))
    for user, seen in users.items():
        run = []
        for time, name in sorted(seen, key=lambda x: x[0]):
            if run and time - run[-1][0] > 1800:
                expected.append((user, run))
                run = []
            run.append((time, name))
        expected.append((user, run))
    want = sorted((u, run[0][0], run[-1][0], len(run), sorted({n for _, n in run if n is not None})) for u, run in expected)
    assert sorted(tuple(r) for r in app_session_build(spark, root).collect()) == want
