"""The one-pass replay against a brute-force fold that applies night after night, on small
hand-built histories with nulls, repeated rows and repeated keys."""



import pytest
from pyspark.sql import functions as F

from tablesync.operators.merge import (
    append_and_compact,
    replace_tail_from_delta,
    replay_upserts,
    restate_slices,
    upsert_by_key,
)

from helpers import bag


def fold(spark, history, apply, night="n"):
    nights = sorted(r[0] for r in history.select(night).distinct().collect())
    target = None
    for n in nights:
        delta = history.where(F.col(night) == n).drop(night)
        target = apply(target, delta, n)
    return target


HISTORY = [
    # (n, k, v, t): key k, payload v, time t
    (1, 1, "a", 10), (1, 2, "b", 11), (1, 2, "b", 11), (1, None, "x", 12),
    (2, 1, "c", 20), (2, 3, "d", None), (2, 3, "d", None),
    (3, 2, "e", 15), (3, None, "y", 30), (3, 4, "f", 40),
    (4, 5, "g", None),
    (5, 1, "h", 25), (5, 1, "h", 25), (5, 6, "i", 5),
]
SCHEMA = "n long, k long, v string, t long"


@pytest.fixture
def history(spark):
    return spark.createDataFrame(HISTORY, SCHEMA)


def test_replayed_upserts_equal_night_by_night_upserts(spark, history):
    expected = fold(spark, history, lambda t, d, n: upsert_by_key(t, d, ["k"]))
    got = replay_upserts(history, ["k"], "n").drop("n")
    assert bag(got.collect()) == bag(expected.collect())


def test_upsert_twice_equals_once(spark, history):
    """Idempotent for keyed rows; a null-keyed delta row never matches, so it is appended again."""
    target = history.where("n < 3").drop("n")
    delta = history.where("n = 3 AND k IS NOT NULL").drop("n")
    once = upsert_by_key(target, delta, ["k"])
    twice = upsert_by_key(once, delta, ["k"])
    assert bag(once.collect()) == bag(twice.collect())


def test_null_delta_key_never_matches(spark):
    target = spark.createDataFrame([(None, "old"), (1, "old")], "k long, v string")
    delta = spark.createDataFrame([(None, "new")], "k long, v string")
    assert bag(upsert_by_key(target, delta, ["k"]).collect()) == bag([(None, "old"), (1, "old"), (None, "new")])


def test_tail_replacement_is_idempotent_for_a_dated_delta(spark, history):
    target = history.where("n < 5").drop("n")
    delta = history.where("n = 5").drop("n")
    once = replace_tail_from_delta(target, delta, "t")
    assert bag(replace_tail_from_delta(once, delta, "t").collect()) == bag(once.collect())


def test_compaction_groups_nulls_together(spark):
    rows = spark.createDataFrame([(1, None, 5), (1, None, 7), (1, "A", None), (1, "a", 3)], "c long, name string, last long")
    got = append_and_compact(None, rows, ["c", "name"], "last")
    assert bag(got.collect()) == bag([(1, None, 7), (1, "A", None), (1, "a", 3)])


def test_slices_compare_trimmed_lower_case_names(spark):
    target = spark.createDataFrame([(" Device ", 1, "old"), ("os", 1, "keep")], "dim string, d long, v string")
    delta = spark.createDataFrame([("device", 1, "new")], "dim string, d long, v string")
    got = restate_slices(target, delta, [F.lower(F.trim("dim")), F.col("d")])
    assert bag(got.collect()) == bag([("os", 1, "keep"), ("device", 1, "new")])


def test_empty_delta_keeps_dated_rows(spark):
    target = spark.createDataFrame([(1, 5), (2, None)], "k long, t long")
    empty = spark.createDataFrame([], "k long, t long")
    assert bag(replace_tail_from_delta(target, empty, "t").collect()) == bag([(1, 5)])


