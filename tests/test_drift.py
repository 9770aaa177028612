"""Differences between a maintained table and its rebuild."""

from tablesync.operators.quality import table_drift


def test_drift_counts_repeats_and_nulls(spark):
    view = [(1, "a"), (2, None), (3, "x"), (3, "x"), (4, "y"), (6, "p"), (6, "q")]
    rebuilt = [(1, "a"), (2, None), (3, "x"), (4, "z"), (5, "n"), (6, "q"), (6, "p")]
    tables = [spark.createDataFrame(rows, "id long, t string") for rows in (view, rebuilt)]
    got = {tuple(r) for r in table_drift(*tables, "id").collect()}
    assert got == {(3, "changed", 2, 1), (4, "changed", 1, 1), (5, "missing", 0, 1)}
    assert {r["drift"] for r in table_drift(tables[0], tables[1].limit(0), "id").collect()} == {"extra"}
