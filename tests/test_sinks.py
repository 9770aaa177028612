"""Extract round trips, shard replacement and publishing."""

import tempfile

from pyspark.sql import functions as F

from tablesync.sinks import load_days, publish_table, read_days, read_extract, replace_days, table_name, write_extract

from helpers import bag


def test_extract_round_trip_keeps_awkward_text(spark):
    rows = [(1, 'comma, inside', 1.5), (2, 'quote " inside', None), (3, "new\nline", 2.0), (4, " padded ", 0.0), (5, None, 1.0)]
    df = spark.createDataFrame(rows, "id bigint, s string, x double")
    path = write_extract(df, tempfile.mkdtemp(prefix="extract-") + "/out")
    assert bag(read_extract(spark, path, "id bigint, s string, x double").collect()) == bag(rows)


def test_replace_days_leaves_other_shards(spark):
    path = tempfile.mkdtemp(prefix="shards-") + "/t"
    first = spark.createDataFrame([(1, "d1"), (2, "d2")], "v long, dt string")
    replace_days(first, path, "dt")
    again = spark.createDataFrame([(3, "d2")], "v long, dt string")
    replace_days(again, path, "dt")
    replace_days(again, path, "dt")
    assert bag(read_days(spark, path).select("v", "dt").collect()) == bag([(1, "d1"), (3, "d2")])


def test_publish_reads_its_own_target(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    table = table_name("test")
    publish_table(spark.createDataFrame([(1,), (2,)], "k long"), table, root)
    current = spark.table(table)
    publish_table(current.withColumn("k", F.col("k") * 10), table, root)
    assert bag(spark.table(table).collect()) == bag([(10,), (20,)])


def test_a_load_without_rows_reads_back_empty(spark):
    path = tempfile.mkdtemp(prefix="no-days-") + "/t"
    none = spark.createDataFrame([], "v long, dt string")
    assert load_days(none, path, "dt").collect() == []
