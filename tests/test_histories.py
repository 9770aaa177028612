"""Histories of tables and loads.  All rows below are made up for the test."""

import json
import os
import random

from pyspark.sql import functions as F

from tablesync import schemas
from tablesync.operators.merge import replay_upserts
from tablesync.plans import extraction, ledger, orders

from helpers import bag


def write(spark, root, name, rows, ddl):
    spark.createDataFrame(rows, ddl).write.mode("append").parquet(f"{root}/{name}.parquet")


def test_spans_give_the_table_as_of_any_night(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(5), rng.choice([0, 1, None]), night) for night in range(1, 15) for _ in range(3)]
    extracts = spark.createDataFrame(rows + rows[:9], "k long, v long, night long")
    spans = orders.validity_spans(extracts, "k", "night").cache()
    for t in range(1, 16):
        held = spans.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
        expected = replay_upserts(extracts.where(F.col("night") <= t), ["k"], "night").drop("night").distinct()
        assert bag(held.select("k", "v").collect()) == bag(expected.collect()), t
    assert spans.where("valid_to <= valid_from").isEmpty()


def test_customer_history_gives_the_table_after_any_night(spark, tmp_path):
    doc = lambda k, name, **more: json.dumps({"customerId": k, "name": name, **more})
    docs = [(1, doc("a", "A1")), (1, doc("a", "A1")), (1, doc("b", "B1")), (2, doc("a", "A2", createdAt="soon")), (2, doc("b", "B2")), (3, doc("a", "A3")), (4, doc(None, "x")), (5, doc("a", "A5"))]
    write(spark, tmp_path, "landed_docs", [("customer", night, text) for night, text in docs], schemas.LANDED_DOCS)
    got = ledger.customer_document_load_nightly(spark, str(tmp_path)).select("job_id", "load_status", "bad_docs", "next_watermark", "name", "replaced_at")
    assert bag(tuple(r) for r in got.collect()) == bag([
        (1, "success", 0, -9, "A1", 3), (1, "success", 0, -9, "A1", 3), (1, "success", 0, -9, "B1", None), (2, "failed", 1, -9, None, None),
        (3, "success", 0, -7, "A3", 5), (4, "failed", 1, -7, None, None), (5, "success", 0, -5, "A5", None),
    ])


def report(family, month, dimension, dates):
    name = f"stats/{family}/{family}_app_{month}_{dimension}.csv"
    return [(name, 1, "Date,Package Name,Daily Crashes"), *((name, k, f"{d},app,{k}") for k, d in enumerate(dates, 2))]


def test_extracts_start_from_each_watermark(spark, tmp_path):
    root, warehouse = str(tmp_path), str(tmp_path / "warehouse")
    spec = lambda name, start, flag="RUN": (name, "PARTIAL", "RUN", flag, "RUN", "RUN", start)
    write(spark, root, "dataset_specs", [spec("order_headers", "5"), spec("customer", "5"), spec("location_log", "5", "SKIP"), spec("other", "5")], schemas.DATASET_SPECS)
    write(spark, root, "run_history", [(7, *[None] * 12)], schemas.RUN_HISTORY)
    order = lambda created, updated: (1, created, updated, "c", None, 0, 1, "true", None, 9)
    write(spark, root, "order_headers", [order(5000, None), order(5001, None), order(1, 5001), order(1, 5001), order(1, 4000)], schemas.ORDER_HEADERS)
    times = [5000, "5000", 5000.0, {"$numberLong": "5000"}, "5000.0", 5000.5, None, 4999]
    write(spark, root, "landed_docs", [("customer", 9, json.dumps({"createdAt": 1, "lastModifiedAt": t})) for t in times], schemas.LANDED_DOCS)
    for run in (8, 9):
        got = extraction.nightly_delta_extract(spark, root, start=100, end=200, warehouse=warehouse).collect()
        assert bag(tuple(r) for r in got) == bag([("order_headers", "run", 5, 3), ("customer", "run", 5, 4), ("location_log", "skipped", 5, None)])
        history = spark.read.parquet(f"{warehouse}/run_history").where(F.col("job_id") == run).collect()
        assert {r["data_object"]: r["data_object_task_status"] for r in history} == {"order_headers": "success", "customer": "success", "location_log": "skipped"}
    assert os.path.isdir(f"{warehouse}/run_history")
