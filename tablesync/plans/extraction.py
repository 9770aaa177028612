"""Nightly extracts: what each configured dataset's source changed since its watermark.

The step between reading the load configuration and loading the night's changes.  Every dataset
has its own watermark; what is not due to run is not read at all.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablesync import schemas
from tablesync.functions.values import conform_frame
from tablesync.operators.audit import planned_stage_status, resolve_watermarks, stamp_run_history
from tablesync.operators.filters import changed_since, changed_since_nested
from tablesync.operators.merge import union_all
from tablesync.plans.ledger import warehouse_of
from tablesync.plans.runs import RUN_END, RUN_START, history, specs
from tablesync.session import scratch_dir
from tablesync.sinks import append_table, write_extract
from tablesync.sinks.lasting import read_or_none
from tablesync.sources.tables import read_collection, read_table


def changed_rows(name: str, spark: SparkSession, root: str, mark: int) -> DataFrame:
    """Rows created or updated after ``mark`` (epoch milliseconds)."""
    return changed_since(read_table(spark, root, name), mark, ["createdat", "updatedat"])


def changed_nested(name: str, paths: tuple[str, ...], spark: SparkSession, root: str, mark: int) -> DataFrame:
    """Rows with a time at or after ``mark`` under one of ``paths``."""
    return changed_since_nested(read_table(spark, root, name), paths, mark)


def changed_documents(name: str, times: tuple[str, ...], spark: SparkSession, root: str, mark: int) -> DataFrame:
    """Landed documents with one of ``times`` at or after ``mark``; a time that is no whole number counts as missing."""
    typed = conform_frame(read_collection(spark, root, name), "doc", ", ".join(f"{t} bigint" for t in times), keep=["extracted_at", "doc"])
    return changed_since_nested(typed, times, mark).select("extracted_at", "doc")


# Each dataset's changed rows, as a function of (spark, root, mark).
CHANGES: dict[str, Callable[[SparkSession, str, int], DataFrame]] = {
    **{name: partial(changed_rows, name) for name in ("order_headers", "order_lines", "order_boms")},
    "deal_docs": partial(changed_nested, "deal_docs", ("createdAt", "updatedAt", "offers[].startAt")),
    "location_log": partial(changed_nested, "location_log", ("time",)),
    "customer": partial(changed_documents, "customer", ("createdAt", "lastModifiedAt")),
    "merchant_edit": partial(changed_documents, "merchant_edit", ("raisedOn", "resolvedOn")),
    "message_status": partial(changed_documents, "message_status", ("createdAt",)),
    "attribution": partial(changed_documents, "attribution", ("createdAt",)),
    "city_stay": partial(changed_documents, "city_stay", ("enteredAt", "lastChecked")),
}


def record_tasks(spark: SparkSession, root: str, tasks: DataFrame, start: int, end: int, warehouse: str | None = None) -> DataFrame:
    """Append a run's tasks to the lasting run history and return them as stamped.

    The run's number follows the greatest one in the landed history and in what was appended before.
    """
    path = f"{warehouse or warehouse_of(spark, root)}/run_history"
    before = read_or_none(spark, path, schemas.RUN_HISTORY)
    known = history(spark, root) if before is None else union_all(history(spark, root), before)
    number = known.agg(F.max("job_id")).first()[0] or 0  # read now, as the history is about to grow
    rows = stamp_run_history(spark.range(1).select(F.lit(number).alias("job_id")), tasks, start, end)
    append_table(rows.coalesce(1), path)
    return rows


def delta_extracts(spark: SparkSession, root: str, now: int) -> DataFrame:
    """Write the extract of every dataset that is due, from its own watermark.

    Returns one row per configured dataset: its export status, watermark and extracted rows (null if it did not run).
    """
    exports = planned_stage_status(specs(spark, root)).where("etl_task = 'export'").select("dataset", "status")
    due = resolve_watermarks(specs(spark, root), history(spark, root), now).join(exports, "dataset").where(F.col("dataset").isin(*CHANGES))
    folder, found = scratch_dir(spark, "extracts"), []
    for dataset, status, mark in due.select("dataset", "status", "watermark").collect():
        rows = None
        if status == "run":
            counted = Observation(dataset)
            write_extract(CHANGES[dataset](spark, root, mark * 1000).observe(counted, F.count(F.lit(1)).alias("rows")), f"{folder}/{dataset}", "json", single_file=False)
            rows = counted.get["rows"]
        found.append((dataset, status, mark, rows))
    return spark.createDataFrame(found, "dataset string, status string, watermark bigint, extracted_rows bigint")


def nightly_delta_extract(spark: SparkSession, root: str, start: int = RUN_START, end: int = RUN_END, warehouse: str | None = None) -> DataFrame:
    """``delta_extracts``, with the export tasks recorded in the lasting run history."""
    result = delta_extracts(spark, root, start)
    done = F.when(F.col("status") == "run", "success").otherwise(F.col("status"))
    tasks = result.select(F.col("dataset").alias("data_object"), F.lit("export").alias("etl_task"), done.alias("status"), F.lit(start).alias("start"), F.lit(end).alias("end"))
    record_tasks(spark, root, tasks, start, end, warehouse)
    return result
