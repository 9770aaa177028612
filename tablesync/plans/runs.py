"""Load configuration and run history: watermarks, run stamping and status reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.audit import (
    last_success,
    planned_stage_status,
    resolve_watermarks,
    run_status,
    stage_status_summary as summarise_stages,
    stamp_run_history,
)
from tablesync.sources.tables import read_table

# The run the stamping job records: 2026-10-01 00:00 to 01:00 India time, epoch seconds.
RUN_START = 1790793000
RUN_END = 1790796600


def specs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dataset_specs")


def history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_history")


def watermark_resolution(spark: SparkSession, root: str, now: int = RUN_START) -> DataFrame:
    """Each configured dataset's extraction watermark from its mode, override and run history."""
    return resolve_watermarks(specs(spark, root), history(spark, root), now)


def dataset_spec_validation(spark: SparkSession, root: str) -> DataFrame:
    """Each dataset stage's planned status from the run and stage flags."""
    return planned_stage_status(specs(spark, root))


def planned_load_tasks(spark: SparkSession, root: str, start: int, end: int, status: str = "success") -> DataFrame:
    """The load tasks of a run: one per dataset whose run and load flags are both ``RUN``."""
    s = specs(spark, root)
    return s.where((F.col("run_flag") == "RUN") & (F.col("load_flag") == "RUN")).select(
        F.col("dataset").alias("data_object"), F.lit("load").alias("etl_task"), F.lit(status).alias("status"),
        F.lit(start).cast("bigint").alias("start"), F.lit(end).cast("bigint").alias("end"),
    )


def run_history_stamp(spark: SparkSession, root: str, start: int = RUN_START, end: int = RUN_END) -> DataFrame:
    """A new run's task rows stamped with the next run id, the run's times and derived status."""
    tasks = planned_load_tasks(spark, root, start, end)
    return stamp_run_history(history(spark, root), tasks, start, end)


def stage_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run and stage, whether any data object failed, and which ones."""
    return summarise_stages(history(spark, root))


def run_status_derivation(spark: SparkSession, root: str) -> DataFrame:
    """Each run's status derived from its tasks, beside the recorded status."""
    return run_status(history(spark, root))


def dataset_last_success(spark: SparkSession, root: str) -> DataFrame:
    """Per data object: its latest load task's run and status and its last successful load."""
    return last_success(history(spark, root))
