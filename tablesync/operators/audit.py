"""Bookmarks, watermarks and run-history aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.times import BEGINNING_OF_TIME, local_text

# Task statuses written to the run history.
STATUSES = ("success", "failed", "skipped", "failed-skipped", "incorrect-config")
WATERMARK_OVERLAP_SECONDS = 10


def high_water_marks(df: DataFrame, cols: Sequence[str] = ("createdat", "updatedat")) -> DataFrame:
    """Separate maxima of the time columns, in one aggregate (nulls ignored)."""
    return df.agg(*[F.max(c).alias(f"max_{c}") for c in cols])


def is_failure(status: Column) -> Column:
    """A task status that counts as a failure: any status containing ``failed``."""
    return F.coalesce(status.contains("failed"), F.lit(False))


def resolve_watermarks(specs: DataFrame, history: DataFrame, now: int,
                       floor: int = BEGINNING_OF_TIME, overlap: int = WATERMARK_OVERLAP_SECONDS) -> DataFrame:
    """Per configured dataset: the epoch (seconds) its next extract starts from.

    ``FULL`` datasets start from the floor.  Otherwise an override ``start_epoch`` with
    ``0 < e < now`` wins; else the job start of the dataset's last successful load (or the
    floor) minus the overlap.
    """
    last_load = (
        history.where((F.col("etl_task") == "load") & (F.col("data_object_task_status") == "success"))
        .groupBy("data_object").agg(F.max("etl_job_start_epoch").alias("_last"))
    )
    mode = F.upper(F.trim(F.col("mode")))
    override = F.when(F.col("start_epoch").rlike(r"^[0-9]+$"), F.col("start_epoch").try_cast("decimal(38,0)"))
    use_override = override.isNotNull() & (override > 0) & (override < F.lit(now))
    watermark = (
        F.when(mode == "FULL", F.lit(floor))
        .when(use_override, override.cast("bigint"))
        .otherwise(F.coalesce(F.col("_last"), F.lit(floor)) - F.lit(overlap))
    )
    joined = specs.join(last_load, specs["dataset"] == last_load["data_object"], "left")
    return joined.select("dataset", mode.alias("mode"), watermark.cast("bigint").alias("watermark"))


RUN_HISTORY_COLUMNS = (
    "job_id", "etl_job_start_epoch", "etl_job_start_ts", "etl_job_status", "etl_job_end_epoch",
    "etl_job_end_ts", "data_object", "etl_task", "data_object_task_start_epoch",
    "data_object_task_start_ts", "data_object_task_status", "data_object_task_end_epoch",
    "data_object_task_end_ts",
)


def stamp_run_history(history: DataFrame, tasks: DataFrame, run_start: int, run_end: int) -> DataFrame:
    """Give a run's task rows the next run id and the run's times and derived status.

    ``tasks`` holds ``data_object, etl_task, status, start, end`` (epoch seconds).  The run id is
    ``coalesce(max(job_id), 0) + 1`` and the run fails when any task status contains ``failed``.
    Both are one-row aggregates joined onto the tasks.
    """
    next_id = history.agg((F.coalesce(F.max("job_id"), F.lit(0)) + 1).alias("job_id"))
    run_status = tasks.agg(
        F.when(F.bool_or(is_failure(F.col("status"))), F.lit("failed")).otherwise(F.lit("success")).alias("etl_job_status")
    )
    stamped = tasks.crossJoin(F.broadcast(next_id)).crossJoin(F.broadcast(run_status))
    return stamped.select(
        F.col("job_id").cast("bigint"),
        F.lit(run_start).cast("bigint").alias("etl_job_start_epoch"),
        local_text(F.lit(run_start)).alias("etl_job_start_ts"),
        F.coalesce("etl_job_status", F.lit("success")).alias("etl_job_status"),
        F.lit(run_end).cast("bigint").alias("etl_job_end_epoch"),
        local_text(F.lit(run_end)).alias("etl_job_end_ts"),
        "data_object",
        "etl_task",
        F.col("start").cast("bigint").alias("data_object_task_start_epoch"),
        local_text(F.col("start")).alias("data_object_task_start_ts"),
        F.col("status").alias("data_object_task_status"),
        F.col("end").cast("bigint").alias("data_object_task_end_epoch"),
        local_text(F.col("end")).alias("data_object_task_end_ts"),
    )


def stage_status_summary(history: DataFrame) -> DataFrame:
    """Per run and stage: whether any object failed, and which ones (sorted, distinct).

    The list is bounded by the configured datasets, not by the data.
    """
    failed = is_failure(F.col("data_object_task_status"))
    return history.groupBy("job_id", "etl_task").agg(
        F.bool_or(failed).alias("failed"),
        F.array_sort(F.collect_set(F.when(failed, F.col("data_object")))).alias("failed_objects"),
        F.count(F.lit(1)).alias("task_rows"),
    )


def run_status(history: DataFrame) -> DataFrame:
    """Per run: the recorded status beside the status derived from its tasks."""
    failed = is_failure(F.col("data_object_task_status"))
    return history.groupBy("job_id").agg(
        F.max("etl_job_status").alias("recorded_status"),
        F.when(F.bool_or(failed), F.lit("failed")).otherwise(F.lit("success")).alias("derived_status"),
        F.count_distinct(F.when(failed, F.struct("data_object", "etl_task"))).alias("failed_tasks"),
        F.count(F.lit(1)).alias("task_rows"),
    )


def last_success(history: DataFrame, task: str = "load") -> DataFrame:
    """Per data object: its latest task's run and status, and the start of its last success."""
    rows = history.where(F.col("etl_task") == task)
    latest = F.max(F.struct("data_object_task_start_epoch", "job_id", "data_object_task_status"))
    return rows.groupBy("data_object").agg(
        latest.alias("_latest"),
        F.max(F.when(F.col("data_object_task_status") == "success", F.col("etl_job_start_epoch"))).alias("last_success_start"),
        F.count(F.lit(1)).alias("loads"),
    ).select(
        "data_object",
        F.col("_latest.job_id").alias("last_job_id"),
        F.col("_latest.data_object_task_status").alias("last_status"),
        "last_success_start",
        "loads",
    )


STAGE_FLAGS = (("export", "extract_flag"), ("transform", "transform_flag"), ("load", "load_flag"))


def planned_stage_status(specs: DataFrame) -> DataFrame:
    """Per dataset and stage: ``incorrect-config``, ``skipped`` or ``run`` from its flags.

    Flags are compared exactly, case and spaces included.
    """
    stages = F.explode(F.array(*[
        F.struct(F.lit(task).alias("etl_task"), F.col(flag).alias("_flag")) for task, flag in STAGE_FLAGS
    ]))
    rows = specs.select("dataset", "run_flag", stages.alias("_s")).select("dataset", "run_flag", "_s.*")
    valid = F.col("run_flag").isin("RUN", "SKIP") & F.col("_flag").isin("RUN", "SKIP")
    status = (
        F.when(~F.coalesce(valid, F.lit(False)), F.lit("incorrect-config"))
        .when((F.col("run_flag") == "SKIP") | (F.col("_flag") == "SKIP"), F.lit("skipped"))
        .otherwise(F.lit("run"))
    )
    return rows.select("dataset", "etl_task", status.alias("status"))
