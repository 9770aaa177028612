"""The nightly run: resolve watermarks, run every configured dataset's load, then audit the run.

Each dataset's job is a Spark job of its own; the run only sequences them and records one task
row per dataset stage.  A failed or refused load is recorded as ``failed`` and does not stop the
others; its target stays as it was.  Only task statuses (one small row per dataset) reach the
Spark driver.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tablesync.operators.audit import planned_stage_status
from tablesync.operators.quality import LoadRefused
from tablesync.plans import catalog, documents, events, ledger, reports
from tablesync.plans.extraction import delta_extracts, record_tasks
from tablesync.plans.runs import RUN_END, RUN_START, specs

# The load job of each configured dataset.
LOADERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "order_headers": ledger.order_header_incremental_load,
    "order_lines": ledger.order_line_incremental_load,
    "order_boms": ledger.order_bom_incremental_load,
    "customer": ledger.customer_document_load,
    "merchant_edit": ledger.merchant_edit_load,
    "message_status": ledger.message_status_tail_load,
    "attribution": ledger.attribution_event_load,
    "payment": documents.payment_gateway_split_load,
    "city_stay": ledger.city_stay_compaction,
    "conversion": documents.conversion_report_load,
    "affiliate": documents.affiliate_report_load,
    "deal_docs": catalog.deal_full_refresh,
    "layout_versions": ledger.layout_version_load,
    "location_log": ledger.location_log_tail_load,
    "app_events": events.app_event_daily_load,
    "mail_events": events.mail_event_decode_load,
    "store_stats": reports.store_stats_monthly_load,
    "ad_reports": reports.ad_report_load,
}


def run_load(spark: SparkSession, root: str, dataset: str) -> str:
    """Run a dataset's load to its end; returns its task status.  The cause of a failure goes to the log."""
    loader = LOADERS.get(dataset)
    if loader is None:
        return "skipped"
    try:
        loader(spark, root).count()
    except (LoadRefused, PySparkException) as cause:
        logging.getLogger(__name__).error("load of %s failed: %s", dataset, cause)
        return "failed"
    return "success"


def nightly_warehouse_run(spark: SparkSession, root: str, start: int = RUN_START, end: int = RUN_END) -> DataFrame:
    """The whole nightly run over the landed tables: extract every dataset that is due from its own
    watermark, then transform and load it.

    Returns the run's tasks as appended to the run history, one per dataset stage.  Transforming is part of a dataset's load job, so both have one outcome.
    """
    planned = {(r["dataset"], r["etl_task"]): r["status"] for r in planned_stage_status(specs(spark, root)).collect()}
    exported = {r["dataset"]: r["status"] for r in delta_extracts(spark, root, start).collect()}
    tasks = []
    for dataset in sorted({d for d, _ in planned}):
        export, transform, load = (planned[dataset, task] for task in ("export", "transform", "load"))
        if export == "run":
            export = "success" if dataset in exported else "skipped"
        if load == "run":
            load = run_load(spark, root, dataset)
        tasks += [(dataset, "export", export), (dataset, "transform", load if transform == "run" else transform), (dataset, "load", load)]
    frame = spark.createDataFrame([(*t, start, end) for t in tasks], "data_object string, etl_task string, status string, start long, end long")
    return record_tasks(spark, root, frame, start, end).orderBy("data_object", "etl_task")
