"""Order tables: change-capture extracts, the derived order-line table and
bookmarks.

Every function of ``(spark, root)`` reads the landed tables below ``root`` and returns the
job's result.  The nightly loads themselves are in ``plans.ledger``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync import schemas
from tablesync.functions.times import local_date, ms_to_12h_clock, scale_epoch
from tablesync.operators.audit import high_water_marks
from tablesync.operators.filters import changed_or_undated, changed_since, changed_with_status
from tablesync.operators.joins import join_lines_to_bom, lines_without_bom
from tablesync.plans.common import NIGHT, latest_version, nightly_upserts, publish
from tablesync.session import scratch_dir
from tablesync.sinks import read_extract, write_extract
from tablesync.sources.tables import read_table

# The watermark of the incremental extracts: 2026-09-01 00:00 India time, epoch milliseconds.
EXTRACT_MARK_MS = 1788201000000
# The status code whose changes the status-history extract follows.
TRACKED_STATUS = 7

HEADER_COLUMNS = schemas.without(schemas.ORDER_HEADERS, NIGHT)
LINE_COLUMNS = schemas.without(schemas.ORDER_LINES, NIGHT)
BOM_COLUMNS = schemas.without(schemas.ORDER_BOMS, NIGHT)


def _columns(ddl: str) -> list[str]:
    return schemas.field_names(ddl)


def headers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_headers")


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_lines")


def boms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_boms")


# --- nightly keyed loads ------------------------------------------------------------------------

def current_headers(extracts: DataFrame) -> DataFrame:
    """The order table after upserting every extract by ``orderid`` (keeps ``extracted_at``)."""
    return nightly_upserts(extracts, ["orderid"], schemas.REQUIRED["order_headers"])


def current_lines(extracts: DataFrame) -> DataFrame:
    """The order-line table after upserting every extract by ``orderlineid``."""
    return nightly_upserts(extracts, ["orderlineid"], schemas.REQUIRED["order_lines"])


def current_boms(extracts: DataFrame) -> DataFrame:
    """The BOM table after upserting every extract by ``orderbomid``."""
    return nightly_upserts(extracts, ["orderbomid"], schemas.REQUIRED["order_boms"])


def order_line_group_replace(spark: SparkSession, root: str) -> DataFrame:
    """Order-line replica refresh that replaces every line of each order an extract touches.

    Unlike the per-line upsert, a line missing from its order's latest extract disappears.
    """
    replica = nightly_upserts(lines(spark, root), ["orderid"])
    return publish(replica.select(*_columns(LINE_COLUMNS)), "order_line_replica")


# --- source scans and change capture -----------------------------------------------------------

def source_headers(extracts: DataFrame) -> DataFrame:
    """The order-header source as it stood at the last extract: one row per order.

    For each order, the row of its greatest ``extracted_at``; remaining ties take the greatest
    ``updatedat`` (null lowest), then the greatest status.
    """
    return latest_version(extracts, "orderid", order=("updatedat", "status")).drop(NIGHT)


def order_source_scan(spark: SparkSession, root: str) -> DataFrame:
    """Full scan of the order-header source, replacing the full-refresh target wholesale."""
    return publish(source_headers(headers(spark, root)).select(*_columns(HEADER_COLUMNS)), "order_source")


def changed_orders_since(spark: SparkSession, root: str, mark: int = EXTRACT_MARK_MS) -> DataFrame:
    """Order headers created or updated strictly after the watermark."""
    return changed_since(headers(spark, root), mark, ["createdat", "updatedat"])


def changed_or_undated_lines(spark: SparkSession, root: str, mark: int = EXTRACT_MARK_MS) -> DataFrame:
    """Order lines changed after the watermark, plus lines with no creation time."""
    return changed_or_undated(lines(spark, root), mark, ["createdat", "updatedat"], null_col="createdat")


def changed_orders_with_status(spark: SparkSession, root: str, mark: int = EXTRACT_MARK_MS,
                               status: int = TRACKED_STATUS) -> DataFrame:
    """Order headers updated after the watermark into one status code."""
    return changed_with_status(headers(spark, root), mark, status, cols=["updatedat"])


def order_extract_export(spark: SparkSession, root: str, mark: int = EXTRACT_MARK_MS) -> DataFrame:
    """Write the changed order headers as one gzip CSV extract with a header line, and return
    the extract as the loader reads it back."""
    changed = changed_orders_since(spark, root, mark)
    path = write_extract(changed, scratch_dir(spark, "order_extract") + "/order_headers", fmt="csv")
    return read_extract(spark, path, schemas.ORDER_HEADERS)


def order_high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Polling bookmarks: the separate maxima of creation and update time per order table."""
    parts = []
    for name in ("order_headers", "order_lines", "order_boms"):
        marks = high_water_marks(read_table(spark, root, name))
        parts.append(marks.select(F.lit(name).alias("table_name"), "max_createdat", "max_updatedat"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def validity_spans(extracts: DataFrame, key: str, night: str = NIGHT) -> DataFrame:
    """Each row of a keyed table with the times between which extracts of its key held it unchanged.

    ``valid_from`` is the first such extract and ``valid_to`` the key's next one after them (null: it still
    holds).  Extracts without the key change nothing.  Repeated rows count once.
    """
    columns = [c for c in extracts.columns if c != night]
    of_key = Window.partitionBy(key).orderBy(night)
    taken = extracts.select(key, night).distinct().select(key, night, F.row_number().over(of_key).alias("_n"), F.lead(night).over(of_key).alias("_next"))
    rows = extracts.distinct().join(taken, [key, night])
    run = F.col("_n") - F.row_number().over(Window.partitionBy(*columns).orderBy(night))  # the same while no extract is skipped
    ends = F.max(F.struct(night, "_next"))["_next"]
    return rows.withColumn("_run", run).groupBy(*columns, "_run").agg(F.min(night).alias("valid_from"), ends.alias("valid_to")).drop("_run")


def order_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state of each order with the extracts between which the warehouse held it."""
    return validity_spans(headers(spark, root), "orderid")


def order_local_times(spark: SparkSession, root: str) -> DataFrame:
    """Order epochs as business-zone dates and 12-hour clock times."""
    src = source_headers(headers(spark, root))
    return src.select(
        "orderid",
        local_date(F.col("createdat")).alias("created_date"),
        ms_to_12h_clock(F.col("createdat")).alias("created_time"),
        local_date(F.col("updatedat")).alias("updated_date"),
        scale_epoch(F.col("createdat"), "ms", "s").alias("created_epoch_s"),
    )


# --- the derived order-line table ---------------------------------------------------------------

def order_line_view_build(spark: SparkSession, root: str) -> DataFrame:
    """Full build of the derived order-line table from the current lines and BOMs."""
    view = join_lines_to_bom(current_lines(lines(spark, root)), current_boms(boms(spark, root)))
    return publish(view, "order_line_view")


def order_lines_missing_bom(spark: SparkSession, root: str) -> DataFrame:
    """Current order lines that no BOM row matches: the rows the derived table drops."""
    return lines_without_bom(current_lines(lines(spark, root)), current_boms(boms(spark, root)))
