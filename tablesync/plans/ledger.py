"""The incremental datasets, each loaded into a lasting table from its own watermark.

A run reads only nights that a dataset's table has not seen, so it costs what these nights cost,
and its log holds one row per load.  The tables of a landing folder lie together in a warehouse
folder; by default that is below the session's ``spark.checkpoint.dir``, under a name that depends
on the landing folder alone, so the next run finds them.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync import schemas
from tablesync.operators.lifetimes import UNTIL, until_replaced
from tablesync.operators.loads import BAD, NIGHT, Compaction, KeyedUpsert, TailFromDelta, TailFromMark, VersionReplace, load_pending
from tablesync.operators.merge import union_all
from tablesync.operators.quality import bad_rows_flag
from tablesync.operators.reshape import sort_rows
from tablesync.plans import catalog, documents
from tablesync.session import checkpoint_root
from tablesync.sinks.lasting import LastingTable
from tablesync.sources.tables import read_collection, read_table

#: Datasets loaded side by side; each is a few small jobs after another.
SIDE_BY_SIDE = 4


@dataclass(frozen=True)
class Dataset:
    """How a dataset's nightly extracts are read and applied."""

    columns: tuple[str, ...]
    extracts: Callable[[SparkSession, str], DataFrame]
    strategy: KeyedUpsert | TailFromDelta
    budget: int = 0


def _table(name: str, strategy: KeyedUpsert | TailFromDelta) -> Dataset:
    def extracts(spark: SparkSession, root: str) -> DataFrame:
        rows = read_table(spark, root, name)
        return rows.withColumn(BAD, bad_rows_flag(rows, schemas.REQUIRED.get(name, ())))

    return Dataset(tuple(schemas.field_names(schemas.without(schemas.TABLES[name], NIGHT))), extracts, strategy)


def _documents(name: str, ddl: str, read: Callable[[SparkSession, str], DataFrame], strategy: KeyedUpsert | TailFromDelta, key: str | None = None) -> Dataset:
    def extracts(spark: SparkSession, root: str) -> DataFrame:
        bad = F.col("_reason").isNotNull()
        return read(spark, root).withColumn(BAD, bad | F.col(key).isNull() if key else bad)

    return Dataset(tuple(schemas.field_names(ddl)), extracts, strategy, documents.BUDGETS[name])


def _layouts(spark: SparkSession, root: str) -> DataFrame:
    return catalog.flatten_layouts(read_table(spark, root, "layout_versions")).withColumn(BAD, F.lit(False))


def _attributions(spark: SparkSession, root: str) -> DataFrame:
    return documents.parse_attribution(read_collection(spark, root, "attribution")).withColumn(BAD, ~F.col("valid"))


DATASETS = {
    "order_headers": _table("order_headers", KeyedUpsert(("orderid",))),
    "order_lines": _table("order_lines", KeyedUpsert(("orderlineid",))),
    "order_boms": _table("order_boms", KeyedUpsert(("orderbomid",))),
    "location_log": _table("location_log", TailFromDelta("time")),
    "layout_versions": Dataset(catalog.LAYOUT_COLUMNS, _layouts, VersionReplace(("_id", "version"))),
    "customer": _documents("customer", schemas.CUSTOMER_DOC, documents.customer_documents, KeyedUpsert(("customerId",))),
    "merchant_edit": _documents("merchant_edit", schemas.MERCHANT_EDIT_DOC, documents.merchant_edit_documents, KeyedUpsert(("merchantId", "raisedOn"))),
    "message_status": _documents("message_status", schemas.MESSAGE_STATUS_DOC, documents.message_status_documents, TailFromMark("createdAt")),
    "attribution": Dataset(documents.ATTRIBUTION_COLUMNS, _attributions, TailFromDelta("createdAt"), documents.BUDGETS["attribution"]),
    "city_stay": _documents("city_stay", "cid bigint, cityId bigint, cityName string, enteredAt bigint, lastChecked bigint",
                            documents.city_stay_documents, Compaction(("cid", "cityId", "cityName", "enteredAt"), max_col="lastChecked"), key="cid"),
}


def warehouse_of(spark: SparkSession, root: str) -> str:
    """The folder of the lasting tables fed from the landing folder ``root``."""
    return f"{checkpoint_root(spark).rstrip('/')}/tablesync/warehouse-{zlib.crc32(root.rstrip('/').encode()):08x}"


def load_dataset(spark: SparkSession, root: str, name: str, warehouse: str | None = None) -> LastingTable:
    """Bring one dataset's table up to date with the nights landed since its last load."""
    dataset = DATASETS[name]
    extracts = dataset.extracts(spark, root).select(*dataset.columns, NIGHT, BAD)
    target = LastingTable(spark, warehouse or warehouse_of(spark, root), name, extracts.drop(BAD).schema)
    load_pending(target, extracts, dataset.strategy, dataset.budget)
    return target


def warehouse_load_ledger(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load every incremental dataset from its own watermark; returns the history of all loads so far.

    One row per dataset and night: rows read, bad ones, whether the night was loaded, the watermark
    after it and the size the table had then.  Running it again without new nights changes nothing.
    """
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        targets = list(pool.map(lambda name: load_dataset(spark, root, name, warehouse), DATASETS))
    return union_all(*(
        target.log().select(F.lit(name).alias("data_object"), F.col("load").alias(NIGHT), "rows_read", "bad_rows", "status", "next_watermark", "target_rows")
        for name, target in zip(DATASETS, targets)
    ))


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A dataset's table after all nights landed so far."""
    return load_dataset(spark, root, name).read().select(*DATASETS[name].columns)


def order_header_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Nightly keyed upsert of the order-header extracts by order id."""
    return current_table(spark, root, "order_headers")


def order_line_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Nightly keyed upsert of the order-line extracts by line id."""
    return current_table(spark, root, "order_lines")


def order_bom_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Nightly keyed upsert of the bill-of-materials extracts by BOM id."""
    return current_table(spark, root, "order_boms")


def location_log_tail_load(spark: SparkSession, root: str) -> DataFrame:
    """Nightly reload of the location log's tail: rows from the night's earliest time on are replaced
    by the night's extract; a night without times keeps every dated row.  Earlier days stay untouched."""
    return current_table(spark, root, "location_log")


def layout_version_load(spark: SparkSession, root: str) -> DataFrame:
    """Nightly load of versioned storefront pages: every row of each (page, version) in the night's
    extract is replaced, retained rows are made distinct; in page order."""
    return sort_rows(current_table(spark, root, "layout_versions"), ["_id", "version", "sortOrder"])


def customer_document_load(spark: SparkSession, root: str) -> DataFrame:
    """Nightly upsert of landed customer documents by customer id; a night with any bad document is refused."""
    return current_table(spark, root, "customer")


def customer_document_load_nightly(spark: SparkSession, root: str) -> DataFrame:
    """Every customer document that a night brought into the table, with the night that replaced it and
    the night's entry in the run history; a refused night has one row without a customer."""
    log = load_dataset(spark, root, "customer").log()
    number = F.row_number().over(Window.orderBy("load")).cast("bigint")  # one row per night
    entries = log.select(
        number.alias("job_id"), F.col("load").alias(NIGHT), F.col("status").alias("load_status"), F.col("bad_rows").alias("bad_docs"), "next_watermark",
    )
    columns = DATASETS["customer"].columns
    docs = documents.customer_documents(spark, root).select(*columns, NIGHT)
    loaded = docs.join(F.broadcast(entries.where("load_status = 'success'").select(NIGHT)), NIGHT, "left_semi")
    rows = until_replaced(loaded, ["customerId"], NIGHT).withColumnRenamed(UNTIL, "replaced_at")
    return entries.join(rows, NIGHT, "left").select(*entries.columns, *columns, "replaced_at")


def merchant_edit_load(spark: SparkSession, root: str) -> DataFrame:
    """Nightly upsert of merchant edit requests by merchant and request time, compared column by
    column; a null key part never matches, and each request's change list stays intact."""
    return current_table(spark, root, "merchant_edit")


def message_status_tail_load(spark: SparkSession, root: str) -> DataFrame:
    """Nightly reload of the message-status log from the watermark on: the previous loaded night minus
    ten seconds.  A night may skip ten bad documents and is refused above that."""
    return current_table(spark, root, "message_status")


def attribution_event_load(spark: SparkSession, root: str) -> DataFrame:
    """Nightly load of attribution events, which replace the table from the night's earliest creation
    time on; a night with an invalid event is refused."""
    return current_table(spark, root, "attribution")


def city_stay_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Append each night's city-stay reports and compact them to one row per stay (customer, city id,
    city name, entry time) with its latest check time; a night with a bad report appends nothing."""
    return current_table(spark, root, "city_stay")
