"""Deal catalogue and storefront layouts.

Deals arrive as full dumps of the collection, storefront pages as versioned documents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.filters import changed_since_nested, filter_flags
from tablesync.operators.reshape import flatten_repeated
from tablesync.plans.common import NIGHT, publish
from tablesync.session import scratch_dir
from tablesync.sinks import read_days, replace_days
from tablesync.sources.tables import read_table

# Incremental document extracts test times from 2026-09-01 00:00 India time on (epoch ms).
DEAL_MARK_MS = 1788201000000
SNAPSHOT_DATE = dt.date(2026, 9, 30)

DEAL_HISTORY_COLUMNS = (
    "dealId", "merchantId", "soldCount", "isDeleted", "isPublished", "isSoldOut", "createdAt",
    "updatedAt", "dealValidityEndDate",
)
OFFER_COLUMNS = {
    "_id": "offer_id", "isSoldOut": "offer_is_sold_out", "startAt": "offer_start_at",
    "endAt": "offer_end_at", "expiresAt": "offer_expires_at",
}


def deals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "deal_docs")


def published_deals(dump: DataFrame) -> DataFrame:
    """Deals that are published and not deleted; a null flag excludes the deal."""
    return filter_flags(dump, isPublished=True, isDeleted=False)


def offer_snapshot(current: DataFrame, day: dt.date) -> DataFrame:
    """One dated row per offer of each deal; a deal without offers keeps one row."""
    flat = flatten_repeated(current, "offers", OFFER_COLUMNS, keep=list(DEAL_HISTORY_COLUMNS))
    return flat.select(F.lit(day).alias("snapshot_date"), *DEAL_HISTORY_COLUMNS, *OFFER_COLUMNS.values())


def deal_snapshot_history(spark: SparkSession, root: str, day: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Before a refresh, append the outgoing deal table to its history as one dated row per
    offer; a rerun for the same day replaces that day's shard instead of appending again."""
    history = scratch_dir(spark, "deal_history") + "/deal_history"
    replace_days(offer_snapshot(deals(spark, root), day), history, "snapshot_date")
    cols = ["snapshot_date", *DEAL_HISTORY_COLUMNS, *OFFER_COLUMNS.values()]
    return read_days(spark, history).select(*cols)


def deal_full_refresh(spark: SparkSession, root: str, day: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Full refresh of the deal table from the dump: snapshot the outgoing table into its
    history, then replace the table wholesale with the published, undeleted deals."""
    dump = deals(spark, root)
    history = scratch_dir(spark, "deal_history") + "/deal_history"
    replace_days(offer_snapshot(dump, day), history, "snapshot_date")
    return publish(published_deals(dump), "deals")


def deals_with_changed_offers(spark: SparkSession, root: str, mark: int = DEAL_MARK_MS) -> DataFrame:
    """Deals created or updated at or after the mark, or with an offer starting at or after it."""
    return changed_since_nested(deals(spark, root), ["createdAt", "updatedAt", "offers[].startAt"], mark, inclusive=True)


# --- storefront layouts -------------------------------------------------------------------------

LAYOUT_COLUMNS = (
    "_id", "version", "platform", "isActive", "isDefault", "sectionId", "sectionType", "displayName",
    "sortOrder", "visibleCount", "totalCount", "isPrimarySpot", "category", "categoryPermaLink",
)


def flatten_layouts(docs: DataFrame) -> DataFrame:
    """One row per section of each page version, with the page's fields."""
    return flatten_repeated(docs, "sectionDefinitions", keep=["_id", "version", "platform", "isActive", "isDefault", NIGHT])
