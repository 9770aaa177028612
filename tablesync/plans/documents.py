"""Landed documents: customers, merchant edits, message statuses, city stays, attribution
events, payments and affiliate-network reports.

Documents are read against their declared schemas with ``functions.values.conform``; a document
that is not a JSON object, lacks a required field or holds a value that does not convert is bad.
Each distinct ``extracted_at`` is one night, and a night with more bad documents than its
loader's budget loads nothing.  The nightly loads themselves are in ``plans.ledger``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync import schemas
from tablesync.functions.times import local_text_to_epoch_ms, report_day
from tablesync.functions.values import conform, conform_frame, parse_typed, to_long
from tablesync.operators.merge import replay_upserts, union_all
from tablesync.operators.quality import night_budget, passing_nights
from tablesync.operators.reshape import flatten_repeated
from tablesync.plans.common import NIGHT
from tablesync.session import scratch_dir
from tablesync.sinks import load_days, replace_table
from tablesync.sources.tables import read_collection

# Error budgets of the document loaders: bad documents a night may skip before it fails.
BUDGETS = {"customer": 0, "merchant_edit": 0, "city_stay": 0, "attribution": 0, "message_status": 10}
# Daily vendor reports may skip this many bad rows per report day.
REPORT_ROW_BUDGET = 50
# First nightly extract time (00:02 India time, 2026-07-01) and the number of nights covered.
FIRST_EXTRACT = 1782844320
NIGHTS = 92
DAY_SECONDS = 86400

NOT_JSON, MISSING_REQUIRED, BAD_VALUE = "not_json", "missing_required", "bad_value"


def _fields(ddl: str) -> list[str]:
    return schemas.field_names(ddl)


def read_documents(docs: DataFrame, ddl: str, required: str | None = None) -> DataFrame:
    """Typed documents with ``extracted_at``, the raw ``doc`` and ``_reason`` (null when good)."""
    typed = conform_frame(docs, "doc", ddl, keep=[NIGHT, "doc"], flags={"_is_object": "$", "_complete": required or "$"})
    reason = F.when(~F.col("_is_object"), F.lit(NOT_JSON)).when(~F.col("_complete"), F.lit(MISSING_REQUIRED))
    return typed.withColumn("_reason", reason.when(F.size("_errors") > 0, F.lit(BAD_VALUE))).drop("_errors", "_is_object", "_complete")


# --- customers ----------------------------------------------------------------------------------

def customer_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_documents(read_collection(spark, root, "customer"), schemas.CUSTOMER_DOC, required="customerId")


def current_customers(docs: DataFrame) -> DataFrame:
    good = passing_nights(docs, F.col("_reason").isNotNull(), BUDGETS["customer"])
    return replay_upserts(good, ["customerId"]).select(*_fields(schemas.CUSTOMER_DOC))


def customer_document_validation(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine report: each bad customer document with the reason it fails the schema."""
    docs = customer_documents(spark, root)
    return docs.where(F.col("_reason").isNotNull()).select(NIGHT, "doc", F.col("_reason").alias("reason"))


def customer_address_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per address of the current customer table, keeping customers without one."""
    customers = current_customers(customer_documents(spark, root))
    return flatten_repeated(customers, "addresses", {
        "_id": "address_id", "city": "city", "isDeleted": "address_is_deleted",
        "isPrimary": "is_primary", "createdAt": "address_created_at",
    }, keep=["customerId"])


# --- merchant edit requests ---------------------------------------------------------------------

def merchant_edit_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_documents(read_collection(spark, root, "merchant_edit"), schemas.MERCHANT_EDIT_DOC)


# --- message status log -------------------------------------------------------------------------

def message_status_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_documents(read_collection(spark, root, "message_status"), schemas.MESSAGE_STATUS_DOC)


# --- city stays ---------------------------------------------------------------------------------

def city_stay_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_documents(read_collection(spark, root, "city_stay"), schemas.CITY_STAY_DOC, required="cid")


# --- attribution events -------------------------------------------------------------------------

ATTRIBUTION_COLUMNS = (
    "createdAt", "event_name", "event_time", "event_time_epoch", "click_time", "click_time_epoch",
    "install_time", "install_time_epoch", "downloaded_time", "downloaded_time_epoch", "af_ad_id",
    "install_device_id",
)


def parse_attribution(docs: DataFrame) -> DataFrame:
    """Expand the embedded JSON payload and add epoch milliseconds for its local times.

    ``createdAt`` comes from the envelope (0 when null), replacing the payload's.  Click,
    install and download epochs are 0 when the time is missing or does not parse; the event time
    is mandatory and marks the document invalid when it is unusable.
    """
    env = F.from_json("doc", "createdAt string, payload string")
    p = F.from_json(env.getField("payload"), schemas.ATTRIBUTION_PAYLOAD)
    event_epoch = local_text_to_epoch_ms(p.getField("event_time"))

    def optional_epoch(name: str) -> Column:
        return F.coalesce(local_text_to_epoch_ms(p.getField(name)), F.lit(0).cast("bigint")).alias(f"{name}_epoch")

    return docs.select(
        F.coalesce(to_long(env.getField("createdAt")), F.lit(0).cast("bigint")).alias("createdAt"),
        p.getField("event_name").alias("event_name"),
        p.getField("event_time").alias("event_time"),
        event_epoch.alias("event_time_epoch"),
        p.getField("click_time").alias("click_time"),
        optional_epoch("click_time"),
        p.getField("install_time").alias("install_time"),
        optional_epoch("install_time"),
        p.getField("downloaded_time").alias("downloaded_time"),
        optional_epoch("downloaded_time"),
        p.getField("af_ad_id").alias("af_ad_id"),
        p.getField("install_device_id").alias("install_device_id"),
        NIGHT,
        event_epoch.isNotNull().alias("valid"),
    )


def attribution_payload_parse(spark: SparkSession, root: str) -> DataFrame:
    """Attribution events with their payloads expanded and local times as epoch milliseconds."""
    return parse_attribution(read_collection(spark, root, "attribution"))


def attribution_extract_guard(spark: SparkSession, root: str, first: int = FIRST_EXTRACT,
                              nights: int = NIGHTS) -> DataFrame:
    """Per nightly extract time: the attribution rows it holds, and whether it may load."""
    counts = read_collection(spark, root, "attribution").groupBy(NIGHT).agg(F.count(F.lit(1)).alias("rows"))
    calendar = spark.range(1, nights + 1).select((F.lit(first) + F.col("id") * F.lit(DAY_SECONDS)).alias(NIGHT))
    joined = calendar.join(counts, on=NIGHT, how="left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return joined.select(NIGHT, rows.alias("rows"), (rows > 0).alias("passed"))


# --- payments -----------------------------------------------------------------------------------

def payment_routes(docs: DataFrame) -> dict[int, DataFrame]:
    """Payment documents split by mode into one frame per gateway route.

    Only the exact text ``"1"``, ``"2"`` or ``"3"`` routes; numbers, other text and null are
    dropped.  Each route parses ``gatewayResponse`` with its own layout.
    """
    v = parse_typed(F.col("doc"))
    mode_value = F.try_variant_get(v, "$.paymentMode", "string")
    mode_is_text = F.schema_of_variant(F.try_variant_get(v, "$.paymentMode", "variant")) == F.lit("STRING")
    env = F.from_json("doc", "createdAt string, orderId string, gatewayResponse string")
    base = docs.select(
        F.when(mode_is_text, mode_value).alias("_mode"),
        to_long(env.getField("orderId")).alias("orderId"),
        to_long(env.getField("createdAt")).alias("createdAt"),
        env.getField("gatewayResponse").alias("_response"),
    )
    routes = {}
    for route, ddl in schemas.PAYMENT_ROUTES.items():
        rows = base.where(F.col("_mode") == F.lit(str(route)))
        gateway = conform(F.col("_response"), ddl).value
        routes[route] = rows.select(F.lit(route).cast("bigint").alias("route"), "orderId", "createdAt",
                                    gateway.alias("gatewayResponse"))
    return routes


def _unified(route: int, df: DataFrame) -> DataFrame:
    g = F.col("gatewayResponse")
    status, amount = {1: ("status", "amount"), 2: ("STATUS", "TXNAMOUNT"), 3: ("statuscode", "amount")}[route]
    resp = g.getField("RESPCODE") if route == 2 else F.lit(None).cast("bigint")
    return df.select("route", "orderId", "createdAt", g.getField(status).alias("gateway_status"),
                     g.getField(amount).cast("double").alias("gateway_amount"), resp.alias("resp_code"))


def payment_gateway_split_load(spark: SparkSession, root: str) -> DataFrame:
    """Route payments by mode to three gateway tables, each with its own response layout, and
    replace each table wholesale; returns the routed rows in one common shape."""
    out = scratch_dir(spark, "payment_gateways")
    parts = []
    for route, rows in payment_routes(read_collection(spark, root, "payment")).items():
        path = replace_table(rows, f"{out}/route_{route}")
        parts.append(_unified(route, spark.read.parquet(path)))
    return union_all(*parts)


# --- affiliate-network reports ------------------------------------------------------------------

CONVERSION_COLUMNS = (
    ("Stat", "id", "Stat_id"), ("Stat", "datetime", "Stat_datetime"), ("Stat", "payout", "Stat_payout"),
    ("Stat", "status", "Stat_status"), ("Stat", "affiliate_id", "Stat_affiliate_id"),
    ("Offer", "name", "Offer_name"), ("Offer", "id", "Offer_id"),
)


def flatten_conversions(docs: DataFrame) -> DataFrame:
    """One row per element of ``response.data.data``; member ``{A: {b: v}}`` becomes ``A_b``.
    Missing values stay real nulls.  ``dt`` is the report day, the day before the extract."""
    items = F.from_json("doc", "response struct<data: struct<data: array<string>>>")
    exploded = docs.select(NIGHT, F.explode(items.getField("response").getField("data").getField("data")).alias("_item"))
    row = conform(F.col("_item"), schemas.CONVERSION_ROW)
    typed = exploded.select(NIGHT, row.value.alias("_row"), (F.size(row.errors) > 0).alias("_bad"))
    return typed.select(
        *[F.col("_row").getField(a).getField(b).alias(name) for a, b, name in CONVERSION_COLUMNS],
        report_day(F.col(NIGHT)).alias("dt"),
        "_bad",
    )


def conversion_report_load(spark: SparkSession, root: str) -> DataFrame:
    """Daily conversion report load: flatten the list envelope and replace each report day's
    shard; a day may skip up to 50 bad rows and fails above that."""
    rows = flatten_conversions(read_collection(spark, root, "conversion"))
    good = passing_nights(rows, F.col("_bad"), REPORT_ROW_BUDGET, night="dt").where(~F.col("_bad")).drop("_bad")
    return load_days(good, scratch_dir(spark, "conversions") + "/conversions", "dt").select(*[n for _, _, n in CONVERSION_COLUMNS], "dt")


def unnest_affiliates(docs: DataFrame) -> DataFrame:
    """One row per entry of the id-keyed ``response.data`` object, from its ``Affiliate`` member."""
    envelope = F.from_json("doc", "response struct<data: map<string, string>>")
    entries = docs.select(NIGHT, F.explode(F.map_values(envelope.getField("response").getField("data"))).alias("_entry"))
    member = conform(F.from_json("_entry", "Affiliate string").getField("Affiliate"), schemas.AFFILIATE_ROW).value
    typed = entries.select(NIGHT, member.alias("_m"))
    return typed.select(
        F.col("_m.id").alias("affiliate_id"), F.col("_m.company").alias("company"),
        F.col("_m.status").alias("status"), F.col("_m.city").alias("city"),
        report_day(F.col(NIGHT)).alias("dt"),
    )


def affiliate_report_load(spark: SparkSession, root: str) -> DataFrame:
    """Weekly affiliate directory load, stored in the shard of its report day."""
    rows = unnest_affiliates(read_collection(spark, root, "affiliate"))
    return load_days(rows, scratch_dir(spark, "affiliates") + "/affiliates", "dt").select("affiliate_id", "company", "status", "city", "dt")


# --- error budgets ------------------------------------------------------------------------------

def error_budget_check(spark: SparkSession, root: str) -> DataFrame:
    """Per collection and night: landed documents, bad ones under that loader's rules, the
    budget and whether the night may load."""
    bad_flags = {
        "customer": customer_documents(spark, root).select(NIGHT, F.col("_reason").isNotNull().alias("_bad")),
        "merchant_edit": merchant_edit_documents(spark, root).select(NIGHT, F.col("_reason").isNotNull().alias("_bad")),
        "city_stay": city_stay_documents(spark, root).select(
            NIGHT, (F.col("_reason").isNotNull() | F.col("cid").isNull()).alias("_bad")),
        "attribution": attribution_payload_parse(spark, root).select(NIGHT, (~F.col("valid")).alias("_bad")),
        "message_status": message_status_documents(spark, root).select(NIGHT, F.col("_reason").isNotNull().alias("_bad")),
    }
    parts = [
        night_budget(df, F.col("_bad"), BUDGETS[name]).select(F.lit(name).alias("collection"), "*")
        for name, df in bad_flags.items()
    ]
    return union_all(*parts)

