"""Product-analytics events and e-mail vendor events, loaded into daily shards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync import schemas
from tablesync.functions.jsonkeys import normalised_keys, parse_properties, property_by_key
from tablesync.operators.quality import passing_nights
from tablesync.operators.reshape import decode_event_variants
from tablesync.session import scratch_dir
from tablesync.sinks import load_days
from tablesync.sources.archives import read_zipped_csv
from tablesync.sources.files import bind_fields
from tablesync.sources.tables import read_table

# Properties kept from each product-analytics event, by normalised key, with their types.
APP_EVENT_PROPERTIES = (
    ("time", "bigint"), ("distinct_id", "string"), ("src_city", "string"), ("city", "string"),
    ("os", "string"), ("mp_country_code", "string"), ("page_type", "string"),
    ("campaign_id", "string"), ("deal_id", "string"), ("duration", "double"),
    ("search_term", "string"), ("app_version", "string"),
)
APP_EVENT_COLUMNS = ("event", "dt", *[name for name, _ in APP_EVENT_PROPERTIES])
# Unparseable event lines a day may skip before its load fails.
APP_EVENT_LINE_BUDGET = 50
FEED_LAG_DAYS = 1


def normalise_app_events(raw: DataFrame) -> DataFrame:
    """One row per event with its properties read by normalised key; ``dt`` is the drop day.

    Ids given as numbers become their decimal text; absent keys give null.  ``_bad`` marks a
    line whose properties are not a JSON object.
    """
    parsed = raw.select("event", F.col("drop_date").alias("dt"), parse_properties(F.col("properties")).alias("_props"))
    keys, norm = normalised_keys(F.col("_props"))
    staged = parsed.select("event", "dt", "_props", keys.alias("_keys"), norm.alias("_norm"))
    props = [
        property_by_key(F.col("_props"), F.col("_keys"), F.col("_norm"), name).try_cast(dtype).alias(name)
        for name, dtype in APP_EVENT_PROPERTIES
    ]
    return staged.select("event", "dt", *props, F.col("_props").isNull().alias("_bad"))


def clean_app_events(raw: DataFrame, budget: int = APP_EVENT_LINE_BUDGET) -> DataFrame:
    """Normalised events of the days within the unparseable-line budget, bad lines skipped."""
    return days_within_budget(normalise_app_events(raw), budget)


def days_within_budget(rows: DataFrame, budget: int = APP_EVENT_LINE_BUDGET) -> DataFrame:
    """Good rows of the days with at most ``budget`` bad ones, from ``normalise_app_events``."""
    return passing_nights(rows, F.col("_bad"), budget, night="dt").where(~F.col("_bad")).drop("_bad")


def app_event_daily_load(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Daily load of product-analytics events into the shard of their drop day.

    With ``as_of`` one run reads the lagged day (T-1); without it the backfill covers every
    drop day.  Each shard written is replaced, other days are left alone.
    """
    raw = read_table(spark, root, "app_events")
    if as_of is not None:
        raw = raw.where(F.col("drop_date") == F.lit(as_of - dt.timedelta(days=FEED_LAG_DAYS)))
    return load_days(clean_app_events(raw), scratch_dir(spark, "app_events") + "/app_events", "dt").select(*APP_EVENT_COLUMNS)


# --- e-mail vendor events -----------------------------------------------------------------------

# Event codes of the e-mail vendor and their labels.
MAIL_EVENT_LABELS = {
    1: "Bulk Mail Send Events",
    2: "Event Based Mail Send Events",
    3: "Bulk Mail Bounce Events",
    10: "Open Events",
    20: "Click Events",
    30: "Transaction Events",
    50: "Unsubscribe Events",
}
# Output column <- (overloaded input column, event codes that set it).
MAIL_EVENT_VARIANTS = {
    "resultcode": ("resultcode_ip", (1, 2, 3)),
    "mimetype": ("mimetype_part", (1, 2)),
    "email": ("email_redirect", (1, 2)),
    "sendtime": ("sendtime_url", (2,)),
    "eid": ("eid_clicktime", (2,)),
    "ip": ("resultcode_ip", (10, 20, 30)),
    "part": ("mimetype_part", (10, 20, 30)),
    "redirect": ("email_redirect", (20, 30)),
    "url": ("sendtime_url", (20, 30)),
    "clicktime": ("eid_clicktime", (30,)),
    "txid": ("txid", (30,)),
    "amount": ("amount", (30,)),
    "items_val2": ("items_val2", (30,)),
    "val3": ("val3", (30,)),
    "val4": ("val4", (30,)),
}
NOT_APPLICABLE = "<Not Applicable>"
MAIL_EVENT_COLUMNS = (
    "event_type", "event_type_id", "timestamp", "issueid", "uid", *MAIL_EVENT_VARIANTS, "file_date",
)


def decode_mail_events(raw: DataFrame) -> DataFrame:
    """Decode overloaded positional columns into named ones by event code, in one projection.
    Unknown and null codes are dropped."""
    return decode_event_variants(
        raw, "event_type_id", MAIL_EVENT_LABELS, MAIL_EVENT_VARIANTS,
        passthrough=("event_type_id", "timestamp", "issueid", "uid", "file_date"), filler=NOT_APPLICABLE,
    ).select(*MAIL_EVENT_COLUMNS)


def mail_event_decode_load(spark: SparkSession, root: str) -> DataFrame:
    """Decode the staged e-mail events (read once, not once per code) and replace each
    ``file_date`` shard, so a rerun does not duplicate a day."""
    decoded = decode_mail_events(read_table(spark, root, "mail_events"))
    return load_days(decoded, scratch_dir(spark, "mail_events") + "/mail_events", "file_date").select(*MAIL_EVENT_COLUMNS)


# --- zipped vendor files ------------------------------------------------------------------------

def archive_day(archive: Column) -> Column:
    """The date in an archive's name, such as ``keys_20260701.zip``."""
    return F.to_date(F.regexp_extract(archive, r"([0-9]{8})\.zip$", 1), "yyyyMMdd")


def read_event_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The staged e-mail events of the daily archives below ``folder``; an empty field is null."""
    records = read_zipped_csv(spark, folder, "events_*").withColumn("file_date", archive_day(F.col("archive")))
    return bind_fields(records, schemas.without(schemas.MAIL_EVENTS, "file_date"), keep=("file_date",))


def load_mailing_keys(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load the mailing keys of the daily archives below ``folder`` into ``table``, a shard per day.

    The keys give each issue of a mailing its name and subject line.  The header is skipped, fields are bound
    by position and an empty one is null.  A day with a record that is short, long or has a bad number loads
    nothing.  Days without an archive keep their shard.
    """
    fields = schemas.struct_type(schemas.MAILING_KEYS).fields
    records = read_zipped_csv(spark, folder, "mailing_keys_*").where("record_no > 1").withColumn("file_date", archive_day(F.col("archive")))
    bad = F.size("fields") != len(fields)
    for i, f in enumerate(fields):
        text = F.nullif(F.get("fields", F.lit(i)), F.lit(""))
        bad = bad | (text.isNotNull() & text.try_cast(f.dataType).isNull())
    good = passing_nights(records.withColumn("_bad", bad), F.col("_bad"), 0, night="file_date")
    keys = bind_fields(good, schemas.MAILING_KEYS, keep=("file_date",))
    return load_days(keys, table, "file_date").select("file_date", *keys.drop("file_date").columns)
