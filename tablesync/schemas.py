"""Declared schemas of the landed tables and documents.

Schemas are fixed and applied on load; nothing is inferred.  Each entry is Spark DDL, so a reader
can pass it straight to ``spark.read.schema`` or ``from_json``.  ``REQUIRED`` lists the fields a
loader counts as bad when null, since file readers do not enforce ``NOT NULL`` themselves.
"""

from __future__ import annotations

from pyspark.sql.types import StructType, _parse_datatype_string

ORDER_HEADERS = (
    "orderid bigint, createdat bigint, updatedat bigint, customerid string, promocode string, "
    "status bigint, totalprice bigint, ispaid string, buyinglat double, extracted_at bigint"
)
ORDER_LINES = (
    "orderlineid bigint, orderid bigint, productid bigint, status bigint, createdat bigint, "
    "createdby string, updatedat bigint, updatedby string, vouchercode string, extracted_at bigint"
)
ORDER_BOMS = (
    "orderbomid bigint, orderid bigint, productid bigint, createdat bigint, updatedat bigint, "
    "dealid string, merchantid string, title string, quantity bigint, unitprice double, "
    "finalprice double, status bigint, vouchercode string, bookingdate date, extracted_at bigint"
)
OFFER = "struct<_id:bigint,isSoldOut:boolean,startAt:bigint,endAt:bigint,expiresAt:bigint>"
DEAL_DOCS = (
    f"dealId bigint, merchantId bigint, title string, soldCount bigint, offers array<{OFFER}>, "
    "isDeleted boolean, isPublished boolean, isSoldOut boolean, createdAt bigint, updatedAt bigint, "
    "dealValidityEndDate bigint, mappedCategories array<string>"
)
SECTION = (
    "struct<sectionId:bigint,sectionType:string,displayName:string,sortOrder:bigint,"
    "visibleCount:bigint,totalCount:bigint,isPrimarySpot:boolean,category:string,"
    "categoryPermaLink:string>"
)
LAYOUT_VERSIONS = (
    f"_id bigint, sectionDefinitions array<{SECTION}>, isActive boolean, platform string, "
    "version bigint, isDefault boolean, extracted_at bigint"
)
LOCATION_LOG = (
    "customerId bigint, actionType string, location struct<type:string,coordinates:array<double>>, "
    "time bigint, extracted_at bigint"
)
APP_EVENTS = "drop_date date, event string, properties string"
MAIL_EVENTS = (
    "file_date date, event_type_id bigint, timestamp string, issueid string, uid string, "
    "resultcode_ip string, mimetype_part string, email_redirect string, sendtime_url string, "
    "eid_clicktime string, txid string, amount string, items_val2 string, val3 string, val4 string"
)
MAILING_KEYS = "issueid string, issuename string, timesent bigint, mailing_id bigint, subject string, mailing_name string"
REPORT_FILES = "file_name string, line_no bigint, line string"
LANDED_DOCS = "collection string, extracted_at bigint, doc string"
RUN_HISTORY = (
    "job_id bigint, etl_job_start_epoch bigint, etl_job_start_ts string, etl_job_status string, "
    "etl_job_end_epoch bigint, etl_job_end_ts string, data_object string, etl_task string, "
    "data_object_task_start_epoch bigint, data_object_task_start_ts string, "
    "data_object_task_status string, data_object_task_end_epoch bigint, data_object_task_end_ts string"
)
DATASET_SPECS = (
    "dataset string, mode string, run_flag string, extract_flag string, transform_flag string, "
    "load_flag string, start_epoch string"
)

TABLES = {
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "order_boms": ORDER_BOMS,
    "deal_docs": DEAL_DOCS,
    "layout_versions": LAYOUT_VERSIONS,
    "location_log": LOCATION_LOG,
    "app_events": APP_EVENTS,
    "mail_events": MAIL_EVENTS,
    "report_files": REPORT_FILES,
    "landed_docs": LANDED_DOCS,
    "run_history": RUN_HISTORY,
    "dataset_specs": DATASET_SPECS,
}

REQUIRED = {
    "order_headers": ["orderid"],
    "order_lines": ["orderlineid"],
    "order_boms": ["orderbomid", "orderid", "productid"],
}

# Documents landed from the document stores, as declared for their loaders.
CUSTOMER_DOC = (
    "customerId string, name string, dob struct<day:bigint,month:bigint,year:bigint>, "
    "isDeleted boolean, createdAt bigint, deviceIds array<string>, lastModifiedAt bigint, "
    "addresses array<struct<_id:string,city:string,isDeleted:boolean,isPrimary:boolean,createdAt:bigint>>"
)
MERCHANT_EDIT_DOC = (
    "merchantId bigint, raisedBy string, raisedOn bigint, raisedFrom string, "
    "changeRequest array<struct<attribute:string,resolution:string,resolvedBy:string,resolvedOn:bigint>>, "
    "isRequestResolved boolean, resolvedOn bigint"
)
MESSAGE_STATUS_DOC = "messageId bigint, lifeCycleStatus bigint, statusMessage string, createdAt bigint"
CITY_STAY_DOC = "cid bigint, cityId bigint, cityName string, enteredAt bigint, lastChecked bigint"
ATTRIBUTION_PAYLOAD = (
    "event_time string, event_name string, click_time string, install_time string, "
    "downloaded_time string, af_ad_id string, install_device_id string"
)
# Each payment route carries its own gateway response layout.
PAYMENT_ROUTES = {
    1: "txnid string, amount double, status string, mihpayid string",
    2: "ORDERID bigint, TXNDATETIME string, TXNAMOUNT double, STATUS string, RESPCODE bigint",
    3: "orderid bigint, amount double, statuscode string, statusmessage string",
}
CONVERSION_ROW = (
    "Stat struct<id:bigint,datetime:string,payout:double,status:string,affiliate_id:bigint>, "
    "Offer struct<name:string,id:bigint>"
)
AFFILIATE_ROW = "id bigint, company string, status string, city string"


def struct_type(ddl: str) -> StructType:
    """Parse a DDL field list into a ``StructType``."""
    parsed = _parse_datatype_string(ddl)
    if not isinstance(parsed, StructType):
        raise ValueError(f"not a field list: {ddl}")
    return parsed


def _top_level_fields(ddl: str) -> list[str]:
    """The top-level ``name type`` entries of a DDL field list (split outside ``<...>``)."""
    fields, depth, start = [], 0, 0
    for i, ch in enumerate(ddl):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            fields.append(ddl[start:i].strip())
            start = i + 1
    fields.append(ddl[start:].strip())
    return [f for f in fields if f]


def field_names(ddl: str) -> list[str]:
    """Top-level field names of a DDL field list, without a Spark session."""
    return [f.split()[0].strip("`") for f in _top_level_fields(ddl)]


def without(ddl: str, *names: str) -> str:
    """The DDL field list minus the named top-level fields."""
    return ", ".join(f for f in _top_level_fields(ddl) if f.split()[0].strip("`") not in names)
