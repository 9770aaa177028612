"""Reference SQL for the jobs whose result plain SQL can state, for checking them.

Each statement runs in DuckDB over the landed tables registered as views under their own names.
They state what a job returns, independently of how the Spark job computes it: the nightly
replays are written as "the rows of each key's latest extract", and local times as epoch
arithmetic.
"""

from __future__ import annotations

CURRENT_ORDER_HEADERS_SQL = """
SELECT orderid, createdat, updatedat, customerid, promocode, status, totalprice, ispaid, buyinglat
FROM order_headers h
WHERE orderid IS NOT NULL
  AND extracted_at = (SELECT max(extracted_at) FROM order_headers m WHERE m.orderid = h.orderid)
"""

CURRENT_ORDER_LINES_SQL = """
SELECT orderlineid, orderid, productid, status, createdat, createdby, updatedat, updatedby, vouchercode
FROM order_lines l
WHERE orderlineid IS NOT NULL
  AND extracted_at = (SELECT max(extracted_at) FROM order_lines m WHERE m.orderlineid = l.orderlineid)
"""

CURRENT_ORDER_BOMS_SQL = """
SELECT orderbomid, orderid, productid, createdat, updatedat, dealid, merchantid, title, quantity,
       unitprice, finalprice, status, vouchercode, bookingdate
FROM order_boms b
WHERE orderbomid IS NOT NULL AND orderid IS NOT NULL AND productid IS NOT NULL
  AND extracted_at = (SELECT max(extracted_at) FROM order_boms m WHERE m.orderbomid = b.orderbomid)
"""

ORDER_LINE_GROUPS_SQL = """
SELECT orderlineid, orderid, productid, status, createdat, createdby, updatedat, updatedby, vouchercode
FROM order_lines l
WHERE extracted_at = (SELECT max(extracted_at) FROM order_lines m WHERE m.orderid = l.orderid)
"""

ORDER_SOURCE_SQL = """
SELECT orderid, createdat, updatedat, customerid, promocode, status, totalprice, ispaid, buyinglat
FROM (
  SELECT DISTINCT * FROM order_headers h
  WHERE extracted_at = (SELECT max(extracted_at) FROM order_headers m WHERE m.orderid = h.orderid)
)
QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY updatedat DESC NULLS LAST, status DESC) = 1
"""

CHANGED_ORDERS_SQL = """
SELECT * FROM order_headers WHERE createdat > 1788201000000 OR updatedat > 1788201000000
"""

CHANGED_OR_UNDATED_LINES_SQL = """
SELECT * FROM order_lines
WHERE createdat > 1788201000000 OR updatedat > 1788201000000 OR createdat IS NULL
"""

CHANGED_ORDERS_WITH_STATUS_SQL = """
SELECT * FROM order_headers WHERE status = 7 AND updatedat > 1788201000000
"""

ORDER_HIGH_WATER_MARKS_SQL = """
SELECT 'order_headers' AS table_name, max(createdat) AS max_createdat, max(updatedat) AS max_updatedat FROM order_headers
UNION ALL
SELECT 'order_lines', max(createdat), max(updatedat) FROM order_lines
UNION ALL
SELECT 'order_boms', max(createdat), max(updatedat) FROM order_boms
"""

ORDER_LINE_VIEW_SQL = f"""
WITH l AS ({CURRENT_ORDER_LINES_SQL}), b AS ({CURRENT_ORDER_BOMS_SQL})
SELECT l.orderlineid, l.orderid, l.productid, l.createdat, l.createdby, l.updatedat, l.updatedby,
       b.dealid, b.merchantid, b.title, b.quantity,
       CAST(trunc(b.unitprice) AS BIGINT) AS unitprice, CAST(trunc(b.finalprice) AS BIGINT) AS finalprice,
       b.status, b.vouchercode, strftime(b.bookingdate, '%Y-%m-%d') AS bookingdate,
       CAST(NULL AS BIGINT) AS endat, CAST(NULL AS VARCHAR) AS cda
FROM l JOIN b ON l.productid = b.productid
"""

ORDER_LINES_MISSING_BOM_SQL = f"""
WITH l AS ({CURRENT_ORDER_LINES_SQL}), b AS ({CURRENT_ORDER_BOMS_SQL})
SELECT DISTINCT orderlineid, productid FROM l
WHERE productid IS NULL OR NOT EXISTS (SELECT 1 FROM b WHERE b.productid = l.productid)
"""

ORDER_LOCAL_TIMES_SQL = f"""
WITH s AS ({ORDER_SOURCE_SQL})
SELECT orderid,
       CAST(make_timestamp((createdat + 19800000) * 1000) AS DATE) AS created_date,
       strftime(make_timestamp((createdat + 19800000) * 1000), '%I:%M:%S %p') AS created_time,
       CAST(make_timestamp((updatedat + 19800000) * 1000) AS DATE) AS updated_date,
       CAST(floor(createdat / 1000) AS BIGINT) AS created_epoch_s
FROM s
"""

REPLICA_HEALTH_SQL = """
WITH counts AS (
  SELECT 'order_headers' AS table_name,
         (SELECT count(DISTINCT orderid) FROM order_headers) AS source_count,
         (SELECT count(*) FROM order_headers h WHERE extracted_at =
            (SELECT max(extracted_at) FROM order_headers m WHERE m.orderid = h.orderid)) AS replica_count
  UNION ALL
  SELECT 'order_lines',
         (SELECT count(DISTINCT orderlineid) FROM order_lines),
         (SELECT count(*) FROM order_lines l WHERE extracted_at <= 1789410720 AND extracted_at =
            (SELECT max(extracted_at) FROM order_lines m WHERE m.orderlineid = l.orderlineid AND m.extracted_at <= 1789410720))
  UNION ALL
  SELECT 'order_boms',
         (SELECT count(DISTINCT orderbomid) FROM order_boms),
         (SELECT count(*) FROM order_boms b WHERE extracted_at <= 1789410720 AND extracted_at =
            (SELECT max(extracted_at) FROM order_boms m WHERE m.orderbomid = b.orderbomid AND m.extracted_at <= 1789410720))
)
SELECT table_name, source_count, replica_count,
       CASE WHEN source_count <= replica_count THEN 'GOOD' ELSE 'BAD' END AS health
FROM counts
"""

DEALS_WITH_CHANGED_OFFERS_SQL = """
SELECT * FROM deal_docs
WHERE createdAt >= 1788201000000 OR updatedAt >= 1788201000000
   OR coalesce(len(list_filter(offers, lambda o: o.startAt >= 1788201000000)) > 0, false)
"""

PUBLISHED_DEALS_SQL = """
SELECT * FROM deal_docs WHERE isPublished = true AND isDeleted = false
"""

DEAL_OFFER_SNAPSHOT_SQL = """
SELECT DATE '2026-09-30' AS snapshot_date, dealId, merchantId, soldCount, isDeleted, isPublished,
       isSoldOut, createdAt, updatedAt, dealValidityEndDate,
       o._id AS offer_id, o.isSoldOut AS offer_is_sold_out, o.startAt AS offer_start_at,
       o.endAt AS offer_end_at, o.expiresAt AS offer_expires_at
FROM (
  SELECT *, unnest(CASE WHEN offers IS NULL OR len(offers) = 0 THEN [NULL] ELSE offers END) AS o
  FROM deal_docs
)
"""

LOCATION_TAIL_SQL = """
WITH nights AS (
  SELECT extracted_at, min(time) AS cut FROM location_log GROUP BY extracted_at
), later AS (
  SELECT n.extracted_at,
         (SELECT min(cut) FROM nights m WHERE m.extracted_at > n.extracted_at) AS later_cut,
         EXISTS (SELECT 1 FROM nights m WHERE m.extracted_at > n.extracted_at) AS has_later
  FROM nights n
)
SELECT customerId, actionType, location, time
FROM location_log l JOIN later USING (extracted_at)
WHERE NOT has_later OR (time IS NOT NULL AND (later_cut IS NULL OR time < later_cut))
"""

MAIL_EVENT_DECODE_SQL = """
SELECT CASE event_type_id WHEN 1 THEN 'Bulk Mail Send Events' WHEN 2 THEN 'Event Based Mail Send Events'
         WHEN 3 THEN 'Bulk Mail Bounce Events' WHEN 10 THEN 'Open Events' WHEN 20 THEN 'Click Events'
         WHEN 30 THEN 'Transaction Events' WHEN 50 THEN 'Unsubscribe Events' END AS event_type,
       event_type_id, timestamp, issueid, uid,
       CASE WHEN event_type_id IN (1, 2, 3) THEN resultcode_ip ELSE '<Not Applicable>' END AS resultcode,
       CASE WHEN event_type_id IN (1, 2) THEN mimetype_part ELSE '<Not Applicable>' END AS mimetype,
       CASE WHEN event_type_id IN (1, 2) THEN email_redirect ELSE '<Not Applicable>' END AS email,
       CASE WHEN event_type_id = 2 THEN sendtime_url ELSE '<Not Applicable>' END AS sendtime,
       CASE WHEN event_type_id = 2 THEN eid_clicktime ELSE '<Not Applicable>' END AS eid,
       CASE WHEN event_type_id IN (10, 20, 30) THEN resultcode_ip ELSE '<Not Applicable>' END AS ip,
       CASE WHEN event_type_id IN (10, 20, 30) THEN mimetype_part ELSE '<Not Applicable>' END AS part,
       CASE WHEN event_type_id IN (20, 30) THEN email_redirect ELSE '<Not Applicable>' END AS redirect,
       CASE WHEN event_type_id IN (20, 30) THEN sendtime_url ELSE '<Not Applicable>' END AS url,
       CASE WHEN event_type_id = 30 THEN eid_clicktime ELSE '<Not Applicable>' END AS clicktime,
       CASE WHEN event_type_id = 30 THEN txid ELSE '<Not Applicable>' END AS txid,
       CASE WHEN event_type_id = 30 THEN amount ELSE '<Not Applicable>' END AS amount,
       CASE WHEN event_type_id = 30 THEN items_val2 ELSE '<Not Applicable>' END AS items_val2,
       CASE WHEN event_type_id = 30 THEN val3 ELSE '<Not Applicable>' END AS val3,
       CASE WHEN event_type_id = 30 THEN val4 ELSE '<Not Applicable>' END AS val4,
       file_date
FROM mail_events
WHERE event_type_id IN (1, 2, 3, 10, 20, 30, 50)
"""

WATERMARKS_SQL = """
WITH last_load AS (
  SELECT data_object, max(etl_job_start_epoch) AS last
  FROM run_history WHERE etl_task = 'load' AND data_object_task_status = 'success'
  GROUP BY data_object
)
SELECT dataset, upper(trim(mode)) AS mode,
       CAST(CASE WHEN upper(trim(mode)) = 'FULL' THEN 1420050600
                 WHEN regexp_full_match(start_epoch, '[0-9]+')
                      AND TRY_CAST(start_epoch AS HUGEINT) > 0
                      AND TRY_CAST(start_epoch AS HUGEINT) < 1790793000 THEN TRY_CAST(start_epoch AS HUGEINT)
                 ELSE coalesce(last, 1420050600) - 10 END AS BIGINT) AS watermark
FROM dataset_specs s LEFT JOIN last_load l ON s.dataset = l.data_object
"""

STAGE_PLAN_SQL = """
SELECT dataset, etl_task,
       CASE WHEN run_flag NOT IN ('RUN', 'SKIP') OR flag NOT IN ('RUN', 'SKIP') THEN 'incorrect-config'
            WHEN run_flag = 'SKIP' OR flag = 'SKIP' THEN 'skipped' ELSE 'run' END AS status
FROM (
  SELECT dataset, run_flag, 'export' AS etl_task, extract_flag AS flag FROM dataset_specs
  UNION ALL SELECT dataset, run_flag, 'transform', transform_flag FROM dataset_specs
  UNION ALL SELECT dataset, run_flag, 'load', load_flag FROM dataset_specs
)
"""

STAGE_STATUS_SQL = """
SELECT job_id, etl_task,
       bool_or(coalesce(contains(data_object_task_status, 'failed'), false)) AS failed,
       coalesce(list_sort(list_distinct(list(data_object) FILTER (WHERE contains(data_object_task_status, 'failed')))), []) AS failed_objects,
       count(*) AS task_rows
FROM run_history GROUP BY job_id, etl_task
"""

RUN_STATUS_SQL = """
SELECT job_id, max(etl_job_status) AS recorded_status,
       CASE WHEN bool_or(coalesce(contains(data_object_task_status, 'failed'), false)) THEN 'failed' ELSE 'success' END AS derived_status,
       count(DISTINCT (data_object, etl_task)) FILTER (WHERE contains(data_object_task_status, 'failed')) AS failed_tasks,
       count(*) AS task_rows
FROM run_history GROUP BY job_id
"""

LAST_SUCCESS_SQL = """
SELECT data_object,
       arg_max(job_id, (data_object_task_start_epoch, job_id)) AS last_job_id,
       arg_max(data_object_task_status, (data_object_task_start_epoch, job_id)) AS last_status,
       max(etl_job_start_epoch) FILTER (WHERE data_object_task_status = 'success') AS last_success_start,
       count(*) AS loads
FROM run_history WHERE etl_task = 'load' GROUP BY data_object
"""

ATTRIBUTION_GUARD_SQL = """
SELECT e AS extracted_at, CAST(count(d.collection) AS BIGINT) AS rows, count(d.collection) > 0 AS passed
FROM (SELECT 1782844320 + 86400 * k AS e FROM range(1, 93) t(k)) cal
LEFT JOIN landed_docs d ON d.collection = 'attribution' AND d.extracted_at = cal.e
GROUP BY e
"""

RUN_STAMP_SQL = """
SELECT (SELECT coalesce(max(job_id), 0) + 1 FROM run_history) AS job_id,
       1790793000 AS etl_job_start_epoch, '2026-10-01 00:00:00' AS etl_job_start_ts, 'success' AS etl_job_status,
       1790796600 AS etl_job_end_epoch, '2026-10-01 01:00:00' AS etl_job_end_ts,
       dataset AS data_object, 'load' AS etl_task,
       1790793000 AS data_object_task_start_epoch, '2026-10-01 00:00:00' AS data_object_task_start_ts,
       'success' AS data_object_task_status,
       1790796600 AS data_object_task_end_epoch, '2026-10-01 01:00:00' AS data_object_task_end_ts
FROM dataset_specs WHERE run_flag = 'RUN' AND load_flag = 'RUN'
"""

ORACLE_SQL = {
    "order_header_incremental_load": CURRENT_ORDER_HEADERS_SQL,
    "order_line_incremental_load": CURRENT_ORDER_LINES_SQL,
    "order_bom_incremental_load": CURRENT_ORDER_BOMS_SQL,
    "order_line_group_replace": ORDER_LINE_GROUPS_SQL,
    "order_source_scan": ORDER_SOURCE_SQL,
    "changed_orders_since": CHANGED_ORDERS_SQL,
    "changed_or_undated_lines": CHANGED_OR_UNDATED_LINES_SQL,
    "changed_orders_with_status": CHANGED_ORDERS_WITH_STATUS_SQL,
    "order_extract_export": CHANGED_ORDERS_SQL,
    "order_high_water_marks": ORDER_HIGH_WATER_MARKS_SQL,
    "order_line_view_build": ORDER_LINE_VIEW_SQL,
    "order_lines_missing_bom": ORDER_LINES_MISSING_BOM_SQL,
    "order_local_times": ORDER_LOCAL_TIMES_SQL,
    "replica_health_check": REPLICA_HEALTH_SQL,
    "deals_with_changed_offers": DEALS_WITH_CHANGED_OFFERS_SQL,
    "deal_full_refresh": PUBLISHED_DEALS_SQL,
    "deal_snapshot_history": DEAL_OFFER_SNAPSHOT_SQL,
    "location_log_tail_load": LOCATION_TAIL_SQL,
    "location_log_stream_load": LOCATION_TAIL_SQL,
    "mail_event_decode_load": MAIL_EVENT_DECODE_SQL,
    "mail_event_stream_decode": MAIL_EVENT_DECODE_SQL,
    "watermark_resolution": WATERMARKS_SQL,
    "dataset_spec_validation": STAGE_PLAN_SQL,
    "stage_status_summary": STAGE_STATUS_SQL,
    "run_status_derivation": RUN_STATUS_SQL,
    "dataset_last_success": LAST_SUCCESS_SQL,
    "attribution_extract_guard": ATTRIBUTION_GUARD_SQL,
    "run_history_stamp": RUN_STAMP_SQL,
}
