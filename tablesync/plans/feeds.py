"""Tables kept current by streams: extracts arrive as Parquet files in a landing folder.

Each job reads ``landing`` with its declared schema, oldest file first, keeps its table and
checkpoint below ``work``, consumes what has landed and returns the table.  Started again on the
same ``work`` it goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync import schemas
from tablesync.operators.joins import ORDER_LINE_VIEW, join_lines_to_bom
from tablesync.operators.loads import Appended, KeepLatest, KeyedUpsert, TailFromDelta
from tablesync.plans import events
from tablesync.sinks.lasting import LastingTable
from tablesync.streaming.streams import LOAD, landing_stream, read_shards, run_to_end, stream_loads, stream_shards

#: Daily files per micro-batch; the tables do not depend on it.
WEEK = 7


def _columns(ddl: str) -> list[str]:
    return schemas.field_names(schemas.without(ddl, "extracted_at"))


def app_event_shards(spark: SparkSession, landing: str, work: str) -> DataFrame:
    """Product-analytics events in daily shards, without days that exceed their error budget."""
    stream = landing_stream(spark, landing, schemas.APP_EVENTS, WEEK)
    run_to_end(stream_shards(stream, events.normalise_app_events, f"{work}/table", "dt", f"{work}/checkpoint"))
    return events.days_within_budget(read_shards(spark, f"{work}/table")).select(*events.APP_EVENT_COLUMNS)


def mail_event_shards(spark: SparkSession, landing: str, work: str) -> DataFrame:
    """Decoded e-mail events in daily shards."""
    stream = landing_stream(spark, landing, schemas.MAIL_EVENTS, WEEK)
    run_to_end(stream_shards(stream, events.decode_mail_events, f"{work}/table", "file_date", f"{work}/checkpoint"))
    return read_shards(spark, f"{work}/table").select(*events.MAIL_EVENT_COLUMNS)


def location_log(spark: SparkSession, landing: str, work: str, files_per_batch: int = WEEK) -> DataFrame:
    """The location log, whose tail each night replaces from its earliest time on."""
    columns = _columns(schemas.LOCATION_LOG)
    target = LastingTable(spark, work, "location_log", f"{schemas.without(schemas.LOCATION_LOG, 'extracted_at')}, {LOAD} bigint")
    stream = landing_stream(spark, landing, schemas.LOCATION_LOG, files_per_batch)
    run_to_end(stream_loads(stream, target, TailFromDelta("time"), f"{work}/checkpoint"))
    return target.read().select(*columns)


def order_replica(spark: SparkSession, landing: str, work: str) -> DataFrame:
    """The latest row of each order by update time; rows older than the stored one are refused."""
    target = LastingTable(spark, work, "order_headers", f"{schemas.ORDER_HEADERS}, _time bigint, {LOAD} bigint")
    stream = landing_stream(spark, landing, schemas.ORDER_HEADERS, WEEK).withColumn("_time", F.coalesce("updatedat", "createdat"))
    latest = Appended(KeepLatest(("orderid",), order=("_time", "extracted_at", "status")), LOAD)
    run_to_end(stream_loads(stream, target, latest, f"{work}/checkpoint"))
    return latest.current(target.read()).select(*_columns(schemas.ORDER_HEADERS))


def order_line_view(spark: SparkSession, landing: str, work: str, boms: LastingTable) -> DataFrame:
    """The derived order-line table: changed lines joined to the BOM table as each batch finds it."""
    target = LastingTable(spark, work, "order_line_view", f"{ORDER_LINE_VIEW}, {LOAD} bigint")
    stream = landing_stream(spark, landing, schemas.ORDER_LINES, WEEK)
    upsert = Appended(KeyedUpsert(("orderlineid",)), LOAD)
    run_to_end(stream_loads(
        stream, target, upsert, f"{work}/checkpoint", prepare=lambda lines: join_lines_to_bom(lines, boms.read(), keep=[LOAD]),
    ))
    return upsert.current(target.read()).select(*schemas.field_names(ORDER_LINE_VIEW))
