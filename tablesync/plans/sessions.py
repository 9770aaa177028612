"""User sessions over product-analytics events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.plans.events import APP_EVENT_COLUMNS, clean_app_events
from tablesync.sources.tables import read_table

# Seconds without an event after which the next one starts a new session.
INACTIVITY = 1800


def build_sessions(events: DataFrame, inactivity: int = INACTIVITY) -> DataFrame:
    """One row per run of a user's events with gaps of at most ``inactivity`` seconds.

    ``events`` has event, distinct_id and time (epoch seconds).  They are first counted per user
    and stretch of time between grid lines, so that a device with a large share of the events
    reaches the per-user window as a few rows per stretch instead of one row per event.
    """
    stretch = F.floor(F.col("time") / inactivity)
    # all events of a stretch are less than ``inactivity`` apart, so they share a session
    stretches = events.groupBy("distinct_id", stretch.alias("_stretch")).agg(
        F.min("time").alias("_from"), F.max("time").alias("_to"), F.count(F.lit(1)).alias("_n"), F.collect_set("event").alias("_names"),
    )
    by_time = Window.partitionBy("distinct_id").orderBy("_stretch")
    new = F.coalesce(F.col("_from") - F.lag("_to").over(by_time) > inactivity, F.lit(True))
    numbered = stretches.withColumn("_new", new.cast("int")).withColumn("_session", F.sum("_new").over(by_time))
    return numbered.groupBy("distinct_id", "_session").agg(
        F.min("_from").alias("session_start"), F.max("_to").alias("session_end"), F.sum("_n").alias("events"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_names")))).alias("event_names"),
    ).drop("_session")


def app_session_build(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of all users, across daily files and late arrivals; repeated events count once."""
    events = clean_app_events(read_table(spark, root, "app_events")).where("distinct_id is not null and time is not null")
    return build_sessions(events.select(*[c for c in APP_EVENT_COLUMNS if c != "dt"]).distinct())
