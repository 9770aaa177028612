"""Vendor reports of any width and encoding, and day budgets that span several deliveries."""

from pyspark.sql import functions as F

from tablesync.plans.events import days_within_budget, normalise_app_events
from tablesync.streaming.streams import landing_stream, read_shards, run_to_end, stream_shards


def test_day_budget_counts_all_micro_batches(spark, tmp_path):
    """51 made-up lines that are no JSON arrive in two files: one too many for their day."""
    def land(day, n):
        lines = [("e", "broken")] * n + [("e", '{"time": 1}')]
        df = spark.createDataFrame(lines, "event string, properties string").withColumn("drop_date", F.to_date(F.lit(day)))
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")

    for day, n in [("2026-07-01", 30), ("2026-07-01", 21), ("2026-07-02", 50)]:
        land(day, n)
    stream = landing_stream(spark, f"{tmp_path}/in", "event string, properties string, drop_date date")
    run_to_end(stream_shards(stream, normalise_app_events, f"{tmp_path}/out", "dt", f"{tmp_path}/checkpoint"))
    left = days_within_budget(read_shards(spark, f"{tmp_path}/out"))
    assert [str(r["dt"]) for r in left.collect()] == ["2026-07-02"]
