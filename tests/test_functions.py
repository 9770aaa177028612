"""Key normalisation, local times and reporting periods."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablesync.functions.jsonkeys import normalised_keys, parse_properties, property_by_key
from tablesync.functions.times import local_date, local_text, local_text_to_epoch_ms, ms_to_12h_clock, period_bounds


def test_first_key_wins_after_normalisation(spark):
    # Made-up analytics properties with colliding key spellings.
    text = '{"city": "A", "$city": "B", "page type": "x", "page-type": "y", "Duration": "9", "duration": 1.5, "deal_id": 42, "city": "Z"}'
    df = spark.createDataFrame([(text,)], "p string").select(parse_properties(F.col("p")).alias("p"))
    keys, norm = normalised_keys(F.col("p"))
    staged = df.select("p", keys.alias("k"), norm.alias("n"))
    row = staged.select(*[property_by_key(F.col("p"), F.col("k"), F.col("n"), name).alias(name)
                          for name in ("src_city", "city", "page_type", "duration", "deal_id", "Duration")]).first()
    assert row["src_city"] == "A" and row["city"] == "B" and row["page_type"] == "x"
    assert row["duration"] == "1.5" and row["deal_id"] == "42" and row["Duration"] is None


def test_local_times_do_not_depend_on_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1782844200000,), (1782860331000,)], "ms long")
        rows = df.select(local_date(F.col("ms")).alias("d"), ms_to_12h_clock(F.col("ms")).alias("t"),
                         local_text(F.col("ms") / 1000).alias("s")).collect()
        assert rows[0]["d"] == dt.date(2026, 7, 1) and rows[0]["t"] == "12:00:00 AM"
        assert rows[1]["t"] == "04:28:51 AM" and rows[0]["s"] == "2026-07-01 00:00:00"
        back = spark.createDataFrame([("2026-07-01 00:00:00",), ("",), ("bad",)], "t string")
        assert [r[0] for r in back.select(local_text_to_epoch_ms(F.col("t"))).collect()] == [1782844200000, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("name,first,last", [
    ("last-week", dt.date(2026, 8, 31), dt.date(2026, 9, 6)),
    ("LAST_BUSINESS_WEEK", dt.date(2026, 8, 31), dt.date(2026, 9, 4)),
    ("yesterday", dt.date(2026, 9, 9), dt.date(2026, 9, 9)),
    ("LAST_7_DAYS", dt.date(2026, 9, 3), dt.date(2026, 9, 9)),
    ("LAST_MONTH", dt.date(2026, 8, 1), dt.date(2026, 8, 31)),
    ("THIS_WEEK_SUN_TODAY", dt.date(2026, 9, 6), dt.date(2026, 9, 10)),
])
def test_named_periods(name, first, last):
    assert period_bounds(name, dt.date(2026, 9, 10)) == (first, last)


def test_unknown_period_is_refused():
    with pytest.raises(ValueError):
        period_bounds("NEXT_WEEK", dt.date(2026, 9, 10))


def test_custom_dates_swap_when_reversed():
    assert period_bounds("custom-date", dt.date(2026, 9, 10), dt.date(2026, 9, 5), dt.date(2026, 9, 1)) == (
        dt.date(2026, 9, 1), dt.date(2026, 9, 5))
