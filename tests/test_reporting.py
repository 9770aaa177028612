"""Reporting tables: hand-written rows, and a plain search for the stay of each ping."""

import datetime as dt
import os
import random

import pytest

from tablesync.plans import reporting

from helpers import bag


def test_sold_lines_keep_their_number(spark):
    """Two payments on one route, a deal written twice and a line without an order."""
    view = "orderlineid long, orderid long, productid long, dealid string, merchantid string, title string, quantity long, unitprice long, finalprice long"
    lines = spark.createDataFrame([(1, 10, 5, "7", "m", "t", 2, 30, 60), (1, 10, 5, "7", "m", "t", 2, 30, 60), (2, 11, 5, "07", None, None, None, None, None)], view)
    headers = spark.createDataFrame([(10, 100, "c", None, 3, 60, "Y")], "orderid long, createdat long, customerid string, promocode string, status long, totalprice long, ispaid string")
    deals = spark.createDataFrame([(7, ["spa", None, "food"]), (7, ["food", "Gym"]), (8, None)], "dealId long, mappedCategories array<string>")
    payments = spark.createDataFrame([(3, 10), (1, 10), (3, 10), (2, None)], "route long, orderId long")
    sold = (1, 10, 5, "c", 100, 3, 60, None, "Y", "7", "m", "t", 2, 30, 60, ["Gym", "food", "spa"], [1, 3])
    alone = (2, 11, 5, None, None, None, None, None, None, "07", None, None, None, None, None, [], [])
    assert bag(reporting.sales_transactions(lines, headers, deals, payments).collect()) == bag([sold, sold, alone])


def test_deal_days_take_business_dates_and_count_once(spark):
    """18:30 UTC is midnight in the business zone."""
    night = 18 * 3600 + 1800
    events = spark.createDataFrame(
        [("Deal Viewed", "d", night - 1, "u"), ("Deal Viewed", "d", night, "u"), ("Deal Viewed", "d", night, "u"), ("Deal Viewed", "d", night, None),
         ("Purchase", "d", night, "v"), ("purchase", "d", night, "w"), ("Add To Cart", None, night, "u"), ("Add To Cart", "d", None, "u")],
        "event string, deal_id string, time long, distinct_id string",
    )
    sales = spark.createDataFrame(
        [("d", night * 1000, 1, 2, 50), ("d", night * 1000, 1, 2, 50), ("d", night * 1000, 1, 3, None), ("e", 0, 2, None, 9), (None, 0, 3, 1, 1), ("d", None, 4, 1, 1)],
        "dealid string, createdat long, orderlineid long, quantity long, finalprice long",
    )
    first, second = dt.date(1970, 1, 1), dt.date(1970, 1, 2)
    want = [("d", first, 1, 0, 0, 0, 0, 0), ("d", second, 1, 0, 1, 1, 5, 50), ("e", first, 0, 0, 0, 1, 0, 9)]
    assert bag(reporting.deal_days(events, sales).collect()) == bag(want)


def test_issue_results(spark):
    """Made-up vendor events; the first is delivered on two days."""
    a, b = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    rows = [(a, 1, "i", "u", None), (b, 1, "i", "u", None), (a, 2, "i", "v", None), (a, 3, "i", "v", None), (a, 10, "i", "u", None), (b, 10, "i", "u", "x"),
            (a, 30, "i", "u", "1,299.00"), (a, 30, "i", "u", "0.5"), (a, 30, "i", "v", "12,99"), (a, 30, "i", "w", "free"), (a, 99, "j", "u", "5"), (a, 50, "J", "u", "5")]
    got = reporting.issue_results(spark.createDataFrame(rows, "file_date date, event_type_id long, issueid string, uid string, amount string")).collect()
    assert bag(got) == bag([("i", 2, 2, 1, 1, 0, 3, 0, 1299.5), ("J", 0, 0, 0, 0, 0, 0, 1, 0.0)])


@pytest.mark.parametrize("seed", [1, 2])
def test_pings_get_the_latest_entered_stay(spark, seed):
    """Stays of hours to weeks that overlap, nest, tie and end before they begin."""
    rng, hour = random.Random(seed), 3_600_000
    some = lambda x: None if rng.random() < 0.03 else x
    stays = []
    for _ in range(300):
        start = rng.randrange(0, 600) * hour
        stays.append((some(rng.randrange(4)), some(rng.randrange(3)), some(rng.choice("abc")), some(start), some(start + rng.choice([-2, 0, 1, 5, 30, 200]) * hour)))
    pings = [(some(rng.randrange(5)), "enter", ([1.5, 2.5], None, [3.0])[k % 3], some(rng.randrange(-50, 900) * hour), 1) for k in range(400)]
    low = lambda *values: tuple((v is not None, v) if v is not None else (False,) for v in values)
    want = []
    for user, action, at, time, night in pings + pings[:5]:
        fit = [s for s in stays if None not in (user, time, s[3], s[4]) and s[0] == user and s[3] <= time <= s[4]]
        best = max(fit, key=lambda s: low(s[3], s[4], s[1], s[2]), default=(None,) * 5)
        want.append((user, action, time, night, at[0] if at else None, at[1] if at and len(at) > 1 else None, best[1], best[2], best[3]))
    table = spark.createDataFrame([(u, a, ("Point", p), t, n) for u, a, p, t, n in pings + pings[:5]], "customerId long, actionType string, location struct<type:string,coordinates:array<double>>, time long, extracted_at long")
    got = reporting.cities_at(table, spark.createDataFrame(stays, "cid long, cityId long, cityName string, enteredAt long, lastChecked long"))
    assert bag(got.collect()) == bag(want)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_jobs_over_landed_tables(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    assert reporting.sales_transaction_build(spark, root).count() == reporting.order_line_view(spark, root).count()
    assert reporting.location_city_match(spark, root).count() == spark.read.parquet(f"{root}/location_log.parquet").count()
    issues = reporting.mail_campaign_report(spark, root)
    assert issues.count() == issues.select("issueid").distinct().count() > 0
    days = reporting.deal_daily_performance(spark, root)
    assert days.count() == days.select("deal_id", "day").distinct().count() > 0
