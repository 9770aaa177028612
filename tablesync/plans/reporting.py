"""Reporting tables over several datasets: sold lines, deals by day, e-mail issues and visited cities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.functions.times import local_date
from tablesync.operators.joins import join_lines_to_bom
from tablesync.operators.merge import union_all
from tablesync.plans import ledger, orders
from tablesync.plans.common import publish
from tablesync.plans.documents import payment_routes
from tablesync.plans.events import APP_EVENT_COLUMNS, clean_app_events
from tablesync.sources.tables import read_collection, read_table


def order_line_view(spark: SparkSession, root: str) -> DataFrame:
    """The derived order-line table: current lines with their bill of materials."""
    return join_lines_to_bom(orders.current_lines(orders.lines(spark, root)), orders.current_boms(orders.boms(spark, root)))


# --- sold lines -----------------------------------------------------------------------------------

def sales_transactions(lines: DataFrame, headers: DataFrame, deals: DataFrame, payments: DataFrame) -> DataFrame:
    """Each row of ``lines`` with its order, the categories of its deal and the routes of its payments.

    ``headers`` has one row per order.  Categories and routes are gathered into one sorted list per deal and
    order before they are joined, so they never repeat or drop a line; both are empty where nothing matches.
    """
    order = headers.select(
        "orderid", "customerid", "promocode", "totalprice", "ispaid", F.col("createdat").alias("order_createdat"), F.col("status").alias("order_status"),
    )
    category = deals.select(F.col("dealId").cast("string").alias("dealid"), F.explode("mappedCategories").alias("category")).where("category is not null")
    categories = category.groupBy("dealid").agg(F.array_sort(F.collect_set("category")).alias("deal_categories"))
    routes = payments.groupBy(F.col("orderId").alias("orderid")).agg(F.array_sort(F.collect_set("route")).alias("payment_routes"))
    joined = lines.join(order, "orderid", "left").join(categories, "dealid", "left").join(routes, "orderid", "left")
    return joined.select(
        "orderlineid", "orderid", "productid", "customerid", "order_createdat", "order_status", "totalprice", "promocode", "ispaid",
        "dealid", "merchantid", "title", "quantity", "unitprice", "finalprice",
        F.coalesce("deal_categories", F.array().cast("array<string>")).alias("deal_categories"),
        F.coalesce("payment_routes", F.array().cast("array<bigint>")).alias("payment_routes"),
    )


def sales_transaction_build(spark: SparkSession, root: str) -> DataFrame:
    """Flat table of sold lines for reporting, published once it is written in full."""
    payments = [rows.select("route", "orderId") for rows in payment_routes(read_collection(spark, root, "payment")).values()]
    sold = sales_transactions(
        order_line_view(spark, root), orders.source_headers(orders.headers(spark, root)), read_table(spark, root, "deal_docs"), union_all(*payments),
    )
    return publish(sold, "sales_transactions")


# --- deals by day ---------------------------------------------------------------------------------

# Output column <- the app event whose users it counts.
DEAL_STEPS = {"viewers": "Deal Viewed", "carters": "Add To Cart", "buyers": "Purchase"}


def deal_days(events: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per deal and business day with app users by step, and lines, quantity and revenue sold.

    Either side may miss a day that the other has; its figures are then 0.
    """
    day = local_date(F.col("time"), "s")
    users = events.where(F.col("event").isin(*DEAL_STEPS.values()) & F.col("deal_id").isNotNull() & F.col("time").isNotNull()).groupBy("deal_id", day.alias("day")).agg(
        *[F.count_distinct(F.when(F.col("event") == event, F.col("distinct_id"))).alias(name) for name, event in DEAL_STEPS.items()],
    )
    sold = sales.where("dealid is not null and createdat is not null").distinct().groupBy(F.col("dealid").alias("deal_id"), local_date(F.col("createdat")).alias("day")).agg(
        F.count_distinct("orderlineid").alias("lines_sold"), F.sum("quantity").alias("quantity"), F.sum("finalprice").alias("revenue"),
    )
    figures = (*DEAL_STEPS, "lines_sold", "quantity", "revenue")
    return users.join(sold, ["deal_id", "day"], "full").select("deal_id", "day", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in figures])


def deal_daily_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily performance of each deal, from app events of all drop days and the derived order-line table."""
    events = clean_app_events(read_table(spark, root, "app_events")).select(*APP_EVENT_COLUMNS)
    return publish(deal_days(events, order_line_view(spark, root)), "deal_daily_performance")


# --- e-mail issues --------------------------------------------------------------------------------

SENT, BOUNCED, OPENED, CLICKED, BOUGHT, UNSUBSCRIBED = (1, 2), (3,), (10,), (20,), (30,), (50,)


def decimal_text(text: Column) -> Column:
    """The number in decimal text, perhaps with commas between thousands; null for any other text."""
    number = text.rlike(r"^[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?$")
    return F.when(number, F.regexp_replace(text, ",", "").try_cast("double"))


def issue_results(events: DataFrame) -> DataFrame:
    """One row per issue over all days; an event delivered in several daily files counts once."""
    known = (*SENT, *BOUNCED, *OPENED, *CLICKED, *BOUGHT, *UNSUBSCRIBED)
    once = events.where(F.col("event_type_id").isin(*known)).drop("file_date").distinct()
    rows = lambda codes: F.count_if(F.col("event_type_id").isin(*codes))
    users = lambda codes: F.count_distinct(F.when(F.col("event_type_id").isin(*codes), F.col("uid")))
    revenue = F.sum(F.when(F.col("event_type_id").isin(*BOUGHT), decimal_text(F.col("amount"))))
    return once.groupBy("issueid").agg(
        rows(SENT).alias("sends"), users(SENT).alias("recipients"), rows(BOUNCED).alias("bounces"), users(OPENED).alias("openers"),
        users(CLICKED).alias("clickers"), users(BOUGHT).alias("buyers"), users(UNSUBSCRIBED).alias("unsubscribers"),
        F.coalesce(revenue, F.lit(0.0)).alias("revenue"),
    )


def mail_campaign_report(spark: SparkSession, root: str) -> DataFrame:
    """Result of each e-mail issue: sends, bounces, openers, clickers, buyers, revenue and unsubscribers."""
    return issue_results(read_table(spark, root, "mail_events"))


# --- visited cities -------------------------------------------------------------------------------

DAY_MS = 86_400_000


def stays_at(asked: DataFrame, stays: DataFrame) -> DataFrame:
    """(customerId, time, stay) of the asked users and times during a stay; of several, the latest entered.

    Users and stays are cut by day, so that a user with a large share of the rows is spread.  In time order
    the latest stay entered is a running maximum, and so is the last moment of any stay.  Only a time after
    the end of the latest stay and within an earlier one is joined to the day's stays.
    """
    day = lambda ms: F.floor(F.col(ms) / DAY_MS)
    span = asked.agg(F.min(day("time")).alias("first_day"), F.max(day("time")).alias("last_day"))
    asked = asked.select("customerId", "time", day("time").alias("day"))
    days = F.sequence(F.greatest(day("enteredAt"), "first_day"), F.least(day("lastChecked"), "last_day"))
    reached = (F.col("enteredAt") <= F.col("lastChecked")) & (day("enteredAt") <= F.col("last_day")) & (day("lastChecked") >= F.col("first_day"))
    daily = stays.join(F.broadcast(span), reached).select(
        F.col("cid").alias("customerId"), F.explode(days).alias("day"), F.struct("enteredAt", "lastChecked", "cityId", "cityName").alias("stay"),
    )
    line = daily.withColumn("at", F.col("stay.enteredAt")).unionByName(asked.withColumn("at", F.col("time")), allowMissingColumns=True)
    so_far = Window.partitionBy("customerId", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = line.withColumns({"latest": F.max("stay").over(so_far), "until": F.max("stay.lastChecked").over(so_far)}).where("time <= until")
    during = seen.where("time <= latest.lastChecked").select("customerId", "time", F.col("latest").alias("stay"))
    after = seen.where("time > latest.lastChecked").select("customerId", "time", "day").join(daily, ["customerId", "day"])
    earlier = after.where("time between stay.enteredAt and stay.lastChecked").groupBy("customerId", "time").agg(F.max("stay").alias("stay"))
    return during.unionByName(earlier)


def cities_at(pings: DataFrame, stays: DataFrame) -> DataFrame:
    """Each ping with the city of the stay that its user was in at that time; nulls where there is none."""
    found = stays_at(pings.select("customerId", "time").where("customerId is not null and time is not null").distinct(), stays)
    place = lambda k: F.get("location.coordinates", F.lit(k))
    return pings.join(found, ["customerId", "time"], "left").select(
        "customerId", "actionType", "time", "extracted_at", place(0).alias("longitude"), place(1).alias("latitude"), "stay.cityId", "stay.cityName", "stay.enteredAt",
    )


def location_city_match(spark: SparkSession, root: str) -> DataFrame:
    """Every location ping with the city stay its user was in, for reports by city and geofence."""
    return cities_at(read_table(spark, root, "location_log"), ledger.city_stay_compaction(spark, root))
