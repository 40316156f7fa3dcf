"""Business reports that follow customers, visitors, campaigns and days through the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.functions.rules import to_number
from feedsmith.functions.timefmt import leading_date
from feedsmith.operators.feeds import FEEDS
from feedsmith.operators.quality import event_day, union_all
from feedsmith.operators.reports import COMPLETED, DEC, completed, server_error, with_event_time
from feedsmith.session import written

COMPANIONS = 10
SESSION_GAP_SECONDS = 1800


def _total(c: str):
    return F.try_sum(c).cast(DEC).alias(c)


# ------------------------------------------------------------ customers

def purchases(tx: DataFrame) -> DataFrame:
    """Completed transactions of a named customer."""
    return completed(tx).filter(F.col("customer_id") != "")


def customer_cohort_retention(tx: DataFrame) -> DataFrame:
    """Per month of first purchase and month since then: how many customers buy, and for how much."""
    month = F.trunc(leading_date(F.col("transaction_date")), "month")
    # one row per customer and month, so a customer's window is as short as the calendar
    monthly = (purchases(tx).withColumn("month", month).filter(F.col("month").isNotNull())
                            .groupBy("customer_id", "month").agg(F.try_sum("total_amount").cast(DEC).alias("revenue"))
                            .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id"))))
    months = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    per_month = (monthly.groupBy("cohort_month", months.cast("int").alias("months_since"))
                        .agg(F.count(F.lit(1)).alias("customers"), _total("revenue")))
    # all customers of a cohort buy in its first month
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return per_month.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "customers",
        (F.col("customers").cast("double") / F.col("cohort_size")).alias("retention"), "revenue")


def products_bought_together(tx: DataFrame, n: int = COMPANIONS) -> DataFrame:
    """The ``n`` products that most customers of a product also bought.

    Every product is sent to one task together with the lists of what its customers bought, so a task only counts
    the companions of its own products, however many customers there are.
    """
    tasks = int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    baskets = (purchases(tx).select("customer_id", "product_id").distinct().repartition(tasks, "customer_id")
                            .groupBy("customer_id").agg(F.collect_list("product_id").alias("products")))
    lists = baskets.select(F.explode("products").alias("product_id"), "products").repartition(tasks, "product_id")
    counts = (lists.select("product_id", F.explode("products").alias("companion_id"))
                   .groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("customers")))
    # a product is in all lists of its own, so it comes first and its count is that of its buyers
    itself = F.col("companion_id") == F.col("product_id")
    order = (Window.partitionBy("product_id").orderBy(F.desc(itself), F.desc("customers"), "companion_id")
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = (counts.withColumn("place", F.row_number().over(order)).withColumn("buyers", F.first("customers").over(order))
                   .filter(F.col("place") <= n + 1))
    return first.filter(~itself).select(
        "product_id", (F.col("place") - 1).cast("int").alias("rank"), "companion_id", "customers",
        (F.col("customers").cast("double") / F.col("buyers")).alias("share"))


# ------------------------------------------------------------ visitors

def visitor_sessions(logs: DataFrame) -> DataFrame:
    """Visits per address: runs of requests with no gap of more than half an hour.

    Requests of the same half hour always share a visit, so they are summed up by address, half hour and url first.
    Only one row per address and half hour is put in order, however many requests an address makes.
    """
    timed = with_event_time(logs).filter(F.col("event_time").isNotNull())
    at = F.struct("event_time", "_seq")
    slot = F.floor(F.unix_seconds("event_time") / SESSION_GAP_SECONDS).alias("slot")
    pages = written(timed.groupBy("ip", slot, "url").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(server_error()).alias("server_errors"),
        F.min(at).alias("first"), F.max(at).alias("last")), "visited-pages")
    slots = pages.groupBy("ip", "slot").agg(F.min("first.event_time").alias("_from"), F.max("last.event_time").alias("_to"))
    order = Window.partitionBy("ip").orderBy("slot")
    gap = F.unix_micros("_from") - F.unix_micros(F.lag("_to").over(order))
    opened = F.when(F.coalesce(gap > SESSION_GAP_SECONDS * 1_000_000, F.lit(True)), F.col("_from"))
    visits = slots.withColumn("_opened", opened).select("ip", "slot", F.max("_opened").over(order).alias("started"))
    per_url = pages.join(visits, ["ip", "slot"]).groupBy("ip", "started", "url").agg(
        F.sum("requests").alias("requests"), F.sum("server_errors").alias("server_errors"),
        F.min("first").alias("first"), F.max("last").alias("last"))
    return per_url.groupBy("ip", "started").agg(
        F.max("last.event_time").alias("ended"), F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("urls"),
        F.sum("server_errors").alias("server_errors"), F.min_by("url", "first").alias("entry_url"),
        F.max_by("url", "last").alias("exit_url")) \
        .select("ip", "started", "ended", "requests", "urls", "server_errors", "entry_url", "exit_url")


# ------------------------------------------------------------ campaigns and days

def campaign_budget_pacing(ads: DataFrame, budgets: DataFrame) -> DataFrame:
    """Each campaign's spend per currency and day beside its daily budget, also on days without its ads."""
    keys = ["campaign_id", "currency", "day"]
    zero = F.lit(0).cast(DEC)
    spent = written(ads.groupBy("campaign_id", "currency", leading_date(F.col("timestamp")).alias("day"))
                       .agg(F.count(F.lit(1)).alias("ads"), _total("spend")), "daily-spend")
    planned = (budgets.withColumn("budget", to_number(F.col("daily_budget")))
                      .filter(F.col("campaign_id").isNotNull() & F.col("currency").isNotNull() & F.col("budget").isNotNull())
                      .groupBy("campaign_id", "currency").agg(_total("budget")))
    # a single row that holds the calendar, at most a few thousand dates
    days = spent.agg(F.collect_set("day").alias("days"))
    budgeted = planned.crossJoin(F.broadcast(days)).select(
        "campaign_id", "currency", F.explode("days").alias("day"), F.lit(0).cast("long").alias("ads"), zero.alias("spend"), "budget")
    rows = union_all([spent.withColumn("budget", F.lit(None).cast(DEC)), budgeted])
    out = rows.groupBy(*keys).agg(F.sum("ads").alias("ads"), _total("spend"), F.max("budget").alias("budget"))
    used = F.when(F.col("budget") > 0, F.col("spend").cast("double") / F.col("budget").cast("double"))
    return out.withColumn("budget_used", used)


def daily_business_overview(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Sales, social response, ad results and site traffic of each day, from the four cleaned feeds by name."""
    one, zero = F.lit(1).cast("long"), F.lit(0).cast(DEC)
    sold = F.when(F.col("transaction_status") == COMPLETED, F.col("total_amount")).otherwise(zero)
    columns = {
        "transactions": {"transactions": one, "completed_revenue": sold},
        "social_data": {"posts": one, "likes": F.col("reactions.likes")},
        "ad_campaign": {"ads": one} | {c: F.col(c) for c in ("impressions", "clicks", "conversions")},
        "logs": {"requests": one, "server_errors": F.when(server_error(), one).otherwise(F.lit(0))},
    }
    counts = ("transactions", "posts", "ads", "requests", "server_errors")
    names = [c for own in columns.values() for c in own]
    rows = [cleaned[feed].select(event_day(FEEDS[feed]).alias("day"), *[
        own.get(c, F.lit(0)).cast("long" if c in counts else DEC).alias(c) for c in names]) for feed, own in columns.items()]
    return union_all(rows).groupBy("day").agg(*[F.sum(c).alias(c) if c in counts else _total(c) for c in names])


# ------------------------------------------------------------ rejects

def rejected_records(quarantine: DataFrame, feed: str) -> DataFrame:
    """A feed's quarantine table with each record's original fields as one JSON object."""
    record = F.to_json(F.struct(*FEEDS[feed].text_fields), {"ignoreNullFields": "false"})
    return quarantine.select(F.lit(feed).alias("feed"), "_seq", "_id", record.alias("record"), "reject_reasons")
