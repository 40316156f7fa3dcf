"""Dashboard reports over the cleaned tables.

All are grouped aggregations with map-side partial aggregation; top-k reports
use a distributed top-n (``orderBy().limit()``) and rank only the kept rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.functions.access_log import digits_only, url_path
from feedsmith.functions.timefmt import clf_time, leading_date, utc_hour
from feedsmith.operators.ranking import rank_within
from feedsmith.operators.search import top_by

DEC = "decimal(38,6)"
COMPLETED = "Completed"


def _dsum(c: str):
    """Sum of a decimal(38,6) column; NULL instead of a failed job on overflow."""
    return F.try_sum(F.col(c)).cast(DEC)


# ------------------------------------------------------------ transactions

def transaction_totals_by_method_status(tx: DataFrame) -> DataFrame:
    return (tx.groupBy("payment_method", "transaction_status")
              .agg(F.count(F.lit(1)).alias("transactions"),
                   _dsum("quantity").alias("quantity"), _dsum("total_amount").alias("amount")))


def completed(tx: DataFrame) -> DataFrame:
    return tx.filter(F.col("transaction_status") == F.lit(COMPLETED))


def daily_completed_revenue(tx: DataFrame) -> DataFrame:
    return (completed(tx).groupBy(leading_date(F.col("transaction_date")).alias("day"))
                         .agg(F.count(F.lit(1)).alias("transactions"), _dsum("total_amount").alias("revenue")))


def top_customers_by_spend(tx: DataFrame, n: int = 10) -> DataFrame:
    spend = (completed(tx).groupBy("customer_id")
                          .agg(_dsum("total_amount").alias("spend"), F.count(F.lit(1)).alias("transactions")))
    ranked = top_by(spend, n, [F.col("spend").desc(), F.col("customer_id").asc()])
    return ranked.select("rank", "customer_id", "spend", "transactions")


def product_sales_ranking(tx: DataFrame) -> DataFrame:
    per_product = (completed(tx).groupBy("product_id")
                                .agg(_dsum("quantity").alias("units"), _dsum("total_amount").alias("revenue"),
                                     F.count(F.lit(1)).alias("transactions")))
    ranked = rank_within(per_product, [], [F.col("revenue").desc()], ties=True)
    return ranked.select("product_id", "units", "revenue", "transactions", F.col("rank").cast("int"))


def distinct_customers_by_method(tx: DataFrame) -> DataFrame:
    return (tx.groupBy("payment_method")
              .agg(F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("transactions")))


def approx_distinct_customers(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per payment method (standard error ``rsd``)."""
    return (tx.groupBy("payment_method")
              .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_estimate"),
                   F.count(F.lit(1)).alias("transactions")))


def approx_amount_quantiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketches merged per group; rank error <= n / accuracy.

    Sketches hold doubles, so each quantile is then matched with the smallest amount of its group that has this double.
    """
    near = F.col("total_amount").cast("double")
    names = ("p50", "p90", "p99")
    found = tx.groupBy("payment_method").agg(F.count(F.lit(1)).alias("n"),
                                             F.percentile_approx(near, [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return tx.join(found, "payment_method").groupBy("payment_method", "n").agg(
        *[F.min(F.when(near == F.col("_q")[i], F.col("total_amount"))).alias(name) for i, name in enumerate(names)])


# ------------------------------------------------------------ social posts

def post_tags(posts: DataFrame) -> DataFrame:
    """One row per (post, distinct non-null tag)."""
    tags = F.array_distinct(F.filter(F.col("hashtags"), lambda t: t.isNotNull()))
    return posts.select("*", F.explode(tags).alias("hashtag"))


def hashtag_counts(posts: DataFrame) -> DataFrame:
    return (post_tags(posts).groupBy("hashtag")
                            .agg(F.count(F.lit(1)).alias("posts"),
                                 F.try_sum(F.col("reactions.likes")).cast(DEC).alias("likes")))


def approx_top_hashtags(posts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most used tags. Tag counts are combined map-side, so the shuffle
    carries one row per tag per task and the counts are exact (zero error)."""
    counts = post_tags(posts).groupBy("hashtag").agg(F.count(F.lit(1)).alias("posts_estimate"))
    ranked = top_by(counts, n, [F.col("posts_estimate").desc(), F.col("hashtag").asc()])
    return ranked.select("rank", "hashtag", "posts_estimate")


def top_hashtags_per_day(posts: DataFrame, n: int = 3) -> DataFrame:
    dated = post_tags(posts).withColumn("day", leading_date(F.col("timestamp"))).filter(F.col("day").isNotNull())
    counts = dated.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("posts"))
    w = Window.partitionBy("day").orderBy(F.col("posts").desc(), F.col("hashtag").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    return ranked.select("day", "rank", "hashtag", "posts")


def user_engagement(posts: DataFrame) -> DataFrame:
    return (posts.groupBy("user_id")
                 .agg(F.count(F.lit(1)).alias("posts"),
                      *[F.try_sum(F.col(f"reactions.{m}")).cast(DEC).alias(m) for m in ("likes", "shares", "comments")]))


# ------------------------------------------------------------ ad campaigns

def campaign_performance(ads: DataFrame) -> DataFrame:
    agg = (ads.groupBy("campaign_id", "currency")
              .agg(F.count(F.lit(1)).alias("ads"),
                   *[_dsum(c).alias(c) for c in ("impressions", "clicks", "conversions", "spend")]))
    return agg.withColumn("ctr", _rate("clicks", "impressions")) \
              .withColumn("conversion_rate", _rate("conversions", "clicks"))


def _rate(numerator: str, divisor: str):
    """numerator / divisor as a double, NULL when the divisor is zero."""
    return F.when(F.col(divisor) != 0, F.col(numerator).cast("double") / F.col(divisor).cast("double"))


def spend_by_currency_day(ads: DataFrame) -> DataFrame:
    """Cleaned ad spend per event day and currency (exact text, NULL its own group);
    currencies are never converted or added together."""
    return (ads.groupBy(leading_date(F.col("timestamp")).alias("day"), "currency")
               .agg(F.count(F.lit(1)).alias("ads"), _dsum("spend").alias("spend"), _dsum("clicks").alias("clicks")))


# ------------------------------------------------------------ access logs

def with_event_time(logs: DataFrame) -> DataFrame:
    return logs.withColumn("event_time", clf_time(F.col("timestamp")))


def server_error():
    return (F.col("status") >= 500) & (F.col("status") <= 599)


def status_counts_by_hour(logs: DataFrame) -> DataFrame:
    timed = with_event_time(logs).filter(F.col("event_time").isNotNull())
    return (timed.groupBy(utc_hour(F.col("event_time")).alias("hour"), F.col("status").try_cast("int").alias("status"))
                 .agg(F.count(F.lit(1)).alias("requests"),
                      F.coalesce(F.try_sum(digits_only(F.col("bytes"))), F.lit(0)).cast("bigint").alias("bytes")))


def approx_distinct_ips_per_hour(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    timed = with_event_time(logs).filter(F.col("event_time").isNotNull())
    return (timed.groupBy(utc_hour(F.col("event_time")).alias("hour"))
                 .agg(F.count(F.lit(1)).alias("requests"),
                      F.approx_count_distinct("ip", rsd).cast("bigint").alias("ips_estimate")))


def top_urls(logs: DataFrame, n: int = 20) -> DataFrame:
    counts = logs.groupBy("url").agg(F.count(F.lit(1)).alias("requests"))
    return top_by(counts, n, [F.col("requests").desc(), F.col("url").asc()]).select("rank", "url", "requests")


def requests_per_ip(logs: DataFrame) -> DataFrame:
    timed = with_event_time(logs)
    return (timed.groupBy("ip")
                 .agg(F.count(F.lit(1)).alias("requests"), F.count_if(server_error()).alias("server_errors"),
                      F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")))


def error_rate_by_path(logs: DataFrame) -> DataFrame:
    agg = (logs.groupBy(url_path(F.col("url")).alias("path"))
               .agg(F.count(F.lit(1)).alias("requests"), F.count_if(server_error()).alias("server_errors")))
    return agg.withColumn("error_rate", F.col("server_errors").cast("double") / F.col("requests").cast("double"))
