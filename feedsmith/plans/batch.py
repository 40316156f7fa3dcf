"""Batch jobs over the raw zone: validation, curation, reports and searches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.functions.access_log import with_clf_fields
from feedsmith.operators import business, insights
from feedsmith.operators import quality as Q
from feedsmith.operators import reports as RP
from feedsmith.operators import search as S
from feedsmith.operators.curate import curate_all, curate_feed
from feedsmith.operators.feeds import (ACCESS_LOGS, ACCESS_LOGS_UNRULED, AD_CAMPAIGNS, FEEDS, SOCIAL_POSTS,
                                       TRANSACTION_FIELDS, TRANSACTIONS)
from feedsmith.operators.requests import serve
from feedsmith.operators.validate import quarantine_rows, validation_report
from feedsmith.plans.catalog import (DEFAULT_RUN_DATE, all_tagged, cleaned_feed, raw_feed, read_table, searched_feed,
                                     tagged_feed, warehouse_or_new)
from feedsmith.session import work_dir

RunDate = dt.date | str | None

# ------------------------------------------------------------ validation


def validate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw transaction with the rules it fails (no deduplication)."""
    return validation_report(raw_feed(spark, tables_dir, TRANSACTIONS), TRANSACTIONS)


def validate_social_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw post with failed rules; the earliest valid row per post_id stays valid."""
    return validation_report(raw_feed(spark, tables_dir, SOCIAL_POSTS), SOCIAL_POSTS)


def validate_ad_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw ad row with failed rules; the earliest valid row per (ad_id, campaign_id) stays valid."""
    return validation_report(raw_feed(spark, tables_dir, AD_CAMPAIGNS), AD_CAMPAIGNS)


def validate_access_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw log line with failed rules after field extraction."""
    return validation_report(raw_feed(spark, tables_dir, ACCESS_LOGS), ACCESS_LOGS)


def parse_access_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw log line split into the combined-log-format fields."""
    raw = raw_feed(spark, tables_dir, ACCESS_LOGS)
    return with_clf_fields(raw.select("_seq", "log"), "log").drop("log")


# ------------------------------------------------------------ curation

def _curate_one(spark, tables_dir, spec, warehouse, run_date) -> DataFrame:
    wh = warehouse_or_new(spark, warehouse, f"curate-{spec.name}")
    result = curate_feed(spark, raw_feed(spark, tables_dir, spec), spec, wh, run_date)
    return spark.read.parquet(result.cleaned_path)


def curate_transactions(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                        run_date: RunDate = DEFAULT_RUN_DATE) -> DataFrame:
    """Curate transactions; returns the written cleaned table."""
    return _curate_one(spark, tables_dir, TRANSACTIONS, warehouse, run_date)


def curate_social_posts(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                        run_date: RunDate = DEFAULT_RUN_DATE) -> DataFrame:
    """Curate social posts; returns the written cleaned table."""
    return _curate_one(spark, tables_dir, SOCIAL_POSTS, warehouse, run_date)


def curate_ad_campaigns(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                        run_date: RunDate = DEFAULT_RUN_DATE) -> DataFrame:
    """Curate ad campaigns; returns the written cleaned table."""
    return _curate_one(spark, tables_dir, AD_CAMPAIGNS, warehouse, run_date)


def curate_access_logs(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                       run_date: RunDate = DEFAULT_RUN_DATE) -> DataFrame:
    """Curate access logs with field extraction and rules; returns the cleaned table."""
    return _curate_one(spark, tables_dir, ACCESS_LOGS, warehouse, run_date)


def curate_logs_unruled(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                        run_date: RunDate = DEFAULT_RUN_DATE) -> DataFrame:
    """Curate logs with no rules: every line cleaned, an empty quarantine table."""
    return _curate_one(spark, tables_dir, ACCESS_LOGS_UNRULED, warehouse, run_date)


CURATION_ORDER = (TRANSACTIONS, ACCESS_LOGS, SOCIAL_POSTS, AD_CAMPAIGNS)


def curate_all_feeds(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                     run_date: RunDate = DEFAULT_RUN_DATE) -> DataFrame:
    """Full refresh of the four feeds; returns the replaced governance table."""
    wh = warehouse_or_new(spark, warehouse, "curate-all")
    raws = {s.name: raw_feed(spark, tables_dir, s) for s in CURATION_ORDER}
    curate_all(spark, raws, list(CURATION_ORDER), wh, run_date)
    return spark.read.parquet(f"{wh}/governance")


# ------------------------------------------------------------ quality reports

def feed_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.feed_quality_counts(all_tagged(spark, tables_dir))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.reject_reason_counts(all_tagged(spark, tables_dir))


def preview_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.preview_rejects(all_tagged(spark, tables_dir))


def kpi_by_event_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.kpi_by_event_day(all_tagged(spark, tables_dir), FEEDS)


def _prepared(spark, tables_dir):
    return {name: spec.prepare(raw_feed(spark, tables_dir, spec)) for name, spec in FEEDS.items()}


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_event_report(_prepared(spark, tables_dir), FEEDS)


def late_arrivals_by_feed_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_arrivals_by_feed_day(_prepared(spark, tables_dir), FEEDS)


def raw_zone_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.raw_zone_inventory({name: raw_feed(spark, tables_dir, spec) for name, spec in FEEDS.items()})


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raws = {s.name: raw_feed(spark, tables_dir, s) for s in (SOCIAL_POSTS, AD_CAMPAIGNS)}
    return Q.duplicate_key_report(raws, FEEDS)


def replayed_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.replayed_transactions(raw_feed(spark, tables_dir, TRANSACTIONS), TRANSACTION_FIELDS)


def dedup_social_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post_id (NULL included) before validation: kept_seq and copies."""
    return Q.copies_per_key(raw_feed(spark, tables_dir, SOCIAL_POSTS), ["post_id"])


def dedup_ad_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (ad_id, campaign_id) before validation: kept_seq and copies."""
    return Q.copies_per_key(raw_feed(spark, tables_dir, AD_CAMPAIGNS), ["ad_id", "campaign_id"])


# ------------------------------------------------------------ dashboards

def _tx(spark, d):
    return cleaned_feed(spark, d, TRANSACTIONS)


def _posts(spark, d):
    return cleaned_feed(spark, d, SOCIAL_POSTS)


def _ads(spark, d):
    return cleaned_feed(spark, d, AD_CAMPAIGNS)


def _logs(spark, d):
    return cleaned_feed(spark, d, ACCESS_LOGS)


def transaction_totals_by_method_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.transaction_totals_by_method_status(_tx(spark, tables_dir))


def daily_completed_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.daily_completed_revenue(_tx(spark, tables_dir))


def top_customers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.top_customers_by_spend(_tx(spark, tables_dir))


def product_sales_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.product_sales_ranking(_tx(spark, tables_dir))


def distinct_customers_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.distinct_customers_by_method(_tx(spark, tables_dir))


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.approx_distinct_customers(_tx(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.approx_amount_quantiles(_tx(spark, tables_dir))


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.hashtag_counts(_posts(spark, tables_dir))


def approx_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.approx_top_hashtags(_posts(spark, tables_dir))


def top_hashtags_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.top_hashtags_per_day(_posts(spark, tables_dir))


def user_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.user_engagement(_posts(spark, tables_dir))


def campaign_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.campaign_performance(_ads(spark, tables_dir))


def campaign_spend_by_currency_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cleaned ad spend and clicks per currency."""
    return RP.spend_by_currency_day(_ads(spark, tables_dir))


def status_counts_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.status_counts_by_hour(_logs(spark, tables_dir))


def approx_distinct_ips_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.approx_distinct_ips_per_hour(_logs(spark, tables_dir))


def top_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.top_urls(_logs(spark, tables_dir))


def requests_per_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.requests_per_ip(_logs(spark, tables_dir))


def error_rate_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.error_rate_by_path(_logs(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers buy again in the months after their first purchase, and for how much."""
    return business.customer_cohort_retention(_tx(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products that most customers of each product also bought."""
    return business.products_bought_together(_tx(spark, tables_dir))


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits to the shop per client address, with length, entry and exit page."""
    return business.visitor_sessions(_logs(spark, tables_dir))


def campaign_budget_pacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each campaign's daily spend beside its planned budget."""
    return business.campaign_budget_pacing(_ads(spark, tables_dir), read_table(spark, tables_dir, "campaign_budgets"))


def daily_business_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per day over all four cleaned feeds."""
    return business.daily_business_overview({name: cleaned_feed(spark, tables_dir, spec) for name, spec in FEEDS.items()})


# ------------------------------------------------------------ searches

# Searches read the cleaned tables of a curated ``warehouse`` if one is given.

def search_transactions_by_payment(spark: SparkSession, tables_dir: str, payment_method: str = "Credit Card",
                                   limit: int = S.DEFAULT_LIMIT, require_match: bool = False,
                                   warehouse: str | None = None) -> DataFrame:
    return S.search_transactions(searched_feed(spark, tables_dir, TRANSACTIONS, warehouse), payment_method, limit, require_match)


def search_posts_by_user(spark: SparkSession, tables_dir: str, user_id: str = "user_7", limit: int = S.DEFAULT_LIMIT,
                         require_match: bool = False, warehouse: str | None = None) -> DataFrame:
    return S.search_posts(searched_feed(spark, tables_dir, SOCIAL_POSTS, warehouse), user_id, limit, require_match)


def search_ads_by_clicks(spark: SparkSession, tables_dir: str, min_clicks: int = S.DEFAULT_MIN_CLICKS,
                         require_match: bool = False, warehouse: str | None = None) -> DataFrame:
    return S.search_ads(searched_feed(spark, tables_dir, AD_CAMPAIGNS, warehouse), min_clicks, require_match)


def top_ads_by_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.top_ads_by_clicks(_ads(spark, tables_dir))


# ------------------------------------------------------------ logged requests

def _served(spark: SparkSession, tables_dir: str, warehouse: str | None = None):
    work_dir(spark)
    feeds = [searched_feed(spark, tables_dir, spec, warehouse) for spec in (TRANSACTIONS, SOCIAL_POSTS, AD_CAMPAIGNS)]
    return serve(read_table(spark, tables_dir, "search_requests"), *feeds)


def serve_search_requests(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """The records each logged search request returns: request_id, rank, record_seq."""
    return _served(spark, tables_dir, warehouse)[0]


def search_request_outcomes(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each logged search request's route, outcome (ok, not_found, bad_request) and row count."""
    return _served(spark, tables_dir, warehouse)[1]


# ------------------------------------------------------------ model-based reports

def ad_performance_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned ad records grouped into performance segments by k-means."""
    return insights.ad_performance_segments(_ads(spark, tables_dir))


def log_traffic_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of cleaned access logs whose volumes depart from the learned baseline."""
    return insights.log_traffic_anomalies(_logs(spark, tables_dir))


def quarantine_of_transactions(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                               run_date: RunDate = DEFAULT_RUN_DATE) -> DataFrame:
    """Curate transactions; returns the written quarantine table with reject reasons."""
    wh = warehouse_or_new(spark, warehouse, "curate-transactions")
    result = curate_feed(spark, raw_feed(spark, tables_dir, TRANSACTIONS), TRANSACTIONS, wh, run_date)
    return spark.read.parquet(result.invalid_path)


def quarantine_all_feeds(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the quarantine table of every feed, then return all rejected records with their original fields."""
    wh = warehouse_or_new(spark, warehouse, "quarantine")
    rejected = []
    for name, spec in FEEDS.items():
        path = f"{wh}/{spec.invalid_table}"
        rows = quarantine_rows(tagged_feed(spark, tables_dir, spec), spec)
        rows.write.mode("overwrite").parquet(path)
        rejected.append(business.rejected_records(spark.read.schema(rows.schema).parquet(path), name))
    return Q.union_all(rejected)


def governance_after_one_feed(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                              run_date: RunDate = DEFAULT_RUN_DATE) -> DataFrame:
    """Curate social posts alone; returns the governance table with its appended KPI row."""
    wh = warehouse_or_new(spark, warehouse, "curate-social")
    curate_feed(spark, raw_feed(spark, tables_dir, SOCIAL_POSTS), SOCIAL_POSTS, wh, run_date)
    return spark.read.parquet(f"{wh}/governance")


def unmatched_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged search requests that are well formed but match nothing: the calls a
    service would answer with a not-found error."""
    return search_request_outcomes(spark, tables_dir).filter(F.col("outcome") == "not_found")


def quarantine_reasons_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows per feed, failed rule and event day, to see when a rule
    started failing (a row failing two rules counts under both)."""
    parts = [t.select(F.lit(feed).alias("feed"), Q.event_day(FEEDS[feed]).alias("day"),
                      F.explode("reject_reasons").alias("reason"))
             for feed, t in all_tagged(spark, tables_dir).items()]
    return Q.union_all(parts).groupBy("feed", "reason", "day").agg(F.count(F.lit(1)).alias("rows"))
