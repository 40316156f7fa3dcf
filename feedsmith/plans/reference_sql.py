"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is an independent, plain-SQL statement of one job's result over
the input tables registered as views under their own names. The tests run them
in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

# ------------------------------------------------------------ shared fragments

# a decimal literal after trimming white space, rounded half-up to decimal(38,6)
_DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _num(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_matches({t}, '{_DECIMAL_LITERAL}') THEN TRY_CAST({t} AS DECIMAL(38,6)) END)"


_CLF = r'^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (\S+) ([^"]+)" (\S+) (\S+) "([^"]*)" "([^"]*)"$'
_CLF_FIELDS = ("ip", "ident", "user", "timestamp", "method", "url", "protocol", "status", "bytes", "referrer",
               "user_agent")


def _reasons(pairs: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN coalesce({cond}, true) THEN '{name}' END" for name, cond in pairs)
    return f"list_sort(list_filter([{items}], lambda x: x IS NOT NULL))"


_TX_FIELDS = ("transaction_id", "customer_id", "transaction_date", "product_id", "quantity", "total_amount",
              "payment_method", "transaction_status")
_TX_RULES = [(f"{f}_missing", f"{f} IS NULL") for f in _TX_FIELDS] + [
    r for f in ("quantity", "total_amount")
    for r in ((f"{f}_not_numeric", f"{f} IS NOT NULL AND {_num(f)} IS NULL"),
              (f"{f}_not_positive", f"{_num(f)} IS NOT NULL AND {_num(f)} <= 0"))]

TAGGED_TRANSACTIONS_SQL = f"""
SELECT *, {_reasons(_TX_RULES)} AS reject_reasons FROM transactions_raw
"""

VALIDATE_TRANSACTIONS_SQL = f"""
SELECT _seq, len(reject_reasons) = 0 AS valid, reject_reasons FROM ({TAGGED_TRANSACTIONS_SQL})
"""

CLEANED_TRANSACTIONS_SQL = f"""
SELECT _seq, _id, transaction_id, customer_id, transaction_date, product_id,
       {_num('quantity')} AS quantity, {_num('total_amount')} AS total_amount,
       payment_method, transaction_status, '1.3.5' AS version
FROM ({TAGGED_TRANSACTIONS_SQL}) WHERE len(reject_reasons) = 0
"""

_AD_NUMBERS = ("impressions", "clicks", "conversions", "spend")
_AD_RULES = [(f"{f}_missing", f"{f} IS NULL") for f in ("ad_id", "campaign_id", "timestamp") + _AD_NUMBERS] + \
    [(f"{f}_not_numeric", f"{f} IS NOT NULL AND {_num(f)} IS NULL") for f in _AD_NUMBERS] + \
    [("clicks_above_impressions", f"NOT coalesce({_num('clicks')} <= {_num('impressions')}, false)")]

_SOCIAL_RULES = [(f"{f}_missing", f"{f} IS NULL") for f in ("post_id", "text", "timestamp")] + [
    r for m in ("likes", "shares", "comments")
    for r in ((f"{m}_missing", f"reactions.{m} IS NULL"),
              (f"{m}_not_numeric", f"reactions.{m} IS NOT NULL AND {_num('reactions.' + m)} IS NULL"))]


def _deduped(table: str, rules: list[tuple[str, str]], keys: str) -> str:
    return f"""
WITH r AS (SELECT *, {_reasons(rules)} AS rr FROM {table}),
k AS (SELECT min(_seq) AS kept FROM r WHERE len(rr) = 0 GROUP BY {keys})
SELECT r.*, CASE WHEN len(rr) = 0 AND k.kept IS NULL THEN ['duplicate'] ELSE rr END AS reject_reasons
FROM r LEFT JOIN k ON r._seq = k.kept
"""


TAGGED_AD_CAMPAIGNS_SQL = _deduped("ad_campaign_raw", _AD_RULES, "ad_id, campaign_id")
TAGGED_SOCIAL_POSTS_SQL = _deduped("social_data_raw", _SOCIAL_RULES, "post_id")

VALIDATE_AD_CAMPAIGNS_SQL = f"""
SELECT _seq, len(reject_reasons) = 0 AS valid, reject_reasons FROM ({TAGGED_AD_CAMPAIGNS_SQL})
"""

VALIDATE_SOCIAL_POSTS_SQL = f"""
SELECT _seq, len(reject_reasons) = 0 AS valid, reject_reasons FROM ({TAGGED_SOCIAL_POSTS_SQL})
"""

_CLF_NAMES = ", ".join(f"'{n}'" for n in _CLF_FIELDS)
PARSE_ACCESS_LOG_LINES_SQL = "SELECT _seq, " + ", ".join(
    f"CASE WHEN regexp_matches(log, '{_CLF}') THEN nullif(g.{name}, '') END AS {name}" for name in _CLF_FIELDS) + \
    f" FROM (SELECT _seq, log, regexp_extract(log, '{_CLF}', [{_CLF_NAMES}]) AS g FROM logs_raw)"

_LOG_RULES = [(f"{f}_missing", f"{f} IS NULL") for f in ("ip", "timestamp", "method", "url", "status")] + \
    [("status_not_numeric", f"status IS NOT NULL AND {_num('status')} IS NULL")]

TAGGED_ACCESS_LOGS_SQL = f"""
SELECT l.*, p.* EXCLUDE (_seq), {_reasons(_LOG_RULES)} AS reject_reasons
FROM logs_raw l JOIN ({PARSE_ACCESS_LOG_LINES_SQL}) p USING (_seq)
"""

VALIDATE_ACCESS_LOGS_SQL = f"""
SELECT _seq, len(reject_reasons) = 0 AS valid, reject_reasons FROM ({TAGGED_ACCESS_LOGS_SQL})
"""

FEED_QUALITY_COUNTS_SQL = f"""
WITH t AS (
  SELECT 'transactions' AS feed, reject_reasons FROM ({TAGGED_TRANSACTIONS_SQL})
  UNION ALL SELECT 'social_data', reject_reasons FROM ({TAGGED_SOCIAL_POSTS_SQL})
  UNION ALL SELECT 'ad_campaign', reject_reasons FROM ({TAGGED_AD_CAMPAIGNS_SQL})
  UNION ALL SELECT 'logs', reject_reasons FROM ({TAGGED_ACCESS_LOGS_SQL}))
SELECT feed, count(*) AS raw_rows,
       count(*) FILTER (WHERE len(reject_reasons) = 0) AS cleaned,
       count(*) FILTER (WHERE len(reject_reasons) > 0 AND reject_reasons <> ['duplicate']) AS rule_failures,
       count(*) FILTER (WHERE reject_reasons = ['duplicate']) AS duplicates,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE (count(*) FILTER (WHERE len(reject_reasons) = 0))::DOUBLE / count(*) END AS kpi
FROM t GROUP BY feed
"""

TRANSACTION_TOTALS_BY_METHOD_STATUS_SQL = f"""
SELECT payment_method, transaction_status, count(*) AS transactions,
       sum(quantity)::DECIMAL(38,6) AS quantity, sum(total_amount)::DECIMAL(38,6) AS amount
FROM ({CLEANED_TRANSACTIONS_SQL}) GROUP BY ALL
"""

DISTINCT_CUSTOMERS_BY_METHOD_SQL = f"""
SELECT payment_method, count(DISTINCT customer_id) AS customers, count(*) AS transactions
FROM ({CLEANED_TRANSACTIONS_SQL}) GROUP BY ALL
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank, customer_id, spend, transactions
FROM (SELECT customer_id, sum(total_amount)::DECIMAL(38,6) AS spend, count(*) AS transactions
      FROM ({CLEANED_TRANSACTIONS_SQL}) WHERE transaction_status = 'Completed' GROUP BY ALL)
ORDER BY spend DESC, customer_id LIMIT 10
"""

SEARCH_TRANSACTIONS_BY_PAYMENT_SQL = f"""
SELECT * FROM ({CLEANED_TRANSACTIONS_SQL}) WHERE payment_method = 'Credit Card' ORDER BY _seq LIMIT 5
"""

DEDUP_SOCIAL_POSTS_SQL = """
SELECT post_id, min(_seq) AS kept_seq, count(*) AS copies FROM social_data_raw GROUP BY post_id
"""

DEDUP_AD_CAMPAIGNS_SQL = """
SELECT ad_id, campaign_id, min(_seq) AS kept_seq, count(*) AS copies FROM ad_campaign_raw GROUP BY ad_id, campaign_id
"""

REPLAYED_TRANSACTIONS_SQL = """
SELECT min(_seq) AS first_seq, transaction_id, count(*) AS copies FROM transactions_raw
GROUP BY transaction_id, customer_id, transaction_date, product_id, quantity, total_amount, payment_method,
         transaction_status
HAVING count(*) >= 2
"""

RAW_ZONE_INVENTORY_SQL = " UNION ALL ".join(f"""
SELECT '{feed}' AS feed, count(*) AS rows, count(DISTINCT _id) AS distinct_ids,
       (SELECT count(*) FROM (SELECT _id FROM {table} GROUP BY _id HAVING count(*) >= 2)) AS repeated_ids,
       min(_seq) AS min_seq, max(_seq) AS max_seq FROM {table}
""" for feed, table in (("transactions", "transactions_raw"), ("social_data", "social_data_raw"),
                        ("ad_campaign", "ad_campaign_raw"), ("logs", "logs_raw")))

TOP_URLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, url) AS INTEGER) AS rank, url, requests
FROM (SELECT url, count(*) AS requests FROM ({TAGGED_ACCESS_LOGS_SQL}) WHERE len(reject_reasons) = 0 GROUP BY url)
ORDER BY requests DESC, url LIMIT 20
"""

HASHTAG_COUNTS_SQL = f"""
WITH c AS (SELECT * FROM ({TAGGED_SOCIAL_POSTS_SQL}) WHERE len(reject_reasons) = 0),
t AS (SELECT _seq, {_num('reactions.likes')} AS likes, unnest(list_distinct(list_filter(hashtags, lambda x: x IS NOT NULL))) AS hashtag FROM c)
SELECT hashtag, count(*) AS posts, sum(likes)::DECIMAL(38,6) AS likes FROM t GROUP BY hashtag
"""

CAMPAIGN_PERFORMANCE_SQL = f"""
WITH c AS (SELECT campaign_id, currency, {_num('impressions')} AS impressions, {_num('clicks')} AS clicks,
                  {_num('conversions')} AS conversions, {_num('spend')} AS spend
           FROM ({TAGGED_AD_CAMPAIGNS_SQL}) WHERE len(reject_reasons) = 0)
SELECT campaign_id, currency, count(*) AS ads, sum(impressions)::DECIMAL(38,6) AS impressions,
       sum(clicks)::DECIMAL(38,6) AS clicks, sum(conversions)::DECIMAL(38,6) AS conversions,
       sum(spend)::DECIMAL(38,6) AS spend,
       CASE WHEN sum(impressions) <> 0 THEN sum(clicks)::DOUBLE / sum(impressions)::DOUBLE END AS ctr,
       CASE WHEN sum(clicks) <> 0 THEN sum(conversions)::DOUBLE / sum(clicks)::DOUBLE END AS conversion_rate
FROM c GROUP BY campaign_id, currency
"""

# job name -> reference SQL
BY_JOB = {
    "validate_transactions": VALIDATE_TRANSACTIONS_SQL,
    "validate_ad_campaigns": VALIDATE_AD_CAMPAIGNS_SQL,
    "validate_social_posts": VALIDATE_SOCIAL_POSTS_SQL,
    "validate_access_logs": VALIDATE_ACCESS_LOGS_SQL,
    "parse_access_log_lines": PARSE_ACCESS_LOG_LINES_SQL,
    "curate_transactions": CLEANED_TRANSACTIONS_SQL,
    "feed_quality_counts": FEED_QUALITY_COUNTS_SQL,
    "transaction_totals_by_method_status": TRANSACTION_TOTALS_BY_METHOD_STATUS_SQL,
    "distinct_customers_by_method": DISTINCT_CUSTOMERS_BY_METHOD_SQL,
    "top_customers_by_spend": TOP_CUSTOMERS_BY_SPEND_SQL,
    "search_transactions_by_payment": SEARCH_TRANSACTIONS_BY_PAYMENT_SQL,
    "dedup_social_posts": DEDUP_SOCIAL_POSTS_SQL,
    "dedup_ad_campaigns": DEDUP_AD_CAMPAIGNS_SQL,
    "replayed_transactions": REPLAYED_TRANSACTIONS_SQL,
    "raw_zone_inventory": RAW_ZONE_INVENTORY_SQL,
    "top_urls": TOP_URLS_SQL,
    "hashtag_counts": HASHTAG_COUNTS_SQL,
    "campaign_performance": CAMPAIGN_PERFORMANCE_SQL,
}


# ------------------------------------------------------------ more jobs

def _leading_date(col: str) -> str:
    return (f"(CASE WHEN regexp_matches(substr({col}, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN TRY_CAST(substr({col}, 1, 10) AS DATE) END)")


def _sql_utc(col: str) -> str:
    return (f"(CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
            f"THEN TRY_STRPTIME({col}, '%Y-%m-%d %H:%M:%S') END)")


def _iso_utc(col: str) -> str:
    return (f"(CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z$') "
            f"THEN TRY_STRPTIME({col}, '%Y-%m-%dT%H:%M:%SZ') END)")


def _clf_utc(col: str) -> str:
    return (f"(CASE WHEN regexp_matches({col}, '^[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}$') "
            f"THEN (TRY_STRPTIME({col}, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC') END)")


def _clf_local_date(col: str) -> str:
    return (f"(CASE WHEN regexp_matches({col}, '^[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}$') "
            f"THEN CAST(TRY_STRPTIME(substr({col}, 1, 11), '%d/%b/%Y') AS DATE) END)")


CLEANED_AD_CAMPAIGNS_SQL = f"""
SELECT _seq, _id, ad_id, campaign_id, timestamp, {_num('impressions')} AS impressions, {_num('clicks')} AS clicks,
       {_num('conversions')} AS conversions, {_num('spend')} AS spend, currency, '1.3.5' AS version
FROM ({TAGGED_AD_CAMPAIGNS_SQL}) WHERE len(reject_reasons) = 0
"""

CLEANED_SOCIAL_POSTS_SQL = f"""
SELECT _seq, _id, post_id, user_id, timestamp, text, hashtags,
       {{'likes': {_num('reactions.likes')}, 'shares': {_num('reactions.shares')},
         'comments': {_num('reactions.comments')}}} AS reactions, '1.3.5' AS version
FROM ({TAGGED_SOCIAL_POSTS_SQL}) WHERE len(reject_reasons) = 0
"""

CLEANED_ACCESS_LOGS_SQL = f"""
SELECT _seq, _id, log, ip, ident, "user", timestamp, method, url, protocol, {_num('status')} AS status, bytes,
       referrer, user_agent, '1.3.5' AS version
FROM ({TAGGED_ACCESS_LOGS_SQL}) WHERE len(reject_reasons) = 0
"""

CURATE_LOGS_UNRULED_SQL = "SELECT _seq, _id, log, '1.3.5' AS version FROM logs_raw"

CURATE_ALL_FEEDS_SQL = f"""
SELECT 'KPI_fiability_' || CASE feed WHEN 'social_data' THEN 'social_data' WHEN 'ad_campaign' THEN 'ad_campaign'
                                     ELSE feed END AS KPI_name, kpi AS KPI_value
FROM ({FEED_QUALITY_COUNTS_SQL})
"""

_ALL_TAGGED_SQL = f"""
SELECT 'transactions' AS feed, _seq, reject_reasons, {_leading_date('transaction_date')} AS day,
       {_sql_utc('transaction_date')} AS event_time FROM ({TAGGED_TRANSACTIONS_SQL})
UNION ALL SELECT 'social_data', _seq, reject_reasons, {_leading_date('timestamp')}, {_iso_utc('timestamp')}
  FROM ({TAGGED_SOCIAL_POSTS_SQL})
UNION ALL SELECT 'ad_campaign', _seq, reject_reasons, {_leading_date('timestamp')}, {_iso_utc('timestamp')}
  FROM ({TAGGED_AD_CAMPAIGNS_SQL})
UNION ALL SELECT 'logs', _seq, reject_reasons, {_clf_local_date('timestamp')}, {_clf_utc('timestamp')}
  FROM ({TAGGED_ACCESS_LOGS_SQL})
"""

KPI_BY_EVENT_DAY_SQL = f"""
SELECT feed, day, count(*) FILTER (WHERE len(reject_reasons) = 0) AS cleaned,
       count(*) FILTER (WHERE len(reject_reasons) > 0) AS quarantined,
       (count(*) FILTER (WHERE len(reject_reasons) = 0))::DOUBLE / count(*) AS kpi
FROM ({_ALL_TAGGED_SQL}) GROUP BY feed, day
"""

REJECT_REASON_COUNTS_SQL = f"""
WITH t AS ({_ALL_TAGGED_SQL}), n AS (SELECT feed, count(*) AS raw_rows FROM t GROUP BY feed),
r AS (SELECT feed, unnest(reject_reasons) AS reason FROM t)
SELECT r.feed, reason, count(*) AS rows, count(*)::DOUBLE / any_value(raw_rows) AS share
FROM r JOIN n USING (feed) GROUP BY r.feed, reason
"""

PREVIEW_REJECTS_SQL = f"""
WITH t AS (SELECT feed, _seq, reject_reasons FROM ({_ALL_TAGGED_SQL}) WHERE len(reject_reasons) > 0)
SELECT feed, _seq, count(*) OVER (PARTITION BY feed) AS rejected, reject_reasons
FROM t QUALIFY row_number() OVER (PARTITION BY feed ORDER BY _seq) <= 20
"""

_LATE_SQL = f"""
WITH t AS (SELECT feed, _seq, event_time FROM ({_ALL_TAGGED_SQL}) WHERE event_time IS NOT NULL),
p AS (SELECT *, max(event_time) OVER (PARTITION BY feed ORDER BY _seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS prior FROM t)
SELECT feed, event_time, epoch_us(prior) - epoch_us(event_time) AS lag_us FROM p
"""

LATE_EVENT_REPORT_SQL = f"""
SELECT feed, count(*) AS timed_rows, count(*) FILTER (WHERE lag_us > 3600000000) AS late_rows,
       coalesce(max(lag_us) FILTER (WHERE lag_us > 3600000000) // 1000000, 0)::BIGINT AS max_lateness_seconds
FROM ({_LATE_SQL}) GROUP BY feed
"""

LATE_ARRIVALS_BY_FEED_DAY_SQL = f"""
SELECT feed, CAST(event_time AS DATE) AS day, count(*) AS late_rows,
       (max(lag_us) // 1000000)::BIGINT AS max_lateness_seconds
FROM ({_LATE_SQL}) WHERE lag_us > 3600000000 GROUP BY ALL
"""

DAILY_COMPLETED_REVENUE_SQL = f"""
SELECT {_leading_date('transaction_date')} AS day, count(*) AS transactions, sum(total_amount)::DECIMAL(38,6) AS revenue
FROM ({CLEANED_TRANSACTIONS_SQL}) WHERE transaction_status = 'Completed' GROUP BY 1
"""

PRODUCT_SALES_RANKING_SQL = f"""
SELECT product_id, units, revenue, transactions, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank
FROM (SELECT product_id, sum(quantity)::DECIMAL(38,6) AS units, sum(total_amount)::DECIMAL(38,6) AS revenue,
             count(*) AS transactions
      FROM ({CLEANED_TRANSACTIONS_SQL}) WHERE transaction_status = 'Completed' GROUP BY product_id)
"""

USER_ENGAGEMENT_SQL = f"""
SELECT user_id, count(*) AS posts, sum(reactions.likes)::DECIMAL(38,6) AS likes,
       sum(reactions.shares)::DECIMAL(38,6) AS shares, sum(reactions.comments)::DECIMAL(38,6) AS comments
FROM ({CLEANED_SOCIAL_POSTS_SQL}) GROUP BY user_id
"""

TOP_HASHTAGS_PER_DAY_SQL = f"""
WITH t AS (SELECT {_leading_date('timestamp')} AS day,
                  unnest(list_distinct(list_filter(hashtags, lambda x: x IS NOT NULL))) AS hashtag
           FROM ({CLEANED_SOCIAL_POSTS_SQL})),
c AS (SELECT day, hashtag, count(*) AS posts FROM t WHERE day IS NOT NULL GROUP BY ALL)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY posts DESC, hashtag) AS INTEGER) AS rank, hashtag, posts
FROM c QUALIFY rank <= 3
"""

STATUS_COUNTS_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', {_clf_utc('timestamp')}) AS hour, TRY_CAST(status AS INTEGER) AS status, count(*) AS requests,
       coalesce(sum(CASE WHEN regexp_matches(bytes, '^[0-9]+$') THEN TRY_CAST(bytes AS BIGINT) END), 0)::BIGINT AS bytes
FROM ({CLEANED_ACCESS_LOGS_SQL}) WHERE {_clf_utc('timestamp')} IS NOT NULL GROUP BY 1, 2
"""

REQUESTS_PER_IP_SQL = f"""
SELECT ip, count(*) AS requests, count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       min({_clf_utc('timestamp')}) AS first_seen, max({_clf_utc('timestamp')}) AS last_seen
FROM ({CLEANED_ACCESS_LOGS_SQL}) GROUP BY ip
"""

ERROR_RATE_BY_PATH_SQL = f"""
SELECT split_part(url, '?', 1) AS path, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       (count(*) FILTER (WHERE status BETWEEN 500 AND 599))::DOUBLE / count(*) AS error_rate
FROM ({CLEANED_ACCESS_LOGS_SQL}) GROUP BY 1
"""

SEARCH_POSTS_BY_USER_SQL = f"""
SELECT * FROM ({CLEANED_SOCIAL_POSTS_SQL}) WHERE user_id = 'user_7' ORDER BY _seq LIMIT 5
"""

SEARCH_ADS_BY_CLICKS_SQL = f"""
SELECT * FROM ({CLEANED_AD_CAMPAIGNS_SQL}) WHERE clicks > 50 ORDER BY _seq LIMIT 100
"""

TOP_ADS_BY_CLICKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, _seq) AS INTEGER) AS rank, *
FROM ({CLEANED_AD_CAMPAIGNS_SQL}) ORDER BY clicks DESC, _seq LIMIT 100
"""

DUPLICATE_KEY_REPORT_SQL = f"""
WITH s AS (SELECT post_id AS key_id, NULL::VARCHAR AS campaign_id, _seq, len({_reasons(_SOCIAL_RULES)}) = 0 AS ok
           FROM social_data_raw WHERE post_id IS NOT NULL),
a AS (SELECT ad_id AS key_id, campaign_id, _seq, len({_reasons(_AD_RULES)}) = 0 AS ok
      FROM ad_campaign_raw WHERE ad_id IS NOT NULL AND campaign_id IS NOT NULL)
SELECT 'social_data' AS feed, key_id, campaign_id, count(*) AS rows, count(*) FILTER (WHERE ok) AS rule_valid,
       min(_seq) FILTER (WHERE ok) AS kept_seq FROM s GROUP BY key_id, campaign_id HAVING count(*) > 1
UNION ALL
SELECT 'ad_campaign', key_id, campaign_id, count(*), count(*) FILTER (WHERE ok), min(_seq) FILTER (WHERE ok)
FROM a GROUP BY key_id, campaign_id HAVING count(*) > 1
"""

BY_JOB.update({
    "curate_ad_campaigns": CLEANED_AD_CAMPAIGNS_SQL,
    "curate_social_posts": CLEANED_SOCIAL_POSTS_SQL,
    "curate_access_logs": CLEANED_ACCESS_LOGS_SQL,
    "curate_logs_unruled": CURATE_LOGS_UNRULED_SQL,
    "curate_all_feeds": CURATE_ALL_FEEDS_SQL,
    "kpi_by_event_day": KPI_BY_EVENT_DAY_SQL,
    "reject_reason_counts": REJECT_REASON_COUNTS_SQL,
    "preview_rejects": PREVIEW_REJECTS_SQL,
    "late_event_report": LATE_EVENT_REPORT_SQL,
    "late_arrivals_by_feed_day": LATE_ARRIVALS_BY_FEED_DAY_SQL,
    "daily_completed_revenue": DAILY_COMPLETED_REVENUE_SQL,
    "product_sales_ranking": PRODUCT_SALES_RANKING_SQL,
    "user_engagement": USER_ENGAGEMENT_SQL,
    "top_hashtags_per_day": TOP_HASHTAGS_PER_DAY_SQL,
    "status_counts_by_hour": STATUS_COUNTS_BY_HOUR_SQL,
    "requests_per_ip": REQUESTS_PER_IP_SQL,
    "error_rate_by_path": ERROR_RATE_BY_PATH_SQL,
    "search_posts_by_user": SEARCH_POSTS_BY_USER_SQL,
    "search_ads_by_clicks": SEARCH_ADS_BY_CLICKS_SQL,
    "top_ads_by_clicks": TOP_ADS_BY_CLICKS_SQL,
    "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
})


# ------------------------------------------------------------ streaming jobs (final results)

STREAM_DEDUP_SOCIAL_POSTS_SQL = f"""
SELECT _seq, post_id, user_id, timestamp FROM ({CLEANED_SOCIAL_POSTS_SQL})
"""

STREAM_LOG_STATUS_WINDOWS_SQL = f"""
SELECT make_timestamp((epoch_us(t) // 300000000) * 300000000) AS window_start, TRY_CAST(status AS INTEGER) AS status,
       count(*) AS requests
FROM (SELECT {_clf_utc('timestamp')} AS t, status FROM ({CLEANED_ACCESS_LOGS_SQL}))
WHERE t IS NOT NULL GROUP BY 1, 2
"""

STREAM_CAMPAIGN_CLICKS_HOURLY_SQL = f"""
SELECT date_trunc('hour', t) AS hour, campaign_id, currency, count(*) AS ads, sum(clicks)::DECIMAL(38,6) AS clicks,
       sum(spend)::DECIMAL(38,6) AS spend
FROM (SELECT {_iso_utc('timestamp')} AS t, * FROM ({CLEANED_AD_CAMPAIGNS_SQL}))
WHERE t IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_KPI_RUNNING_SQL = f"""
SELECT 'KPI_fiability_' || feed AS KPI_name, cleaned, raw_rows - cleaned AS quarantined, kpi AS KPI_value
FROM ({FEED_QUALITY_COUNTS_SQL})
"""

BY_JOB.update({
    "stream_curate_transactions": CLEANED_TRANSACTIONS_SQL,
    "stream_dedup_social_posts": STREAM_DEDUP_SOCIAL_POSTS_SQL,
    "stream_log_status_windows": STREAM_LOG_STATUS_WINDOWS_SQL,
    "stream_campaign_clicks_hourly": STREAM_CAMPAIGN_CLICKS_HOURLY_SQL,
    "stream_kpi_running": STREAM_KPI_RUNNING_SQL,
})

QUARANTINE_REASONS_BY_DAY_SQL = f"""
SELECT feed, reason, day, count(*) AS rows
FROM (SELECT feed, day, unnest(reject_reasons) AS reason FROM ({_ALL_TAGGED_SQL})) GROUP BY ALL
"""

BY_JOB["quarantine_reasons_by_day"] = QUARANTINE_REASONS_BY_DAY_SQL

CAMPAIGN_SPEND_BY_CURRENCY_DAY_SQL = f"""
SELECT {_leading_date('timestamp')} AS day, currency, count(*) AS ads, sum(spend)::DECIMAL(38,6) AS spend,
       sum(clicks)::DECIMAL(38,6) AS clicks
FROM ({CLEANED_AD_CAMPAIGNS_SQL}) GROUP BY 1, 2
"""

BY_JOB["campaign_spend_by_currency_day"] = CAMPAIGN_SPEND_BY_CURRENCY_DAY_SQL


# ------------------------------------------------------------ customers, visitors, campaigns and days

_PURCHASES_SQL = f"""
SELECT *, {_leading_date('transaction_date')} AS day FROM ({CLEANED_TRANSACTIONS_SQL})
WHERE transaction_status = 'Completed' AND customer_id <> ''
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH p AS (SELECT customer_id, total_amount, date_trunc('month', day)::DATE AS month FROM ({_PURCHASES_SQL}) WHERE day IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM p GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id)::DOUBLE / any_value(cohort_size) AS retention,
       sum(total_amount)::DECIMAL(38,6) AS revenue
FROM p JOIN c USING (customer_id) JOIN s USING (cohort_month) GROUP BY cohort_month, month
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, product_id FROM ({_PURCHASES_SQL})),
n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id),
p AS (SELECT x.product_id, y.product_id AS companion_id, count(*) AS customers
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id GROUP BY ALL)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY customers DESC, companion_id) AS INTEGER) AS rank,
       companion_id, customers, customers::DOUBLE / buyers AS share
FROM p JOIN n USING (product_id) QUALIFY rank <= 10
"""

VISITOR_SESSIONS_SQL = f"""
WITH t AS (SELECT ip, url, status, _seq, {_clf_utc('timestamp')} AS t FROM ({CLEANED_ACCESS_LOGS_SQL})),
g AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 30 MINUTE, true) AS opens FROM t WHERE t IS NOT NULL
      WINDOW w AS (PARTITION BY ip ORDER BY t, _seq)),
s AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY ip ORDER BY t, _seq ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT ip, min(t) AS started, max(t) AS ended, count(*) AS requests, count(DISTINCT url) AS urls,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       first(url ORDER BY t, _seq) AS entry_url, last(url ORDER BY t, _seq) AS exit_url
FROM s GROUP BY ip, visit
"""

CAMPAIGN_BUDGET_PACING_SQL = f"""
WITH s AS (SELECT campaign_id, currency, {_leading_date('timestamp')} AS day, count(*) AS ads, sum(spend) AS spend
           FROM ({CLEANED_AD_CAMPAIGNS_SQL}) GROUP BY ALL),
b AS (SELECT campaign_id, currency, sum({_num('daily_budget')}) AS budget FROM campaign_budgets
      WHERE campaign_id IS NOT NULL AND currency IS NOT NULL AND {_num('daily_budget')} IS NOT NULL GROUP BY ALL),
g AS (SELECT campaign_id, currency, budget, day FROM b, (SELECT DISTINCT day FROM s WHERE day IS NOT NULL))
SELECT coalesce(s.campaign_id, g.campaign_id) AS campaign_id, coalesce(s.currency, g.currency) AS currency,
       coalesce(s.day, g.day) AS day, coalesce(ads, 0) AS ads, coalesce(spend, 0)::DECIMAL(38,6) AS spend,
       budget::DECIMAL(38,6) AS budget, CASE WHEN budget > 0 THEN coalesce(spend, 0)::DOUBLE / budget::DOUBLE END AS budget_used
FROM s FULL JOIN g ON s.campaign_id = g.campaign_id AND s.currency = g.currency AND s.day = g.day
"""

DAILY_BUSINESS_OVERVIEW_SQL = f"""
WITH r AS (
  SELECT {_leading_date('transaction_date')} AS day, 1 AS transactions,
         CASE WHEN transaction_status = 'Completed' THEN total_amount END AS revenue FROM ({CLEANED_TRANSACTIONS_SQL})
  UNION ALL BY NAME SELECT {_leading_date('timestamp')} AS day, 1 AS posts, reactions.likes AS likes FROM ({CLEANED_SOCIAL_POSTS_SQL})
  UNION ALL BY NAME SELECT {_leading_date('timestamp')} AS day, 1 AS ads, impressions, clicks, conversions
                    FROM ({CLEANED_AD_CAMPAIGNS_SQL})
  UNION ALL BY NAME SELECT {_clf_local_date('timestamp')} AS day, 1 AS requests,
                           CASE WHEN status BETWEEN 500 AND 599 THEN 1 END AS errors FROM ({CLEANED_ACCESS_LOGS_SQL}))
SELECT day, count(transactions) AS transactions, coalesce(sum(revenue), 0)::DECIMAL(38,6) AS completed_revenue,
       count(posts) AS posts, coalesce(sum(likes), 0)::DECIMAL(38,6) AS likes, count(ads) AS ads,
       coalesce(sum(impressions), 0)::DECIMAL(38,6) AS impressions, coalesce(sum(clicks), 0)::DECIMAL(38,6) AS clicks,
       coalesce(sum(conversions), 0)::DECIMAL(38,6) AS conversions, count(requests) AS requests, count(errors) AS server_errors
FROM r GROUP BY day
"""

BY_JOB.update({
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "visitor_sessions": VISITOR_SESSIONS_SQL,
    "campaign_budget_pacing": CAMPAIGN_BUDGET_PACING_SQL,
    "daily_business_overview": DAILY_BUSINESS_OVERVIEW_SQL,
})
