"""The four feeds as data: raw table, routing tag, typed columns, rules, dedup keys.

A feed spec says *what* makes a record valid; ``operators.validate`` applies any
spec the same way, so adding a feed means adding a spec, not a code branch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.functions import rules as R
from feedsmith.functions.access_log import CLF_FIELDS, with_clf_fields


@dataclass(frozen=True)
class FeedSpec:
    """How one feed is parsed, validated and written."""

    name: str                      # report name: 'transactions', 'social_data', ...
    dataset: str                   # routing tag given to its messages
    raw_table: str
    cleaned_table: str
    invalid_table: str
    kpi_name: str
    text_fields: tuple[str, ...]   # feed fields as they arrive (text)
    prepare: Callable[[DataFrame], DataFrame]   # adds typed helper columns
    rules: Callable[[], list[R.Rule]]
    cleaned_fields: Callable[[], list[Column]]
    dedup_keys: tuple[str, ...] = field(default=())
    extracted_fields: tuple[str, ...] = field(default=())   # text fields derived by ``prepare``
    lookup: str = ""               # cleaned column that searches filter by

    @property
    def quarantine_fields(self) -> tuple[str, ...]:
        """Fields a quarantined row keeps, unconverted."""
        return self.text_fields + self.extracted_fields


def kpi_name_for(raw_table: str) -> str:
    """Governance name of a feed's reliability KPI, from its raw table name."""
    return "KPI_fiability_" + raw_table.replace("_raw", "")


# ---------------------------------------------------------------- transactions

TRANSACTION_FIELDS = ("transaction_id", "customer_id", "transaction_date", "product_id",
                      "quantity", "total_amount", "payment_method", "transaction_status")


def _tx_prepare(df: DataFrame) -> DataFrame:
    return (df.withColumn("_n_quantity", R.to_number(F.col("quantity")))
              .withColumn("_n_total_amount", R.to_number(F.col("total_amount"))))


def _tx_rules() -> list[R.Rule]:
    out = [R.missing(f, F.col(f)) for f in TRANSACTION_FIELDS]
    for f in ("quantity", "total_amount"):
        n = F.col(f"_n_{f}")
        out += [R.not_numeric(f, F.col(f), n), R.not_positive(f, n)]
    return out


def _tx_cleaned() -> list[Column]:
    return [F.col(f"_n_{f}").alias(f) if f in ("quantity", "total_amount") else F.col(f)
            for f in TRANSACTION_FIELDS]


TRANSACTIONS = FeedSpec(
    name="transactions", dataset="transaction", raw_table="transactions_raw",
    cleaned_table="transactions_cleaned", invalid_table="transactions_invalid",
    kpi_name=kpi_name_for("transactions_raw"), text_fields=TRANSACTION_FIELDS,
    prepare=_tx_prepare, rules=_tx_rules, cleaned_fields=_tx_cleaned, lookup="payment_method")

# ---------------------------------------------------------------- social posts

SOCIAL_FIELDS = ("post_id", "user_id", "timestamp", "text", "hashtags", "reactions")
REACTION_MEMBERS = ("likes", "shares", "comments")


def _social_prepare(df: DataFrame) -> DataFrame:
    for m in REACTION_MEMBERS:
        df = df.withColumn(f"_n_{m}", R.to_number(F.col("reactions").getField(m)))
    return df


def _social_rules() -> list[R.Rule]:
    out = [R.missing(f, F.col(f)) for f in ("post_id", "text", "timestamp")]
    for m in REACTION_MEMBERS:
        member = F.col("reactions").getField(m)
        out += [R.missing(m, member), R.not_numeric(m, member, F.col(f"_n_{m}"))]
    return out


def _social_cleaned() -> list[Column]:
    typed = F.struct(*[F.col(f"_n_{m}").alias(m) for m in REACTION_MEMBERS])
    return [F.col(f) for f in SOCIAL_FIELDS[:-1]] + [typed.alias("reactions")]


SOCIAL_POSTS = FeedSpec(
    name="social_data", dataset="social_data", raw_table="social_data_raw",
    cleaned_table="social_data_cleaned", invalid_table="social_data_invalid",
    kpi_name=kpi_name_for("social_data_raw"), text_fields=SOCIAL_FIELDS,
    prepare=_social_prepare, rules=_social_rules, cleaned_fields=_social_cleaned,
    dedup_keys=("post_id",), lookup="user_id")

# ---------------------------------------------------------------- ad campaigns

AD_FIELDS = ("ad_id", "campaign_id", "timestamp", "impressions", "clicks", "conversions",
             "spend", "currency")
AD_NUMBERS = ("impressions", "clicks", "conversions", "spend")


def _ad_prepare(df: DataFrame) -> DataFrame:
    for f in AD_NUMBERS:
        df = df.withColumn(f"_n_{f}", R.to_number(F.col(f)))
    return df


def _ad_rules() -> list[R.Rule]:
    out = [R.missing(f, F.col(f)) for f in ("ad_id", "campaign_id", "timestamp") + AD_NUMBERS]
    out += [R.not_numeric(f, F.col(f), F.col(f"_n_{f}")) for f in AD_NUMBERS]
    out.append(R.not_at_most("clicks_above_impressions", F.col("_n_clicks"), F.col("_n_impressions")))
    return out


def _ad_cleaned() -> list[Column]:
    return [F.col(f"_n_{f}").alias(f) if f in AD_NUMBERS else F.col(f) for f in AD_FIELDS]


AD_CAMPAIGNS = FeedSpec(
    name="ad_campaign", dataset="ad_campaign", raw_table="ad_campaign_raw",
    cleaned_table="ad_campaign_cleaned", invalid_table="ad_campaign_invalid",
    kpi_name=kpi_name_for("ad_campaign_raw"), text_fields=AD_FIELDS,
    prepare=_ad_prepare, rules=_ad_rules, cleaned_fields=_ad_cleaned,
    dedup_keys=("ad_id", "campaign_id"), lookup="clicks")

# ---------------------------------------------------------------- access logs

LOG_REQUIRED = ("ip", "timestamp", "method", "url", "status")


def _log_prepare(df: DataFrame) -> DataFrame:
    return with_clf_fields(df, "log").withColumn("_n_status", R.to_number(F.col("status")))


def _log_rules() -> list[R.Rule]:
    out = [R.missing(f, F.col(f)) for f in LOG_REQUIRED]
    out.append(R.not_numeric("status", F.col("status"), F.col("_n_status")))
    return out


def _log_cleaned() -> list[Column]:
    return [F.col("log")] + [F.col("_n_status").alias("status") if f == "status" else F.col(f)
                             for f in CLF_FIELDS]


ACCESS_LOGS = FeedSpec(
    name="logs", dataset="log", raw_table="logs_raw",
    cleaned_table="logs_cleaned", invalid_table="logs_invalid",
    kpi_name=kpi_name_for("logs_raw"), text_fields=("log",),
    prepare=_log_prepare, rules=_log_rules, cleaned_fields=_log_cleaned,
    extracted_fields=CLF_FIELDS)


def _unruled_cleaned() -> list[Column]:
    return [F.col("log")]


# The log feed curated without rules: every line is kept and the quarantine stays empty.
ACCESS_LOGS_UNRULED = FeedSpec(
    name="logs", dataset="log", raw_table="logs_raw",
    cleaned_table="logs_cleaned", invalid_table="logs_invalid",
    kpi_name=kpi_name_for("logs_raw"), text_fields=("log",),
    prepare=lambda df: df, rules=lambda: [], cleaned_fields=_unruled_cleaned)

FEEDS: dict[str, FeedSpec] = {f.name: f for f in (TRANSACTIONS, SOCIAL_POSTS, AD_CAMPAIGNS, ACCESS_LOGS)}
FEEDS_BY_DATASET: dict[str, FeedSpec] = {f.dataset: f for f in FEEDS.values()}
