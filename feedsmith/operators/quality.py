"""Data-quality reports over raw and tagged feeds.

Running "latest so far" values in ingest order are computed in range slices of
``_seq`` with a carry from earlier slices, so no task ever holds a whole feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.functions.timefmt import clf_local_date, clf_time, iso_utc, leading_date, sql_datetime_utc, utc_date
from feedsmith.operators import governance as G
from feedsmith.operators.feeds import FeedSpec
from feedsmith.operators.ranking import slices
from feedsmith.operators.validate import rule_reasons

LATE_AFTER_SECONDS = 3600


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ------------------------------------------------------------ counts and reasons

def feed_quality_counts(tagged_by_feed: dict[str, DataFrame]) -> DataFrame:
    rows = [G.quality_counts(t).select(F.lit(feed).alias("feed"), "*") for feed, t in tagged_by_feed.items()]
    out = union_all(rows)
    return out.withColumn("kpi", G.kpi(F.col("cleaned"), F.col("raw_rows") - F.col("cleaned")))


def reject_reason_counts(tagged_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Rows per feed and failed rule with their share of the feed's raw rows, in one
    pass per feed: each raw row is exploded into its reasons (a valid row into one
    NULL reason) and counted once, at its first position, towards the feed total."""
    exploded = union_all([t.select(F.lit(feed).alias("feed"),
                                   F.posexplode_outer("reject_reasons").alias("pos", "reason"))
                          for feed, t in tagged_by_feed.items()])
    per_reason = exploded.groupBy("feed", "reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("_raw"))
    # at most one row per feed and rule name
    raw_rows = F.sum("_raw").over(Window.partitionBy("feed"))
    return (per_reason.withColumn("raw_rows", raw_rows).filter(F.col("reason").isNotNull())
                      .select("feed", "reason", "rows",
                              (F.col("rows").cast("double") / F.col("raw_rows").cast("double")).alias("share")))


def preview_rejects(tagged_by_feed: dict[str, DataFrame], n: int = 20) -> DataFrame:
    """The ``n`` quarantined rows with the lowest ``_seq`` per feed, with the feed's reject count."""
    parts = []
    for feed, t in tagged_by_feed.items():
        bad = t.filter(~F.col("valid"))
        first = bad.orderBy("_seq").limit(n).select(F.lit(feed).alias("feed"), "_seq", "reject_reasons")
        count = bad.agg(F.count(F.lit(1)).alias("rejected")).select(F.lit(feed).alias("feed"), "rejected")
        parts.append(first.join(F.broadcast(count), "feed"))
    return union_all(parts).select("feed", "_seq", "rejected", "reject_reasons")


# ------------------------------------------------------------ event time

def event_time(spec: FeedSpec) -> Column:
    """Instant of a feed row's event, NULL when its text has another shape."""
    if spec.name == "transactions":
        return sql_datetime_utc(F.col("transaction_date"))
    if spec.name == "logs":
        return clf_time(F.col("timestamp"))
    return iso_utc(F.col("timestamp"))


def event_day(spec: FeedSpec) -> Column:
    """Calendar day a row's event belongs to, NULL when it has none."""
    if spec.name == "transactions":
        return leading_date(F.col("transaction_date"))
    if spec.name == "logs":
        return clf_local_date(F.col("timestamp"))
    return leading_date(F.col("timestamp"))


def kpi_by_event_day(tagged_by_feed: dict[str, DataFrame], specs: dict[str, FeedSpec]) -> DataFrame:
    daily = union_all([t.select(F.lit(feed).alias("feed"), event_day(specs[feed]).alias("day"), "valid")
                       for feed, t in tagged_by_feed.items()])
    agg = daily.groupBy("feed", "day").agg(F.count_if(F.col("valid")).alias("cleaned"),
                                           F.count_if(~F.col("valid")).alias("quarantined"))
    return agg.withColumn("kpi", G.kpi(F.col("cleaned"), F.col("quarantined")))


def prior_running_max(df: DataFrame, group: str, order: str, value: str, out: str,
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same ``group`` with a lower ``order``.

    Rows are range-partitioned on ``(group, order)``; each slice computes its local
    running maximum and takes a carry from the maxima of earlier slices (a table of
    one row per slice and group).
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = slices(df, n, [F.col(group), F.col(order)])
    maxima = sliced.groupBy(group, "_slice").agg(F.max(value).alias("_slice_max"))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = maxima.withColumn("_carry", F.max("_slice_max").over(earlier)).drop("_slice_max")
    local = Window.partitionBy(group, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = sliced.withColumn("_local", F.max(value).over(local))
    joined = with_local.join(carry, [group, "_slice"], "left")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_slice", "_local", "_carry")


def late_rows(prepared_by_feed: dict[str, DataFrame], specs: dict[str, FeedSpec]) -> DataFrame:
    """Timed rows of every feed with ``lateness`` (seconds behind the latest earlier event)."""
    timed = union_all([df.select(F.lit(feed).alias("feed"), "_seq", event_time(specs[feed]).alias("event_time"))
                       for feed, df in prepared_by_feed.items()]).filter(F.col("event_time").isNotNull())
    timed = timed.withColumn("_t", F.unix_micros("event_time"))
    with_prior = prior_running_max(timed, "feed", "_seq", "_t", "_prior")
    lateness = ((F.col("_prior") - F.col("_t")) / 1_000_000)
    return with_prior.withColumn("lateness", lateness) \
                     .withColumn("late", F.coalesce(F.col("lateness") > LATE_AFTER_SECONDS, F.lit(False)))


def late_event_report(prepared_by_feed: dict[str, DataFrame], specs: dict[str, FeedSpec]) -> DataFrame:
    rows = late_rows(prepared_by_feed, specs)
    agg = rows.groupBy("feed").agg(
        F.count(F.lit(1)).alias("timed_rows"), F.count_if("late").alias("late_rows"),
        F.coalesce(F.max(F.when(F.col("late"), F.col("lateness"))), F.lit(0)).alias("_max"))
    agg = agg.withColumn("max_lateness_seconds", F.floor("_max").cast("bigint")).drop("_max")
    feeds = prepared_by_feed.keys()
    # every feed gets a row, also one without timed rows
    names = union_all([agg.sparkSession.range(1).select(F.lit(f).alias("feed")) for f in feeds])
    out = F.broadcast(names).join(agg, "feed", "left")
    return out.select("feed", F.coalesce("timed_rows", F.lit(0)).alias("timed_rows"),
                      F.coalesce("late_rows", F.lit(0)).alias("late_rows"),
                      F.coalesce("max_lateness_seconds", F.lit(0)).cast("bigint").alias("max_lateness_seconds"))


def late_arrivals_by_feed_day(prepared_by_feed: dict[str, DataFrame], specs: dict[str, FeedSpec]) -> DataFrame:
    rows = late_rows(prepared_by_feed, specs).filter("late")
    return (rows.groupBy("feed", utc_date(F.col("event_time")).alias("day"))
                .agg(F.count(F.lit(1)).alias("late_rows"),
                     F.floor(F.max("lateness")).cast("bigint").alias("max_lateness_seconds")))


# ------------------------------------------------------------ raw zone audits

def raw_zone_inventory(raw_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct and repeated record ids and the ``_seq`` range per raw table."""
    parts = []
    for feed, raw in raw_by_feed.items():
        per_id = raw.groupBy("_id").agg(F.count(F.lit(1)).alias("n"), F.min("_seq").alias("lo"),
                                        F.max("_seq").alias("hi"))
        parts.append(per_id.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.col("_id")).alias("distinct_ids"),
            F.count_if(F.col("n") >= 2).alias("repeated_ids"),
            F.min("lo").alias("min_seq"), F.max("hi").alias("max_seq")).select(F.lit(feed).alias("feed"), "*"))
    return union_all(parts)


def copies_per_key(raw: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct key (NULL is a value of its own): lowest ``_seq`` and row count."""
    return raw.groupBy(*keys).agg(F.min("_seq").alias("kept_seq"), F.count(F.lit(1)).alias("copies"))


def duplicate_key_report(raws: dict[str, DataFrame], specs: dict[str, FeedSpec]) -> DataFrame:
    """Dedup keys held by more than one raw row, with how many pass the rules and
    which ``_seq`` curation keeps. One aggregation pass per feed, no join."""
    parts = []
    for feed in ("social_data", "ad_campaign"):
        spec = specs[feed]
        ruled = rule_reasons(raws[feed], spec)
        ok = F.size("rule_reasons") == 0
        keyed = ruled.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.dedup_keys]))
        agg = keyed.groupBy(*spec.dedup_keys).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(ok).alias("rule_valid"),
            F.min(F.when(ok, F.col("_seq"))).alias("kept_seq")).filter(F.col("rows") > 1)
        key_id = F.col(spec.dedup_keys[0])
        campaign = F.col("campaign_id") if "campaign_id" in spec.dedup_keys else F.lit(None).cast("string")
        parts.append(agg.select(F.lit(feed).alias("feed"), key_id.alias("key_id"), campaign.alias("campaign_id"),
                                "rows", "rule_valid", "kept_seq"))
    return union_all(parts)


def replayed_transactions(raw: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Groups of raw transactions equal in every feed field (NULLs equal), seen twice or more."""
    groups = raw.groupBy(*fields).agg(F.min("_seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"))
    return groups.filter(F.col("copies") >= 2).select("first_seq", "transaction_id", "copies")
