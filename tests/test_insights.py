"""Open-output jobs: invariants rather than fixed results."""

import datetime as dt

from pyspark.sql import functions as F

from feedsmith.operators.feeds import AD_CAMPAIGNS
from feedsmith.plans import batch, messaging
from feedsmith.plans.catalog import cleaned_feed


def test_segments_assign_every_cleaned_ad_once(spark, small_dir):
    seg = batch.ad_performance_segments(spark, small_dir)
    cleaned = cleaned_feed(spark, small_dir, AD_CAMPAIGNS).count()
    assert seg.count() == cleaned == seg.select("_seq").distinct().count()
    labels = sorted(r.segment for r in seg.select("segment").distinct().collect())
    assert labels == list(range(1, len(labels) + 1)) and len(labels) <= 4
    means = [r.m for r in seg.groupBy("segment").agg(F.avg("ctr").alias("m")).orderBy("segment").collect()]
    assert means == sorted(means)


def test_anomalies_follow_their_scores(spark, small_dir):
    rows = batch.log_traffic_anomalies(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert r.anomaly == (abs(r.requests_z) > 3.0 or abs(r.errors_z) > 3.0)
        assert r.requests >= r.server_errors >= 0


def test_inferred_schema_names_the_feed_fields(spark, small_dir):
    schemas = {r.dataset: r.inferred_schema for r in messaging.infer_feed_schema(spark, small_dir).collect()}
    assert "transaction_id" in schemas["transaction"] and "log" in schemas["log"]
    assert "campaign_id" in schemas["ad_campaign"] and "post_id" in schemas["social_data"]
