"""Curation writes: split, overwrite, governance, idempotent reruns."""

import pytest
from pyspark.sql import functions as F

from feedsmith.operators.curate import curate_feed
from feedsmith.operators.feeds import ACCESS_LOGS_UNRULED, AD_CAMPAIGNS, SOCIAL_POSTS, TRANSACTIONS
from feedsmith.plans import batch
from feedsmith.plans.catalog import raw_feed
from helpers import rows_of


def test_cleaned_and_quarantine_partition_the_raw_rows(spark, odd_dir, tmp_dir):
    for spec in (TRANSACTIONS, SOCIAL_POSTS, AD_CAMPAIGNS):
        raw = raw_feed(spark, odd_dir, spec)
        res = curate_feed(spark, raw, spec, tmp_dir, "2024-03-05")
        cleaned = spark.read.parquet(res.cleaned_path)
        bad = spark.read.parquet(res.invalid_path)
        seqs = [r._seq for r in cleaned.select("_seq").union(bad.select("_seq")).collect()]
        assert sorted(seqs) == sorted(r._seq for r in raw.select("_seq").collect())
        assert res.cleaned == cleaned.count() and res.quarantined == bad.count()
        assert 0.0 <= res.kpi <= 1.0
        assert bad.filter(F.size("reject_reasons") == 0).count() == 0
        assert set(cleaned.select("version").distinct().toPandas()["version"]) == {"1.3.5"}
        if spec.dedup_keys:
            assert cleaned.groupBy(*spec.dedup_keys).count().filter("count > 1").count() == 0


def test_rerun_is_identical_and_quarantine_is_always_rewritten(spark, small_dir, tmp_dir):
    first = rows_of(batch.curate_transactions(spark, small_dir, warehouse=tmp_dir))
    again = rows_of(batch.curate_transactions(spark, small_dir, warehouse=tmp_dir))
    assert first == again
    assert spark.read.parquet(f"{tmp_dir}/transactions_invalid").count() > 0
    unruled = batch.curate_logs_unruled(spark, small_dir, warehouse=tmp_dir)
    assert unruled.count() == raw_feed(spark, small_dir, ACCESS_LOGS_UNRULED).count()
    assert spark.read.parquet(f"{tmp_dir}/logs_invalid").count() == 0
    gov = spark.read.parquet(f"{tmp_dir}/governance").collect()
    assert [(r.KPI_name, r.KPI_value) for r in gov if r.KPI_name.endswith("logs")] == [("KPI_fiability_logs", 1.0)]


def test_empty_feed_scores_zero(spark, small_dir, tmp_dir):
    empty = raw_feed(spark, small_dir, TRANSACTIONS).limit(0)
    res = curate_feed(spark, empty, TRANSACTIONS, tmp_dir)
    assert (res.cleaned, res.quarantined, res.kpi) == (0, 0, 0.0)


def test_full_refresh_replaces_governance(spark, small_dir, tmp_dir):
    gov1 = rows_of(batch.curate_all_feeds(spark, small_dir, warehouse=tmp_dir))
    gov2 = rows_of(batch.curate_all_feeds(spark, small_dir, warehouse=tmp_dir))
    assert gov1 == gov2 and len(gov1) == 4
    counts = {r.feed: r.kpi for r in batch.feed_quality_counts(spark, small_dir).collect()}
    names = {"KPI_fiability_transactions": "transactions", "KPI_fiability_logs": "logs",
             "KPI_fiability_social_data": "social_data", "KPI_fiability_ad_campaign": "ad_campaign"}
    assert {names[n]: pytest.approx(v) for n, v in gov1} == counts
