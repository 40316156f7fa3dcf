"""Stored cleaned tables: loads add up, failed ones leave no trace, and searches skip what they need not read."""

import pytest
from pyspark.sql import functions as F

from feedsmith.operators import store as ST
from feedsmith.operators.feeds import SOCIAL_POSTS, TRANSACTIONS
from feedsmith.plans import batch, messaging


def rows_read(result):
    """Rows that the table scans of a finished query gave out."""
    leaves = result._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_loads_end_at_the_full_refresh(spark, odd_dir, tmp_dir, monkeypatch):
    add = ST.CuratedStore._add_feed

    def stops(self, rows, spec, load):
        if load.startswith("2024-03") and spec is SOCIAL_POSTS:
            raise RuntimeError("stopped for the test")
        return add(self, rows, spec, load)

    monkeypatch.setattr(ST.CuratedStore, "_add_feed", stops)
    with pytest.raises(RuntimeError):
        messaging.incremental_loads(spark, odd_dir, tmp_dir)
    store = ST.CuratedStore(spark, tmp_dir, "2024-03-05")
    assert store.governance().count() == 8 and store.cleaned(TRANSACTIONS).count() > 0      # two whole months stay readable
    monkeypatch.undo()
    loads = messaging.incremental_loads(spark, odd_dir, tmp_dir).collect()
    assert sorted(messaging.incremental_loads(spark, odd_dir, tmp_dir).collect()) == sorted(loads)      # again: nothing to add
    last = max(r.load_month for r in loads)
    refresh = {r.KPI_name: r.KPI_value for r in messaging.messages_to_governance(spark, odd_dir).collect()}
    assert {r.KPI_name: r.KPI_value for r in loads if r.load_month == last} == pytest.approx(refresh)
    assert len(loads) == 4 * len({r.load_month for r in loads})
    posts = store.cleaned(SOCIAL_POSTS)
    assert posts.count() == posts.select("post_id").distinct().count() == sum(r.cleaned for r in loads if "social" in r.KPI_name)
    assert store.quarantined(SOCIAL_POSTS).count() == sum(r.quarantined for r in loads if "social" in r.KPI_name)
    found = store.posts_by_user("user_7", 1000)
    assert found.count() == posts.filter("user_id = 'user_7'").count() > 0
    assert store.transactions_by_payment("PayPal").count() == 5 and store.ads_by_clicks(10**9).count() == 0


def test_searches_read_little_of_a_curated_warehouse(spark, small_dir, tmp_dir):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")           # small tables would become one file
    try:
        batch.curate_transactions(spark, small_dir, tmp_dir)
        stored = batch.search_transactions_by_payment(spark, small_dir, "PayPal", warehouse=tmp_dir)
        found = stored.collect()
        cleaned = spark.read.parquet(f"{tmp_dir}/transactions_cleaned")
        assert "Filter" in stored._jdf.queryExecution().toString() and "reject_reasons" not in stored._jdf.queryExecution().toString()
        assert rows_read(stored) < cleaned.count() * 0.8
        assert [r._seq for r in found] == [r._seq for r in batch.search_transactions_by_payment(spark, small_dir, "PayPal").collect()]
        assert cleaned.filter(F.col("payment_method") == "PayPal").count() > 5
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
