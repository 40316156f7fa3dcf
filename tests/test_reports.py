"""Jobs without exact SQL, checked against exact counterparts, stated error
bounds, brute force in Python, or their own invariants."""

import json
import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedsmith.functions.timefmt import utc_hour
from feedsmith.operators import business
from feedsmith.operators import reports as RP
from feedsmith.operators.feeds import ACCESS_LOGS, FEEDS, SOCIAL_POSTS, TRANSACTIONS
from feedsmith.plans import batch, messaging
from feedsmith.plans.catalog import cleaned_feed


def test_approx_distinct_customers_within_bound(spark, odd_dir):
    exact = {r.payment_method: r for r in batch.distinct_customers_by_method(spark, odd_dir).collect()}
    approx = {r.payment_method: r for r in batch.approx_distinct_customers(spark, odd_dir).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        assert abs(approx[k].customers_estimate - e.customers) <= 0.05 * e.customers
        assert approx[k].transactions == e.transactions


def test_approx_quantiles_rank_bound(spark, odd_dir):
    amounts = cleaned_feed(spark, odd_dir, TRANSACTIONS).select("payment_method", "total_amount").toPandas()
    for r in batch.approx_amount_quantiles(spark, odd_dir).collect():
        values = sorted(amounts[amounts.payment_method == r.payment_method]["total_amount"])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * n + 1e-9


def test_quantiles_are_exact_amounts(spark):
    tx = spark.sql("SELECT 'Cash' AS payment_method, 12345678901234567.123456BD AS total_amount")
    row = RP.approx_amount_quantiles(tx).first()
    assert [str(x) for x in (row.p50, row.p90, row.p99)] == ["12345678901234567.123456"] * 3


def test_approx_top_hashtags_bound(spark, odd_dir):
    posts = cleaned_feed(spark, odd_dir, SOCIAL_POSTS).count()
    e = 0.001 * posts
    true = {r.hashtag: r.posts for r in batch.hashtag_counts(spark, odd_dir).collect()}
    top = batch.approx_top_hashtags(spark, odd_dir).orderBy("rank").collect()
    tenth = sorted(true.values(), reverse=True)[:10][-1]
    listed = {r.hashtag for r in top}
    for r in top:
        assert abs(r.posts_estimate - true[r.hashtag]) <= e
        assert true[r.hashtag] >= tenth - 2 * e
    assert all(t in listed for t, c in true.items() if c > tenth + 2 * e)
    assert [r.rank for r in top] == list(range(1, len(top) + 1))


def test_approx_distinct_ips_within_bound(spark, odd_dir):
    approx = {r.hour: r for r in batch.approx_distinct_ips_per_hour(spark, odd_dir).collect()}
    logs = RP.with_event_time(cleaned_feed(spark, odd_dir, ACCESS_LOGS)).filter(F.col("event_time").isNotNull())
    exact = (logs.groupBy(utc_hour(F.col("event_time")).alias("hour"))
                 .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("ip").alias("ips")).collect())
    assert {r.hour for r in exact} == set(approx)
    for r in exact:
        assert approx[r.hour].requests == r.n
        assert abs(approx[r.hour].ips_estimate - r.ips) <= 0.05 * r.ips


def test_dead_letters_and_volumes_agree(spark, odd_dir):
    dead = messaging.dead_letter_messages(spark, odd_dir).count()
    per_reason = messaging.dead_letter_reason_counts(spark, odd_dir).agg(F.sum("messages")).first()[0]
    volume = {r.dataset: r.m for r in messaging.message_volume_by_feed_day(spark, odd_dir)
              .groupBy("dataset").agg(F.sum("messages").alias("m")).collect()}
    total = pq.read_metadata(f"{odd_dir}/topic_messages.parquet").num_rows
    assert per_reason == dead == volume.get("dead_letter", 0)
    assert sum(volume.values()) == total


def test_payload_field_profile_matches_python(spark, odd_dir):
    routed = messaging.route_messages(spark, odd_dir, warehouse=None).select("dataset", "payload").collect()
    want = {}
    for r in routed:
        for k, v in json.loads(r.payload).items():
            m, nulls, types = want.get((r.dataset, k), (0, 0, set()))
            t = (None if v is None else "boolean" if isinstance(v, bool) else "number" if isinstance(v, (int, float))
                 else "string" if isinstance(v, str) else "array" if isinstance(v, list) else "object")
            want[(r.dataset, k)] = (m + 1, nulls + (v is None), types | ({t} - {None}))
    got = {(r.dataset, r.field): (r.messages, r.null_values, set(r.json_types))
           for r in messaging.payload_field_profile(spark, odd_dir).collect()}
    assert got == want


def test_landing_jobs_agree(spark, small_dir, tmp_dir):
    records = messaging.ingest_landing_files(spark, small_dir, warehouse=tmp_dir + "/a")
    n = records.count()
    changed = messaging.ingest_changed_files(spark, small_dir, warehouse=tmp_dir + "/b")
    assert changed.filter("run = 2").count() == 0
    assert sorted(changed.drop("run").collect()) == sorted(records.collect())
    versions = messaging.landing_file_versions(spark, small_dir)
    assert versions.agg(F.sum("records")).first()[0] == n
    raw = messaging.files_to_raw_zone(spark, small_dir, warehouse=tmp_dir + "/c")
    seqs = sorted(r.seq for r in raw.collect())
    assert seqs == list(range(1, len(seqs) + 1))
    per_file = messaging.rejects_by_landing_file(spark, small_dir).collect()
    assert all(r.records == r.refused + r.cleaned + r.quarantined for r in per_file)
    assert sum(r.records for r in per_file) == n


def test_quarantine_holds_every_reject_with_its_fields(spark, odd_dir, tmp_dir):
    checks = {"transactions": batch.validate_transactions, "social_data": batch.validate_social_posts,
              "ad_campaign": batch.validate_ad_campaigns, "logs": batch.validate_access_logs}
    batch.quarantine_all_feeds(spark, odd_dir, warehouse=tmp_dir)
    found = batch.quarantine_all_feeds(spark, odd_dir, warehouse=tmp_dir).collect()      # replaces the first
    for feed, check in checks.items():
        rejects = {r._seq: r.reject_reasons for r in check(spark, odd_dir).where("not valid").collect()}
        raw = {r.pop("_seq"): r for r in pq.read_table(f"{odd_dir}/{FEEDS[feed].raw_table}.parquet").to_pylist()}
        mine = [r for r in found if r.feed == feed]
        assert {r._seq: r.reject_reasons for r in mine} == rejects and len(mine) == len(rejects)
        for r in mine:
            assert json.loads(r.record) | {"_id": r._id} == raw[r._seq]


def test_visits_end_after_more_than_half_an_hour(spark):
    # made-up requests of one address, listed out of order
    rows = [(1, "10:00:00", "/in"), (2, "10:30:00", "/a"), (4, "11:00:01", "/b"), (3, "11:00:01", "/c"), (5, "10:30:00", "/a")]
    logs = spark.createDataFrame([(s, "1.1.1.1", f"03/Feb/2024:{t} +0000", u, 500) for s, t, u in rows],
                                 "_seq long, ip string, timestamp string, url string, status int")
    visits = business.visitor_sessions(logs).orderBy("started").collect()
    assert [(v.requests, v.urls, v.entry_url, v.exit_url, v.server_errors) for v in visits] == [(3, 2, "/in", "/a", 3), (2, 2, "/c", "/b", 2)]
