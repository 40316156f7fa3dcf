"""Searches, limits, not-found errors and bulk request serving."""

import random
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedsmith.operators import search as S
from feedsmith.operators.requests import parse_requests, serve
from feedsmith.plans import batch
from feedsmith.plans.catalog import cleaned_feed
from feedsmith.operators.feeds import AD_CAMPAIGNS, SOCIAL_POSTS, TRANSACTIONS


def test_search_rules(spark, small_dir):
    tx = cleaned_feed(spark, small_dir, TRANSACTIONS)
    got = S.search_transactions(tx, "Credit Card").collect()
    want = sorted(r._seq for r in tx.filter(F.col("payment_method") == "Credit Card").select("_seq").collect())[:5]
    assert [r._seq for r in got] == want
    lower = tx.filter(F.col("payment_method") == "credit card").count()
    assert S.search_transactions(tx, "credit card").count() == min(lower, 5)
    assert S.search_transactions(tx, "Credit Card ").filter(F.col("payment_method") == "Credit Card").count() == 0
    with pytest.raises(S.NotFoundError):
        S.search_transactions(tx, "no such method", require_match=True)
    with pytest.raises(ValueError):
        S.search_transactions(tx, "Credit Card", limit=0)
    ads = cleaned_feed(spark, small_dir, AD_CAMPAIGNS)
    hits = S.search_ads(ads, 50).collect()
    assert len(hits) <= 100 and all(r.clicks > 50 for r in hits)


def test_request_parsing(spark):
    rows = [(1, "/transactions/search/Credit%20Card", "limit=3"), (2, "/transactions/search/Debit+Card", ""),
            (3, "/transactions/adcampaign/search", "minClicks=ten"), (4, "/transactions/adcampaign/search", "limit=x"),
            (5, "/transactions/social/search/user_7", "limit=0"), (6, "/nowhere", ""),
            (7, "/transactions/search/PayPal", "x=1&limit=2&limit=9")]
    df = spark.createDataFrame(rows, "request_id bigint, path string, query string")
    got = {r.request_id: (r.route, r.key, r.n, r.bad) for r in parse_requests(df).collect()}
    assert got[1] == ("payment_method", "Credit Card", 3, False)
    assert got[2] == ("payment_method", "Debit+Card", 5, False)
    assert got[3][3] is True and got[4] == ("min_clicks", None, 100, False)
    assert got[5][3] is True and got[6][3] is True
    assert got[7][2] == 2


def test_served_rows_match_brute_force(spark, small_dir):
    served = {}
    for r in batch.serve_search_requests(spark, small_dir).collect():
        served.setdefault(r.request_id, []).append((r.rank, r.record_seq))
    outcomes = {r.request_id: r for r in batch.search_request_outcomes(spark, small_dir).collect()}
    tx = cleaned_feed(spark, small_dir, TRANSACTIONS).select("_seq", "payment_method").toPandas()
    posts = cleaned_feed(spark, small_dir, SOCIAL_POSTS).select("_seq", "user_id").toPandas()
    ads = cleaned_feed(spark, small_dir, AD_CAMPAIGNS).select("_seq", "clicks").toPandas()
    parsed = {r.request_id: r for r in parse_requests(spark.read.parquet(f"{small_dir}/search_requests.parquet")).collect()}
    assert len(parsed) == pq.read_metadata(f"{small_dir}/search_requests.parquet").num_rows
    for rid, p in parsed.items():
        if p.bad:
            assert outcomes[rid].outcome == "bad_request" and rid not in served
            continue
        if p.route == "payment_method":
            seqs = sorted(tx[tx.payment_method == p.key]["_seq"])
        elif p.route == "user_id":
            seqs = sorted(posts[posts.user_id == p.key]["_seq"])
        else:
            seqs = sorted(ads[[c > p.threshold for c in ads.clicks]]["_seq"])
        want = [(i + 1, s) for i, s in enumerate(seqs[:p.n])]
        assert sorted(served.get(rid, [])) == want
        assert outcomes[rid].outcome == ("ok" if seqs else "not_found")
        assert outcomes[rid].returned == len(want)


def test_many_thresholds_long_numbers_and_exact_comparison(spark):
    # made-up ads and requests
    rng = random.Random(3)
    clicks = {i: rng.choice([rng.randrange(5000), 7, 4999]) for i in range(1, 1500)}
    clicks[1500] = 2**53 + 1
    ads = spark.createDataFrame([(i, Decimal(c)) for i, c in clicks.items()], "_seq bigint, clicks decimal(38,6)")
    tx = spark.createDataFrame([(i, f"m{i % 900}") for i in range(1, 3000)], "_seq bigint, payment_method string")
    posts = spark.createDataFrame([(1, "u")], "_seq bigint, user_id string")
    asked = [*range(0, 5200, 3), 2**53, 2**53 + 1, 10**40, -10**40]
    rows = [(i, "/transactions/adcampaign/search", f"minClicks={t}") for i, t in enumerate(asked)]
    rows += [(10_000 + i, f"/transactions/search/m{i}", f"limit={'9' * 40 if i % 2 else 2}") for i in range(1200)]
    served, outcomes = serve(spark.createDataFrame(rows, "request_id bigint, path string, query string"), tx, posts, ads)
    got = {}
    for r in served.orderBy("request_id", "rank").collect():
        got.setdefault(r.request_id, []).append(r.record_seq)
    want = {i: [s for s, c in clicks.items() if c > t][:100] for i, t in enumerate(asked)}
    for i in range(1200):
        found = [s for s in range(1, 3000) if s % 900 == i]
        want[10_000 + i] = found if i % 2 else found[:2]
    assert got == {k: v for k, v in want.items() if v}
    assert {r.request_id: (r.outcome, r.returned) for r in outcomes.collect()} == {
        k: ("ok" if v else "not_found", len(v)) for k, v in want.items()}


def test_request_parsing_matches_python(spark, small_dir):
    from urllib.parse import unquote

    def expected(path, query):
        pairs = [p.split("=", 1) if "=" in p else [p, ""] for p in (query or "").split("&")]
        first = {}
        for name, value in pairs:
            first.setdefault(name, value)
        if path.startswith("/transactions/search/"):
            route, key = "payment_method", unquote(path[len("/transactions/search/"):])
        elif path.startswith("/transactions/social/search/"):
            route, key = "user_id", unquote(path[len("/transactions/social/search/"):])
        elif path == "/transactions/adcampaign/search":
            route, key = "min_clicks", None
        else:
            return None, True
        if route == "min_clicks":
            v = first.get("minClicks", "50")
            return route, re.fullmatch(r"-?[0-9]+", v) is None
        v = first.get("limit", "5")
        return route, re.fullmatch(r"-?[0-9]+", v) is None or int(v) <= 0

    rows = pq.read_table(f"{small_dir}/search_requests.parquet").to_pylist()
    got = {r.request_id: (r.route, r.bad) for r in parse_requests(spark.read.parquet(
        f"{small_dir}/search_requests.parquet")).collect()}
    assert got == {r["request_id"]: expected(r["path"], r["query"]) for r in rows}
