"""Numeric rule, rule reasons and deduplication on hand-made rows."""

import decimal

from pyspark.sql import functions as F

from feedsmith.functions.rules import to_number
from feedsmith.operators.feeds import AD_CAMPAIGNS, SOCIAL_POSTS, TRANSACTIONS
from feedsmith.operators.validate import tag

TX_SCHEMA = ("_seq bigint, _id string, transaction_id string, customer_id string, transaction_date string, "
             "product_id string, quantity string, total_amount string, payment_method string, transaction_status string")


def test_numeric_text(spark):
    cases = {"0.50": "0.5", "1e3": "1000", "3000000000": "3000000000", " 19.99 ": "19.99", "\t7": "7",
             "0.0000005": "0.000001", "NaN": None, "Infinity": None, "abc": None, "12,50": None, "two": None,
             "١٢": None, "1e40": None, "": None, "0E40": "0", "+000E12000": "0", "5e300000005": None,
             "12E-799999999999999999999999999999999": "0", "\u00a012\u3000": "12", "1e31": "1e31"}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.n for r in df.select("s", to_number(F.col("s")).alias("n")).collect()}
    for text, want in cases.items():
        assert got[text] == (decimal.Decimal(want) if want is not None else None), text


def _tx(seq, amount, quantity="1", method="Credit Card"):
    return (seq, f"id{seq}", str(seq), "c1", "2024-01-01 00:00:00", "P1", quantity, amount, method, "Completed")


def test_transaction_reasons(spark):
    rows = [_tx(1, "0.50"), _tx(2, "1e3"), _tx(3, "3000000000"), _tx(4, "0"), _tx(5, "-1"), _tx(6, "NaN"),
            _tx(7, "Infinity"), _tx(8, "abc"), _tx(9, None), _tx(10, "12.5", quantity="two"), _tx(11, "5", "0.0000001"),
            _tx(12, "5"), _tx(13, "5")]
    out = {r._seq: r.reject_reasons for r in tag(spark.createDataFrame(rows, TX_SCHEMA), TRANSACTIONS).collect()}
    assert out[1] == out[2] == out[3] == out[12] == out[13] == []
    assert out[4] == out[5] == ["total_amount_not_positive"]
    assert out[6] == out[7] == out[8] == ["total_amount_not_numeric"]
    assert out[9] == ["total_amount_missing"]
    assert out[10] == ["quantity_not_numeric"]
    assert out[11] == ["quantity_not_positive"]


AD_SCHEMA = ("_seq bigint, _id string, ad_id string, campaign_id string, timestamp string, impressions string, "
             "clicks string, conversions string, spend string, currency string")


def test_ads_compare_as_numbers_and_dedup(spark):
    rows = [(1, "a", "AD1", "C1", "t", "900", "1000", "1", "1", "USD"),   # 900 < 1000 as numbers
            (2, "b", "AD2", "C1", "t", "10", "10", "1", "-5", None),      # equal and negative spend pass
            (3, "c", "AD2", "C1", "t", "10", "5", "1", "1", "EUR"),       # later valid twin
            (4, "d", "AD2", "C2", "t", "10", "5", "1", "1", "EUR"),       # same ad, other campaign
            (5, "e", None, "C1", "t", "10", "5", "1", "1", "EUR"),
            (6, "f", "AD3", "C1", "t", "10", None, "1", "1", "EUR")]
    out = {r._seq: r.reject_reasons for r in tag(spark.createDataFrame(rows, AD_SCHEMA), AD_CAMPAIGNS).collect()}
    assert out[1] == ["clicks_above_impressions"]
    assert out[2] == [] and out[4] == []
    assert out[3] == ["duplicate"]
    assert out[5] == ["ad_id_missing"]
    assert out[6] == ["clicks_above_impressions", "clicks_missing"]


SOCIAL_SCHEMA = ("_seq bigint, _id string, post_id string, user_id string, timestamp string, text string, "
                 "hashtags array<string>, reactions struct<likes:string,shares:string,comments:string>")


def test_social_invalid_row_does_not_evict_valid_twin(spark):
    r = {"likes": "1", "shares": "2", "comments": "3"}
    rows = [(1, "a", "p1", "u", "t", "x", [], {"likes": "twenty", "shares": "1", "comments": "1"}),
            (2, "b", "p1", "u", "t", "x", [], r),
            (3, "c", "p1", None, "t", "", None, r),
            (4, "d", None, "u", "t", "x", [], r),
            (5, "e", None, "u", "t", "x", [], r),
            (6, "f", "p2", "u", "t", "x", [], None)]
    out = {r._seq: r.reject_reasons for r in tag(spark.createDataFrame(rows, SOCIAL_SCHEMA), SOCIAL_POSTS).collect()}
    assert out[1] == ["likes_not_numeric"]
    assert out[2] == []
    assert out[3] == ["duplicate"]
    assert out[4] == out[5] == ["post_id_missing"]
    assert out[6] == ["comments_missing", "likes_missing", "shares_missing"]
