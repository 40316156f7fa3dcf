"""Properties of curation, changed-file ingestion and the numeric rule."""

import datetime as dt
import decimal
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedsmith.functions.rules import to_number
from feedsmith.operators.curate import curate_feed
from feedsmith.operators.feeds import AD_CAMPAIGNS, TRANSACTIONS
from feedsmith.operators.validate import tag
from feedsmith.plans.catalog import raw_feed
from feedsmith.plans.messaging import ingest_new_versions
from helpers import rows_of


def test_rerun_without_rejects_empties_quarantine(spark, small_dir, tmp_dir):
    raw = raw_feed(spark, small_dir, TRANSACTIONS)
    first = curate_feed(spark, raw, TRANSACTIONS, tmp_dir)
    assert first.quarantined > 0
    valid_only = raw.join(spark.read.parquet(first.cleaned_path).select("_seq"), "_seq", "left_semi")
    second = curate_feed(spark, valid_only, TRANSACTIONS, tmp_dir)
    assert second.quarantined == 0 and second.kpi == 1.0
    assert spark.read.parquet(second.invalid_path).count() == 0
    assert spark.read.parquet(f"{tmp_dir}/governance").count() == 2


def test_repartitioning_changes_nothing(spark, small_dir):
    raw = raw_feed(spark, small_dir, AD_CAMPAIGNS)
    plain = rows_of(tag(raw, AD_CAMPAIGNS).select("_seq", "reject_reasons"))
    shuffled = rows_of(tag(raw.repartition(7, "currency"), AD_CAMPAIGNS).select("_seq", "reject_reasons"))
    assert plain == shuffled


def test_changed_file_is_sent_again_whole(spark, tmp_dir):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    # made-up landing files for the test
    v1 = [("/l/a.txt", t0, 4, bytearray(b"a\nb\n")), ("/l/b.txt", t0, 2, bytearray(b"c\n")),
          ("/l/c.xml", t0, 4, bytearray(b"<x/>"))]
    v2 = v1 + [("/l/a.txt", t1, 4, bytearray(b"a\nb\n"))]
    first = ingest_new_versions(spark, spark.createDataFrame(v1, schema), tmp_dir, 1).collect()
    again = ingest_new_versions(spark, spark.createDataFrame(v1, schema), tmp_dir, 2).collect()
    changed = ingest_new_versions(spark, spark.createDataFrame(v2, schema), tmp_dir, 3).collect()
    assert len(first) == 3 and again == []
    assert sorted((r.path, r.modificationTime, json.loads(r.value)["log"]) for r in changed) == \
        [("/l/a.txt", t1, "a"), ("/l/a.txt", t1, "b")]
    retried = ingest_new_versions(spark, spark.createDataFrame(v2, schema), tmp_dir, 3).collect()
    assert sorted(retried) == sorted(changed) and spark.read.parquet(f"{tmp_dir}/emitted").count() == 5
    assert spark.read.parquet(f"{tmp_dir}/manifest").count() == 4


_LITERAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _python_number(text):
    """The rule stated with Python decimals: a decimal literal whose value, rounded
    half-up to 6 places, fits decimal(38,6)."""
    s = text.strip(" \t\n\r\x0b\x0c")
    if not _LITERAL.fullmatch(s):
        return None
    body, _, exp = s.lstrip("+-").replace("E", "e").partition("e")
    whole, _, frac = body.partition(".")
    digits = whole + frac
    if digits.strip("0") == "":
        return decimal.Decimal(0)
    adjusted = len(whole) - 1 - (len(digits) - len(digits.lstrip("0"))) + int(exp or 0)
    if adjusted < -7:
        return decimal.Decimal(0)
    if adjusted >= 32:
        return None
    d = decimal.Decimal(s)
    with decimal.localcontext() as ctx:
        ctx.prec = 200
        v = d.quantize(decimal.Decimal("0.000001"), rounding=decimal.ROUND_HALF_UP)
        return v if abs(v) < decimal.Decimal(10) ** 32 else None


_pieces = st.sampled_from(["", " ", "\t", "+", "-", ".", "e", "E", "0", "1", "5", "9", "12", "000", "e3", "E-7",
                           "NaN", "Infinity", ",", "x", "00000005", "99999999999999999999999999999999"])
_texts = st.lists(_pieces, min_size=1, max_size=6).map("".join)


@settings(max_examples=20, deadline=None)
@given(st.lists(_texts, min_size=50, max_size=200))
def test_numeric_rule_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.n for r in df.select(to_number(F.col("s")).alias("n")).collect()]
    assert got == [_python_number(t) for t in texts]
