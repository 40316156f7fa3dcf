"""Numbers keep their digits from message to cleaned table, and topics may hold nothing usable. Messages are made up for the test."""

import datetime as dt
import decimal
import json
import random

from feedsmith.functions.rules import to_number
from feedsmith.plans import messaging, primitives
from feedsmith.streaming import jobs
from pyspark.sql import functions as F

LONG = "123456789012345678901234567890123456789012"
SCHEMA = "partition int, offset bigint, timestamp timestamp, value binary"


def topic(spark, folder, values):
    rows = [(0, i, dt.datetime(2024, 1, 1 + i % 28), bytearray(v.encode())) for i, v in enumerate(values)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/topic_messages.parquet")
    return folder


def test_payload_numbers_are_unchanged(spark, tmp_dir):
    value = (f'{{"_id":7, "post_id" : 1.0,"n":{LONG},"deep":{{"x":[2.50,-1e+3,"3.0"]}},"text":"a \\"1.5\\" , 2.0: \\\\","e":1E400,'
             f'"long":"{"5 " * 20000}","escapes":"{chr(92) + "n7"}{(chr(92) + "n") * 20000}"}}')
    folder = topic(spark, tmp_dir, [value])
    for rows in (messaging.route_messages(spark, folder), jobs.stream_route_messages(spark, folder)):
        payload = rows.first().payload
        kept = json.loads(payload, parse_float=str, parse_int=str)
        expected = json.loads(value, parse_float=str, parse_int=str)
        del expected["_id"]
        assert kept == expected and '"n":' + LONG in payload


def test_equal_numbers_written_differently_are_different_ids(spark, tmp_dir):
    post = '{"post_id":%s,"text":"t","timestamp":"2024","reactions":{"likes":1,"shares":2.0,"comments":"3"}}'
    folder = topic(spark, tmp_dir, [post % x for x in ("1.0", "1", "1.00", '"1"')])
    kpis = {r.KPI_name: r.KPI_value for r in messaging.messages_to_governance(spark, folder).collect()}
    assert kpis["KPI_fiability_social_data"] == 0.75          # only 1 and "1" are the same text


def test_topic_without_an_accepted_message(spark, tmp_dir):
    folder = topic(spark, tmp_dir, ["{}", "[1]", "no json"])
    assert messaging.route_messages(spark, folder).count() == jobs.stream_route_messages(spark, folder).count() == 0
    assert [r.KPI_value for r in messaging.messages_to_governance(spark, folder).collect()] == [0.0] * 4
    assert primitives.scan_raw_inferred(spark, folder).count() == 0


def test_inferred_keys_differ_by_case(spark, tmp_dir):
    found = primitives.scan_raw_inferred(spark, topic(spark, tmp_dir, ['{"a":1,"A":"x"}', '{"A":"y"}']))
    assert sorted(((r["A"], r["a_2"]) for r in found.select("A", "a_2").collect()), key=str) == [("x", 1), ("y", None)]


def test_exponents_of_any_length_agree_with_decimal(spark):
    rng = random.Random(2)
    texts = [f"{sign}{'0' * rng.choice((0, 3))}{a}{'.' * bool(b) + b}e{e}" for sign in ("", "-", "+") for a, b, e in
             [("5", "", 10_001), ("1" + "0" * 10_050, "", -10_050), ("0", "0" * 12_000 + "25", 12_001), ("0", "0" * 12_000 + "4999999", 11_994),
              ("0", "0" * 12_000 + "5", 11_994), ("0", "0" * 10_000 + "9" * 50, 10_032), ("0", "0" * 10_000 + "12345678", 10_032),
              ("7" * 10_030, "5", -10_000), ("3", "14", -10_000)]]
    got = [r.n for r in spark.createDataFrame([(t,) for t in texts], "t string").select(to_number(F.col("t")).alias("n")).collect()]
    with decimal.localcontext(prec=60_000, Emax=10**9, Emin=-10**9):
        for text, number in zip(texts, got):
            value = decimal.Decimal(text)
            rounded = value.quantize(decimal.Decimal("0.000001"), decimal.ROUND_HALF_UP) if value.adjusted() < 40 else None
            assert number == (rounded if rounded is not None and abs(rounded) < 10**32 else None), text[:9] + text[-9:]
