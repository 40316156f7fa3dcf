"""Message screening and classification, by hand-made cases and against a
plain-Python restatement of the routing rules over the topic table."""

import json
import re

import pyarrow.parquet as pq


from feedsmith.operators.routing import record_id_report, screen

CASES = [  # made-up messages for the test
    (b'{"ad_id":"a","campaign_id":"c","transaction_id":"t","customer_id":"u"}', None, "ad_campaign"),
    (b'{"transaction_id":"t","customer_id":null}', None, "transaction"),
    (b'{"ad_id":"a","log":"x"}', None, "log"),
    (b'{"ad_id":"a"}', None, "social_data"),
    (b'{"other":1}', None, "social_data"),
    (b'{"price$":1}', "reserved_key", None),
    (b'{"log":"x","meta":{"$k":1}}', None, "log"),
    (b'{"_id":{"$oid":"0123456789abcdef01234567"},"log":"x"}', None, "log"),
    (b'{"_id":{"$oid":"zz"},"log":"x"}', "bad_object_id", None),
    (b"{}", "empty_object", None),
    (b"[1]", "not_object", None),
    (b'"x"', "not_object", None),
    (b"{bad", "invalid_json", None),
    (b"{'a':1}", "invalid_json", None),
    (b'{"log":1,"log":2}', None, "log"),
    (b'{"a":1} trailing', "invalid_json", None),
    (b'{"a":NaN}', "invalid_json", None),
    (b"", "invalid_json", None),
    (b"\xff", "invalid_utf8", None),
    (None, "null_value", None),
]


def test_message_cases(spark):
    rows = [(0, i, bytearray(v) if v is not None else None) for i, (v, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, value binary")
    got = {r.offset: (r.reason, r.dataset, r._id) for r in screen(df).collect()}
    for i, (_, reason, dataset) in enumerate(CASES):
        assert got[i][:2] == (reason, dataset), CASES[i]
    assert got[7][2] == "0123456789abcdef01234567"


def _python_route(value):
    if value is None:
        return "null_value", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None

    def no_const(_):
        raise ValueError

    try:
        obj = json.loads(text, parse_constant=no_const)
    except ValueError:
        return "invalid_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    if not obj:
        return "empty_object", None
    if any("$" in k for k in obj):
        return "reserved_key", None
    rid = obj.get("_id")
    if isinstance(rid, dict) and "$oid" in rid:
        oid = rid["$oid"]
        if not (isinstance(oid, str) and re.fullmatch(r"[0-9a-fA-F]{24}", oid)):
            return "bad_object_id", None
    for dataset, keys in (("ad_campaign", ("ad_id", "campaign_id")), ("transaction", ("transaction_id", "customer_id")),
                          ("log", ("log",))):
        if all(k in obj for k in keys):
            return None, dataset
    return None, "social_data"


def test_topic_matches_python_rules(spark, odd_dir):
    path = f"{odd_dir}/topic_messages.parquet"
    table = pq.read_table(path, columns=["partition", "offset", "value"]).to_pylist()
    want = {(r["partition"], r["offset"]): _python_route(r["value"]) for r in table}
    got = {(r.partition, r.offset): (r.reason, r.dataset)
           for r in screen(spark.read.parquet(path)).select("partition", "offset", "reason", "dataset").collect()}
    assert got == want


def test_record_ids(spark):
    rows = [(0, 1, bytearray(b'{"_id":{"$oid":"0123456789ABCDEF01234567"},"a":1}')),
            (0, 2, bytearray(b'{"_id":"plain","a":1}')),
            (0, 3, bytearray(b'{"_id":7,"a":1}')),
            (0, 4, bytearray(b'{"_id":{"$oid":"12"}}')),
            (0, 5, bytearray(b'{"a":1}'))]
    df = spark.createDataFrame(rows, "partition int, offset bigint, value binary")
    got = {r.offset: (r.kind, r.valid, r.record_id) for r in record_id_report(df).collect()}
    assert got == {1: ("oid", True, "0123456789abcdef01234567"), 2: ("text", True, "plain"),
                   3: ("other", True, None), 4: ("oid", False, None)}


def test_screening_has_no_python_udf(spark, small_dir):
    plan = screen(spark.read.parquet(f"{small_dir}/topic_messages.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan



def _python_payload_and_id(value):
    obj = json.loads(value.decode("utf-8"))
    rid = obj.get("_id")
    if isinstance(rid, dict) and "$oid" in rid:
        rid = rid["$oid"].lower()
    elif not isinstance(rid, str):
        rid = None
    return {k: v for k, v in obj.items() if k != "_id"}, rid


def test_payloads_and_ids_match_python(spark, odd_dir):
    path = f"{odd_dir}/topic_messages.parquet"
    values = {(r["partition"], r["offset"]): r["value"]
              for r in pq.read_table(path, columns=["partition", "offset", "value"]).to_pylist()}
    rows = screen(spark.read.parquet(path)).filter("reason IS NULL").select("partition", "offset", "_id", "payload")
    ids = set()
    for r in rows.collect():
        payload, rid = _python_payload_and_id(values[(r.partition, r.offset)])
        assert json.loads(r.payload) == payload
        if rid is not None:
            assert r._id == rid
        else:
            assert re.fullmatch(r"[0-9a-f]{24}", r._id)
            ids.add(r._id)
    assert len(ids) == len(set(ids))


def test_record_id_report_matches_python(spark, odd_dir):
    path = f"{odd_dir}/topic_messages.parquet"
    want = {}
    for r in pq.read_table(path, columns=["partition", "offset", "value"]).to_pylist():
        try:
            obj = json.loads(r["value"].decode("utf-8"), parse_constant=lambda _: (_ for _ in ()).throw(ValueError()))
        except (ValueError, UnicodeDecodeError, AttributeError):
            continue
        if not isinstance(obj, dict) or "_id" not in obj:
            continue
        rid = obj["_id"]
        if isinstance(rid, dict) and "$oid" in rid:
            ok = isinstance(rid["$oid"], str) and re.fullmatch(r"[0-9a-fA-F]{24}", rid["$oid"]) is not None
            want[(r["partition"], r["offset"])] = ("oid", ok, rid["$oid"].lower() if ok else None)
        elif isinstance(rid, str):
            want[(r["partition"], r["offset"])] = ("text", True, rid)
        else:
            want[(r["partition"], r["offset"])] = ("other", True, None)
    got = {(r.partition, r.offset): (r.kind, r.valid, r.record_id)
           for r in record_id_report(spark.read.parquet(path)).collect()}
    assert got == want
