"""Landing-file readers on made-up files."""

import datetime as dt
import json
import tracemalloc

import pyarrow as pa

from feedsmith.sources.landing import file_records, json_array_records, read_listing, split_batches, unreadable_versions

T0 = dt.datetime(2024, 1, 1)
SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _files(spark, items):
    return spark.createDataFrame([(p, T0, len(c), bytearray(c)) for p, c in items], SCHEMA)


def _records(spark, items):
    out = {}
    for r in file_records(_files(spark, items)).collect():
        out.setdefault(r.path, []).append((r.record_index, json.loads(r.value)))
    return {k: [v for _, v in sorted(vs)] for k, vs in out.items()}


def test_json_files(spark):
    got = _records(spark, [("/l/a.json", b'[{"a":1},{"b":null},[2]]'), ("/l/empty.json", b""), ("/l/none.json", b"[]"),
                           ("/l/cut.json", b'[{"a":1},'), ("/l/root.json", b'{"a":1}'), ("/l/x.JSON", b'[{"a":1}]'),
                           ("/l/a.xml", b"<a/>")])
    assert got == {"/l/a.json": [{"a": 1}, {"b": None}, [2]]}
    bad = {r.path: r.reason for r in unreadable_versions(_files(spark, [
        ("/l/empty.json", b""), ("/l/cut.json", b'[{"a":1},'), ("/l/root.json", b'{"a":1}'), ("/l/ok.json", b"[]"),
        ("/l/bin.txt", b"ok\n\xff\n")])).collect()}
    assert bad == {"/l/empty.json": "invalid_json", "/l/cut.json": "invalid_json", "/l/root.json": "not_array",
                   "/l/bin.txt": "invalid_utf8"}


def test_csv_files(spark):
    content = (b'transaction_id,customer_id,total_amount\r\n1,,"12,50"\r\n2\r\n   \r\n3,c,4,surplus\r\n'
               b'"4","multi\nline",5\r\n\r\n')
    got = _records(spark, [("/l/t.csv", content)])["/l/t.csv"]
    assert got == [{"transaction_id": "1", "customer_id": None, "total_amount": "12,50"},
                   {"transaction_id": "2", "customer_id": None, "total_amount": None},
                   {"transaction_id": "3", "customer_id": "c", "total_amount": "4"},
                   {"transaction_id": "4", "customer_id": "multi\nline", "total_amount": "5"}]


def test_text_files(spark):
    got = _records(spark, [("/l/s.txt", b"first\n\n\t padded \t\r\n   \nlast")])
    assert got == {"/l/s.txt": [{"log": "first"}, {"log": "padded"}, {"log": "last"}]}


def test_long_cells_and_repeated_keys_keep_every_record(spark):
    cell = "x" * 200_000
    got = _records(spark, [("/l/long.csv", f"a,b\n1,{cell}\n2,y\n".encode()),
                           ("/l/twice.json", b' [ {"a":1,"a":2} , {"b":1.50}\n] ')])
    assert got == {"/l/long.csv": [{"a": "1", "b": cell}, {"a": "2", "b": "y"}], "/l/twice.json": [{"a": 2}, {"b": 1.5}]}


def test_array_above_128_mib(spark, tmp_dir):
    # made-up records of 1 MiB each
    with open(f"{tmp_dir}/big.json", "wb") as f:
        f.write(b"[" + b",".join(b'{"n":%d,"pad":"%s"}' % (i, b"x" * (1 << 20)) for i in range(130)) + b"]")
    records = file_records(read_listing(spark, tmp_dir))
    assert [r.record_index for r in records.select("record_index").collect()] == list(range(130))


def test_json_arrays_are_read_like_a_json_parser_reads_them():
    def parsed(text):
        def refuse(_):
            raise ValueError
        try:
            value = json.loads(text, parse_constant=refuse)
        except ValueError:
            return []
        return value if isinstance(value, list) else []

    for text in ["[]", " [ ] ", "[1,]", "[,1]", "[1 2]", "[1]x", "[1],", "[NaN]", "[1", "[", "", " ", "{}", "[]]", "[null, 1e5 ,\"a\"]",
                 '[{"a":[1,{"b":"]"}]}\n,\t"x,"]', "['a']", "[1]\n", "[01]", '["\\ud800"]']:
        assert [json.loads(v) for v in json_array_records(text)] == parsed(text), text


def test_a_batch_of_files_is_read_one_file_at_a_time():
    # made-up files of 1 MB each
    text = "[" + ",".join(['"%s"' % ("x" * 997)] * 1000) + "]"
    files = pa.RecordBatch.from_pydict({"path": [f"/l/{i}.json" for i in range(40)], "modificationTime": [T0] * 40, "text": [text] * 40})
    tracemalloc.start()
    try:
        records = sum(b.num_rows for b in split_batches([files], json_array_records))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert records == 40_000 and peak < 8_000_000
