"""Landing files read in parallel ranges give the same records as files read whole."""

import json
import os
import random

import pyarrow.parquet as pq
import pytest

from feedsmith.sources.landing import file_records, read_listing
from feedsmith.sources.split_files import read_records


def _collected(records):
    return sorted([(r.path.rsplit("/", 1)[1], r.record_index, json.loads(r.value)) for r in records.collect()],
                  key=lambda r: r[:2])


def _write(folder, files):
    for name, content in files.items():
        with open(f"{folder}/{name}", "wb") as f:
            f.write(content)


# made-up files, odd and broken ones among them
ODD = {
    "a.json": b'[{"a":1,"b":[1,2,{"c":"x,]\\"}"}]} , "p,q" ,\n[3,4], 5 ]\n', "none.json": b" [ ] ", "empty.json": b"", "comma.json": b"[1,]",
    "after.json": b"[1],", "root.json": b'{"a":1,"b":2}', "cut.json": b'[{"a":1},{"b"', "two.json": b"[1,2][3,4]", "double.json": b"[1,,2]",
    "bytes.json": b'["\xff",1]', "mark.json": b"\xef\xbb\xbf[1,2]", "string.json": b'"a,b"', "deep.json": b'[[[1,2],[3,4]],[[5,6]]]',
    "a.csv": b'x,y,z\r\n1,"two\r\nlines, ""quoted""",3\r\n\r\n  \r\n5" pipe,6,7,8\r\n9\r\n', "open.csv": b'x,y\n1,2\n3,"never\nclosed\n',
    "head.csv": b'\n"x\ny",z\n1,2', "only.csv": b"x,y\n", "blank.csv": b"", "bytes.csv": b"x\n1\n\xff\n", "returns.csv": b"x,y\r1,2\r3,4\r",
    "a.txt": b"first\n\n\t padded \t\r\n   \nsecond\rthird", "bytes.txt": b"ok\n\xff\n", "a.JSON": b"[1]", "a.xml": b"<a/>",
}


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 20])
def test_odd_files(spark, tmp_dir, chunk_bytes):
    _write(tmp_dir, ODD)
    assert _collected(read_records(spark, tmp_dir, chunk_bytes)) == _collected(file_records(read_listing(spark, tmp_dir)))


def test_one_file_over_many_tasks(spark, tmp_dir):
    rng = random.Random(5)
    rows = [[str(i), rng.choice(['plain', 'a "quoted" cell', 'two\nlines', 'a,b', '[{"', '']), "é" * rng.randrange(9)] for i in range(9000)]
    quoted = "\n".join(",".join('"' + c.replace('"', '""') + '"' for c in row) for row in [["n", "text", "pad"], *rows])
    _write(tmp_dir, {"big.csv": quoted.encode(), "big.json": json.dumps([dict(zip("abc", r)) for r in rows], ensure_ascii=False).encode()})
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
        spark.conf.set("spark.sql.files.openCostInBytes", "1000")
        assert spark.read.text(f"{tmp_dir}/big.csv").rdd.getNumPartitions() > 4
        got = _collected(read_records(spark, tmp_dir, 10_000))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == _collected(file_records(read_listing(spark, tmp_dir)))
    assert len(got) == 2 * len(rows)


def test_files_of_a_landing_table(spark, small_dir, tmp_dir):
    if not os.path.exists(f"{small_dir}/landing_files.parquet"):
        pytest.skip("no landing files")
    files = pq.read_table(f"{small_dir}/landing_files.parquet").to_pylist()
    _write(tmp_dir, {f"{i}-{os.path.basename(f['path'])}": f["content"] for i, f in enumerate(files)})
    assert _collected(read_records(spark, tmp_dir, 500)) == _collected(file_records(read_listing(spark, tmp_dir)))
