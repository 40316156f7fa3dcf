"""Landing-file ingestion against an independent plain-Python reader."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from feedsmith.sources.landing import file_records
from conftest import DATA


def _csv_rows(text):
    """A small RFC 4180 reader: quoted fields, doubled quotes, CRLF or LF."""
    rows, row, cell, quoted, i = [], [], [], False, 0
    while i < len(text):
        ch = text[i]
        if quoted:
            if ch == '"' and text[i + 1:i + 2] == '"':
                cell.append('"')
                i += 1
            elif ch == '"':
                quoted = False
            else:
                cell.append(ch)
        elif ch == '"':
            quoted = True
        elif ch == ",":
            row.append("".join(cell))
            cell = []
        elif ch in "\r\n":
            if ch == "\r" and text[i + 1:i + 2] == "\n":
                i += 1
            row.append("".join(cell))
            rows.append(row)
            row, cell = [], []
        else:
            cell.append(ch)
        i += 1
    if cell or row:
        row.append("".join(cell))
        rows.append(row)
    return rows


def _expected(path, content):
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return []
    if path.endswith(".json"):
        try:
            value = json.loads(text, parse_constant=lambda _: (_ for _ in ()).throw(ValueError()))
        except ValueError:
            return []
        return value if isinstance(value, list) else []
    if path.endswith(".csv"):
        rows = [r for r in _csv_rows(text) if not (len(r) == 1 and r[0].strip() == "")]
        if not rows:
            return []
        header = rows[0]
        return [{h: (r[i] if i < len(r) and r[i] != "" else None) for i, h in enumerate(header)} for r in rows[1:]]
    if path.endswith(".txt"):
        lines = (line.strip() for line in re.split(r"\r\n|\r|\n", text))
        return [{"log": line} for line in lines if line]
    return []


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_landing_records_match_python(spark, scale):
    path = f"{DATA}/{scale}/landing_files.parquet"
    if not os.path.exists(path):
        pytest.skip("no such scale")
    listing = pq.read_table(path).to_pylist()
    want = {}
    for f in listing:
        for i, rec in enumerate(_expected(f["path"], f["content"])):
            want[(f["path"], f["modificationTime"].replace(tzinfo=None), i)] = rec
    got = {(r.path, r.modificationTime, r.record_index): json.loads(r.value)
           for r in file_records(spark.read.parquet(path)).collect()}
    assert got.keys() == want.keys()
    assert got == want
