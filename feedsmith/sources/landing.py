"""Landing files to feed records.

Input is a file listing with contents, shaped like Spark's ``binaryFile`` source:
``path, modificationTime, length, content``. Each file version becomes records,
one JSON message text per record, with ``record_index`` counting emitted records
from 0 in file order. Readers are chosen by case-sensitive suffix:

* ``.json``: a JSON array; each element is one record.
* ``.csv``: a header row, then one object per row (RFC 4180 quoting, CRLF or LF;
  empty or missing cells are null, surplus cells dropped, blank lines skipped).
* ``.txt``: each stripped, non-blank line becomes ``{"log": line}``.

Other suffixes emit nothing. Versions that cannot be read are returned by
``unreadable_versions`` with a reason. Text lines are split by built-in column
expressions. JSON arrays and CSV files are split in Arrow batches, one call per
file: a VARIANT is limited to 128 MiB, and a record keeps the exact text it has in
the file, repeated keys and number literals included.
"""

from __future__ import annotations

import csv
import io
import json
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedsmith.functions.jsonmsg import utf8_text

# cells may be as long as a file
csv.field_size_limit(sys.maxsize)

SUFFIX_READERS = {".json": "json", ".csv": "csv", ".txt": "txt"}
RECORD_SCHEMA = "path string, modificationTime timestamp, record_index int, value string"
VERSION_KEYS = ["path", "modificationTime"]
# Order in which records are published.
RECORD_ORDER = ["modificationTime", "path", "record_index"]
# Characters of record text handed back to Spark at a time.
BATCH_CHARS = 4 << 20
JSON_SPACE = re.compile(r"[ \t\n\r]*")


def reader_of(path: Column) -> Column:
    """Reader name chosen by the case-sensitive suffix, NULL for ignored files."""
    out = None
    for suffix, reader in SUFFIX_READERS.items():
        cond = path.endswith(suffix)
        out = F.when(cond, F.lit(reader)) if out is None else out.when(cond, F.lit(reader))
    return out


def read_listing(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """List a landing folder with Spark's binary file source."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
                 .load(folder))


def _decoded(files: DataFrame) -> DataFrame:
    return files.select(*VERSION_KEYS, "content", reader_of(F.col("path")).alias("reader"),
                        utf8_text(F.col("content")).alias("text"))


def _refuse_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# numbers stay text: only the extent of each value is needed
_decoder = json.JSONDecoder(parse_float=str, parse_int=str, parse_constant=_refuse_constant)


def value_end(text: str, start: int) -> int:
    """End of the JSON value at ``start``, white space after it included; ValueError if there is none."""
    try:
        _, end = _decoder.raw_decode(text, start)
    except RecursionError as e:
        raise ValueError("nested too deeply") from e
    return JSON_SPACE.match(text, end).end()


def json_elements(text: str) -> list[tuple[int, int]] | None:
    """Extents of the elements of a text that is exactly one JSON array, None for another
    JSON value; ValueError when the text is not JSON."""
    at = JSON_SPACE.match(text).end()
    if text[at:at + 1] != "[":
        if value_end(text, at) != len(text):
            raise ValueError("text after the value")
        return None
    spans: list[tuple[int, int]] = []
    at = JSON_SPACE.match(text, at + 1).end()
    closed = text[at:at + 1] == "]"
    while not closed:
        end = value_end(text, at)
        spans.append((at, end))
        if text[end:end + 1] not in (",", "]"):
            raise ValueError("array not closed")
        closed = text[end] == "]"
        at = end if closed else JSON_SPACE.match(text, end + 1).end()
    if JSON_SPACE.match(text, at + 1).end() != len(text):
        raise ValueError("text after the array")
    return spans


def json_array_records(text: str) -> Iterator[str]:
    """JSON text of each element of a root array; nothing when the text is anything else."""
    try:
        spans = json_elements(text)
    except ValueError:
        return
    for start, end in spans or ():
        yield text[start:end].rstrip(" \t\n\r")


def json_records(files: DataFrame) -> DataFrame:
    """Records of ``.json`` versions: the elements of a root JSON array."""
    return _split_files(files, "json", json_array_records)


def text_lines(text: Column) -> Column:
    """The stripped non-blank lines of a text."""
    lines = F.transform(F.split(text, r"\r\n|\r|\n"), lambda s: F.regexp_replace(s, r"(?U)^\s+|\s+$", ""))
    return F.filter(lines, lambda s: s != F.lit(""))


def log_message(line: Column) -> Column:
    return F.to_json(F.struct(line.alias("log")))


def text_records(files: DataFrame) -> DataFrame:
    """Records of ``.txt`` versions: stripped non-blank lines as ``{"log": line}``."""
    d = _decoded(files).filter((F.col("reader") == "txt") & F.col("text").isNotNull())
    return (d.select(*VERSION_KEYS, F.posexplode(text_lines(F.col("text"))).alias("record_index", "line"))
             .select(*VERSION_KEYS, F.col("record_index").cast("int"), log_message(F.col("line")).alias("value")))


def csv_record(header: list[str], row: list[str]) -> str:
    """A row as JSON object; empty and missing cells are null, surplus ones dropped."""
    return json.dumps({name: (row[i] if i < len(row) and row[i] != "" else None) for i, name in enumerate(header)}, ensure_ascii=False)


def csv_rows(text: str) -> Iterator[str]:
    """JSON texts of the records of one CSV document (first row is the header)."""
    header = None
    for row in csv.reader(io.StringIO(text, newline=""), strict=False):
        if not row or (len(row) == 1 and row[0].strip() == ""):
            continue
        if header is None:
            header = row
            continue
        yield csv_record(header, row)


def csv_records(files: DataFrame) -> DataFrame:
    """Records of ``.csv`` versions: one object per row after the header."""
    return _split_files(files, "csv", csv_rows)


def split_batches(batches: Iterable[pa.RecordBatch], split: Callable[[str], Iterable[str]]) -> Iterator[pa.RecordBatch]:
    """Records of the files in ``batches`` of ``path, modificationTime, text``. Only one text at a time becomes a
    Python string, and its records leave in batches of bounded size."""
    for batch in batches:
        for path, time, text in zip(*batch.columns):
            first, held, chars = 0, [], 0
            for value in chain(split(text.as_py()), [None]):
                if value is not None:
                    held.append(value)
                    chars += len(value)
                if held and (value is None or chars >= BATCH_CHARS):
                    n = len(held)
                    yield pa.RecordBatch.from_arrays([pa.repeat(path, n), pa.repeat(time, n), pa.array(range(first, first + n), pa.int32()),
                                                      pa.array(held, pa.string())], [*VERSION_KEYS, "record_index", "value"])
                    first, held, chars = first + n, [], 0


def _split_files(files: DataFrame, reader: str, split: Callable[[str], Iterable[str]]) -> DataFrame:
    """Records of the versions of one reader. Files are spread over tasks like any other rows."""
    d = _decoded(files).filter((F.col("reader") == reader) & F.col("text").isNotNull())
    return d.select(*VERSION_KEYS, "text").mapInArrow(lambda batches: split_batches(batches, split), RECORD_SCHEMA)


def file_records(files: DataFrame) -> DataFrame:
    """Every record of every readable file version: path, modificationTime, record_index, value."""
    return json_records(files).unionByName(csv_records(files)).unionByName(text_records(files))


def _json_problem(text: str | None) -> str | None:
    if text is None:
        return None
    try:
        return "not_array" if json_elements(text) is None else None
    except ValueError:
        return "invalid_json"


def unreadable_versions(files: DataFrame) -> DataFrame:
    """File versions with a reader that emit nothing because they cannot be read,
    with a reason: invalid_utf8, invalid_json or not_array."""
    @F.arrow_udf(StringType())
    def json_problem(texts: pa.Array) -> pa.Array:
        return pa.array((_json_problem(text.as_py()) for text in texts), pa.string())

    d = _decoded(files).filter(F.col("reader").isNotNull())
    of_json = json_problem(F.when(F.col("reader") == "json", F.col("text")))
    reason = F.when(F.col("text").isNull(), F.lit("invalid_utf8")).otherwise(of_json)
    return d.select(*VERSION_KEYS, "content", reason.alias("reason")).filter(F.col("reason").isNotNull())
