"""Records of a landing folder whose files may be far larger than one task.

Gives the records and indexes of ``landing.file_records`` for the files of a folder, but reads each file in
parallel. Spark's text source cuts files into ranges of whole pieces, which end at a line break (``.csv``, ``.txt``) or at a
comma (``.json``). A piece may start within a quoted cell, a string or a nested value, so every chunk of pieces first
tells where it ends for either start, outside quotes or inside. A running total over the chunks of a file then gives
the true start of each, and all chunks are parsed at once. Only records that cross chunks are put together afterwards.
"""

from __future__ import annotations

import csv
import io
import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from feedsmith.session import written
from feedsmith.sources import landing as L

# Text that one parse call holds.
CHUNK_BYTES = 8 << 20
FILE = ["path", "modificationTime"]
CHUNK = [*FILE, "block", "chunk"]
_PART = "path string, modificationTime timestamp, block long, chunk int, place int, value string, opens boolean, last boolean"
_MARKS = re.compile(r'\\.|["\[\]{},]', re.S)
_ESCAPED = re.compile(r"\\.", re.S)


def json_ends(text: str) -> tuple[bool, int, bool, int]:
    """Whether ``text`` ends in a string and how many levels deeper, started outside a string; then started inside one."""
    between = _ESCAPED.sub("", text).split('"')
    odd = len(between) % 2 == 0

    def deeper(parts: list[str]) -> int:
        plain = "".join(parts)
        return sum(plain.count(c) for c in "[{") - sum(plain.count(c) for c in "]}")

    return odd, deeper(between[::2]), not odd, deeper(between[1::2])


def _csv_rows(text: str) -> tuple[list[tuple[list[str], int]], bool]:
    """Rows with the places where they end, and whether the last one is still open at the end of ``text``."""
    at = 0

    def lines() -> Iterator[str]:
        nonlocal at
        for line in io.StringIO(text + "\n|\n", newline=""):
            at += len(line)
            yield line

    rows = [(row, at) for row in csv.reader(lines())]
    still_open = rows[-1][0] != ["|"]          # the added row stands alone unless a quoted cell takes it in
    return (rows if still_open else rows[:-1]), still_open


def csv_ends(text: str) -> tuple[bool, int, bool, int]:
    """Whether ``text`` ends in a quoted cell, started outside one and inside one; rows do not nest."""
    return _csv_rows(text)[1], 0, _csv_rows('"' + text)[1], 0


def _cells(row: list[str]) -> str | None:
    """A row as JSON text, None for a blank one."""
    return None if not row or (len(row) == 1 and row[0].strip() == "") else json.dumps(row, ensure_ascii=False)


# A chunk's records: what belongs to a record begun earlier, whole records, and a record that goes on in the next chunk.
Outline = tuple[str | None, list[str], str | None]


def csv_outline(text: str, inside: bool, depth: int, first: bool, last: bool) -> Outline:
    rows, still_open = _csv_rows('"' + text if inside else text)
    before = tail = None
    if inside:
        if len(rows) == 1:
            return text, [], None
        before = text[:rows[0][1] - 2]           # without the added quote and the line break
    if still_open:
        start = rows[-2][1] if len(rows) > 1 else 0
        tail = text[start - inside:]
    whole = rows[int(inside):len(rows) - int(still_open)]
    return before, [cells for row, _ in whole if (cells := _cells(row))], tail


def _next_element(text: str, inside: bool, depth: int) -> int | None:
    """Place of the first comma between two elements of the root array."""
    for mark in _MARKS.finditer(text):
        c = mark[0]
        if c == '"':
            inside = not inside
        elif not inside and len(c) == 1:
            if c == "," and depth == 1:
                return mark.start()
            depth += (c in "[{") - (c in "]}")
    return None


def json_outline(text: str, inside: bool, depth: int, first: bool, last: bool) -> Outline:
    before, at = None, 0
    if first:
        at = L.JSON_SPACE.match(text).end()
        if text[at:at + 1] != "[":
            return None, [], "not an array"
        at += 1
    elif inside or depth != 1:
        comma = _next_element(text, inside, depth)
        if comma is None:
            return text, [], None
        before, at = text[:comma], comma + 1
    whole = []
    while True:
        start = L.JSON_SPACE.match(text, at).end()
        try:
            end = L.value_end(text, start)
        except ValueError:
            return before, whole, text[at:]
        if text[end:end + 1] != "," and (last or end < len(text)):
            return before, whole, text[at:]      # the array's end, or a fault
        whole.append(text[start:end].rstrip(" \t\n\r"))
        if end == len(text):
            return before, whole, None
        at = end + 1


def json_joined(text: str, last: bool, place: int) -> str | None:
    """The element that a text put together holds; empty for the end of an empty array, None for a fault."""
    text = text.strip(" \t\n\r")
    if last:
        if not text.endswith("]"):
            return None
        text = text[:-1].rstrip(" \t\n\r")
        if not text and place == 0:
            return ""
    try:
        return text if L.value_end(text, 0) == len(text) else None
    except ValueError:
        return None


def csv_joined(text: str, last: bool, place: int) -> str | None:
    return _cells(next(csv.reader(io.StringIO(text, newline="")), [])) or ""


def chunks_of(spark: SparkSession, folder: str, suffix: str, separator: str,
              ends: Callable[[str], tuple[bool, int, bool, int]] | None, chunk_bytes: int) -> DataFrame:
    """Chunks of all files with ``suffix``, each with its true start: ``inside`` a quotation, and ``depth``.
    Files that are not UTF-8 are left out."""
    pieces = (spark.read.option("lineSep", separator).option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{suffix}")
              .text(folder).select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("modificationTime"),
                                   F.col("_metadata.file_size").alias("size"), F.col("_metadata.file_block_start").alias("block"),
                                   F.col("value").cast("binary").alias("piece")))
    mark = separator.encode()

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, number, held, held_bytes = None, 0, [], 0

        def chunk() -> pd.DataFrame:
            content = mark.join(held)
            try:
                text = content.decode()
            except UnicodeDecodeError:
                text = None
            found = ends(text) if ends and text is not None else (False, 0, False, 0)
            return pd.DataFrame([(*key, number, len(content) + 1, text, *found)],
                                columns=["path", "modificationTime", "size", "block", "chunk", "bytes", "text",
                                         "out_ends", "out_depth", "in_ends", "in_depth"])

        for pdf in batches:
            for now, run in pdf.groupby(["path", "modificationTime", "size", "block"], sort=False)["piece"]:
                if held and now != key:
                    yield chunk()
                    held, held_bytes = [], 0
                if now != key:
                    key, number = now, 0
                for piece in run:
                    held.append(piece)
                    held_bytes += len(piece) + 1
                    if held_bytes >= chunk_bytes:
                        yield chunk()
                        number, held, held_bytes = number + 1, [], 0
        if held:
            yield chunk()

    chunks = written(pieces.mapInPandas(gather, "path string, modificationTime timestamp, size long, block long, chunk int, bytes long, "
                                                "text string, out_ends boolean, out_depth long, in_ends boolean, in_depth long"), "file-chunks")
    whole = Window.partitionBy(*FILE)
    order = whole.orderBy("block", "chunk")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)

    def total(value: Column, window) -> Column:
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    # a chunk keeps the state it starts in, turns it round, or sets it whatever it was
    turns = (F.col("out_ends") & ~F.col("in_ends")).cast("int")
    sets = F.when(F.col("out_ends") == F.col("in_ends"), F.col("out_ends").cast("int") + F.col("turned"))
    starts = (chunks.select(*CHUNK, "size", "bytes", F.col("text").isNull().alias("unreadable"), "out_ends", "out_depth", "in_ends", "in_depth")
              .withColumn("turned", total(turns, order))
              .withColumn("set", F.coalesce(F.last(sets, ignorenulls=True).over(earlier), F.lit(0)))
              .withColumn("inside", (F.col("set") + total(turns, earlier)) % 2 == 1)
              .withColumn("depth", total(F.when(F.col("inside"), F.col("in_depth")).otherwise(F.col("out_depth")), earlier))
              .withColumn("first", F.row_number().over(order) == 1)
              .withColumn("last", F.lead("block").over(order).isNull())
              .withColumn("missing", F.col("size") + 1 - F.sum("bytes").over(whole))
              .withColumn("unreadable", F.max("unreadable").over(whole))
              .where("not unreadable").select(*CHUNK, "inside", "depth", "first", "last", "missing"))
    # the text source leaves out a byte-order mark (three bytes) and a separator that ends the file
    text = F.concat(F.when(F.col("first") & (F.col("missing") >= 3), F.lit("\ufeff")).otherwise(F.lit("")), "text",
                    F.when(F.col("last") & (F.col("missing") % 3 == 1), F.lit(separator)).otherwise(F.lit("")))
    return chunks.select(*CHUNK, "text").join(starts, CHUNK).withColumn("text", text)


def _records(chunks: DataFrame, separator: str, outline: Callable[..., Outline], joined: Callable[[str, bool, int], str | None]) -> DataFrame:
    """``CHUNK, place, value`` of every record of the files without a fault; ``place`` counts within the chunk where a record starts."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples():
                before, whole, tail = outline(row.text, row.inside, row.depth, row.first, row.last)
                rows = [(i, value, None, False) for i, value in enumerate(whole)]
                rows += [(-1, before, False, row.last and tail is None)] if before is not None else []
                rows += [(len(whole), tail, True, row.last)] if tail is not None else []
                out = pd.DataFrame(rows, columns=["place", "value", "opens", "last"]).astype({"opens": "boolean"})
                yield out.assign(path=row.path, modificationTime=row.modificationTime, block=row.block, chunk=row.chunk)

    parsed = written(chunks.select(*CHUNK, "text", "inside", "depth", "first", "last").mapInPandas(parse, _PART), "file-records")

    @pandas_udf(StringType())
    def put_together(texts: pd.Series, last: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([joined(*x) for x in zip(texts, last, places)], dtype=object)

    order = Window.partitionBy(*FILE).orderBy("block", "chunk", "place")
    parts = parsed.where("opens is not null").withColumn("record", F.sum(F.col("opens").cast("int")).over(order))
    crossing = parts.groupBy(*FILE, "record").agg(
        F.sort_array(F.collect_list(F.struct("block", "chunk", "place", "value"))).alias("parts"), F.max("last").alias("last"))
    at = F.col("parts")[0]
    crossing = written(crossing.select(*FILE, at["block"].alias("block"), at["chunk"].alias("chunk"), at["place"].alias("place"),
                                       put_together(F.array_join("parts.value", separator), "last",
                                                    F.when((at["block"] == 0) & (at["chunk"] == 0), at["place"]).otherwise(1)).alias("value")),
                       "crossing-records")
    faulty = crossing.where("value is null").select(*FILE).distinct()
    every = parsed.where("opens is null").select(*CHUNK, "place", "value").unionByName(crossing.where("value <> ''"))
    return every.join(faulty, FILE, "left_anti")


def _indexed(records: DataFrame) -> DataFrame:
    """``path, modificationTime, record_index, value``, counted over the whole file."""
    counts = records.groupBy(*CHUNK).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(*FILE).orderBy("block", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*CHUNK, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return records.join(offsets, CHUNK).select(*FILE, (F.col("offset") + F.col("place")).cast("int").alias("record_index"), "value")


@pandas_udf(StringType())
def _named_cells(header: pd.Series, cells: pd.Series) -> pd.Series:
    return pd.Series([L.csv_record(json.loads(h), json.loads(c)) for h, c in zip(header, cells)], dtype=object)


def read_records(spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Every record of every readable file below ``folder``: path, modificationTime, record_index, value.

    Paths are written as in ``_metadata.file_path``. A single record must fit in a task. Files without records, unreadable
    ones and those with another suffix give nothing.
    """
    found = _records(chunks_of(spark, folder, ".json", ",", json_ends, chunk_bytes), ",", json_outline, json_joined)
    rows = written(_indexed(_records(chunks_of(spark, folder, ".csv", "\n", csv_ends, chunk_bytes), "\n", csv_outline, csv_joined)), "csv-rows")
    headers = rows.where("record_index = 0").select(*FILE, F.col("value").alias("header"))
    of_csv = rows.where("record_index > 0").join(headers, FILE).select(
        *FILE, (F.col("record_index") - 1).alias("record_index"), _named_cells("header", "value").alias("value"))
    lines = chunks_of(spark, folder, ".txt", "\n", None, chunk_bytes).select(*CHUNK, F.posexplode(L.text_lines(F.col("text"))).alias("place", "line"))
    of_text = _indexed(lines.select(*CHUNK, "place", L.log_message(F.col("line")).alias("value")))
    return _indexed(found).unionByName(of_csv).unionByName(of_text)
