"""Lines that many documents share, found in levelled sorted runs of line hashes.

Each batch of documents adds one run: its line hashes, sorted, with the number of documents that
hold each. When a level has ``fanout`` runs they are merged into one run of the next level, so a corpus of n
batches is read as about ``fanout * log(n)`` runs. A batch is cleaned by merge-joining its line hashes
with the runs: lines without a match among the common keys stay, all others go.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from feedsmith.llm.text import row_key, written
from feedsmith.session import new_run_dir, path_exists

MIN_DOCUMENTS = 10
FANOUT = 4

_SPACES = b" \t\n\x0b\x0c\r"


def line_hash(line: bytes) -> int | None:
    """Hash of a line's key: white space stripped at both ends, A-Z lower-cased; None if that leaves nothing."""
    key = line.strip(_SPACES).lower()
    return xxhash.xxh3_64_intdigest(key) - (1 << 63) if key else None


class LineRuns:
    """Runs of (hash, documents) under one folder of the shared storage.

    A run is a folder ``<level>-<first batch>-<last batch>``. Merged runs cover their parts by name, so
    nothing is deleted and a run left unfinished by a crash is ignored. One writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = FANOUT):
        self.spark, self.folder, self.fanout = spark, folder.rstrip("/"), fanout

    def runs(self) -> list[tuple[int, int, int]]:
        """The runs (level, first batch, last batch) that no larger run covers, oldest first."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(path)]
        found = [tuple(map(int, n.split("-"))) for n in names if path_exists(self.spark, f"{self.folder}/{n}/_SUCCESS")]
        return sorted((r for r in found if not any(o[0] > r[0] and o[1] <= r[1] and r[2] <= o[2] for o in found)),
                      key=lambda r: r[1])

    def _read(self, runs: list[tuple[int, int, int]]) -> DataFrame:
        return self.spark.read.schema("hash long, documents long").parquet(
            *[f"{self.folder}/{level}-{first}-{last}" for level, first, last in runs])

    def _write(self, counts: DataFrame, level: int, first: int, last: int) -> None:
        counts.groupBy("hash").agg(F.sum("documents").alias("documents")).sortWithinPartitions("hash") \
              .write.mode("overwrite").parquet(f"{self.folder}/{level}-{first}-{last}")

    def add(self, keys: DataFrame) -> None:
        """Add a batch (one row per document and distinct line, column ``hash``) and merge full levels."""
        runs = self.runs()
        number = runs[-1][2] + 1 if runs else 0
        self._write(keys.select("hash", F.lit(1).cast("long").alias("documents")), 0, number, number)
        level = 0
        while len(full := [r for r in self.runs() if r[0] == level]) >= self.fanout:
            self._write(self._read(full), level + 1, full[0][1], full[-1][2])
            level += 1

    def common(self, min_documents: int) -> DataFrame:
        """Hashes of the lines that at least ``min_documents`` documents of all batches hold."""
        return self._read(self.runs()).groupBy("hash").agg(F.sum("documents").alias("documents")) \
                   .where(F.col("documents") >= min_documents).select("hash")


def line_keys(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, hash``: one row per document and distinct line that isn't blank."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes = [], []
            for row, text in enumerate(batch.column("text")):
                found = {line_hash(line) for line in text.as_buffer().to_pybytes().split(b"\n")} - {None} \
                    if text.is_valid else ()
                rows += [row] * len(found)
                hashes += found
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(at), batch.column("text_key").take(at),
                                              pa.array(hashes, pa.int64())], ["doc_id", "text_key", "hash"])

    source = docs.select("doc_id", row_key("text").alias("text_key"), "text")
    return source.mapInArrow(split, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, hash long")


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, runs: LineRuns | None = None) -> DataFrame:
    """``docs`` (columns ``doc_id, text``, others kept) without the lines that many documents hold.

    The documents are added to ``runs`` as a new batch (by default the first), then lose every line whose key
    at least ``min_documents`` documents of all batches hold. Each row counts as a document, repeated
    ones too. Adds ``n_lines`` (before dropping) and ``n_dropped``. Blank lines always stay. A null text counts as one
    blank line and stays null; a text that loses every line becomes empty.
    """
    spark = docs.sparkSession
    runs = runs or LineRuns(spark, new_run_dir(spark, "line-runs"))
    keys = written(line_keys(docs), "line-keys")
    runs.add(keys)
    found = keys.join(runs.common(min_documents).hint("merge"), "hash", "left_semi") \
                .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")) \
                .agg(F.collect_set("hash").alias("_common"))

    @pandas_udf("text string, n_lines long, n_dropped long")
    def without(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, common in parts:
            out = []
            for text, hashes in zip(texts, common):
                lines = text.encode().split(b"\n") if text else [b""]
                kept = lines
                if hashes is not None:
                    drop = set(hashes.tolist())
                    kept = [line for line in lines if line_hash(line) not in drop]
                out.append((text if text is None else b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
            yield pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    keyed = docs.withColumn("_text_key", row_key("text"))
    joined = keyed.join(found, keyed["doc_id"].eqNullSafe(found["_id"]) & (keyed["_text_key"] == found["_key"]), "left")
    cleaned = joined.withColumn("_clean", without("text", "_common"))
    return cleaned.select(*[F.col("_clean.text").alias("text") if c == "text" else docs[c]
                            for c in docs.columns if c not in ("n_lines", "n_dropped")],
                          "_clean.n_lines", "_clean.n_dropped")
