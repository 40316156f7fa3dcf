"""Resampling documents towards a target text by hashed n-grams.

Runs of one to three words are hashed into a fixed number of buckets. A bucket that is more frequent in the target than in
the documents raises the weight of a document that holds it. Documents are drawn without replacement with chances in proportion
to the exponential of their weights, by adding Gumbel noise to each weight and taking the highest sums.

Words come from bytes alone: one table lower-cases A-Z and turns separators into spaces, and the hash of a run is that of the
run before it, continued with the next word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedsmith.llm.text import row_key, written
from feedsmith.operators.ranking import rank_within

BUCKETS = 10_000
MAX_WORDS = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42
# Longer texts are hashed in parts of about this many bytes.
PART_BYTES = 1 << 20

# Digits, letters and all bytes of characters beyond ASCII belong to words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def feature_buckets(raw: bytes, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """Words and buckets of all their runs of up to three words, for each part of a text."""
    data, at, before = raw.translate(WORD_BYTES), 0, []
    while at < len(data):
        end = data.find(b" ", at + PART_BYTES)
        end = len(data) if end < 0 else end
        new = data[at:end].split()
        words, at = before + new, end
        if not new:
            continue
        hashes = list(map(crc32, words))
        spaced = [b" " + w for w in words]
        found = [hashes[len(before):]]
        for size in range(2, MAX_WORDS + 1):
            hashes = list(map(crc32, spaced[size - 1:], hashes))
            # runs that end before this part were counted with the one before it
            found.append(hashes[max(0, len(before) - size + 1):])
        before = words[1 - MAX_WORDS:]
        yield len(new), np.fromiter(chain.from_iterable(found), np.int64) % buckets


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features per bucket over all texts; every task adds up its own before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                for _, found in feature_buckets(text.as_py() or b"", buckets):
                    total.update(found.tolist())
        yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.int64()) for x in (total.keys(), total.values())], ["bucket", "features"])

    counts = np.zeros(buckets, np.int64)
    for bucket, features in docs.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, features long") \
                                .groupBy("bucket").agg(F.sum("features")).collect():       # at most one row per bucket
        counts[bucket] = features
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down."""
    s, t = source + 1.0, target + 1.0
    return np.floor(1000 * np.log(t * s.sum() / (s * t.sum()))).astype(np.int64)


def weigh(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` (columns ``doc_id, text``) with ``n_words, n_features, weight, score``; ``target`` needs a ``text``.

    ``weight`` adds up the gains of a document's features; ``score`` adds Gumbel noise that depends on ``seed`` and doc_id only,
    so reruns agree. Null and wordless texts weigh zero; a null doc_id has no score. Columns of these names are replaced.
    """
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    @F.arrow_udf(StructType([StructField(n, LongType()) for n in ("n_words", "n_features", "weight")]))
    def weighed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = np.zeros((3, len(batch)), np.int64)
            for row, text in enumerate(batch):
                for n_words, features in feature_buckets(text.as_py() or b"", buckets):
                    found[:, row] += n_words, len(features), gain[features].sum()
            yield pa.StructArray.from_arrays([pa.array(x) for x in found], ["n_words", "n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000) * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))
    out = ("n_words", "n_features", "weight", "score")
    kept = [c for c in docs.columns if c not in out]
    return docs.select(*[F.col(f"`{c}`") for c in kept], F.inline(F.array(weighed(F.col("text").cast("binary"))))) \
               .withColumn("score", (F.col("weight") + noise).cast("long"))


def ranked(weighed: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """``weighed`` (from ``weigh``) with the ``rank`` of each row that is drawn, null for the others.

    Drawn are the highest scores among rows with at least ``min_words`` words, ``percent`` of them rounded down; ties go to the
    smaller doc_id.
    """
    able = weighed.where(F.col("n_words") >= min_words)
    n_drawn = able.count() * percent // 100
    placed = rank_within(able, [], [F.desc_nulls_last("score"), F.asc_nulls_last("doc_id")])
    return placed.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank"))) \
                 .unionByName(weighed.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """The documents, with all their columns, that are drawn to resemble ``target``; see ``weigh`` and ``ranked``.

    Only scores are sorted, not texts. Rows that share a doc_id and a text are drawn together.
    """
    scored = written(weigh(docs.select("doc_id", "text", row_key("text").alias("text_key")), target, seed=seed).drop("text"), "weighed")
    drawn = ranked(scored, percent, min_words).where("rank is not null").select(F.col("doc_id").alias("drawn_id"), F.col("text_key").alias("drawn_key"))
    return docs.join(drawn, F.col("drawn_id").eqNullSafe(docs["doc_id"]) & (F.col("drawn_key") == row_key("text")), "left_semi")
