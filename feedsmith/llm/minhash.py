"""Near duplicates by MinHash: documents whose word shingles overlap by a given share.

One hash of every shingle is enough for a whole signature: the hashes are dealt to bins by their leading bits, and the
smallest of each bin is one position. An empty bin borrows from another one, searching all bins in an order of its own,
so borrowed positions agree as often as true ones. Positions are joined in bands; documents that agree in a band share a
bucket. Within a bucket all are compared with one centre only, never pair by pair. A bucket whose members are not yet
all connected gets further centres, twice as many each time, until every pair is either connected or compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from feedsmith.llm.graph import connected_components
from feedsmith.llm.text import lower_words, row_key, written

SHINGLE_WORDS = 4
# Documents are linked if their sets share this many percent of all shingles of both.
PERCENT = 80
# Sets that overlap by 80% miss each other in all bands once in 100,000 times.
BANDS, BAND_BINS = 64, 8
_BINS = BANDS * BAND_BINS

_rng = np.random.default_rng(1)
# Place of every bin in each bin's own search order.
_SEARCH_PLACE = _rng.random((_BINS, _BINS)).argsort(1).argsort(1).astype(np.uint16)
_BAND_FACTORS = _rng.integers(0, 1 << 62, (BANDS, BAND_BINS), np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def shingle_hashes(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The different hashes of a text's word shingles, ascending; a shorter text is one shingle, a wordless one has none."""
    words = lower_words(text)
    size = min(shingle_words, len(words))
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - size + 1
    joined = np.full(count, size, np.uint64)
    for at in range(size):
        joined = _mixed(joined ^ hashes[at:at + count])
    return np.unique(joined)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of every bin; empty bins take that of the first filled one in their search order."""
    filled, first = np.unique(hashes >> np.uint64(64 - (_BINS - 1).bit_length()), return_index=True)
    smallest = np.zeros(_BINS, np.uint64)
    smallest[filled] = hashes[first]
    empty = np.setdiff1d(np.arange(_BINS), filled, assume_unique=True)
    if len(empty):
        donors = _SEARCH_PLACE[empty[:, None], filled[None, :]].argmin(1)
        smallest[empty] = hashes[first][donors]
    return smallest


def buckets(hashes: np.ndarray) -> np.ndarray:
    """The bucket of every band."""
    return _mixed((signature(hashes).reshape(BANDS, BAND_BINS) * _BAND_FACTORS).sum(1, dtype=np.uint64))


def agreements(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """In how many positions each row of ``others`` equals ``one`` (a byte a position)."""
    equal = (others == one).view(np.uint64).sum(1, dtype=np.uint64)      # eight counts side by side, at most 64 each
    return equal.view(np.uint8).reshape(-1, 8).sum(1)


def plausible_pairs(labels: np.ndarray, signatures: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of one bucket with those of other labels that their signatures allow to overlap by ``percent``.

    Five standard errors below the wanted share, one true pair in three million is lost.
    """
    share = percent / 100
    least = _BINS * (share - 5 * (share * (1 - share) / _BINS) ** 0.5)
    kinds, kind, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    order = np.argsort(kind != sizes.argmax(), kind="stable")            # members of the largest label come first
    for at in range(int(sizes.max()), len(order)):
        before = order[:at][labels[order[:at]] != labels[order[at]]]
        near = before[agreements(signatures[order[at]], signatures[before]) >= least]
        if len(near):
            yield order[at], near


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of sorted batches in whole groups that are equal in the first ``keys`` columns."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        columns = [batch.column(i).to_numpy() for i in range(keys)]
        changed = np.zeros(max(batch.num_rows - 1, 0), bool)
        for column in columns:
            changed |= column[1:] != column[:-1]
        at = 0
        for end in [*(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]:
            if end == at:
                continue
            if held and any(held[0].column(i)[0].as_py() != columns[i][at] for i in range(keys)):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(at, end - at))
            at = end
    if held:
        yield pa.Table.from_batches(held)


def stars(entries: DataFrame) -> DataFrame:
    """``bucket, a, b``: in each bucket with several sets (columns ``bucket, set_id``), the smallest one with every other."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = np.zeros((2, 0), np.int64)       # the last bucket and its first set
        for batch in batches:
            rows = np.concatenate([centre, np.stack([batch.column(i).to_numpy() for i in (0, 1)])], 1)
            if not rows.shape[1]:
                continue
            first = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1]])
            hub = np.repeat(rows[1, first], np.diff(np.r_[first, rows.shape[1]]))
            other = rows[1] != hub
            yield pa.RecordBatch.from_arrays([pa.array(x[other]) for x in (rows[0], hub, rows[1])], ["bucket", "a", "b"])
            centre = rows[:, first[-1:]]

    return entries.repartition("bucket").sortWithinPartitions("bucket", "set_id").mapInArrow(link, "bucket long, a long, b long").distinct()


def overlapping(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (columns ``a, b``) whose sets (``set_id, hashes``) share at least ``percent`` of all their hashes.

    A set with many partners is copied once for every thousand of them, so no task gets them all.
    """
    copies = pairs.groupBy("a").agg(F.ceil(F.count("b") / 1000).alias("copies"))
    hubs = sets.join(copies, F.col("set_id") == F.col("a")) \
               .select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("part"), F.col("hashes").alias("hashes_a"))
    dealt = pairs.join(copies, "a").withColumn("part", F.pmod(F.xxhash64("b"), "copies"))
    both = dealt.join(hubs, ["a", "part"]).join(sets.select(F.col("set_id").alias("b"), "hashes"), "b")
    shared = F.size(F.array_intersect("hashes_a", "hashes"))
    return both.where(shared * 100 >= (F.size("hashes_a") + F.size("hashes") - shared) * percent).select("a", "b")


def confirmed_links(labels: np.ndarray, signatures: np.ndarray, hashes: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of rows whose sets overlap by ``percent``, only as many as it takes to connect their labels."""
    root = {label: label for label in labels.tolist()}

    def top(row: int) -> int:
        at = int(labels[row])
        while root[at] != at:
            root[at] = at = root[root[at]]
        return at

    sets: dict[int, frozenset] = {}
    for row, near in plausible_pairs(labels, signatures, percent):
        for other in near.tolist():
            if top(row) == top(other):
                continue
            for i in {row, other} - sets.keys():
                sets[i] = frozenset(hashes[i].tolist())
            mine, its = sets[row], sets[other]
            shared = len(mine & its)
            if shared * 100 >= (len(mine) + len(its) - shared) * percent:
                root[top(row)] = top(other)
                yield row, other


def missed_links(members: DataFrame, labels: DataFrame, sets: DataFrame, percent: int, block: int = 1024) -> DataFrame:
    """Links ``a, b`` between overlapping sets of a bucket that are not connected, since neither is its centre.

    ``members`` has the ``bucket, set_id`` of buckets with several sets, ``labels`` the ``node, label`` of connected ones. Large
    buckets are cut into blocks, and every two blocks are compared by one group of rows: first by signature, then those with a
    possible partner by their whole sets. Either step returns at most one row for each that it gets.
    """
    labelled = members.join(labels, F.col("set_id") == F.col("node"), "left").select("bucket", "set_id", F.coalesce("label", "set_id").alias("label"))
    open_buckets = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.ceil(F.count("label") / block).alias("blocks")) \
                           .where("low <> high").select("bucket", "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = labelled.join(open_buckets, "bucket").withColumn("mine", F.pmod(F.xxhash64("set_id"), "blocks")).withColumn("other", other) \
        .select("bucket", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "set_id", "label")
    names = placed.columns

    def grouped(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.join(sets.select("set_id", *columns), "set_id").select(*names, *columns) \
                   .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
        for group in _runs(batches, 3):
            group_labels = group["label"].to_numpy()
            if (group_labels != group_labels[0]).any():
                yield group, group_labels, np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint8).reshape(len(group), -1)

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, group_labels, signatures in read(batches):
            found = np.zeros(len(group), bool)
            for row, near in plausible_pairs(group_labels, signatures, percent):
                found[row] = found[near] = True
            yield from group.select(names).filter(pa.array(found)).to_batches()

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, group_labels, signatures in read(batches):
            hashes = [h.values.to_numpy() for h in group["hashes"]]
            links = list(confirmed_links(group_labels, signatures, hashes, percent))
            if links:
                ids = group["set_id"].to_numpy()[np.array(links)]
                yield pa.RecordBatch.from_arrays([pa.array(ids[:, 0]), pa.array(ids[:, 1])], ["a", "b"])

    schema = ", ".join(f"{n} long" for n in names)
    near = grouped(placed, "signature").mapInArrow(promising, schema)
    return grouped(near, "signature", "hashes").mapInArrow(confirm, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, text_key`` for each row of ``docs`` (columns ``doc_id, text``).

    Documents whose shingle sets share at least ``percent`` of all shingles of both are linked. ``component_id`` is the smallest
    doc_id reachable, ``kept`` tells whether that is the row's own. Texts without words have an empty set and are linked with
    nothing. Repeated rows come back as often as they came in; a null doc_id is never kept and names no component that
    has another id. Other columns are ignored.
    """

    @pandas_udf(StructType([StructField("n_shingles", LongType()), StructField("set_id", LongType()), StructField("buckets", BinaryType())]))
    def sketch(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = []
            for text in batch:
                hashes = shingle_hashes(text, shingle_words)
                found.append((len(hashes), xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63), buckets(hashes).tobytes())
                             if len(hashes) else (0, None, None))
            sizes, ids, keys = zip(*found) if found else ((), (), ())
            yield pd.DataFrame({"n_shingles": np.array(sizes, np.int64), "set_id": pd.array(ids, "Int64"), "buckets": list(keys)})

    @pandas_udf("struct<hashes: array<long>, signature: binary>")
    def full_set(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [shingle_hashes(text, shingle_words) for text in batch]
            yield pd.DataFrame({"hashes": [h.view(np.int64) for h in found], "signature": [signature(h).astype(np.uint8).tobytes() for h in found]})

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first = np.unique(batch.column(0).to_numpy(), return_index=True)      # copies enter once
            keys = np.frombuffer(b"".join(batch.column(1).take(pa.array(first)).to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.repeat(ids, BANDS))], ["bucket", "set_id"])

    rows = written(docs.select("doc_id", row_key("text").alias("text_key"), sketch("text").alias("s")).select("doc_id", "text_key", "s.*"), "sketches")
    filled = rows.where("set_id is not null")
    met = written(stars(filled.select("set_id", "buckets").mapInArrow(enter, "bucket long, set_id long")), "stars")
    members = met.select("bucket", F.col("b").alias("set_id")).union(met.select("bucket", F.col("a").alias("set_id"))).distinct()

    # whole sets are only made of the texts that share a bucket, once for each set
    texts = members.select("set_id").distinct().join(filled.groupBy("set_id").agg(F.min("text_key").alias("key")), "set_id")
    sets = written(docs.select(row_key("text").alias("key"), "text").join(texts, "key").groupBy("set_id").agg(F.first("text").alias("text"))
                   .select("set_id", full_set("text").alias("s")).select("set_id", "s.*"), "sets")
    links = written(overlapping(met.select("a", "b").distinct(), sets, percent), "links")
    more = missed_links(members, connected_components(links), sets, percent)
    labels = connected_components(links.union(more))

    firsts = filled.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    rooted = firsts.join(labels, F.col("set_id") == F.col("node"), "left").select("set_id", "first_id", F.coalesce("label", "set_id").alias("root"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("set_id", "component_id")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept"), "text_key")
