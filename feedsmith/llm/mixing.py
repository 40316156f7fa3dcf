"""Mixing sources to target weights, in fixed-length blocks of words.

Each source's documents are laid end to end and cut into blocks. The mix is a sequence of slots, one block
each, dealt to output shards. How many slots of a shard go to each source is a multinomial draw given the
totals: all slots are spread over the shards by one pseudorandom permutation. Within a source, slot numbers map to
blocks by another permutation for each pass over the source, so a block is only repeated when all others were
taken. Both can be undone, so each piece of text finds its own slots and moves straight to their shards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StructField, StructType

from feedsmith.llm.text import row_key, written

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 128
# Sources with fewer blocks than this get shorter ones, so that whole blocks can meet their targets.
LEAST_BLOCKS = 64
SHARD_SLOTS = 8192


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray, back: bool = False) -> np.ndarray:
    """Each index's place in a pseudorandom permutation of ``range(size)`` chosen by ``key``; ``back`` gives the index of a place.

    Four Feistel rounds permute the next even power of two; places beyond ``size`` are permuted again
    until they fall inside, which keeps the mapping one to one.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    place, key = index.astype(np.uint64), key.astype(np.int64).view(np.uint64)
    size, todo = size.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = place[todo] >> half[todo], place[todo] & low[todo]
        if back:
            left, right = right, left
        for turn in reversed(range(4)) if back else range(4):
            x = (right ^ key[todo]) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn + 1)
            x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((x >> np.uint64(29)) & low[todo])
        if back:
            left, right = right, left
        place[todo] = left << half[todo] | right
        todo = todo[place[todo] >= size[todo]]
    return place.astype(np.int64)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size`` (one row per source).

    Sources in code point order, null last, take the weights in turn. ``share`` times all words are divided by weight;
    a target stops at ``max_repeats`` times its source, and what is over goes to the others by weight. That is one water
    level for all: in order of size by weight the sources at their limit come first, and the highest level that
    any such split gives is the right one.
    """
    weight = F.element_at(F.array(*[F.lit(float(x)) for x in weights]),
                          ((F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1).cast("int"))
    every = Window.partitionBy()
    by_fill = Window.orderBy("_fill", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)

    def rest(total: str) -> Column:
        return F.sum(total).over(every) - F.coalesce(F.sum(total).over(by_fill), F.lit(0.0))

    # if the sources before this one are at their limit, the others share what is left at this level by weight
    level = (F.sum("source_size").over(every) * F.lit(share) - F.sum("_limit").over(every) + rest("_limit")) / rest("_weight")
    return sizes.withColumn("_weight", weight) \
        .withColumn("_limit", F.col("source_size").cast("double") * max_repeats) \
        .withColumn("_fill", F.col("_limit") / F.col("_weight")) \
        .withColumn("_level", level) \
        .select("source", "source_size", F.least("_limit", F.col("_weight") * F.max("_level").over(every)).alias("target"))


@pandas_udf(StructType([StructField("size", LongType()), StructField("before", LongType())]))
def word_places(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Words of each text, and of all texts before it in the partition."""
    before = 0
    for batch in texts:
        size = np.array([len(t.encode().split()) if t else 0 for t in batch], np.int64)
        ends = before + np.cumsum(size)
        yield pd.DataFrame({"size": size, "before": ends - size})
        before = int(ends[-1]) if len(ends) else before


def block_pieces(text: str, size: int, first: int, width: int) -> Iterator[tuple[int, int, str]]:
    """Block, words and text of each piece of a text, cut where a block of its source ends; white space inside a piece stays."""
    data, at, end = text.encode(), 0, first + size
    while first < end:
        n = min(width - first % width, end - first)
        piece = re.compile(rb"\S++(?:\s++\S++){%d}" % (n - 1)).search(data, at)
        yield first // width, n, piece[0].decode()
        first, at = first + n, piece.end()


def pack_pieces(slots: np.ndarray, sources: list, documents: list, n_words: list, texts: list) -> bytes:
    """The pieces that one task has for a shard, compressed together: a shuffle packs single rows far worse."""
    rows = pa.RecordBatch.from_arrays([pa.array(slots), pa.array(sources, pa.string()), pa.array(documents, pa.int64()),
                                       pa.array(n_words, pa.int64()), pa.array(texts, pa.string())],
                                      ["slot", "source", "document", "n_words", "piece"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return zstandard.ZstdCompressor(level=3).compress(sink.getvalue())


def shard_slots(shard: int, packed: list[bytes]) -> pa.RecordBatch:
    """The slots of a shard in order, each with the text of its pieces."""
    tables = [pa.ipc.open_stream(zstandard.ZstdDecompressor().decompress(p)).read_all() for p in packed]
    columns = pa.concat_tables(tables).to_pydict()
    pieces = sorted(zip(columns["slot"], columns["document"], columns["n_words"], columns["piece"], columns["source"]), key=lambda p: p[:4])
    slots = [list(group) for _, group in groupby(pieces, key=lambda p: p[0])]
    parts = pa.array([[{"document": p[1], "n_words": p[2]} for p in slot] for slot in slots],
                     pa.list_(pa.struct([("document", pa.int64()), ("n_words", pa.int64())])))
    return pa.RecordBatch.from_arrays(
        [pa.array([shard] * len(slots), pa.int64()), pa.array([s[0][0] for s in slots], pa.int64()), pa.array([s[0][4] for s in slots], pa.string()),
         pa.array(["\n\n".join(p[3] for p in slot) for slot in slots], pa.string()), parts], ["shard", "slot", "source", "text", "parts"])


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as by ``written``, but small: whole texts are packed tighter, and what they left in the shuffle is removed."""
    conf = df.sparkSession.conf
    wanted = {"spark.sql.parquet.compression.codec": "zstd", "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    before = {name: conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            conf.set(name, value)
        return written(df, label)
    finally:
        for name, value in before.items():
            conf.set(name, value)


class Mix:
    """A mix of ``docs`` (columns ``doc_id, text, source``): who gives how much, and the text of every slot.

    Null and wordless texts have size zero and are never taken; a null source is a source of its own. Repeated rows are
    separate documents. The same rows and ``seed`` always give the same mix.
    """

    def __init__(self, docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                 max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS, seed: int = 1):
        spark = docs.sparkSession
        self.seed = seed
        order = [F.asc_nulls_last("source"), F.col("doc_id"), F.col("text_key")]
        # sources of any size are cut into slices, so that no task has to add up a whole one
        n_slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
        cut = stored(docs.select("doc_id", "source", "text", row_key("text").alias("text_key"))
                     .repartitionByRange(n_slices, *order).sortWithinPartitions(*order)
                     .select("doc_id", "source", "text", word_places.asNondeterministic()("text").alias("_words"), F.spark_partition_id().alias("_slice"))
                     .select("doc_id", "source", "text", "_words.*", "_slice"), "sizes")

        def earlier(column: str, *by: Column | str) -> Column:
            return F.coalesce(F.sum(column).over(Window.orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

        slices = cut.groupBy(F.col("_slice").alias("_number")).agg(F.sum("size").alias("_size")) \
                    .select("_number", earlier("_size", "_number").alias("_offset"))
        sizes = cut.groupBy("source").agg(F.sum("size").alias("source_size"))
        width = F.least(F.lit(block_words), F.greatest(F.ceil(F.col("source_size") / LEAST_BLOCKS), F.lit(1))).cast("long")
        last = F.greatest(F.ceil(F.col("source_size") / width), F.lit(1))
        by_source = F.asc_nulls_last("source")
        self.sources = written(source_targets(sizes, weights, share, max_repeats) \
            .withColumn("block_words", width).withColumn("n_blocks", last) \
            .withColumn("n_slots", F.least(F.round(F.col("target") * last / F.greatest("source_size", F.lit(1))).cast("long"),
                                           last * max_repeats)) \
            .withColumn("first_slot", earlier("n_slots", by_source)) \
            .withColumn("all_slots", F.sum("n_slots").over(Window.partitionBy())) \
            .withColumn("words_before", earlier("source_size", by_source)), "sources")
        # one row per slice, so the texts need not move for it
        place = F.col("_offset") + F.col("before")
        s = self.sources.withColumnRenamed("source", "_source")
        #: each document with the place of its first word among all (``document``, which names those with words) and in its source
        self.documents = cut.join(F.broadcast(slices), F.col("_slice") == F.col("_number")) \
            .join(s, F.col("source").eqNullSafe(F.col("_source"))) \
            .select("doc_id", "source", "text", "size", place.alias("document"), (place - F.col("words_before")).alias("first_word"),
                    *[c for c in s.columns if c not in ("_source", "words_before")])

    def slots(self) -> DataFrame:
        """The mix itself: ``shard, slot, source, text, parts``, with each shard in one piece and in order.

        ``parts`` has the ``document`` and ``n_words`` of each text that the slot's text is made of, with an empty line between them.
        """
        seed = self.seed

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = batch.to_pydict()
                sizes = zip(columns["text"], columns["size"], columns["first_word"], columns["block_words"])
                pieces = [(row, *piece) for row, doc in enumerate(sizes) for piece in block_pieces(*doc)]
                rows, blocks = (np.array([p[i] for p in pieces], np.int64) for i in (0, 1))
                n_blocks, n_slots, first_slot, all_slots = (np.array(columns[c], np.int64)[rows] for c in ("n_blocks", "n_slots", "first_slot", "all_slots"))
                places, taken = [], []
                for turn in range(max(map(len, columns["keys"]), default=0)):
                    key = np.array([k[turn] if turn < len(k) else 0 for k in columns["keys"]], np.int64)[rows]
                    number = permute(blocks, n_blocks, key, back=True) + turn * n_blocks
                    used = np.flatnonzero(number < n_slots)
                    places.append(permute(first_slot[used] + number[used], all_slots[used], np.full(len(used), seed)))
                    taken.append(used)
                place, used = np.concatenate(places), np.concatenate(taken)
                order = np.argsort(place, kind="stable")
                place, used = place[order], used[order]
                bounds = np.flatnonzero(np.r_[True, np.diff(place // SHARD_SLOTS) > 0, True]) if len(place) else np.zeros(1, np.int64)
                packed = []
                for start, end in zip(bounds[:-1], bounds[1:]):
                    mine = [pieces[i] for i in used[start:end].tolist()]
                    packed.append(pack_pieces(place[start:end] % SHARD_SLOTS, [columns["source"][p[0]] for p in mine],
                                              [columns["document"][p[0]] for p in mine], [p[2] for p in mine], [p[3] for p in mine]))
                yield pa.RecordBatch.from_arrays([pa.array(place[bounds[:-1]] // SHARD_SLOTS), pa.array(packed, pa.binary())], ["shard", "pieces"])

        def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[bytes] = []
            shard = None
            for batch in batches:
                for number, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                    if number != shard and held:
                        yield shard_slots(shard, held)
                        held = []
                    shard = number
                    held.append(packed.as_py())
            if held:
                yield shard_slots(shard, held)

        turns = F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_slots") - 1) / F.col("n_blocks")))
        keys = F.transform(turns, lambda turn: F.xxhash64("source", turn, F.lit(seed))).alias("keys")
        return self.documents.where("size > 0 and n_slots > 0") \
            .select("source", "document", "text", "size", "first_word", "block_words", keys, "n_blocks", "n_slots", "first_slot", "all_slots") \
            .mapInArrow(deal, "shard long, pieces binary").repartition("shard").sortWithinPartitions("shard") \
            .mapInArrow(assemble, "shard long, slot long, source string, text string, parts array<struct<document: long, n_words: long>>")

    def shares(self) -> DataFrame:
        """``doc_id, size, source_size, target, taken, source``: the words of each document in the slots of the mix."""
        used = stored(self.slots(), "mix").select(F.inline("parts")).groupBy(F.col("document").alias("_document")) \
                                          .agg(F.sum("n_words").alias("_taken"))
        d = self.documents.drop("text")
        taken = d.where("size > 0").join(used, F.col("document") == F.col("_document"), "left") \
                 .withColumn("taken", F.coalesce("_taken", F.lit(0).cast("long")))
        columns = ["doc_id", "size", "source_size", "target", "taken", "source"]
        return taken.select(columns).union(d.where("size = 0").withColumn("taken", F.lit(0).cast("long")).select(columns))
