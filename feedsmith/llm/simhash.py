"""Near duplicates by SimHash, found in a grid of per-segment bit counts.

A fingerprint's 64 bits are cut into 16 segments of 4. The number of set bits in
each segment is its place in a 16-dimensional grid, and the Manhattan distance of two places never
exceeds the number of bits in which the fingerprints differ. So fingerprints within ``max_bits``
bits lie within ``max_bits`` steps, and meet in a cell halfway: each one is entered in all cells up to
half that distance away. Those that share a cell are compared exactly.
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

from feedsmith.llm.graph import connected_components, label_links
from feedsmith.llm.text import lower_words, row_key, written

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Cells with more fingerprints than this are linked by flipping bits instead of pair by pair.
PAIRWISE_CELL = 64
# Flipped fingerprints held at once while a crowded cell is linked.
KEYS_AT_ONCE = 4_000_000

_BIT_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer; zero when it has no word."""
    words = lower_words(text)
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends[size - 1:].tolist())),
                         np.uint64, len(starts))
    counts = np.zeros(2048, np.int64)
    for at in range(0, len(hashes), 65536):
        places = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8) + _BYTE_PLACE
        counts += np.bincount(places.ravel(), minlength=2048)
    set_bits = np.einsum("kv,vb->kb", counts.reshape(8, 256), _BIT_OF_BYTE).ravel()
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def bit_counts(fingerprints: np.ndarray) -> np.ndarray:
    """Set bits of each 4-bit segment, as the 16 hex digits of one integer."""
    x = fingerprints.astype(np.uint64)
    x = x - ((x >> np.uint64(1)) & np.uint64(0x5555555555555555))
    return (x & np.uint64(0x3333333333333333)) + ((x >> np.uint64(2)) & np.uint64(0x3333333333333333))


def cells_around(place: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """All grid cells at most ``steps`` away from each place, with the place's position."""
    cells, owner = place, np.arange(len(place))
    for _ in range(steps):
        grown, owners = [cells], [owner]
        for segment in range(16):
            one, count = np.uint64(1 << 4 * segment), (cells >> np.uint64(4 * segment)) & np.uint64(15)
            grown += [cells[count < 4] + one, cells[count > 0] - one]
            owners += [owner[count < 4], owner[count > 0]]
        found = np.unique(np.rec.fromarrays([np.concatenate(owners), np.concatenate(grown)], names="owner,cell")) \
            if steps > 1 else np.rec.fromarrays([np.concatenate(owners), np.concatenate(grown)], names="owner,cell")
        cells, owner = np.asarray(found["cell"]), np.asarray(found["owner"])
    return cells, owner


def _masks(bits: int) -> np.ndarray:
    """Every 64-bit mask with at most ``bits`` set bits."""
    masks = np.zeros(1, np.uint64)
    for _ in range(bits):
        masks = np.unique(np.concatenate([masks, (masks[:, None] ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))).ravel()]))
    return masks


def _link_crowded(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints of one cell that are within ``max_bits``, in linear time.

    Two fingerprints are that close when flipping up to half the bits of one and the other half of
    the other gives the same value. One member reached with the smaller half is linked to all
    that reach the value, so no pair inside a group is listed.
    """
    near, far = _masks(max_bits // 2), _masks((max_bits + 1) // 2)
    passes = -(-len(prints) * len(far) // KEYS_AT_ONCE)
    links = []
    for turn in range(passes):
        def keyed(masks):
            keys, owners = [], []
            for mask in masks:
                key = prints ^ mask
                mine = (key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(passes) == turn
                keys.append(key[mine])
                owners.append(prints[mine])
            return np.concatenate(keys), np.concatenate(owners)

        hub_keys, hubs = keyed(near)
        hub_keys, first = np.unique(hub_keys, return_index=True)
        hubs = hubs[first]
        keys, owners = keyed(far)
        at = np.minimum(np.searchsorted(hub_keys, keys), len(hub_keys) - 1)
        met = (hub_keys[at] == keys) & (hubs[at] != owners) if len(hub_keys) else np.zeros(len(keys), bool)
        links.append((hubs[at[met]], owners[met]))
    return links


def link_cells(cells: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same cell (rows sorted by cell), as few as connect them."""
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    sizes = np.diff(np.r_[starts, len(cells)])
    links = []
    for start, size in zip(starts[sizes > PAIRWISE_CELL], sizes[sizes > PAIRWISE_CELL]):
        links += _link_crowded(prints[start:start + size], max_bits)
    small = np.repeat((sizes > 1) & (sizes <= PAIRWISE_CELL), sizes)
    cells, prints = cells[small], prints[small]
    for shift in range(1, PAIRWISE_CELL):
        same = np.flatnonzero(cells[shift:] == cells[:-shift])
        if not len(same):
            break
        near = np.bitwise_count(prints[same] ^ prints[same + shift]) <= max_bits
        links.append((prints[same[near]], prints[same[near] + shift]))
    a = np.concatenate([x for x, _ in links]) if links else prints[:0]
    b = np.concatenate([y for _, y in links]) if links else prints[:0]
    nodes, label = label_links(a, b)
    return nodes[nodes != label], label[nodes != label]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (column ``fp``) within ``max_bits`` bits."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0).to_numpy()
            cells, owner = cells_around(bit_counts(fp.view(np.uint64)), (max_bits + 1) // 2)
            yield pa.RecordBatch.from_arrays([pa.array(cells.view(np.int64)), pa.array(fp[owner])], ["cell", "fp"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(parts):
            a, b = link_cells(np.concatenate([c for c, _ in parts]), np.concatenate([f for _, f in parts]), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        held = []            # rows of the cell that the last batch ended in
        for batch in batches:
            if not batch.num_rows:
                continue
            cells, fp = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            last = int(np.searchsorted(cells, cells[-1]))
            if last or (held and held[-1][0][-1] != cells[-1]):
                yield linked([*held, (cells[:last], fp[:last])])
                held = []
            held.append((cells[last:], fp[last:]))
        if held:
            yield linked(held)

    entered = prints.mapInArrow(enter, "cell long, fp long")
    return entered.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id, text_key`` for each row of ``docs`` (columns ``doc_id, text``).

    ``fingerprint`` is 16 hex digits, ``component_id`` the smallest doc_id among all documents
    reachable over links of at most ``max_bits`` differing bits. A null or wordless text has fingerprint zero
    and is linked like any other. Repeated rows come back as often as they came in; a null doc_id
    is returned, but never names a component that has another id. Other columns are ignored.
    """

    @pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    rows = written(docs.select("doc_id", row_key("text").alias("text_key"), simhash("text").alias("fp")), "fingerprints")
    # exact copies share one fingerprint, so all later work is on distinct ones
    firsts = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(near_links(firsts.select("fp"), max_bits))
    rooted = firsts.join(labels, F.col("fp") == F.col("node"), "left") \
                   .select("fp", "first_id", F.coalesce("label", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fp", "component_id")
    return rows.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "text_key")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component, the smallest doc_id stays.

    Of repeated rows one stays. Rows without a doc_id stay only if no linked row has one.
    """
    grouped = near_duplicates(docs, shingle_words, max_bits)
    named = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    # documents without any id share the null component, so the fingerprint tells them apart
    alone = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    kept = grouped.groupBy("component_id", alone.alias("alone")).agg(F.min(named).alias("kept")) \
                  .select(F.col("kept.doc_id").alias("_id"), F.col("kept.text_key").alias("_key"))
    keyed = docs.withColumn("_text_key", row_key("text"))
    return keyed.join(kept, keyed["doc_id"].eqNullSafe(kept["_id"]) & (keyed["_text_key"] == kept["_key"]), "left_semi") \
                .dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")
