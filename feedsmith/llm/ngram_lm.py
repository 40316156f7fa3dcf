"""N-gram language model with interpolated modified Kneser-Ney smoothing.

N-grams are counted in Spark, dealt to shards by their hash, and stored as arrays sorted by hash in the shared work
folder. Workers map these files into memory and look up the n-grams of their texts, so the model may be larger than any
worker's memory. The n-grams of a frequent word are spread over all shards; what is known about a word or a shorter n-gram
is added up within each shard before it is sent on. The work folder must be mounted as a file system on all machines.
"""

from __future__ import annotations

import json
import mmap
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from feedsmith.llm.text import free_name
from feedsmith.session import new_run_dir

ORDER = 3
# Hashes that stand for the place before a text's first word and for its end.
START, END = np.uint64(1), np.uint64(2)
# Text bytes for each shard: a task holds one shard's n-grams, some 60 times its own size while it sorts them.
SHARD_BYTES = 8 << 20
# Shards share a file once there are more than 2 to this power, as a process can map only some 65,000 files.
FILE_BITS = 13
# Buckets of a shard, as a power of 2. Inside its bucket an n-gram is known by the last 32 bits of its hash.
BUCKET_BITS = 12
# A bucket's n-grams are found from more places than its start: there is one for this many n-grams of a shard, on average.
STEP = 16
# Longer words are hashed one by one.
LONG_WORD = 32
# Characters of the texts whose n-grams are counted, or looked up, at once.
CHARS_AT_ONCE = 3_000_000
# Tokens whose n-grams are added up before they are sent to their shards.
TOKENS_AT_ONCE = 2_000_000
BLOBS = "shard int, data binary"
# What is stored for an n-gram: its count, then for the words that follow it their total and how many came once, twice and more often.
_AFTER = 4

Columns = list[np.ndarray]


def gram_hash(words: Columns) -> np.ndarray:
    """Hashes of n-grams given as one column of word numbers for each place."""
    x = np.full(len(words[0]), len(words), np.uint64)
    for column in words:
        x = (x ^ column) * np.uint64(0x9E3779B97F4A7C15)
        x ^= x >> np.uint64(29)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def slices(texts: pd.Series) -> Iterator[list[str | None]]:
    """The texts in order, in groups of bounded length."""
    part = np.cumsum([len(t) if t else 0 for t in texts]) // CHARS_AT_ONCE
    for _, some in texts.groupby(part):
        yield some.tolist()


def word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words between two places each; ``data`` goes on for 8 bytes or more after the last one."""
    out = np.empty(len(starts), np.uint64)
    sizes = ends - starts
    eight = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))    # the 8 bytes from each place on
    for first in range(0, LONG_WORD, 8):
        some = np.flatnonzero((sizes > first) & (sizes <= first + 8))
        at, size = starts[some], sizes[some].astype(np.uint64)
        last = eight[at + first] << (np.uint64(first + 8) - size) * np.uint64(8)
        out[some] = gram_hash([size, *[eight[at + n] for n in range(0, first, 8)], last])
    for n in np.flatnonzero(sizes > LONG_WORD).tolist():
        out[n] = xxhash.xxh3_64_intdigest(data[starts[n]:ends[n]])
    return out


def token_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' tokens, each text between ``START`` and ``END``, and where each text starts.

    Tokens are those of ``lower_words``, found in all texts at once.
    """
    parts = [t.encode() if t else b"" for t in texts]
    data = b" ".join([b"", *parts, bytes(8)]).lower()
    letters = np.frombuffer(data, np.uint8)[:-8]
    space = (letters == 32) | (letters - np.uint8(9) < 5)
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    words = word_hashes(data, edges[::2], edges[1::2])
    ends = np.searchsorted(edges[::2], np.cumsum([len(p) + 1 for p in parts], dtype=np.int64))
    sizes = np.diff(ends, prepend=0) + 2
    starts = np.cumsum(sizes) - sizes
    tokens = np.full(sizes.sum(), END)
    tokens[starts] = START
    inner = np.ones(len(tokens), bool)
    inner[starts] = inner[starts + sizes - 1] = False
    tokens[inner] = words
    return tokens, starts


def with_history(numbers: np.ndarray, starts: np.ndarray, order: int) -> Columns:
    """For every token the ``order - 1`` before it and itself; before a text's start stands its first token, ``START``."""
    at = np.arange(len(numbers))
    first = np.repeat(starts, np.diff(np.r_[starts, len(numbers)]))
    return [numbers[np.maximum(at - back, first)] for back in range(order - 1, -1, -1)]


def ascending(numbers: np.ndarray) -> np.ndarray:
    """The places of the numbers in ascending order, equal ones as they stand.

    Sorts numbers that hold their own place in their last bits, which takes a fraction of ``argsort``'s time.
    """
    if not len(numbers):
        return np.zeros(0, np.int64)
    bits = len(numbers).bit_length()
    lost = max(0, int(numbers.max()).bit_length() + bits - 64)
    keys = numbers >> np.uint64(lost) << np.uint64(bits)
    keys |= np.arange(len(numbers), dtype=np.uint64)
    keys.sort()
    keys &= np.uint64((1 << bits) - 1)
    order = keys.view(np.int64)
    if lost:
        found = numbers[order]
        if (found[1:] < found[:-1]).any():             # some differ in their last bits only
            order = order[np.argsort(found, kind="stable")]
    return order


def summed(hashes: np.ndarray, names: Columns, values: Columns) -> tuple[np.ndarray, Columns, Columns]:
    """Distinct hashes in order, what they stand for, and the sums of their values."""
    order = ascending(hashes)
    ordered = hashes[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    at = order[first]
    return ordered[first], [c[at] for c in names], [np.add.reduceat(v[order], first) for v in values]


def pack(columns: Columns) -> bytes:
    """Columns of whole numbers as one small binary, smallest if the first one ascends."""
    bits = int(columns[0].max(initial=0)).bit_length()
    table = np.stack([np.diff(columns[0], prepend=np.uint64(0)) & np.uint64((1 << bits) - 1), *columns[1:]])
    # equal bytes of a column's numbers side by side compress best; those that are always zero are left out
    used = np.bitwise_or.reduce(table, axis=1).view(np.uint8) != 0
    planes = table.view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1)[used.reshape(-1, 8)]
    return table.shape[1].to_bytes(8, "little") + bytes([bits]) + used.tobytes() + zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(packed: bytes, columns: int) -> np.ndarray:
    size, bits, used = int.from_bytes(packed[:8], "little"), packed[8], np.frombuffer(packed, bool, columns * 8, 9)
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed[9 + columns * 8:]), np.uint8)
    table = np.zeros((columns, size), np.uint64)
    table.view(np.uint8).reshape(columns, size, 8).transpose(0, 2, 1)[used.reshape(-1, 8)] = planes.reshape(used.sum(), size)
    table[0] = np.cumsum(table[0]) & np.uint64((1 << bits) - 1)
    return table


def dealt(hashes: np.ndarray, names: Columns, values: Columns, bits: int) -> pa.RecordBatch:
    """N-grams and their values, packed for each shard; a hash's first ``bits`` bits are its shard."""
    shard = (hashes >> np.uint64(64 - bits)).astype(np.min_scalar_type((1 << bits) - 1))
    order = ascending(names[0])
    for small in (np.minimum(values[0], 255).astype(np.uint8), shard):     # equal values side by side take no room
        order = order[np.argsort(small[order], kind="stable")]
    columns = [c[order] for c in (*names, *values)]
    shard = shard[order]
    cuts = [0, *(np.flatnonzero(shard[1:] != shard[:-1]) + 1).tolist(), len(shard)]
    return pa.RecordBatch.from_arrays([pa.array(shard[cuts[:-1]], pa.int32()),
                                       pa.array([pack([c[a:b] for c in columns]) for a, b in pairwise(cuts)], pa.binary())], ["shard", "data"])


def added_up(parts: Iterator[Columns], hashed: Callable[[Columns], np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    """How often each n-gram occurs in ``parts``, dealt to shards after every ``TOKENS_AT_ONCE`` tokens."""
    held, size = [], 0
    for part in chain(parts, [None]):
        if part is not None:
            held.append(part)
            size += len(part[0])
        if held and (part is None or size >= TOKENS_AT_ONCE):
            names = [np.concatenate(c) for c in zip(*held)]
            held, size = [], 0
            yield dealt(*summed(hashed(names), names, [np.ones(len(names[0]), np.uint64)]), bits)


def by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[bytes]]]:
    """The binaries of each shard, from rows in order of shards."""
    now, held = None, []
    for batch in batches:
        for shard, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if held and shard != now:
                yield now, held
                held = []
            now = shard
            held.append(data)
    if held:
        yield now, held


class ArrayWriter:
    """Writes the sorted hash arrays of a task's shards, one file after the other.

    Files get their name when they are whole, so that a repeated or cancelled attempt never leaves half of one.
    """

    def __init__(self, folder: str, kind: str, bits: int):
        self.folder, self.kind, self.bits, self.number = folder, kind, bits, None

    def add(self, shard: int, hashes: np.ndarray, values: Columns) -> None:
        number = shard >> max(0, self.bits - FILE_BITS)
        if number != self.number:
            self.close()
            self.number, self.sections = number, []
            self.draft = f"{self.folder}/{self.kind}-{number}.{uuid.uuid4().hex}"
            self.file = open(self.draft, "wb")
        bucket = (hashes >> np.uint64(64 - self.bits - BUCKET_BITS)) & np.uint64((1 << BUCKET_BITS) - 1)
        keys = bucket << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)
        order = ascending(keys)
        keys = keys[order]
        # most n-grams have one of a few sets of values
        codes, kinds = pd.factorize(gram_hash(values))
        kept = np.empty(len(kinds), np.int64)
        kept[codes] = np.arange(len(codes))
        # parts of a bucket are found by their places after its start, which need half the room
        inner = max(0, (len(keys) // STEP).bit_length() - BUCKET_BITS)
        parts = np.searchsorted(keys, np.arange((1 << BUCKET_BITS + inner) + 1, dtype=np.uint64) << np.uint64(32 - inner))
        starts = parts[:-1:1 << inner]
        within = np.c_[parts[:-1].reshape(-1, 1 << inner), parts[1 << inner::1 << inner]] - starts[:, None]
        self.sections.append((shard, self.file.tell()))
        for array in (starts.astype(np.uint32), keys.astype(np.uint32), codes[order].astype(np.min_scalar_type(len(kept))),
                      np.stack([v[kept] for v in values], 1).astype(np.min_scalar_type(max(v.max() for v in values))),
                      within.astype(np.min_scalar_type(within.max()))):
            self.save(array)

    def save(self, array: np.ndarray) -> None:
        """Writes an array of whole numbers after its shape and the size of a number, which are read faster than numpy's header."""
        self.file.write(np.array([array.size, array.ndim, len(array), array.itemsize, *[0] * 4], np.int64).tobytes())
        self.file.write(np.ascontiguousarray(array).data)
        self.file.write(bytes(-self.file.tell() % 64))         # numpy is slow on arrays that are not aligned

    def close(self) -> None:
        if self.number is not None:
            at = self.file.tell()
            self.save(np.array(self.sections, np.uint64))
            self.file.write(at.to_bytes(8, "little"))
            self.file.close()
            os.replace(self.draft, f"{self.folder}/{self.kind}-{self.number}")


def _array(mapped: mmap.mmap, at: int) -> tuple[np.ndarray, int]:
    """The array saved at a place of a mapped file, and where the next one starts."""
    size, dimensions, rows, width = np.frombuffer(mapped, np.int64, 4, at).tolist()
    array = np.frombuffer(mapped, f"u{width}", size, at + 64)
    end = at + 64 + array.nbytes
    return array.reshape(rows, -1) if dimensions == 2 else array, end + -end % 64


class HashArrays:
    """Sorted hash arrays of all shards. Files are mapped when first used, without holding a file descriptor."""

    def __init__(self, folder: str, kind: str, bits: int, columns: int):
        self.folder, self.kind, self.bits, self.columns = folder, kind, bits, columns
        self.files: dict[int, tuple[mmap.mmap | None, dict[int, int]]] = {}
        self.shards: dict[int, list[np.ndarray]] = {}

    def shard(self, shard: int) -> list[np.ndarray]:
        """Bucket starts, hashes, value codes, values and places within the buckets of a shard; nothing for one without n-grams."""
        if shard not in self.shards:
            number = shard >> max(0, self.bits - FILE_BITS)
            if number not in self.files:
                path = f"{self.folder}/{self.kind}-{number}"
                if os.path.exists(path):
                    with open(path, "rb") as f:
                        mapped = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False)
                    self.files[number] = mapped, dict(_array(mapped, int.from_bytes(mapped[-8:], "little"))[0].tolist())
                else:
                    self.files[number] = None, {}
            mapped, sections = self.files[number]
            found, at = [], sections.get(shard)
            while at is not None and len(found) < 5:
                array, at = _array(mapped, at)
                found.append(array)
            self.shards[shard] = found
        return self.shards[shard]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The values of each hash, zeros for unknown ones."""
        out = np.zeros((len(hashes), self.columns))
        order = ascending(hashes)                      # neighbours share the pages of a shard
        ordered = hashes[order]
        shard = ordered >> np.uint64(64 - self.bits)
        buckets = (ordered >> np.uint64(64 - self.bits - BUCKET_BITS)) & np.uint64((1 << BUCKET_BITS) - 1)
        ends = ordered & np.uint64(0xFFFFFFFF)
        cuts = [0, *(np.flatnonzero(shard[1:] != shard[:-1]) + 1).tolist(), len(order)]
        for first, last in zip(cuts, cuts[1:]):
            stored = self.shard(int(shard[first])) if last > first else []
            if stored:
                starts, known, codes, values, within = stored
                inner = np.uint64((within.shape[1] - 1).bit_length() - 1)
                bucket, wanted = buckets[first:last], ends[first:last]
                part = (bucket << inner) + (wanted >> np.uint64(32) - inner) + bucket
                wanted = wanted.astype(np.uint32)
                start, part, within = starts[bucket].astype(np.int64), part.astype(np.int64), within.reshape(-1)
                at, end = start + within[part], start + within[part + 1]
                step = 1 << int((end - at).max()).bit_length()
                while step := step >> 1:               # bisects all parts at once
                    last_one = at + (step - 1)
                    less = last_one < end
                    less &= known.take(last_one, mode="clip") < wanted
                    at += less * step
                met = at < end
                met &= known.take(at, mode="clip") == wanted
                out[order[first:last][met]] = values[codes[at[met]]]
        return out


def discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more."""
    if not n1:
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    found = [i - (i + 1) * y * more / now if now else 0.5 for i, now, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return np.array([0, *np.clip(found, 0.01, [0.99, 1.99, 2.99])])


class KneserNey:
    """A trained model: where its arrays are, and the few numbers that hold for all words."""

    def __init__(self, folder: str, bits: int, order: int, totals: dict[str, int]):
        self.folder, self.bits, self.order, self.totals = folder, bits, order, totals
        self.discounts = {n: discounts(*[totals.get(f"{n}-grams found {i}", 0) for i in (1, 2, 3, 4)]) for n in range(1, order + 1)}

    def open(self) -> None:
        if not os.path.isdir(self.folder):
            raise FileNotFoundError(f"this machine does not see the model's folder {self.folder}; mount it on all of them")
        self.words = HashArrays(self.folder, "words", self.bits, 2)
        self.grams = {n: HashArrays(self.folder, f"{n}-grams", self.bits, 1 + _AFTER * (n < self.order)) for n in range(1, self.order + 1)}

    def numbered(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the different tokens, 0 for unknown ones, their counts in training, and which of them each token is."""
        at, names = pd.factorize(tokens)
        number, count = self.words.find(names).T
        number[names == START] = 1
        return number.astype(np.uint64), count, at

    def token_scores(self, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's probability after those before it, and its count in training. Those of ``START`` mean nothing."""
        numbers, count, at = self.numbered(tokens)
        history = with_history(numbers[at], starts, self.order)
        after = p = None
        for n in range(1, self.order + 1):
            found = self.grams[1].find(gram_hash([numbers]))[at] if n == 1 else self.grams[n].find(gram_hash(history[-n:]))
            d = self.discounts[n]
            direct = found[:, 0] - d[np.minimum(found[:, 0], 3).astype(int)]
            if n == 1:
                words, total, once, twice = (self.totals[x] for x in ("1-grams", "1-grams in all", "1-grams found 1", "1-grams found 2"))
                left = d[1] * once + d[2] * twice + d[3] * (words - once - twice)
                p = (direct + left / (words + 1)) / total
            else:
                total, *times = np.roll(after, 1, axis=0).T    # what follows the n-gram that ends one token earlier
                left = sum(x * y for x, y in zip(d[1:], times))
                p = np.where(total > 0, (direct + left * p) / np.maximum(total, 1), p)
            after = found[:, 1:]
        return p, count[at]


def shorter(words: Columns, count: np.ndarray, bits: int) -> pa.RecordBatch:
    """What n-grams tell about those one word shorter: the words that follow them, and how many different ones stand before them."""
    none, one = np.zeros(len(count), np.uint64), np.ones(len(count), np.uint64)
    followed = summed(gram_hash(words[:-1]), words[:-1], [count, *[x.astype(np.uint64) for x in (count == 1, count == 2, count > 2)]])
    preceded = summed(gram_hash(words[1:]), words[1:], [one])
    none = [np.zeros(len(x[0]), np.uint64) for x in (followed, preceded)]
    values = [np.concatenate([none[0], preceded[2][0]]), *[np.concatenate([v, none[1]]) for v in followed[2]]]
    names = [np.concatenate(x) for x in zip(followed[1], preceded[1])]
    return dealt(np.concatenate([followed[0], preceded[0]]), names, values, bits)


def train(docs: DataFrame, order: int = ORDER) -> KneserNey:
    """Count the n-grams of up to ``order`` words, two or more, in all rows of ``docs`` (column ``text``, null counts as
    empty) and store the model."""
    if order < 2:
        raise ValueError("the order must be 2 or more")
    spark = docs.sparkSession
    where = urlparse(new_run_dir(spark, "kneser-ney"))
    if where.scheme not in ("", "file"):
        raise ValueError(f"the model is memory-mapped, so spark.checkpoint.dir must be a mounted folder, not {where.scheme}://")
    folder = where.path
    os.makedirs(folder, exist_ok=True)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, int(size // SHARD_BYTES).bit_length())
    files = 1 << min(bits, FILE_BITS)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (some for batch in batches for some in slices(batch.column(0).to_pandas()))
        yield from added_up(([np.delete(*token_hashes(some))] for some in texts), lambda words: words[0], bits)

    def store_words(shard: int, rows: np.ndarray, out: ArrayWriter, sums: Counter) -> None:
        words, _, (n,) = summed(rows[0], [], [rows[1]])
        # frequent words get small numbers, which take little room in n-grams
        rank = np.empty(len(n), np.uint64)
        rank[np.argsort(-n.astype(np.int64), kind="stable")] = np.arange(len(n), dtype=np.uint64)
        out.add(shard, words, [(rank << np.uint64(bits)) + np.uint64(shard + 2), n])
        sums.update({"tokens": int(n.sum()), "words": len(n)})

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = KneserNey(folder, bits, order, {})
        model.open()

        def grams(texts: list[str | None]) -> Columns:
            tokens, starts = token_hashes(texts)
            numbers, _, at = model.numbered(tokens)
            return [np.delete(c, starts) for c in with_history(numbers[at], starts, order)]

        yield from added_up((grams(some) for batch in batches for some in slices(batch.column(0).to_pandas())), gram_hash, bits)

    def store_grams(n: int) -> Callable[[int, np.ndarray, ArrayWriter, Counter], pa.RecordBatch | None]:
        def store(shard: int, rows: np.ndarray, out: ArrayWriter, sums: Counter) -> pa.RecordBatch | None:
            hashes, words, values = summed(gram_hash(list(rows[:n])), list(rows[:n]), list(rows[n:]))
            out.add(shard, hashes, values)
            seen = values[0] > 0                       # n-grams with START at their end only have followers
            words, count = [w[seen] for w in words], values[0][seen]
            sums.update({f"{n}-grams": len(count), f"{n}-grams in all": int(count.sum())}
                        | {f"{n}-grams found {i}": int((count == i).sum()) for i in (1, 2, 3, 4)})
            return shorter(words, count, bits) if n > 1 and len(count) else None
        return store

    def stored(blobs: DataFrame, kind: str, columns: int, store: Callable) -> DataFrame:
        """Each shard's rows put together and stored. Returns what ``store`` does, and sums as rows of shard -1."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, out = Counter(), ArrayWriter(folder, kind, bits)
            for shard, packed in by_shard(batches):
                if shard < 0:
                    for data in packed:
                        sums.update(json.loads(data))
                else:
                    more = store(shard, np.concatenate([unpack(p, columns) for p in packed], axis=1), out, sums)
                    if more is not None:
                        yield more
            out.close()
            if sums:
                yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([json.dumps(sums).encode()])], ["shard", "data"])

        file = F.shiftright("shard", max(0, bits - FILE_BITS))
        return blobs.repartition(files, file).sortWithinPartitions("shard").mapInArrow(run, BLOBS)

    def totals(blobs: DataFrame) -> Counter:
        out = Counter()
        for row in blobs.collect():                    # one row for each file at most
            out.update(json.loads(row["data"]))
        return out

    texts = docs.select("text")
    found = totals(stored(texts.mapInArrow(count_words, BLOBS), "words", 2, store_words))
    grams = texts.mapInArrow(count_grams, BLOBS)
    for n in range(order, 0, -1):
        grams = stored(grams, f"{n}-grams", n + 1 + _AFTER * (n < order), store_grams(n))
    return KneserNey(folder, bits, order, {**found, **totals(grams)})


def score(docs: DataFrame, model: KneserNey) -> DataFrame:
    """``docs`` (column ``text``, null counts as empty) with ``n_tokens, n_known, base_score, score, perplexity``.

    ``score`` is the log10 probability of the words and the text's end, ``base_score`` that of single words with one
    added to every count. A model trained on nothing gives a null ``score`` and a ``base_score`` of 0: the end is all it knows.
    """
    t = model.totals

    @pandas_udf("n_tokens long, n_known long, base_score double, score double, perplexity double")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model.open()
        for batch in batches:
            out = []
            for texts in slices(batch):
                tokens, starts = token_hashes(texts)
                sizes = np.diff(np.r_[starts, len(tokens)]) - 1
                if t:
                    p, count = (np.delete(x, starts) for x in model.token_scores(tokens, starts))
                    first = np.cumsum(sizes) - sizes
                    base = np.log10((count + 1) / (t["tokens"] + t["words"] + 1))
                    total = np.add.reduceat(np.log10(p), first)
                    out.append(pd.DataFrame({"n_tokens": sizes, "n_known": np.add.reduceat((count > 0).astype(np.int64), first),
                                             "base_score": np.add.reduceat(base, first), "score": total,
                                             "perplexity": 10 ** (-total / sizes)}))
                else:
                    out.append(pd.DataFrame({"n_tokens": sizes, "n_known": 0, "base_score": 0.0, "score": None, "perplexity": None}))
            yield pd.concat(out) if out else pd.DataFrame(columns=["n_tokens", "n_known", "base_score", "score", "perplexity"])

    kept = [c for c in docs.columns if c.lower() not in ("n_tokens", "n_known", "base_score", "score", "perplexity")]
    found = free_name(docs, "found")
    return docs.withColumn(found, measure("text")).select(*[F.col(f"`{c}`") for c in kept], f"{found}.*")
