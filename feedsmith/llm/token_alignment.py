"""Which tokens of two tokenizers stand for each other.

Both tokenizers cut the same bytes, so their tokens line up wherever a token of each ends at the same byte. These
shared cuts are found by divide and conquer: look for one near the middle by bisection, then go on in both halves; an
interval without a cut is a group of tokens that only correspond as a whole. How often two tokens are linked in the
documents tells the usual counterpart of a token from a chance one.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.text import written

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# Texts are encoded in parts of about this many characters, and aligned in runs of this many tokens.
PART_CHARS = 1 << 17
RUN_TOKENS = 1 << 17
# Different links of documents that one task looks up together.
SLICE_LINKS = 1 << 22

# How byte-level tokenizers of this kind cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Both tokenizers start a new token at a single space between two word characters.
_WORD_START = re.compile(r"(?<=\w) (?=\w)")


def text_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """A text cut at spaces that no token crosses; those spaces are left out."""
    at = 0
    while cut := _WORD_START.search(text, at + size):
        yield text[at:cut.start()]
        at = cut.end()
    yield text[at:]


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: printable Latin-1 ones stand for themselves."""
    plain = {b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)}
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """A byte-level tokenizer (a) and a SentencePiece one (b), from the contents of their files."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        model, alphabet = json.loads(byte_level), byte_alphabet()
        special = {t["id"] for t in model["added_tokens"]}
        ranks = {bytes(map(alphabet.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if i not in special}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["model"]["merges"]]
        ids = [model["model"]["vocab"][m] for m in merged]
        if model["pre_tokenizer"]["type"] != "ByteLevel" or ids != sorted(ids):
            raise ValueError("the first tokenizer must be a byte-level one whose ids follow the order of its merges")
        self._a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self._b.id_to_piece, range(self._b.vocab_size())))]
        lengths_a = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths_a[list(ranks.values())] = list(map(len, ranks))
        self.lengths = lengths_a, np.array(list(map(len, self.bytes_b)))
        # how each id is written before another one of its side, and as the last of its side of a group
        self.written = [f"{i}{end}" for side, last in zip(self.lengths, "|;") for end in (",", last) for i in range(len(side))]

    def encode(self, raw: bytes | None) -> tuple[list[int], list[int]]:
        """Both tokenizers' ids of a text with a space before it; none if either one's bytes are not those of the text."""
        if not raw:
            return [], []
        a, b = [], []
        for part in text_parts(raw.decode("utf-8", "replace")):
            a += self._a.encode_ordinary(" " + part)
            b += self._b.encode(part)
        wanted = b" " + raw
        same = self._a.decode_bytes(a) == b"".join(map(self.bytes_b.__getitem__, b)) == wanted
        return (a, b) if same else ([], [])


@functools.lru_cache(maxsize=1)
def _loaded(byte_level: bytes, pieces: bytes) -> TokenizerPair:
    return TokenizerPair(byte_level, pieces)


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positions in ``a`` of the token ends that are also in ``b``; both are ascending and end with the same one.

    All intervals of one depth are searched at once. Each is searched from its middle outwards, so it is split
    evenly where cuts are frequent, and given up once both its ends are passed.
    """
    cuts = [np.array([len(a) - 1])]
    low, high = np.array([0]), np.array([len(a) - 1])      # tokens low to high - 1 may end at a cut
    while len(low):
        middle, found = (low + high) // 2, np.full(len(low), -1)
        todo, step = np.flatnonzero(low < high), 0
        while len(todo):
            at = np.clip(middle[todo] + step, low[todo], high[todo] - 1)
            hit = b[np.searchsorted(b, a[at])] == a[at]
            found[todo[hit]] = at[hit]
            todo = todo[~hit]
            step = -step if step > 0 else 1 - step
            todo = todo[abs(step) <= (high[todo] - low[todo] + 1) // 2]
        split = found >= 0
        cut = found[split]
        cuts.append(cut)
        # left and right halves side by side keep the intervals in order, so that bisection stays in the cache
        low, high = np.stack([low[split], cut + 1], 1).ravel(), np.stack([cut, high[split]], 1).ravel()
    return np.sort(np.concatenate(cuts))


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


def pack(keys: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending keys and how often each occurs, as one small binary."""
    steps = np.diff(keys, prepend=0).astype(np.int64)
    # equal bytes of all numbers side by side compress best
    planes = np.concatenate([steps, times.astype(np.int64)]).view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    numbers = np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).ravel()
    return np.cumsum(numbers[:len(numbers) // 2]), numbers[len(numbers) // 2:]


def align_run(pair: TokenizerPair, tokens: list[tuple[list[int], list[int]]]) -> dict[str, list]:
    """For each text's tokens: the number of groups and links, the groups written out, and its different links packed."""
    sizes = [np.array([len(t[side]) for t in tokens]) for side in (0, 1)]
    if not sizes[0].sum():
        return {"n_groups": [0] * len(tokens), "n_links": [0] * len(tokens), "groups": [""] * len(tokens), "links": [None] * len(tokens)}
    ids = [np.concatenate([np.array(t[side], np.int64) for t in tokens]) for side in (0, 1)]
    ends = [np.cumsum(length[i]) for length, i in zip(pair.lengths, ids)]
    cuts = [shared_cuts(*ends)]
    cuts.append(np.searchsorted(ends[1], ends[0][cuts[0]]))
    per_group = [np.diff(c, prepend=-1) for c in cuts]
    n_groups = len(cuts[0])
    group = [np.repeat(np.arange(n_groups), n) for n in per_group]
    owner = np.repeat(np.arange(len(tokens)), sizes[0])[cuts[0]]      # the text of each group
    groups_of = np.bincount(owner, minlength=len(tokens))
    links_of = np.bincount(owner, per_group[0] * per_group[1], len(tokens)).astype(np.int64)

    # groups written one after the other: tokens of a, then those of b
    at = [np.arange(len(ids[0])) + _starts(per_group[1])[group[0]], np.arange(len(ids[1])) + _starts(per_group[0])[group[1] + 1]]
    place = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    offset = 0
    for side in (0, 1):
        vocabulary = len(pair.lengths[side])
        last = np.zeros(len(ids[side]), np.int64)
        last[cuts[side]] = vocabulary
        place[at[side]] = ids[side] + last + offset
        offset += 2 * vocabulary
    spelled = list(map(pair.written.__getitem__, place.tolist()))
    text_ends = np.cumsum(sizes[0] + sizes[1]).tolist()
    groups = ["".join(spelled[s:e])[:-1] for s, e in zip([0, *text_ends], text_ends)]

    # every token of a with every one of b in its group; repeated ones of a group are counted first
    width = [len(x) for x in pair.lengths]
    kinds = [np.unique(g * w + i, return_counts=True) for g, w, i in zip(group, width, ids)]
    (in_a, times_a), (in_b, times_b) = kinds
    partners = np.bincount(in_b // width[1], minlength=n_groups)
    many = partners[in_a // width[0]]
    left = np.repeat(np.arange(len(in_a)), many)
    right = np.arange(len(left)) - np.repeat(_starts(many)[:-1], many) + _starts(partners)[in_a[left] // width[0]]
    space = width[0] * width[1]
    keys = owner[in_a[left] // width[0]] * space + in_a[left] % width[0] * width[1] + in_b[right] % width[1]
    keys, same = np.unique(keys, return_inverse=True)
    times = np.bincount(same, times_a[left] * times_b[right]).astype(np.int64)
    bounds = np.searchsorted(keys, np.arange(len(tokens) + 1) * space)
    keys %= space
    keys = keys // width[1] << 32 | keys % width[1]
    links = [pack(keys[s:e], times[s:e]) if e > s else None for s, e in zip(bounds[:-1], bounds[1:])]
    return {"n_groups": groups_of.tolist(), "n_links": links_of.tolist(), "groups": groups, "links": links}


def align(docs: DataFrame, folder: str | None = None, byte_level_file: str = BYTE_LEVEL_FILE, piece_file: str = PIECE_FILE) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, links, slice`` for each row of ``docs`` (columns ``doc_id, text``).

    ``groups`` lists the token ids of every group as ``a1,a2|b1;a3|b2,b3``; ``n_links`` counts the pairs of tokens that
    share a group, and ``links`` packs them by id for ``rate``, ``slice`` being the documents it looks up together. Texts that
    are null or empty, or that a tokenizer changes (as where it joins white space), have no tokens: zeros, ``""`` and null.
    Repeated rows and null ids come back as they came; other columns are ignored. ``folder`` defaults to ``TOKENIZER_DIR``.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (byte_level_file, piece_file):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    shipped = docs.sparkSession.sparkContext.broadcast(files)
    schema = "doc_id {}, n_a long, n_b long, n_groups long, n_links long, groups string, links binary, slice long"

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _loaded(*shipped.value)
        slice_number, held = TaskContext.get().partitionId() << 32, 0

        def run(ids: list, tokens: list) -> pa.RecordBatch:
            columns = {"n_a": [len(a) for a, _ in tokens], "n_b": [len(b) for _, b in tokens]} | align_run(pair, tokens)
            arrays = [pa.array(ids, id_type), *[pa.array(columns[c], pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")],
                      pa.array(columns["groups"], pa.string()), pa.array(columns["links"], pa.binary()),
                      pa.array([slice_number] * len(ids), pa.int64())]
            return pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "slice"])

        for batch in batches:
            id_type = batch.schema.field(0).type
            ids, tokens, size = [], [], 0
            for doc_id, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                tokens.append(pair.encode(raw.as_py()))
                size += len(tokens[-1][0])
                if size >= RUN_TOKENS:
                    yield run(ids, tokens)
                    held += size
                    if held >= SLICE_LINKS:
                        slice_number, held = slice_number + 1, 0
                    ids, tokens, size = [], [], 0
            if ids:
                yield run(ids, tokens)
                held += size

    return docs.select("doc_id", F.col("text").cast("binary")) \
               .mapInArrow(aligned, schema.format(docs.schema["doc_id"].dataType.simpleString()))


def link_counts(found: DataFrame) -> DataFrame:
    """``a, b, documents, best`` from ``a, b, documents`` of several slices: in how many documents two tokens are linked, and
    whether no other counterpart of token ``a`` is linked in more."""
    counts = written(found.groupBy("a", "b").agg(F.sum("documents").alias("documents")), "links")
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    return counts.join(highest, "a").select("a", "b", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def rate(aligned: DataFrame) -> DataFrame:
    """The rows of ``aligned`` (from ``align``, perhaps with other columns) and how usual their links are in all of them.

    ``n_best`` counts the links to the counterpart that the token of the first tokenizer has in most documents, ties included;
    ``count_sum`` adds up the number of documents of every link. ``links`` and ``slice`` are dropped. Frequent links are
    counted once for each slice before they are shuffled, and only the counts that a slice needs come back to it.
    """
    rows = written(aligned, "alignments")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(number: int, held: list[np.ndarray]) -> pa.RecordBatch:
            keys, documents = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), number)), pa.array(keys >> 32), pa.array(keys & 0xFFFFFFFF),
                                               pa.array(documents.astype(np.int64))], ["slice", "a", "b", "documents"])

        current, held = None, []
        for batch in batches:
            for number, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                if number != current and held:
                    yield counted(current, held)
                    held = []
                current = number
                held.append(unpack(packed.as_py())[0])
        if held:
            yield counted(current, held)

    found = written(rows.where("links is not null").select("slice", "links").mapInArrow(spread, "slice long, a long, b long, documents long"),
                    "slice-links")
    looked_up = found.select("slice", "a", "b").join(link_counts(found.drop("slice")), ["a", "b"]) \
                     .select("slice", (F.shiftleft("a", 32) + F.col("b")).alias("link"), "documents", "best")
    kept = [c for c in rows.columns if c not in ("links", "slice")]
    schema = rows.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema

    def rated(texts: pa.Table, counts: pa.Table) -> pa.Table:
        link = counts["link"].to_numpy()
        order = np.argsort(link)
        link, documents = link[order], counts["documents"].to_numpy()[order]
        best = counts["best"].to_numpy()[order]
        n_best, count_sum = [], []
        for packed in texts["links"].to_pylist():
            keys, times = unpack(packed) if packed else (link[:0], documents[:0])
            at = np.searchsorted(link, keys)
            n_best.append(int(times[best[at]].sum()))
            count_sum.append(int((times * documents[at]).sum()))
        return texts.select(kept).append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))

    return rows.groupBy("slice").cogroup(looked_up.groupBy("slice")).applyInArrow(rated, schema)
