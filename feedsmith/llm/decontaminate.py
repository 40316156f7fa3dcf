"""Benchmark passages in training documents, found with spaced-seed hashes.

A seed is a mask laid over consecutive words: the words under its ones are hashed, the words
under its zeros are ignored. A passage in which single words were replaced therefore still shares
seeds with its source. Hashes of all test items are joined with those of every position of every document;
each hit fixes how document and item line up, and the words around it are compared one by one.

Test items are sent to the workers in blocks of bounded size, with one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from feedsmith.llm.text import row_key, written

# Ten equal words keep at least one whole seed when up to two others stand among them, wherever these are.
MASKS = ("10101111", "111010011", "11010101001", "11100110001")
# This many successive equal words make an overlap, with at most so many replaced ones among them.
MIN_WORDS = 10
MAX_REPLACED = 2
# Where an overlap ends, each replaced word costs as much as four equal ones earn.
MISMATCH_COST = 4
# Words of test items in one pass: about 8 bytes for a word and 16 for each of its seeds.
BLOCK_WORDS = 1_000_000

# Repetition is recognized if it comes back after at most this many words.
LONGEST_PERIOD = 16

_PUNCTUATION = bytes(32 if chr(i) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" or i < 32 else i for i in range(256))
_FILTER_BITS = 20
OVERLAPS = "array<struct<item_id: long, start: long, n_words: long, n_equal: long>>"


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words, without case and ASCII punctuation."""
    words = text.lower().encode().translate(_PUNCTUATION).split() if text else []
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The mask's hash at every position of a word sequence."""
    places = [i for i, c in enumerate(mask) if c == "1"]
    n = len(words) - len(mask) + 1
    out = np.full(max(n, 0), len(mask), np.uint64)
    for place in places if n > 0 else []:
        out = (out ^ words[place:place + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def at_run_edges(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The positions ``at`` without those inside a repetition, where the same seed stands as far before as after.

    Two repetitions of the same words line up at their ends; every other way to lay one over the other shows the same words
    again. So rows of equal words or numbers add a few alignments instead of one for each pair of positions.
    """
    padded = np.concatenate([np.zeros(LONGEST_PERIOD, np.uint64), hashes, np.zeros(LONGEST_PERIOD, np.uint64)])
    place, inside = at + LONGEST_PERIOD, np.zeros(len(at), bool)
    for period in range(1, LONGEST_PERIOD + 1):
        inside |= (padded[place - period] == hashes[at]) & (padded[place + period] == hashes[at])
    return at[~inside]


def best_overlap(same: np.ndarray) -> tuple[int, int, int]:
    """Start, end and equal words of the overlap, zeros if there is none.

    ``MIN_WORDS`` successive equal words with at most ``MAX_REPLACED`` others among them make an overlap. It reaches as far
    to both sides of them as equal words outweigh replaced ones; of several the one with the best balance is taken.
    """
    equal = np.flatnonzero(same)
    first, last = equal[:max(0, len(equal) - MIN_WORDS + 1)], equal[MIN_WORDS - 1:] + 1
    dense = last - first <= MIN_WORDS + MAX_REPLACED
    if not dense.any():
        return 0, 0, 0
    first, last = first[dense], last[dense]
    total = np.concatenate([[0], np.cumsum(np.where(same, 1, -MISMATCH_COST))])
    lowest = np.minimum.accumulate(total)
    highest = np.maximum.accumulate(total[::-1])[::-1]
    best = int(np.argmax(highest[last] - lowest[first]))
    first, last = int(first[best]), int(last[best])
    start = int(np.flatnonzero(total[:first + 1] == lowest[first])[-1])
    end = last + int(np.argmax(total[last:]))
    return start, end, int(same[start:end].sum())


class SeedTable:
    """Seeds of a block of test items, sorted by hash, with a bit filter before the search."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = items
        self.tables = []
        for mask in MASKS:
            found = [seeds(words, mask) for _, words in items]
            places = [at_run_edges(f, np.arange(len(f))) for f in found]
            hashes = np.concatenate([np.zeros(0, np.uint64), *[f[p] for f, p in zip(found, places)]])
            item = np.repeat(np.arange(len(items)), [len(p) for p in places])
            place = np.concatenate([np.zeros(0, np.int64), *places])
            order = np.argsort(hashes, kind="stable")
            passed = np.zeros(1 << _FILTER_BITS, bool)
            passed[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.tables.append((mask, hashes[order], item[order], place[order], passed))

    def overlaps(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Overlaps (item_id, first word, words, equal words) of a text, the best for each item."""
        words = word_hashes(text)
        lined_up = []
        for mask, hashes, item, place, passed in self.tables:
            mine = seeds(words, mask)
            at = np.flatnonzero(passed[mine >> np.uint64(64 - _FILTER_BITS)])
            left = np.searchsorted(hashes, mine[at], "left")
            at = at[hashes[np.minimum(left, len(hashes) - 1)] == mine[at]] if len(hashes) else at[:0]
            if len(at):
                at = at_run_edges(mine, at)
                left, right = np.searchsorted(hashes, mine[at], "left"), np.searchsorted(hashes, mine[at], "right")
                hits = right - left
                entry = np.repeat(left - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
                lined_up.append(np.stack([item[entry], np.repeat(at, hits) - place[entry]], 1))
        best: dict[int, tuple[int, int, int, int]] = {}
        for i, shift in np.unique(np.concatenate(lined_up), axis=0).tolist() if lined_up else []:
            item_id, test = self.items[i]
            first, last = max(0, shift), min(len(words), shift + len(test))
            start, end, equal = best_overlap(words[first:last] == test[first - shift:last - shift])
            if equal > best.get(item_id, (0, 0, 0, 0))[3]:
                best[item_id] = (item_id, first + start, end - start, equal)
        return sorted(best.values())


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Test items as word hashes, streamed to the driver in blocks of bounded size."""
    block, held = [], 0
    for row in benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        words = word_hashes(row.text)
        # long items are cut, with enough overlap that no reportable stretch is lost
        for at in range(0, max(1, len(words)), BLOCK_WORDS // 2):
            piece = words[at:at + BLOCK_WORDS // 2 + 4 * MIN_WORDS]
            if held and held + len(piece) > BLOCK_WORDS:
                yield block
                block, held = [], 0
            block.append((row.item_id, piece))
            held += len(piece)
    if block:
        yield block


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row ``doc_id, item_id, start, n_words, n_equal, text_key`` for each document and test item that overlap.

    ``docs`` needs the columns ``doc_id, text``, ``benchmark`` the columns ``item_id, text``. An overlap is a stretch in
    which document and item agree word by word, but for replaced words, with ``MIN_WORDS`` successive equal ones that have at
    most ``MAX_REPLACED`` others among them; the best stretch for each item is given with its first word in the document. Null and short texts have none, and neither has any
    document when there are no test items. Items shorter than ``MIN_WORDS`` can't be told from chance and match nothing.
    An item of over half a block is searched in pieces, each with a row of its own.
    """
    texts = docs.select("doc_id", "text", row_key("text").alias("text_key"))

    def matches(block: list[tuple[int, np.ndarray]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        @pandas_udf(OVERLAPS)
        def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            table = SeedTable(shared.value)
            for batch in batches:
                yield pd.Series([[dict(zip(("item_id", "start", "n_words", "n_equal"), o)) for o in table.overlaps(t)]
                                 for t in batch], dtype=object)

        return texts.select("doc_id", F.inline(search("text")), "text_key")

    # each block has tasks of its own, so that a worker holds one at a time
    passes = [matches(block) for block in _blocks(benchmark)] or [matches([])]
    return reduce(DataFrame.union, passes)


def without_test_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that overlap with no test item, unchanged."""
    found = written(contaminated(docs, benchmark).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct(),
                    "contaminated")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_key"]), "left_anti")
