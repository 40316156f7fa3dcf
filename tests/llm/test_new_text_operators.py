"""Token alignment, MinHash and importance resampling on odd input. All rows are made up for the test."""

import random

import numpy as np
import pytest

from feedsmith.llm import importance, minhash, token_alignment
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, extra string"


def test_empty_tables_and_null_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert minhash.near_duplicates(none).count() == importance.resample(none, none).count() == 0
    assert token_alignment.rate(token_alignment.align(none)).count() == 0
    odd = spark.createDataFrame([(None, None, "x"), (None, "a b c d e", "x"), (4, "a b c d e", "y"), (None, "alone " * 30, "z")], SCHEMA)
    groups = {(r.doc_id, r.n_shingles): (r.component_id, r.kept) for r in minhash.near_duplicates(odd).collect()}
    assert groups == {(None, 0): (None, False), (None, 2): (4, False), (4, 2): (4, True), (None, 1): (None, False)}
    assert importance.weigh(odd, odd).count() == token_alignment.rate(token_alignment.align(odd)).count() == 4


def test_shared_cuts_are_all_common_ends():
    rng = np.random.default_rng(3)
    for size in (1, 2, 3, 10, 400):
        for spread in (2, 5, 50):
            a, b = (np.unique(np.append(rng.integers(1, size * spread, size), size * spread)) for _ in "ab")
            assert a[token_alignment.shared_cuts(a, b)].tolist() == np.intersect1d(a, b).tolist()


def test_links_come_back_from_their_packing():
    keys = np.array([3, 1 << 40, (1 << 40) + 1])
    assert [x.tolist() for x in token_alignment.unpack(token_alignment.pack(keys, np.array([1, 2, 70000])))] == [keys.tolist(), [1, 2, 70000]]


def test_long_texts_are_cut_without_a_trace(monkeypatch):
    text = "one two, three  four\tfive (six) seven é è 12 13 " * 9
    assert " ".join(token_alignment.text_parts(text, 10)) == text
    whole = [x.tolist() for _, x in importance.feature_buckets(text.encode())]
    monkeypatch.setattr(importance, "PART_BYTES", 16)
    parts = [x.tolist() for _, x in importance.feature_buckets(text.encode())]
    assert len(parts) > 10 and sorted(b for p in parts for b in p) == sorted(whole[0])


def test_signatures_estimate_the_overlap():
    rng = random.Random(4)
    for size in (5, 60, 3000):
        agree = []
        for _ in range(40):
            words = [str(rng.random()) for _ in range(size * 10 // 9)]
            a, b = (minhash.shingle_hashes(" ".join(w), 1) for w in (words[:size], words[-size:]))
            agree.append((minhash.signature(a) == minhash.signature(b)).mean())
        shared = 2 * size - len(words)
        assert np.mean(agree) == pytest.approx(shared / len(words), abs=0.04)


def test_partners_that_no_centre_shows_are_found(spark):
    # sets 1 and 2 overlap, but share a bucket with 0, which overlaps neither
    rng = random.Random(5)
    common, two = ([str(rng.random()) for _ in range(n)] for n in (700, 290))
    sets = [(i, minhash.shingle_hashes(" ".join(w), 1)) for i, w in enumerate([common + [str(rng.random()) for _ in range(290)], common + two, common + two[:250]])]
    rows = [(i, h.view(np.int64).tolist(), bytearray(minhash.signature(h).astype(np.uint8).tobytes())) for i, h in sets]
    table = spark.createDataFrame(rows, "set_id long, hashes array<long>, signature binary")
    members = spark.createDataFrame([(7, i) for i in range(3)], "bucket long, set_id long")
    apart = spark.createDataFrame([], "node long, label long")
    for block in (1, 2, 2048):
        assert [sorted(r) for r in minhash.missed_links(members, apart, table, 80, block).collect()] == [[1, 2]]
    assert minhash.missed_links(members, spark.createDataFrame([(1, 0), (2, 0)], "node long, label long"), table, 80).count() == 0


def test_a_family_is_connected_by_few_links():
    rng = random.Random(6)
    words = [str(rng.random()) for _ in range(200)]
    hashes = [minhash.shingle_hashes(" ".join(w if rng.random() > 0.04 else str(rng.random()) for w in words), 1) for _ in range(150)]
    signatures = np.stack([minhash.signature(h).astype(np.uint8) for h in hashes])
    links = list(minhash.confirmed_links(np.arange(150), signatures, hashes, 80))
    near = {(i, j) for i in range(150) for j in range(i) if 5 * len(x := np.intersect1d(hashes[i], hashes[j])) >= 4 * (len(hashes[i]) + len(hashes[j]) - len(x))}
    assert len(near) > 5000 and set(links) <= near | {(j, i) for i, j in near} and len(links) == 149


def test_resampling_returns_whole_documents(spark):
    docs = spark.createDataFrame([(i, ("apple pie " if i % 10 == 0 else f"iron bolt {i} ") * 15, str(i)) for i in range(200)], SCHEMA) \
                .withColumn("score", F.lit("mine")).withColumn("rank", F.lit("own"))
    drawn = importance.resample(docs, spark.createDataFrame([("apple pie apple pie",)], "text string"), percent=10)
    assert drawn.columns == docs.columns
    assert sorted(r.doc_id for r in drawn.collect()) == list(range(0, 200, 10))
