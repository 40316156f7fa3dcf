"""Every corpus job on whole tables, against a plain-Python statement of what it returns. Rows that a test builds are made up for it."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from feedsmith.llm import jobs

SPACES = " \t\n\x0b\x0c\r"


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def split(text):
    return [w for w in re.split(f"[{SPACES}]+", text or "") if w]


@pytest.fixture(scope="module")
def rows():
    """Documents with families of near copies, repeated rows, and null, empty, wordless and very long texts."""
    rng = random.Random(11)
    out = []
    for family in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice((6, 30, 90, 150)))]
        for _ in range(rng.choice((1, 2, 9, 14))):
            share = rng.choice((0, 0.01, 0.03, 0.06))
            text = [f"x{rng.randrange(10**6)}" if rng.random() < share else w for w in base]
            out.append((len(out), " ".join(text).title() if rng.random() < 0.3 else " ".join(text), rng.choice(("en", "de", None)), rng.choice(("a", "b", None))))
    texts = [None, "", " \t\n ", "one", "One", "a b c", "A\nB c", "é über İ straße 日本語 x9", "shared line\nown " * 12, "y" * 30_000, "a b " * 20_000,
             "<|endoftext|> and <s> are text", "tab\tand  two spaces \r\n end ", "　wide space", "ünïcode-words, half/half"]
    out += [(500 + i, text, "en", "a") for i, text in enumerate(texts)]
    return out + [out[3], out[3]]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for name in ("_text_key", "_found", "_key", "text_key", "weight", "slice"):       # names that operators might use themselves
        docs = docs.withColumn(name, docs["lang"])
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, rows[0][1]), (2, rows[20][1]), (3, None), (4, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_components_of_overlapping_documents(spark, rows, folder):
    def shingles(text):
        words = split(lowered(text))
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(text) for _, text, *_ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    expected = sorted((r[0], len(s), smallest[g] if s else r[0], r[0] == smallest[g] or not s) for r, s, g in zip(rows, sets, group))
    assert sorted(tuple(r) for r in jobs.overlapping_documents(spark, folder).collect()) == expected
    assert len({e[2] for e in expected}) < len(rows) - 20


def test_aligned_tokens_and_their_counts(spark, rows, folder):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def cut(text):
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts = [[bytes(letters[c] for c in first.id_to_token(i)) for i in a],
                 [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]]
        if not text or any(b"".join(p) != b" " + text.encode() for p in parts):
            return [], [], []
        groups, at, sizes = [([], [])], [0, 0], [0, 0]
        while at[0] < len(a) or at[1] < len(b):
            side = 0 if sizes[0] <= sizes[1] else 1
            if sizes[0] == sizes[1] and sizes[0]:
                groups.append(([], []))
            groups[-1][side].append((a, b)[side][at[side]])
            sizes[side] += len(parts[side][at[side]])
            at[side] += 1
        return a, b, groups

    cuts = [cut(text) for _, text, *_ in rows]
    links = [Counter((x, y) for xs, ys in groups for x in xs for y in ys) for *_, groups in cuts]
    held = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    expected = []
    for (doc_id, *_), (a, b, groups), found in zip(rows, cuts, links):
        spelled = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        expected.append((doc_id, len(a), len(b), len(groups), sum(found.values()), sum(n for p, n in found.items() if held[p] == best[p[0]]),
                         sum(n * held[p] for p, n in found.items()), hashlib.sha256(spelled.encode()).hexdigest() if spelled else ""))
    assert sorted(tuple(r) for r in jobs.aligned_tokens(spark, folder).collect()) == sorted(expected)


def test_documents_drawn_for_the_benchmark(spark, rows, folder):
    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered(text))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    found = [features(text) for _, text, *_ in rows]
    source = Counter(b for _, f in found for b in f)
    target = Counter(b for text in (rows[0][1], rows[20][1]) for b in features(text)[1])
    s_all, t_all = source.total(), target.total()

    def gain(b):
        return math.floor(1000 * math.log((target[b] + 1) * (s_all + 10_000) / ((source[b] + 1) * (t_all + 10_000))))

    scored = []
    for (doc_id, *_), (n_words, f) in zip(rows, found):
        weight = sum(n * gain(b) for b, n in Counter(f).items())
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words))
    able = sorted((r for r in scored if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(able[:5 * len(able) // 100])}
    got = jobs.documents_like_benchmark(spark, folder).collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(r[:4] for r in scored)
    assert {r.doc_id: r.rank for r in got if r.rank} == ranks and len(ranks) == 2


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_perplexity_counts_match_plain_python(spark, folder, request):
    tables = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()

    def tokens(text):
        return [*(text or "").encode().lower().split(), None]       # None is the text's end

    def held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    counts = Counter(t for r in rows if not held_out(r.doc_id) for t in tokens(r.text))
    total = sum(counts.values())
    expected = sorted((str(r.doc_id), held_out(r.doc_id), len(t), sum(w in counts for w in t), total,
                       round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t), 4))
                      for r in rows for t in [tokens(r.text)])
    got = jobs.document_perplexity(spark, tables).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == expected
    # words in their context are easier to guess than words alone
    assert sum(r.score for r in got if r.held_out) > sum(r.base_score for r in got if r.held_out)
