"""Each operator against a brute-force version of its rule, on small rows made up for the test."""

import random
from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pytest
import xxhash

from feedsmith.llm import decontaminate, language_id, line_dedup, mixing, ngram_lm, simhash, surrogates
from feedsmith.llm.text import lower_words
from pyspark.sql import functions as F

ODD = [(None, None), (7, None), (8, ""), (9, " \t\n"), (10, "one"), (10, "one"), (11, "x" * 200_000), (12, "a b " * 50_000)]


@pytest.fixture(scope="module")
def documents(spark):
    """Builds a documents table from (doc_id, text, lang, source) rows, short ones padded with null."""
    def build(rows):
        return spark.createDataFrame([(tuple(r) + (None,) * 4)[:4] for r in rows],
                                     "doc_id long, text string, lang string, source string")
    return build


def words(rng, n, pool=400):
    return " ".join(f"w{rng.randrange(pool)}" for _ in range(n))


def simple_fingerprint(text):
    tokens = [t for t in "".join(c.lower() if c.isascii() else c for c in text or "").split() if t]
    parts = [" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_all_pairs(documents):
    rng = random.Random(1)
    rows = [(i, words(rng, 60)) for i in range(0, 120, 2)]
    rows += [(i + 1, text.replace("w1", "W1") if i % 3 else text + " end") for i, text in rows[:40]] + ODD
    got = simhash.near_duplicates(documents(rows)).collect()
    assert len(got) == len(rows)
    prints = [int(r.fingerprint, 16) for r in got]
    assert Counter(prints) == Counter(simple_fingerprint(t) for _, t in rows)
    group = list(range(len(got)))
    for i in range(len(got)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = defaultdict(list)
    for g, r in zip(group, got):
        smallest[g] += [r.doc_id] if r.doc_id is not None else []
    assert [r.component_id for r in got] == [min(smallest[g], default=None) for g in group]


def test_crowded_cells_lose_no_link():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 1, dtype=np.uint64)
    flips = np.array([[1 << a | 1 << b for a, b in rng.integers(0, 40, (400, 2))]], np.uint64)[0]
    prints = np.unique(base ^ flips)
    for bits in (1, 2, 3):
        nodes, label = simhash.link_cells(np.zeros(len(prints), np.uint64), prints, bits)
        root = dict(zip(nodes.tolist(), label.tolist()))
        near = np.bitwise_count(prints[:, None] ^ prints[None]) <= bits
        a, b = np.nonzero(near)
        assert all(root.get(x, x) == root.get(y, y) for x, y in zip(prints[a].tolist(), prints[b].tolist()))


def test_one_of_each_group_stays(documents):
    rng = random.Random(3)
    text = words(rng, 80)
    kept = simhash.keep_one(documents([(5, text, "en"), (3, text), (3, text), (4, words(rng, 80)), (None, "alone here"), (6, None), (2, "")]))
    assert kept.columns == ["doc_id", "text", "lang", "source"]
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "4", "None"]


def test_common_lines_go_and_runs_merge(spark, documents, tmp_dir):
    rows = [(i, f"Shared line \n own {i}\n\nshared LINE") for i in range(12)] + [(i + 20, "rare\nown") for i in range(9)] + ODD
    got = {(r.doc_id, r.text): r for r in line_dedup.drop_common_lines(documents(rows)).collect()}
    assert got[3, " own 3\n"].n_dropped == 2 and got[3, " own 3\n"].n_lines == 4
    assert got[20, "rare\nown"].n_dropped == 0 and got[7, None].n_lines == 1 and got[8, ""].n_lines == 1
    runs = line_dedup.LineRuns(spark, f"{tmp_dir}/runs", fanout=2)
    for batch in range(5):
        last = line_dedup.drop_common_lines(documents([(batch * 10 + i, f"again\nown {batch} {i}") for i in range(2)]), 10, runs).collect()
    assert {r.text for r in last} == {"own 4 0", "own 4 1"}
    assert runs.runs() == [(2, 0, 3), (0, 4, 4)]


def test_benchmark_passages_with_replaced_words(spark, documents, monkeypatch):
    rng = random.Random(4)
    items = [(i, words(rng, 30, 5000)) for i in range(20)] + [(99, None), (98, "too short")]
    clean = [(100 + i, words(rng, 300, 5000)) for i in range(30)]
    planted = []
    for i, text in items[:20]:
        part = text.upper().split()
        part[11] = part[19] = "other"
        planted.append((i, words(rng, 100, 5000) + ", " + " ".join(part) + ". " + words(rng, 50, 5000)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(clean + planted + ODD)
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, benchmark).collect()} == {(i, i) for i in range(20)}
    assert decontaminate.without_test_items(docs, benchmark).count() == len(clean) + len(ODD)
    assert decontaminate.contaminated(docs, benchmark.limit(0)).count() == 0
    found = sorted(decontaminate.contaminated(docs, benchmark).collect())
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 150)      # several passes over the documents
    assert sorted(decontaminate.contaminated(docs, benchmark).collect()) == found


def test_short_passage_beside_a_longer_run_is_found(spark, documents):
    # 9 equal words, 3 replaced, then 12 equal ones with one replaced among them
    item = [f"w{i}" for i in range(25)]
    text = [f"x{i}" if i in (9, 10, 11, 18) else w for i, w in enumerate(item)]
    sparse = [f"x{i}" if i % 4 == 3 else w for i, w in enumerate(item)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = decontaminate.contaminated(documents([(5, "a b " + " ".join(text)), (6, " ".join(sparse))]), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.start, r.n_words, r.n_equal) for r in got] == [(5, 1, 14, 13, 12)]


def test_every_dense_passage_holds_a_seed():
    n = decontaminate.MIN_WORDS + decontaminate.MAX_REPLACED
    for a in range(n):
        for b in range(a, n):
            kept = [i not in (a, b) for i in range(n if a != b else n - 1)]
            assert any(all(kept[at + i] for i, c in enumerate(mask) if c == "1")
                       for mask in decontaminate.MASKS for at in range(len(kept) - len(mask) + 1)), (a, b)


def test_repeated_words_are_searched_once(spark, documents):
    rng = random.Random(12)
    table = [f"{i % 3} {i % 2}" for i in range(300)]
    items = [(1, "zero " * 1000), (2, " ".join(table)), (3, "row one " + "0 " * 30 + "sum " + words(rng, 8, 9000))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(1, "zero " * 1_000_000), (2, "start " + " ".join(table * 50)), (3, "x " * 9 + items[2][1]), (4, "0 " * 200), (5, words(rng, 500) + " zero" * 9)]
    got = {(r.doc_id, r.item_id): r.n_equal for r in decontaminate.contaminated(documents(rows), benchmark).collect()}
    assert got == {(1, 1): 1000, (2, 2): 600, (3, 3): 41, (4, 3): 30}


def test_mix_meets_targets_and_repeats(documents):
    rng = random.Random(5)
    rows = [(i, words(rng, 400), None, source) for source, n in (("a", 40), ("b", 200), (None, 60), ("é", 5)) for i in range(n)]
    docs = documents(rows + ODD)
    got = mixing.Mix(docs).shares().collect()
    assert len(got) == len(rows) + len(ODD) and all(r.taken <= 2 * r["size"] for r in got)
    taken, target, size = Counter(), {}, {}
    for r in got:
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
    total = 1.5 * sum(size.values())
    weights, open_ = {"a": 3, "b": 1, "é": 2, None: 3}, set(size)
    expected = {}
    while True:
        rest = total - sum(expected.values())
        over = [s for s in open_ if rest * weights[s] / sum(weights[o] for o in open_) > 2 * size[s]]
        if not over:
            break
        expected |= {s: 2 * size[s] for s in over}
        open_ -= set(over)
    expected |= {s: rest * weights[s] / sum(weights[o] for o in open_) for s in open_}
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 256 for s in target)
    again = mixing.Mix(docs.repartition(3)).shares().collect()
    assert Counter((r.doc_id, r.taken) for r in again) == Counter((r.doc_id, r.taken) for r in got)


def test_slots_hold_the_text_of_the_mix(documents, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 16)
    texts = {(s, i): "\n".join(f"{s}{i}_{n}" for n in range(50 + 7 * i)) for s in "ab" for i in range(30)}
    mix = mixing.Mix(documents([(i, t, None, s) for (s, i), t in texts.items()] + ODD[:6]), block_words=20)
    slots = mix.slots().collect()
    places = sorted(r.shard * 16 + r.slot for r in slots)
    assert places == list(range(len(slots))) and len(slots) == mix.sources.first().all_slots
    assert all(len(r.text.split()) == sum(p.n_words for p in r.parts) <= 20 for r in slots)
    assert len({r.source for r in slots if r.shard == 0}) > 1
    words = Counter(w for r in slots for w in r.text.split())
    taken = {(r.source, r.doc_id): r.taken for r in mix.shares().collect()}
    for key, text in texts.items():
        assert taken[key] == sum(words[w] for w in text.split()) and all(words[w] <= 2 for w in text.split())
    assert any("\n" in r.text for r in slots)


def test_index_permutation_is_one_to_one():
    for n in (1, 2, 5, 100, 1025):
        placed = mixing.permute(np.arange(n), np.full(n, n), np.full(n, 77))
        assert sorted(placed.tolist()) == list(range(n))
        assert mixing.permute(placed, np.full(n, n), np.full(n, 77), back=True).tolist() == list(range(n))


def test_forward_pass_sums_all_segmentations():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "▁ab", "aba"]
    logp = np.log(np.linspace(0.05, 0.2, len(pieces)))[:, None]
    segmenter = language_id.Segmenter(pieces, logp)
    chance = dict(zip(pieces, np.exp(logp[:, 0])))

    def total(word):
        return 1.0 if not word else sum(chance.get(word[:n], 0) * total(word[n:]) for n in range(1, len(word) + 1))

    tried = ["a", "ab", "abab", "bbaaba"]
    assert np.exp(segmenter.score(tried)[:, 0]) == pytest.approx([total("▁" + w) for w in tried])


def test_languages_are_told_apart(documents):
    rng = random.Random(6)
    pools = {"en": "the house with water and of light other".split(), "de": "das haus mit wasser und von licht andere".split()}
    rows = [(i, " ".join(rng.choices(pools[lang], k=30)), lang) for i, lang in enumerate(["en", "de"] * 30)]
    model = language_id.train(documents(rows[:40] + [(99, None, "fr"), (98, "no label")]))
    got = language_id.identify(documents(rows[40:] + [(90, "12 - 34"), (91, None), (92, "Ж" * 50), (93, "½ ² Ⅷ")]), model).collect()
    assert all(r.lang_pred == r.lang and r.fits for r in got if r.lang)
    assert [(r.lang_pred, r.fits) for r in got if r.doc_id in (90, 91, 93)] == [("und", False)] * 3
    assert not [r for r in got if r.doc_id == 92][0].fits
    nothing = language_id.identify(documents([(1, "text")]), language_id.train(documents([])))
    assert nothing.first().lang_pred == "und"


@pytest.mark.parametrize("order", [2, 3, 4])
def test_kneser_ney_matches_its_formula(documents, order):
    texts = ["a b a c d", "a b b a", "c c a b", "e a b d d a f", "a b a b a b a b x y z a", "a b a c d", None]
    model = ngram_lm.train(documents(list(enumerate(texts))), order)
    padding = ["<s>"] * (order - 1)
    counts = {order: Counter(tuple(w[i:i + order]) for t in texts for w in [[*padding, *(t or "").split(), "</s>"]]
                             for i in range(len(w) - order + 1))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])
    taken = {n: ngram_lm.discounts(*[sum(c == i for c in grams.values()) for i in (1, 2, 3, 4)]) for n, grams in counts.items()}

    def p(gram):
        n = len(gram)
        grams, d = counts[n], taken[n]
        after = {g: c for g, c in grams.items() if g[:-1] == gram[:-1]}
        lower = p(gram[1:]) if n > 1 else 1 / (len(grams) + 1)
        if not after:
            return lower
        left = sum(d[min(3, c)] for c in after.values())
        return (grams[gram] - d[min(3, grams[gram])] + left * lower) / sum(after.values())

    def expected(text):
        w = [*padding, *text.split(), "</s>"]
        return sum(np.log10(p(tuple(w[i:i + order]))) for i in range(len(w) - order + 1))

    vocabulary = {w for (w,) in counts[1]}
    assert sum(p(("a", "b", "a", w)[-order:]) for w in vocabulary | {"new"}) == pytest.approx(1)
    tried = "a b new d a b a c"
    got = {r.doc_id: r for r in ngram_lm.score(documents([(1, tried), (2, None), (3, "")]), model).collect()}
    assert got[1].score == pytest.approx(expected(tried)) and (got[1].n_tokens, got[1].n_known) == (9, 8)
    assert got[2].score == got[3].score == pytest.approx(expected(""))
    assert ngram_lm.score(documents([(1, "a")]), ngram_lm.train(documents([]), order)).first().score is None


def test_ngrams_of_a_frequent_word_are_spread(documents, monkeypatch):
    docs = documents([(i, " ".join(f"the w{i}_{n}" for n in range(100))) for i in range(40)])
    whole = [r.score for r in ngram_lm.score(docs, ngram_lm.train(docs)).orderBy("doc_id").collect()]
    monkeypatch.setattr(ngram_lm, "SHARD_BYTES", 4000)
    model = ngram_lm.train(docs)
    pairs = ngram_lm.HashArrays(model.folder, "2-grams", model.bits, 5)
    sizes = [len(pairs.shard(n)[1]) for n in range(1 << model.bits)]
    assert len(sizes) > 8 and max(sizes) < 2 * sum(sizes) / len(sizes)
    assert [r.score for r in ngram_lm.score(docs, model).orderBy("doc_id").collect()] == pytest.approx(whole)


def test_shards_may_share_files(tmp_path, monkeypatch):
    monkeypatch.setattr(ngram_lm, "FILE_BITS", 2)
    rng = np.random.default_rng(8)
    hashes = np.unique(rng.integers(0, 1 << 64, 5000, np.uint64, endpoint=False))
    values = rng.integers(1, 9, (2, len(hashes))).astype(np.uint64)
    out = ngram_lm.ArrayWriter(tmp_path, "grams", 4)
    for shard in range(0, 16, 3):
        mine = hashes >> np.uint64(60) == shard
        out.add(shard, hashes[mine], list(values[:, mine]))
    out.close()
    stored = (hashes >> np.uint64(60)) % np.uint64(3) == 0
    got = ngram_lm.HashArrays(tmp_path, "grams", 4, 2).find(np.concatenate([hashes, hashes + np.uint64(1)]))
    assert len(list(tmp_path.iterdir())) == 4
    assert (got[:len(hashes)] == np.where(stored, values, 0).T).all() and not got[len(hashes):].any()


def test_packed_columns_come_back():
    columns = [np.array([0, 3, 3, 1 << 63], np.uint64), np.array([5, 0, 1 << 40, 7], np.uint64)]
    for n in range(5):
        some = [c[:n] for c in columns]
        assert (ngram_lm.unpack(ngram_lm.pack(some), 2) == np.stack(some)).all()


def test_tokens_are_hashed_as_split(monkeypatch):
    words = ["A", "a\0", "\0", "É", "é", "\x1f", "\xa0", "\u2003", *["x" * n for n in range(1, 33)], *["x" * n + "y" for n in range(1, 32)]]
    texts = [" ".join(words), None, "", " \t\n\x0b\x0c\r", "\nX  xY\x0b" + "\r".join(words[::-1]), "a"]
    digest = ngram_lm.xxhash.xxh3_64_intdigest
    hashed = []
    monkeypatch.setattr(ngram_lm.xxhash, "xxh3_64_intdigest", lambda word: hashed.append(word) or digest(word))
    for long in ([], ["z" * 33 + " " + "Z" * 33 + " " + "z" * 5000]):
        tokens, starts = ngram_lm.token_hashes(texts + long)
        expected = [["<s>", *lower_words(t), "</s>"] for t in texts + long]
        assert starts.tolist() == np.cumsum([0, *map(len, expected[:-1])]).tolist()
        pairs = set(zip(chain.from_iterable(expected), tokens.tolist(), strict=True))
        assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})
        # a call for each word would take most of the time
        assert hashed == lower_words(" ".join(long))


def test_numbers_are_put_in_order():
    rng = np.random.default_rng(3)
    close = np.uint64(1 << 63) + rng.integers(0, 40, 500).astype(np.uint64)
    for numbers in (close, close % np.uint64(7), rng.integers(0, 1 << 64, 500, np.uint64, endpoint=False), close[:1], close[:0]):
        assert (ngram_lm.ascending(numbers) == np.argsort(numbers, kind="stable")).all()


def test_surrogates_keep_type_and_identity(documents):
    # people, numbers and addresses are made up for the test
    text = "Write Anna.Lee@mail.example.com or anna.lee@mail.example.com, Mrs Lee at 10.20.30.40, +49 (301) 555-1234. Card 4111 1111 1111 1111."
    rows = [(1, text), (2, "Frau Lee and Herr Иванов"), (3, "nothing private here, 12 of 345"), *ODD[:6]]
    got = {r.doc_id: r for r in surrogates.pseudonymize(documents(rows), b"test key").collect()}
    parts = [(e.kind, got[1].text[e.start:e.end]) for e in got[1].entities]
    assert [k for k, _ in parts] == ["mail", "mail", "female", "address", "phone", "card"]
    assert parts[0] == parts[1] and parts[0][1].endswith(".com") and parts[4][1].startswith("+49 (")
    assert not any(x in got[1].text.lower() for x in ("lee", "10.20.30.40", "555-1234", "4111"))
    card = parts[5][1].replace(" ", "")
    assert surrogates._luhn(card[:-1]) == int(card[-1])
    assert parts[2][1] in got[2].text and got[3].text == rows[2][1] and got[7].text is None


def test_whole_names_and_bare_mentions_are_replaced(documents):
    # people are made up for the test
    rows = [(1, "Mrs Anna Smith came. Later Smith said: SMITH is here, I am Anna"), (2, "Mr John Paul Jones"), (3, "Dr Jane Roe met Prof. J. R. Poe-Lee. Roe left"),
            (4, "Herr Dr. Otto von Berg. Frau Berg"), (5, "Smith and Anna, no title"), (6, "señora María de la Cruz; Cruz y M. O'Neil")]
    got = {r.doc_id: r for r in surrogates.pseudonymize(documents(rows), b"test key").collect()}
    parts = {i: [r.text[e.start:e.end] for e in r.entities] for i, r in got.items()}
    kinds = {i: [e.kind for e in r.entities] for i, r in got.items()}
    anna, smith = parts[1][:2]
    assert got[1].text == f"Mrs {anna} {smith} came. Later {smith} said: {smith.upper()} is here, I am {anna}"
    assert len(parts[2]) == 3 and got[2].text == "Mr " + " ".join(parts[2])
    jane, roe, j, r, poe, lee, _ = parts[3]
    assert got[3].text == f"Dr {jane} {roe} met Prof. {j} {r} {poe}-{lee}. {roe} left"
    assert kinds[4] == ["male", "male", "female"] and " von " in got[4].text
    assert got[5].text == rows[4][1]
    assert got[6].text == "señora {} de la {}; {} y M. O'{}".format(*parts[6]) and parts[6][1] == parts[6][2]


def test_colliding_surrogates_are_drawn_again(spark):
    names = [(f"{a}{b}@x.org", "mail") for a in "abcdefghij" for b in range(1, 10)]
    found = spark.createDataFrame(names, "entity string, kind string")
    again = {(r.entity, r.kind): r.attempt for r in surrogates.settle(found, b"k").collect()}
    drawn = {surrogates.surrogate(e, k, b"k", again.get((e, k), 0)) for e, k in names}
    assert again and len(drawn) == len(names) and not drawn & {e for e, _ in names}


def test_full_formats_grow(spark):
    # all 81 addresses of this form are taken, so no surrogate of the same length is free
    names = [(f"{a}@{b}.co", "mail") for a in range(1, 10) for b in range(1, 10)]
    again = {r.entity: r.attempt for r in surrogates.settle(spark.createDataFrame(names, "entity string, kind string"), b"k").collect()}
    drawn = {surrogates.surrogate(e, k, b"k", again[e]) for e, k in names}
    assert len(drawn) == 81 and not drawn & {e for e, _ in names} and all(d.endswith(".co") for d in drawn)


def test_empty_tables_give_empty_results(spark, documents):
    none = documents([]).withColumn("fp", F.lit(1)).withColumn("n_lines", F.lit(1))
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert simhash.near_duplicates(none).count() == simhash.keep_one(none).count() == 0
    assert line_dedup.drop_common_lines(none).count() == mixing.Mix(none).shares().count() == 0
    assert decontaminate.without_test_items(none, benchmark).count() == surrogates.pseudonymize(none, b"k").count() == 0


def test_columns_of_any_name_are_kept(documents):
    docs = documents([(1, "one two three"), (2, "four")]).withColumn("_id", F.lit("x")).withColumn("_key", F.lit("y"))
    benchmark = docs.select(F.col("doc_id").alias("item_id"), "text")
    for kept in (simhash.keep_one(docs), line_dedup.drop_common_lines(docs), decontaminate.without_test_items(docs, benchmark)):
        assert [(r["_id"], r["_key"]) for r in kept.collect()] == [("x", "y")] * 2


def test_language_model_keeps_columns_and_needs_its_folder(spark):
    docs = spark.createDataFrame([(1, "a b a", "x", "y"), (2, None, None, "z")], "doc_id long, text string, found string, _found string")
    model = ngram_lm.train(docs)
    got = ngram_lm.score(docs, model).orderBy("doc_id").collect()
    assert [(r["found"], r["_found"], r.n_tokens) for r in got] == [("x", "y", 4), (None, "z", 1)]
    untrained = ngram_lm.score(docs, ngram_lm.train(docs.limit(0))).first()
    assert (untrained.base_score, untrained.score) == (0.0, None)
    model.folder += "-elsewhere"
    with pytest.raises(Exception, match="does not see the model's folder"):
        ngram_lm.score(docs, model).collect()
