"""URL rules, secrets and nearest neighbours on rows made up for the test."""

import hashlib
import re

import numpy as np

from feedsmith.llm import neighbours, secret_scan, url_rules


def test_url_verdicts(spark):
    urls = ["https://A.Example.com/en/x?q#f", "http://www.example.com/en/1", "http://b.org", None, "no scheme", "http://x.net/es/2",
            "http://x.net/ese", "http://ne.xnet/es/1", "http://other.com?x=1"]
    urls += [f"http://h{i}.net/fr/{i}" for i in range(30)] + ["http://z.org/fr/9"] + [f"http://c{i}.com/de/{i}" for i in range(30)] + ["http://z.org/de/1"]
    got = url_rules.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    by = {r.page_id: r for r in got}
    assert len(got) == len(urls)
    assert (by[0].host, by[0].path, by[0].rule, by[0].verdict) == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert (by[1].rule, by[1].verdict) == ("www.example.com/en/", "allow")
    assert [(by[i].host, by[i].path, by[i].rule) for i in (3, 4)] == [("", "", None)] * 2
    assert [by[i].rule for i in (5, 6, 7, 8)] == ["net/es/", None, None, None]
    assert by[len(urls) - 32].verdict == "block" and by[len(urls) - 1].verdict == "allow"
    assert url_rules.judge(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_secrets_match_plain_search(spark):
    # keys and passwords are made up for the test
    opaque = "Zx9" + "aB3dE6gH9j" * 3
    texts = ["é token = abcdef1, PASSWORD: 'short' password='long-enough' secret=token: abcdefg", "AKIA" + "A1" * 10 + " AKIAB ", "0" * 24 + "a" * 5 + " " + "f" * 23,
             f"login: worker7 then {opaque}", f"{opaque} alone", "see https://x.example/a", "", None, "token=" + "ab12" * 9000]
    got = {r.doc_id: r for r in secret_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
           .select("doc_id", secret_scan.listed(secret_scan.F.col("strong")).alias("strong"),
                   secret_scan.listed(secret_scan.F.col("linked")).alias("linked")).collect()}
    patterns = [r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "AKIA[A-Z0-9]+", "[0-9a-f]+"]
    for i, text in enumerate(texts):
        found = [(m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text or "")
                 if len(m[2 if k == 0 else 0]) >= (6, 20, 24)[k]]
        assert got[i].strong == ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found)), i
    assert got[3].linked == f"identifier:0:14,key:20:{20 + len(opaque)}"
    assert got[4].linked == got[5].linked == ""
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")


def test_long_secrets_link_parts_at_both_ends(spark):
    # the tokens are made up for the test
    texts = {n: f"{'-' * 7} {'Zx9' + 'a' * (n - 3)} https://x.example/a" for n in (250, 450, 1000)}
    texts[1] = f"login: worker7 {'Zx9' + 'a' * 997} {'b ' * 120} login: worker8"
    got = {r.doc_id: r.linked for r in secret_scan.scan(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
           .select("doc_id", secret_scan.listed(secret_scan.F.col("linked")).alias("linked")).collect()}
    for n in (250, 450, 1000):
        assert got[n] == f"key:8:{8 + n},endpoint:{9 + n}:{28 + n}"
    assert got[1] == "identifier:0:14,key:15:1015"


def test_no_text_completes_itself(spark):
    # the address and the account id are made up for the test
    texts = ["https://example.com/blog/2024/How-To-Bake-Good-Bread-At-Home", "AKIA" + "Q7ab" * 12]
    found = secret_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.linked for r in found.collect()] == [[], []]


def test_search_finds_the_nearest(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(600, 16)).astype(np.float32)
    vectors[50:90] = vectors[0]                           # many equal ones
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [None] * 16), (1200, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.search(table, table.where("vec_id % 50 = 0"), block_vectors=200).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        scores = np.round(unit @ unit[q], 12)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        mine = sorted((r.rank, r.vec_id) for r in got if r.query_id == q)
        assert [r for r, _ in mine] == [1, 2, 3, 4, 5]
        hits += len({v for _, v in mine} & set(best))
    assert hits >= 0.9 * 60 and {r.query_id for r in got} == set(range(0, 600, 50))
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>")
    assert neighbours.search(few, few.where("vec_id = 0")).count() == 2
    assert neighbours.search(few.limit(0), few.limit(0)).count() == 0


def test_tokens_that_always_occur_together_are_mined_as_one(spark):
    # made-up urls: a template with 25 query names that a curated rule blocks, and others that it allows
    names = [f"name{i}" for i in range(25)]
    urls = [f"http://shop.net/es/{i}?" + "&".join(f"{n}={i}" for n in names) for i in range(40)]
    urls += [f"http://site{i}.com/page/{i}" for i in range(400)]
    asked = ["http://other.org/x?name7=1", "http://other.org/page/x", "http://other.org/unknown?new=1"]
    pages = spark.createDataFrame(list(enumerate(asked + urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_rules.judge(pages).where("page_id < 3").collect()}
    assert [got[i].verdict for i in range(3)] == ["block", "allow", "allow"]
    assert got[0].confidence == 1.0 and got[1].confidence == 1.0 and got[2].confidence is None
