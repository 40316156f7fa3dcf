"""URL filtering by curated rules, extended with rules mined from what they decide.

Urls that a curated rule decides are labelled examples. FP-growth finds combinations of url tokens that are
frequent among them, tokens that always occur together counting as one; those that nearly always come with one verdict become
rules, and decide the urls that no curated rule fits. A mined rule is listed under its rarest token, so each url is only compared with rules
that share it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.text import written

ALLOW, BLOCK = "allow", "block"
# (verdict, host and path): a rule holds for its host and all subdomains, and for paths that start with its path
CURATED = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LABEL = "verdict="


def host(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z lower-cased; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """The path from its slash up to ``?``, ``#`` or the end; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def curated_rule(rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest curated rule that fits columns ``host`` and ``path``, as (rule, verdict), else null."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        dotted = F.concat(F.lit("."), "host")
        fits = F.endswith(dotted, F.lit("." + name)) & F.startswith(F.col("path"), F.lit(slash + rest))
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def tokens(url: Column) -> Column:
    """Distinct tokens of columns ``host, path`` and the url: host labels, path segments, query names."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)

    def named(prefix: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.concat(F.lit(prefix), p))

    return F.array_distinct(F.concat(
        named("host:", F.split("host", r"\.")), named("top:", F.array(F.regexp_extract("host", r"([^.]*)$", 1))),
        named("path:", F.split("path", "/")), named("query:", F.transform(F.split(query, "&"), lambda p: F.split_part(p, F.lit("="), F.lit(1))))))


def token_groups(examples: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """``token, together``: the frequent tokens of ``examples`` (columns ``url, items``, each url once), and one name for all that occur in exactly
    the same urls. Mining such tokens one by one would list every subset of them.
    """
    least = min_support * examples.count()
    seen = examples.select("url", F.explode("items").alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), *[F.bit_xor(F.xxhash64("url", F.lit(i))).alias(f"urls_{i}") for i in (1, 2)]).where(F.col("n") >= least)
    groups = seen.groupBy("n", "urls_1", "urls_2").agg(F.min("token").alias("together"), F.collect_list("token").alias("tokens"))
    return groups.select(F.explode("tokens").alias("token"), "together")


def mine_rules(examples: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``items, verdict, confidence, support`` mined from ``examples`` (columns ``items, verdict``).

    A rule is dropped when one with fewer tokens is as sure of the same verdict.
    """
    baskets = examples.select(F.array_append("items", F.concat(F.lit(_LABEL), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where(F.startswith(F.element_at("consequent", 1), F.lit(_LABEL))) \
        .select(F.array_sort("antecedent").alias("items"), F.substring(F.element_at("consequent", 1), len(_LABEL) + 1, 100).alias("verdict"),
                "confidence", "support")
    rules = written(found, "url-rules")
    parts = rules.where(F.size("items") > 1).select("*", F.explode("items").alias("_without"))
    shorter = rules.select(F.col("items").alias("_items"), F.col("verdict").alias("_verdict"), F.col("confidence").alias("_confidence"))
    needless = parts.join(shorter, (F.array_except("items", F.array("_without")) == F.col("_items"))
                          & (F.col("verdict") == F.col("_verdict")) & (F.col("_confidence") >= F.col("confidence")), "left_semi")
    return rules.join(needless.select("items", "verdict").distinct(), ["items", "verdict"], "left_anti")


def judge(pages: DataFrame, rules: tuple[tuple[str, str], ...] = CURATED, min_support: float = MIN_SUPPORT,
          min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``page_id, host, path, rule, verdict, confidence`` for every row of ``pages`` (columns ``page_id, url``).

    ``rule`` is the curated rule that decides, ``confidence`` that of the mined rule that does where none fits; of several mined
    ones the surest counts, then the most frequent, then ``block``. Urls that nothing decides are allowed, null and malformed ones among them.
    """
    read = pages.select("page_id", "url").withColumn("host", host(F.col("url"))).withColumn("path", path(F.col("url"))) \
                .withColumn("_curated", curated_rule(rules))
    urls = written(read.select("url", "host", "path", F.col("_curated.verdict").alias("verdict")).distinct()
                   .select("url", "verdict", tokens(F.col("url")).alias("items")), "url-tokens")
    groups = written(token_groups(urls.where("verdict is not null"), min_support), "token-groups")
    # rules are about groups of tokens: any token of a group stands for it
    urls = written(urls.select("url", "verdict", F.explode_outer("items").alias("token")).join(groups, "token", "left")
                   .groupBy("url", "verdict").agg(F.collect_set("together").alias("items")), "url-token-groups")
    examples = urls.where("verdict is not null").select("items", "verdict")
    if examples.isEmpty():
        mined = urls.limit(0).select("items", "verdict", F.lit(0.0).alias("confidence"), F.lit(0.0).alias("support"))
    else:
        mined = mine_rules(examples, min_support, min_confidence)
    open_urls = urls.where("verdict is null and url is not null").select("url", F.col("items").alias("tokens"))
    # the rarest token of a rule leads to it
    listed = open_urls.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    index = mined.withColumn("_rule", F.struct("items", "verdict")).select("*", F.explode("items").alias("token")).join(listed, "token") \
                 .groupBy("_rule").agg(F.min_by("token", F.struct("n", "token")).alias("token"),
                                       F.first("confidence").alias("confidence"), F.first("support").alias("support"))
    best = open_urls.select("*", F.explode("tokens").alias("token")).join(index, "token") \
        .where(F.size(F.array_except(F.col("_rule.items"), "tokens")) == 0) \
        .groupBy(F.col("url").alias("_url")).agg(F.max(F.struct("confidence", "support", F.col("_rule.verdict").alias("verdict"))).alias("_mined"))
    return read.join(best, F.col("url") == F.col("_url"), "left").select(
        "page_id", "host", "path", F.col("_curated.rule").alias("rule"),
        F.coalesce("_curated.verdict", "_mined.verdict", F.lit(ALLOW)).alias("verdict"), "_mined.confidence")
