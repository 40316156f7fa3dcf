"""Answering logged HTTP search requests in bulk.

A request is parsed into a *target* (which table, which value or click threshold)
and a row limit. Equal targets are answered once, with the largest limit asked for:

* Equality targets are joined to the rows on their value. Each target's matches are
  first cut down in salted groups, so a value that much of a table holds is neither
  shuffled nor sorted whole, and the rest is ranked in range slices.
* Click thresholds are sorted, and each ad belongs to the highest threshold below its
  clicks. A threshold asks for the first ads of its own and all higher thresholds.
  That range is a union of few aligned blocks (one per power of two), each of which
  keeps only its first ads, so no ad is compared with every threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.operators.quality import prior_running_max
from feedsmith.operators.ranking import rank_within
from feedsmith.operators.search import AD_SEARCH_CAP, DEFAULT_LIMIT, DEFAULT_MIN_CLICKS
from feedsmith.session import written

TX_PREFIX = "/transactions/search/"
USER_PREFIX = "/transactions/social/search/"
AD_PATH = "/transactions/adcampaign/search"
INTEGER_TEXT = r"^-?[0-9]+\z"

# Cleaned clicks have this type; longer request numbers lie beyond all of its values.
CLICKS_TYPE = "decimal(38,6)"
MOST_CLICKS = "9" * 32 + ".999999"
MOST_ROWS = 2**63 - 1
# Groups that one target's matches are spread over before they are ranked.
SALTS = 32


def _param(query: Column, name: str) -> Column:
    """Value of the first ``name=value`` pair of a '&'-separated query, NULL if absent."""
    pairs = F.split(query, "&")
    hit = F.filter(pairs, lambda p: F.substring_index(p, "=", 1) == F.lit(name))
    first = F.get(hit, 0)
    return F.when(first.isNotNull(), F.regexp_extract(first, r"^[^=]*=?(.*)$", 1))


def _decode(segment: Column) -> Column:
    """Percent-decode as UTF-8, keeping '+' as '+' (invalid escapes stay as written)."""
    decoded = F.try_url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))
    return F.coalesce(decoded, segment)


def _integer(text: Column, data_type: str, digits: int, beyond: str) -> Column:
    """An integer text of any length as a number, NULL for other text. Numbers of more
    than ``digits`` digits become ``beyond``, with their sign."""
    magnitude = F.regexp_replace(text, "^-?0*", "")
    sign = F.when(text.startswith("-"), "-0").otherwise("0")
    number = F.concat(sign, F.when(F.length(magnitude) > digits, beyond).otherwise(magnitude))
    return F.when(text.rlike(INTEGER_TEXT), number.try_cast(data_type))


def parse_requests(requests: DataFrame) -> DataFrame:
    """``request_id, route, key, threshold, n, bad``: one row per request."""
    path, query = F.col("path"), F.coalesce(F.col("query"), F.lit(""))
    route = (F.when(path.startswith(TX_PREFIX), F.lit("payment_method"))
              .when(path.startswith(USER_PREFIX), F.lit("user_id"))
              .when(path == AD_PATH, F.lit("min_clicks")))
    key = (F.when(route == "payment_method", _decode(F.substring(path, len(TX_PREFIX) + 1, 1 << 30)))
            .when(route == "user_id", _decode(F.substring(path, len(USER_PREFIX) + 1, 1 << 30))))
    limit = _integer(F.coalesce(_param(query, "limit"), F.lit(str(DEFAULT_LIMIT))), "bigint", 18, str(MOST_ROWS))
    threshold = _integer(F.coalesce(_param(query, "minClicks"), F.lit(str(DEFAULT_MIN_CLICKS))), CLICKS_TYPE, 32,
                         MOST_CLICKS)
    is_ad = route == "min_clicks"
    bad = route.isNull() | (is_ad & threshold.isNull()) | (~is_ad & (limit.isNull() | (limit <= 0)))
    n = F.when(is_ad, F.lit(AD_SEARCH_CAP)).otherwise(limit)
    return requests.select("request_id", route.alias("route"), key.alias("key"),
                           F.when(is_ad, threshold).alias("threshold"), F.when(~bad, n).alias("n"), bad.alias("bad"))


def _first(rows: DataFrame, groups: list[str], n: int) -> DataFrame:
    """The ``n`` rows with the lowest ``_seq`` of each group; Spark applies the limit before the shuffle too."""
    position = F.row_number().over(Window.partitionBy(*groups).orderBy("_seq"))
    return rows.withColumn("_at", position).filter(F.col("_at") <= min(n, 2**31 - 1)).drop("_at")


def equal_matches(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``route, key, rank, _seq``: each target's first ``need`` rows having its key."""
    most = targets.agg(F.max("need")).first()[0] or 1
    found = rows.join(targets, ["route", "key"]).withColumn("_salt", F.pmod(F.xxhash64("_seq"), F.lit(SALTS)))
    cut = _first(found, ["route", "key", "_salt"], most).drop("_salt")
    return rank_within(cut, ["route", "key"], [F.col("_seq")]).filter("rank <= need") \
        .select("route", "key", "rank", "_seq")


def threshold_matches(ads: DataFrame, thresholds: DataFrame, n: int = AD_SEARCH_CAP) -> DataFrame:
    """``threshold, rank, _seq``: for each distinct threshold the first ``n`` ads with more clicks."""
    placed = written(rank_within(thresholds.select("threshold"), [], [F.col("threshold")], out="pos"), "thresholds")
    # of ads with equal clicks only the first n can be asked for
    points = _first(ads.select("_seq", "clicks"), ["clicks"], n) \
        .select("_seq", F.struct(F.col("clicks").alias("value"), F.lit(0).alias("after")).alias("at"),
                F.lit(None).cast("bigint").alias("pos")) \
        .unionByName(placed.select(F.lit(None).cast("bigint").alias("_seq"),
                                   F.struct(F.col("threshold").alias("value"), F.lit(1).alias("after")).alias("at"),
                                   "pos")).withColumn("_all", F.lit(0))
    above = prior_running_max(points, "_all", "at", "pos", "below").filter("_seq is not null and below is not null")
    # block (level, i) covers the positions i * 2^level up to (i + 1) * 2^level
    blocks = _first(above.select("_seq", "below"), ["below"], n).select("_seq", F.expr(
        "inline(transform(filter(sequence(0, 62), l -> l = 0 or (shiftright(below, l) & 1) = 1),"
        " l -> struct(l as level, shiftright(below, l) as block)))"))
    asked = placed.select("threshold", F.expr(
        "inline(concat(array(struct(0 as level, pos as block)),"
        " transform(filter(sequence(0, 62), l -> (shiftright(pos, l) & 1) = 0),"
        " l -> struct(l as level, shiftright(pos, l) + 1 as block))))"))
    found = _first(blocks, ["level", "block"], n).join(asked, ["level", "block"])
    rank = F.row_number().over(Window.partitionBy("threshold").orderBy("_seq")).cast("bigint")
    return found.select("threshold", rank.alias("rank"), "_seq").filter(F.col("rank") <= n)


def serve(requests: DataFrame, tx: DataFrame, posts: DataFrame, ads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records served per request, outcome per request)."""
    parsed = parse_requests(requests)
    target = ["route", "key", "threshold"]
    targets = written(parsed.filter(~F.col("bad")).groupBy(*target).agg(F.max("n").alias("need")), "search-targets")
    rows = tx.select("_seq", F.lit("payment_method").alias("route"), F.col("payment_method").alias("key")) \
             .unionByName(posts.select("_seq", F.lit("user_id").alias("route"), F.col("user_id").alias("key")))
    equal = equal_matches(rows, targets.filter("route != 'min_clicks'").drop("threshold"))
    clicks = threshold_matches(ads, targets.filter("route = 'min_clicks'"))
    hits = written(
        equal.withColumn("threshold", F.lit(None).cast(CLICKS_TYPE)).unionByName(
            clicks.withColumn("route", F.lit("min_clicks")).withColumn("key", F.lit(None).cast("string"))),
        "search-matches")

    def same_target(matches: DataFrame, how: str) -> DataFrame:
        on = [parsed[c].eqNullSafe(matches[c]) for c in target]
        return parsed.join(matches, on, how).drop(*[matches[c] for c in target])

    served = same_target(hits, "inner").filter(~F.col("bad") & (F.col("rank") <= F.col("n"))) \
        .select("request_id", F.col("rank").cast("int"), F.col("_seq").alias("record_seq"))
    found = F.coalesce(F.col("found"), F.lit(0))
    outcome = F.when(F.col("bad"), "bad_request").when(found == 0, "not_found").otherwise("ok")
    returned = F.when(F.col("bad"), 0).otherwise(F.least(found, F.col("n"))).cast("bigint")
    outcomes = same_target(hits.groupBy(*target).agg(F.max("rank").alias("found")), "left") \
        .select("request_id", "route", outcome.alias("outcome"), returned.alias("returned"))
    return served, outcomes
