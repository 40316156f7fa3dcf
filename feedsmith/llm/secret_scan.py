"""Secrets in texts: strong patterns, and weak ones that only count together.

A credential often has several parts: who (an identifier), the secret itself, and where it is used (an
endpoint). Assigned passwords, access key ids and long hex keys are reported on their own. Account names, opaque keys and
addresses are everyday text by themselves, so they are only reported with a complementary part nearby. Parts meet in an interval join within
scopes of a fixed width. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.text import row_key, written

# kind: (pattern, group whose length counts, least length), in the order in which equal starts are listed
STRONG = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    # shorter runs can't reach into a longer one, so only long ones need to be matched
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WEAK = {
    "identifier": (r"""(?i:client_?id|account(?:_?id)?|access_?key_?id|user_?name|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{4,}""", 0, 1),
    "key": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])[A-Za-z0-9+/_-]{32,}+", 0, 32),
    "endpoint": (r"""[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\x20\x09-\x0D"'<>]+""", 0, 1),
}
ROLE = {"assign": "secret", "access": "identifier", "hex": "secret", "identifier": "identifier", "key": "secret", "endpoint": "endpoint"}
#: Roles that make a weak part of the first role worth reporting.
COMPLEMENTS = {"identifier": ("secret",), "secret": ("identifier", "endpoint"), "endpoint": ("secret",)}
SCOPE = 200

_SPANS = "array<struct<start: long, end: long, kind: int>>"
_KINDS = [*STRONG, *WEAK]


def spans(text: Column, kind: str) -> Column:
    """Start and end (code points, end exclusive) of a kind's matches, leftmost first and never overlapping.

    Splitting at the pattern gives the lengths between matches, extracting it gives theirs.
    """
    pattern, group, least = (STRONG | WEAK)[kind]
    between = F.split(text, pattern, -1)
    lengths = F.arrays_zip(F.transform(between, F.length).alias("gap"),
                           F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("match"),
                           F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("value"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPANS).alias("found"))

    def step(state: Column, part: Column) -> Column:
        first = state["at"] + part["gap"]
        end = first + F.coalesce(part["match"], F.lit(0))
        span = F.array(F.struct(first.alias("start"), end.alias("end"), F.lit(_KINDS.index(kind)).alias("kind")))
        return F.struct(end.alias("at"), F.when(part["value"] >= least, F.concat(state["found"], span)).otherwise(state["found"]).alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(lengths, start, step, lambda state: state["found"])) \
            .otherwise(F.array().cast(_SPANS))


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end`` by start, then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in _KINDS])
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def linked_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak rows of ``parts`` (columns ``doc, start, end, kind``) with a complementary part at most ``scope`` code points away."""
    role = F.element_at(F.create_map(*[F.lit(x) for i, k in enumerate(_KINDS) for x in (i, ROLE[k])]), F.col("kind"))
    wanted = F.element_at(F.create_map(*[x for k, v in COMPLEMENTS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))]), role)
    # a part lies in every cell that it touches, however long it is
    cell = F.explode(F.sequence(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope)))
    weak = parts.where(F.col("kind") >= len(STRONG)).withColumn("wanted", wanted) \
                .withColumn("cell", F.explode(F.sequence(F.floor((F.col("start") - scope) / scope), F.floor((F.col("end") + scope) / scope))))
    others = parts.select(F.col("doc").alias("_doc"), F.col("start").alias("_start"), F.col("end").alias("_end"), role.alias("_role"), cell.alias("_cell"))
    near = (F.col("_start") <= F.col("end") + scope) & (F.col("start") <= F.col("_end") + scope)
    apart = (F.col("_end") <= F.col("start")) | (F.col("_start") >= F.col("end"))      # no text completes itself
    return weak.join(others, (F.col("doc") == F.col("_doc")) & (F.col("cell") == F.col("_cell")) & near & apart
                     & F.array_contains("wanted", F.col("_role")), "left_semi").select("doc", "start", "end", "kind").distinct()


def scan(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id, strong, linked`` for each row of ``docs`` (columns ``doc_id, text``): arrays of (start, end, kind).

    ``strong`` has the matches of strong patterns, ``linked`` the weak ones with a complementary part. A null text has none. Repeated
    rows are returned as often as they came in.
    """
    text = F.coalesce("text", F.lit(""))
    found = written(docs.select("doc_id", row_key("doc_id", "text").alias("doc"),
                                F.concat(*[spans(text, k) for k in STRONG]).alias("strong"),
                                F.concat(*[spans(text, k) for k in WEAK]).alias("weak")), "secrets")
    parts = found.where(F.size("weak") > 0).dropDuplicates(["doc"]) \
                 .select("doc", F.inline(F.concat("strong", "weak")))
    linked = linked_parts(parts, scope).groupBy(F.col("doc").alias("_doc")).agg(F.collect_list(F.struct("start", "end", "kind")).alias("linked"))
    return found.join(linked, F.col("doc") == F.col("_doc"), "left") \
                .select("doc_id", "strong", F.coalesce("linked", F.array().cast(_SPANS)).alias("linked"))


def count_of(found: str, kind: str) -> Column:
    """How many spans of a kind an array column has."""
    return F.size(F.filter(found, lambda s: s["kind"] == _KINDS.index(kind))).cast("long")
