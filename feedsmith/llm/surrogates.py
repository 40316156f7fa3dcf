"""Personal data replaced by keyed surrogates of the same type.

Mail addresses, phone and card numbers, network addresses and titled names are found in every text, and so is each
later or earlier mention of such a name without its title. A keyed
hash of the entity draws its surrogate: digits for digits and letters for letters in the same places, names with
the same script and the ending of the same gender. The same entity always gets the same surrogate, so texts still refer to
each other. Two entities that draw the same surrogate, or one that is a real entity elsewhere, are found in a
join and draw again, so that different entities stay different.
"""

from __future__ import annotations

import hmac
import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from feedsmith.llm.text import row_key, written

# Titles before a name, by gender; those that say none are a kind of their own
TITLES = {
    "female": ("Mrs", "Ms", "Miss", "Madam", "Lady", "Dame", "Frau", "Fräulein", "Mme", "Madame", "madame", "Mlle", "Mademoiselle", "mademoiselle",
               "Señora", "señora", "Sra", "Señorita", "señorita", "Srta", "Doña", "doña", "Dra", "Doctora", "doctora", "Profesora", "profesora",
               "Госпожа", "госпожа", "Κυρία", "κυρία"),
    "male": ("Mr", "Sir", "Lord", "Herr", "Herrn", "M.", "Monsieur", "monsieur", "Señor", "señor", "Sr", "Don", "don",
             "Господин", "господин", "Κύριος", "κύριος"),
    "person": ("Mx", "Dr", "Doctor", "doctor", "Doktor", "Docteur", "docteur", "Prof", "Professor", "professor", "Professeur", "professeur",
               "Profesor", "profesor", "Rev", "Reverend", "Доктор", "доктор", "Профессор", "профессор", "Δρ"),
}
# Small words inside a name
PARTICLES = {"van", "von", "vom", "der", "den", "de", "del", "della", "di", "da", "dos", "das", "du", "d", "la", "le", "las", "los", "bin", "ibn", "ter"}
# Consonants, vowels and the endings of names, by script
LETTERS = {
    "LATIN": ("bcdfghklmnprstvz", "aeiou", {"female": "a", "male": "o", "person": "e"}),
    "CYRILLIC": ("бвгдзклмнпрстф", "аеиоу", {"female": "а", "male": "ов", "person": "их"}),
    "GREEK": ("βγδζκλμνπρστφ", "αεηιου", {"female": "α", "male": "ος", "person": "ι"}),
}

_GENDER = {title.rstrip("."): gender for gender, titles in TITLES.items() for title in titles}
_TITLE = re.compile(
    r"\b(?=[" + "".join(sorted({title[0] for title in _GENDER})) + "])("
    + "|".join(re.escape(t[:-1]) + r"(?=\.)" if t[-1] == "." else t for titles in TITLES.values() for t in titles) + r")(?:\.\s*|\s+)(?=\w)")
# A word, or an initial with its full stop
_WORD = re.compile(r"(?<![^\W\d_])[^\W\d_]\.(?=[ \xa0]?[^\W\d_])|[^\W\d_]+")
_GAP = re.compile(r"[ \xa0]+|[-'’]|(?<=\.)")
_FINDERS = {
    "mail": re.compile(r"(?<![\w.+-])[\w+-][\w.+-]*@[\w-]+(?:\.[\w-]+)+"),
    "address": re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)", re.ASCII),
    "card": re.compile(r"(?<![\w+-])\d(?:[ -]?\d){12,18}(?![\w-])", re.ASCII),
    "phone": re.compile(r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,5}\)|\d{2,5})(?:[ .-]\d{2,5}){1,4}(?![\w-])|(?<!\w)\+\d{8,15}(?!\w)", re.ASCII),
}


def _titled(text: str) -> dict[int, tuple[str, str]]:
    """The capitalised words of all names after a title, with the title's kind, by start."""
    found: dict[int, tuple[str, str]] = {}
    at, kind = -1, "person"
    for title in _TITLE.finditer(text):
        if title.start() != at or _GENDER[title[1]] != "person":           # 'Herr Dr' is still male
            kind = _GENDER[title[1]]
        at = title.end()
        while word := _WORD.match(text, at):
            second = _TITLE.match(text, at) if word[0] != "Don" else None   # which is a first name as well
            if second and text[second.end()].isupper() or not word[0][0].isupper() and word[0] not in PARTICLES:
                break
            # the prefix of a name like O'Neil stays
            if word[0][0].isupper() and not (len(word[0]) == 1 and text[word.end():word.end() + 1] in ("'", "’")):
                found.setdefault(word.start(), (word[0].capitalize(), kind))
            gap = _GAP.match(text, word.end())
            if not gap:
                break
            at = gap.end()
    return found


def names(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every word of a titled name, wherever it stands in the text.

    A word without a title means the person last named with one, or the first if none was yet. Initials only count after a title.
    """
    titled = _titled(text)
    if not titled:
        return []
    kinds: dict[str, str] = {}
    for word, kind in titled.values():
        if kinds.get(word, "person") == "person":
            kinds[word] = kind
    found = []
    for m in _WORD.finditer(text):
        word, kind = titled.get(m.start(), (m[0].capitalize(), "person"))
        if word in kinds and (m.start() in titled or m[0][0].isupper() and len(word.rstrip(".")) > 1):
            if kind != "person":
                kinds[word] = kind
            found.append((m.start(), m.end(), kinds[word]))
    return found


def entities(text: str | None) -> list[tuple[int, int, str]]:
    """Start, end and kind of the entities of a text, in order; of overlapping ones the kind listed first wins, and names come last."""
    if not text:
        return []
    found: list[tuple[int, int, str]] = []
    for kind, finder in _FINDERS.items():
        if kind == "mail" and "@" not in text:
            continue
        for m in finder.finditer(text):
            if kind == "phone" and sum(c.isdigit() for c in m[0]) < 8:
                continue
            if all(m.end() <= s or m.start() >= e for s, e, _ in found):
                found.append((m.start(), m.end(), kind))
    found.sort()
    starts = [s for s, _, _ in found]
    free = []
    for start, end, kind in names(text):
        before = bisect_left(starts, end)
        if not before or found[before - 1][1] <= start:
            free.append((start, end, kind))
    return sorted(found + free)


def spelled(found: str, kind: str) -> str:
    """How an entity is written when its surrogate is drawn: mail addresses and names are told apart without case."""
    return found.lower() if kind == "mail" else found.capitalize() if kind in TITLES else found


def _luhn(digits: str) -> int:
    """The last digit that makes a card number valid."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def surrogate(entity: str, kind: str, key: bytes, attempt: int = 0) -> str:
    """The replacement of an entity; another one for every attempt, and from the third on each is a bit longer, so that a free
    one is found even if all of the same length are taken."""
    longer = max(0, attempt - 2)
    name = spelled(entity, kind)
    drawn = int.from_bytes(hmac.digest(key, f"{kind}:{attempt}:{name}".encode(), "sha512"), "big")

    def draw(options: str | int):
        nonlocal drawn
        n = options if isinstance(options, int) else len(options)
        if drawn < n:
            drawn = int.from_bytes(hmac.digest(key, f"{kind}:{attempt}:{name}:{len(out)}".encode(), "sha512"), "big")
        drawn, at = divmod(drawn, n)
        return at if isinstance(options, int) else options[at]

    out: list[str] = []
    if kind == "address":
        return ".".join(str(1 + draw(254)) for _ in range(4))
    if kind in TITLES:
        script = unicodedata.name(entity[0], "LATIN").split()[0]
        consonants, vowels, endings = LETTERS.get(script, LETTERS["LATIN"])
        new = "".join(draw(consonants) + draw(vowels) for _ in range(3 + longer)) + draw(consonants) + endings[kind]
        return new.upper() if entity.isupper() and len(entity.rstrip(".")) > 1 else new.capitalize()
    country = re.match(r"\+\d{1,3}(?=\D)", entity)
    first = country.end() if country else 0                                # the country code of a phone number
    last = entity.rfind(".") if kind == "mail" else len(entity)            # and the top-level domain stay
    for i, c in enumerate(entity):
        if not first <= i < last or not c.isalnum():
            out.append(c)
        elif c.isdigit():
            out.append(str(draw(10)) if i and entity[i - 1].isdigit() else str(1 + draw(9)))
        else:
            out.append(draw("abcdefghijklmnopqrstuvwxyz"))
    end = out.index("@") if kind == "mail" else len(out)
    out[end:end] = [str(draw(10)) if kind != "mail" else draw("abcdefghijklmnopqrstuvwxyz") for _ in range(longer)]
    if kind == "card" and _luhn("".join(filter(str.isdigit, entity))[:-1]) == int(entity[-1]):
        out[-1] = str(_luhn("".join(filter(str.isdigit, out[:-1]))))
    return "".join(out)


def settle(found: DataFrame, key: bytes) -> DataFrame:
    """``entity, kind, attempt`` for the entities that must draw more than once, so that no two share a surrogate.

    ``found`` has one row per distinct ``entity, kind``. Of entities with the same surrogate the first in
    order keeps it; surrogates that are entities themselves are never kept.
    """
    @pandas_udf(StringType())
    def drawn(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for names, kinds, attempts in parts:
            yield pd.Series([surrogate(e, k, key, a) for e, k, a in zip(names, kinds, attempts)], dtype=object)

    real = found.select(F.lower("entity").alias("drawn")).distinct()
    state = found.withColumn("attempt", F.lit(0))
    while True:
        state = written(state.select("entity", "kind", "attempt", F.lower(drawn("entity", "kind", "attempt")).alias("drawn")), "surrogates")
        first = state.groupBy("drawn").agg(F.min(F.struct("attempt", "kind", "entity")).alias("first"), F.count(F.lit(1)).alias("n"))
        shared = first.where("n > 1").join(state, "drawn").where(F.struct("attempt", "kind", "entity") != F.col("first"))
        clashes = written(shared.select("entity", "kind").union(state.join(real, "drawn", "left_semi").select("entity", "kind")).distinct(), "clashes")
        if clashes.isEmpty():
            return state.where("attempt > 0").select("entity", "kind", "attempt")
        state = state.join(clashes.withColumn("again", F.lit(1)), ["entity", "kind"], "left") \
                     .select("entity", "kind", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` (columns ``doc_id, text``) with surrogates in ``text``, and ``entities``: where they stand in the new text.

    Whoever holds ``key`` can repeat the replacement, nobody else can link it to the originals. Null texts stay null, and texts
    without personal data stay as they are. Mail addresses and names are told apart without case.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = {(doc, spelled(text[s:e], k), k)
                    for doc, text in zip(batch["doc"], batch["text"]) for s, e, k in entities(text)}
            yield pd.DataFrame(list(rows), columns=["doc", "entity", "kind"])

    keyed = docs.withColumn("_doc", row_key("text"))
    mentions = written(keyed.select(F.col("_doc").alias("doc"), "text").mapInPandas(find, "doc long, entity string, kind string").distinct(), "mentions")
    again = settle(mentions.select("entity", "kind").distinct(), key)
    if again.isEmpty():
        joined = keyed.withColumn("_again", F.lit(None).cast("array<struct<entity: string, kind: string, attempt: int>>"))
    else:
        # few documents hold such entities: written first, their size is known before all texts would be shuffled for them
        by_doc = written(mentions.join(again, ["entity", "kind"]).groupBy(F.col("doc").alias("_d"))
                         .agg(F.collect_list(F.struct("entity", "kind", "attempt")).alias("_again")), "redrawn")
        joined = keyed.join(by_doc, F.col("_doc") == F.col("_d"), "left")

    @pandas_udf("text string, entities array<struct<start: long, end: long, kind: string>>")
    def replace(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, redrawn in parts:
            out = []
            for text, others in zip(texts, redrawn):
                attempts = {} if others is None else {(o["entity"], o["kind"]): o["attempt"] for o in others}
                pieces, spans, at, length = [], [], 0, 0
                for start, end, kind in entities(text):
                    new = surrogate(text[start:end], kind, key, attempts.get((spelled(text[start:end], kind), kind), 0))
                    pieces += [text[at:start], new]
                    length += start - at
                    spans.append({"start": length, "end": length + len(new), "kind": kind})
                    length, at = length + len(new), end
                out.append((text if not spans else "".join(pieces) + text[at:], spans))
            yield pd.DataFrame(out, columns=["text", "entities"])

    replaced = joined.withColumn("_new", replace("text", "_again"))
    return replaced.select(*[F.col("_new.text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "entities"],
                           "_new.entities")
