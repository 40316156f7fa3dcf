"""Language identification with unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. A word's
probability is the sum over all ways to cut it into pieces, which a forward pass adds up letter by
letter. The probabilities are learned by expectation-maximisation: each round counts how often
each piece is expected in the words of a language under the probabilities of the last round.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from feedsmith.llm.text import written

VOCABULARY_FILE = "piece_bpe_32k.model"
# Labelled documents read for each language, those with the smallest hash of their id.
TRAIN_DOCUMENTS = 500
ROUNDS = 3
# Expected count that every piece starts with in every language.
SMOOTHING = 0.01
UNKNOWN_LETTER = -20.0
# Longer runs of letters are cut, so that their probabilities stay within the range of a float.
LONGEST_WORD = 30
# Expected gain of one more letter; taken out during the forward pass to keep its sums near one.
LETTER_SCALE = 2.2
UNDETERMINED = "und"
# Token scores that a worker keeps, and new words scored at once.
KEPT_TOKENS = 400_000
WORDS_AT_ONCE = 20_000

# Characters of the texts whose tokens are counted at once.
CHARS_AT_ONCE = 2_000_000

_WORD = re.compile(rf"[^\W\d_]{{1,{LONGEST_WORD}}}")


def read_pieces(path: str | None = None) -> list[str]:
    """The pieces of a SentencePiece vocabulary file; by default the one in the folder TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return [sp.id_to_piece(i) for i in range(sp.get_piece_size())
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case; those of signs like "½" alone, which count as word characters too, are left out."""
    return [w for w in _WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))] if text else []


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code points of all words in one array, and where each word starts and how long it is."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64), np.cumsum(lengths) - lengths, lengths


def _part_hashes(letters: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, the hashes of the parts of that length that start at each letter."""
    rolled = np.zeros(len(letters), np.uint64)
    for n in range(1, min(longest, len(letters)) + 1):
        rolled = (rolled[:len(letters) - n + 1] + letters[n - 1:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        rolled ^= rolled >> np.uint64(32)
        yield n, rolled


class Segmenter:
    """Log probabilities of words under several piece distributions (columns of ``logp``) at once."""

    def __init__(self, pieces: list[str], logp: np.ndarray):
        letters, starts, lengths = _letters(pieces)
        hashes = np.zeros(len(pieces), np.uint64)
        for n, found in _part_hashes(letters, int(lengths.max())):
            whole = lengths == n
            hashes[whole] = found[starts[whole]]
        self.longest, order = int(lengths.max()), np.argsort(hashes)
        self.hashes, self.pieces = hashes[order], order
        self.seen = np.zeros(1 << 20, bool)
        self.seen[hashes >> np.uint64(44)] = True
        self.unknown = len(pieces)
        scale = LETTER_SCALE * np.append(lengths, 1)[:, None]
        self.scaled = np.exp(np.vstack([logp, np.full((1, logp.shape[1]), UNKNOWN_LETTER)]) + scale)

    def _arcs(self, words: list[str]) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """Every piece inside the words, in order of its end and start: the words' rows and the pieces."""
        letters, starts, lengths = _letters(words)
        n_rows, width = len(words), int(lengths.max()) + 1
        row = np.repeat(np.arange(n_rows), lengths)
        start = np.arange(len(letters)) - starts[row]
        left = lengths[row] - start
        places, pieces = [], []
        for n, found in _part_hashes(letters, min(self.longest, width - 1)):
            at = np.flatnonzero(self.seen[found >> np.uint64(44)] & (left[:len(found)] >= n))
            place = np.minimum(np.searchsorted(self.hashes, found[at]), len(self.hashes) - 1)
            real = self.hashes[place] == found[at]
            at, piece = at[real], self.pieces[place[real]]
            if n == 1:       # letters outside the vocabulary stand for themselves
                known = np.full(len(letters), self.unknown)
                known[at] = piece
                at, piece = np.arange(len(letters)), known
            places.append(((start[at] + n) * width + start[at]) * n_rows + row[at])
            pieces.append(piece)
        places, pieces = np.concatenate(places), np.concatenate(pieces)
        place, row = np.divmod(places, n_rows)
        order = np.argsort(place.astype(np.int16), kind="stable")
        place, row, piece = place[order], row[order], pieces[order]
        cuts = np.flatnonzero(np.diff(place)) + 1
        return [(*divmod(int(place[first]), width), row[first:last], piece[first:last])
                for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(place)])]

    def forward(self, words: list[str], arcs: list) -> np.ndarray:
        """Scaled probability sums of each word's first letters, one layer for each length."""
        total = np.zeros((max(map(len, words)) + 1, len(words), self.scaled.shape[1]))
        total[0] = 1
        for end, start, rows, pieces in arcs:
            total[end][rows] += total[start][rows] * self.scaled[pieces]
        return total

    def score(self, words: list[str]) -> np.ndarray:
        """One row of log probabilities for each word."""
        out = []
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = ["▁" + w for w in words[at:at + WORDS_AT_ONCE]]
            lengths = np.array([len(w) for w in some])
            total = self.forward(some, self._arcs(some))[lengths, np.arange(len(some))]
            out.append(np.log(total) - LETTER_SCALE * lengths[:, None])
        return np.concatenate(out)

    def expected(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words; ``weights``: a word's count in each column."""
        words = ["▁" + w for w in words]
        arcs = self._arcs(words)
        ahead = self.forward(words, arcs)
        ends = np.array([len(w) for w in words]), np.arange(len(words))
        behind = np.zeros_like(ahead)
        behind[ends] = weights / ahead[ends]
        counts = np.zeros_like(self.scaled)
        for end, start, rows, pieces in reversed(arcs):
            through = self.scaled[pieces] * behind[end][rows]
            behind[start][rows] += through
            np.add.at(counts, pieces, ahead[start][rows] * through)
        return counts[:-1]


class TokenScores:
    """Scores of texts, remembering those of the tokens between white space."""

    def __init__(self, segmenter: Segmenter):
        self.segmenter = segmenter
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, segmenter.scaled.shape[1]))

    def _learn(self, tokens: list[str]) -> None:
        """Score new tokens: the sum over their runs of letters, NaN for none."""
        runs = [words_of(t) for t in tokens]
        words = list({w for run in runs for w in run})
        place = dict(zip(words, range(len(words))))
        by_word = self.segmenter.score(words) if words else np.zeros((0, self.scores.shape[1]))
        sizes = np.array([len(run) for run in runs])
        new = np.full((len(tokens), self.scores.shape[1]), np.nan)
        if words:
            flat = by_word[[place[w] for run in runs for w in run]]
            new[sizes > 0] = np.add.reduceat(flat, (np.cumsum(sizes) - sizes)[sizes > 0])
        self.known.update(zip(tokens, range(len(self.scores), len(self.scores) + len(tokens))))
        self.scores = np.vstack([self.scores, new])

    def totals(self, texts: pd.Series) -> Iterator[np.ndarray | None]:
        """Each text's log probabilities, None if it has no letter."""
        counted = [Counter(text.split()) if text else {} for text in texts]
        new = set().union(*counted) - self.known.keys()
        if new and len(self.known) + len(new) > KEPT_TOKENS:
            self.known, self.scores, new = {}, self.scores[:0], set().union(*counted)
        if new:
            self._learn(list(new))
        for counts in counted:
            scores = self.scores[np.fromiter(map(self.known.__getitem__, counts), np.int64, len(counts))]
            real = ~np.isnan(scores[:, 0])
            yield np.fromiter(counts.values(), float, len(counts))[real] @ scores[real] if real.any() else None


_scorers: dict[str, TokenScores] = {}


class LanguageModel:
    """Piece probabilities of the learned languages; small enough for every worker (pieces x languages)."""

    def __init__(self, pieces: list[str], languages: list[str], logp: np.ndarray):
        self.pieces, self.languages, self.logp = pieces, languages, logp


def train(labelled: DataFrame, vocabulary: str | None = None, documents: int = TRAIN_DOCUMENTS,
          rounds: int = ROUNDS) -> LanguageModel:
    """Learn piece probabilities from ``labelled`` (columns ``doc_id, text, lang``).

    Reads at most ``documents`` documents for each language. Rows without a text or a language are ignored.
    """
    spark = labelled.sparkSession
    pieces = read_pieces(vocabulary)
    usable = labelled.where("lang is not null and text is not null")
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = usable.select("doc_id", "lang").withColumn("turn", turn).where(F.col("turn") <= documents) \
                   .select("doc_id", "lang").distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch["lang"], batch["text"]):
                found[lang].update(words_of(text))
            yield pd.DataFrame([(lang, w, n) for lang, c in found.items() for w, n in c.items()],
                               columns=["lang", "word", "n"])

    words = written(usable.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
                    .select("lang", "text").mapInPandas(count, "lang string, word string, n long")
                    .groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    logp = np.full((len(pieces), max(1, len(languages))), -np.log(len(pieces)))

    def expect(model: Broadcast):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            segmenter, columns = Segmenter(pieces, model.value), {lang: i for i, lang in enumerate(languages)}
            total = np.zeros_like(model.value)
            for batch in batches:
                for at in range(0, len(batch), WORDS_AT_ONCE):
                    some = batch.iloc[at:at + WORDS_AT_ONCE]
                    weights = np.zeros((len(some), len(languages)))
                    weights[np.arange(len(some)), some["lang"].map(columns)] = some["n"]
                    total += segmenter.expected(some["word"].tolist(), weights)
            piece, column = np.nonzero(total)
            yield pd.DataFrame({"piece": piece, "language": column, "n": total[piece, column]})
        return run

    for _ in range(rounds if languages else 0):
        counts = np.full_like(logp, SMOOTHING)
        spread = words.repartition(spark.sparkContext.defaultParallelism)
        summed = spread.mapInPandas(expect(spark.sparkContext.broadcast(logp)), "piece int, language int, n double") \
                      .groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas()
        counts[summed["piece"], summed["language"]] += summed["n"]
        logp = np.log(counts / counts.sum(0))
    return LanguageModel(pieces, languages, logp)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (column ``text``) with ``lang_pred, score, fits``.

    ``lang_pred`` is the most probable language, the alphabetically first of equals, and ``score`` its share of
    the probability of all languages. ``fits`` tells whether it explains the text better than
    pieces drawn evenly from the vocabulary would. Texts that are null or have no letter, and all texts when no language
    was learned, get ``und``, 0 and false.
    """
    even = np.full((len(model.pieces), 1), -np.log(len(model.pieces)))
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.pieces, model.languages, np.hstack([model.logp[:, :len(model.languages)], even])))

    name = uuid.uuid4().hex

    @pandas_udf("lang_pred string, score double, fits boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if name not in _scorers:          # kept while the worker lives, one model at a time
            _scorers.clear()
            _scorers[name] = TokenScores(Segmenter(shared.value[0], shared.value[2]))
        languages, scorer = shared.value[1], _scorers[name]
        for texts in batches:
            out = []
            part = np.cumsum([len(t) if t else 0 for t in texts]) // CHARS_AT_ONCE
            totals = (t for _, some in texts.groupby(part) for t in scorer.totals(some))
            for total in totals if languages else [None] * len(texts):
                if total is None:
                    out.append((UNDETERMINED, 0.0, False))
                    continue
                best = int(np.argmax(total[:-1]))
                share = 1 / np.exp(total[:-1] - total[best]).sum()
                out.append((languages[best], float(share), bool(total[best] >= total[-1])))
            yield pd.DataFrame(out, columns=["lang_pred", "score", "fits"])

    found = docs.withColumn("_found", predict("text"))
    return found.select(*[c for c in docs.columns if c not in ("lang_pred", "score", "fits")], "_found.*")
