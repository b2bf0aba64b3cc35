"""Language identification with unigram piece models.

Every language has a probability for each piece of one fixed vocabulary.  A word's
probability is summed over all its segmentations into pieces by a forward
algorithm, and a text's is the product over its words.  The piece probabilities
are fitted by expectation maximisation on a bounded sample of labelled texts.

The most probable of the learned languages need not be the text's own.  Labelled
texts that a model hasn't seen tell how improbable a text of its language can be.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from personae.llm.text import as_bytes, map_rows
from personae.session import fresh_name

LETTERS = re.compile(r"[^\W\d_]+")
# Words of up to so many characters are scored in one table, longer ones in a window that moves along them.
SHORT_WORD = 32
# Longer words aren't learned from (but scored whole).
LONGEST_LEARNED = 64
# Characters of long words to score at a time.
LONG_WORD_CHARS = 1 << 20
# About so many labelled texts of each language are learned from.
TEXTS_PER_LANGUAGE = 400
EM_STEPS = 3
# Distinct words that a Python worker remembers, and those that it scores at a time.  New words never stop coming,
# so remembering more of them takes memory and saves little time.
REMEMBERED, SCORED_AT_ONCE = 200_000, 10_000
# Texts to score at a time.
TEXTS_AT_ONCE = 1000
# A text is implausible if it is less probable, per character, than all but this share of the labelled
# excerpts of so many words.  Longer texts vary less.
IMPLAUSIBLE_SHARE, EXCERPT_WORDS = 0.002, 10
# Keys and quotations are too rare to show in every sample, so up to so many times the usual is plausible.
USUAL_TIMES = 2
START = "▁"  # marks the start of a word in the vocabulary


def codes(texts: list[str]) -> np.ndarray:
    """Code points of all texts in turn."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)


class Pieces:
    """All pieces of a sentencepiece vocabulary, found by hash.

    Piece 0 stands for any single character that is no piece itself.
    """

    FACTOR = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = sorted(set(map(model.id_to_piece, range(3, model.get_piece_size()))))
        self.longest = max(map(len, pieces))
        keys, beginnings = np.ones(len(pieces), np.uint64), set()
        for i, piece in enumerate(pieces):
            for code in codes([piece]):
                keys[i:i + 1] = keys[i:i + 1] * self.FACTOR + code
                beginnings.add(int(keys[i]))
        self.keys = np.sort(keys)
        self.beginnings = np.sort(np.fromiter(beginnings, np.uint64, len(beginnings)))
        self.size = len(keys) + 1

    def may_go_on(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key is the beginning of a piece."""
        at = np.minimum(np.searchsorted(self.beginnings, keys), len(self.beginnings) - 1)
        return self.beginnings[at] == keys

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The piece of each key, 0 if there is none."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at + 1, 0)


@functools.lru_cache(maxsize=1)
def read_pieces(path: str) -> Pieces:
    return Pieces(path)


class Lattice:
    """All segmentations of a list of words: each edge is a piece from one place in a word to another."""

    def __init__(self, words: list[str], pieces: Pieces):
        self.sizes = np.array([len(w) for w in words], np.int64)
        letters = codes(words)
        row = np.repeat(np.arange(len(words)), self.sizes)
        start = np.arange(len(letters)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        at, keys, edges = np.arange(len(letters)), np.ones(len(letters), np.uint64), []
        for length in range(1, pieces.longest + 1):
            inside = start[at] + length <= self.sizes[row[at]]
            at = at[inside]
            keys = keys[inside] * Pieces.FACTOR + letters[at + length - 1]
            piece = pieces.find(keys)
            hit = at if length == 1 else at[piece > 0]
            edges.append((start[hit] + length, row[hit], start[hit], piece if length == 1 else piece[piece > 0]))
            longer = pieces.may_go_on(keys)
            at, keys = at[longer], keys[longer]
        columns = [np.concatenate(c) for c in zip(*edges)]
        order = np.argsort(columns[0] << 32 | columns[1], kind="stable")
        self.end, self.row, self.start, self.piece = (c[order] for c in columns)
        self.bounds = np.searchsorted(self.end, np.arange(self.sizes.max(initial=0) + 2))

    def forward(self, probability: np.ndarray) -> np.ndarray:
        """Probability of each word's beginnings, for every column (language) of ``probability``."""
        total = np.zeros((len(self.sizes), self.sizes.max(initial=0) + 1, probability.shape[1]))
        total[:, 0] = 1
        for end in range(1, total.shape[1]):
            e = slice(self.bounds[end], self.bounds[end + 1])
            rows = self.row[e]
            if len(rows):
                first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
                total[rows[first], end] = np.add.reduceat(total[rows, self.start[e]] * probability[self.piece[e]], first)
        return total

    def log_forward(self, probability: np.ndarray, longest: int) -> np.ndarray:
        """Log-probability of each whole word, for words of any length.

        Only the places that a piece can reach back to are kept, and they are scaled up as
        the probability falls.
        """
        places = longest + 1
        recent = np.zeros((len(self.sizes), places, probability.shape[1]))
        recent[:, 0] = 1
        scale, result = np.zeros((2, len(self.sizes), probability.shape[1]))
        by_size = np.argsort(self.sizes, kind="stable")
        ended = np.searchsorted(self.sizes[by_size], np.arange(self.sizes.max(initial=0) + 2))
        for end in range(1, self.sizes.max(initial=0) + 1):
            e = slice(self.bounds[end], self.bounds[end + 1])
            rows = self.row[e]
            first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
            going = rows[first]
            recent[going, end % places] = np.add.reduceat(recent[rows, self.start[e] % places] * probability[self.piece[e]], first)
            done = by_size[ended[end]:ended[end + 1]]
            result[done] = np.log(recent[done, end % places]) + scale[done]
            if end % 8 == 0:
                highest = recent[going].max(axis=1)
                recent[going] /= highest[:, None]
                scale[going] += np.log(highest)
        return result

    def expected_pieces(self, probability: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected number of uses of each piece when each word occurs ``counts`` times."""
        ahead = self.forward(probability)[:, :, 0]
        whole = ahead[np.arange(len(self.sizes)), self.sizes]
        behind = np.zeros_like(ahead)
        behind[np.arange(len(self.sizes)), self.sizes] = counts / whole
        uses = np.zeros(len(self.end))
        for end in range(ahead.shape[1] - 1, 0, -1):
            e = slice(self.bounds[end], self.bounds[end + 1])
            after = probability[self.piece[e], 0] * behind[self.row[e], end]
            uses[e] = ahead[self.row[e], self.start[e]] * after
            np.add.at(behind, (self.row[e], self.start[e]), after)
        return np.bincount(self.piece, uses, len(probability))


def split_words(chunk: str) -> list[str]:
    """Lower-case letter runs with the start mark."""
    return [START + run.lower() for run in LETTERS.findall(chunk)]


def word_logs(words: list[str], probability: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Log-probability of each whole word under every language."""
    logs, sizes = np.zeros((len(words), probability.shape[1])), np.array([len(w) for w in words], np.int64)
    short = np.flatnonzero(sizes <= SHORT_WORD)
    lattice = Lattice([words[i] for i in short], pieces)
    logs[short] = np.log(lattice.forward(probability)[np.arange(len(short)), lattice.sizes])
    long = np.flatnonzero(sizes > SHORT_WORD)
    long = long[np.argsort(sizes[long], kind="stable")]
    for part in np.split(long, np.flatnonzero(np.diff(np.cumsum(sizes[long]) // LONG_WORD_CHARS)) + 1):
        if len(part):
            logs[part] = Lattice([words[i] for i in part], pieces).log_forward(probability, pieces.longest)
    return logs


def fit_language(texts: list[str], pieces: Pieces) -> np.ndarray:
    """Piece probabilities of one language, from words of up to ``LONGEST_LEARNED`` characters."""
    counts = Counter(w for t in texts for w in split_words(t) if len(w) <= LONGEST_LEARNED)
    lattice, n = Lattice(list(counts), pieces), np.array(list(counts.values()), float)
    probability = np.full((pieces.size, 1), 1 / pieces.size)
    for _ in range(EM_STEPS):
        uses = lattice.expected_pieces(probability, n) + 0.01
        probability = (uses / uses.sum())[:, None]
    return probability[:, 0]


class Language(NamedTuple):
    """Piece probabilities, and the least plausible log-probability per character."""

    probability: np.ndarray
    least_rate: float


def least_plausible_rate(texts: list[str], pieces: Pieces) -> float:
    """Limit for the log-probability per character, from one half of the texts under a model of the other."""
    learned, unseen = texts[::2], texts[1::2]
    excerpts = []
    for words in map(str.split, unseen):
        # A rest shorter than an excerpt is left out, unless it is the whole text.
        excerpts += [" ".join(words[i:i + EXCERPT_WORDS]).encode()
                     for i in range(0, max(len(words) - EXCERPT_WORDS, 0) + 1, EXCERPT_WORDS)]
    scores, sizes = TextScorer(fit_language(learned, pieces)[:, None], pieces).score(excerpts)
    rates = scores[sizes > 0, 0] / sizes[sizes > 0]
    return float(min(np.quantile(rates, IMPLAUSIBLE_SHARE), USUAL_TIMES * np.median(rates))) if len(rates) else -np.inf


def learn_languages(documents: DataFrame, vocabulary: str, per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, Language]:
    """A model of every language in ``lang``, learned from about ``per_language`` of its texts.

    Rows without text or ``lang`` are left out.  The sample goes by a hash of the id and
    the text, so rows without an id are sampled like any other.
    """
    labelled = documents.where("text is not null and lang is not null").select("lang", "text", "doc_id")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        texts, pieces = sorted(rows["text"], key=lambda t: zlib.crc32(t.encode())), read_pieces(vocabulary)
        return pd.DataFrame({"lang": [key[0]], "probability": [fit_language(texts, pieces)],
                             "least_rate": [least_plausible_rate(texts, pieces)]})

    models = sample.select("lang", "text").groupBy("lang").applyInPandas(
        fit, "lang string, probability array<double>, least_rate double")
    return {r["lang"]: Language(np.array(r["probability"]), r["least_rate"]) for r in models.collect()}


class TextScorer:
    """Log-probability of texts under each language; distinct chunks are scored once and remembered."""

    def __init__(self, probability: np.ndarray, pieces: Pieces):
        self.probability, self.pieces = probability, pieces
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        # The last column counts characters.
        self.scores = np.zeros((0, self.probability.shape[1] + 1), np.float64)

    def learn(self, chunks: list[bytes]) -> None:
        words: dict[str, int] = {}
        uses, owners = [], []
        for i, chunk in enumerate(chunks):
            for word in split_words(chunk.decode()):
                uses.append(words.setdefault(word, len(words)))
                owners.append(i)
        scores = np.zeros((len(chunks), self.scores.shape[1]))
        if words:
            logs = np.column_stack([word_logs(list(words), self.probability, self.pieces), [len(w) for w in words]])[uses]
            scores = np.stack([np.bincount(owners, column, len(chunks)) for column in logs.T], axis=1)
        self.known.update(zip(chunks, range(len(self.scores), len(self.scores) + len(chunks))))
        self.scores = np.concatenate([self.scores, scores])

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """One row per text, and the characters of its words with their start marks; 0 if it has no letter."""
        if len(self.known) > REMEMBERED:
            self.forget()
        new = list({w for t in texts for w in t.split()}.difference(self.known))
        for i in range(0, len(new), SCORED_AT_ONCE):
            self.learn(new[i:i + SCORED_AT_ONCE])
        result = np.zeros((len(texts), self.scores.shape[1]))
        for i, text in enumerate(texts):
            result[i] = self.scores[list(map(self.known.__getitem__, text.split()))].sum(axis=0)
        return result[:, :-1], result[:, -1]


_scorer: dict[str, TextScorer] = {}


def text_scorer(run: str, probability: np.ndarray, vocabulary: str) -> TextScorer:
    """The scorer of this Python worker, kept from task to task of one run."""
    if run not in _scorer:
        _scorer.clear()
        _scorer[run] = TextScorer(probability, read_pieces(vocabulary))
    return _scorer[run]


def identify_languages(documents: DataFrame, models: dict[str, Language], vocabulary: str,
                       carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``plausible`` of every document row.

    ``score`` is the posterior probability among the learned languages.  A text is
    ``plausible`` if texts of the predicted language can be as improbable as it is.

    Only ``text`` is used.  A text without a letter (null and empty ones too) is
    ``und`` with score 0 and not plausible, as is every text when there are no models.
    Repeated rows are each judged; a null ``doc_id`` stays null.  ``carried`` names
    further long columns to return.
    """
    languages = sorted(models)
    table = np.stack([models[lang].probability for lang in languages], axis=1) if languages else None
    least = np.array([models[lang].least_rate for lang in languages])
    shared, run = documents.sparkSession.sparkContext.broadcast(table), fresh_name("languages")

    def start():
        scorer = text_scorer(run, shared.value, vocabulary) if languages else None

        def predict(batch: pa.RecordBatch) -> dict:
            texts = as_bytes(batch.column("text"))
            best, sure, plausible = ["und"] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
            if scorer and texts:
                logs, sizes = scorer.score(texts)
                odds = np.exp(logs - logs.max(axis=1, keepdims=True))
                top = logs.argmax(axis=1)
                seen = sizes > 0
                plausible = seen & (logs.max(axis=1) >= least[top] * sizes)
                sure = np.where(seen, 1 / odds.sum(axis=1), 0)
                best = [languages[k] if s else "und" for k, s in zip(top, seen)]
            return {"doc_id": batch.column("doc_id"), "lang_pred": pa.array(best, pa.string()), "score": pa.array(sure),
                    "plausible": pa.array(plausible)}
        return predict

    return map_rows(documents.selectExpr("cast(doc_id as long) doc_id", "text", *carried), None,
                    "doc_id long, lang_pred string, score double, plausible boolean", start, TEXTS_AT_ONCE, carried)
