"""Token counts by merging all distinct words of a batch at once.

The words are held as one flat array of symbols.  In each step every word
merges its pair of lowest rank, wherever that pair stands in it, until no word
has a pair left to merge; what counts is the number of symbols that remain.  Very long
words are merged in the same steps, but a step touches only the places that change.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from personae.llm.text import as_bytes, map_rows
from personae.llm.word_encoder import byte_characters

NO_RANK = np.iinfo(np.int32).max
WORDS_AT_ONCE = 50_000
REMEMBERED = 800_000
# Words of more bytes are merged one at a time.
LONG_WORD = 2_000


class MergeTable:
    """The merges of a word-level BPE file as sorted arrays, and its way to split texts into words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right = (np.array([vocab[p[i]] for p in pairs], np.int64) for i in (0, 1))
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        shown = byte_characters()
        self.inner = np.array([vocab[c] for c in shown], np.int64)
        self.final = np.array([vocab[c + end] for c in shown], np.int64)
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def words(self, chunk: str) -> tuple[list[bytes], int]:
        """The pieces of a chunk that are merged on their own, and its number of special tokens."""
        parts = self.special.split(chunk) if self.special else [chunk]
        lower = (unicodedata.normalize("NFC", p) for p in parts)
        # Lower case is taken letter by letter: a final sigma stays a plain one.
        found = [w.encode() for p in lower
                 for w in self.pattern.findall(p.lower() if p.isascii() else "".join(map(str.lower, p)))]
        return found, len(parts) - 1


def count_long(word: bytes, table: MergeTable) -> int:
    """Symbols left of a very long word after all merges.

    Places wait under the rank of the pair that begins there.  A merged pair can only
    take part in merges of higher rank, so each rank comes up once, and only the
    pairs beside a merge get a new rank.
    """
    data = np.frombuffer(word, np.uint8)
    n = left = len(data)
    symbols = np.append(table.inner[data[:-1]], table.final[data[-1]])
    after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
    ranks = np.full(n, NO_RANK, np.int32)
    waiting: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def rank_again(places: np.ndarray) -> None:
        places = places[after[places] < n]
        ranks[places] = table.rank(symbols[places], symbols[after[places]])
        places = places[ranks[places] != NO_RANK]
        places = places[np.argsort(ranks[places], kind="stable")]
        for part in np.split(places, np.flatnonzero(np.diff(ranks[places])) + 1):
            if len(part):
                rank = int(ranks[part[0]])
                if rank not in waiting:
                    heapq.heappush(queue, rank)
                waiting.setdefault(rank, []).append(part)

    rank_again(np.arange(n))
    while queue:
        rank = heapq.heappop(queue)
        places = np.unique(np.concatenate(waiting.pop(rank)))
        places = places[ranks[places] == rank]
        if not len(places):
            continue
        # In a run of overlapping pairs, such as a a a a, every second one is merged.
        index = np.arange(len(places))
        overlaps = np.r_[False, after[places[:-1]] == places[1:]]
        places = places[(index - np.maximum.accumulate(np.where(overlaps, 0, index))) % 2 == 0]
        gone = after[places]
        symbols[places] = table.merged[rank]
        ranks[places] = ranks[gone] = NO_RANK
        after[places] = after[gone]
        inside = after[places] < n
        before[after[places[inside]]] = places[inside]
        left -= len(places)
        beside = before[places]
        changed = np.union1d(places, beside[beside >= 0])
        ranks[changed] = NO_RANK
        rank_again(changed)
    return left


def count_symbols(words: list[bytes], table: MergeTable) -> np.ndarray:
    """Symbols left of each (non-empty) word after all merges."""
    long = [i for i, w in enumerate(words) if len(w) > LONG_WORD]
    if long:
        # A single byte stands in for each long word.
        counts = count_symbols([b"a" if len(w) > LONG_WORD else w for w in words], table)
        counts[long] = [count_long(words[i], table) for i in long]
        return counts
    lengths = np.array([len(w) for w in words], np.int64)
    data = np.frombuffer(b"".join(words), np.uint8)
    symbols = table.inner[data]
    ends = np.cumsum(lengths) - 1
    symbols[ends] = table.final[data[ends]]
    word = np.repeat(np.arange(len(words)), lengths)
    counts = lengths.copy()
    while len(symbols) > 1:
        ranks = np.full(len(symbols), NO_RANK, np.int32)
        same = np.flatnonzero(word[1:] == word[:-1])
        ranks[same] = table.rank(symbols[same], symbols[same + 1])
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        lowest = np.minimum.reduceat(ranks, starts)
        sizes = np.diff(np.r_[starts, len(word)])
        live = np.repeat(lowest != NO_RANK, sizes)
        if not live.any():
            break
        hit = live & (ranks == np.repeat(lowest, sizes))
        # In a run of overlapping hits, such as a a a a, every second one is merged.
        place = np.arange(len(hit))
        run_start = np.maximum.accumulate(np.where(hit & ~np.r_[False, hit[:-1]], place, 0))
        hit &= (place - run_start) % 2 == 0
        symbols[hit] = table.merged[ranks[hit]]
        # Words without a merge left are done; merged right halves disappear.
        keep = live & ~np.r_[False, hit[:-1]]
        counts -= np.bincount(word[hit], minlength=len(words))
        symbols, word = symbols[keep], word[keep]
    return counts


class TokenCounter:
    def __init__(self, path: str):
        self.table, self.known = MergeTable(path), {}

    def learn(self, chunks: list[bytes]) -> None:
        """Count the tokens of chunks not met before."""
        words, owners, special = [], [], np.zeros(len(chunks), np.int64)
        for i, chunk in enumerate(chunks):
            found, special[i] = self.table.words(chunk.decode())
            words += found
            owners += [i] * len(found)
        if words:
            special += np.bincount(owners, count_symbols(words, self.table), len(chunks)).astype(np.int64)
        self.known.update(zip(chunks, special.tolist()))

    def count(self, texts: list[bytes]) -> list[int]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list({w for t in texts for w in t.split()}.difference(self.known))
        for i in range(0, len(new), WORDS_AT_ONCE):
            self.learn(new[i:i + WORDS_AT_ONCE])
        return [sum(map(self.known.__getitem__, t.split())) for t in texts]


@functools.lru_cache(maxsize=1)
def token_counter(path: str) -> TokenCounter:
    """The counter of this Python worker, kept from task to task with what it knows."""
    return TokenCounter(path)


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every document row.

    A null or empty text has 0 bytes and 0 tokens.  Special strings inside a text
    count as one token each.  Repeated rows are each counted; a null ``doc_id`` stays null.
    """
    def count(batch: pa.RecordBatch) -> dict:
        counter, texts, counts = token_counter(tokenizer_file), as_bytes(batch.column("text")), []
        for i in range(0, len(texts), 2000):
            counts += counter.count(texts[i:i + 2000])
        n = np.array(counts, np.int64)
        return {"doc_id": batch.column("doc_id"), "n_bytes": pa.array([len(t) for t in texts], pa.int64()),
                "n_tokens": pa.array(n), "over_limit": pa.array(n > limit)}
    return map_rows(documents.selectExpr("cast(doc_id as long) doc_id", "text"), count,
                    "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
