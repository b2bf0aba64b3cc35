"""Phrase mining against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

from personae.llm import phrases


def brute_force(rows, least, best):
    """Every phrase counted one by one, with exact integers."""
    times = defaultdict(Counter)
    total = Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang] += len(words)
            for i in range(len(words)):
                for n in range(1, min(5, len(words) - i) + 1):
                    times[lang][tuple(words[i:i + n])] += 1
    out = []
    for lang, counts in times.items():
        found = []
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            if any(b >= a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            cuts = [(1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:best])]
    return sorted(out)


def odd_texts():
    """Made-up texts over few words, with copies, odd characters, empty and null rows and one long text without breaks."""
    rng = random.Random(5)
    words = ["The", "of", "ÄB", "né", "a\x00b", "a", "x\x01", "\x01y", "old", "new", "house", "é" * 40]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", " ! "]) for _ in range(rng.randrange(30)))
        rows.append((text, rng.choice(["aa", "aa", "aa", "b", None])))
    rows += [("in the old house of new", "aa")] * 60 + [("IN THE OLD HOUSE", "b"), (None, "aa"), ("", None), (" \t\n", "b"), ("?", "")]
    return [*rows, (" ".join(rng.choice(words) for _ in range(5000)), "aa"), ("rare rare words", "cc")]


def test_matches_brute_force(spark, monkeypatch):
    rows = odd_texts()
    docs = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, times long, phrase string")
    for least, best, shard in ((5, 2000, 8 << 20), (12, 20, 300)):
        monkeypatch.setattr(phrases, "SHARD_BYTES", shard)
        got = sorted(map(tuple, phrases.collocations(docs.repartition(3), least, best).collect()))
        expected = brute_force(rows, least, best)
        assert len(expected) >= 20
        assert got == expected


def test_an_empty_table_gives_nothing(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
