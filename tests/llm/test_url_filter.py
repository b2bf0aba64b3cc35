"""URL rules and character models against plain Python."""

import math
import random
from collections import defaultdict

import numpy as np

from personae.llm import url_filter as U

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
URLS = [None, "", "no scheme/de/", "http://a.example.net/en/1?x=/de/", "https://B.Example.NET/de/x#top", "ftp://mynet/x",
        "http://net/", "http://net", "http://x.net?q", "http://xexample.com/de/1", "http://example.com/de/é", "a://b.org/fr/://c",
        "http://a.example.net/EN/", "http://X.org/fr", "http://" + "l" * 50_000 + ".com/de/", "http://", "://É.net/", "http://a.org/fr/\x00"]


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.index(c) for c in "/?#" if c in rest] or [len(rest)])
    host, rest = rest[:end], rest[end:]
    return "".join(c.lower() if c.isascii() else c for c in host), rest[:min([rest.index(c) for c in "?#" if c in rest] or [len(rest)])]


def test_rules_match_plain_python(spark):
    rows = [(i, u, "x") for i, u in enumerate(URLS)] + [(0, None, "y"), (None, "http://a.net/", "z")]
    got = U.judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), RULES).collect()
    expected = []
    for i, url, _ in rows:
        host, path = parts(url)
        fitting = [r for r in RULES if (h := r.split("/", 1))[0] == host or host.endswith("." + h[0])
                   if path.startswith("/" + r.split("/", 1)[1])]
        expected.append((i, host, path, max(fitting, key=len, default=None)))
    order = lambda row: [(x is None, x) for x in row]
    assert sorted([tuple(r)[:4] for r in got], key=order) == sorted(expected, key=order)
    assert all(r.verdict == RULES[r.rule] for r in got if r.rule)
    assert {r.verdict for r in got} == {"allow", "block"}


def test_likelihood_matches_a_plain_model():
    texts = [b"abcab", b"abd", b"", "é/ü".encode()]
    model = U.learn_urls(texts)
    counts = defaultdict(lambda: defaultdict(int))
    walk = lambda t: [((bytes(U.LONGEST_CONTEXT) + t)[i:i + U.LONGEST_CONTEXT], c) for i, c in enumerate(t + b"\x00")]
    for t in texts:
        for before, c in walk(t):
            for n in range(U.LONGEST_CONTEXT + 1):
                counts[n, before[len(before) - n:]][c] += 1

    def chance(before, c):
        p = 1 / 256
        for n in range(U.LONGEST_CONTEXT + 1):
            after = counts.get((n, before[len(before) - n:]))
            if after:
                p = (after.get(c, 0) + len(after) * p) / (sum(after.values()) + len(after))
        return p
    asked = [b"abcd", b"", b"zz", b"abcab"]
    keys, text = U.windows(asked)
    got = np.bincount(text, U.log_likelihoods(model, keys))
    assert np.allclose(got, [sum(math.log(chance(*x)) for x in walk(t)) for t in asked])
    # All characters that can follow a context share a probability of 1.
    every = np.array([(before << 8) | c for before in (0x6162, 0x7A7A) for c in range(256)], np.uint64)
    assert np.allclose(np.exp(U.log_likelihoods(model, every)).reshape(2, 256).sum(axis=1), 1)


def test_unseen_urls_are_told_apart(spark):
    """Made-up hosts: two kinds of names, of which rules decide only those under two domains."""
    rng = random.Random(3)
    good, bad = ["garden", "museum", "school", "library"], ["casino", "pills", "bets", "jackpot"]
    rows, kind = [], {}
    for i in range(1500):
        wanted = rng.random() < 0.5
        decided = rng.random() < 0.6
        name = rng.choice(good if wanted else bad) + str(rng.randrange(99))
        domain = ("fine.test" if wanted else "poor.test") if decided else "other.test"
        rows.append((i, f"https://{name}.{domain}/{rng.randrange(9999)}"))
        kind[i] = wanted
    got = U.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), {"fine.test/": "allow", "poor.test/": "block"}).collect()
    open_cases = [r for r in got if r.rule is None]
    right = sum((r.verdict == "allow") == kind[r.page_id] for r in open_cases) / len(open_cases)
    assert len(open_cases) > 400 and right > 0.95


def test_models_learn_from_every_decided_url(spark):
    """Made-up URLs: many, and some very long ones; a repeated one counts once."""
    decided = spark.range(60_000).selectExpr(
        "if(id % 2 = 0, 'allow', 'block') AS verdict", "concat('h', id % 50000, '.test') AS host",
        "if(id % 10000 < 2, repeat('/long', 1000), '/') AS path")
    judge = U.learn_judge(decided)
    for model, odd in ((judge.accepted, 0), (judge.rejected, 1)):
        characters = sum(len(f"h{i}.test") + (5_000 if i % 10_000 < 2 else 1) + 1 for i in range(odd, 50_000, 2))
        assert [int(counts.sum()) for counts in model.counts] == [characters] * (U.LONGEST_CONTEXT + 1)


def test_without_rules_or_rows(spark):
    assert U.judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
    assert [r.verdict for r in U.judge_urls(spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string"), {}).collect()] == ["allow"]
