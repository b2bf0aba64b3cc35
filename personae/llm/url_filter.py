"""Accepting or rejecting URLs by rules and, where none fits, by two character models.

A rule names a host and the beginning of a path.  URLs that rules decide teach one
Markov model of accepted and one of rejected URLs.  Each model predicts a character from
up to ``LONGEST_CONTEXT`` characters before it; longer contexts are trusted the more
often they were seen, and the rest of the weight goes to the next shorter one.  The
difference of a URL's log-likelihoods, divided by its length, is compared with a limit
calibrated on URLs that the models hadn't seen then; afterwards they learn from these too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from personae.llm.text import as_bytes, map_rows

ALLOW, BLOCK = "allow", "block"
LONGEST_CONTEXT = 5
# Contexts of three characters or more are numbered by a hash of so many bits, so that a
# model stays small however many URLs it has learned from.
CONTEXT_BITS = 17
# One in so many of the decided URLs calibrates the limit before the models learn from it.
CALIBRATION_SHARE = 4


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null URL or one without ``://``."""
    after = F.coalesce(F.expr("if(instr(url, '://') > 0, substring(url, instr(url, '://') + 3), '')"), F.lit(""))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    return urls.withColumn("host", F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).withColumn(
        "path", F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1))


def with_rule(urls: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add the longest of the ``rules`` (like ``example.org/de/``) that fits ``host`` and ``path``, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(slash + path))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return urls.withColumn("rule", found)


@dataclass
class UrlModel:
    """Counts of characters after contexts: sorted keys of up to eight bytes, one table for each length."""

    keys: list[np.ndarray]
    counts: list[np.ndarray]
    contexts: list[np.ndarray]
    seen: list[np.ndarray]
    followers: list[np.ndarray]


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each character of the texts with those before it as one number, and the text that it is in.

    A text begins after zero bytes and ends with one.
    """
    padded = b"".join(bytes(LONGEST_CONTEXT) + t.replace(b"\x00", b" ") + b"\x00" for t in texts)
    data = np.frombuffer(padded, np.uint8).astype(np.uint64)
    lengths = np.array([len(t) + 1 for t in texts], np.int64)
    starts = np.cumsum(lengths + LONGEST_CONTEXT) - lengths
    text = np.repeat(np.arange(len(texts)), lengths)
    at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + starts[text]
    key = np.zeros(len(at), np.uint64)
    for back in range(LONGEST_CONTEXT, -1, -1):
        key = key << np.uint64(8) | data[at - back]
    return key, text


def shortened(keys: np.ndarray, context: int) -> np.ndarray:
    """The keys with only the nearest ``context`` characters before the last one, at most 32 bits long."""
    near = keys & np.uint64((1 << 8 * (context + 1)) - 1)
    if context < 3:
        return near
    hashed = (near >> np.uint64(8)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - CONTEXT_BITS)
    return hashed << np.uint64(8) | near & np.uint64(255)


def model_from_counts(tables: list[tuple[np.ndarray, np.ndarray]]) -> UrlModel:
    """The model with these sorted keys and their counts, a pair for each length of context."""
    model = UrlModel([], [], [], [], [])
    for found, counts in tables:
        contexts, first = np.unique(found >> np.uint64(8), return_index=True)
        model.keys.append(found)
        model.counts.append(counts)
        model.contexts.append(contexts)
        model.seen.append(np.add.reduceat(counts, first) if len(first) else counts)
        model.followers.append(np.diff(np.append(first, len(found))))
    return model


def learn_urls(texts: list[bytes]) -> UrlModel:
    keys, _ = windows(texts)
    return model_from_counts([np.unique(shortened(keys, n), return_counts=True) for n in range(LONGEST_CONTEXT + 1)])


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 where there is none."""
    if not len(keys):
        return np.zeros(len(wanted))
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], 0).astype(float)


def log_likelihoods(model: UrlModel, keys: np.ndarray) -> np.ndarray:
    """Log-probability of each character after those before it."""
    chance = np.full(len(keys), 1 / 256)
    for context in range(LONGEST_CONTEXT + 1):
        key = shortened(keys, context)
        before = key >> np.uint64(8)
        seen = looked_up(model.contexts[context], model.seen[context], before)
        # The more different characters followed a context, the less it tells about the next one.
        open_to = looked_up(model.contexts[context], model.followers[context], before)
        count = looked_up(model.keys[context], model.counts[context], key)
        chance = np.where(seen > 0, (count + open_to * chance) / np.maximum(seen + open_to, 1), chance)
    return np.log(chance)


@dataclass
class UrlJudge:
    accepted: UrlModel
    rejected: UrlModel
    limit: float = 0.0

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """For each text, how much likelier it is among accepted than among rejected URLs, per character.

        To four decimals, so that even the scores of very many URLs have few different values.
        """
        keys, text = windows(texts)
        ratio = log_likelihoods(self.accepted, keys) - log_likelihoods(self.rejected, keys)
        return np.round(np.bincount(text, ratio, len(texts)) / np.bincount(text, minlength=len(texts)), 4)


def calibrated_limit(scores: np.ndarray, accepted: np.ndarray, rejected: np.ndarray) -> float:
    """The limit that makes the two rates of error smallest in sum; midway between scores, nearest to 0 in ties.

    ``accepted`` and ``rejected`` count the URLs with each of the ascending ``scores``.
    """
    if not accepted.sum() or not rejected.sum():
        return 0.0
    limits = np.concatenate([[scores[0] - 1], (scores[1:] + scores[:-1]) / 2, [scores[-1] + 1]])
    below = lambda counts: np.concatenate([[0], np.cumsum(counts)]) / counts.sum()
    errors = below(accepted) + 1 - below(rejected)
    best = limits[errors <= errors.min() + 1e-12]
    return float(best[np.argmin(np.abs(best))])


def count_windows(batch: pa.RecordBatch) -> dict:
    """How often each key occurs in the batch's texts; a code has the text's group, the length of context and the key."""
    keys, text = windows(as_bytes(batch.column("text")))
    group = batch.column("group").to_numpy().astype(np.uint64)[text] << np.uint64(35)
    found = [np.unique(group | np.uint64(n << 32) | shortened(keys, n), return_counts=True) for n in range(LONGEST_CONTEXT + 1)]
    return {"code": np.concatenate([codes for codes, _ in found]).astype(np.int64), "n": np.concatenate([n for _, n in found])}


def learn_judge(decided: DataFrame) -> UrlJudge:
    """Learn from all URLs (``host``, ``path``) with a ``verdict``; repeated ones count once.

    Tasks count the characters after each context; only the sums, whose number is
    bounded, come together.  Without URLs of both verdicts there is nothing to tell
    apart, and every score is 0.
    """
    held = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_SHARE)) == 0
    texts = (decided.select("verdict", F.concat("host", "path").alias("text")).distinct()
             .select("text", (F.when(F.col("verdict") == ALLOW, 0).otherwise(2) + held.cast("int")).alias("group")))
    sums = map_rows(texts, count_windows, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).orderBy("code").toArrow()
    codes, counts = sums.column("code").to_numpy().astype(np.uint64), sums.column("n").to_numpy()

    def model(*groups: int) -> UrlModel:
        mine = np.isin(codes >> np.uint64(35), np.array(groups, np.uint64))
        found, at = np.unique(codes[mine] & np.uint64((1 << 35) - 1), return_inverse=True)
        total = np.bincount(at, counts[mine], len(found)).astype(np.int64)
        length = found >> np.uint64(32)
        return model_from_counts([(found[length == n] & np.uint64(0xFFFFFFFF), total[length == n]) for n in range(LONGEST_CONTEXT + 1)])

    judge = UrlJudge(model(0, 1), model(2, 3))
    if not len(judge.accepted.keys[0]) or not len(judge.rejected.keys[0]):
        return UrlJudge(learn_urls([]), learn_urls([]))
    first = UrlJudge(model(0), model(2))
    if len(first.accepted.keys[0]) and len(first.rejected.keys[0]):
        scored = map_rows(texts.where(F.col("group") % 2 == 1), lambda batch: {
            "group": batch.column("group"), "score": first.scores(as_bytes(batch.column("text")))}, "group int, score double", rows=2_000)
        of = lambda group: F.count(F.when(F.col("group") == group, 1))
        rows = scored.groupBy("score").agg(of(1).alias("accepted"), of(3).alias("rejected")).orderBy("score").toArrow()
        judge.limit = calibrated_limit(*(rows.column(c).to_numpy() for c in ("score", "accepted", "rejected")))
    return judge


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every row.

    A rule that fits decides; a host without a dot before the rule's name, like
    ``mynet`` for ``net/``, doesn't fit.  Any other URL is allowed if it scores at least the
    calibrated limit.  Null URLs and those without ``://`` have empty host and path, and
    are judged like any other text.  Repeated rows each get a row; other columns are
    ignored; an empty table gives no rows.
    """
    urls = with_rule(with_host_and_path(pages.select(F.col("page_id").cast("long").alias("page_id"), "url")), rules)
    verdicts = F.create_map(*[F.lit(x) for item in rules.items() for x in item]) if rules else F.lit(None)
    by_rule = verdicts[F.col("rule")] if rules else F.lit(None).cast("string")
    urls = urls.withColumn("verdict", by_rule).drop("url")
    judge = learn_judge(urls.where(F.col("verdict").isNotNull()))

    def apply(batch: pa.RecordBatch) -> dict:
        texts = [h + p for h, p in zip(as_bytes(batch.column("host")), as_bytes(batch.column("path")))]
        scores = judge.scores(texts)
        learned = np.where(scores >= judge.limit, ALLOW, BLOCK).tolist()
        verdict = [given or found for given, found in zip(batch.column("verdict").to_pylist(), learned)]
        return {name: batch.column(name) for name in ("page_id", "host", "path", "rule")} | {
            "verdict": pa.array(verdict, pa.string()), "score": scores}
    return map_rows(urls, apply, "page_id long, host string, path string, rule string, verdict string, score double", rows=2_000)
